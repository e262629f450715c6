"""Top-N selection and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tripmart.functions.expressions import over, with_columns


def top_n_per_group(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    n: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in the ``rank`` column.

    Spark applies the ``row_number`` limit both before and after the shuffle, so even a heavily
    skewed group shuffles at most ``n`` rows per task.
    """
    ranked = df.selectExpr("*", f"row_number() {over(key, order_by)} AS {rank}")
    return with_columns(ranked.filter(f"{rank} <= {n}"), **{rank: f"bigint({rank})"})


def deduplicate(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key according to ``order_by``, e.g. ``["trip_distance DESC"]``."""
    return top_n_per_group(df, key, order_by, 1, rank="_copy").drop("_copy")
