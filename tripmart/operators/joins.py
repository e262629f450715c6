"""Helpers for size-based join hints, null-safe joins and unions."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tripmart.functions.expressions import literal, named_columns

MAX_BROADCAST_BYTES = 16 * 1024 * 1024
MAX_BROADCAST_ROWS = 200_000


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if Spark's file-based size estimate is at most ``max_bytes``.

    A larger DataFrame, or one of unknown size, falls back to a shuffle join, where AQE splits
    skewed partitions.
    """
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return broadcast(df) if estimated_bytes <= max_bytes else df


def broadcast_if_few_rows(
    keys: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Count a narrow DataFrame and hint a broadcast join up to ``max_rows``, or a shuffle join above it."""
    return broadcast(keys) if keys.count() <= max_rows else force_shuffle_join(keys)


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Force a sort-merge join for a DataFrame that grows with trip volume.

    Spark estimates from compressed sizes, which can understate a key column by a factor of fifty.
    """
    return df.hint("merge")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named keys using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    joined = left.join(right.withColumnsRenamed(aliases), expr(condition), how)
    return joined.drop(*aliases.values())


def join_dimension(
    df: DataFrame,
    foreign_key: str,
    dimension: DataFrame,
    dimension_key: str,
    labels: Mapping[str, str],
    default: str,
) -> DataFrame:
    """Left join label columns from a dimension with a unique key.

    ``labels`` maps each output column to its dimension column. Null keys, unmatched keys and null
    labels all fall back to ``default``.
    """
    lookup = dimension.selectExpr(
        f"{dimension_key} AS _lookup_key",
        *(f"{source} AS {name}" for name, source in labels.items()),
    )
    joined = df.join(
        broadcast_if_small(lookup), expr(f"{foreign_key} = _lookup_key"), "left"
    )
    label_exprs = (f"coalesce({name}, {literal(default)}) AS {name}" for name in labels)
    return joined.selectExpr(
        f"* EXCEPT (_lookup_key, {', '.join(labels)})", *label_exprs
    )


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_with_source_name(tables: Mapping[str, DataFrame], column: str) -> DataFrame:
    """Union tables by column name, adding the source table's name as the first column."""
    return union_tables(
        table.selectExpr(f"{literal(name)} AS {column}", "*")
        for name, table in tables.items()
    )


def outer_join_summaries(key: str, *summaries: DataFrame) -> DataFrame:
    """Combine tables that have one row per key, equivalent to a null-safe full outer join."""
    unioned = union_tables(summaries)
    agg_exprs = {name: f"max({name})" for name in unioned.columns if name != key}
    return unioned.groupBy(key).agg(*named_columns(**agg_exprs))
