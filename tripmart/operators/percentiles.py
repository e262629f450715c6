"""Exact percentiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tripmart.functions.expressions import named_columns, over
from tripmart.operators.joins import force_shuffle_join, null_safe_join

# Order-preserving logarithmic buckets with a relative width of about 0.1%.
_LOG_BUCKET = "bigint(signum(_value) * log1p(abs(_value)) * 1000)"


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_expr: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return the non-null count ``n`` and one column per named percentile for each group.

    The pth percentile is the smallest value with at least p percent of the values at or below it.

    No task processes a whole group. A histogram locates the bucket containing each percentile, and
    only the distinct values in those buckets are ranked. The input is scanned twice.
    """
    values = df.selectExpr(*keys, f"{value_expr} AS _value").filter(
        "_value IS NOT NULL"
    )
    bucketed = values.selectExpr("*", f"{_LOG_BUCKET} AS _band")
    bucket_keys = [*keys, "_band"]

    def reaches_percentile(count_expr: str, percent: int) -> str:
        return f"({count_expr}) * 100 >= n * {percent}"

    contains_percentile = " OR ".join(
        f"({reaches_percentile('_below + _in_band', percent)} AND NOT {reaches_percentile('_below', percent)})"
        for percent in percentiles.values()
    )
    target_buckets = (
        bucketed.groupBy(*bucket_keys)
        .agg(*named_columns(_in_band="count(*)"))
        .selectExpr(
            "*",
            f"sum(_in_band) {over(keys, ['_band'])} - _in_band AS _below",
            f"sum(_in_band) {over(keys)} AS n",
        )
        .filter(contains_percentile)
    )
    value_counts = bucketed.groupBy(*bucket_keys, "_value").agg(
        *named_columns(_copies="count(*)")
    )
    ranked = null_safe_join(
        force_shuffle_join(value_counts), target_buckets, bucket_keys
    ).selectExpr("*", f"_below + sum(_copies) {over(bucket_keys, ['_value'])} AS _rank")
    percentile_exprs = {
        name: f"min(if({reaches_percentile('_rank', p)}, _value, NULL))"
        for name, p in percentiles.items()
    }
    return ranked.groupBy(*keys).agg(*named_columns(n="max(n)", **percentile_exprs))
