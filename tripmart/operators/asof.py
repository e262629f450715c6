"""As-of join: match each row to the latest row of another table at or before its timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tripmart.functions.expressions import (
    PRECEDING_ROWS_FRAME,
    named_columns,
    over,
    with_columns,
)
from tripmart.functions.times import SECONDS_PER_MINUTE, time_bucket
from tripmart.operators.joins import (
    broadcast_if_small,
    force_shuffle_join,
    null_safe_join,
)
from tripmart.sources.scratch import materialize


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    tolerance_seconds: int,
) -> DataFrame:
    """Add a ``match`` struct with ``time_col`` and ``value_col`` of the latest right row with the same join keys.

    The matched row must be at or before the left row and within ``tolerance_seconds`` of it; otherwise
    the struct is null. Ties are broken by the smallest ``value_col``, and null keys never match.

    To avoid a range join, both sides are reduced to one row per key and timestamp. One window
    forward-fills within each minute, and a second carries each minute's last row forward. This
    spreads even a heavily skewed key across many tasks. ``left`` is scanned three times.
    """
    left_keys = materialize(left.select(*keys).distinct(), "keys")
    candidates = right.join(broadcast_if_small(left_keys), list(keys), "left_semi")
    timeline = (
        candidates.selectExpr(
            *keys, time_col, f"struct({time_col}, {value_col}) AS _offer"
        )
        .unionByName(
            left.selectExpr(*keys, time_col, "true AS _asked"), allowMissingColumns=True
        )
        .filter(f"{time_col} IS NOT NULL")
        .groupBy(*keys, time_col)
        .agg(*named_columns(_offer="min(_offer)", _asked="any(_asked)"))
        .selectExpr("*", f"{time_bucket(time_col, SECONDS_PER_MINUTE)} AS _minute")
    )
    materialized_timeline = materialize(timeline, "instants")
    minute_keys = [*keys, "_minute"]
    filled_within_minute = with_columns(
        materialized_timeline, _offer=f"max(_offer) {over(minute_keys, [time_col])}"
    )
    latest_before_minute = (
        materialized_timeline.groupBy(*minute_keys)
        .agg(*named_columns(_last="max(_offer)", _asked="any(_asked)"))
        .selectExpr(
            "*",
            f"max(_last) {over(keys, ['_minute'], PRECEDING_ROWS_FRAME)} AS _carried",
        )
        .filter("_asked")
        .select(*minute_keys, "_carried")
    )
    matches = (
        filled_within_minute.filter("_asked")
        .join(force_shuffle_join(latest_before_minute), minute_keys)
        .selectExpr(*keys, time_col, "coalesce(_offer, _carried) AS match")
        .filter(f"{time_col} - match.{time_col} <= INTERVAL {tolerance_seconds} SECOND")
    )
    return null_safe_join(left, force_shuffle_join(matches), [*keys, time_col], "left")
