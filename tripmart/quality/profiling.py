"""Data profiling for deliveries: column statistics, distribution drift and duplicate load detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tripmart.functions.expressions import array, literal, named_columns, over, stack
from tripmart.functions.keys import fingerprint
from tripmart.operators.joins import null_safe_join
from tripmart.operators.staging import TRIP_ID_INPUTS
from tripmart.schemas import RAW_TRIPS, RECORD_COLUMNS

DRIFT_COLUMNS = (
    "vendorid",
    "passenger_count",
    "ratecodeid",
    "store_and_fwd_flag",
    "pulocationid",
    "dolocationid",
    "payment_type",
)

# 2^14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_LOG_SIZE = 14

# Unpivot into one value column per data type to avoid string conversion and rounding.
_VALUE_COLUMN_BY_TYPE = {
    "bigint": "whole",
    "double": "real",
    "timestamp_ntz": "moment",
    "string": "text",
}
_VALUE_COLUMNS = tuple(_VALUE_COLUMN_BY_TYPE.values())


def value_counts(
    raw_df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return the row count ``n`` for each value of each column, grouped by ``by``, in a single scan."""

    def build_stack_row(position: int, column: str) -> list[str]:
        values = (
            column if RAW_TRIPS[column] == dtype else f"cast(NULL AS {dtype})"
            for dtype in _VALUE_COLUMN_BY_TYPE
        )
        return [str(position), *values]

    stack_rows = [
        build_stack_row(position, column) for position, column in enumerate(columns)
    ]
    name_expr = f"{array(map(literal, columns))}[position]"
    return (
        raw_df.selectExpr(*by, stack(["position", *_VALUE_COLUMNS], stack_rows))
        .groupBy(*by, "position", *_VALUE_COLUMNS)
        .agg(*named_columns(n="count(*)"))
        .selectExpr(*by, f"{name_expr} AS column_name", *_VALUE_COLUMNS, "n")
    )


def column_profile(raw_df: DataFrame) -> DataFrame:
    """Return the row, null and exact distinct counts and the numeric min and max per delivery and column."""
    is_null = " AND ".join(f"{column} IS NULL" for column in _VALUE_COLUMNS)
    numeric_value = "coalesce(double(whole), nanvl(real, NULL))"
    aggregations = named_columns(
        row_count="sum(n)",
        null_count=f"sum(if({is_null}, n, 0))",
        distinct_count=f"count_if(NOT ({is_null}))",
        min_value=f"min({numeric_value})",
        max_value=f"max({numeric_value})",
    )
    counts_df = value_counts(raw_df, RECORD_COLUMNS, by=["file_month"])
    return counts_df.groupBy("file_month", "column_name").agg(*aggregations)


def delivery_drift(
    deliveries_df: DataFrame,
    history_df: DataFrame,
    columns: Sequence[str] = DRIFT_COLUMNS,
) -> DataFrame:
    """Measure the drift from the historical distribution, from 0 to 1, per delivery and column.

    ``drift`` is the total variation distance: half the sum of the absolute differences in share.
    Values absent from a delivery need no rows, as they account for the remaining historical share.
    """
    history_row_count = history_df.count()
    history_counts_df = value_counts(history_df, columns, by=[]).withColumnRenamed(
        "n", "known_n"
    )
    delivery_counts_df = value_counts(deliveries_df, columns, by=["file_month"])
    totals_df = deliveries_df.groupBy("file_month").agg(
        *named_columns(delivery_rows="count(*)")
    )
    joined_df = null_safe_join(
        delivery_counts_df, history_counts_df, ["column_name", *_VALUE_COLUMNS], "left"
    )

    def to_history_share(count_expr: str) -> str:
        return f"({count_expr}) / {max(history_row_count, 1)}"

    present_distance = (
        f"sum(abs(n / delivery_rows - {to_history_share('coalesce(known_n, 0)')}))"
    )
    absent_distance = to_history_share(
        f"{history_row_count} - coalesce(sum(known_n), 0)"
    )
    aggregations = named_columns(
        drift=f"least(({present_distance} + {absent_distance}) / 2, 1)",
        new_values="count_if(known_n IS NULL)",
        new_value_rows="sum(if(known_n IS NULL, n, 0))",
    )
    return (
        joined_df.join(totals_df, "file_month")
        .groupBy("file_month", "column_name")
        .agg(*aggregations)
    )


def approx_distinct_trips(raw_df: DataFrame) -> DataFrame:
    """Return each delivery's row count, with per-delivery and cumulative distinct trip estimates.

    Only one fixed-size sketch per delivery is shuffled. Far more rows than distinct trips, or a
    cumulative count that barely grows, suggests that a file was loaded twice.
    """
    # Any hash of the trip_id inputs works for a distinct count, and this avoids formatting timestamps.
    trip_hash = fingerprint(*TRIP_ID_INPUTS, "string(total_amount)")
    sketch = f"hll_sketch_agg({trip_hash}, {SKETCH_LOG_SIZE})"
    sketches_df = raw_df.groupBy("file_month").agg(
        *named_columns(row_count="count(*)", sketch=sketch)
    )
    cumulative_sketch = f"hll_union_agg(sketch) {over([], ['file_month'])}"
    return sketches_df.selectExpr(
        "file_month",
        "row_count",
        "hll_sketch_estimate(sketch) AS distinct_trips",
        f"hll_sketch_estimate({cumulative_sketch}) AS cumulative_trips",
    )
