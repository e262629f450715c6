"""Load deliveries sequentially with a load log, and evaluate lookback window sizes."""

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame

from tripmart.functions.expressions import array, literal, named_columns
from tripmart.operators.incremental import lookback_start
from tripmart.schemas import RAW_PICKUP, Schema
from tripmart.sources.deliveries import split_deliveries
from tripmart.sources.tables import inline_table
from tripmart.warehouse.refresh import Lookback, refresh_cleaned
from tripmart.warehouse.tables import Warehouse

LOAD_LOG: Schema = {
    "file_month": "date",
    "mark": "timestamp_ntz",
    "delivered_rows": "bigint",
    "skipped_rows": "bigint",
    "upserted_rows": "bigint",
    "inserted_rows": "bigint",
    "stored_rows": "bigint",
}

CANDIDATE_LOOKBACKS = (7, 14, 35, 60, 90)


def load_backlog(
    trips: DataFrame, warehouse: Warehouse, cap_mark: bool = False
) -> DataFrame:
    """Append deliveries in chronological order, refreshing the cleaned table after each one.

    Returns one ``LOAD_LOG`` row per delivery. ``cap_mark`` caps the high-water mark at the start
    of the delivery's month, so a future-dated trip cannot cause later loads to skip their rows.
    """
    log_rows = []
    stored_count = warehouse.cleaned.read().count()
    for month, delivery in split_deliveries(trips):
        lookback = Lookback(cap=datetime.combine(month, time.min) if cap_mark else None)
        warehouse.raw.append(delivery, rebalance=False)
        watermark, upserted = refresh_cleaned(
            warehouse.raw, warehouse.cleaned, lookback
        )

        is_before_window = _picked_up_before(lookback_start(watermark, lookback.days))
        delivered_count, skipped_count = delivery.selectExpr(
            "count(*)", f"count_if({is_before_window})"
        ).first()
        previous_count = stored_count
        stored_count = warehouse.cleaned.read().count()
        log_rows.append(
            (
                month,
                watermark,
                delivered_count,
                skipped_count,
                upserted.count(),
                stored_count - previous_count,
                stored_count,
            )
        )
    return inline_table(trips.sparkSession, log_rows, LOAD_LOG)


def evaluate_lookback_windows(
    existing: DataFrame,
    incoming: DataFrame,
    watermark: datetime | None,
    window_sizes: Sequence[int] = CANDIDATE_LOOKBACKS,
) -> DataFrame:
    """For each lookback window size, count existing raw rows reprocessed and new rows captured or missed."""

    def build_metrics_expr(days: int) -> str:
        start_date = lookback_start(watermark, days)
        is_before_window = _picked_up_before(start_date)
        return f"""struct(
            bigint({days}) AS lookback_days,
            cast({literal(watermark)} AS timestamp_ntz) AS mark,
            date({literal(start_date)}) AS first_date,
            count_if(NOT is_new AND NOT {is_before_window}) AS reprocessed_rows,
            count_if(is_new AND NOT {is_before_window}) AS caught_rows,
            count_if(is_new AND {is_before_window}) AS missed_rows)"""

    old_rows = existing.selectExpr(RAW_PICKUP, "false AS is_new")
    new_rows = incoming.selectExpr(RAW_PICKUP, "true AS is_new")
    metrics = named_columns(outcomes=array(map(build_metrics_expr, window_sizes)))
    return old_rows.union(new_rows).agg(*metrics).selectExpr("inline(outcomes)")


def _picked_up_before(start_date: date | None) -> str:
    return f"(date({RAW_PICKUP}) < {literal(start_date or date.min)})"
