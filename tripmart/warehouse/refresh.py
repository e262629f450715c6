"""Incremental and full refreshes of the materialized models.

Each table derives its lookback window from its own high-water mark and commits atomically, so a
run that fails at any point can be recovered by rerunning it.
"""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from tripmart.functions.expressions import literal
from tripmart.operators.cleaning import clean_with_minimal_shuffle
from tripmart.operators.fact import lookup_pickup_zone, trip_fact
from tripmart.operators.flags import flag_with_minimal_shuffle
from tripmart.operators.incremental import (
    LOOKBACK_DAYS,
    filter_lookback_window,
    lookback_start,
)
from tripmart.operators.marts import daily_totals_by_zone
from tripmart.schemas import CLEANED_TRIPS, RAW_PICKUP, Lookups
from tripmart.sources.deliveries import delivery_rows
from tripmart.sources.stored import PartitionedTable
from tripmart.warehouse.tables import Warehouse


@dataclass(frozen=True)
class Lookback:
    """The window before a table's high-water mark that an incremental load reprocesses.

    A single future-dated trip advances the high-water mark past all valid data, causing later loads
    to skip every row. ``cap`` prevents this by setting an upper bound on the high-water mark.
    """

    days: int = LOOKBACK_DAYS
    cap: datetime | None = None

    def mark(self, table: PartitionedTable) -> datetime | None:
        """Return the capped high-water mark, or None if the table is missing or empty."""
        watermark = table.high_water_mark()
        return (
            watermark
            if watermark is None or self.cap is None
            else min(watermark, self.cap)
        )


class RefreshResult(NamedTuple):
    """The result of an incremental refresh: its starting high-water mark and the upserted rows."""

    mark: datetime | None
    upserted: DataFrame


def refresh_cleaned(
    raw: PartitionedTable | DataFrame,
    cleaned: PartitionedTable,
    lookback: Lookback = Lookback(),
) -> RefreshResult:
    """Clean and upsert the raw rows in the lookback window. Late rows older than the window are skipped."""
    watermark = lookback.mark(cleaned)
    batch = clean_with_minimal_shuffle(
        _read_lookback_window(raw, RAW_PICKUP, watermark, lookback.days),
        cleaned.arranged,
    )
    result = cleaned.upsert(
        batch,
        ["trip_id"],
        since=lookback_start(watermark, lookback.days),
        rebalance=False,
    )
    return RefreshResult(watermark, result.batch)


def refresh_fact(
    cleaned: PartitionedTable,
    lookups: Lookups,
    fact: PartitionedTable,
    lookback: Lookback = Lookback(),
) -> RefreshResult:
    """Flag, enrich and upsert the cleaned trips in the lookback window.

    A late reversal therefore updates the flag on its original charge, while older trips keep their
    lookup labels. Filtering before flagging is safe because all trips of a ride share a pickup time.
    """
    watermark = lookback.mark(fact)
    batch = build_fact_rows(
        _read_lookback_window(cleaned, "meter_on", watermark, lookback.days),
        lookups,
        fact,
    )
    result = fact.upsert(
        batch,
        ["trip_id"],
        since=lookback_start(watermark, lookback.days),
        rebalance=False,
    )
    return RefreshResult(watermark, result.batch)


def build_fact_rows(
    cleaned: DataFrame, lookups: Lookups, fact: PartitionedTable
) -> DataFrame:
    """Flag and enrich trips. Rows shuffled by flagging are rebalanced first, so lookup labels are never shuffled."""
    return trip_fact(flag_with_minimal_shuffle(cleaned, fact.arranged), lookups)


def _read_lookback_window(
    source: PartitionedTable | DataFrame,
    time_column: str,
    watermark: datetime | None,
    days: int,
) -> DataFrame:
    if isinstance(source, PartitionedTable):
        source = source.read_from(lookback_start(watermark, days))
    return filter_lookback_window(source, time_column, watermark, days)


def incremental_refresh(
    warehouse: Warehouse, lookups: Lookups, lookback: Lookback = Lookback()
) -> None:
    """Propagate newly appended raw rows to the cleaned table, then to the fact table."""
    refresh_cleaned(warehouse.raw, warehouse.cleaned, lookback)
    refresh_fact(warehouse.cleaned, lookups, warehouse.fact, lookback)


def full_refresh(raw: DataFrame, lookups: Lookups, warehouse: Warehouse) -> None:
    """Rebuild the cleaned and fact tables from all raw rows, with no lookback window."""
    warehouse.cleaned.replace(
        clean_with_minimal_shuffle(raw, warehouse.cleaned.arranged), rebalance=False
    )
    warehouse.fact.replace(
        build_fact_rows(warehouse.cleaned.read(), lookups, warehouse.fact),
        rebalance=False,
    )


def rebuild_cleaned_months(warehouse: Warehouse, months: Collection[int]) -> None:
    """Rebuild the given pickup months of the cleaned table from the raw table, with no lookback window.

    All duplicates of a trip and all trips of a ride fall in the same month. Rebuilding the months
    affected by a delivery is therefore equivalent to a full refresh, however late its rows arrive.
    """
    _clean_months(warehouse.raw.read_periods(months), warehouse.cleaned, months)


def _clean_months(
    raw: DataFrame, cleaned: PartitionedTable, months: Collection[int]
) -> None:
    cleaned.replace_periods(
        clean_with_minimal_shuffle(raw, cleaned.arranged), months, rebalance=False
    )


def rebuild_fact_months(
    warehouse: Warehouse, lookups: Lookups, months: Collection[int]
) -> None:
    """Rebuild the given pickup months of the fact table from the cleaned table."""
    fact_rows = build_fact_rows(
        warehouse.cleaned.read_periods(months), lookups, warehouse.fact
    )
    warehouse.fact.replace_periods(fact_rows, months, rebalance=False)


def withdraw_delivery(
    warehouse: Warehouse, lookups: Lookups, file_month: date
) -> set[int]:
    """Remove a delivery from the raw, cleaned and fact tables by rebuilding the affected pickup months.

    Returns those months. The raw table is updated last, so a failed run can be retried.
    """
    months = warehouse.raw.periods_of(delivery_rows(warehouse.raw.read(), file_month))
    if months:
        remaining = warehouse.raw.read_periods(months).filter(
            f"file_month IS DISTINCT FROM {literal(file_month)}"
        )
        _clean_months(remaining, warehouse.cleaned, months)
        rebuild_fact_months(warehouse, lookups, months)
        warehouse.raw.replace_periods(remaining, months, rebalance=False)
    return months


def relabel_fact(fact: PartitionedTable, lookups: Lookups) -> None:
    """Apply the current lookup labels to all fact rows. Existing flags are reused, so no shuffle is needed."""
    flagged = fact.read().select(*CLEANED_TRIPS, "is_suspicious", "is_returned")
    fact.replace(trip_fact(flagged, lookups), rebalance=False)


def refresh_daily_report(
    cleaned: PartitionedTable,
    zones: DataFrame,
    report: PartitionedTable,
    watermark: datetime | None,
    days: int = LOOKBACK_DAYS,
) -> None:
    """Recompute the daily report for the dates that a load starting from ``watermark`` could have changed.

    Totals are re-aggregated rather than adjusted by deltas, so a replaced trip is counted once and
    the refresh is idempotent.
    """
    trips = lookup_pickup_zone(
        _read_lookback_window(cleaned, "meter_on", watermark, days), zones
    )
    recomputed = daily_totals_by_zone(trips)
    start_date = lookback_start(watermark, days)
    if start_date is None:
        report.replace(recomputed)
        return
    unchanged = report.read_from(start_date).filter(f"date < {literal(start_date)}")
    months = report.periods_from(start_date) | cleaned.periods_from(start_date)
    report.replace_periods(unchanged.unionByName(recomputed), months)
