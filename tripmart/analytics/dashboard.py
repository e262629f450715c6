"""Metrics for the revenue, discrepancy and quality dashboards.

Most are rollups of existing reports. Ratios are computed from summed counts rather than averaged
ratios, so each month is weighted by its trip volume. Rankings run over one row per
zone or time slot, never over individual trips.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame

from tripmart.functions.expressions import literal, named_columns, over, stack
from tripmart.functions.numbers import money_sum, money_sum_or_zero
from tripmart.functions.times import week_start
from tripmart.operators.marts import (
    AUDIT_DIMENSIONS,
    PICKUP_AREA,
    PICKUP_MONTH,
    aggregate_trip_totals,
)

REVENUE_AMOUNTS = ("total_amount", "tip_amount")

_REVENUE = {name: money_sum(name) for name in ("total_amount", "total_tip_amount")}


def _trips_and_revenue() -> list[Column]:
    return named_columns(total_trips="coalesce(sum(total_trips), 0)", **_REVENUE)


def headline_kpis(totals: DataFrame) -> DataFrame:
    """Sum trips, revenue and tips over all history, from any report of trip totals."""
    return totals.agg(*_trips_and_revenue())


def revenue_by_borough(daily: DataFrame) -> DataFrame:
    """Roll up the daily report by borough and period: 'day', 'week' (starting Monday) and 'all'."""
    periods = [("'day'", "date"), ("'week'", week_start("date")), ("'all'", "NULL")]
    return (
        daily.selectExpr("*", stack(["period_type", "period_start"], periods))
        .groupBy("period_type", "period_start", "pickup_borough")
        .agg(*_trips_and_revenue())
    )


def revenue_profile(totals: DataFrame, slot_column: str) -> DataFrame:
    """Sum revenue per time slot, such as hour or weekday, and rank the slots by descending revenue."""
    slot_totals = totals.groupBy(*named_columns(slot=slot_column)).agg(
        *named_columns(**_REVENUE)
    )
    rank = f"row_number() {over([], ['total_amount DESC NULLS LAST', 'slot'])}"
    return slot_totals.selectExpr("*", f"bigint({rank}) AS revenue_rank")


def revenue_profiles(by_hour: DataFrame, by_weekday: DataFrame) -> DataFrame:
    """Union the ``hour`` and ``day_of_week`` revenue profiles, labelled by a ``dimension`` column."""
    hourly_profile = revenue_profile(by_hour, "hour").selectExpr(
        "'hour' AS dimension", "*"
    )
    return hourly_profile.union(
        revenue_profile(by_weekday, "day_of_week").selectExpr(
            "'weekday' AS dimension", "*"
        )
    )


def top_pickup_zones(totals: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` zones by pickup count, with their share of all trips."""
    zone_totals = totals.groupBy(*PICKUP_AREA).agg(
        *named_columns(total_trips="sum(total_trips)")
    )
    ranked = zone_totals.selectExpr(
        f"bigint(row_number() {over([], ['total_trips DESC', *PICKUP_AREA])}) AS zone_rank",
        "*",
        f"total_trips / sum(total_trips) {over([])} AS trip_share",
    )
    return ranked.filter(f"zone_rank <= {n}")


def discrepancy_breakdown(report: DataFrame) -> DataFrame:
    """Roll up the discrepancy report separately by vendor, rate code and payment type."""
    dimensions = [
        (literal(name), code, label) for name, (code, label) in AUDIT_DIMENSIONS.items()
    ]
    measures = named_columns(
        total_trips="sum(total_trips)",
        trips_with_discrepancy="sum(total_trips_with_discrepancy)",
        discrepancy_ratio="sum(total_trips_with_discrepancy) / sum(total_trips)",
        min_payment_discrepancy="min(min_payment_discrepancy)",
        max_payment_discrepancy="max(max_payment_discrepancy)",
    )
    return (
        report.selectExpr("*", stack(["dimension", "code", "label"], dimensions))
        .groupBy("dimension", "code", "label")
        .agg(*measures)
    )


def flag_rates_by_vendor(report: DataFrame) -> DataFrame:
    """Compute suspicious and returned trip counts and rates per vendor from a report of flag counts."""
    measures = named_columns(
        total_trips="sum(total_trips)",
        suspicious_trips="sum(total_suspicious_trips)",
        returned_trips="sum(total_returned_trips)",
        suspicious_rate="sum(total_suspicious_trips) / sum(total_trips)",
        returned_rate="sum(total_returned_trips) / sum(total_trips)",
    )
    return report.groupBy(*AUDIT_DIMENSIONS["vendor"]).agg(*measures)


# Maps each dashboard panel to a function that computes it from the six reports, keyed by name.
PANELS: Mapping[str, Callable[[Mapping[str, DataFrame]], DataFrame]] = {
    "headline_kpis": lambda reports: headline_kpis(reports["daily_totals_by_zone"]),
    "revenue_by_borough": lambda reports: revenue_by_borough(
        reports["daily_totals_by_zone"]
    ),
    "revenue_profile": lambda reports: revenue_profiles(
        reports["totals_by_hour"], reports["totals_by_weekday"]
    ),
    "top_pickup_zones": lambda reports: top_pickup_zones(
        reports["daily_totals_by_zone"]
    ),
    "discrepancy_breakdown": lambda reports: discrepancy_breakdown(
        reports["discrepancy_report"]
    ),
    "flag_rates_by_vendor": lambda reports: flag_rates_by_vendor(
        reports["quality_flag_report"]
    ),
}


def net_revenue(fact: DataFrame) -> DataFrame:
    """Split monthly revenue per borough into returned, suspicious but not returned, and net trips."""
    categories = {
        "returned": "is_returned",
        "suspicious": "is_suspicious AND NOT is_returned",
        "net": "NOT is_suspicious AND NOT is_returned",
    }
    counts = {
        f"{name}_trips": f"count_if({condition})"
        for name, condition in categories.items()
    }
    amounts = {
        f"{name}_amount": money_sum_or_zero(f"if({condition}, total_amount, NULL)")
        for name, condition in {"gross": "true", **categories}.items()
    }
    grouped = fact.groupBy(
        *named_columns(report_year_month=PICKUP_MONTH), "pickup_borough"
    )
    return grouped.agg(*named_columns(**counts, **amounts))


def revenue_cube(fact: DataFrame) -> DataFrame:
    """Build a cube of trips and revenue over month, borough, vendor and payment type.

    ``rolled_up`` is the grouping ID bitmask (8, 4, 2 and 1 respectively), which distinguishes a null
    code from a subtotal. Trips are pre-aggregated so the cube's 16x row expansion applies only to totals.
    """
    keys = ["pickup_borough", "vendor_id", "payment_type"]
    base_totals = aggregate_trip_totals(
        fact, [*named_columns(report_year_month=PICKUP_MONTH), *keys], REVENUE_AMOUNTS
    )
    cube = base_totals.cube("report_year_month", *keys).agg(
        *named_columns(rolled_up="bigint(grouping_id())"), *_trips_and_revenue()
    )
    return cube.select("rolled_up", *base_totals.columns)
