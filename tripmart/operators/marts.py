"""The six reports built on the trip fact table. All include suspicious and returned trips.

Each is a single group-by with partial aggregation before the shuffle, so a high-volume zone or
vendor does not cause skew.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData

from tripmart.functions.expressions import named_columns, with_columns
from tripmart.functions.numbers import money_mean, money_sum, round_half_away
from tripmart.functions.times import (
    hour_of_day,
    iso_weekday,
    iso_year_week,
    month_start,
)
from tripmart.schemas import MONEY_COLUMNS

PICKUP_MONTH = month_start("meter_on")
PICKUP_AREA = ("pickup_borough", "pickup_zone")
_DAILY_COLUMN_RENAMES = {"total_cbd_congestion_fee": "cbd_congestion_fee"}

# A null total counts as a discrepancy, because the price cannot be verified.
HAS_DISCREPANCY = "(payment_discrepancy IS DISTINCT FROM 0)"

# The code and label columns of each billing audit dimension.
AUDIT_DIMENSIONS = {
    "vendor": ("vendor_id", "vendor_name"),
    "rate_code": ("rate_code_id", "rate_code_description"),
    "payment_type": ("payment_type", "payment_type_description"),
}


def aggregate_by_month(rows: DataFrame, time_column: str, **measures: str) -> DataFrame:
    """Compute ``measures``, given as SQL aggregates, per ``report_year_month``."""
    return rows.groupBy(*named_columns(report_year_month=month_start(time_column))).agg(
        *named_columns(**measures)
    )


def aggregate_trip_totals(
    fact: DataFrame,
    group_by: Sequence[Column | str],
    amounts: Sequence[str] = MONEY_COLUMNS,
) -> DataFrame:
    """Compute ``total_trips`` and the exact sum of each amount, prefixed with ``total_``, per group."""
    return fact.groupBy(*group_by).agg(
        *named_columns(total_trips="count(*)", **_money_sums(amounts))
    )


def _money_sums(amounts: Sequence[str] = MONEY_COLUMNS) -> dict[str, str]:
    return {f"total_{name.removeprefix('total_')}": money_sum(name) for name in amounts}


def daily_totals_by_zone(
    fact: DataFrame, amounts: Sequence[str] = MONEY_COLUMNS
) -> DataFrame:
    """Aggregate trips and amounts by pickup date and zone. Only this report's CBD sum has no ``total_`` prefix."""
    time_columns = named_columns(report_year_month=PICKUP_MONTH, date="date(meter_on)")
    totals = aggregate_trip_totals(fact, [*time_columns, *PICKUP_AREA], amounts)
    return totals.withColumnsRenamed(_DAILY_COLUMN_RENAMES)


def weekly_totals_by_zone(
    fact: DataFrame, amounts: Sequence[str] = MONEY_COLUMNS
) -> DataFrame:
    """Aggregate trips and amounts by ISO week and pickup zone. Weeks are not split at month boundaries."""
    return aggregate_trip_totals(
        fact,
        [*named_columns(year_week=iso_year_week("meter_on")), *PICKUP_AREA],
        amounts,
    )


def totals_by_hour(fact: DataFrame) -> DataFrame:
    """Sum amounts by month and pickup hour."""
    time_columns = named_columns(
        report_year_month=PICKUP_MONTH, hour=hour_of_day("meter_on")
    )
    return aggregate_trip_totals(fact, time_columns).drop("total_trips")


def totals_by_weekday(fact: DataFrame) -> DataFrame:
    """Sum amounts by month and ISO weekday (Monday = 1, Sunday = 7)."""
    time_columns = named_columns(
        report_year_month=PICKUP_MONTH, day_of_week=iso_weekday("meter_on")
    )
    return aggregate_trip_totals(fact, time_columns).drop("total_trips")


def discrepancy_report(fact: DataFrame) -> DataFrame:
    """Summarize discrepancies between reported and recomputed totals by month and billing codes."""
    return _group_by_audit_dimensions(fact, AUDIT_DIMENSIONS).agg(
        *named_columns(**_discrepancy_measures())
    )


def _discrepancy_measures() -> dict[str, str]:
    discrepancy_count = f"count_if({HAS_DISCREPANCY})"
    return dict(
        total_trips_with_discrepancy=discrepancy_count,
        total_trips="count(*)",
        trips_with_discrepancy_share=_share(discrepancy_count),
        avg_total_amount=_mean("total_amount"),
        avg_calculated_total_amount=_mean("calculated_total_amount"),
        min_payment_discrepancy="min(payment_discrepancy)",
        max_payment_discrepancy="max(payment_discrepancy)",
        avg_payment_discrepancy=_mean("payment_discrepancy"),
    )


def quality_flag_report(
    fact: DataFrame, dimensions: Iterable[str] = AUDIT_DIMENSIONS
) -> DataFrame:
    """Compute counts and shares of suspicious and returned trips by month and billing codes."""
    return _group_by_audit_dimensions(fact, dimensions).agg(
        *named_columns(**_flag_measures())
    )


def _flag_measures() -> dict[str, str]:
    return dict(
        total_trips="count(*)",
        total_suspicious_trips="count_if(is_suspicious)",
        suspicious_trips_share=_share("count_if(is_suspicious)"),
        total_returned_trips="count_if(is_returned)",
        returned_trips_share=_share("count_if(is_returned)"),
    )


def _group_by_audit_dimensions(
    fact: DataFrame, dimensions: Iterable[str]
) -> GroupedData:
    return fact.groupBy(
        *named_columns(report_year_month=PICKUP_MONTH), *_dimension_columns(dimensions)
    )


def _dimension_columns(dimensions: Iterable[str]) -> list[str]:
    return [column for name in dimensions for column in AUDIT_DIMENSIONS[name]]


def _share(count_expr: str) -> str:
    return round_half_away(f"{count_expr} / count(*)", 4)


def _mean(amount_column: str) -> str:
    return round_half_away(money_mean(amount_column), 2)


REPORTS = {
    "daily_totals_by_zone": daily_totals_by_zone,
    "weekly_totals_by_zone": weekly_totals_by_zone,
    "totals_by_hour": totals_by_hour,
    "totals_by_weekday": totals_by_weekday,
    "discrepancy_report": discrepancy_report,
    "quality_flag_report": quality_flag_report,
}

# The three grouping sets from which all six reports are derived.
_DAILY_GRAIN = ("report_year_month", "date", *PICKUP_AREA)
_HOURLY_GRAIN = ("report_year_month", "hour")
_AUDIT_GRAIN = ("report_year_month", *_dimension_columns(AUDIT_DIMENSIONS))


def report_totals(fact: DataFrame) -> DataFrame:
    """Compute the aggregates for all six reports in one scan. ``grain`` identifies each row's grouping set."""
    time_columns = dict(
        report_year_month=PICKUP_MONTH,
        date="date(meter_on)",
        hour=hour_of_day("meter_on"),
    )
    grouping_sets = [_DAILY_GRAIN, _HOURLY_GRAIN, _AUDIT_GRAIN]
    grouped = with_columns(fact, **time_columns).groupingSets(
        grouping_sets, *dict.fromkeys(sum(grouping_sets, ()))
    )
    grain = "CASE WHEN grouping(date) = 0 THEN 'day' WHEN grouping(hour) = 0 THEN 'hour' ELSE 'codes' END"
    return grouped.agg(
        *named_columns(
            grain=grain, **_money_sums() | _discrepancy_measures() | _flag_measures()
        )
    )


def reports_from_totals(totals: DataFrame) -> dict[str, DataFrame]:
    """Derive ``REPORTS`` by name from materialized ``report_totals``, rolling days up to weeks and weekdays."""
    daily, hourly, audit = (
        totals.filter(f"grain = '{grain}'") for grain in ("day", "hour", "codes")
    )
    sums = named_columns(**{name: money_sum(name) for name in _money_sums()})
    weekly = daily.groupBy(
        *named_columns(year_week=iso_year_week("date")), *PICKUP_AREA
    )
    return {
        "daily_totals_by_zone": daily.select(
            *_DAILY_GRAIN, "total_trips", *_money_sums()
        ).withColumnsRenamed(_DAILY_COLUMN_RENAMES),
        "weekly_totals_by_zone": weekly.agg(
            *named_columns(total_trips="sum(total_trips)"), *sums
        ),
        "totals_by_hour": hourly.select(*_HOURLY_GRAIN, *_money_sums()),
        "totals_by_weekday": daily.groupBy(
            "report_year_month", *named_columns(day_of_week=iso_weekday("date"))
        ).agg(*sums),
        "discrepancy_report": audit.select(*_AUDIT_GRAIN, *_discrepancy_measures()),
        "quality_flag_report": audit.select(*_AUDIT_GRAIN, *_flag_measures()),
    }
