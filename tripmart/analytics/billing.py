"""Billing audits: payment discrepancies, duplicate rides, unmatched refunds and fare outliers."""

from fractions import Fraction

from pyspark.sql import DataFrame

from tripmart.functions.expressions import (
    all_not_null,
    named_columns,
    over,
    with_columns,
)
from tripmart.functions.numbers import money_sum
from tripmart.functions.times import SECONDS_PER_DAY, interval_seconds
from tripmart.operators.asof import asof_join
from tripmart.operators.joins import broadcast_if_small, null_safe_join
from tripmart.operators.marts import HAS_DISCREPANCY, PICKUP_MONTH
from tripmart.operators.percentiles import exact_percentiles
from tripmart.operators.ranking import top_n_per_group
from tripmart.operators.staging import sum_components
from tripmart.schemas import FARE_COMPONENTS, RIDE, ROUTE
from tripmart.sources.scratch import materialize

# The surcharges that some vendors report twice: in their own columns, and again among the extras.
AREA_SURCHARGES = ("congestion_surcharge", "airport_fee", "cbd_congestion_fee")

AUDIT_STRATUM = ("report_year_month", "vendor_id", "is_suspicious", "is_returned")


def discrepancy_causes(cleaned: DataFrame) -> DataFrame:
    """Aggregate payment discrepancies by vendor and first matching cause."""
    cause = f"""CASE
        WHEN total_amount IS NULL THEN 'no_total'
        WHEN payment_discrepancy = -{sum_components(AREA_SURCHARGES)} THEN 'double_surcharge'
        WHEN NOT {all_not_null(FARE_COMPONENTS)} THEN 'missing_breakdown'
        WHEN payment_discrepancy > 0 THEN 'unmapped_fee'
        ELSE 'other' END"""
    measures = named_columns(
        total_trips="count(*)",
        net_discrepancy=money_sum("payment_discrepancy"),
        absolute_discrepancy=money_sum("abs(payment_discrepancy)"),
    )
    return (
        cleaned.filter(HAS_DISCREPANCY)
        .groupBy("vendor_id", *named_columns(cause=cause))
        .agg(*measures)
    )


def discrepancy_spikes(
    cleaned: DataFrame,
    baseline_days: int = 28,
    min_trips: int = 10,
    min_increase: Fraction = Fraction(1, 5),
) -> DataFrame:
    """Compare each vendor's daily discrepancy rate with its pooled rate over the prior ``baseline_days``.

    A day with at least ``min_trips`` trips is a spike if its rate exceeds the baseline by more than
    ``min_increase``. Rates are compared as exact fractions to avoid rounding errors at the threshold.
    """
    daily_counts = (
        cleaned.filter("vendor_id IS NOT NULL")
        .groupBy("vendor_id", *named_columns(date="date(meter_on)"))
        .agg(*named_columns(trips="count(*)", wrong=f"count_if({HAS_DISCREPANCY})"))
    )
    baseline_window = over(
        ["vendor_id"],
        ["unix_date(date)"],
        f"RANGE BETWEEN {baseline_days} PRECEDING AND 1 PRECEDING",
    )
    with_baseline = with_columns(
        daily_counts,
        past_trips=f"sum(trips) {baseline_window}",
        past_wrong=f"sum(wrong) {baseline_window}",
    )

    def multiply(left: str, right: str) -> str:
        return f"cast({left} AS decimal(17,0)) * {right}"

    increase = (
        f"({multiply('wrong', 'past_trips')} - {multiply('past_wrong', 'trips')})"
    )
    exceeds_threshold = f"{increase} * {min_increase.denominator} > {multiply('trips', 'past_trips')} * {min_increase.numerator}"
    return with_baseline.selectExpr(
        "vendor_id",
        "date",
        "trips AS total_trips",
        "wrong / trips AS discrepancy_share",
        "past_wrong / past_trips AS baseline_share",
        f"(trips >= {min_trips} AND {exceeds_threshold}) IS TRUE AS is_spike",
    )


def duplicate_rides(cleaned: DataFrame) -> DataFrame:
    """Find rides still duplicated after cleaning because a correction or reversal changed the total."""
    measures = named_columns(
        n="count(*)",
        charges="count_if(total_amount > 0)",
        refunds="count_if(total_amount < 0)",
        net_amount=money_sum("total_amount"),
        largest_amount="max(total_amount)",
    )
    return cleaned.groupBy(*RIDE).agg(*measures).filter("n > 1")


def settled_rides(trips: DataFrame) -> DataFrame:
    """Return each ride's final charge after refunds. ``trips`` must include ``file_month``.

    Each refund cancels the earliest charge of the opposite fare, and the latest remaining charge is final.
    A fare's latest charge remains if and only if that fare has more charges than refunds, so
    comparing counts avoids collecting or sorting each ride's records.
    """
    classified = with_columns(
        trips, is_refund="(fare_amount < 0 OR total_amount < 0) IS TRUE"
    )
    fares = classified.groupBy(
        *RIDE, *named_columns(fare="if(is_refund, -fare_amount, fare_amount)")
    ).agg(
        *named_columns(
            charges="count_if(NOT is_refund)",
            refunds="count_if(is_refund)",
            latest="max(if(is_refund, NULL, struct(file_month, total_amount, trip_id)))",
            amount="sum(total_amount)",
        )
    )
    final_charge = "max(if(charges > cancelled, latest, NULL))"
    measures = named_columns(
        n="sum(charges + refunds)",
        open_refunds="sum(refunds - cancelled)",
        trip_id=f"{final_charge}.trip_id",
        settled_amount=f"if({final_charge} IS NULL, 0.00, {final_charge}.total_amount)",
        net_amount=money_sum("amount"),
    )
    return (
        with_columns(fares, cancelled="if(fare IS NULL, 0, least(charges, refunds))")
        .groupBy(*RIDE)
        .agg(*measures)
    )


def unmatched_refunds(
    flagged: DataFrame, max_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Return unpaired negative fares, each with the charge it most likely refunds.

    The as-of join matches the latest unpaired trip of the same vendor and route with the opposite
    fare, picked up at most ``max_seconds`` earlier.
    """
    unpaired = flagged.filter("NOT is_returned").selectExpr(
        "trip_id",
        "meter_on",
        "vendor_id",
        *ROUTE,
        "fare_amount",
        "abs(fare_amount) AS price",
    )
    unpaired = materialize(unpaired, "unpaired")
    refunds = unpaired.filter("fare_amount < 0")
    charges = unpaired.filter("fare_amount > 0")
    join_keys = ["vendor_id", *ROUTE, "price"]
    return asof_join(
        refunds, charges, join_keys, "meter_on", "trip_id", max_seconds
    ).selectExpr(
        "trip_id",
        "meter_on",
        "fare_amount",
        "match.trip_id AS charge_trip_id",
        f"{interval_seconds('meter_on - match.meter_on')} AS lag_seconds",
    )


def fare_outliers(
    cleaned: DataFrame, min_trips: int = 10, iqr_multiplier: int = 3
) -> DataFrame:
    """Find fares more than ``iqr_multiplier`` interquartile ranges outside their route's quartiles."""
    valid_trips = cleaned.filter(f"fare_amount > 0 AND {all_not_null(ROUTE)}")
    fares = materialize(valid_trips.select("trip_id", *ROUTE, "fare_amount"), "fares")
    quartiles = exact_percentiles(fares, ROUTE, "fare_amount", {"q1": 25, "q3": 75})
    route_quartiles = materialize(quartiles.filter(f"n >= {min_trips}"), "quartiles")
    margin = f"{iqr_multiplier} * (q3 - q1)"
    return (
        fares.join(broadcast_if_small(route_quartiles), list(ROUTE))
        .filter(f"fare_amount NOT BETWEEN q1 - {margin} AND q3 + {margin}")
        .selectExpr(*fares.columns, "q1", "q3", "n AS route_trips")
    )


def audit_sample(flagged: DataFrame, rows_per_stratum: int = 20) -> DataFrame:
    """Return a deterministic sample stratified by month, vendor and flags, with sampling weights.

    Trip ids are hashes, so taking the smallest ones in each stratum gives a pseudorandom sample.
    """
    columns = ["trip_id", *AUDIT_STRATUM, "total_amount", "payment_discrepancy"]
    trips = materialize(
        with_columns(flagged, report_year_month=PICKUP_MONTH).select(*columns), "strata"
    )
    sampled = top_n_per_group(trips, AUDIT_STRATUM, ["trip_id"], rows_per_stratum)
    stratum_sizes = trips.groupBy(*AUDIT_STRATUM).agg(
        *named_columns(stratum_trips="count(*)")
    )
    return null_safe_join(sampled, stratum_sizes, AUDIT_STRATUM).selectExpr(
        *columns,
        "stratum_trips",
        f"stratum_trips / least(stratum_trips, {rows_per_stratum}) AS weight",
    )
