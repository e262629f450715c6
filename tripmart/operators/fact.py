"""The trip fact table: cleaned, flagged trips enriched with duration, speed and dimension labels."""

from pyspark.sql import DataFrame

from tripmart.functions.expressions import with_columns
from tripmart.functions.numbers import round_half_away
from tripmart.functions.times import interval_seconds
from tripmart.operators.cleaning import SPEED_MPH
from tripmart.operators.joins import join_dimension
from tripmart.operators.zones import ZONE_LABELS, enrich_zones
from tripmart.schemas import TRIP_FACT, Lookups

# Fares quoted upfront have no tariff, so these trips get the unknown rate code.
QUOTED_PAYMENT = 0
UNKNOWN_RATE_CODE = 99

# Default labels for codes and zones that a lookup does not resolve.
NO_MATCH = "No match"
NO_ZONE_MATCH = "No zone match"

PICKUP_LABELS = {f"pickup_{name}": name for name in (*ZONE_LABELS, "zone_status")}
DROPOFF_LABELS = {f"dropoff_{name}": name for name in (*ZONE_LABELS, "zone_status")}


def override_rate_code(trips: DataFrame) -> DataFrame:
    """Set the unknown rate code on quoted trips, regardless of the code the vendor sent."""
    rate_code_expr = (
        f"if(payment_type = {QUOTED_PAYMENT}, {UNKNOWN_RATE_CODE}, rate_code_id)"
    )
    return with_columns(trips, rate_code_id=rate_code_expr)


def trip_duration(trips: DataFrame) -> DataFrame:
    """Add ``duration_time``, the interval from ``meter_on`` to ``meter_off``."""
    return with_columns(trips, duration_time="meter_off - meter_on")


def duration_in_seconds(fact: DataFrame) -> DataFrame:
    """Replace ``duration_time`` with ``duration_seconds``, for clients without an interval type."""
    converted = with_columns(fact, duration_time=interval_seconds("duration_time"))
    return converted.withColumnRenamed("duration_time", "duration_seconds")


def average_speed(trips: DataFrame) -> DataFrame:
    """Add ``average_speed`` in mph, to two decimals; null if distance or duration is zero or null."""
    speed_expr = f"if(trip_distance <> 0, {round_half_away(SPEED_MPH, 2)}, NULL)"
    return with_columns(trips, average_speed=speed_expr)


def lookup_vendor(trips: DataFrame, codes: DataFrame) -> DataFrame:
    """Add ``vendor_name``."""
    return _join_code_description(trips, "vendor_id", codes, "vendor_name")


def lookup_rate_code(trips: DataFrame, codes: DataFrame) -> DataFrame:
    """Add ``rate_code_description``."""
    return _join_code_description(trips, "rate_code_id", codes, "rate_code_description")


def lookup_payment_type(trips: DataFrame, codes: DataFrame) -> DataFrame:
    """Add ``payment_type_description``."""
    return _join_code_description(
        trips, "payment_type", codes, "payment_type_description"
    )


def lookup_stored_flag(trips: DataFrame, codes: DataFrame) -> DataFrame:
    """Add ``stored_flag_description``. Matching is case- and whitespace-sensitive."""
    return _join_code_description(
        trips, "stored_flag", codes, "stored_flag_description", key="flag"
    )


def _join_code_description(
    trips: DataFrame,
    foreign_key: str,
    codes: DataFrame,
    label_column: str,
    key: str = "id",
) -> DataFrame:
    return join_dimension(
        trips, foreign_key, codes, key, {label_column: "description"}, NO_MATCH
    )


def lookup_pickup_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the four ``pickup_`` labels from the enriched zones."""
    return join_dimension(
        trips, "meter_on_zone_id", zones, "location_id", PICKUP_LABELS, NO_ZONE_MATCH
    )


def lookup_dropoff_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the four ``dropoff_`` labels from the enriched zones."""
    return join_dimension(
        trips, "meter_off_zone_id", zones, "location_id", DROPOFF_LABELS, NO_ZONE_MATCH
    )


def label_billing_codes(trips: DataFrame, lookups: Lookups) -> DataFrame:
    """Override the rate code, then add the vendor, rate code and payment type labels."""
    return (
        trips.transform(override_rate_code)
        .transform(lookup_vendor, lookups["vendor_codes"])
        .transform(lookup_rate_code, lookups["rate_codes"])
        .transform(lookup_payment_type, lookups["payment_codes"])
    )


def trip_fact(flagged: DataFrame, lookups: Lookups) -> DataFrame:
    """Build the fact table with one row per flagged trip. The lookups must have unique keys."""
    zones = enrich_zones(lookups["zone_lookup"])
    return (
        flagged.transform(trip_duration)
        .transform(average_speed)
        .transform(label_billing_codes, lookups)
        .transform(lookup_stored_flag, lookups["store_flags"])
        .transform(lookup_pickup_zone, zones)
        .transform(lookup_dropoff_zone, zones)
        .selectExpr(*TRIP_FACT)
    )
