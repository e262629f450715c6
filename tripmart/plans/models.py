"""The twelve data models, each computed directly from the raw data."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators import cleaning, fact, flags, marts, staging
from tripmart.plans.inputs import (
    enriched_zones,
    flagged_trips,
    trips_with_pickup_zone,
    materialize_fact,
)
from tripmart.schemas import MONEY_COLUMNS
from tripmart.sources.tables import read_lookups, read_raw_trips

_BILLING_CODE_TABLES = ("vendor_codes", "rate_codes", "payment_codes")


def stage_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the column names and types of the raw records and add ``trip_id``."""
    return staging.stage_trips(read_raw_trips(spark, data_dir))


def recompute_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the recomputed total and its difference from the reported total to each staged record."""
    return staging.recompute_totals(stage_trips(spark, data_dir))


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid records, deduplicated to one per trip."""
    return cleaning.clean_trips(read_raw_trips(spark, data_dir))


def flag_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the suspicious and returned flags to the cleaned trips."""
    return flags.flag_trips(clean_trips(spark, data_dir))


def enrich_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone dimension, with a status per zone and fixed labels for the two special zones."""
    return enriched_zones(spark, data_dir)


def trip_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the fact table and return it with durations in seconds."""
    return fact.duration_in_seconds(materialize_fact(spark, data_dir))


def daily_totals_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trip counts and amounts by day and pickup zone."""
    return marts.daily_totals_by_zone(
        trips_with_pickup_zone(spark, data_dir, *MONEY_COLUMNS)
    )


def weekly_totals_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trip counts and amounts by ISO week and pickup zone."""
    return marts.weekly_totals_by_zone(
        trips_with_pickup_zone(spark, data_dir, *MONEY_COLUMNS)
    )


def totals_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate amounts by month and hour of day."""
    return marts.totals_by_hour(clean_trips(spark, data_dir))


def totals_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate amounts by month and day of week."""
    return marts.totals_by_weekday(clean_trips(spark, data_dir))


def discrepancy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize total-amount discrepancies by month, vendor, rate code and payment type."""
    code_tables = read_lookups(spark, data_dir, _BILLING_CODE_TABLES)
    return marts.discrepancy_report(
        fact.label_billing_codes(clean_trips(spark, data_dir), code_tables)
    )


def quality_flag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize suspicious and returned trips by month, vendor, rate code and payment type."""
    code_tables = read_lookups(spark, data_dir, _BILLING_CODE_TABLES)
    trips = flagged_trips(spark, data_dir, "rate_code_id")
    return marts.quality_flag_report(fact.label_billing_codes(trips, code_tables))
