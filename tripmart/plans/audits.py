"""Audit queries for raw records and the billing of cleaned trips."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.analytics import billing, records, resubmissions
from tripmart.functions.expressions import with_columns
from tripmart.operators import flags
from tripmart.operators.cleaning import clean_trips_with_arrival
from tripmart.operators.staging import stage_trips
from tripmart.plans import models
from tripmart.plans.inputs import cleaned_trips, flagged_trips
from tripmart.schemas import RIDE, ROUTE
from tripmart.sources.scratch import materialize
from tripmart.sources.tables import ROW_ID_COLUMNS, read_raw_trips


def latest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five raw records with the latest pickup times, to check load progress."""
    return records.latest_trips(read_raw_trips(spark, data_dir))


def suspicious_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw records matching each suspicious-trip rule, per vendor."""
    return records.suspicious_reasons(models.stage_trips(spark, data_dir))


def duplicate_trip_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trip IDs and report how their records differ."""
    staged = stage_trips(read_raw_trips(spark, data_dir), carry=["file_month"])
    return records.duplicate_trip_ids(staged)


def recent_speed_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw records from the last 35 days with an impossible speed."""
    return records.recent_speed_violations(models.stage_trips(spark, data_dir))


def recent_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw records from the last 35 days whose reported and recomputed totals differ."""
    return records.recent_total_mismatches(models.recompute_totals(spark, data_dir))


def rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the records dropped by cleaning to a quarantine directory, with the rejection reason."""
    trips_with_row_ids = with_columns(read_raw_trips(spark, data_dir), **ROW_ID_COLUMNS)
    return materialize(
        records.rejected_trips(trips_with_row_ids, list(ROW_ID_COLUMNS)), "quarantine"
    )


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records dropped at each cleaning step and those retained, per month and vendor."""
    return records.cleaning_funnel(models.stage_trips(spark, data_dir))


def vendor_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than two hours in which a vendor reported no pickups."""
    return records.vendor_feed_gaps(models.stage_trips(spark, data_dir))


def reversal_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each charge-and-reversal pair with its net amount."""
    return flags.find_reversal_groups(
        cleaned_trips(spark, data_dir, *RIDE, "fare_amount", "total_amount")
    )


def repeated_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rides that are still counted more than once after deduplication."""
    return billing.duplicate_rides(
        cleaned_trips(spark, data_dir, *RIDE, "total_amount")
    )


def settled_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ride with its final charge after corrections and refunds."""
    columns = ["trip_id", *RIDE, "fare_amount", "total_amount"]
    return billing.settled_rides(
        clean_trips_with_arrival(read_raw_trips(spark, data_dir), columns)
    )


def resubmission_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate records of a ride whose timestamps shifted by seconds across retries."""
    return resubmissions.resubmission_clusters(
        cleaned_trips(spark, data_dir, "trip_id", *RIDE)
    )


def discrepancy_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each vendor's total-amount discrepancies by likely cause."""
    return billing.discrepancy_causes(models.clean_trips(spark, data_dir))


def discrepancy_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vendor's daily discrepancy rate and flag spikes relative to the preceding weeks."""
    return billing.discrepancy_spikes(models.clean_trips(spark, data_dir))


def unmatched_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match negative fares missed by the reversal rule to their likely original charge."""
    return billing.unmatched_refunds(flagged_trips(spark, data_dir, "trip_id"))


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fares that are outliers for their route."""
    return billing.fare_outliers(
        cleaned_trips(spark, data_dir, "trip_id", *ROUTE, "fare_amount")
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic weighted sample of trips for manual audit."""
    return billing.audit_sample(models.flag_trips(spark, data_dir))
