"""Data quality reports, quality gates and data profiling."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators.marts import report_totals, reports_from_totals
from tripmart.plans import models
from tripmart.plans.inputs import built_models, create_empty_warehouse, materialize_fact
from tripmart.quality import codes, freshness, profiling, screening
from tripmart.quality.report import quality_report
from tripmart.quality.suites import (
    USAGE_CHECK_COLUMNS,
    LOOKUP_TABLE_BY_COLUMN,
    MODEL_SUITES,
    lookup_suites,
    source_checks,
)
from tripmart.sources.scratch import materialize, new_scratch_path
from tripmart.sources.tables import read_lookups, read_raw_trips, read_table
from tripmart.warehouse.checks import assert_recent
from tripmart.warehouse.views import define_models

SCHEDULED_RUNS = tuple(datetime(2025, month, 1, 8) for month in (5, 6, 7))


def source_freshness(
    spark: SparkSession, data_dir: str, as_of: Sequence[datetime] = SCHEDULED_RUNS
) -> DataFrame:
    """Report the freshness of the raw table at each scheduled run."""
    return freshness.source_freshness(read_raw_trips(spark, data_dir), as_of)


def source_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of the 34 checks on the raw trips."""
    checks = source_checks(read_lookups(spark, data_dir))
    report = quality_report(
        {"raw_trips": read_raw_trips(spark, data_dir)}, {"raw_trips": checks}
    )
    return report.drop("table_name", "checked_rows")


def delivery_check_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the failed source checks per delivery, to show when a defect began and ended."""
    checks = source_checks(read_lookups(spark, data_dir))
    return screening.failures_by_delivery(read_raw_trips(spark, data_dir), checks)


def lookup_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of the 16 checks on the zone lookup and the code tables."""
    suites = lookup_suites(read_raw_trips(spark, data_dir))
    return quality_report(read_lookups(spark, data_dir), suites).drop("checked_rows")


def model_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of the 38 checks on the built models."""
    fact = materialize_fact(spark, data_dir)
    model_dfs = define_models(
        read_raw_trips(spark, data_dir),
        read_lookups(spark, data_dir),
        cleaned=models.clean_trips(spark, data_dir),
        fact=fact,
        reports=reports_from_totals(materialize(report_totals(fact), "totals")),
    )
    report = quality_report(model_dfs, MODEL_SUITES)
    return report.withColumnsRenamed(
        {"table_name": "model", "checked_rows": "model_rows"}
    )


def recent_assertions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the models from the full history and run the five assertions on their last 35 days."""
    report = assert_recent(
        read_raw_trips(spark, data_dir), built_models(spark, data_dir)
    )
    return report.selectExpr(
        "check_name", "checked_rows AS recent_rows", "violations", "status"
    )


def delivery_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deliveries that pass all checks into a raw table, quarantine the rest and return each one's status."""
    trips = read_raw_trips(spark, data_dir).unionByName(
        read_table(spark, data_dir, "inbox_trips")
    )
    checks = source_checks(read_lookups(spark, data_dir))
    quarantine_dir = new_scratch_path(spark, "blocked")
    return screening.gate_deliveries(
        trips, checks, create_empty_warehouse(spark).raw, quarantine_dir
    )


def quarantine_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw trips into valid and quarantined rows, and return the latter with their failed checks."""
    checks = source_checks(read_lookups(spark, data_dir))
    output_dir = new_scratch_path(spark, "screened")
    return screening.quarantine_rows(
        read_raw_trips(spark, data_dir), checks, output_dir
    )


def unaccepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each code outside the documented accepted values."""
    return codes.find_unaccepted_values(read_raw_trips(spark, data_dir))


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes and zones referenced by trips but missing from the lookup tables."""
    return codes.find_orphan_keys(
        read_raw_trips(spark, data_dir), read_lookups(spark, data_dir)
    )


def unused_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vendors, rate codes and store flags that no raw trip uses."""
    code_tables = read_lookups(
        spark,
        data_dir,
        [LOOKUP_TABLE_BY_COLUMN[column] for column in USAGE_CHECK_COLUMNS],
    )
    return codes.find_unused_codes(read_raw_trips(spark, data_dir), code_tables)


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values and numeric ranges per column and delivery."""
    return profiling.column_profile(read_raw_trips(spark, data_dir))


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each inbox delivery's code and zone distributions from the history."""
    inbox = read_table(spark, data_dir, "inbox_trips")
    return profiling.delivery_drift(inbox, read_raw_trips(spark, data_dir))


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-delivery and cumulative distinct trip counts."""
    return profiling.approx_distinct_trips(read_raw_trips(spark, data_dir))
