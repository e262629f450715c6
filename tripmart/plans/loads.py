"""End-to-end build and load jobs, each run against an isolated warehouse.

``raw_trips`` holds the previously loaded history and ``inbox_trips`` holds the incoming
deliveries. Each query runs its job in scratch space without modifying the data directory.
"""

from contextlib import suppress
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripmart.analytics.dashboard import PANELS
from tripmart.operators.cleaning import clean_with_minimal_shuffle
from tripmart.operators.fact import duration_in_seconds, lookup_pickup_zone
from tripmart.operators.joins import union_with_source_name
from tripmart.operators.marts import daily_totals_by_zone
from tripmart.operators.zones import enrich_zones
from tripmart.plans import models
from tripmart.plans.inputs import (
    built_models,
    create_populated_warehouse,
    create_empty_warehouse,
    enriched_zones,
    latest_valid_pickup,
    materialize_fact,
)
from tripmart.quality import codes
from tripmart.schemas import CODE_TABLES, LOOKUP_TABLES, Lookups
from tripmart.sources.deliveries import read_delivery, split_deliveries
from tripmart.sources.lookup_files import load_lookups, parse_lookup, filter_unique_keys
from tripmart.sources.scratch import new_scratch_path
from tripmart.sources.stored import PartitionedTable, Version
from tripmart.sources.tables import read_lookups, read_raw_trips, read_table, table_path
from tripmart.warehouse import (
    archive,
    audit,
    backlog,
    build,
    checks,
    refresh,
    reports,
    views,
)
from tripmart.warehouse.tables import Warehouse

WITHDRAWN_DELIVERY = date(2025, 1, 1)


def _build_cleaned_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = create_empty_warehouse(spark)
    trips = clean_with_minimal_shuffle(
        read_raw_trips(spark, data_dir), warehouse.cleaned.arranged
    )
    warehouse.cleaned.replace(trips, rebalance=False)
    return warehouse


def _read_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_delivery(spark, table_path(data_dir, "inbox_trips"))


def _read_history_and_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_trips(spark, data_dir).unionByName(_read_inbox(spark, data_dir))


def _build_and_refresh_models(
    spark: SparkSession, data_dir: str, lookups: Lookups
) -> Warehouse:
    warehouse = built_models(spark, data_dir)
    _load_inbox(spark, data_dir, lookups, warehouse)
    return warehouse


def _load_inbox(
    spark: SparkSession, data_dir: str, lookups: Lookups, warehouse: Warehouse
) -> None:
    refresh.refresh_cleaned(_read_history_and_inbox(spark, data_dir), warehouse.cleaned)
    refresh.refresh_fact(warehouse.cleaned, lookups, warehouse.fact)


def full_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, publish and validate all models, and return each model's row count and revenue."""
    raw = read_raw_trips(spark, data_dir)
    lookups = read_lookups(spark, data_dir)
    return views.summarize_models(
        build.full_build(raw, lookups, create_empty_warehouse(spark)).models
    )


def monthly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly job on the inbox and return each model's row count and revenue."""
    result = build.monthly_run(
        _read_inbox(spark, data_dir),
        read_lookups(spark, data_dir),
        create_populated_warehouse(spark, data_dir),
    )
    return views.summarize_models(result.models)


def checked_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, load each delivery, then backfill and rebuild. Return the check results of every run."""
    lookups = read_lookups(spark, data_dir)
    warehouse = create_populated_warehouse(spark, data_dir)
    build.publish_and_check(warehouse.raw, lookups, warehouse)
    for _, delivery in split_deliveries(_read_inbox(spark, data_dir)):
        build.monthly_run(delivery, lookups, warehouse)
    archived_trips = archive.conform_archive(
        read_table(spark, data_dir, "archive_trips")
    ).conformed
    build.monthly_run(archived_trips, lookups, warehouse, lookback=None)
    return checks.check_log(warehouse)


def export_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the six reports, load the inbox, re-export and read the reports back from Parquet."""
    return union_with_source_name(_reexport_reports(spark, data_dir), "report")


def dashboard_from_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the inbox and compute all six dashboard panels using only the exported reports."""
    exported_reports = _reexport_reports(spark, data_dir)
    return union_with_source_name(
        {name: panel(exported_reports) for name, panel in PANELS.items()}, "panel"
    )


def _reexport_reports(spark: SparkSession, data_dir: str) -> reports.Reports:
    warehouse = built_models(spark, data_dir)
    reports.export_reports(warehouse)
    _load_inbox(spark, data_dir, read_lookups(spark, data_dir), warehouse)
    reports.export_reports(warehouse)
    return reports.read_reports(warehouse)


def withdraw_delivery(
    spark: SparkSession, data_dir: str, file_month: date = WITHDRAWN_DELIVERY
) -> DataFrame:
    """Roll back one delivery from a populated warehouse and return the deleted or changed trips."""
    warehouse = create_populated_warehouse(spark, data_dir)
    previous_version = warehouse.fact.version()
    months = refresh.withdraw_delivery(
        warehouse, read_lookups(spark, data_dir), file_month
    )
    return audit.withdrawn_trips(
        warehouse.fact.read_periods(months, previous_version),
        warehouse.fact.read_periods(months),
    )


def publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every model as a view and query the views for monthly trip counts and revenue."""
    model_dfs = views.define_models(
        read_raw_trips(spark, data_dir),
        read_lookups(spark, data_dir),
        cleaned=models.clean_trips(spark, data_dir),
        fact=materialize_fact(spark, data_dir),
    )
    views.publish_views(model_dfs)
    return views.reconcile_views(spark)


def append_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each inbox delivery to the stored history and return the resulting raw table."""
    inbox = _read_inbox(spark, data_dir)
    raw_table = create_empty_warehouse(spark).raw
    raw_table.append(read_raw_trips(spark, data_dir))
    for _, delivery in split_deliveries(inbox):
        raw_table.append(delivery)
    return raw_table.read()


def refresh_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned table after one incremental load of the inbox."""
    cleaned_table = _build_cleaned_warehouse(spark, data_dir).cleaned
    refresh.refresh_cleaned(_read_history_and_inbox(spark, data_dir), cleaned_table)
    return cleaned_table.read()


def refresh_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after one incremental load of the inbox."""
    warehouse = _build_and_refresh_models(
        spark, data_dir, read_lookups(spark, data_dir)
    )
    return duration_in_seconds(warehouse.fact.read())


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the inbox incrementally, run a full refresh and return the trips the incremental load missed."""
    lookups = read_lookups(spark, data_dir)
    warehouse = _build_and_refresh_models(spark, data_dir, lookups)
    incremental_fact = warehouse.fact.read()
    refresh.full_refresh(_read_history_and_inbox(spark, data_dir), lookups, warehouse)
    return audit.fact_changes(incremental_fact, warehouse.fact.read())


def rebuild_touched_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the months affected by the inbox, capturing all late-arriving rows. Return a monthly summary."""
    warehouse = create_populated_warehouse(spark, data_dir)
    months = warehouse.raw.append(_read_inbox(spark, data_dir), rebalance=False)
    refresh.rebuild_cleaned_months(warehouse, months)
    refresh.rebuild_fact_months(warehouse, read_lookups(spark, data_dir), months)
    return audit.stored_months(warehouse)


class _FailBeforeCommitTable(PartitionedTable):
    """A table that simulates a failure after all data files are written but before the commit."""

    def commit(self, version: Version) -> None:
        raise InterruptedError(
            f"stopped before version {version.number} of {self.path}"
        )


def resume_failed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject a failure into the fact table update, retry the load and summarize the recovered tables.

    A warehouse object holds only paths, so the retry relies solely on persisted state.
    """
    lookups = read_lookups(spark, data_dir)
    warehouse = create_populated_warehouse(spark, data_dir)
    warehouse.raw.append(_read_inbox(spark, data_dir), rebalance=False)
    with suppress(InterruptedError):
        failing_warehouse = replace(
            warehouse, fact=_FailBeforeCommitTable(**vars(warehouse.fact))
        )
        refresh.incremental_refresh(failing_warehouse, lookups)
    refresh.incremental_refresh(warehouse, lookups)
    return audit.stored_months(warehouse)


def upsert_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the cleaned inbox into the cleaned table and return every trip with its upsert outcome."""
    cleaned_table = _build_cleaned_warehouse(spark, data_dir).cleaned
    existing_trips = cleaned_table.read()
    batch = clean_with_minimal_shuffle(
        _read_inbox(spark, data_dir), cleaned_table.arranged
    )
    return audit.upsert_outcomes(
        existing_trips, cleaned_table.upsert(batch, ["trip_id"], rebalance=False)
    )


def lookback_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what lookback windows of 7 to 90 days would reprocess, capture and miss in an inbox load."""
    watermark = latest_valid_pickup(spark, data_dir)
    inbox = read_table(spark, data_dir, "inbox_trips")
    return backlog.evaluate_lookback_windows(
        read_raw_trips(spark, data_dir), inbox, watermark
    )


def replay_monthly_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the history into an empty warehouse one delivery at a time and return the load log."""
    return backlog.load_backlog(
        read_raw_trips(spark, data_dir), create_empty_warehouse(spark)
    )


def capped_mark_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the inbox one delivery at a time with a capped high-water mark and return the load log."""
    warehouse = _build_cleaned_warehouse(spark, data_dir)
    warehouse.raw.append(read_raw_trips(spark, data_dir), rebalance=False)
    return backlog.load_backlog(_read_inbox(spark, data_dir), warehouse, cap_mark=True)


def refresh_with_new_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the inbox with the next zone file and return the fact table's pickup labels, flagging stale ones."""
    lookups = _lookups_with_next_zones(spark, data_dir)
    warehouse = _build_and_refresh_models(spark, data_dir, lookups)
    return audit.pickup_label_ages(
        warehouse.fact.read(), enrich_zones(lookups["zone_lookup"])
    )


def relabel_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relabel all trips, regardless of age, from the next zone file and return the fact table."""
    fact_table = built_models(spark, data_dir).fact
    refresh.relabel_fact(fact_table, _lookups_with_next_zones(spark, data_dir))
    return duration_in_seconds(fact_table.read())


def _lookups_with_next_zones(spark: SparkSession, data_dir: str) -> Lookups:
    next_zones = filter_unique_keys(load_zone_file(spark, data_dir), "zone_lookup")
    return read_lookups(spark, data_dir) | {"zone_lookup": next_zones}


def backfill_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the archived deliveries and summarize the changes per month."""
    warehouse = _build_cleaned_warehouse(spark, data_dir)
    warehouse.raw.append(read_raw_trips(spark, data_dir))
    archived_trips = read_table(spark, data_dir, "archive_trips")
    return archive.backfill_archive(
        archived_trips, warehouse, new_scratch_path(spark, "quarantine")
    ).summary


def refresh_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return a materialized daily report after one incremental load of the inbox."""
    zones = enriched_zones(spark, data_dir)
    cleaned_table = _build_cleaned_warehouse(spark, data_dir).cleaned
    initial_totals = daily_totals_by_zone(
        lookup_pickup_zone(cleaned_table.read(), zones)
    )
    report_table = PartitionedTable(
        spark, new_scratch_path(spark, "daily"), dict(initial_totals.dtypes), "date"
    )
    report_table.replace(initial_totals)

    load_result = refresh.refresh_cleaned(
        _read_history_and_inbox(spark, data_dir), cleaned_table
    )
    refresh.refresh_daily_report(cleaned_table, zones, report_table, load_result.mark)
    return report_table.read()


def load_zone_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the next version of the zone lookup, quarantine invalid lines and return the valid records."""
    return _load_next_lookup_version(spark, data_dir, "zone_lookup")["zone_lookup"]


def load_code_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the next version of the code tables, quarantine invalid lines and return the valid records."""
    return codes.union_code_tables(
        _load_next_lookup_version(spark, data_dir, *CODE_TABLES)
    )


def lookup_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the current and next lookup versions and count the raw rows that use each changed key."""
    lines = read_table(spark, data_dir, "lookup_lines")
    next_lookups = {name: parse_lookup(lines, name).records for name in LOOKUP_TABLES}
    return codes.diff_lookups(
        read_lookups(spark, data_dir), next_lookups, read_raw_trips(spark, data_dir)
    )


def _load_next_lookup_version(
    spark: SparkSession, data_dir: str, *table_names: str
) -> Lookups:
    output_dir = new_scratch_path(spark, "lookups")
    load_lookups(read_table(spark, data_dir, "lookup_lines"), table_names, output_dir)
    return read_lookups(spark, output_dir, table_names)
