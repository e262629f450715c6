"""Tests for the physical plan properties that jobs need in order to scale."""

import re
from contextlib import redirect_stdout
from datetime import datetime
from io import StringIO

import pytest

from tripmart.operators.flags import flag_reversals
from tripmart.operators.incremental import filter_lookback_window, exclude_batch_keys
from tripmart.operators.joins import broadcast_if_small
from tripmart.plans import audits, dashboard, loads, models, quality, traffic
from tripmart.plans.inputs import cleaned_trips
from tripmart.sources.tables import read_lookups, read_raw_trips, read_table
from tripmart.warehouse.refresh import build_fact_rows


def explain_plan(df):
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def explain_final_plan(df):
    df.collect()
    return explain_plan(df).split("== Initial Plan ==")[0]


def count_shuffles(plan):
    return len(re.findall(r"[-:] Exchange \(", plan))


@pytest.mark.parametrize(
    ("query", "most_shuffles"),
    [
        (models.recompute_totals, 0),
        (audits.latest_trips, 0),
        (models.clean_trips, 1),
        (models.daily_totals_by_zone, 2),
        (models.discrepancy_report, 2),
        (audits.vendor_feed_gaps, 2),
        (quality.raw_column_profile, 2),
        (dashboard.revenue_cube, 3),
        (traffic.peak_concurrent_trips, 5),
    ],
)
def test_queries_scan_trips_once_without_python_udfs(
    spark, small_dir, query, most_shuffles
):
    plan = explain_plan(query(spark, small_dir))
    assert plan.count("raw_trips.parquet") == 1
    assert count_shuffles(plan) <= most_shuffles
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


def test_all_source_checks_share_one_scan(spark, small_dir):
    plan = explain_plan(quality.source_quality_report(spark, small_dir))
    assert plan.count("raw_trips.parquet") == 1
    assert "SortMergeJoin" not in plan


def test_duplicates_are_dropped_before_shuffle(spark, small_dir):
    assert "row_number(), 1, Partial" in explain_plan(
        models.clean_trips(spark, small_dir)
    )


def test_flagging_reuses_cleaning_exchange(spark, small_dir):
    assert "ReusedExchange" in explain_final_plan(models.flag_trips(spark, small_dir))


def shuffled_columns(plan):
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    return [re.findall(r"(\w+)#", columns) for columns in exchange_inputs]


def test_trip_count_reads_only_key_and_distance_columns(spark, small_dir):
    plan = explain_plan(cleaned_trips(spark, small_dir, "meter_on"))
    (columns,) = re.findall(r"ReadSchema: struct<(vendorid.*)>", plan)
    assert len(columns.split(",")) == 7


def test_count_by_zone_prunes_columns_before_shuffle(spark, small_dir):
    assert (
        max(
            map(
                len,
                shuffled_columns(
                    explain_plan(dashboard.top_pickup_zones(spark, small_dir))
                ),
            )
        )
        == 6
    )


def test_fact_is_rebalanced_by_month_before_lookup_enrichment(
    spark, small_dir, warehouse
):
    plan = explain_plan(
        build_fact_rows(
            models.clean_trips(spark, small_dir),
            read_lookups(spark, small_dir),
            warehouse.fact,
        )
    )
    assert "REBALANCE_PARTITIONS_BY_COL" in plan
    assert not any(
        {"vendor_name", "pickup_zone"} & set(columns)
        for columns in shuffled_columns(plan)
    )


def get_sql_executions(spark):
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    return {
        execution.executionId(): execution
        for execution in map(executions.apply, range(executions.size()))
    }


def test_full_build_with_summary_scans_fact_at_most_four_times(
    spark, small_dir, configure
):
    # Disable AQE because adaptive plans print each scan twice.
    configure("spark.sql.adaptive.enabled", "false")
    previous_executions = get_sql_executions(spark)
    loads.full_build(spark, small_dir).collect()
    plans = "".join(
        execution.physicalPlanDescription()
        for i, execution in get_sql_executions(spark).items()
        if i not in previous_executions
    )
    scans = re.findall(
        r"Location: .*/trip_fact/data/.*\n(?:PushedFilters.*\n)?ReadSchema: struct<(.*)>",
        plans,
    )
    scans.remove(
        "meter_on:timestamp_ntz"
    )  # Exclude the scan that finds the latest date
    assert 0 < len(scans) <= 4


def test_lookback_filter_is_pushed_down_through_staging(spark, small_dir):
    lookback_df = filter_lookback_window(
        models.recompute_totals(spark, small_dir), "meter_on", datetime(2025, 3, 10, 14)
    )
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2025-02-04T00:00)" in explain_plan(
        lookback_df
    )


def test_only_small_tables_are_broadcast(spark, small_dir, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    trips_df = read_raw_trips(spark, small_dir)
    zones_df = read_table(spark, small_dir, "zone_lookup")

    def explain_join(lookup_df):
        return explain_plan(
            trips_df.join(lookup_df, trips_df.pulocationid == lookup_df.locationid)
        )

    assert "BroadcastHashJoin" in explain_join(broadcast_if_small(zones_df))
    assert "Broadcast" not in explain_join(broadcast_if_small(zones_df, max_bytes=100))


def test_trip_batch_is_never_broadcast(spark, small_dir):
    trips_df = models.stage_trips(spark, small_dir)
    assert "Broadcast" not in explain_final_plan(
        exclude_batch_keys(trips_df, trips_df.limit(10), ["trip_id"])
    )


def test_skewed_ride_key_is_split_across_tasks(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    trips_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, -1, id div 3) AS ride",
        "md5(string(id)) AS trip_id",
        "if(id % 3 = 1, 5, -5) AS fare_amount",
    )
    assert "skew=true" in explain_final_plan(flag_reversals(trips_df, keys=["ride"]))
