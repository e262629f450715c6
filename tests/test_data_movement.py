"""Tests for the bytes shuffled and written by loads. Shuffling a full trip row once costs about 60 bytes."""

from contextlib import contextmanager
from datetime import date
from pathlib import Path

import pytest

from tests.builders import after, lookups, raw, rows, table, trip, values, write_parquet
from tests.compare import assert_same_rows
from tests.test_execution_plans import get_sql_executions
from tripmart.operators import sieve
from tripmart.operators.cleaning import clean_with_minimal_shuffle, clean_trips
from tripmart.operators.flags import flag_with_minimal_shuffle, flag_trips
from tripmart.operators.incremental import diff_snapshots
from tripmart.quality.checks import check_unique
from tripmart.sources.tables import read_trips
from tripmart.warehouse import backlog, refresh

TRIP_COUNT = 20_000
MARCH = date(2025, 3, 1)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write one delivery of distinct synthetic trips and return its directory."""
    records = [
        trip(
            after(seconds=37 * n),
            seconds=600 + n % 977,
            fare=5 + n % 9973 / 100,
            trip_distance=1 + n % 701 / 100,
        )
        for n in range(TRIP_COUNT)
    ]
    return str(
        Path(
            write_parquet(
                tmp_path_factory.mktemp("delivery") / "trips.parquet", records
            )
        ).parent
    )


@pytest.fixture
def history(spark, folder):
    return read_trips(spark, folder)


@pytest.fixture
def built(spark, history, warehouse):
    warehouse.raw.append(history)
    refresh.full_refresh(history, lookups(spark), warehouse)
    return warehouse


def shuffle_write_bytes(spark):
    sc = spark.sparkContext._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    return sc.statusStore().executorSummary("driver").totalShuffleWrite()


@contextmanager
def shuffling_under(spark, bytes_per_trip):
    bytes_before = shuffle_write_bytes(spark)
    yield
    assert 0 < (shuffle_write_bytes(spark) - bytes_before) / TRIP_COUNT < bytes_per_trip


def test_full_refresh_avoids_full_row_shuffle_and_writes_compact_files(
    spark, history, warehouse
):
    with shuffling_under(spark, 20):
        refresh.full_refresh(history, lookups(spark), warehouse)
    assert warehouse.fact.read().count() == TRIP_COUNT
    assert (
        sum(
            file.stat().st_size
            for file in Path(warehouse.cleaned.path).rglob("*.parquet")
        )
        < 40 * TRIP_COUNT
    )


@pytest.mark.parametrize("is_full", [False, True])
def test_minimal_shuffle_cleaning_and_flagging_are_exact_regardless_of_prefilter_saturation(
    spark, warehouse, monkeypatch, is_full
):
    if is_full:
        monkeypatch.setattr(sieve, "_BITS", "0L")
    fares_by_ride = [
        [10.0],
        [10.0, -10.0],
        [0.0, 0.0],
        [10.0, -10.0, 5.0],
        [10.0, -10.0, None],
        [-10.0],
        [None],
    ]
    records = [
        trip(after(hours=hour), fare=fare, total_amount=float(n), vendorid=vendor)
        for vendor in (1, None)
        for hour, fares in enumerate(fares_by_ride)
        for n, fare in enumerate(fares)
    ]
    raw_df = raw(
        spark,
        *records,
        *(record | {"trip_distance": 3.0} for record in records[::2]),
        trip(None),
    )
    partition_fn = warehouse.cleaned.arranged
    warehouse.cleaned.replace(
        clean_with_minimal_shuffle(raw_df, partition_fn), rebalance=False
    )
    assert_same_rows(
        flag_with_minimal_shuffle(warehouse.cleaned.read(), partition_fn),
        flag_trips(clean_trips(raw_df)),
    )


def test_snapshot_diff_uses_full_join_semantics_for_duplicate_and_null_keys(spark):
    snapshot_df = table(
        spark,
        [(1, 1), (1, 2), (2, 1), (2, 1), (None, 1)],
        {"id": "bigint", "shown": "bigint"},
    )
    changes_df = diff_snapshots(snapshot_df, snapshot_df, ["shown"], key="id")
    assert rows(changes_df, "id", "change") == [
        (None, "added"),
        (None, "removed"),
        (1, "changed"),
        (1, "changed"),
    ]


def test_month_rebuild_avoids_full_row_shuffle(spark, history, warehouse):
    months = warehouse.raw.append(history)
    with shuffling_under(spark, 20):
        refresh.rebuild_cleaned_months(warehouse, months)
        refresh.rebuild_fact_months(warehouse, lookups(spark), months)
    assert warehouse.fact.read().count() == TRIP_COUNT


def test_resuming_interrupted_load_avoids_full_row_shuffle(spark, history, warehouse):
    warehouse.raw.append(history)
    refresh.refresh_cleaned(warehouse.raw, warehouse.cleaned)
    with shuffling_under(spark, 70):
        refresh.incremental_refresh(warehouse, lookups(spark))
    assert warehouse.fact.read().count() == TRIP_COUNT


def test_initial_fact_load_shuffles_only_reversal_candidates(spark, history, warehouse):
    warehouse.cleaned.replace(
        clean_trips(history.union(raw(spark, trip(seconds=600, fare=-5.0))))
    )
    with shuffling_under(spark, 1):
        refresh.refresh_fact(warehouse.cleaned, lookups(spark), warehouse.fact)
    assert values(warehouse.fact.read().filter("is_returned"), "fare_amount") == [-5, 5]


def test_only_partitions_with_different_files_count_as_changed(spark, warehouse):
    warehouse.raw.append(
        raw(spark, *(trip(after(days=days)) for days in (-60, -30, 0)))
    )
    previous_version = warehouse.raw.version()
    warehouse.raw.replace_periods(
        raw(spark, trip(), trip(after(days=30))), [202502, 202503, 202504]
    )
    assert warehouse.raw.periods_changed_since(previous_version) == {
        202502,
        202503,
        202504,
    }


def test_fact_refresh_with_updated_lookups_avoids_full_row_shuffle(spark, built):
    with shuffling_under(spark, 55):
        refresh.refresh_fact(
            built.cleaned, lookups(spark, vendor_codes=[(1, "Renamed")]), built.fact
        )
    assert built.fact.read().filter("vendor_name = 'Renamed'").count() == TRIP_COUNT


def test_relabel_fact_avoids_sort_and_restores_session_config(spark, built):
    previous_executions = get_sql_executions(spark)
    original_max_writers = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    refresh.relabel_fact(built.fact, lookups(spark))
    plans = "".join(
        execution.physicalPlanDescription()
        for i, execution in get_sql_executions(spark).items()
        if i not in previous_executions
    )
    assert "WriteFiles" in plans and "Sort" not in plans
    assert (
        spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
        == original_max_writers
    )


def test_backlog_load_avoids_full_row_shuffle(spark, history, warehouse):
    with shuffling_under(spark, 20):
        assert rows(
            backlog.load_backlog(history, warehouse), "file_month", "stored_rows"
        ) == [(MARCH, TRIP_COUNT)]


def test_load_with_capped_watermark_avoids_full_row_shuffle(spark, history, warehouse):
    backlog.load_backlog(raw(spark, trip(after(days=900))), warehouse)
    with shuffling_under(spark, 20):
        assert values(
            backlog.load_backlog(history, warehouse, cap_mark=True), "inserted_rows"
        ) == [TRIP_COUNT]


def test_snapshot_diff_is_exact_when_all_key_hashes_collide(spark, monkeypatch):
    monkeypatch.setattr(sieve, "_HASH_MASK", 0)
    snapshots = [(1, 1), (2, 1), (3, 1)], [(2, 1), (3, 2), (4, 1)]
    changes_df = diff_snapshots(
        *(
            table(spark, snapshot, {"id": "bigint", "n": "bigint"})
            for snapshot in snapshots
        ),
        ["n"],
        key="id",
    )
    assert rows(changes_df, "id", "change") == [
        (1, "removed"),
        (3, "changed"),
        (4, "added"),
    ]


def test_fact_refresh_avoids_key_shuffle_for_trips_newer_than_existing_rows(
    spark, history, warehouse
):
    refresh.full_refresh(
        raw(spark, trip(seconds=600, fare=5.0)), lookups(spark), warehouse
    )
    warehouse.cleaned.replace(clean_trips(history))
    with shuffling_under(spark, 1):
        refresh.refresh_fact(warehouse.cleaned, lookups(spark), warehouse.fact)
    assert warehouse.fact.read().count() == TRIP_COUNT
