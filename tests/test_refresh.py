from datetime import date, datetime

from tests.builders import lookups, raw, rows, table, trip, values
from tests.compare import assert_same_rows
from tripmart.operators.cleaning import clean_trips
from tripmart.operators.incremental import (
    diff_snapshots,
    lookback_start,
    filter_recent_days,
)
from tripmart.operators.staging import stage_trips
from tripmart.warehouse import refresh
from tripmart.warehouse.backlog import evaluate_lookback_windows
from tripmart.warehouse.refresh import Lookback

WATERMARK = datetime(2025, 3, 10, 14)
JUST_INSIDE = datetime(2025, 2, 4)
JUST_OUTSIDE = datetime(2025, 2, 3, 23)


def test_lookback_excludes_boundary_day_unless_watermark_is_midnight():
    assert lookback_start(WATERMARK) == date(2025, 2, 4)
    assert lookback_start(datetime(2025, 3, 10)) == date(2025, 2, 3)
    assert lookback_start(datetime(1, 1, 2, 3)) == date.min
    assert lookback_start(None) is None


def test_filter_recent_days_includes_boundary_day(spark):
    pickups = [WATERMARK, datetime(2025, 2, 3), datetime(2025, 2, 2, 23, 59), None]
    staged_df = stage_trips(raw(spark, *map(trip, pickups)))
    assert values(filter_recent_days(staged_df), "meter_on") == [
        datetime(2025, 2, 3),
        WATERMARK,
    ]
    assert filter_recent_days(staged_df.filter("meter_on IS NULL")).isEmpty()


def test_refresh_loads_late_rows_within_lookback_and_rebuild_backfills_older_rows(
    spark, warehouse
):
    old_ts = datetime(2025, 2, 1)
    charge_ts = datetime(2025, 3, 1)
    reversal_ts = datetime(2025, 3, 2)
    warehouse.raw.append(
        raw(
            spark,
            *map(trip, [old_ts, charge_ts, reversal_ts, WATERMARK]),
            trip(reversal_ts, fare=-10.0)
        )
    )
    refresh.incremental_refresh(warehouse, lookups(spark))

    late_trips = [
        trip(JUST_INSIDE),
        trip(JUST_OUTSIDE),
        trip(WATERMARK, trip_distance=3.0),
    ]
    months = warehouse.raw.append(
        raw(
            spark,
            *late_trips,
            trip(charge_ts, fare=-10.0),
            trip(reversal_ts, fare=12.0)
        )
    )
    updated_lookups = lookups(spark, vendor_codes=[(1, "Renamed")])
    refresh.incremental_refresh(warehouse, updated_lookups)
    assert rows(
        warehouse.fact.read(), "meter_on", "trip_distance", "is_returned", "vendor_name"
    ) == [
        (old_ts, 2, False, "First Meters"),
        (JUST_INSIDE, 2, False, "Renamed"),
        *[(charge_ts, 2, True, "Renamed")] * 2,
        *[(reversal_ts, 2, False, "Renamed")] * 3,
        (WATERMARK, 3, False, "Renamed"),
    ]

    snapshot_df = warehouse.fact.read()
    refresh.incremental_refresh(warehouse, updated_lookups)
    assert_same_rows(warehouse.fact.read(), snapshot_df)

    refresh.rebuild_cleaned_months(warehouse, months)
    refresh.rebuild_fact_months(warehouse, updated_lookups, months)
    changes_df = diff_snapshots(snapshot_df, warehouse.fact.read(), ["meter_on"])
    assert rows(changes_df, "new.meter_on", "change") == [
        (old_ts, "changed"),
        (JUST_OUTSIDE, "added"),
    ]


def test_diff_snapshots_detects_value_moved_between_columns(spark):
    schema = dict.fromkeys(["id", "shown", "a", "b"], "bigint")
    before_df = table(
        spark,
        [(1, None, None, None), (2, None, 7, None), (3, None, None, None)],
        schema,
    )
    after_df = table(
        spark,
        [(1, None, None, None), (2, None, None, 7), (4, None, None, None)],
        schema,
    )
    changes_df = diff_snapshots(before_df, after_df, ["shown"], key="id")
    assert rows(changes_df, "id", "change") == [
        (2, "changed"),
        (3, "removed"),
        (4, "added"),
    ]


def test_refresh_of_empty_table_loads_all_rows(spark, warehouse):
    warehouse.cleaned.replace(clean_trips(raw(spark)))
    load = refresh.refresh_cleaned(
        raw(spark, trip(WATERMARK), trip(datetime(2004, 1, 1))), warehouse.cleaned
    )
    assert load.mark is None
    assert warehouse.cleaned.read().count() == 2


def test_future_dated_trip_stalls_loads_unless_watermark_is_capped(spark, warehouse):
    future_ts = datetime(2090, 1, 1)
    refresh.refresh_cleaned(raw(spark, trip(future_ts)), warehouse.cleaned)
    raw_df = raw(spark, trip(future_ts), trip(WATERMARK))

    refresh.refresh_cleaned(raw_df, warehouse.cleaned)
    assert values(warehouse.cleaned.read(), "meter_on") == [future_ts]
    refresh.refresh_cleaned(
        raw_df, warehouse.cleaned, Lookback(cap=datetime(2025, 4, 1))
    )
    assert values(warehouse.cleaned.read(), "meter_on") == [WATERMARK, future_ts]


def test_lookback_without_watermark_includes_all_timestamped_rows(spark):
    stored_df = raw(spark, trip(seconds=0), trip(None))
    incoming_df = raw(spark, trip(JUST_OUTSIDE), trip(None))
    assert rows(evaluate_lookback_windows(stored_df, incoming_df, None, [7])) == [
        (7, None, None, 1, 1, 0)
    ]
