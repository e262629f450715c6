import hashlib
import random
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from tests.builders import after, raw, rows, trip, values
from tests.compare import assert_same_rows
from tripmart.operators.cleaning import (
    clean_trips,
    filter_distance,
    filter_speed,
    filter_valid_trips,
)
from tripmart.operators.staging import recompute_totals, stage_trips
from tripmart.schemas import CLEANED_TRIPS, STAGED_TRIPS


def test_models_match_declared_schemas(spark):
    assert stage_trips(raw(spark)).dtypes == list(STAGED_TRIPS.items())
    assert clean_trips(raw(spark)).dtypes == list(CLEANED_TRIPS.items())


def test_staging_and_cleaning_hash_unrounded_total_into_trip_id(spark):
    raw_df = raw(spark, trip(vendorid=None, total_amount=10.004))
    expected = [
        hashlib.md5(b"-2025-03-10 12:00:00-2025-03-10 12:10:00-1-2-10.004").hexdigest()
    ]
    assert values(stage_trips(raw_df), "trip_id") == expected
    assert values(clean_trips(raw_df), "trip_id") == expected


def test_null_charges_count_as_zero_and_null_total_gives_null_discrepancy(spark):
    null_charges = {
        name: None for name, value in trip(fare=0.0).items() if value == 0.0
    }
    raw_df = raw(
        spark,
        trip(**null_charges | {"total_amount": 5.0}),
        trip(tip_amount=1.5, total_amount=None),
    )
    totals = rows(
        recompute_totals(stage_trips(raw_df)),
        "calculated_total_amount",
        "payment_discrepancy",
    )
    assert totals == [(0, 5), (Decimal("11.5"), None)]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "record", [trip(passenger_count=40000), trip(fare=999999.0, tip_amount=1.0)]
)
def test_overflow_fails_job(spark, configure, ansi, record):
    configure("spark.sql.ansi.enabled", ansi)
    with pytest.raises(SparkRuntimeException, match="overflows"):
        recompute_totals(stage_trips(raw(spark, record))).collect()


@pytest.mark.parametrize(
    ("record", "is_valid"),
    [
        (trip(), True),
        (trip(seconds=0), False),
        (trip(seconds=-60), False),
        (trip(seconds=None), False),
        (trip(on=None), False),
        (trip(seconds=0.5, trip_distance=0.01), False),
        (trip(trip_distance=0.004), False),
        (trip(trip_distance=0.005), True),
        (trip(trip_distance=None), False),
        (trip(seconds=36000, trip_distance=499.99), True),
        (trip(seconds=36000, trip_distance=499.996), False),
        (trip(seconds=3600, trip_distance=100.0), False),
        (trip(seconds=63, trip_distance=1.75), True),
    ],
)
def test_trip_validation_at_boundary_values(spark, record, is_valid):
    assert (
        len(filter_valid_trips(stage_trips(raw(spark, record))).collect()) == is_valid
    )


def test_filter_thresholds_are_configurable(spark):
    staged_df = stage_trips(
        raw(spark, *(trip(trip_distance=miles) for miles in (1.0, 2.0, 3.0)))
    )
    assert values(filter_distance(staged_df, low=1, high=3), "trip_distance") == [2]
    assert values(filter_speed(staged_df, max_mph=12), "trip_distance") == [1]


def test_deduplication_keeps_longest_valid_distance(spark):
    duplicates_df = raw(
        spark, *(trip(trip_distance=miles) for miles in (2.0, 600.0, 3.0, 3.0))
    )
    assert values(clean_trips(duplicates_df), "trip_distance") == [3]


def test_deduplication_breaks_ties_ascending_with_nulls_last(spark):
    duplicates_df = raw(
        spark,
        trip(passenger_count=None),
        trip(passenger_count=2, store_and_fwd_flag="n"),
        trip(passenger_count=2, store_and_fwd_flag="Y", cbd_congestion_fee=0.75),
        trip(passenger_count=2, store_and_fwd_flag="Y", cbd_congestion_fee=0.5),
    )
    deduplicated_rows = rows(
        clean_trips(duplicates_df),
        "passenger_count",
        "stored_flag",
        "cbd_congestion_fee",
    )
    assert deduplicated_rows == [(2, "Y", Decimal("0.5"))]


@pytest.mark.parametrize("columns", [["trip_id"], list(CLEANED_TRIPS)])
def test_trips_with_different_totals_are_not_duplicates(spark, columns):
    raw_df = raw(
        spark,
        *(trip(total_amount=total) for total in (0.0, -0.0, 0.001, None, None, 0.0))
    )
    trip_ids = values(clean_trips(raw_df, columns), "trip_id")
    assert len(trip_ids) == len(set(trip_ids)) == 4


@pytest.mark.parametrize(
    "columns", [["meter_on"], ["trip_id", "payment_type"], ["tip_amount", "vendor_id"]]
)
def test_column_pruning_preserves_values(spark, columns):
    choice = random.Random(1).choice
    duplicates = [
        trip(
            after(hours=choice(range(20))),
            trip_distance=choice([2.0, 3.0]),
            passenger_count=choice([1, None]),
            payment_type=choice([1, 2, None]),
            tip_amount=choice([0.0, 1.0, None]),
            airport_fee=choice([0.0, 1.75]),
        )
        for _ in range(150)
    ]
    raw_df = raw(spark, *duplicates)
    assert_same_rows(clean_trips(raw_df, columns), clean_trips(raw_df).select(*columns))
