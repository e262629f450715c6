from datetime import datetime, timedelta
from decimal import Decimal

from tests.builders import after, collect_values, lookups, raw, rows, trip, values
from tripmart.operators import marts
from tripmart.operators.cleaning import clean_trips
from tripmart.operators.fact import (
    average_speed,
    duration_in_seconds,
    trip_duration,
    trip_fact,
)
from tripmart.operators.flags import flag_trips
from tripmart.operators.staging import stage_trips
from tripmart.schemas import TRIP_FACT


def build_fact(spark, *records):
    return trip_fact(flag_trips(clean_trips(raw(spark, *records))), lookups(spark))


def test_fact_matches_declared_schema(spark):
    assert build_fact(spark).dtypes == list(TRIP_FACT.items())


def test_zone_labels_cover_special_unknown_and_unlabeled_zones(spark):
    zone_ids = (None, 1, 3, 264, 265, 999)
    fact_df = build_fact(
        spark,
        *(trip(pulocationid=zone_id, dolocationid=zone_id) for zone_id in zone_ids),
    )
    expected = [
        (None, "No zone match", "No zone match", "No zone match"),
        (1, "North", "Harbour", "Zone inside NYC"),
        (3, "No zone match", "Edge", "Zone inside NYC"),
        (264, "Unknown", "Unknown", "Zone unknown"),
        (265, "Outside of NYC", "Outside of NYC", "Zone outside NYC"),
        (999, "No zone match", "No zone match", "No zone match"),
    ]
    for prefix in ("pickup", "dropoff"):
        label_columns = [f"{prefix}_borough", f"{prefix}_zone", f"{prefix}_zone_status"]
        assert rows(fact_df, "meter_on_zone_id", *label_columns) == expected


def test_codes_are_labeled_after_rate_code_override(spark):
    fact_df = build_fact(
        spark,
        trip(vendorid=1, payment_type=0, ratecodeid=1),
        trip(vendorid=9, payment_type=5, ratecodeid=None, store_and_fwd_flag="N "),
    )
    label_columns = [
        "vendor_name",
        "rate_code_description",
        "payment_type_description",
        "stored_flag_description",
    ]
    assert rows(fact_df, "rate_code_id", *label_columns) == [
        (None, "No match", "No match", "No match", "No match"),
        (99, "First Meters", "Not reported", "Quoted", "Sent at once"),
    ]


def test_speed_is_null_for_zero_distance_or_duration(spark):
    moving_trips = [trip(seconds=63, trip_distance=1.75), trip(seconds=-700)]
    zero_length_trips = [trip(seconds=0), trip(trip_distance=0.0)]
    speeds = collect_values(
        average_speed(stage_trips(raw(spark, *moving_trips, *zero_length_trips))),
        "average_speed",
    )
    assert speeds == [100.0, -10.29, None, None]


def test_duration_is_wall_clock_time_with_fractional_seconds(spark):
    duration_df = trip_duration(
        stage_trips(raw(spark, trip(datetime(2025, 3, 9, 1, 30), seconds=7200.25)))
    )
    assert values(duration_df, "duration_time") == [timedelta(seconds=7200.25)]
    assert values(duration_in_seconds(duration_df), "duration_seconds") == [7200.25]


def test_weekly_totals_use_iso_year_and_sum_of_nulls_is_null(spark):
    fact_df = build_fact(
        spark,
        trip(datetime(2024, 12, 30)),
        trip(datetime(2025, 1, 5), airport_fee=None),
        trip(datetime(2021, 1, 3), airport_fee=None),
    )
    weekly_totals = rows(
        marts.weekly_totals_by_zone(fact_df),
        "year_week",
        "total_trips",
        "total_airport_fee",
    )
    assert weekly_totals == [(202053, 1, None), (202501, 2, 0)]


def test_null_total_counts_as_discrepancy_but_is_excluded_from_averages(spark):
    totals = (10.0, 12.25, None)
    fact_df = build_fact(
        spark,
        *(trip(after(hours=n), total_amount=total) for n, total in enumerate(totals)),
    )
    report = marts.discrepancy_report(fact_df).first()
    assert (
        report.total_trips_with_discrepancy,
        report.trips_with_discrepancy_share,
    ) == (2, 0.6667)
    assert (report.avg_total_amount, report.avg_payment_discrepancy) == (11.13, 1.13)
    assert (report.min_payment_discrepancy, report.max_payment_discrepancy) == (
        0,
        Decimal("2.25"),
    )
