"""Verify that each type of data quality check detects injected defects."""

from datetime import date, datetime

import pytest

from tests.builders import after, lookups, raw, rows, table, trip, values
from tripmart.operators.staging import recompute_totals, stage_trips
from tripmart.quality import checks, profiling, screening
from tripmart.quality.suites import MODEL_SUITES, lookup_suites, source_checks

SCHEMA = {"id": "bigint", "code": "bigint", "size": "double", "at": "timestamp_ntz"}
ROWS = [
    (1, 1, 0.0, datetime(1970, 1, 1)),
    (2, 1, -0.5, datetime(1969, 12, 31, 23, 59, 59)),
    (3, 7, float("nan"), None),
    (4, None, None, None),
    (5, None, 23.0, None),
]


@pytest.fixture(scope="module")
def sample(spark):
    return table(spark, ROWS, SCHEMA)


@pytest.mark.parametrize(
    ("check", "ids"),
    [
        (checks.check_not_null("code"), [4, 5]),
        (checks.scope_check("size > 0", checks.check_not_null("code")), [5]),
        (checks.check_accepted_values("code", [1, 2]), [3]),
        (checks.check_range("id", 2, 4), [1, 5]),
        (checks.check_not_negative("size"), [2]),
        (checks.check_not_before("at"), [2]),
    ],
)
def test_row_checks_return_violating_rows(sample, check, ids):
    assert values(check.violations(sample), "id") == ids


def test_nulls_count_as_duplicates_only_in_composite_keys(sample):
    assert rows(checks.check_unique("code").violations(sample)) == [(1, 2)]
    assert rows(checks.check_unique_combination(["code", "at"]).violations(sample)) == [
        (None, None, 2)
    ]


def test_suites_have_expected_check_counts(spark):
    assert len(source_checks(lookups(spark))) == 34
    assert sum(map(len, lookup_suites(raw(spark)).values())) == 16
    assert sum(map(len, MODEL_SUITES.values())) == 38


def test_one_invalid_row_blocks_entire_delivery(spark, warehouse, tmp_path):
    april = date(2025, 4, 1)
    quoted_fare_trip = trip(payment_type=0, passenger_count=None)
    trips_df = raw(
        spark,
        trip(),
        quoted_fare_trip,
        trip(file_month=april),
        trip(file_month=april, vendorid=9),
    )
    quarantine_path = str(tmp_path / "held")
    results_df = screening.gate_deliveries(
        trips_df, source_checks(lookups(spark)), warehouse.raw, quarantine_path
    )

    assert rows(results_df) == [
        (date(2025, 3, 1), 2, 0, 0, "accepted"),
        (april, 2, 1, 2, "blocked"),
    ]
    assert values(warehouse.raw.read(), "file_month") == [date(2025, 3, 1)] * 2
    assert rows(spark.read.parquet(quarantine_path), "file_month", "vendorid") == [
        (april, 1),
        (april, 9),
    ]


def test_rows_are_split_into_valid_and_quarantined(spark, tmp_path):
    trips_df = raw(spark, trip(), trip(vendorid=9, extra=None))
    quarantined_df = screening.quarantine_rows(
        trips_df, source_checks(lookups(spark)), str(tmp_path / "out")
    )
    expected = "extra:not_null,vendorid:accepted_values,vendorid:relationships"
    assert values(quarantined_df, "failed_checks") == [expected]
    assert values(
        spark.read.parquet(str(tmp_path / "out" / "verdict=sound")), "vendorid"
    ) == [1]


def test_column_profile_normalizes_signed_zeros_and_nans(spark):
    extras = [0.0, -0.0, float("nan"), -float("nan"), 2.5, None]
    profile_df = profiling.column_profile(
        raw(spark, *(trip(extra=extra) for extra in extras))
    )
    assert rows(profile_df.filter("column_name = 'extra'")) == [
        (date(2025, 3, 1), "extra", 6, 1, 3, 0.0, 2.5)
    ]


def test_drift_is_zero_for_identical_and_one_for_disjoint_distributions(spark):
    history_df = raw(spark, trip(vendorid=1), trip(vendorid=None))
    vendors_by_month = {4: [None, 1], 5: [1, 1], 6: [2, 7]}
    records = [
        trip(vendorid=v, file_month=date(2025, month, 1))
        for month in vendors_by_month
        for v in vendors_by_month[month]
    ]
    drift_df = profiling.delivery_drift(raw(spark, *records), history_df, ["vendorid"])
    assert rows(drift_df, "month(file_month)", "drift", "new_values") == [
        (4, 0, 0),
        (5, 0.5, 0),
        (6, 1, 2),
    ]


def test_distinct_trips_are_estimated_within_five_percent(spark):
    minutes_by_month = {
        1: range(6000),
        2: range(6000),
        3: [*range(4000, 9000), *[0] * 3000],
        4: [0],
    }
    records = [
        trip(after(minutes=minute), file_month=date(2025, month, 1))
        for month in minutes_by_month
        for minute in minutes_by_month[month]
    ]
    seen = set()
    for month, row_count, distinct_count, cumulative_count in rows(
        profiling.approx_distinct_trips(raw(spark, *records))
    ):
        pickup_minutes = minutes_by_month[month.month]
        seen.update(pickup_minutes)
        assert row_count == len(pickup_minutes)
        assert (distinct_count, cumulative_count) == pytest.approx(
            (len(set(pickup_minutes)), len(seen)), rel=0.05
        )
