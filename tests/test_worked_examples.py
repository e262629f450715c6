"""Test reports and metrics on a small trip history against hand-calculated results.

The data is synthetic. After cleaning it has six trips:

    trip  pickup                zone           vendor  total  tip  recomputed  notes
    A     Mon 2025-03-10 12:00  North/Harbour  1       12     2    12          duplicated in the source
    B     Mon 2025-03-10 13:00  North/Harbour  1       20     0    20          returned
    C     Mon 2025-03-10 13:00  North/Harbour  1       -20    0    -20         returned; arrives in April
    D     Sun 2025-03-16 12:00  South/Market   2       33     0    30          no passengers; cash
    E     Mon 2025-03-17 23:00  North/Harbour  2       18     1    19          arrives in April
    F     Fri 2025-02-28 12:00  South/Market   1       7      0    7
"""

from datetime import date, datetime

import pytest
from tests.builders import (
    LOOKUP_ROWS,
    after,
    lookups,
    raw,
    rows,
    trip,
    write_data_folder,
)
from tripmart.plans import audits, dashboard, models, quality
from tripmart.plans.inputs import built_models
from tripmart.quality.codes import diff_lookups
from tripmart.warehouse.refresh import relabel_fact

FEBRUARY = datetime(2025, 2, 1)
MARCH = datetime(2025, 3, 1)
APRIL = date(2025, 4, 1)

HISTORY = [
    *[trip(tip_amount=2.0, total_amount=12.0)] * 2,
    trip(after(hours=1), fare=20.0),
    trip(after(hours=1), fare=-20.0, file_month=APRIL),
    trip(
        after(days=6),
        fare=30.0,
        total_amount=33.0,
        pulocationid=2,
        vendorid=2,
        passenger_count=0,
        payment_type=2,
    ),
    trip(
        after(days=7, hours=11), fare=18.0, tip_amount=1.0, vendorid=2, file_month=APRIL
    ),
    trip(after(days=-10), fare=7.0, pulocationid=2),
    trip(seconds=0),
    trip(trip_distance=-1.0, file_month=APRIL),
    trip(seconds=10, vendorid=2),
]

MONTH = "report_year_month"
REVENUE = "total_amount total_tip_amount"

# Each entry is (query, columns to compare, all expected rows).
EXPECTED_RESULTS = [
    (
        models.totals_by_hour,
        f"{MONTH} hour {REVENUE} total_fare_amount total_calculated_total_amount total_payment_discrepancy",
        [
            (FEBRUARY, 12, 7, 0, 7, 7, 0),
            (MARCH, 12, 45, 2, 40, 42, 3),
            (MARCH, 13, 0, 0, 0, 0, 0),
            (MARCH, 23, 18, 1, 18, 19, -1),
        ],
    ),
    (
        models.totals_by_weekday,
        f"{MONTH} day_of_week {REVENUE}",
        [(FEBRUARY, 5, 7, 0), (MARCH, 1, 30, 3), (MARCH, 7, 33, 0)],
    ),
    (
        models.quality_flag_report,
        f"{MONTH} vendor_id payment_type total_trips suspicious_trips_share total_returned_trips returned_trips_share",
        [
            (FEBRUARY, 1, 1, 1, 0, 0, 0),
            (MARCH, 1, 1, 3, 0, 2, 0.6667),
            (MARCH, 2, 1, 1, 0, 0, 0),
            (MARCH, 2, 2, 1, 1, 0, 0),
        ],
    ),
    (dashboard.headline_kpis, "*", [(6, 70, 3)]),
    (
        dashboard.revenue_by_borough,
        "period_type day(period_start) pickup_borough total_trips total_amount",
        [
            ("all", None, "North", 4, 30),
            ("all", None, "South", 2, 40),
            ("day", 10, "North", 3, 12),
            ("day", 16, "South", 1, 33),
            ("day", 17, "North", 1, 18),
            ("day", 28, "South", 1, 7),
            ("week", 10, "North", 3, 12),
            ("week", 10, "South", 1, 33),
            ("week", 17, "North", 1, 18),
            ("week", 24, "South", 1, 7),
        ],
    ),
    (
        dashboard.revenue_profile,
        "dimension revenue_rank slot total_amount",
        [("hour", 1, 12, 52), ("hour", 2, 23, 18), ("hour", 3, 13, 0)]
        + [("weekday", 1, 7, 33), ("weekday", 2, 1, 30), ("weekday", 3, 5, 7)],
    ),
    (
        dashboard.discrepancy_breakdown,
        "*",
        [
            ("payment_type", 1, "Card", 5, 1, 1 / 5, -1, 0),
            ("payment_type", 2, "Cash", 1, 1, 1, 3, 3),
            ("rate_code", 1, "Metered", 6, 2, 2 / 6, -1, 3),
            ("vendor", 1, "First Meters", 4, 0, 0, 0, 0),
            ("vendor", 2, "Second Meters", 2, 2, 1, -1, 3),
        ],
    ),
    (
        dashboard.flag_rates_by_vendor,
        "*",
        [(1, "First Meters", 4, 0, 2, 0, 0.5), (2, "Second Meters", 2, 1, 0, 0.5, 0)],
    ),
    (
        dashboard.top_pickup_zones,
        "*",
        [(1, "North", "Harbour", 4, 4 / 6), (2, "South", "Market", 2, 2 / 6)],
    ),
    (
        dashboard.net_revenue,
        f"{MONTH} pickup_borough returned_trips suspicious_trips net_trips gross_amount net_amount",
        [
            (FEBRUARY, "South", 0, 0, 1, 7, 7),
            (MARCH, "North", 2, 0, 2, 30, 30),
            (MARCH, "South", 0, 1, 0, 33, 0),
        ],
    ),
    (
        dashboard.daily_revenue_trend,
        "day(date) total_amount avg_7_day_amount month_to_date_amount",
        [
            (10, 12, 12 / 7, 12),
            (16, 33, 33 / 7, 33),
            (17, 18, 18 / 7, 30),
            (28, 7, 1, 7),
        ],
    ),
    (
        dashboard.weekly_zone_growth,
        "year_week pickup_zone total_amount previous_amount growth",
        [
            (202509, "Market", 7, None, None),
            (202511, "Harbour", 12, None, None),
            (202511, "Market", 33, None, None),
            (202512, "Harbour", 18, 12, 0.5),
        ],
    ),
    (
        dashboard.peak_hours_by_zone,
        "*",
        [
            (1, 1, 1, 23, 1, 18),
            (1, 2, 1, 12, 1, 12),
            (1, 3, 1, 13, 2, 0),
            (2, 1, 7, 12, 1, 33),
            (2, 2, 5, 12, 1, 7),
        ],
    ),
    (
        dashboard.restated_revenue,
        f"{MONTH} lag_months new_trips new_amount known_amount completeness",
        [
            (FEBRUARY, 1, 1, 7, 7, 1),
            (MARCH, 0, 3, 65, 65, 0.6),
            (MARCH, 1, 2, -2, 63, 1),
        ],
    ),
    (
        audits.rejected_trips,
        "reason vendor_id",
        [("distance", 1), ("duplicate", 1), ("speed", 2), ("time_order", 1)],
    ),
    (
        audits.cleaning_funnel,
        "*",
        [
            (FEBRUARY, 1, 1, 0, 0, 0, 0, 1),
            (MARCH, 1, 6, 1, 1, 0, 1, 3),
            (MARCH, 2, 3, 0, 0, 1, 0, 2),
        ],
    ),
    (
        quality.delivery_check_history,
        "*",
        [(APRIL, "trip_distance", "not_negative", 1, 1 / 3)],
    ),
]


@pytest.fixture(scope="module")
def history_dir(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("history"), HISTORY)


@pytest.mark.parametrize(
    ("query", "columns", "answer"),
    EXPECTED_RESULTS,
    ids=[query.__name__ for query, *_ in EXPECTED_RESULTS],
)
def test_query_returns_expected_rows(spark, history_dir, query, columns, answer):
    assert rows(query(spark, history_dir), *columns.split()) == answer


def test_revenue_cube_includes_all_subtotals(spark, history_dir):
    cube_df = dashboard.revenue_cube(spark, history_dir)
    assert rows(cube_df.groupBy("rolled_up").sum("total_trips", "total_amount")) == [
        (n, 6, 70) for n in range(16)
    ]
    by_borough_and_vendor = rows(
        cube_df.filter("rolled_up = 8 + 1"),
        "pickup_borough",
        "vendor_id",
        "total_amount",
    )
    assert by_borough_and_vendor == [
        ("North", 1, 12),
        ("North", 2, 18),
        ("South", 1, 7),
        ("South", 2, 33),
    ]


def test_audit_sample_takes_up_to_twenty_trips_per_stratum(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path,
        [trip(after(minutes=i), passenger_count=int(i >= 3)) for i in range(53)],
    )
    sample = rows(
        audits.audit_sample(spark, data_dir),
        "is_suspicious",
        "trip_id",
        "stratum_trips",
        "weight",
    )
    all_trips = rows(models.flag_trips(spark, data_dir), "is_suspicious", "trip_id")
    assert sample == [(*row, 50, 2.5) for row in all_trips[:20]] + [
        (*row, 3, 1) for row in all_trips[50:]
    ]


def test_relabel_fact_updates_labels_and_preserves_flags(spark, history_dir):
    fact_table = built_models(spark, history_dir).fact
    relabel_fact(fact_table, lookups(spark, zone_lookup=[(1, "East", "Pier", "Core")]))
    counts_df = fact_table.read().groupBy("pickup_zone", "is_returned").count()
    assert rows(counts_df) == [
        ("No zone match", False, 2),
        ("Pier", False, 2),
        ("Pier", True, 2),
    ]


def test_diff_lookups_reports_changes_with_usage_counts(spark):
    rate_codes = [*LOOKUP_ROWS["rate_codes"], (99, "Again")]
    updated_lookups = lookups(
        spark, vendor_codes=[(1, "Renamed"), (3, "Third Meters")], rate_codes=rate_codes
    )
    changes_df = diff_lookups(lookups(spark), updated_lookups, raw(spark, *HISTORY))
    assert rows(changes_df, "key_value", "change", "uses") == [
        ("1", "relabelled", 7),
        ("2", "dropped", 3),
        ("3", "added", 0),
        ("99", "repeated", 0),
    ]


def test_settled_rides_keeps_latest_unrefunded_charge(spark, tmp_path):
    rides = [
        [{"fare": 10.0}, {"fare": -10.0}],
        [{"fare": 10.0}, {"fare": 8.0, "file_month": APRIL}],
        [{"fare": 10.0}, {"fare": 8.0, "file_month": APRIL}, {"fare": -8.0}],
        [
            {"total_amount": 11.0},
            {"total_amount": 12.0},
            {"fare": -10.0},
            {"fare": -3.0},
        ],
        [{"fare": None}, {"fare": None, "total_amount": -5.0}],
    ]
    history = [
        trip(after(hours=i), **overrides)
        for i, ride in enumerate(rides)
        for overrides in ride
    ]
    settled_df = audits.settled_rides(spark, write_data_folder(tmp_path, history * 2))
    assert rows(
        settled_df,
        "hour(meter_on)",
        "n",
        "open_refunds",
        "trip_id IS NULL",
        "settled_amount",
        "net_amount",
    ) == [
        (12, 2, 0, True, 0, 0),
        (13, 2, 0, False, 8, 18),
        (14, 3, 0, False, 10, 10),
        (15, 4, 1, False, 12, 10),
        (16, 2, 1, False, None, -5),
    ]
