"""Boundary tests for audits and traffic metrics, using dense synthetic trips."""

import math
import random

from tests.builders import NOON, after, raw, rows, trip, values
from tripmart.analytics import billing, records, traffic
from tripmart.functions.expressions import with_columns
from tripmart.operators.cleaning import clean_trips
from tripmart.operators.fact import average_speed
from tripmart.operators.flags import flag_trips
from tripmart.operators.staging import recompute_totals, stage_trips


def test_peak_concurrency_matches_brute_force_count(spark):
    choice = random.Random(0).choice
    pickups = [
        after(hours=choice(range(72)), seconds=choice([0, 0, 0.5, 30, 90]))
        for _ in range(300)
    ]
    trips = [
        trip(pickup, seconds=choice([0.5, 30, 3600, 7200, 200_000]))
        for pickup in pickups
    ]

    def count_active_trips(timestamp):
        return sum(
            t["tpep_pickup_datetime"] <= timestamp < t["tpep_dropoff_datetime"]
            for t in trips
        )

    expected = []
    for day in sorted({pickup.date() for pickup in pickups}):
        day_pickups = sorted(pickup for pickup in pickups if pickup.date() == day)
        peak_time = max(day_pickups, key=count_active_trips)
        expected.append(
            (day, len(day_pickups), count_active_trips(peak_time), peak_time)
        )
    assert (
        rows(traffic.peak_concurrent_trips(stage_trips(raw(spark, *trips)))) == expected
    )


def test_approx_quantile_rank_error_is_within_half_a_percent(spark):
    rng = random.Random(0)
    totals = [round(rng.lognormvariate(3, 1), 2) for _ in range(20_000)]
    staged_df = stage_trips(
        raw(
            spark,
            trip(total_amount=None),
            *(trip(total_amount=total) for total in totals),
        )
    )
    fact_df = with_columns(
        average_speed(staged_df), pickup_borough="'North'"
    ).repartition(7)
    estimates = (
        traffic.approx_trip_quantiles(fact_df)
        .filter("measure = 'total_amount'")
        .first()
    )

    totals.sort()
    assert estimates.n == len(totals)
    for quantile, estimate in {
        0.5: estimates.p50,
        0.9: estimates.p90,
        0.99: estimates.p99,
    }.items():
        min_rank = math.floor((quantile - 0.005) * len(totals))
        max_rank = math.ceil((quantile + 0.005) * len(totals))
        assert totals[min_rank - 1] <= estimate <= totals[max_rank - 1]


def test_zone_pagerank_counts_pickups_and_dropoffs_and_skips_null_zones(spark):
    routes = [(1, 2), (1, 2), (2, 2), (2, 999), (None, 1), (5, None)]
    staged_df = stage_trips(
        raw(spark, *(trip(pulocationid=src, dolocationid=dst) for src, dst in routes))
    )
    zones = rows(traffic.zone_pagerank(staged_df))
    assert [zone[:3] for zone in zones] == [(1, 2, 0), (2, 2, 3), (999, 0, 1)]
    rank_1, rank_2, dangling_rank = (zone[3] for zone in zones)
    teleport = (0.15 * (rank_1 + rank_2) + dangling_rank) / 3
    expected = (
        teleport,
        teleport + 0.85 * (rank_1 + rank_2 / 2),
        teleport + 0.85 * rank_2 / 2,
        1,
    )
    assert all(
        map(
            math.isclose,
            (rank_1, rank_2, dangling_rank, rank_1 + rank_2 + dangling_rank),
            expected,
        )
    )


def test_feed_gap_must_exceed_two_hours(spark):
    pickups = [
        NOON,
        after(hours=2),
        after(hours=4, microseconds=1),
        after(hours=5),
        None,
    ]
    staged_df = stage_trips(
        raw(spark, *map(trip, pickups), trip(after(hours=3), vendorid=None))
    )
    assert rows(records.vendor_feed_gaps(staged_df)) == [
        (1, pickups[1], pickups[2], 7200.000001)
    ]


def test_refund_matches_unpaired_charge_up_to_one_day_earlier(spark):
    reversal_pair = [trip(after(hours=1)), trip(after(hours=1), fare=-10.0)]
    at_cutoff = after(days=1)
    past_cutoff = after(days=1, microseconds=1)
    refunds = [trip(at_cutoff, fare=-10.0), trip(past_cutoff, fare=-10.0)]
    unmatched_df = billing.unmatched_refunds(
        flag_trips(clean_trips(raw(spark, trip(), *reversal_pair, *refunds)))
    )
    assert rows(unmatched_df, "meter_on", "lag_seconds") == [
        (at_cutoff, 86400),
        (past_cutoff, None),
    ]


def test_increase_of_exactly_20_percentage_points_is_not_a_spike(spark):
    def make_daily_trips(vendor, day_offset, num_discrepancies, num_trips=10):
        return [
            trip(
                after(days=day_offset),
                vendorid=vendor,
                extra=float(n < num_discrepancies),
            )
            for n in range(num_trips)
        ]

    baseline_trips = [
        record
        for vendor in (1, 2, 6, 7)
        for record in make_daily_trips(vendor, 0, num_discrepancies=6)
    ]
    later_trips = (
        make_daily_trips(1, 28, num_discrepancies=8)
        + make_daily_trips(2, 28, num_discrepancies=9)
        + make_daily_trips(6, 29, num_discrepancies=10)
        + make_daily_trips(7, 1, num_discrepancies=9, num_trips=9)
    )
    daily_df = billing.discrepancy_spikes(
        recompute_totals(stage_trips(raw(spark, *baseline_trips, *later_trips)))
    )
    assert values(daily_df.filter("is_spike"), "vendor_id") == [2]


def test_fare_at_iqr_threshold_is_not_an_outlier(spark):
    fares = [13.99, 14.0, 20.0, 20.0, 21.0, 21.0, 21.0, 22.0, 22.0, 28.0, 28.01]
    high_volume_route = [trip(fare=fare) for fare in fares]
    low_volume_route = [
        trip(fare=fare, dolocationid=3) for fare in [*fares[2:-1], 5000.0]
    ]
    outliers_df = billing.fare_outliers(
        stage_trips(raw(spark, *high_volume_route, *low_volume_route))
    )
    assert rows(outliers_df, "double(fare_amount)", "q1", "q3") == [
        (13.99, 20, 22),
        (28.01, 20, 22),
    ]
