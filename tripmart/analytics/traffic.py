"""Traffic analytics: route statistics, trip quantiles, peak concurrency and flows between zones."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from tripmart.functions.expressions import (
    all_not_null,
    literal,
    named_columns,
    over,
    stack,
    with_columns,
)
from tripmart.functions.numbers import MONEY, money_sum
from tripmart.functions.times import SECONDS_PER_MINUTE, time_bucket
from tripmart.operators.fact import lookup_dropoff_zone, lookup_pickup_zone
from tripmart.operators.joins import null_safe_join
from tripmart.operators.marts import PICKUP_MONTH
from tripmart.operators.page_rank import page_rank
from tripmart.operators.percentiles import exact_percentiles
from tripmart.schemas import ROUTE
from tripmart.sources.scratch import materialize

QUANTILE_MEASURES = ("total_amount", "trip_distance", "average_speed")

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def route_matrix(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute trips, revenue and exact distance and duration percentiles per origin-destination pair."""
    trips = materialize(
        trips.select(*ROUTE, "total_amount", "trip_distance", "duration_seconds"),
        "routes",
    )
    totals = trips.groupBy(*ROUTE).agg(
        *named_columns(total_trips="count(*)", total_amount=money_sum("total_amount"))
    )
    unpivoted = _unpivot_measures(trips, ROUTE, ["trip_distance", "duration_seconds"])
    percentiles = exact_percentiles(
        unpivoted, [*ROUTE, "measure"], "value", {"p50": 50, "p90": 90}
    )

    def pivot_percentile(percentile: str, measure: str) -> str:
        return f"max(if(measure = '{measure}', {percentile}, NULL))"

    percentile_exprs = {
        "median_distance": f"cast({pivot_percentile('p50', 'trip_distance')} AS {MONEY})",
        "median_seconds": pivot_percentile("p50", "duration_seconds"),
        "p90_seconds": pivot_percentile("p90", "duration_seconds"),
    }
    routes = null_safe_join(
        totals,
        percentiles.groupBy(*ROUTE).agg(*named_columns(**percentile_exprs)),
        ROUTE,
    )
    enriched = lookup_dropoff_zone(lookup_pickup_zone(routes, zones), zones)
    return enriched.select(
        *ROUTE,
        "pickup_zone",
        "dropoff_zone",
        "total_trips",
        "total_amount",
        *percentile_exprs,
    )


def approx_trip_quantiles(fact: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles per month, borough and measure."""
    keys = ["report_year_month", "pickup_borough"]
    unpivoted = _unpivot_measures(
        with_columns(fact, report_year_month=PICKUP_MONTH), keys, QUANTILE_MEASURES
    )
    quantiles_expr = (
        f"approx_percentile(value, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})"
    )
    return (
        unpivoted.filter("value IS NOT NULL")
        .groupBy(*keys, "measure")
        .agg(*named_columns(n="count(*)", p=quantiles_expr))
        .selectExpr(*keys, "measure", "n", "p[0] AS p50", "p[1] AS p90", "p[2] AS p99")
    )


def _unpivot_measures(
    trips: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    measure_rows = [(literal(name), f"double({name})") for name in measures]
    return trips.selectExpr(*keys, stack(["measure", "value"], measure_rows))


def heavy_hitter_routes(
    raw: DataFrame, min_share: Fraction = Fraction(1, 500)
) -> DataFrame:
    """Find routes that account for at least ``min_share`` of the raw records with both zone ids.

    Counts are exact because shuffling one partial count per route and task costs little more than a sketch.
    """
    route_keys = ["pulocationid", "dolocationid"]
    counts = (
        raw.filter(all_not_null(route_keys))
        .groupBy(*route_keys)
        .agg(*named_columns(row_count="count(*)"))
    )
    return (
        counts.withColumn("all_rows", counts.selectExpr("sum(row_count)").scalar())
        .filter(
            f"row_count * {min_share.denominator} >= all_rows * {min_share.numerator}"
        )
        .drop("all_rows")
    )


def peak_concurrent_trips(trips: DataFrame) -> DataFrame:
    """Return each date's pickup count, peak concurrent trips at any pickup, and earliest peak time.

    Each interval is summarized by its net change in active trips and its peak relative to the
    interval start. These summaries roll up from timestamps to minutes to days, so the only
    unpartitioned window runs over one row per day.
    """
    events = trips.selectExpr(
        stack(["peak_time", "change"], [("meter_on", "1L"), ("meter_off", "-1L")])
    )
    by_timestamp = with_columns(
        events.groupBy("peak_time").agg(
            *named_columns(net="sum(change)", pickups="count_if(change > 0)")
        ),
        peak="if(pickups > 0, net, NULL)",
        minute=time_bucket("peak_time", SECONDS_PER_MINUTE),
        date="date(peak_time)",
    )
    by_minute = _merge_intervals(
        by_timestamp, into=["date", "minute"], order="peak_time"
    )
    by_day = _merge_intervals(by_minute, into=["date"], order="minute")
    return (
        _add_preceding_net_change(by_day, within=[], order="date")
        .filter("pickups > 0")
        .selectExpr("date", "pickups", "peak AS peak_trips", "peak_time")
    )


def _add_preceding_net_change(
    intervals: DataFrame, within: Sequence[str], order: str
) -> DataFrame:
    return with_columns(
        intervals, peak=f"peak + sum(net) {over(within, [order])} - net"
    )


def _merge_intervals(
    intervals: DataFrame, into: Sequence[str], order: str
) -> DataFrame:
    measures = named_columns(
        net="sum(net)",
        pickups="sum(pickups)",
        peak="max(peak)",
        peak_time="min_by(peak_time, struct(-peak, peak_time)) FILTER (WHERE pickups > 0)",
    )
    return (
        _add_preceding_net_change(intervals, into, order).groupBy(*into).agg(*measures)
    )


def zone_pagerank(trips: DataFrame) -> DataFrame:
    """Compute each zone's pickups, drop-offs and PageRank, using routes as edges weighted by trip count."""
    edges = (
        trips.filter(all_not_null(ROUTE))
        .groupBy(*named_columns(source="meter_on_zone_id", target="meter_off_zone_id"))
        .agg(*named_columns(weight="count(*)"))
    )
    edges = materialize(edges, "flows")
    endpoints = edges.selectExpr(
        stack(
            ["zone_id", "pickups", "dropoffs"],
            [("source", "weight", "0L"), ("target", "0L", "weight")],
        )
    )
    zone_totals = endpoints.groupBy("zone_id").agg(
        *named_columns(pickups="sum(pickups)", dropoffs="sum(dropoffs)")
    )
    return zone_totals.join(
        page_rank(edges).withColumnRenamed("node", "zone_id"), "zone_id"
    )
