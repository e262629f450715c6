"""Traffic queries: routes, trip quantiles, peak concurrency and flow between zones."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.analytics import traffic
from tripmart.operators.fact import average_speed
from tripmart.plans.inputs import (
    cleaned_trips,
    enriched_zones,
    trips_with_pickup_zone,
    trips_with_duration,
)
from tripmart.schemas import ROUTE
from tripmart.sources.tables import read_raw_trips


def route_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count, revenue, and typical distance and duration per origin-destination zone pair."""
    trips = trips_with_duration(
        spark, data_dir, *ROUTE, "total_amount", "trip_distance"
    )
    return traffic.route_matrix(trips, enriched_zones(spark, data_dir))


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum number of concurrent trips per day."""
    return traffic.peak_concurrent_trips(
        cleaned_trips(spark, data_dir, "meter_on", "meter_off")
    )


def approx_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of amount, distance and speed per month and borough."""
    trips = trips_with_pickup_zone(
        spark, data_dir, "meter_off", "total_amount", "trip_distance"
    )
    return traffic.approx_trip_quantiles(average_speed(trips))


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter routes that account for at least 0.2% of all raw records."""
    routes = traffic.heavy_hitter_routes(read_raw_trips(spark, data_dir))
    return routes.withColumnRenamed("row_count", "estimated_rows")


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score zones by PageRank over the graph of observed trips."""
    return traffic.zone_pagerank(cleaned_trips(spark, data_dir, *ROUTE))
