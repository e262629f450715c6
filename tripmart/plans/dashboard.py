"""Dashboard metrics and revenue trends."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.analytics import dashboard, trends
from tripmart.analytics.dashboard import REVENUE_AMOUNTS
from tripmart.functions.expressions import named_columns
from tripmart.functions.times import hour_of_day, iso_weekday
from tripmart.operators import marts
from tripmart.operators.fact import lookup_pickup_zone, lookup_vendor
from tripmart.plans import models
from tripmart.plans.inputs import (
    cleaned_trips,
    enriched_zones,
    flagged_trips,
    trips_with_pickup_zone,
)
from tripmart.sources.tables import read_raw_trips, read_table


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time trip count, total amount and tips."""
    trips = cleaned_trips(spark, data_dir, *REVENUE_AMOUNTS)
    return dashboard.headline_kpis(
        marts.aggregate_trip_totals(trips, [], REVENUE_AMOUNTS)
    )


def revenue_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily, weekly and overall trip counts and revenue per borough."""
    trips = trips_with_pickup_zone(spark, data_dir, *REVENUE_AMOUNTS)
    return dashboard.revenue_by_borough(
        marts.daily_totals_by_zone(trips, REVENUE_AMOUNTS)
    )


def revenue_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hours of the day and days of the week by revenue."""
    group_columns = named_columns(
        hour=hour_of_day("meter_on"), day_of_week=iso_weekday("meter_on")
    )
    totals = marts.aggregate_trip_totals(
        cleaned_trips(spark, data_dir, "meter_on", *REVENUE_AMOUNTS),
        group_columns,
        REVENUE_AMOUNTS,
    )
    return dashboard.revenue_profiles(totals, totals)


def discrepancy_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total-amount discrepancy rate per vendor, per rate code and per payment type."""
    return dashboard.discrepancy_breakdown(models.discrepancy_report(spark, data_dir))


def flag_rates_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and rates of suspicious and returned trips per vendor."""
    trips = lookup_vendor(
        flagged_trips(spark, data_dir), read_table(spark, data_dir, "vendor_codes")
    )
    return dashboard.flag_rates_by_vendor(marts.quality_flag_report(trips, ["vendor"]))


def top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten zones by pickup count."""
    totals = marts.aggregate_trip_totals(
        trips_with_pickup_zone(spark, data_dir), marts.PICKUP_AREA, amounts=[]
    )
    return dashboard.top_pickup_zones(totals)


def net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per borough, with and without returned and suspicious trips."""
    trips = flagged_trips(spark, data_dir, "total_amount")
    return dashboard.net_revenue(
        lookup_pickup_zone(trips, enriched_zones(spark, data_dir))
    )


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of trip counts and revenue over the dashboard's four filter dimensions."""
    trips = trips_with_pickup_zone(
        spark, data_dir, "vendor_id", "payment_type", *REVENUE_AMOUNTS
    )
    return dashboard.revenue_cube(trips)


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per borough, with a seven-day moving average and a month-to-date total."""
    trips = trips_with_pickup_zone(spark, data_dir, "total_amount")
    return trends.daily_revenue_trend(
        marts.daily_totals_by_zone(trips, ["total_amount"])
    )


def weekly_zone_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's week-over-week revenue growth and its rank within the borough."""
    trips = trips_with_pickup_zone(spark, data_dir, "total_amount")
    return trends.weekly_zone_growth(
        marts.weekly_totals_by_zone(trips, ["total_amount"])
    )


def peak_hours_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three hours of the week by revenue for each pickup zone."""
    trips = cleaned_trips(
        spark, data_dir, "meter_on", "meter_on_zone_id", "total_amount"
    )
    return trends.peak_hours_by_zone(trips)


def restated_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how later deliveries restated each month's trip count and revenue."""
    return trends.restated_revenue(read_raw_trips(spark, data_dir))
