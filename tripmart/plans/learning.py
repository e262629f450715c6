"""ML models trained on historical trips and applied to those trips or to inbox deliveries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripmart.learning import anomalies, demand, predictions, tariffs
from tripmart.operators.cleaning import clean_trips, filter_valid_trips
from tripmart.operators.fact import override_rate_code
from tripmart.operators.joins import force_shuffle_join
from tripmart.plans import models
from tripmart.plans.inputs import cleaned_trips, enriched_zones, trips_with_duration
from tripmart.schemas import RIDE
from tripmart.sources.tables import read_table

FORECAST_START = date(2025, 4, 1)


def robust_tariff_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each rate code's base fare, price per mile and price per minute."""
    trips = trips_with_duration(
        spark, data_dir, "trip_distance", "rate_code_id", "payment_type", "fare_amount"
    )
    return tariffs.fit_tariffs(override_rate_code(trips))


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted duration of each new trip."""
    model = predictions.fit_duration_model(
        cleaned_trips(spark, data_dir, *RIDE, "trip_distance")
    )
    return predictions.predict_durations(model, _new_trips(spark, data_dir))


def cash_tip_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the tip for each new card or cash trip, using a model trained on historical card trips."""
    model = predictions.fit_tip_model(models.clean_trips(spark, data_dir))
    return predictions.predict_tips(model, _new_trips(spark, data_dir))


def discrepancy_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each new trip's risk of a total-amount discrepancy, without using amounts as features."""
    model = predictions.fit_risk_model(models.clean_trips(spark, data_dir))
    return predictions.predict_risks(model, _new_trips(spark, data_dir))


def _new_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    inbox_trips = clean_trips(read_table(spark, data_dir, "inbox_trips"))
    existing_ids = (
        filter_valid_trips(models.stage_trips(spark, data_dir))
        .select("trip_id")
        .distinct()
    )
    return inbox_trips.join(force_shuffle_join(existing_ids), "trip_id", "left_anti")


def zone_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pickup zones into four clusters by their time-of-day demand profile."""
    return demand.zone_demand_clusters(
        cleaned_trips(spark, data_dir, "meter_on", "meter_on_zone_id")
    )


def zone_demand_forecast(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Forecast daily trip counts per zone for the two weeks from ``start``."""
    trips = cleaned_trips(spark, data_dir, "meter_on", "meter_on_zone_id")
    return demand.zone_demand_forecast(trips, enriched_zones(spark, data_dir), start)


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned trip's anomaly score within its peer group, and what drives the score."""
    return anomalies.trip_anomaly_scores(models.clean_trips(spark, data_dir))
