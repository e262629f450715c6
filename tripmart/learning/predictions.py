"""Predict duration, tip and payment discrepancy risk for newly ingested trips."""

from pyspark.sql import DataFrame

from tripmart.functions.expressions import with_columns
from tripmart.functions.times import hour_of_day, iso_weekday, whole_seconds_between
from tripmart.learning.effects import EffectModel, fit_effects
from tripmart.operators.fact import QUOTED_PAYMENT
from tripmart.operators.marts import HAS_DISCREPANCY
from tripmart.operators.staging import sum_components
from tripmart.schemas import FARE_COMPONENTS

CARD_PAYMENT = 1
CASH_PAYMENT = 2

_DURATION_SECONDS = whole_seconds_between("meter_on", "meter_off")


def _with_trip_categories(trips: DataFrame) -> DataFrame:
    return with_columns(
        trips,
        hour=hour_of_day("meter_on"),
        day_part=f"{hour_of_day('meter_on')} div 6",
        is_weekend=f"{iso_weekday('meter_on')} > 5",
        distance_class="floor(log2(trip_distance))",
        distance_band="floor(log2(trip_distance) * 4)",
    )


def fit_duration_model(history: DataFrame) -> EffectModel:
    """Fit log seconds per mile, so distance, time and location effects are multiplicative."""
    groupings = [
        ["distance_class"],
        ["hour", "is_weekend"],
        ["distance_band"],
        ["meter_on_zone_id"],
        ["meter_off_zone_id"],
    ]
    log_pace = f"avg(ln({_DURATION_SECONDS} / double(trip_distance)))"
    return fit_effects(
        _with_trip_categories(history), log_pace, groupings, prior_rows=10
    )


def predict_durations(model: EffectModel, trips: DataFrame) -> DataFrame:
    """Return each trip's actual and predicted duration in seconds."""
    return model.predict(_with_trip_categories(trips)).selectExpr(
        "trip_id",
        f"{_DURATION_SECONDS} AS actual_seconds",
        "exp(prediction) * double(trip_distance) AS predicted_seconds",
    )


def _with_bill(trips: DataFrame) -> DataFrame:
    pre_tip_total = sum_components(
        [name for name in FARE_COMPONENTS if name != "tip_amount"]
    )
    trips_with_bill = with_columns(
        trips, bill=f"double(greatest({pre_tip_total}, fare_amount))"
    )
    return with_columns(
        _with_trip_categories(trips_with_bill), bill_class="floor(log2(bill))"
    )


def fit_tip_model(history: DataFrame) -> EffectModel:
    """Fit the median tip-to-bill ratio on card trips, since only those record tips."""
    card_trips = history.filter(
        f"payment_type = {CARD_PAYMENT} AND fare_amount > 0 AND tip_amount >= 0"
    )
    median_tip_rate = "approx_percentile(double(tip_amount) / bill, 0.5, 1000)"
    groupings = [["bill_class"], ["rate_code_id"], ["day_part"]]
    return fit_effects(
        _with_bill(card_trips), median_tip_rate, groupings, prior_rows=100
    )


def predict_tips(model: EffectModel, trips: DataFrame) -> DataFrame:
    """Return the recorded and predicted tip for each card or cash trip with a positive fare."""
    paid_trips = trips.filter(
        f"payment_type IN ({CARD_PAYMENT}, {CASH_PAYMENT}) AND fare_amount > 0"
    )
    return model.predict(_with_bill(paid_trips)).selectExpr(
        "trip_id",
        "payment_type",
        "tip_amount",
        "greatest(prediction, 0) * bill AS predicted_tip",
    )


def _with_risk_categories(trips: DataFrame) -> DataFrame:
    return with_columns(
        _with_trip_categories(trips), is_quoted=f"payment_type = {QUOTED_PAYMENT}"
    )


def fit_risk_model(history: DataFrame) -> EffectModel:
    """Fit the payment discrepancy rate. Errors originate in vendors' meters, so effects are per vendor."""
    meter_keys = ["vendor_id", "is_quoted"]
    groupings = [
        [*meter_keys, "payment_type"],
        [*meter_keys, "meter_on_zone_id"],
        [*meter_keys, "meter_off_zone_id"],
        [*meter_keys, "rate_code_id", "stored_flag"],
        [*meter_keys, "day_part", "is_weekend"],
    ]
    discrepancy_rate = f"avg(int({HAS_DISCREPANCY}))"
    return fit_effects(
        _with_risk_categories(history), discrepancy_rate, groupings, prior_rows=20
    )


def predict_risks(model: EffectModel, trips: DataFrame) -> DataFrame:
    """Return each trip's actual discrepancy flag and predicted discrepancy probability."""
    return model.predict(_with_risk_categories(trips)).selectExpr(
        "trip_id",
        f"{HAS_DISCREPANCY} AS has_discrepancy",
        "least(greatest(prediction, 0), 1) AS risk",
    )
