"""Score trips against their peer groups to detect data quality issues that no rule covers yet."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from tripmart.functions.expressions import literal, named_columns, stack, with_columns
from tripmart.functions.keys import fingerprint
from tripmart.functions.times import whole_seconds_between
from tripmart.operators.joins import broadcast_if_small
from tripmart.schemas import ROUTE
from tripmart.sources.scratch import materialize


class AnomalyFeature(NamedTuple):
    """A feature expression and the grouping keys that define a trip's peer group."""

    measure: str
    peers: tuple[str, ...]


# Features are log-scaled, so a fare that is ten times too large is equally anomalous at any price.
ANOMALY_FEATURES = {
    "distance": AnomalyFeature("ln(miles)", ROUTE),
    "duration": AnomalyFeature(
        "ln(seconds / miles)", ("distance_band", "hour(meter_on)")
    ),
    "fare": AnomalyFeature(
        "log1p(fare) - log1p(miles)", ("distance_band", "rate_code_id")
    ),
    "tip": AnomalyFeature(
        "log1p(abs(double(tip_amount)) / (fare + 1))", ("payment_type",)
    ),
    "surcharges": AnomalyFeature(
        "log1p(abs(surcharges))", ("meter_on_zone_id", "rate_code_id")
    ),
    "total": AnomalyFeature(
        "log1p(abs(double(payment_discrepancy)))", ("vendor_id", "payment_type")
    ),
}

# Shrink each group's standard deviation towards PRIOR_STDDEV, with PRIOR_TRIPS as the pseudo-count.
# Otherwise small or zero-variance groups would turn tiny differences into huge z-scores.
PRIOR_STDDEV = 0.3
PRIOR_TRIPS = 10
MIN_STDDEV = 0.05


def trip_anomaly_scores(cleaned_trips: DataFrame) -> DataFrame:
    """Return each trip's ``anomaly_score``, ``main_reason`` and deviations for ``ANOMALY_FEATURES``.

    A deviation is a z-score relative to the peer group, and the anomaly score is the Euclidean
    norm of the deviations. Group statistics are leave-one-out, so an outlier on a low-volume
    route cannot mask itself by shifting the mean.
    """
    trips = materialize(_compute_features(cleaned_trips), "measures")
    moments = (
        trips.selectExpr(
            stack(
                ["peers", "x"], [(f"{name}_peers", name) for name in ANOMALY_FEATURES]
            )
        )
        .groupBy("peers")
        .agg(
            *named_columns(
                others="nullif(count(x) - 1, 0)",
                mean="avg(x)",
                scatter="var_pop(x) * count(x)",
            )
        )
    )
    peer_stats = broadcast_if_small(materialize(_leave_one_out_stats(moments), "norms"))
    for name in ANOMALY_FEATURES:
        trips = trips.join(
            peer_stats.toDF(*(f"{name}_{column}" for column in peer_stats.columns)),
            f"{name}_peers",
        )

    deviations = {f"{name}_deviation": _deviation(name) for name in ANOMALY_FEATURES}
    reasons = ", ".join(
        f"struct(abs({name}_deviation) AS size, '{name}' AS name)"
        for name in ANOMALY_FEATURES
    )
    return with_columns(trips, **deviations).selectExpr(
        "trip_id",
        f"sqrt({' + '.join(f'{name} * {name}' for name in deviations)}) AS anomaly_score",
        f"greatest({reasons}).name AS main_reason",
        *deviations,
    )


def _compute_features(cleaned_trips: DataFrame) -> DataFrame:
    feature_inputs = with_columns(
        cleaned_trips,
        miles="double(trip_distance)",
        distance_band="floor(log2(trip_distance) * 2)",
        seconds=whole_seconds_between("meter_on", "meter_off"),
        fare="abs(double(fare_amount))",
        surcharges="double(calculated_total_amount - fare_amount - tip_amount)",
    )
    return feature_inputs.selectExpr(
        "trip_id",
        *(f"{feature.measure} AS {name}" for name, feature in ANOMALY_FEATURES.items()),
        *(
            f"{fingerprint(literal(name), *feature.peers)} AS {name}_peers"
            for name, feature in ANOMALY_FEATURES.items()
        ),
    )


def _leave_one_out_stats(moments: DataFrame) -> DataFrame:
    """Compute the per-group terms needed for leave-one-out z-scores.

    A trip that differs from the group ``mean`` by ``residual`` differs from the leave-one-out mean
    by ``residual * leverage``. The leave-one-out variance is ``variance - residual^2 * own_share``.
    """
    leverage = "(1 + 1 / others)"
    return moments.selectExpr(
        "peers",
        "mean",
        f"{leverage} AS leverage",
        f"(scatter + {PRIOR_TRIPS * PRIOR_STDDEV**2}D) / (others + {PRIOR_TRIPS}) AS variance",
        f"{leverage} / (others + {PRIOR_TRIPS}) AS own_share",
    )


def _deviation(name: str) -> str:
    """Return SQL for a feature's z-score to three decimals, or 0 if it is null or has no peers."""
    residual = f"({name} - {name}_mean)"
    variance = f"greatest({name}_variance - pow({residual}, 2) * {name}_own_share, {MIN_STDDEV**2}D)"
    return f"coalesce(rint({residual} * sqrt({name}_leverage / {variance}) * 1000) / 1000, 0)"
