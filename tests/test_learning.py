"""Test the machine learning models on held-out data or against reference solutions."""

import random
from datetime import date, datetime

import numpy as np
import pytest

from tests.builders import after, raw, rows, table, trip, values
from tests.compare import run_sql
from tripmart.learning import demand, kmeans, predictions
from tripmart.learning.anomalies import trip_anomaly_scores
from tripmart.learning.effects import fit_effects
from tripmart.learning.tariffs import fit_tariffs
from tripmart.operators.staging import recompute_totals, stage_trips
from tripmart.plans.expected import prepend_dependency_ctes

NEW_TRIPS = (
    "{clean_trips with raw_trips = inbox_trips} ANTI JOIN clean_trips USING (trip_id)"
)


def query_history(data_dir, sql):
    return run_sql(
        data_dir, prepend_dependency_ctes(f"-- needs: clean_trips\n{sql}")
    ).to_pandas()


def stage_with_totals(spark, *records):
    return recompute_totals(stage_trips(raw(spark, *records)))


def test_effects_shrink_and_fall_back_for_unseen_categories(spark):
    schema = {"zone": "bigint", "y": "double"}
    model = fit_effects(
        table(spark, [(1, 10.0)] * 2 + [(None, 20.0)] * 2, schema),
        "avg(y)",
        [["zone"]],
        2,
    )
    predictions_df = model.predict(
        table(spark, [(None, None), (1, None), (2, None)], schema)
    )
    assert rows(predictions_df, "zone", "prediction") == [
        (None, 17.5),
        (1, 12.5),
        (2, 15.0),
    ]


def test_tip_model_without_training_data_predicts_zero(spark):
    model = predictions.fit_tip_model(stage_with_totals(spark))
    outlier_df = stage_with_totals(
        spark,
        trip(datetime(2088, 2, 29), ratecodeid=None, extra=-50.0, tip_amount=None),
    )
    assert values(predictions.predict_tips(model, outlier_df), "predicted_tip") == [0]


def huber_loss(features, fares, coefficients):
    abs_residuals = np.abs(fares - features @ coefficients)
    return np.where(
        abs_residuals <= 1, abs_residuals**2 / 2, abs_residuals - 0.5
    ).mean()


def min_huber_loss(features, fares):
    coefficients = np.zeros(3)
    for _ in range(2000):
        sqrt_weights = np.maximum(np.abs(fares - features @ coefficients), 1) ** -0.5
        coefficients = np.linalg.lstsq(
            features * sqrt_weights[:, None], fares * sqrt_weights
        )[0]
    return huber_loss(features, fares, coefficients)


def test_fit_tariffs_minimizes_huber_loss_despite_outliers_and_constant_features(spark):
    rng = np.random.default_rng(0)
    miles = rng.uniform(1, 9, 200)
    minutes = rng.uniform(5, 60, 200)
    noise = rng.normal(size=200)
    outlier_factors = np.where(np.arange(200) % 25 == 0, 100, 1)
    by_rate_code = {
        1: (
            miles,
            minutes,
            (3 + 2.5 * miles + 0.5 * minutes + noise / 10) * outlier_factors,
        ),
        2: (miles, minutes, np.full(200, 64.0)),
        3: (np.full(200, 2.0), np.full(200, 10.0), 50 + 8 * noise),
        4: (miles, 4 * miles, 30 + 3 * miles + 5 * noise),
    }
    samples = [
        (code, d, t * 60, fare)
        for code in by_rate_code
        for d, t, fare in zip(*by_rate_code[code])
    ]
    too_few = [(5, 1.0, 60.0, 9.0)] * 29
    null_code = [(None, 1.0, 60.0, 9.0)] * 40
    too_long = (1, 1.0, 10800.0, 9.0)
    zero_fare = (1, 1.0, 60.0, 0.0)
    measure_types = dict.fromkeys(
        ["trip_distance", "duration_seconds", "fare_amount"], "double"
    )
    schema = {"rate_code_id": "bigint", **measure_types}
    fitted = rows(
        fit_tariffs(
            table(spark, [*samples, *too_few, *null_code, too_long, zero_fare], schema)
        )
    )

    assert [row[:2] for row in fitted] == [(code, 200) for code in by_rate_code]
    assert fitted[0][2:5] == pytest.approx((3, 2.5, 0.5), abs=0.15)
    for code, _, *coefficients, mean_loss in fitted:
        *inputs, fares = by_rate_code[code]
        features = np.column_stack([np.ones(200), *inputs])
        assert mean_loss == pytest.approx(
            huber_loss(features, fares, coefficients), abs=1e-9
        )
        assert mean_loss <= 1.001 * min_huber_loss(features, fares) + 1e-6


def assert_converged(points, result, k):
    cluster_ids = result.cluster_id.to_numpy()
    squared_distances = result.squared_distance
    assert set(cluster_ids) == set(range(k))
    centroids = np.array(
        [points[cluster_ids == cluster].mean(axis=0) for cluster in range(k)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    np.testing.assert_allclose(
        squared_distances, distances[np.arange(len(points)), cluster_ids], atol=1e-9
    )
    np.testing.assert_allclose(squared_distances, distances.min(axis=1), atol=1e-9)


@pytest.mark.parametrize(("distinct_points", "clusters"), [(0, 0), (2, 2), (60, 4)])
def test_k_means_converges_on_all_rows(spark, distinct_points, clusters):
    points = np.random.default_rng(0).random((distinct_points, 2)).tolist() * 2
    points_df = table(spark, points, {"x": "double", "y": "double"}).selectExpr(
        "*", "array(x, y) AS point"
    )
    result = kmeans.k_means(points_df, "point", 4).toPandas()
    assert len(result) == len(points)
    if points:
        assert_converged(result[["x", "y"]].to_numpy(), result, clusters)


def test_k_means_reseeds_initially_empty_cluster(spark, monkeypatch):
    monkeypatch.setattr(
        kmeans, "_draw_centres", lambda *_: {0: np.array([[0.0], [1000.0]])}
    )
    points_df = table(spark, [(0.0,), (1.0,), (9.0,)], {"x": "double"}).selectExpr(
        "x", "array(x) AS point"
    )
    assert rows(kmeans.k_means(points_df, "point", 2), "x", "cluster_id") == [
        (0, 0),
        (1, 0),
        (9, 1),
    ]


def test_demand_forecast_repeats_weekly_pattern_from_short_history(spark):
    days = [after(days=-days_ago) for days_ago in range(1, 11)]
    history = [trip(day) for day in days for _ in range(2 + day.weekday())]
    outliers = [trip(datetime(1969, 12, 31)), trip(after(days=1), pulocationid=2)]
    zones_df = table(spark, [(1,), (2,)], {"location_id": "bigint"})
    forecast_df = demand.zone_demand_forecast(
        stage_with_totals(spark, *history, *outliers), zones_df, after().date(), days=7
    )
    assert [row[2] for row in rows(forecast_df)] == pytest.approx(
        [*range(2, 9), *[0] * 7]
    )


def test_injected_anomalies_get_highest_scores_and_correct_reason(spark):
    jitter = random.Random(0).uniform

    def make_trip(offset_seconds, **overrides):
        miles = overrides.pop("miles", jitter(2.1, 2.7))
        defaults = {
            "seconds": int(miles * jitter(250, 350)),
            "fare": round(miles * jitter(4, 5), 2),
        }
        return trip(
            after(seconds=offset_seconds), trip_distance=miles, **defaults | overrides
        )

    anomalies = {
        "distance": make_trip(0, miles=60.0),
        "duration": make_trip(1, seconds=80_000),
        "fare": make_trip(2, fare=1100.0),
        "tip": make_trip(3, fare=11.0, tip_amount=400.0, total_amount=411.0),
        "surcharges": make_trip(4, fare=11.0, tolls_amount=90.0, total_amount=101.0),
        "total": make_trip(5, total_amount=700.0),
    }
    trip_with_nulls = make_trip(
        6,
        fare=None,
        vendorid=None,
        pulocationid=None,
        ratecodeid=None,
        payment_type=None,
    )
    trips_df = stage_with_totals(
        spark, *anomalies.values(), trip_with_nulls, *map(make_trip, range(7, 400))
    )
    scored = (
        trip_anomaly_scores(trips_df)
        .join(trips_df, "trip_id")
        .orderBy("meter_on")
        .collect()
    )

    assert len(scored) == 400
    assert [row.main_reason for row in scored[:6]] == list(anomalies)
    assert min(row.anomaly_score for row in scored[:6]) > 3 * max(
        row.anomaly_score for row in scored[6:]
    )
