"""k-means with multiple initialisations, each run to convergence, and reseeding of empty clusters.

MLlib uses a single initialisation and may return fewer clusters than requested. Here all runs
share each scan of the data, and only their centroids are collected to the driver.
"""

import json
from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame

from tripmart.functions.expressions import array, literal, named_columns, with_columns

NUM_STARTS = 12

# Centroids keyed by run id (the _start column).
Centroids = Mapping[int, np.ndarray]

_CONVERGENCE_TOLERANCE = 1e-12


def k_means(
    rows: DataFrame, vector_col: str, k: int, num_starts: int = NUM_STARTS
) -> DataFrame:
    """Cluster the array column ``vector_col``, adding ``cluster_id`` and ``squared_distance`` to the centroid.

    Produces ``k`` clusters, or one per distinct vector if there are fewer than ``k``. The input is
    scanned on every iteration, so it should be materialized.
    """
    active = _draw_centres(rows, vector_col, k, num_starts)
    if not active:
        return with_columns(rows, cluster_id="0L", squared_distance="0D")
    converged: dict[tuple[float, int], np.ndarray] = {}
    while active:
        previous, active = active, {}
        for run_id, (cost, centroids) in _update_centroids(
            rows, vector_col, previous
        ).items():
            if np.abs(centroids - previous[run_id]).max() <= _CONVERGENCE_TOLERANCE:
                converged[cost, run_id] = centroids
            else:
                active[run_id] = centroids
    return _assign_clusters(rows, vector_col, {0: converged[min(converged)]}).drop(
        "_start"
    )


def _draw_centres(
    rows: DataFrame, vector_col: str, k: int, num_starts: int
) -> Centroids:
    """Sample initial centroids weighted by squared distance (k-means++; Arthur and Vassilvitskii, 2007)."""
    centroids_by_run = {run_id: np.empty(0) for run_id in range(num_starts)}
    for draw in range(k):
        # Weighted sampling: an exponential variate is the minimum with probability proportional to its rate.
        variate = f"-ln((shiftrightunsigned(xxhash64({vector_col}, _start, {draw}), 11) + 1) / pow(2, 53))"
        candidates = _assign_clusters(rows, vector_col, centroids_by_run).filter(
            "squared_distance IS DISTINCT FROM 0"
        )
        samples = candidates.groupBy("_start").agg(
            *named_columns(
                row=f"min_by({vector_col}, {variate} / coalesce(squared_distance, 1))"
            )
        )
        centroids_by_run |= {
            run_id: np.array([*centroids_by_run[run_id], row])
            for run_id, row in samples.collect()
        }
    return {
        run_id: centroids
        for run_id, centroids in centroids_by_run.items()
        if len(centroids)
    }


def _assign_clusters(
    rows: DataFrame, vector_col: str, centroids_by_run: Centroids
) -> DataFrame:
    """Replicate each row per run (``_start``) and assign it to that run's nearest centroid."""
    runs_json = json.dumps(
        [
            {"_start": run_id, "_centres": centroids.tolist()}
            for run_id, centroids in centroids_by_run.items()
        ]
    )
    runs = f"from_json({literal(runs_json)}, 'array<struct<_start: int, _centres: array<array<double>>>>')"
    squared_diffs = f"zip_with({vector_col}, centre, (x, c) -> (x - c) * (x - c))"
    distances = f"transform(_centres, centre -> aggregate({squared_diffs}, 0D, (total, square) -> total + square))"
    return with_columns(
        with_columns(rows.selectExpr("*", f"inline({runs})"), _distances=distances),
        cluster_id="array_position(_distances, array_min(_distances)) - 1",
        squared_distance="array_min(_distances)",
    ).drop("_centres", "_distances")


def _update_centroids(
    rows: DataFrame, vector_col: str, centroids_by_run: Centroids
) -> dict[int, tuple[float, np.ndarray]]:
    """Return each run's cost and new centroids, reseeding an empty cluster with the row farthest from its centroid."""
    k, dims = next(iter(centroids_by_run.values())).shape
    aggregations = named_columns(
        mean=array(f"avg({vector_col}[{i}])" for i in range(dims)),
        cost="sum(squared_distance)",
    )
    clusters = (
        _assign_clusters(rows, vector_col, centroids_by_run)
        .groupBy("_start", "cluster_id")
        .agg(*aggregations)
        .collect()
    )
    updated = {}
    for run_id, centroids in centroids_by_run.items():
        run_clusters = sorted(
            cluster for cluster in clusters if cluster["_start"] == run_id
        )
        means = {cluster.cluster_id: cluster.mean for cluster in run_clusters}
        if empty_ids := set(range(k)) - set(means):
            farthest = (
                _assign_clusters(rows, vector_col, {run_id: centroids})
                .orderBy("squared_distance", ascending=False)
                .first()
            )
            means[min(empty_ids)] = farthest[vector_col]
        updated[run_id] = sum(cluster.cost for cluster in run_clusters), np.array(
            [means.get(i, centroids[i]) for i in range(k)]
        )
    return updated
