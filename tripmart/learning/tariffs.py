"""Estimate each rate code's tariff with Huber regression, which is robust to mistyped fares.

The Huber loss is quadratic for residuals up to 1 and linear beyond. All rate codes are fitted
together, and each iteration is a single aggregation that scores a few candidate tariffs per code.
"""

from pyspark.sql import DataFrame

from tripmart.functions.expressions import array, literal, named_columns, with_columns
from tripmart.operators.joins import broadcast_if_small, union_tables
from tripmart.operators.ranking import deduplicate
from tripmart.sources.scratch import materialize

_TARIFF = ("base_fare", "per_mile", "per_minute")

# Hessian weights for trips with large residuals. A weight of 1 gives iteratively reweighted least
# squares, which never increases the loss; small weights approach Newton's method, which is faster.
_DAMPINGS = (1.0, 0.3, 0.03)

# A rate code has converged, and skips later iterations, once its loss improvement is within tolerance.
_IMPROVED = "loss_before - mean_loss > 1e-7 * mean_loss + 1e-9"

# Keeps the normal equations non-singular when distance or duration is constant.
_RIDGE = 1e-10

# The entries of the normal equations, with d for distance and t for time.
_MOMENTS = {
    "one": "1",
    "d": "miles",
    "t": "minutes",
    "dd": "miles * miles",
    "dt": "miles * minutes",
    "tt": "minutes * minutes",
}


def fit_tariffs(
    trips: DataFrame, min_trips: int = 30, max_seconds: int = 10_800
) -> DataFrame:
    """Return the base fare, per-mile and per-minute rates and mean loss for each rate code with enough trips."""
    valid_trips = trips.filter(
        f"rate_code_id IS NOT NULL AND fare_amount > 0 AND duration_seconds < {max_seconds}"
    )
    regression_cols = named_columns(
        miles="double(trip_distance)",
        minutes="duration_seconds / 60",
        fare="double(fare_amount)",
    )
    samples = materialize(
        valid_trips.groupBy("rate_code_id", *regression_cols).agg(
            *named_columns(n="count(*)")
        ),
        "fares",
    )

    trip_counts = samples.groupBy("rate_code_id").agg(
        *named_columns(total_trips="sum(n)")
    )
    initial_values = dict.fromkeys(_TARIFF, "0D") | {"loss_before": "double('inf')"}
    candidates = materialize(
        with_columns(
            trip_counts.filter(f"total_trips >= {min_trips}"), **initial_values
        ),
        "tariffs",
    )
    iterations = []
    while True:
        iterations.append(materialize(_best_candidates(samples, candidates), "tariffs"))
        unconverged = iterations[-1].filter(_IMPROVED)
        if unconverged.isEmpty():
            break
        candidates = _next_candidates(unconverged)
    converged = union_tables(iterations).filter(f"NOT ({_IMPROVED})")
    return converged.select("rate_code_id", "total_trips", *_TARIFF, "mean_loss")


def _best_candidates(samples: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the lowest-loss candidate per rate code, with its negative gradient and Hessian terms."""
    residuals = with_columns(
        samples.join(broadcast_if_small(candidates), "rate_code_id"),
        r="fare - (base_fare + per_mile * miles + per_minute * minutes)",
    )
    aggregations = {
        "mean_loss": "sum(n * if(abs(r) <= 1, r * r / 2, abs(r) - 0.5)) / total_trips"
    }
    for name, moment in _MOMENTS.items():
        aggregations[f"near_{name}"] = f"sum(if(abs(r) <= 1, n, 0) * {moment})"
        aggregations[f"far_{name}"] = f"sum(if(abs(r) <= 1, 0, n / abs(r)) * {moment})"
    for name in ("one", "d", "t"):
        aggregations[f"pull_{name}"] = (
            f"sum(n * greatest(-1, least(r, 1)) * {_MOMENTS[name]})"
        )
    scored = residuals.groupBy(*candidates.columns).agg(*named_columns(**aggregations))
    return deduplicate(scored, ["rate_code_id"], ["mean_loss", *_TARIFF]).drop(
        "damping"
    )


def _next_candidates(best: DataFrame) -> DataFrame:
    """Take one step per damping factor by eliminating the base fare and solving the remaining 2x2 system."""
    hessian = with_columns(
        best.selectExpr("*", f"explode({array(map(literal, _DAMPINGS))}) AS damping"),
        **{name: f"near_{name} + damping * far_{name}" for name in _MOMENTS},
    )
    centred = with_columns(
        hessian,
        dd=f"dd * (1 + {_RIDGE}D) - d * d / one",
        tt=f"tt * (1 + {_RIDGE}D) - t * t / one",
        dt="dt - d * t / one",
        pull_d="pull_d - pull_one * d / one",
        pull_t="pull_t - pull_one * t / one",
    )
    steps = with_columns(
        centred,
        step_d="coalesce(try_divide(pull_d * tt - pull_t * dt, dd * tt - dt * dt), 0)",
        step_t="coalesce(try_divide(pull_t * dd - pull_d * dt, dd * tt - dt * dt), 0)",
    )
    return steps.selectExpr(
        "rate_code_id",
        "total_trips",
        "base_fare + (pull_one - step_d * d - step_t * t) / one AS base_fare",
        "per_mile + step_d AS per_mile",
        "per_minute + step_t AS per_minute",
        "mean_loss AS loss_before",
        "damping",
    )
