"""PageRank over a weighted graph.

Scores are proportional to the expected time spent at each node by random walks that start from every
node and terminate instead of teleporting. Visits are accumulated iteratively: after iteration k, the
``wave`` column holds the probability mass after k transitions between distinct nodes. This mass soon
decays by a constant factor per iteration, so the remaining terms are summed as a geometric series.
"""

from pyspark.sql import DataFrame

from tripmart.functions.expressions import literal, named_columns, stack
from tripmart.operators.joins import force_shuffle_join, null_safe_join
from tripmart.sources.scratch import materialize

# Upper bound on the total (L1) error of the scores.
CONVERGENCE_TOLERANCE = 1e-12

_CHECKPOINT_INTERVAL = 8


def page_rank(edges: DataFrame, damping: float = 0.85) -> DataFrame:
    """Return the PageRank ``score`` (stationary probability) of each ``node``.

    ``edges`` is a materialized table of non-null ``source`` and ``target`` with a positive ``weight``.
    With probability ``damping`` the walk follows an edge; otherwise, and always from a dangling node,
    it teleports to a random node. Transitions are partitioned by source and cached, so an iteration
    shuffles only one sum per node.
    """
    if not 0 <= damping <= 0.95:
        raise ValueError("damping must lie between 0 and 0.95")
    transitions = materialize(_transition_probabilities(edges, damping), "moves")
    cached_transitions = (
        transitions.repartition("node").sortWithinPartitions("node").persist()
    )
    state = transitions.filter("node = target").selectExpr(
        "node", "1D AS wave", "0D AS arrivals"
    )
    try:
        while True:
            for _ in range(_CHECKPOINT_INTERVAL):
                state = _propagate_scores(state, cached_transitions)
            state = materialize(state, "walk")
            if (scores := _extrapolate_scores(state, damping)) is not None:
                return scores
    finally:
        cached_transitions.unpersist()


def _extrapolate_scores(state: DataFrame, damping: float) -> DataFrame | None:
    """Extrapolate scores from the latest decay ratio, or return None if the error bound exceeds the tolerance."""
    decay_ratio = (
        state.selectExpr("try_divide(sum(wave), sum(previous))").first()[0] or 0.0
    )
    raw_score = f"dwell * (arrivals + wave / {literal(1 - decay_ratio)})"
    total, residual = state.selectExpr(
        f"sum({raw_score})", f"sum(abs(wave - {literal(decay_ratio)} * previous))"
    ).first()
    if total and 2 * residual > CONVERGENCE_TOLERANCE * total * (1 - decay_ratio) * (
        1 - damping
    ):
        return None
    return state.selectExpr("node", f"{raw_score} / {literal(total)} AS score")


def _transition_probabilities(edges: DataFrame, damping: float) -> DataFrame:
    """Compute the transition probabilities between distinct nodes.

    Every node also gets a zero-probability self-transition with ``dwell``, the expected steps per visit.
    """
    damping_sql = literal(float(damping))
    endpoint_exprs = [
        ("source", "double(weight)", "source = target"),
        ("target", "0D", "false"),
    ]
    endpoints = edges.selectExpr(stack(["source", "weight", "is_loop"], endpoint_exprs))
    self_loop_probability = (
        f"coalesce({damping_sql} * sum(weight) FILTER (WHERE is_loop) / sum(weight), 0)"
    )
    nodes = endpoints.groupBy("source").agg(
        *named_columns(
            outflow="sum(weight)", dwell=f"1 / (1 - {self_loop_probability})"
        )
    )
    transitions = null_safe_join(
        edges.filter("source <> target"), nodes, ["source"]
    ).selectExpr(
        "source AS node",
        "target",
        f"{damping_sql} * dwell * weight / outflow AS chance",
        "NULL AS dwell",
    )
    return transitions.union(
        nodes.selectExpr("source AS node", "source AS target", "0D", "dwell")
    )


def _propagate_scores(state: DataFrame, transitions: DataFrame) -> DataFrame:
    # Each node's self-transition carries its state into the next iteration.
    agg_exprs = named_columns(
        wave="sum(wave * chance)",
        previous="max(if(node = target, wave, NULL))",
        arrivals="max(if(node = target, arrivals + wave, NULL))",
        dwell="max(dwell)",
    )
    contributions = transitions.join(force_shuffle_join(state.drop("dwell")), "node")
    return (
        contributions.groupBy("target")
        .agg(*agg_exprs)
        .withColumnRenamed("target", "node")
    )
