"""Connected components of an edge table. Each iteration is materialized to shared scratch storage."""

from pyspark.sql import DataFrame

from tripmart.functions.expressions import named_columns, with_columns
from tripmart.operators.joins import broadcast_if_small
from tripmart.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` label of each ``node`` in the undirected edges ``a``-``b``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). In each iteration, every node
    merges into the node with the lowest hash among itself and its neighbours. The graph shrinks by a
    constant factor each time, so even a long chain converges quickly and no node accumulates all edges.
    Alternate iterations compare node IDs instead, which contracts a star centred on its smallest node
    in one step.
    """
    edges = materialize(edges.selectExpr("a", "b"), "edges")
    merges: list[DataFrame] = []
    while not merges or not edges.isEmpty():
        merges.append(
            materialize(_contraction_labels(edges, seed=len(merges)), "merges")
        )
        contracted = _relabel(_relabel(edges, "a", merges[-1]), "b", merges[-1])
        edges = materialize(contracted.filter("a <> b").distinct(), "edges")

    # Resolve merges in reverse order, smallest first, so the full node list is joined only once.
    labels = merges.pop()
    while merges:
        labels = _relabel(merges.pop(), "component", labels)
    return materialize(labels, "components")


def _contraction_labels(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(node: str) -> str:
        return f"struct({seed % 2} * xxhash64({node}, {seed}) AS hash, {node} AS node)"

    endpoints = edges.selectExpr(
        "explode(array(a, b)) AS node",
        f"least({sort_key('a')}, {sort_key('b')}) AS lot",
    )
    return endpoints.groupBy("node").agg(*named_columns(component="min(lot).node"))


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    label_lookup = labels.selectExpr(f"node AS {column}", "component AS _label")
    joined = df.join(broadcast_if_small(label_lookup), column, "left")
    return with_columns(joined, **{column: f"coalesce(_label, {column})"}).select(
        *df.columns
    )
