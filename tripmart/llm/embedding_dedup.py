"""Detect near-duplicate vectors with Euclidean p-stable LSH (Datar et al., 2004).

For normalised vectors, a cosine similarity threshold is equivalent to a Euclidean radius. Each hash
table buckets a vector by several randomly shifted, quantised Gaussian projections, so vectors within
the radius collide in at least one table with high probability. Candidate pairs are then verified
using exact cosine similarity.
"""

from dataclasses import dataclass
from functools import partial
from itertools import count
from math import ceil, erf, exp, log, pi, sqrt
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id

from tripmart.functions.expressions import named_columns, with_columns
from tripmart.llm.batches import list_array, map_batches
from tripmart.llm.buckets import (
    BLOCK_ROWS,
    BlockPair,
    candidate_groups,
    compare_blocks,
    assign_blocks,
    skew_join_aggregate,
)
from tripmart.llm.words import segment_ids, splitmix64
from tripmart.operators.components import connected_components
from tripmart.operators.joins import force_shuffle_join
from tripmart.sources.scratch import materialize

RADII_PER_BUCKET = 10
_IS_VALID_VECTOR = """label IS NOT NULL AND exists(embedding, x -> x <> 0)
    AND forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"""


@dataclass(frozen=True)
class ProjectionIndex:
    """LSH index of ``tables`` hash tables, each keyed by ``projections`` projections quantised to ``width``."""

    tables: int
    projections: int
    width: float
    seed: int = 0

    @classmethod
    def tuned(cls, min_cosine: float, miss_rate: float, num_vectors: int) -> Self:
        """Return the smallest index whose false negative rate at the threshold is at most ``miss_rate``.

        The projection count grows with the number of comparable vectors, so that most of them
        never collide with an unrelated vector.
        """
        radius = sqrt(max(2 - 2 * min_cosine, 1e-9))
        width = RADII_PER_BUCKET * min(radius, 0.4)
        p_near = collision_probability(radius, width)
        p_unrelated = collision_probability(sqrt(2), width)
        for projections in count(1):
            tables = ceil(log(miss_rate) / log(1 - p_near**projections))
            if num_vectors * tables * p_unrelated**projections <= 0.25:
                return cls(tables, projections, width)

    def keys(self, vectors: pa.ListArray) -> pa.ListArray:
        """Return each vector's bucket key in every table. Vectors of different dimensions share no buckets."""
        dims = vectors.value_lengths().to_numpy()
        keys = np.empty((len(vectors), self.tables), np.uint64)
        for dim in np.unique(dims):
            dim_mask = dims == dim
            matrix = _to_scaled_matrix(vectors.filter(dim_mask))
            unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
            rng = np.random.default_rng([self.seed, dim])
            for table in range(self.tables):
                directions = rng.normal(size=(dim, self.projections))
                shifts = rng.random(self.projections)
                salts = rng.integers(1 << 64, size=self.projections, dtype=np.uint64)
                bins = np.floor(unit_vectors @ directions / self.width + shifts).astype(
                    np.int64
                )
                keys[dim_mask, table] = splitmix64(bins.view(np.uint64) + salts).sum(
                    axis=1
                )
        return list_array(
            keys.view(np.int64).ravel(), np.full(len(vectors), self.tables)
        )


def collision_probability(distance: float, width: float) -> float:
    """Return the probability that points ``distance`` apart collide under one quantised Gaussian projection."""
    ratio = width / distance
    return erf(ratio / sqrt(2)) - sqrt(2 / pi) / ratio * (1 - exp(-(ratio**2) / 2))


def near_duplicate_vectors(
    vectors: DataFrame,
    *,
    min_cosine: float = 0.98,
    miss_rate: float = 1e-3,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cluster vectors by linking rows with the same label and cosine similarity of at least ``min_cosine``.

    Reads ``vec_id``, ``embedding`` and ``label``, ignoring other columns. For each input row, returns
    ``vec_id``, ``n_links`` (the number of directly linked rows), ``component_id`` (the minimum id in
    its connected component) and ``kept``. Empty input produces an empty result.

    Pairs below the threshold are never linked. Pairs at the threshold are missed with probability at
    most ``miss_rate``, and more similar pairs far less often. Exact duplicates are linked to each
    other and deduplicated before comparison.

    Rows are left unlinked if the label is null, or if the vector is null, empty, all zeros or contains
    a null or non-finite value. Vectors of different dimensions are never linked. A row with a null id
    is kept only if every id in its component is null.
    """
    content_hash = "struct(xxhash64(label, embedding) AS high, xxhash64(1, label, embedding) AS low)"
    rows = vectors.selectExpr(
        "vec_id",
        "label",
        "embedding",
        f"if({_IS_VALID_VECTOR}, {content_hash}, NULL) AS content",
    )
    distinct = rows.filter("content IS NOT NULL").groupBy(
        "content", "label", "embedding"
    )
    distinct = distinct.agg(*named_columns(copies="count(*)", first_id="min(vec_id)"))
    nodes = materialize(
        distinct.withColumn("node", monotonically_increasing_id()), "vectors"
    )

    edges = materialize(
        _find_similarity_edges(nodes, min_cosine, miss_rate, block_rows), "vector-links"
    )
    degrees = edges.groupBy("node").agg(*named_columns(partners="sum(partners)"))
    components = connected_components(
        edges.filter("node <> root").selectExpr("node AS a", "root AS b")
    )
    enriched_nodes = nodes.drop("embedding").join(
        force_shuffle_join(degrees), "node", "left"
    )
    enriched_nodes = with_columns(
        enriched_nodes.join(force_shuffle_join(components), "node", "left"),
        component="coalesce(component, node)",
    )
    component_ids = enriched_nodes.groupBy("component").agg(
        *named_columns(smallest_id="min(first_id)")
    )
    clustered_nodes = skew_join_aggregate(enriched_nodes, component_ids, "component")
    results = rows.join(
        force_shuffle_join(clustered_nodes), "content", "left"
    ).selectExpr(
        "vec_id",
        "coalesce(copies - 1, 0) + coalesce(partners, 0) AS n_links",
        "coalesce(smallest_id, vec_id) AS component_id",
    )
    return with_columns(results, kept="vec_id <=> component_id")


def _find_similarity_edges(
    nodes: DataFrame, min_cosine: float, miss_rate: float, block_rows: int
) -> DataFrame:
    """Return each linked node's matching row count (``partners``) and component ``root`` per block pair."""
    max_label_count = nodes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    index = ProjectionIndex.tuned(min_cosine, miss_rate, max_label_count)
    hashed = nodes.select(
        "node",
        "label",
        map_batches(col("embedding"), index.keys, "array<bigint>").alias("buckets"),
    )
    keys = hashed.selectExpr("node", "label", "explode(buckets) AS bucket")
    candidates = materialize(
        candidate_groups(keys.selectExpr("node", "xxhash64(bucket, label) AS key")),
        "candidates",
    )

    leaders = candidates.groupBy("node").agg(
        *named_columns(leaders="collect_list(leader)")
    )  # at most one per table
    payloads = nodes.select("node", "embedding", "copies").join(
        force_shuffle_join(leaders), "node"
    )
    block_assignments = assign_blocks(
        with_columns(candidates, load=f"1 / {block_rows}", settled="false")
    )
    blocks = block_assignments.join(force_shuffle_join(payloads), "node")
    return compare_blocks(
        blocks,
        partial(_compare_block_pair, min_cosine=min_cosine),
        "node long, root long, partners long",
    )


def _compare_block_pair(tile: BlockPair, min_cosine: float) -> pa.Table:
    matrix = _to_scaled_matrix(tile.members["embedding"].chunk(0))
    norms = np.linalg.norm(matrix, axis=1)
    similarities = (
        matrix[tile.left]
        @ matrix[tile.right].T
        / np.outer(norms[tile.left], norms[tile.right])
    )
    adjacency = tile.pairs & (similarities >= min_cosine)

    # A pair can appear in several candidate groups. Count its edge only in the group with the smallest leader.
    leaders = tile.members["leaders"].chunk(0)
    member_indices = segment_ids(leaders.value_lengths().to_numpy())
    group_ids = leaders.flatten().to_numpy()
    has_smaller_leader = group_ids < tile.members["leader"][0].as_py()
    adjacency &= (
        tile.overlaps(member_indices[has_smaller_leader], group_ids[has_smaller_leader])
        == 0
    )

    row_counts = tile.members["copies"].to_numpy()
    degrees = np.zeros(len(row_counts), np.int64)
    degrees[tile.left] += adjacency @ row_counts[tile.right]
    degrees[tile.right] += row_counts[tile.left] @ adjacency
    return pa.table(
        {"node": tile.nodes, "root": tile.roots(adjacency), "partners": degrees}
    ).filter(degrees > 0)


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack equal-length vectors as float64 rows, each scaled by a power of two to avoid overflow when squared."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)
