"""Near-duplicate detection using a Hamming join on MinHash signatures, verified on full shingle sets.

Documents with identical shingle sets are first deduplicated into one node, and only candidate
texts are shuffled. A candidate group that spans several blocks is processed in two passes: the
first compares pairs within each block, which connects most of a large near-duplicate cluster; the
second compares the remaining nodes with the rest of the group. This preserves connectivity, and
only the nodes outside a group's largest component cost more than linear time.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from tripmart.functions.expressions import named_columns, with_columns
from tripmart.llm.batches import map_batches
from tripmart.llm.buckets import (
    BLOCK_ROWS,
    BlockPair,
    candidate_groups,
    compare_blocks,
    assign_blocks,
    skew_join_aggregate,
)
from tripmart.llm.columns import private_name, row_identity, with_struct_fields
from tripmart.llm.minhash import (
    SKETCH,
    HammingIndex,
    MinHash,
    hamming_distances,
    shingle_sets,
    signature_matrix,
)
from tripmart.operators.components import connected_components
from tripmart.operators.joins import broadcast_if_small, force_shuffle_join
from tripmart.sources.scratch import materialize

BLOCK_SHINGLES = 500_000
# Probability that a pair at the similarity threshold falls outside the index's guaranteed radius.
# Nearly all such pairs are still found, since a miss requires too many mismatches in every chunk.
INDEX_MISS_RATE = 1e-3
# Probability that a pair at the similarity threshold is rejected on signature distance alone.
CUTOFF_MISS_RATE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if the Jaccard similarity of their shingle sets is at least ``threshold``."""

    shingle_words: int = 5
    threshold: float = 0.8
    minhash: MinHash = MinHash()


def near_duplicate_groups(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each (doc_id, text) row.

    ``component_id`` is the smallest id in the connected component, and ``kept`` is true if it equals
    the row's id. Texts are compared in full, regardless of length; null texts and texts without words
    never match. Duplicate rows get the same result. A row with a null id is kept only if all ids in
    its component are null. Other columns are ignored, and empty input produces an empty result.
    """
    return _with_canonical_identity(docs, likeness, block_rows).selectExpr(
        "identity.id AS doc_id",
        "n_shingles",
        "keeper.id AS component_id",
        "identity.id <=> keeper.id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Deduplicate ``docs`` to one row per near-duplicate group, preserving all columns.

    The row with the smallest id is kept once, even if duplicated. All texts without words are kept.
    """
    identity_col = private_name("identity")
    dedup_status = _with_canonical_identity(docs, likeness, block_rows).filter(
        "n_shingles > 0"
    )
    dedup_status = dedup_status.groupBy(
        *named_columns(**{identity_col: "identity"}, stays="identity = keeper")
    ).count()
    duplicates = materialize(
        dedup_status.filter("NOT stays OR count > 1"), "surplus-documents"
    )

    keyed_docs = docs.withColumn(identity_col, row_identity("doc_id", "text"))
    unique_docs = keyed_docs.join(
        broadcast_if_small(duplicates.select(identity_col)), identity_col, "left_anti"
    )
    canonical_copies = keyed_docs.join(
        broadcast_if_small(duplicates.filter("stays").select(identity_col)),
        identity_col,
        "left_semi",
    )
    return unique_docs.union(canonical_copies.dropDuplicates([identity_col])).drop(
        identity_col
    )


def _with_canonical_identity(
    docs: DataFrame, likeness: SimilarityConfig, block_rows: int
) -> DataFrame:
    """Return each row's ``identity``, ``n_shingles`` and ``keeper`` (the smallest identity in its component)."""
    texts = docs.select(row_identity("doc_id", "text").alias("identity"), "text")
    compute_sketch = partial(
        likeness.minhash.sketch, shingle_words=likeness.shingle_words
    )
    sketches = materialize(
        with_struct_fields(
            texts, map_batches(col("text"), compute_sketch, SKETCH)
        ).drop("text"),
        "sketches",
    )
    distinct_sets = sketches.filter("n_shingles > 0").groupBy(
        "digest", "n_shingles", "signature"
    )
    distinct_sets = distinct_sets.agg(
        *named_columns(identity="min(identity)")
    ).withColumn("node", monotonically_increasing_id())
    nodes = materialize(distinct_sets, "shingle-sets")

    assignments = nodes.selectExpr("digest", "identity", "node AS component")
    for merges in _run_component_passes(nodes, texts, likeness, block_rows):
        assignments = _merge_components(assignments, merges)
    canonical_ids = assignments.groupBy("component").agg(
        *named_columns(keeper="min(identity)")
    )
    canonical_by_digest = skew_join_aggregate(
        assignments, canonical_ids, "component"
    ).select("digest", "keeper")
    return sketches.join(
        force_shuffle_join(canonical_by_digest), "digest", "left"
    ).selectExpr("identity", "n_shingles", "coalesce(keeper, identity) AS keeper")


def _run_component_passes(
    nodes: DataFrame, texts: DataFrame, likeness: SimilarityConfig, block_rows: int
) -> list[DataFrame]:
    """Return a ``node`` to ``component`` mapping per pass; a second pass, if needed, merges components."""
    minhash = likeness.minhash
    index = HammingIndex(
        minhash.positions, minhash.radius(likeness.threshold, INDEX_MISS_RATE)
    )
    index_keys = nodes.select(
        "node", map_batches(col("signature"), index.keys, "array<bigint>").alias("keys")
    )
    loads = nodes.selectExpr(
        "node",
        f"greatest(1 / {block_rows}, least(n_shingles / {BLOCK_SHINGLES}, 1)) AS load",
    )
    candidates = candidate_groups(
        index_keys.selectExpr("node", "explode(keys) AS key")
    ).join(force_shuffle_join(loads), "node")
    blocked = assign_blocks(
        with_columns(materialize(candidates, "candidates"), settled="false")
    )
    payloads = force_shuffle_join(
        _fetch_candidate_payloads(
            nodes.join(force_shuffle_join(blocked), "node", "left_semi"), texts
        )
    )

    verify_pairs = partial(
        _verify_candidate_pairs,
        likeness=likeness,
        cutoff=minhash.radius(likeness.threshold, CUTOFF_MISS_RATE),
    )
    intra_block_edges = compare_blocks(
        blocked.join(payloads, "node"),
        verify_pairs,
        "a long, b long",
        own_block_only=True,
    )
    components = connected_components(intra_block_edges)
    multi_block_groups = blocked.filter("partners > 1").select("node", "leader", "load")
    if multi_block_groups.isEmpty():
        return [components]
    reblocked = with_columns(
        assign_blocks(_mark_largest_component(multi_block_groups, components)).join(
            payloads, "node"
        ),
        node="component",
    )
    return [
        components,
        connected_components(compare_blocks(reblocked, verify_pairs, "a long, b long")),
    ]


def _fetch_candidate_payloads(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the signature and one representative text for each candidate node."""
    candidates = materialize(
        candidates.select("identity", "node", "signature"), "candidate-sets"
    )
    candidate_texts = texts.join(
        broadcast_if_small(materialize(candidates.drop("signature"), "wanted")),
        "identity",
    )
    node_texts = candidate_texts.select("node", "text").dropDuplicates(["node"])
    return materialize(
        node_texts.join(force_shuffle_join(candidates.drop("identity")), "node"),
        "candidate-texts",
    )


def _merge_components(df: DataFrame, merges: DataFrame) -> DataFrame:
    mapping = force_shuffle_join(
        merges.selectExpr("node AS component", "component AS merged")
    )
    return with_columns(
        df.join(mapping, "component", "left"), component="coalesce(merged, component)"
    ).drop("merged")


def _mark_largest_component(members: DataFrame, components: DataFrame) -> DataFrame:
    """Flag the members of each group's largest component as ``settled``."""
    assignments = _merge_components(with_columns(members, component="node"), components)
    sizes = assignments.groupBy("leader", "component").count()
    largest = sizes.groupBy("leader").agg(
        *named_columns(largest="max(struct(count, component)).component")
    )
    flagged = with_columns(
        skew_join_aggregate(assignments, largest, "leader"),
        settled="component = largest",
    )
    return materialize(flagged.drop("largest"), "crowds")


def _verify_candidate_pairs(
    tile: BlockPair, likeness: SimilarityConfig, cutoff: int
) -> pa.Table:
    """Verify a block pair's candidates by Jaccard similarity and return edges to their component roots."""
    signatures = signature_matrix(tile.members["signature"])
    matches = tile.pairs & (
        hamming_distances(signatures[tile.left], signatures[tile.right]) <= cutoff
    )
    candidate_indices = np.union1d(
        tile.left[matches.any(axis=1)], tile.right[matches.any(axis=0)]
    )
    if len(candidate_indices):
        candidate_sets = shingle_sets(
            tile.members["text"].chunk(0).take(candidate_indices),
            likeness.shingle_words,
        )
        set_sizes = np.zeros(len(tile.nodes), np.int64)
        set_sizes[candidate_indices] = [len(shingles) for shingles in candidate_sets]
        intersection_sizes = tile.overlaps(
            np.repeat(candidate_indices, set_sizes[candidate_indices]),
            np.concatenate(candidate_sets),
        )
        union_sizes = (
            set_sizes[tile.left, None] + set_sizes[tile.right] - intersection_sizes
        )
        threshold = Fraction(likeness.threshold).limit_denominator()
        matches &= (
            threshold.denominator * intersection_sizes
            >= threshold.numerator * union_sizes
        )
    roots = tile.roots(matches)
    is_non_root = roots != tile.nodes
    return pa.table({"a": tile.nodes[is_non_root], "b": roots[is_non_root]})
