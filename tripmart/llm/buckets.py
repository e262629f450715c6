"""Build similarity edges from hash buckets without materializing candidate pairs as rows.

Similar items collide in most hash tables of an index, so buckets are first merged into candidate
groups keyed by their smallest member. Each payload is then shuffled once per group instead of once
per table. Large groups are split into blocks, and each task compares two blocks as matrices.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripmart.functions.expressions import named_columns, with_columns
from tripmart.operators.joins import force_shuffle_join, null_safe_join

BLOCK_ROWS = 1024
_MATRIX_COLUMNS = 2048


def skew_join_aggregate(df: DataFrame, aggregated: DataFrame, key: str) -> DataFrame:
    """Join a DataFrame to its own aggregate on ``key``, allowing Spark to split skewed partitions.

    Skew join optimization requires a separate shuffle on each side, which null-safe keys ensure.
    """
    return null_safe_join(df, force_shuffle_join(aggregated), [key])


def candidate_groups(bucket_keys: DataFrame) -> DataFrame:
    """Return (``node``, ``leader``) rows such that any two nodes sharing a ``key`` share a leader.

    Nodes that appear only in singleton buckets are excluded.
    """
    buckets = bucket_keys.groupBy("key").agg(
        *named_columns(leader="min(node)", members="count(*)")
    )
    shared_buckets = buckets.filter("members > 1").drop("members")
    return (
        skew_join_aggregate(bucket_keys, shared_buckets, "key")
        .select("node", "leader")
        .distinct()
    )


def assign_blocks(members: DataFrame) -> DataFrame:
    """Hash-partition each group's members into blocks with a total ``load`` of about 1 or less.

    Adds ``block`` and ``partners``: a member must be compared with blocks 0 to ``partners`` - 1.
    Members flagged ``settled`` go in the last blocks and need not be compared with each other.
    """
    block_counts = members.groupBy("leader").agg(
        *named_columns(
            unsettled_blocks="ceil(sum(if(settled, 0, load)))",
            settled_blocks="ceil(sum(if(settled, load, 0)))",
        )
    )
    node_hash = "xxhash64(node, leader)"
    blocked_members = with_columns(
        skew_join_aggregate(
            members, block_counts.filter("unsettled_blocks > 0"), "leader"
        ),
        block=f"if(settled, unsettled_blocks + pmod({node_hash}, settled_blocks), pmod({node_hash}, unsettled_blocks))",
        partners="unsettled_blocks + if(settled, 0, settled_blocks)",
    )
    return blocked_members.drop("unsettled_blocks", "settled_blocks")


class BlockPair:
    """The members of two blocks, or of one block that is compared with itself.

    Matrices have a row for each member of ``left`` and a column for each member of ``right``.
    """

    def __init__(self, members: pa.Table, low: int, high: int) -> None:
        self.members = members
        self.nodes = members["node"].to_numpy()
        blocks = members["block"].to_numpy()
        self.left = np.flatnonzero(blocks == low)
        self.right = np.flatnonzero(blocks == high)
        # Boolean mask that selects each pair of members to compare exactly once.
        self.pairs = (self.left[:, None] < self.right) | (low != high)

    def overlaps(self, members: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Return the intersection size for each pair of members, given distinct (member, item) pairs."""
        _, codes, item_counts = np.unique(
            items, return_inverse=True, return_counts=True
        )
        is_shared = item_counts[codes] > 1
        columns = (np.cumsum(item_counts > 1) - 1)[codes[is_shared]]
        order = columns.argsort()
        members = members[is_shared][order]
        columns = columns[order]

        intersection_sizes = np.zeros(self.pairs.shape)
        num_columns = columns.max(initial=-1) + 1
        for offset in range(0, num_columns, _MATRIX_COLUMNS):
            chunk = slice(*columns.searchsorted([offset, offset + _MATRIX_COLUMNS]))
            incidence = np.zeros(
                (len(self.nodes), min(_MATRIX_COLUMNS, num_columns - offset)),
                np.float32,
            )
            incidence[members[chunk], columns[chunk] - offset] = 1
            intersection_sizes += incidence[self.left] @ incidence[self.right].T
        return intersection_sizes.astype(np.int64)

    def roots(self, adjacency: np.ndarray) -> np.ndarray:
        """Return the first node of each member's connected component."""
        rows, columns = np.nonzero(adjacency)
        src, dst = self.left[rows], self.right[columns]
        parent = np.arange(len(self.nodes))
        while len(src):
            np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
            while (parent[parent] != parent).any():
                parent = parent[parent]
            unmerged = parent[src] != parent[dst]
            src = parent[src[unmerged]]
            dst = parent[dst[unmerged]]
        return self.nodes[parent]


def compare_blocks(
    blocked_members: DataFrame,
    compare: Callable[[BlockPair], pa.Table],
    schema: str,
    *,
    own_block_only: bool = False,
) -> DataFrame:
    """Apply ``compare`` to each required block pair, or only within blocks if ``own_block_only`` is set."""

    def compare_pair(key: tuple[pa.Scalar, ...], members: pa.Table) -> pa.Table:
        return compare(
            BlockPair(
                members.sort_by("node").combine_chunks(), key[1].as_py(), key[2].as_py()
            )
        )

    replicated = with_columns(
        blocked_members,
        other="block" if own_block_only else "explode(sequence(0, partners - 1))",
    )
    block_pairs = with_columns(
        replicated, low="least(block, other)", high="greatest(block, other)"
    )
    return block_pairs.groupBy("leader", "low", "high").applyInArrow(
        compare_pair, schema
    )
