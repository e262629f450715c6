"""Test the generic operators against brute-force reference implementations."""

import math
import random
from collections import defaultdict

import pytest

from tests.builders import after, rows, table
from tests.compare import (
    group_members_by_label,
    reference_connected_components,
    reference_pagerank,
)
from tripmart.operators.asof import asof_join
from tripmart.operators.components import connected_components
from tripmart.operators.page_rank import page_rank
from tripmart.operators.percentiles import exact_percentiles


def test_exact_percentiles(spark):
    rng = random.Random(0)
    samples = [(None, rng.gauss(0, 50)) for _ in range(101)]
    samples += [(1, 600 + rng.random() / 100) for _ in range(1000)]
    samples += [(2, rng.choice([0.0, 5.0, 5.0, None])) for _ in range(40)]
    samples += [(3, 7.0), (4, None), *((5, float(x)) for x in range(10))]
    percentiles = {"p1": 1, "p50": 50, "p90": 90, "p100": 100}

    groups = defaultdict(list)
    for key, x in samples:
        if x is not None:
            groups[key].append(x)
    expected = [
        (
            key,
            len(xs),
            *(
                sorted(xs)[math.ceil(len(xs) * p / 100) - 1]
                for p in percentiles.values()
            ),
        )
        for key, xs in groups.items()
    ]
    samples_df = table(spark, samples, {"key": "bigint", "x": "double"})
    assert rows(exact_percentiles(samples_df, ["key"], "x", percentiles)) == expected


def test_asof_join(spark):
    choice = random.Random(0).choice
    timestamps = [None, *(after(seconds=15 * step) for step in range(200))]
    left, right = (
        [(n, choice([1, 2, 3, None]), choice(timestamps)) for n in range(300)]
        for _ in range(2)
    )

    def find_latest_match(key, left_ts):
        candidates = [
            ((left_ts - right_ts).total_seconds(), right_id)
            for right_id, right_key, right_ts in right
            if None not in (key, left_ts, right_ts) and right_key == key
        ]
        return min(
            (pair for pair in candidates if 0 <= pair[0] <= 90), default=(None, None)
        )[1]

    schema = {"id": "bigint", "key": "bigint", "at": "timestamp_ntz"}
    joined_df = asof_join(
        table(spark, left, schema), table(spark, right, schema), ["key"], "at", "id", 90
    )
    assert rows(joined_df, "id", "match.id") == [
        (n, find_latest_match(key, left_ts)) for n, key, left_ts in left
    ]


def test_connected_components_on_long_chain_star_and_random_edges(spark):
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(300)] + [(1000, n) for n in range(1000, 1100)]
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(100)
    ]
    edges += [(5000, 5000), (1, 0)]
    labels_df = connected_components(
        table(spark, edges, {"a": "bigint", "b": "bigint"})
    )
    assert group_members_by_label(
        rows(labels_df, "component", "node")
    ) == reference_connected_components(edges)


@pytest.mark.parametrize(
    ("edges", "damping"),
    [
        ([(0, 0, 5), (0, 1, 1), (1, 0, 2), (1, 2, 2), (3, 0, 1), (3, 1, 7)], 0.85),
        ([(0, 1, 1), (1, 0, 1), (2, 0, 1)], 0.5),
        ([(0, 1, 1)], 0.85),
    ],
    ids=["mixed", "swinging", "dead end"],
)
def test_page_rank_matches_reference(spark, edges, damping):
    edges_df = table(
        spark, edges, dict.fromkeys(["source", "target", "weight"], "bigint")
    )
    assert dict(rows(page_rank(edges_df, damping))) == pytest.approx(
        reference_pagerank(edges, damping), abs=1e-11
    )


def test_page_rank_of_empty_graph_is_empty(spark):
    assert page_rank(
        table(spark, [], dict.fromkeys(["source", "target", "weight"], "bigint"))
    ).isEmpty()
