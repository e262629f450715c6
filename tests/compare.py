"""Helpers for comparing results with each other, with DuckDB queries and with reference implementations."""

from collections import defaultdict
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def assert_matches_sql(df, data_dir, sql):
    assert_same_table(df.toArrow(), run_sql(data_dir, sql))


def assert_same_rows(left, right):
    assert_same_table(left.toArrow(), right.toArrow())


def assert_same_table(actual, expected):
    """Assert equal column names, types and rows, ignoring row order. Floats use a 1e-12 relative tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows

    float_columns = {
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    }
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_columns:
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-12, atol=1e-15, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_row, expected_row = next(
                pair for pair in pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(f"{name} differs:\n{actual_row}\n{expected_row}")


def group_members_by_label(labelled_members):
    """Group (label, member) pairs by label and return the member sets."""
    groups = defaultdict(set)
    for label, member in labelled_members:
        groups[label].add(member)
    return set(map(frozenset, groups.values()))


def reference_connected_components(edges):
    """Return the connected components of an undirected edge list as sets of nodes."""
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def reference_pagerank(edges, damping):
    """Compute PageRank over (source, target, weight) edges using powers of the transition matrix."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transitions = damping * weights / weights.sum(axis=1, keepdims=True) + (
        1 - damping
    ) / len(nodes)
    return dict(zip(nodes, np.linalg.matrix_power(transitions, 256)[0]))
