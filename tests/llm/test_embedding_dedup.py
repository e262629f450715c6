import numpy as np
import pyarrow as pa
import pytest

from tests.builders import rows
from tests.compare import reference_connected_components
from tests.llm.corpora import with_clashing_columns
from tripmart.llm.embedding_dedup import ProjectionIndex, near_duplicate_vectors
from tripmart.llm.queries import group_similar_embeddings
from tripmart.llm.tables import read_corpus_table

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def vector_with_cosine_similarity(vector, cosine, rng):
    unit = vector / np.linalg.norm(vector)
    noise = rng.normal(size=len(vector))
    noise -= (noise @ unit) * unit
    return cosine * unit + np.sqrt(1 - cosine**2) * noise / np.linalg.norm(noise)


def brute_force_duplicate_groups(records):
    ids, vectors, labels = map(np.array, zip(*records))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    group_ids = {
        member: min(group)
        for group in reference_connected_components(ids[np.argwhere(adjacency)])
        for member in group
    }
    return sorted(
        (i, degree - 1, group_ids[i], i == group_ids[i])
        for i, degree in zip(ids, adjacency.sum(axis=1))
    )


def test_dense_clusters_chains_and_exact_duplicates_match_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = list(rng.normal(size=(120, 32)))
    vectors += [
        3 * vector_with_cosine_similarity(vectors[0], rng.uniform(0.993, 1), rng)
        for _ in range(90)
    ]
    vectors += [vectors[0]] * 20 + [vectors[1]] * 4
    vectors += [
        vector_with_cosine_similarity(vectors[i], (0.9799, 0.9801)[i % 2], rng)
        for i in range(10, 30)
    ]
    for _ in range(12):
        vectors.append(vector_with_cosine_similarity(vectors[-1], 0.985, rng))
    records = [
        (i, vector.tolist(), int(i % 17 == 16)) for i, vector in enumerate(vectors)
    ]

    result = near_duplicate_vectors(
        spark.createDataFrame(records, VECTOR_SCHEMA), block_rows=16
    )
    assert rows(result) == brute_force_duplicate_groups(records)


@pytest.mark.parametrize("vectors", [1000, 10**9])
def test_index_has_high_recall_at_threshold_and_few_false_positives(vectors):
    rng = np.random.default_rng(1)
    index = ProjectionIndex.tuned(0.98, 1e-3, vectors)
    originals = rng.normal(size=(2000, 64))
    neighbours = [
        vector_with_cosine_similarity(vector, 0.98, rng) for vector in originals
    ]
    original_keys, neighbour_keys = (
        np.array(index.keys(pa.array(list(batch))).to_pylist())
        for batch in (originals, neighbours)
    )
    assert (original_keys == neighbour_keys).any(axis=1).mean() >= 0.995
    assert (original_keys[1:] == original_keys[:-1]).any(axis=1).mean() <= 0.002


def test_handles_edge_case_vectors(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [1.0, -inf]]
    records = [(10 + i, vector, 0) for i, vector in enumerate(invalid_vectors * 2)] + [
        (30, [1.0, 2.0], None)
    ] * 2
    records += [(1, [1.0, 2.0], 0)] * 2 + [
        (2, [1e300, 2e300], 0),
        (None, [1e-300, 2e-300], 0),
        (3, [1.0, 2.0, 0.0], 0),
    ]
    vectors_df = with_clashing_columns(spark.createDataFrame(records, VECTOR_SCHEMA))

    duplicate_rows = [
        (None, 3, 1, False),
        (1, 3, 1, True),
        (1, 3, 1, True),
        (2, 3, 1, False),
    ]
    assert rows(near_duplicate_vectors(vectors_df)) == [
        *duplicate_rows,
        *((i, 0, i, True) for i in (3, *range(10, 22), 30, 30)),
    ]
    assert near_duplicate_vectors(vectors_df.limit(0)).isEmpty()


def test_query_matches_brute_force(spark, small_dir):
    records = read_corpus_table(spark, small_dir, "embeddings").collect()
    assert rows(
        group_similar_embeddings(spark, small_dir)
    ) == brute_force_duplicate_groups(records)
