from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import rows
from tests.compare import reference_connected_components
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    document,
    documents,
    mutate_text,
    lowercase_words,
    documents_from_texts,
    random_text,
    with_clashing_columns,
)
from tripmart.llm.minhash import HammingIndex, MinHash, shingle_sets
from tripmart.llm.minhash_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tripmart.llm.queries import group_similar_documents
from tripmart.llm.tables import read_corpus_table


def shingles(text, width):
    words = lowercase_words(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_duplicate_groups(texts, width, threshold_pct):
    doc_shingles = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(doc_shingles, 2)
        if doc_shingles[a]
        and 100 * len(doc_shingles[a] & doc_shingles[b])
        >= threshold_pct * len(doc_shingles[a] | doc_shingles[b])
    ]
    group_ids = {i: i for i in doc_shingles} | {
        member: min(group)
        for group in reference_connected_components(edges)
        for member in group
    }
    return sorted(
        (i, len(doc_shingles[i]), group_ids[i], group_ids[i] == i) for i in doc_shingles
    )


@pytest.mark.parametrize("chunk_errors", [0, 1, 2])
@pytest.mark.parametrize("radius", [0, 7, 20])
def test_signatures_within_hamming_radius_always_share_a_key(radius, chunk_errors):
    rng = np.random.default_rng(radius)
    index = HammingIndex(64, radius, chunk_errors)
    originals = rng.integers(1 << 16, size=(200, 64), dtype=np.uint16)
    mutated = originals.copy()
    for signature in mutated:
        # Worst case: mismatches are distributed across the chunks as evenly as possible.
        chunks = [
            list(rng.permutation(chunk))
            for chunk in np.array_split(np.arange(64), index.chunks)
        ]
        start_chunk = rng.integers(index.chunks)
        signature[
            [chunks[(start_chunk + i) % index.chunks].pop() for i in range(radius)]
        ] ^= 1
    original_keys, mutated_keys = (
        index.keys(pa.array([row.tobytes() for row in batch])).to_pylist()
        for batch in (originals, mutated)
    )
    assert all(set(a) & set(b) for a, b in zip(original_keys, mutated_keys))
    assert not any(set(a) & set(b) for a, b in zip(original_keys, original_keys[1:]))


def test_signature_distances_follow_binomial_distribution():
    distances = []
    for seed in range(300):
        words = random_text(seed, 200, vocabulary=10**12).split()
        a, b = MinHash().signatures(
            shingle_sets(pa.array([" ".join(words[:180]), " ".join(words[20:])]), 1)
        )
        distances.append((a != b).sum())
    assert np.mean(distances) == pytest.approx(128 * 0.2, rel=0.04)
    assert np.var(distances) == pytest.approx(128 * 0.2 * 0.8, rel=0.25)
    assert (MinHash().radius(1, 1e-3), MinHash(positions=2).radius(0.5, 0.3)) == (0, 1)


def test_multi_block_cluster_chain_and_threshold_boundary_match_brute_force(spark):
    base = random_text(0, 150)
    prefix = random_text(1, 40)
    boundary_words = random_text(2, 102, vocabulary=10**12).split()
    texts = [mutate_text(base, seed, 1 + seed % 6) for seed in range(120)] + [
        base.upper()
    ] * 3
    texts += [
        f"{prefix} {random_text(seed, 10 + seed % 30)}" for seed in range(200, 260)
    ]
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:87]),
        " ".join(boundary_words[16:]),
        "a b",
        "A\tB ",
        "a",
        "a b c",
        "É",
        "é",
        "",
        "",
    ]
    texts.append(random_text(3, 100))
    for step in range(15):
        texts.append(mutate_text(texts[-1], step, 2))

    result = near_duplicate_groups(
        documents_from_texts(spark, texts), SimilarityConfig(3, 0.85), block_rows=8
    )
    assert rows(result) == brute_force_duplicate_groups(dict(enumerate(texts)), 3, 85)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    duplicates = [
        document(9900, mutate_text(EDGE_CASE_DOCUMENTS[4][1], 0, 500)),
        document(None, random_text(9007, 30).upper()),
    ]
    docs = with_clashing_columns(documents(spark, EDGE_CASE_DOCUMENTS + duplicates))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(tuple(row[:5]) for row in deduped_df.collect()) == Counter(
        set(EDGE_CASE_DOCUMENTS)
    )


def test_returns_one_row_per_edge_case_document(spark):
    expected = Counter(
        (doc_id, len(shingles(text, 5)), doc_id, True)
        for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
    )
    assert (
        Counter(rows(near_duplicate_groups(documents(spark, EDGE_CASE_DOCUMENTS))))
        == expected
    )
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, small_dir):
    texts = dict(
        read_corpus_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert rows(
        group_similar_documents(spark, small_dir)
    ) == brute_force_duplicate_groups(texts, 3, 85)
