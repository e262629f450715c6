import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import table
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    random_text,
    with_clashing_columns,
)
from tripmart.llm.fingerprints import CHUNK, GEAR, Chunker, containment, fingerprint


def reference_chunks(data, chunker):
    chunks, start, rolling_hash = [], 0, 0
    for end, byte in enumerate(data, start=1):
        rolling_hash = (2 * rolling_hash + int(GEAR[byte])) % 65536
        length = end - start
        threshold_scale = (
            chunker.normalisation
            if length >= chunker.normal
            else 1 / chunker.normalisation
        )
        is_boundary = (
            length >= chunker.shortest
            and rolling_hash < 65536 / chunker.normal * threshold_scale
        )
        if is_boundary or length == chunker.longest or end == len(data):
            chunks.append(data[start:end])
            start, rolling_hash = end, 0
    return chunks


@settings(deadline=None)
@given(
    st.one_of(
        st.binary(max_size=2000),
        st.integers(0, 999).map(lambda n: random_text(n, n).encode()),
    )
)
def test_chunks_match_reference_rolling_hash(data):
    assert list(Chunker().chunks(data)) == reference_chunks(data, Chunker())


def test_normalisation_reduces_chunk_size_variance():
    data = random_text(0, 20_000).encode()
    normalised_sizes, baseline_sizes = (
        [len(chunk) for chunk in Chunker(normalisation=n).chunks(data)] for n in (4, 1)
    )
    assert np.std(normalised_sizes) < 0.5 * np.std(baseline_sizes)


def containment_scores(spark, pairs):
    pairs_df = table(spark, pairs, {"a": "string", "b": "string"})
    return [
        row[0]
        for row in pairs_df.select(
            containment(fingerprint("a"), fingerprint("b"))
        ).collect()
    ]


def test_containment_is_shift_resistant_and_length_weighted(spark):
    text = random_text(1, 3000)
    other = random_text(2, 9000)
    identical, shifted, subset, superset, unrelated = containment_scores(
        spark,
        [
            (text, text),
            (text, f"é{text}"),
            (text, other + text),
            (other + text, text),
            (text, other),
        ],
    )
    assert (identical, unrelated) == (1, 0)
    assert min(shifted, subset) > 0.98
    assert superset == pytest.approx(0.25, abs=0.01)


def test_null_and_empty_texts_match_only_each_other(spark):
    assert containment_scores(
        spark, [(None, ""), ("", "a"), ("a", None), ("a", "a")]
    ) == [1, 0, 0, 1]
    assert containment_scores(spark, []) == []


def test_fingerprints_cover_every_byte_of_edge_case_documents(spark):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    for text, fingerprint_bytes in docs.select("text", fingerprint("text")).collect():
        assert np.frombuffer(fingerprint_bytes, CHUNK)["length"].sum() == len(
            (text or "").encode()
        )
