from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.builders import write_parquet
from tests.llm.corpora import (
    DOCUMENTS,
    EDGE_CASE_DOCUMENTS,
    document,
    documents,
    mutate_text,
    random_text,
    with_clashing_columns,
)
from tripmart.llm.tables import read_corpus_table
from tripmart.sources.scratch import materialize

# Synthetic documents: a toxic one, and a clean one with an exact duplicate and a near-duplicate.
INJECTED_DOCUMENTS = [
    document(5000, f"{random_text(1, 80)} idiot moron worthless scum"),
    document(5001, random_text(2, 300)),
    document(5002, random_text(2, 300)),
    document(5003, mutate_text(random_text(2, 300), 0, 3)),
]


@pytest.fixture(scope="module")
def stage_results(spark, small_dir):
    docs = read_corpus_table(spark, small_dir, "documents").union(
        documents(spark, INJECTED_DOCUMENTS + EDGE_CASE_DOCUMENTS)
    )
    results = [with_clashing_columns(docs)]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], small_dir), name))
    return results


def test_stages_before_tokenization_preserve_schema_and_row_values(stage_results):
    for input_df, output_df in zip(stage_results, stage_results[1:-1]):
        assert output_df.dtypes == input_df.dtypes
        assert set(output_df.collect()) < set(input_df.collect())


def test_each_stage_outputs_expected_documents(stage_results):
    _, clean, deduped, mixed, encoded = (
        Counter(row.doc_id for row in docs.collect()) for docs in stage_results
    )
    injected_ids = (5000, 5001, 5002, 5003, 9001, 9006)
    assert [clean[doc_id] for doc_id in injected_ids] == [0, 1, 1, 1, 1, 3]
    assert [deduped[doc_id] for doc_id in injected_ids] == [0, 1, 0, 0, 1, 1]
    assert mixed.total() > deduped.total() and all(
        count <= 2 * deduped[doc_id] for doc_id, count in mixed.items()
    )
    assert encoded == mixed


def test_empty_corpus_returns_empty_result(spark, small_dir, tmp_path):
    write_parquet(tmp_path / "documents.parquet", [], DOCUMENTS)
    pq.write_table(
        pq.read_table(f"{small_dir}/labels.parquet"), tmp_path / "labels.parquet"
    )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == [
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "token_ids",
    ]
    assert result.isEmpty()
