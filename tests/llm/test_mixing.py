from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from tests.builders import rows
from tests.compare import assert_matches_sql
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    document,
    documents,
    lowercase_words,
    random_text,
    with_clashing_columns,
)
from tripmart.llm.expected import SOURCE_TARGETS_SQL
from tripmart.llm.mixing import (
    mix_sources,
    mixed_documents,
    cyclic_source_weights,
    source_schedule,
    source_targets,
)
from tripmart.llm.queries import mix_documents

WEIGHTS = {"books": 5, "code": 2, "web": 1}
CORPUS = [
    document(
        i, random_text(i, 5 + i % 40), ("books", "code", "code", *["web"] * 7)[i % 10]
    )
    for i in range(300)
]


def test_redistributes_excess_budget_from_capped_sources():
    sizes = {"a": 10, "b": 40, "c": 150, "d": 0, "e": 0}
    weights = {"a": 5, "b": 2, "c": 1, "d": 9}
    assert source_targets(sizes, weights, 1.5, 2) == {
        "a": 20,
        "b": 80,
        "c": 200,
        "d": 0,
        "e": 0,
    }
    assert source_targets({"a": 100, "b": 100}, weights, 0.7, 2) == pytest.approx(
        {"a": 100, "b": 40}
    )
    assert source_targets({"a": 100, "e": 900}, weights, 1, 2) == {"a": 200, "e": 0}


def test_schedule_interleaves_sources_proportionally(spark):
    block_counts = [6000, 0, 2500, 37]
    seen = Counter()
    for position, (_, stream, block) in enumerate(
        rows(source_schedule(spark, block_counts), "slot", "stream", "block")
    ):
        assert block == seen[stream]
        assert abs(block - position * block_counts[stream] / sum(block_counts)) < 6
        seen[stream] += 1
    assert [seen[stream] for stream in range(4)] == block_counts


def test_blocks_are_full_and_words_are_sampled_at_most_once_per_epoch(spark):
    mix = mix_sources(documents(spark, CORPUS), WEIGHTS, budget=1.2, block_words=32)
    spans_by_slot = defaultdict(list)
    spans_by_doc_epoch = defaultdict(list)
    words_by_source = Counter()
    for span in mix.spans.orderBy("slot", "block_offset").collect():
        spans_by_slot[span.slot, span.source].append((span.block_offset, span.words))
        spans_by_doc_epoch[span.doc_id, span.epoch].append(
            (span.first_word, span.words)
        )
        words_by_source[span.source] += span.words

    for spans in (*spans_by_slot.values(), *spans_by_doc_epoch.values()):
        starts, lengths = zip(*spans)
        assert list(starts) == [0, *accumulate(lengths[:-1])]
    assert sum(
        sum(num_words for _, num_words in spans) != 32
        for spans in spans_by_slot.values()
    ) <= len(WEIGHTS)
    assert words_by_source == {
        row.source: round(row.target) for row in mix.documents.collect()
    }
    assert mix.documents.filter("taken > 2 * size").isEmpty()


def test_order_depends_on_seed_but_not_partitioning(spark):
    def get_span_order(docs, seed):
        return rows(
            mix_sources(docs, WEIGHTS, block_words=32, seed=seed).spans,
            "slot",
            "block_offset",
            "doc_id",
        )

    docs = documents(spark, CORPUS)
    assert (
        get_span_order(docs.repartition(7), 0)
        == get_span_order(docs, 0)
        != get_span_order(docs, 1)
    )


def test_edge_case_rows_are_treated_as_separate_documents(spark):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    weights = cyclic_source_weights(docs, (5, 2, 1))
    mix = mix_sources(docs, weights, budget=2)
    assert weights == {"web": 5, None: 2}
    expected = Counter(
        (doc_id, 2 * len(lowercase_words(text)))
        for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
    )
    assert Counter(rows(mix.documents, "doc_id", "taken")) == expected

    mixed_df = mixed_documents(docs, mix)
    assert mixed_df.columns == docs.columns
    assert Counter(mixed_df.collect()) == Counter(
        2 * [row for row in docs.collect() if lowercase_words(row.text)]
    )


def test_arbitrary_source_names_are_supported_and_sorted_by_code_point(spark):
    names = ["", "${spark.app.name}", "Z", "a'\\\n\x00", "\uffff", "😀", None]
    docs = documents(
        spark, [document(i, "one two", name) for i, name in enumerate(names)]
    )
    weights = cyclic_source_weights(docs, (5, 2, 1))
    assert list(weights.items()) == list(zip(names, (5, 2, 1, 5, 2, 1, 5)))
    assert rows(mix_sources(docs, weights, budget=2).documents, "doc_id", "taken") == [
        (i, 4) for i in range(7)
    ]


def test_empty_input_returns_empty_mix(spark):
    mix = mix_sources(documents(spark, []), WEIGHTS)
    assert mix.documents.isEmpty() and mix.spans.isEmpty()


def test_query_meets_reference_sql_targets(spark, small_dir):
    result = mix_documents(spark, small_dir)
    assert_matches_sql(result.drop("taken", "source"), small_dir, SOURCE_TARGETS_SQL)
    for _, target, sampled_words in (
        result.groupBy("source", "target").sum("taken").collect()
    ):
        assert abs(sampled_words - target) <= 0.5
