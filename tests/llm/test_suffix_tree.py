import random
from collections import Counter, defaultdict
from functools import cache
from math import isfinite, log, log10

import pyarrow as pa
import pytest

from tests.builders import rows
from tests.compare import assert_matches_sql
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    lowercase_words,
    documents_from_texts,
    random_text,
    with_clashing_columns,
)
from tripmart.llm import suffix_tree
from tripmart.llm.expected import UNIGRAM_SCORES_SQL
from tripmart.llm.queries import score_document_likelihood
from tripmart.llm.suffix_tree import (
    DISCOUNT,
    PRIOR,
    _count_tokens_per_batch,
    train_suffix_tree,
)

END = None
PHRASES = ["New York city", "old york minster", "in new york state", "of the"]


def random_text_with_phrases(seed):
    rng = random.Random(seed)
    parts = (
        rng.choice([*PHRASES, random_text(rng.random(), 2, 400)])
        for _ in range(rng.randrange(9))
    )
    return " ".join(parts)


class ReferenceSuffixTree:
    """Pure-Python reference implementation of the suffix tree language model."""

    def __init__(self, texts, min_count):
        self.counts = Counter()
        self.successors = defaultdict(list)
        for tokens in ([END, *lowercase_words(text), END] for text in texts):
            for end in range(2, len(tokens) + 1):
                self.counts.update(
                    tuple(tokens[start:end]) for start in range(max(end - 4, 0), end)
                )
        for ngram, count in self.counts.items():
            if count >= min_count:
                self.successors[ngram[:-1]].append(ngram[-1])
        self.total = 1 + sum(
            count + 1 for ngram, count in self.counts.items() if len(ngram) == 1
        )
        self.state = cache(self.state)

    def state(self, context):
        context_count = self.counts[context]
        backoff_probs = {
            token: self.chance(context[1:], token) for token in self.successors[context]
        }
        probs = {
            t: (self.counts[(*context, t)] - DISCOUNT + PRIOR * p)
            / (context_count + PRIOR)
            for t, p in backoff_probs.items()
        }
        backoff_weight = (1 - sum(probs.values())) / (1 - sum(backoff_probs.values()))
        divergence = sum(
            p * log(p / backoff_probs[token]) for token, p in probs.items()
        ) + (1 - sum(probs.values())) * log(backoff_weight)
        return (
            (probs, backoff_weight)
            if context_count * divergence >= 4 * len(probs)
            else ({}, 1)
        )

    def chance(self, context, token):
        if not context:
            return (self.counts[(token,)] + 1) / self.total
        probs, backoff_weight = self.state(context)
        return probs.get(token) or backoff_weight * self.chance(context[1:], token)

    def score(self, text):
        tokens = [END, *lowercase_words(text), END]
        return sum(
            log10(self.chance(tuple(tokens[max(i - 3, 0) : i]), tokens[i]))
            for i in range(1, len(tokens))
        )


@pytest.mark.parametrize("head_size", [0, 20, 10_000])
def test_scores_match_normalized_reference_model(spark, head_size):
    train_texts = [random_text_with_phrases(seed) for seed in range(400)]
    held_out_texts = [random_text_with_phrases(-seed - 0.5) for seed in range(40)]
    reference = ReferenceSuffixTree(train_texts, min_count=3)
    vocabulary = [ngram[0] for ngram in reference.counts if len(ngram) == 1] + [
        "never seen"
    ]
    for context in [(), (END,), ("york",), ("in", "new", "york"), ("never seen",)]:
        assert sum(
            reference.chance(context, token) for token in vocabulary
        ) == pytest.approx(1)
    assert (
        reference.state(("in", "new", "york"))[0]
        and not reference.state(("city", "old", "york"))[0]
    )

    texts = [*held_out_texts, *train_texts[:20], None, "never seen york"]
    tree = train_suffix_tree(
        documents_from_texts(spark, train_texts), min_count=3, head_size=head_size
    )
    assert max(len(gains) for _, gains in tree.head_weights.value) <= head_size
    scored_df = tree.score(documents_from_texts(spark, texts))
    assert [score for _, score in rows(scored_df, "doc_id", "score")] == pytest.approx(
        list(map(reference.score, texts))
    )


def test_edge_case_documents_get_finite_scores(spark):
    docs_df = with_clashing_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    scored_rows = train_suffix_tree(docs_df).score(docs_df).collect()
    expected = Counter(
        (doc_id, len(lowercase_words(text)) + 1, "unrelated")
        for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
    )
    assert (
        Counter((row.doc_id, row.n_tokens, row.run) for row in scored_rows) == expected
    )
    assert all(isfinite(row.score) and row.score < 0 for row in scored_rows)


def test_empty_tables(spark):
    untrained_tree = train_suffix_tree(documents(spark, []))
    assert rows(
        untrained_tree.score(documents_from_texts(spark, ["a b"])),
        "n_tokens",
        "n_known",
        "score",
    ) == [(3, 0, 0)]
    assert untrained_tree.score(documents(spark, [])).isEmpty()


def test_query_reports_unigram_baseline_and_outperforms_it_on_held_out_texts(
    spark, medium_dir
):
    result_df = score_document_likelihood(spark, medium_dir)
    assert_matches_sql(result_df.drop("score"), medium_dir, UNIGRAM_SCORES_SQL)
    gains = [
        gain for (gain,) in rows(result_df.filter("held_out"), "score - base_score")
    ]
    assert sum(gains) > 0 and sum(gain > 0 for gain in gains) > 0.5 * len(gains)


def test_token_counts_are_preaggregated_per_batch():
    (counts,) = _count_tokens_per_batch(
        iter([pa.record_batch({"text": ["the THE " * 500 + "cab", None]})])
    )
    assert sorted(counts["count"].to_pylist()) == [1, 2, 1000]


def shuffle_write_records(spark, job_group):
    sc = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    sc.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    attempts = (
        sc.statusStore().lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    )
    return sum(attempt.shuffleWriteRecords() for attempt in attempts)


def test_rare_ngrams_are_not_shuffled_individually_and_bucketing_preserves_scores(
    spark, monkeypatch
):
    monkeypatch.setattr(suffix_tree, "_BUCKET_TOKENS", 5_000)
    rng = random.Random(1)
    words = [f"w{n}" for n in range(400)]
    train_texts = [
        " ".join([random_text_with_phrases(seed), *rng.choices(words, k=100)])
        for seed in range(400)
    ]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "training")
    try:
        tree = train_suffix_tree(
            documents_from_texts(spark, train_texts).coalesce(2), min_count=5
        )
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < shuffle_write_records(spark, "training") < tree.tokens / 4

    reference = ReferenceSuffixTree(train_texts, min_count=5)
    scored_df = tree.score(documents_from_texts(spark, train_texts))
    assert [score for _, score in rows(scored_df, "doc_id", "score")] == pytest.approx(
        list(map(reference.score, train_texts))
    )
