"""Toxicity model tests. All abusive texts and terms are synthetic test data."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import rows, table
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    documents_from_texts,
    random_text,
    with_clashing_columns,
)
from tripmart.llm.queries import in_fold, score_toxicity, standard_toxicity_model
from tripmart.llm.tables import read_corpus_table
from tripmart.llm.toxicity.classifier import train_toxicity_model
from tripmart.llm.toxicity.label_model import LabelModel
from tripmart.llm.toxicity.terms import mine_lexicon
from tripmart.llm.toxicity.voters import LabelingFunctions

LABELS = {"doc_id": "bigint", "toxic": "int"}
LISTED = ["idiot", "crap", "stupid", "scum"]
UNLISTED = ["zorg", "blarg", "snerk", "grolp"]


def make_toxic_text(seed, insults):
    rng = random.Random(seed)
    words = random_text(seed, 40, 300).split()
    for insult in rng.sample(insults, 3):
        words.insert(rng.randrange(40), insult)
    return " ".join(words)


def make_corpus(*insult_lists):
    return [
        (
            make_toxic_text(i, insult_lists[i // 5 % len(insult_lists)])
            if i % 5 == 0
            else random_text(i, 40, 300)
        )
        for i in range(600)
    ]


def score_texts(spark, model, texts):
    return [
        row[0]
        for row in documents_from_texts(spark, texts)
        .select(model.score("text"))
        .collect()
    ]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(i, int(i % 5 == 0)) for i in range(250)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (10**6, 1),
    ]
    docs_df = documents_from_texts(spark, make_corpus(LISTED, UNLISTED)).union(
        documents(spark, EDGE_CASE_DOCUMENTS)
    )
    return train_toxicity_model(
        with_clashing_columns(docs_df),
        with_clashing_columns(table(spark, labels, LABELS)),
    )


def test_detects_listed_and_learned_toxic_terms_at_any_position(spark, model):
    toxic_texts = [
        make_toxic_text(-1, LISTED),
        make_toxic_text(-2, UNLISTED),
        f"{random_text(0, 50_000)} “ZORG”,Blarg!snerk",
    ]
    assert min(score_texts(spark, model, toxic_texts)) > 0.8
    assert (
        max(
            score_texts(
                spark,
                model,
                [random_text(-3, 40, 300), random_text(0, 50_000), "", None],
            )
        )
        < 0.1
    )


def test_edge_case_documents_pass_filter_unchanged(spark, model):
    docs_df = with_clashing_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    assert Counter(model.keep_clean(docs_df).collect()) == Counter(docs_df.collect())


def test_unsupervised_classifier_generalizes_beyond_labeling_functions(spark):
    unsupervised_model = train_toxicity_model(
        documents_from_texts(spark, make_corpus([*LISTED, "zorg"])),
        table(spark, [], LABELS),
    )
    toxic_score, unlisted_score, clean_score = score_texts(
        spark, unsupervised_model, ["stupid idiot", "zorg", random_text(0, 40, 300)]
    )
    assert toxic_score > 0.5 and unlisted_score > 10 * clean_score


def test_model_trained_on_empty_corpus_predicts_non_toxic(spark):
    untrained_model = train_toxicity_model(
        documents(spark, []), table(spark, [], LABELS)
    )
    assert max(score_texts(spark, untrained_model, ["", "idiot"])) < 0.5
    assert untrained_model.keep_clean(documents(spark, [])).isEmpty()


def test_label_model_recovers_accuracies_without_double_counting_correlated_votes():
    rng = np.random.default_rng(0)
    is_toxic = rng.random(40_000) < 0.2
    vote_probs = np.where(
        is_toxic[:, None],
        [0.8, 0.7, 0.6, 0.7, 0.6, 0.4],
        [0.02, 0.03, 0.01, 0.02, 0.02, 0.1],
    )
    votes = (rng.random(vote_probs.shape) < vote_probs)[:, [0, 1, 2, 3, 4, 5, 5]]
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    label_model = LabelModel.fit(patterns, counts, np.full(len(counts), np.nan))

    assert label_model.prior == pytest.approx(0.2, abs=0.02)
    assert label_model.accuracies == pytest.approx(
        [is_toxic[fired].mean() for fired in votes.T], abs=0.04
    )
    assert sorted(
        np.unravel_index((label_model.correlations * (1 - np.eye(7))).argmax(), (7, 7))
    ) == [5, 6]
    assert label_model.posterior(np.array([[False] * 5 + [True] * 2]))[0] < 0.05


def test_duplicate_toxic_texts_do_not_add_benign_words_to_lexicon(spark):
    duplicate_rows = [("the harbour master is a zorg and everybody knows it", 1.0)] * 30
    distinct_rows = [
        (f"{random_text(i, 3)} zorg {random_text(-i, 3)}", 1.0) for i in range(1, 20)
    ]
    lexicon = mine_lexicon(
        table(
            spark, duplicate_rows + distinct_rows, {"text": "string", "toxic": "double"}
        ),
        0.85,
    )
    assert lexicon["term"].to_pylist() == ["zorg"]


def test_labeled_text_is_excluded_from_its_own_term_counts():
    labeling_functions = LabelingFunctions(
        pa.table({"term": ["zorg"], "toxic": [2.0], "clean": [0.0]})
    )
    votes = labeling_functions.vote(
        pa.array(["zorg", "zorg", "Shut up, you are such a fool"]),
        np.array([np.nan, 1, np.nan]),
    )
    fired = [
        [name for name, vote in zip(labeling_functions.names, row) if vote]
        for row in votes
    ]
    assert fired == [
        ["suspect terms: any"],
        [],
        ["name calling: any", "personal attack", "dismissal"],
    ]


def test_query_is_accurate_on_held_out_set_without_label_leakage(spark, medium_dir):
    docs_df, labels_df = (
        read_corpus_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    result_df = score_toxicity(spark, medium_dir)
    confusion = Counter(
        rows(
            result_df.join(labels_df, "doc_id").filter("held_out"), "toxic", "predicted"
        )
    )
    assert (
        confusion[0, 0] + confusion[1, 1] >= 0.95 * confusion.total()
        and confusion[1, 1] > confusion[1, 0]
    )

    flipped_labels_df = labels_df.selectExpr(
        "doc_id", f"if({in_fold(0, of=5)}, 1 - toxic, toxic) AS toxic"
    )
    rescored_df = docs_df.select(
        "doc_id",
        standard_toxicity_model(docs_df.repartition(3), flipped_labels_df).score(
            "text"
        ),
    )
    assert rows(rescored_df) == rows(result_df, "doc_id", "score")
