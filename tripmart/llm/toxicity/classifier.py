"""Train a linear toxicity classifier on the label model's posteriors, and score texts with it."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64

from tripmart.functions.expressions import named_columns
from tripmart.llm.batches import list_array, map_batches
from tripmart.llm.columns import text_or_empty
from tripmart.llm.toxicity.label_model import LabelModel, sigmoid
from tripmart.llm.toxicity.terms import Terms, mine_lexicon
from tripmart.llm.toxicity.voters import (
    MIN_CANDIDATE_PRECISION,
    PATTERNS,
    WORD_LISTS,
    LabelingFunctions,
)
from tripmart.llm.words import segment_ids
from tripmart.operators.joins import broadcast_if_small
from tripmart.sources.scratch import materialize

TOXICITY_THRESHOLD = 0.5
MIN_FEATURE_PRECISION = 0.75  # required for a term to become a feature, measured against the posterior labels
L1_PENALTY, L2_PENALTY = 0.05, 0.1
GRADIENT_DESCENT_STEPS = 600


@dataclass(frozen=True)
class FeatureExtractor:
    """Extracts sparse term-presence and word-list features from texts."""

    terms: Sequence[str]
    word_lists: Mapping[str, Sequence[str]]

    def __len__(self) -> int:
        return len(self.terms) + len(self.word_lists)

    def of(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's feature indices: one per matched term, plus one per word list containing that term."""
        matches = Terms.of(texts).hits(pa.array(self.terms, pa.string()))
        text_ids = [matches.text]
        feature_ids = [matches.entry]
        for feature_id, words in enumerate(
            self.word_lists.values(), start=len(self.terms)
        ):
            text_ids.append(matches.text[np.isin(self.terms, words)[matches.entry]])
            feature_ids.append(np.full(len(text_ids[-1]), feature_id))
        text_ids = np.concatenate(text_ids)
        feature_ids = np.concatenate(feature_ids).astype(np.int32)
        return list_array(
            feature_ids[text_ids.argsort(kind="stable")],
            np.bincount(text_ids, minlength=len(texts)),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model, with the labeling functions and label model used to train it."""

    features: FeatureExtractor
    weights: np.ndarray
    bias: float
    voters: LabelingFunctions
    label_model: LabelModel

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic, using only bag-of-words features of the full text.

        Each term counts once regardless of position, so text length does not dilute the score. A null
        or empty text scores like one with no matching terms, and identical texts get identical scores.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            text_ids, feature_ids = _to_coo_indices(self.features.of(texts))
            return pa.array(
                sigmoid(
                    self.bias
                    + np.bincount(text_ids, self.weights[feature_ids], len(texts))
                )
            )

        return map_batches(text_or_empty(text), score_batch, "double")

    def keep_clean(self, docs: DataFrame) -> DataFrame:
        """Filter to rows whose text scores below ``TOXICITY_THRESHOLD``, preserving all columns."""
        return docs.filter(self.score("text") < TOXICITY_THRESHOLD)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    word_lists: Mapping[str, Sequence[str]] = WORD_LISTS,
    patterns: Mapping[str, str] = PATTERNS,
    max_examples: int = 50_000,
) -> ToxicityModel:
    """Train on ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic). Labels may be sparse or absent.

    The label model is fitted to the votes on every document. ``max_examples`` limits both training
    samples: the labels used to mine the labeling functions' lexicons, and the posterior-labeled
    texts used to fit the regression. Both are sampled by hash, so reruns are deterministic.

    Null labels and labels with no matching document are ignored, and a document with multiple labels
    is toxic if any of them is. Duplicate documents are counted each time. Other columns are ignored.
    If ``docs`` is empty, the model classifies nothing as toxic.
    """
    gold_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(
        "doc_id"
    )
    gold_labels = (
        gold_labels.agg(*named_columns(toxic="double(max(toxic))"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    texts = docs.select("doc_id", text_or_empty("text").alias("text"))
    texts = texts.join(
        broadcast_if_small(materialize(gold_labels, "labels")), "doc_id", "left"
    )

    labeled_texts = texts.filter("toxic IS NOT NULL")
    labeling_functions = LabelingFunctions(
        mine_lexicon(labeled_texts, MIN_CANDIDATE_PRECISION), word_lists, patterns
    )
    label_model, doc_count = _fit_label_model(texts, labeling_functions)

    sampled_texts = texts.filter(
        pmod(xxhash64("doc_id", "text"), lit(max(doc_count, 1))) < max_examples
    )
    examples = materialize(
        sampled_texts.select(
            "text", _posterior(labeling_functions, label_model).alias("toxic")
        ),
        "examples",
    )
    terms = set(
        mine_lexicon(examples, MIN_FEATURE_PRECISION)["term"].to_pylist()
    ).union(*word_lists.values())
    extractor = FeatureExtractor(sorted(terms), word_lists)
    return ToxicityModel(
        extractor,
        *_fit_regression(examples, extractor),
        labeling_functions,
        label_model,
    )


def _apply_labeling_functions(
    labeling_functions: LabelingFunctions, rows: pa.StructArray
) -> tuple[np.ndarray, np.ndarray]:
    texts, labels = rows.flatten()
    gold_labels = labels.to_numpy(zero_copy_only=False)
    return labeling_functions.vote(texts, gold_labels), gold_labels


def _fit_label_model(
    texts: DataFrame, labeling_functions: LabelingFunctions
) -> tuple[LabelModel, int]:
    """Return the fitted label model and the text count. Spark counts the distinct vote patterns, which are few."""

    def pack_votes(rows: pa.StructArray) -> pa.Array:
        return pa.array(
            map(
                bytes,
                np.packbits(
                    _apply_labeling_functions(labeling_functions, rows)[0], axis=1
                ),
            ),
            pa.binary(),
        )

    votes_df = texts.select(
        map_batches(struct("text", "toxic"), pack_votes, "binary").alias("votes"),
        "toxic",
    )
    pattern_counts = (
        votes_df.groupBy("votes", "toxic").count().orderBy("votes", "toxic").toArrow()
    )
    num_functions = len(labeling_functions.names)
    packed = np.frombuffer(
        b"".join(pattern_counts["votes"].to_pylist()), np.uint8
    ).reshape(-1, (num_functions + 7) // 8)
    votes = np.unpackbits(packed, axis=1, count=num_functions).astype(bool)
    counts = pattern_counts["count"].to_numpy()
    return LabelModel.fit(votes, counts, pattern_counts["toxic"].to_numpy()), int(
        counts.sum()
    )


def _posterior(
    labeling_functions: LabelingFunctions, label_model: LabelModel
) -> Column:
    def compute_posteriors(rows: pa.StructArray) -> pa.Array:
        votes, gold_labels = _apply_labeling_functions(labeling_functions, rows)
        return pa.array(
            np.where(np.isnan(gold_labels), label_model.posterior(votes), gold_labels)
        )

    return map_batches(struct("text", "toxic"), compute_posteriors, "double")


def _fit_regression(
    examples: DataFrame, extractor: FeatureExtractor
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias to soft labels, using projected RMSProp with an elastic-net penalty."""
    featurized = examples.select(
        map_batches(col("text"), extractor.of, "array<int>").alias("features"), "toxic"
    )
    # Exact sums and a fixed sort order make the fit bit-for-bit reproducible.
    aggregations = named_columns(
        toxic="sum(round(1000 * toxic)) / 1000",
        texts="count(*)",
        lot="xxhash64(features)",
    )
    grouped = featurized.groupBy("features").agg(*aggregations).toArrow().sort_by("lot")
    row_ids, feature_ids = _to_coo_indices(grouped["features"].combine_chunks())
    toxic_counts = grouped["toxic"].to_numpy()
    text_counts = grouped["texts"].to_numpy()

    parameters = np.zeros(len(extractor) + 1)
    squared_gradients = np.ones(len(extractor) + 1)
    weights, bias = parameters[:-1], parameters[-1:]
    for _ in range(GRADIENT_DESCENT_STEPS):
        errors = (
            text_counts
            * sigmoid(
                bias + np.bincount(row_ids, weights[feature_ids], len(text_counts))
            )
            - toxic_counts
        )
        gradients = (
            np.bincount(feature_ids, errors[row_ids], len(weights))
            + L1_PENALTY
            + L2_PENALTY * weights
        )
        gradients = np.append(
            gradients, errors.sum() + sigmoid(bias)
        )  # includes one clean, empty pseudo-example
        squared_gradients = 0.98 * squared_gradients + gradients**2
        parameters -= gradients / np.sqrt(squared_gradients + 1)
        weights.clip(min=0, out=weights)
    return weights.copy(), bias.item()


def _to_coo_indices(features: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return (
        segment_ids(features.value_lengths().to_numpy()),
        features.flatten().to_numpy(),
    )
