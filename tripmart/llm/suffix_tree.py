"""Score texts with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

The root of the tree is the add-one smoothed unigram distribution, and each further level holds
contexts one token longer. A context is retained only if its smoothed next-token distribution
diverges significantly from that of its suffix. A state stores probabilities for its frequent
successors and backs off to its suffix for all others, scaled to the remaining probability mass.

Each token is scored in the state of the longest retained suffix of its history. Every n-gram stores
only a correction relative to the states of its suffixes, so a text's score is the sum of the
corrections of all its n-grams. The tree is a distributed table that grows with the corpus. The most
frequent n-grams (the head) would be hot join keys and are broadcast; the rest (the tail) are joined.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, struct

from tripmart.functions.expressions import named_columns, with_columns
from tripmart.llm.batches import (
    list_array,
    map_batches,
    split_batches,
    small_batches,
    struct_array,
)
from tripmart.llm.columns import private_name, with_struct_fields
from tripmart.llm.runs import NgramLevel, Tokens, ngram_keys
from tripmart.llm.words import segment_ids, splitmix64
from tripmart.operators.joins import force_shuffle_join, null_safe_join, union_tables
from tripmart.sources.scratch import materialize

DISCOUNT = 0.9  # absolute discount subtracted from each successor count
PRIOR = 2.0  # pseudo-counts per context, distributed according to its suffix

_LOW_BITS = (1 << 20) - 1
_MAX_BATCH_BYTES = 2 * 1024 * 1024
_BUCKET_TOKENS = 400_000
_NGRAM_COLUMNS = ["low", "context", "suffix"]
_NGRAM_COUNT_COLUMNS = [*_NGRAM_COLUMNS, "count"]
_PARTIAL_SCORE_SCHEMA = "struct<tokens: bigint, known: bigint, log_counts: double, gain: double, others: array<bigint>>"


@dataclass(frozen=True)
class SuffixTree:
    """A trained suffix tree, with the total and distinct token counts of its training corpus."""

    tokens: int
    distinct_tokens: int
    levels: Sequence[NgramLevel]
    head_weights: Broadcast  # log_count and gain of the head n-grams, per level
    other_weights: DataFrame  # key, log_count (null except for unigrams) and gain of the tail n-grams

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Replace the text column with ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

        ``score`` is the log10 probability of the whole text, including the end token; ``base_score``
        is the same under the unigram model alone. A null or blank text has only the end token. Rows
        are scored independently, including duplicates. Other columns are preserved unless their names
        collide with the four output columns.
        """
        row_id_col, head_col, tail_col = map(private_name, ("row", "near", "far"))
        score_heads = partial(
            _score_head_ngrams, levels=self.levels, weights=self.head_weights
        )
        head_scores = map_batches(
            col(text_column), score_heads, _PARTIAL_SCORE_SCHEMA, _MAX_BATCH_BYTES
        )
        rows = docs.withColumns(
            {head_col: head_scores, row_id_col: monotonically_increasing_id()}
        ).drop(text_column)
        rows = _materialize_with_small_batches(rows, "partial-scores")

        tail_keys = rows.selectExpr(row_id_col, f"explode({head_col}.others) AS key")
        sums = "struct(count(log_count) AS known, sum(log_count) AS log_counts, sum(gain) AS gain)"
        tail_scores = (
            tail_keys.join(force_shuffle_join(self.other_weights), "key")
            .groupBy(row_id_col)
            .agg(*named_columns(**{tail_col: sums}))
        )

        def total_expr(field: str) -> str:
            return f"({head_col}.{field} + coalesce({tail_col}.{field}, 0))"

        base_score = f"{total_expr('log_counts')} - {head_col}.tokens * {log10(self.tokens + self.distinct_tokens + 1)}D"
        scores = named_columns(
            n_tokens=f"{head_col}.tokens", n_known=total_expr("known")
        )
        scores += named_columns(
            base_score=base_score, score=f"{base_score} + {total_expr('gain')}"
        )
        return with_struct_fields(
            rows.join(force_shuffle_join(tail_scores), row_id_col, "left"),
            struct(*scores),
        ).drop(row_id_col, head_col, tail_col)


def train_suffix_tree(
    docs: DataFrame,
    text_column: str = "text",
    *,
    max_context: int = 3,
    min_count: int = 16,
    min_divergence: float = 4.0,
    head_size: int = 400_000,
) -> SuffixTree:
    """Train a suffix tree on the full texts, with A-Z lowercased, using one corpus pass per level.

    A context stores the successors that follow it at least ``min_count`` times. It is retained if its
    Kullback-Leibler divergence from its suffix, summed over its occurrences, is at least
    ``min_divergence`` nats per stored successor. ``head_size`` limits the number of n-grams broadcast
    per level and does not affect scores.

    Null texts are treated as empty, and duplicate texts are counted each time. If the input is empty,
    every token is out of vocabulary and has probability 1.
    """
    texts = docs.select(col(text_column).alias("text"))
    vocabulary = _materialize_with_small_batches(_count_tokens(texts), "vocabulary")
    token_count, vocab_size = vocabulary.selectExpr(
        "coalesce(sum(count), 0)", "count(*)"
    ).first()
    root = with_columns(
        vocabulary,
        log_count="log10(count + 1)",
        chance=f"(count + 1) / {token_count + vocab_size + 1}",
    )

    tables = [root.filter(f"count >= {min_count}")]
    levels = [NgramLevel.of(tables[0], head_size)]
    while len(levels) <= max_context:
        ngram_counts = _count_ngrams(
            texts, levels, 1 + token_count // _BUCKET_TOKENS, min_count
        )
        tables.append(
            materialize(
                _build_next_level(ngram_counts, tables[-1], levels, min_divergence),
                "tree-level",
            )
        )
        levels.append(NgramLevel.of(tables[-1], head_size))

    weights = materialize(_compute_ngram_weights(tables, levels), "tree-weights")
    heads = [
        weights.filter(f"head_of = {level_index}").toArrow().sort_by("key")
        for level_index in range(len(levels))
    ]
    head_weights = [
        (head["log_count"].drop_null().to_numpy(), head["gain"].to_numpy())
        for head in heads
    ]
    tail_weights = union_tables(
        [weights.filter("head_of IS NULL"), root.filter(f"count < {min_count}")]
    )
    broadcast = docs.sparkSession.sparkContext.broadcast(head_weights)
    return SuffixTree(
        token_count,
        vocab_size,
        levels,
        broadcast,
        tail_weights.select("key", "log_count", "gain"),
    )


def _materialize_with_small_batches(rows: DataFrame, purpose: str) -> DataFrame:
    # Arrow batches are allocated off-heap, where executor memory is limited.
    with small_batches(rows.sparkSession):
        return materialize(rows, purpose)


def _count_tokens(texts: DataFrame) -> DataFrame:
    counts = texts.mapInArrow(_count_tokens_per_batch, "key long, count long")
    return counts.groupBy("key").agg(*named_columns(count="sum(count)"))


def _count_tokens_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate token counts per batch, emitting one row per distinct token rather than per occurrence."""
    for tokens in _tokenize_batches(batches):
        keys, counts = np.unique(tokens.keys[tokens.predicted], return_counts=True)
        yield pa.record_batch({"key": keys, "count": counts})


def _count_ngrams(
    texts: DataFrame, levels: Sequence[NgramLevel], num_buckets: int, min_count: int
) -> DataFrame:
    """Count n-grams whose ``context`` and ``suffix`` may be in the last level, dropping those below ``min_count``.

    Most n-grams are rare, so aggregating with one row each would exhaust the executor heap. Instead,
    they are pre-aggregated per batch, shuffled as arrays by hash bucket, and summed one bucket at a time.
    """

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _bucket_ngrams(tokens, levels, num_buckets)
            for tokens in _tokenize_batches(batches)
        )

    def aggregate_bucket(bucket_rows: pa.Table) -> pa.Table:
        ngrams = _sum_ngram_counts(
            {name: pc.list_flatten(bucket_rows[name]) for name in _NGRAM_COUNT_COLUMNS}
        )
        return ngrams.filter(pc.greater_equal(ngrams["count"], min_count))

    partial_counts = texts.mapInArrow(
        count_per_batch,
        "bucket long, "
        + ", ".join(f"{name} array<long>" for name in _NGRAM_COUNT_COLUMNS),
    )
    counts = partial_counts.groupBy("bucket").applyInArrow(
        aggregate_bucket, ", ".join(f"{name} long" for name in _NGRAM_COUNT_COLUMNS)
    )
    return counts.selectExpr(
        "shiftleft(context, 20) | shiftright(low, 20) AS context",
        f"shiftleft(suffix, 20) | (low & {_LOW_BITS}) AS suffix",
        "count",
    )


def _bucket_ngrams(
    tokens: Tokens, levels: Sequence[NgramLevel], num_buckets: int
) -> pa.RecordBatch:
    """Return one row per hash bucket, with arrays of its distinct n-grams and their counts.

    This feeds the largest shuffle. The low 20 bits of the context and suffix IDs are packed into one
    integer, so for head IDs the other two columns are zero and compress to almost nothing.
    """
    *_, matches = tokens.walk(levels)
    _, contexts, suffixes = tokens.overlaps(levels[-1].sift(matches))
    low_bits = (contexts & _LOW_BITS) << 20 | suffixes & _LOW_BITS
    ngrams = _sum_ngram_counts(
        {
            "low": low_bits,
            "context": contexts >> 20,
            "suffix": suffixes >> 20,
            "count": np.ones_like(low_bits),
        }
    )

    bucket_ids = (
        splitmix64(ngrams["low"].to_numpy().view(np.uint64)) % num_buckets
    ).view(np.int64)
    order, (nonempty_buckets, sizes) = bucket_ids.argsort(), np.unique(
        bucket_ids, return_counts=True
    )
    arrays = {
        name: list_array(ngrams[name].to_numpy()[order], sizes)
        for name in _NGRAM_COUNT_COLUMNS
    }
    return pa.record_batch({"bucket": nonempty_buckets, **arrays})


def _sum_ngram_counts(ngrams: Mapping[str, np.ndarray | pa.ChunkedArray]) -> pa.Table:
    sums = (
        pa.table(ngrams)
        .group_by(_NGRAM_COLUMNS, use_threads=False)
        .aggregate([("count", "sum")])
    )
    return sums.rename_columns({"count_sum": "count"})


def _tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Tokens]:
    return (Tokens(batch["text"]) for batch in split_batches(batches, _MAX_BATCH_BYTES))


def _build_next_level(
    ngrams: DataFrame,
    prev_ngrams: DataFrame,
    levels: Sequence[NgramLevel],
    min_divergence: float,
) -> DataFrame:
    """Compute each n-gram's conditional probability (``chance``) and its context's backoff weight (``rest``).

    A context that fails the divergence test inherits the distribution of its suffix.
    """
    prev_level = levels[-1]
    ngram_length = len(levels) + 1

    def look_up_ids(keys: pa.Array) -> pa.Array:
        return pa.array(prev_level.look_up(np.arange(len(keys)), keys.to_numpy()).names)

    def compute_keys(id_pairs: pa.StructArray) -> pa.Array:
        return pa.array(
            ngram_keys(*(ids.to_numpy() for ids in id_pairs.flatten()), ngram_length)
        )

    prev_ngrams = prev_ngrams.withColumn(
        "name", map_batches(col("key"), look_up_ids, "bigint")
    )
    contexts = prev_ngrams.selectExpr(
        "name AS context", "key AS context_key", "count AS context_count"
    )
    suffixes = prev_ngrams.selectExpr("name AS suffix", "chance AS suffix_chance")
    ngrams = ngrams.join(force_shuffle_join(suffixes), "suffix").join(
        force_shuffle_join(contexts), "context"
    )
    smoothed = (
        f"(count - {DISCOUNT}D + {PRIOR}D * suffix_chance) / (context_count + {PRIOR}D)"
    )
    ngrams = _materialize_with_small_batches(
        with_columns(ngrams, smoothed=smoothed), "successors"
    )

    backoff_weight = "(1 - sum(smoothed)) / (1 - sum(suffix_chance))"
    divergence = f"sum(smoothed * ln(smoothed / suffix_chance)) + (1 - sum(smoothed)) * ln({backoff_weight})"
    is_retained = f"max(context_count) * ({divergence}) >= {min_divergence} * count(*)"
    states = ngrams.groupBy("context").agg(
        *named_columns(rest=backoff_weight, retained=is_retained)
    )
    return null_safe_join(ngrams, force_shuffle_join(states), ["context"]).select(
        map_batches(struct("context", "suffix"), compute_keys, "bigint").alias("key"),
        *("context_key", "count", "suffix_chance"),
        *named_columns(
            chance="if(retained, smoothed, suffix_chance)", rest="if(retained, rest, 1)"
        ),
    )


def _compute_ngram_weights(
    tables: Sequence[DataFrame], levels: Sequence[NgramLevel]
) -> DataFrame:
    """Compute each n-gram's ``gain``: the amount each occurrence adds to a text's log10 probability.

    As a context, it applies the backoff weight ``rest`` to the next token. As a successor, it cancels
    its own context's backoff weight and replaces the suffix's probability with its own.
    """
    contributions = []
    for level_index, (ngrams, level) in enumerate(zip(tables, levels)):
        head_level_expr = (
            f"if(count >= {level.head_from}, {level_index}, NULL) AS head_of"
        )
        if level_index == 0:
            contributions.append(
                ngrams.selectExpr("key", head_level_expr, "log_count", "0D AS gain")
            )
        else:
            contributions.append(
                ngrams.selectExpr(
                    "key",
                    head_level_expr,
                    "log10(chance / suffix_chance / rest) AS gain",
                )
            )
            contributions.append(
                ngrams.groupBy(*named_columns(key="context_key")).agg(
                    *named_columns(gain="log10(max(rest))")
                )
            )
    aggregations = named_columns(
        head_of="max(head_of)", log_count="max(log_count)", gain="sum(gain)"
    )
    return union_tables(contributions).groupBy("key").agg(*aggregations)


def _score_head_ngrams(
    texts: pa.Array, levels: Sequence[NgramLevel], weights: Broadcast
) -> pa.StructArray:
    """Return each text's partial score from head n-grams, plus the tail n-gram keys still to be joined."""
    tokens = Tokens(texts)
    text_ids = segment_ids(tokens.lengths)
    scores = {"tokens": tokens.lengths - 1}
    tail_keys = []
    tail_text_ids = []
    total_gain = np.zeros(len(texts))
    for matches, (log_counts, gains) in zip(tokens.walk(levels), weights.value):
        is_predicted = tokens.predicted[matches.ends]
        in_head = is_predicted & (matches.places >= 0)
        in_tail = is_predicted & (matches.places < 0)
        sum_per_text = partial(
            np.bincount, text_ids[matches.ends[in_head]], minlength=len(texts)
        )
        if not tail_keys:
            scores |= {
                "known": sum_per_text(),
                "log_counts": sum_per_text(log_counts[matches.places[in_head]]).astype(
                    float
                ),
            }
        total_gain += sum_per_text(gains[matches.places[in_head]])
        tail_keys.append(matches.keys[in_tail])
        tail_text_ids.append(text_ids[matches.ends[in_tail]])

    tail_keys = np.concatenate(tail_keys)
    tail_text_ids = np.concatenate(tail_text_ids)
    tail_keys_per_text = list_array(
        tail_keys[tail_text_ids.argsort(kind="stable")],
        np.bincount(tail_text_ids, minlength=len(texts)),
    )
    return struct_array(**scores, gain=total_gain, others=tail_keys_per_text)
