"""Find the n-grams in batches of texts that may be present in a language model.

N-grams of the same length form a level. An n-gram's *key* is a 64-bit hash of the word for unigrams,
or otherwise of the *ids* of its context (all but the last token) and suffix (all but the first). A
level is an arbitrarily large distributed table, so tasks receive only a bounded summary: the keys of
the most frequent n-grams (the head) and a bitmap with one bit set for each tail n-gram. A head
n-gram's id is its index in the head, which compresses well in shuffles; a tail n-gram's id is its key.
"""

from collections.abc import Iterator, Sequence
from functools import cached_property
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tripmart.functions.expressions import named_columns
from tripmart.llm.batches import lengths_to_offsets
from tripmart.llm.words import TokenizedTexts, splitmix64

# Boundary token that ends each text and serves as the context of its first word.
END = 0
BITMAP_WORDS = (
    1 << 19
)  # 64-bit words. Saturation only adds false positives, which cost extra lookups.


class NgramMatches(NamedTuple):
    """Occurrences of n-grams that may be present in a level."""

    ends: np.ndarray  # position of each n-gram's last token
    keys: np.ndarray
    places: np.ndarray  # index in the head, or -1 if absent

    @property
    def names(self) -> np.ndarray:
        """The n-gram ids used by the next level: the head index if present, otherwise the key."""
        return np.where(self.places >= 0, self.places, self.keys)


class NgramLevel:
    """Broadcast summary of a level. Its head holds the n-grams that occur at least ``head_from`` times."""

    def __init__(self, arrays: Broadcast, head_from: int) -> None:
        self._arrays = arrays
        self.head_from = head_from

    @classmethod
    def of(cls, ngrams: DataFrame, max_head_size: int) -> Self:
        """Summarise rows of ``key`` and ``count``, keeping at most ``max_head_size`` n-grams in the head."""
        histogram = sorted(
            ngrams.groupBy(*named_columns(bits="length(bin(count))")).count().collect(),
            reverse=True,
        )
        exceeds_limit = np.cumsum([size for _, size in histogram]) > max_head_size
        head_from = (
            1 << histogram[exceeds_limit.argmax()].bits if exceeds_limit.any() else 1
        )

        head_keys = np.sort(
            ngrams.where(f"count >= {head_from}").select("key").toArrow()["key"]
        )
        bitmap_words = ngrams.where(f"count < {head_from}").groupBy(
            *named_columns(word=f"pmod(shiftright(key, 6), {BITMAP_WORDS})")
        )
        bitmap_words = bitmap_words.agg(
            *named_columns(bits="bit_or(shiftleft(1L, int(key & 63)))")
        ).toArrow()
        bitmap = np.zeros(BITMAP_WORDS, np.int64)
        bitmap[bitmap_words["word"].to_numpy()] = bitmap_words["bits"].to_numpy()
        return cls(
            ngrams.sparkSession.sparkContext.broadcast((head_keys, bitmap)), head_from
        )

    def look_up(self, ends: np.ndarray, keys: np.ndarray) -> NgramMatches:
        """Return all the given occurrences with their head indices."""
        return NgramMatches(ends, keys, self._head.get_indexer(keys))

    def sift(self, matches: NgramMatches) -> NgramMatches:
        """Filter out occurrences that are definitely not in the level."""
        bitmap = self._arrays.value[1]
        maybe_present = matches.places >= 0
        tail_keys = matches.keys[~maybe_present]
        maybe_present[~maybe_present] = (
            bitmap[(tail_keys >> 6) % BITMAP_WORDS] >> (tail_keys & 63) & 1
        )
        return NgramMatches(*(column[maybe_present] for column in matches))

    @cached_property
    def _head(self) -> pd.Index:
        return pd.Index(self._arrays.value[0])


class Tokens:
    """ASCII-lowercased word tokens for a batch of texts, with an ``END`` token before and after each text."""

    def __init__(self, texts: pa.Array) -> None:
        words = TokenizedTexts.of(pc.ascii_lower(texts))
        self.lengths = words.lengths + 2
        self.keys = np.insert(
            words.hashes().view(np.int64),
            np.repeat(lengths_to_offsets(words.lengths), 2)[1:-1],
            END,
        )
        # The first token of each text is used only as context and is never predicted.
        self.predicted = np.ones(len(self.keys), bool)
        self.predicted[lengths_to_offsets(self.lengths)[:-1]] = False

    def walk(self, levels: Sequence[NgramLevel]) -> Iterator[NgramMatches]:
        """Yield all tokens for the first level, then the candidate n-grams for each higher level."""
        matches = levels[0].look_up(np.arange(len(self.keys)), self.keys)
        yield matches
        matches = levels[0].sift(matches)
        for length, level in enumerate(levels[1:], start=2):
            ends, context_ids, suffix_ids = self.overlaps(matches)
            matches = level.sift(
                level.look_up(ends, ngram_keys(context_ids, suffix_ids, length))
            )
            yield matches

    def overlaps(
        self, matches: NgramMatches
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the end position, context id and suffix id of each (n+1)-gram formed by adjacent matches in a text."""
        suffix_indices = 1 + np.flatnonzero(
            (np.diff(matches.ends) == 1) & self.predicted[matches.ends[1:]]
        )
        ngram_ids = matches.names
        return (
            matches.ends[suffix_indices],
            ngram_ids[suffix_indices - 1],
            ngram_ids[suffix_indices],
        )


def ngram_keys(
    context_ids: np.ndarray, suffix_ids: np.ndarray, length: int
) -> np.ndarray:
    """Compute hash keys for n-grams of the given length from their context and suffix ids."""
    return splitmix64(
        splitmix64((context_ids + (length << 40)).view(np.uint64))
        + suffix_ids.view(np.uint64)
    ).view(np.int64)
