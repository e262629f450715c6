"""Extract terms (words and their stems) from texts, and mine lexicons from labeled texts."""

from collections.abc import Iterator
from dataclasses import dataclass
from string import punctuation
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tripmart.functions.expressions import named_columns
from tripmart.llm.batches import split_batches
from tripmart.llm.words import TokenizedTexts, segment_ids, splitmix64
from tripmart.schemas import to_ddl

STEM_LENGTH = 6
MAX_MINED_TERMS = 4096

_PUNCTUATION_TO_SPACE = bytes.maketrans(punctuation.encode(), b" " * len(punctuation))
_UNICODE_PUNCTUATION = "«»‹›„“”‘’…¡¿–—"
_TERM_COUNTS_SCHEMA = {
    "term": "string",
    "texts": "bigint",
    "thousandths": "bigint",
    "contexts": "bigint",
}


class LexiconMatches(NamedTuple):
    """Matching (text, lexicon entry) index pairs, with the term frequency of each pair."""

    text: np.ndarray
    entry: np.ndarray
    times: np.ndarray


@dataclass(frozen=True)
class Terms:
    """Lowercased words of a batch of texts, without punctuation. A stem is a word prefix followed by ``*``."""

    words: TokenizedTexts

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Normalize and tokenize texts, which must be non-null."""
        lowercased = pc.utf8_lower(texts).cast(pa.binary()).to_pylist()
        words = TokenizedTexts.of(
            pa.array(
                [text.translate(_PUNCTUATION_TO_SPACE) for text in lowercased],
                pa.string(),
            )
        )
        return cls(
            TokenizedTexts(
                pc.utf8_trim(words.distinct, _UNICODE_PUNCTUATION),
                words.codes,
                words.lengths,
            )
        )

    def hits(self, lexicon: pa.Array) -> LexiconMatches:
        """Match all terms against a lexicon of distinct terms."""
        positions, entries = self._occurrences(lexicon)
        lexicon_size = max(len(lexicon), 1)
        pair_keys, counts = np.unique(
            segment_ids(self.words.lengths)[positions] * lexicon_size + entries,
            return_counts=True,
        )
        return LexiconMatches(*np.divmod(pair_keys, lexicon_size), counts)

    def tally(self, labels: np.ndarray) -> pa.RecordBatch:
        """Return each term's document frequency, summed toxicity in thousandths, and bitmap of toxic contexts."""
        vocabulary = pa.concat_arrays(self._forms()).unique().drop_null()
        matches = self.hits(vocabulary)
        toxicity_thousandths = np.bincount(
            matches.entry, np.round(1000 * labels)[matches.text]
        ).astype(np.int64)

        hashes = self.words.hashes()
        text_ids = segment_ids(self.words.lengths)
        prev_hashes = np.roll(hashes, 1) * (np.diff(text_ids, prepend=-1) == 0)
        next_hashes = np.roll(hashes, -1) * (np.diff(text_ids, append=-1) == 0)
        context_bits = (labels >= 0.5)[text_ids].astype(np.int64) << (
            (splitmix64(prev_hashes) + next_hashes) % 64
        ).astype(np.int64)
        positions, entries = self._occurrences(vocabulary)
        context_bitmaps = np.zeros(len(vocabulary), np.int64)
        np.bitwise_or.at(context_bitmaps, entries, context_bits[positions])
        return pa.record_batch(
            [
                vocabulary,
                np.bincount(matches.entry),
                toxicity_thousandths,
                context_bitmaps,
            ],
            names=list(_TERM_COUNTS_SCHEMA),
        )

    def _occurrences(self, lexicon: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the word position and lexicon index of every whole-word or stem match."""
        entries_by_form = np.stack(
            [
                pc.index_in(form, lexicon).fill_null(-1).to_numpy()
                for form in self._forms()
            ]
        )
        entries = entries_by_form[:, self.words.codes]
        return np.nonzero(entries >= 0)[1], entries[entries >= 0]

    def _forms(self) -> list[pa.Array]:
        words = self.words.distinct
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, STEM_LENGTH), "*", ""
        )
        return [
            words,
            pc.if_else(pc.greater(pc.utf8_length(words), STEM_LENGTH), stems, None),
        ]


def smoothed_precision[Count](toxic_count: Count, clean_count: Count) -> Count:
    """Return the toxic fraction of texts containing a term, smoothed conservatively with one clean pseudo-count."""
    return toxic_count / (toxic_count + clean_count + 1)


def mine_lexicon(examples: DataFrame, min_precision: float) -> pa.Table:
    """Mine up to ``MAX_MINED_TERMS`` of the most predictive terms from rows of ``text`` and ``toxic`` (0 to 1).

    Each ``term`` is returned with its ``toxic`` and ``clean`` document frequencies. Duplicates of
    one toxic text would make all its rare words look toxic, so ``toxic`` is capped at the term's
    number of distinct contexts in toxic texts, estimated by linear counting.
    """
    partial_counts = examples.select("text", "toxic").mapInArrow(
        _count_terms, to_ddl(_TERM_COUNTS_SCHEMA)
    )
    # Integer thousandths sum exactly, so the lexicon does not depend on the partitioning.
    toxic_count = "sum(thousandths) / 1000"
    context_count = "-64 * ln(1 - bit_count(bit_or(contexts)) / 64)"
    counts = partial_counts.groupBy("term").agg(
        *named_columns(
            toxic=f"least({toxic_count}, {context_count})",
            clean=f"sum(texts) - {toxic_count}",
        )
    )
    candidates = counts.filter(
        smoothed_precision(counts.toxic, counts.clean) >= min_precision
    )
    return (
        candidates.orderBy(expr("clean - toxic"), "term")
        .limit(MAX_MINED_TERMS)
        .toArrow()
        .combine_chunks()
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        yield Terms.of(batch["text"]).tally(batch["toxic"].to_numpy())
