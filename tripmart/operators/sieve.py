"""Bloom filters that avoid shuffling wide rows when only a few of them need it.

Most trips are not duplicated, reversed or changed. A Bloom filter holds the keys that may be. Rows
that it rules out skip the shuffle; all others go through the exact join or window. Equal keys always
fall on the same side of the split, so false positives add work but never change the result.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tripmart.functions.expressions import named_columns
from tripmart.operators.joins import force_shuffle_join, union_tables
from tripmart.sources.scratch import materialize

BITMAP_WORDS = (
    1 << 20
)  # 64-bit words; caps the broadcast row count regardless of the number of keys

# Hashes do not compress, so truncate them to the five bytes that select a word and three of its bits.
_HASH_MASK = (1 << 40) - 1
_WORD_INDEX = f"_hash & {BITMAP_WORDS - 1}"
_BITS = (
    "("
    + " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {offset}) & 63))"
        for offset in (20, 26, 32)
    )
    + ")"
)


class BloomFilterSplit(NamedTuple):
    """Rows whose key may be in a Bloom filter, and rows whose key definitely is not."""

    candidates: DataFrame
    others: DataFrame


def key_hash(key: Sequence[str]) -> str:
    """Build SQL for the ``_hash`` column. Different keys may collide.

    Keys being compared must have the same types and contain no floating-point values.
    """
    return f"xxhash64({', '.join(key)}) & {_HASH_MASK} AS _hash"


@dataclass(frozen=True)
class BloomFilter:
    """A size-bounded Bloom filter over ``key``, a list of SQL expressions. Null is treated as a value."""

    key: Sequence[str]
    words: DataFrame

    @classmethod
    def of_hashes(cls, key: Sequence[str], hashes: DataFrame) -> Self:
        """Build a filter from precomputed ``key_hash`` values."""
        words = hashes.groupBy(*named_columns(_word=_WORD_INDEX)).agg(
            *named_columns(_bits=f"bit_or({_BITS})")
        )
        return cls(key, materialize(words, "sieve"))

    @classmethod
    def of(cls, key: Sequence[str], rows: DataFrame) -> Self:
        """Build a filter from all keys in ``rows``."""
        return cls.of_hashes(key, rows.selectExpr(key_hash(key)))

    @classmethod
    def of_repeated(cls, key: Sequence[str], *tables: DataFrame) -> Self:
        """Build a filter from duplicate keys in the union of ``tables``. Only hashes are shuffled."""
        hashes = union_tables(table.selectExpr(key_hash(key)) for table in tables)
        return cls.of_hashes(key, hashes.groupBy("_hash").count().filter("count > 1"))

    @classmethod
    def of_shared(cls, key: Sequence[str], left: DataFrame, right: DataFrame) -> Self:
        """Build a filter from keys present in both tables. Only hashes are shuffled."""
        left_hashes, right_hashes = (
            table.selectExpr(key_hash(key)) for table in (left, right)
        )
        return cls.of_hashes(
            key,
            left_hashes.join(
                force_shuffle_join(right_hashes.distinct()), "_hash", "left_semi"
            ),
        )

    def sift(self, rows: DataFrame) -> BloomFilterSplit:
        """Split rows by filter membership without a shuffle. Each side rescans the input, so it should be file-backed."""
        hashed = rows.selectExpr("*", key_hash(self.key))
        probed = hashed.join(
            broadcast(self.words), expr(f"_word = ({_WORD_INDEX})"), "left"
        )
        might_contain = f"(coalesce(_bits, 0) & {_BITS}) = {_BITS}"
        return BloomFilterSplit(
            *(
                probed.filter(predicate).drop("_hash", "_word", "_bits")
                for predicate in (might_contain, f"NOT ({might_contain})")
            )
        )
