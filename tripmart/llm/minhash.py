"""Word shingling, b-bit MinHash signatures and multi-index hashing for Hamming distance joins.

Two signatures differ at each position with probability at most one minus the Jaccard similarity of
their sets (Li and König, 2010). Radius search follows Norouzi, Punjani and Fleet (2012): split into
enough chunks, signatures within the radius must nearly match in at least one, by the pigeonhole
principle. A key is generated for every possible placement of the few mismatches in each chunk.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, combinations
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tripmart.llm.batches import list_array, lengths_to_offsets, struct_array
from tripmart.llm.words import TokenizedTexts, splitmix64

SKETCH = "struct<n_shingles: bigint, digest: binary, signature: binary>"
_SHINGLE_BATCH_SIZE = 1024


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct word shingles as sorted 64-bit hashes, after ASCII lowercasing.

    A text with fewer than ``shingle_words`` words yields one shingle, and a text with no words yields none.
    """
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    # Zero-pad each text so that a short text still fills one shingle.
    pad_width = shingle_words - 1
    offsets = lengths_to_offsets(words.lengths)
    padded = np.insert(words.hashes(), np.repeat(offsets[1:], pad_width), 0)
    shingle_hashes = padded
    for step in range(1, shingle_words):
        shingle_hashes = splitmix64(shingle_hashes[:-1]) + padded[step:]
    padded_starts = offsets[:-1] + pad_width * np.arange(len(texts))
    counts = np.maximum(words.lengths - pad_width, words.lengths > 0)
    return [
        _sorted_unique(shingle_hashes[start : start + count])
        for start, count in zip(padded_starts, counts)
    ]


@dataclass(frozen=True)
class MinHash:
    """Builds signatures of ``positions`` MinHash values, each truncated to ``bits`` bits (at most 16)."""

    positions: int = 128
    bits: int = 16
    seed: int = 0

    def sketch(self, texts: pa.Array, shingle_words: int) -> pa.StructArray:
        """Return a ``SKETCH`` for each text: the size, 128-bit digest and signature of its shingle set."""
        hash_sets = shingle_sets(texts, shingle_words)
        return struct_array(
            n_shingles=np.array([len(shingles) for shingles in hash_sets], np.int64),
            digest=pa.array(
                [xxhash.xxh3_128_digest(shingles) for shingles in hash_sets],
                pa.binary(),
            ),
            signature=pa.array(
                [row.tobytes() for row in self.signatures(hash_sets)], pa.binary()
            ),
        )

    def signatures(self, hash_sets: list[np.ndarray]) -> np.ndarray:
        """Compute the signature matrix, with one row per set of hashes."""
        rng = np.random.default_rng(self.seed)
        multipliers, offsets = rng.integers(
            1 << 32, size=(2, self.positions, 1), dtype=np.uint32
        )
        multipliers |= 1
        min_hashes = np.full(
            (len(hash_sets), self.positions), np.iinfo(np.uint32).max, np.uint32
        )
        for row, shingles in zip(min_hashes, hash_sets):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                permuted = multipliers * shingles[
                    start : start + _SHINGLE_BATCH_SIZE
                ].astype(np.uint32)
                permuted += offsets
                np.minimum(row, permuted.min(axis=1), out=row)
        return (
            splitmix64(min_hashes.astype(np.uint64)) >> np.uint64(64 - self.bits)
        ).astype("<u2")

    def radius(self, similarity: float, miss_rate: float) -> int:
        """Return the Hamming distance that pairs of this similarity exceed with probability at most ``miss_rate``."""
        n = self.positions
        probabilities = (
            comb(n, k) * (1 - similarity) ** k * similarity ** (n - k)
            for k in range(n, 0, -1)
        )
        return n - sum(tail <= miss_rate for tail in accumulate(probabilities))


@dataclass(frozen=True)
class HammingIndex:
    """A multi-index in which any two signatures within Hamming distance ``radius`` share at least one key."""

    positions: int
    radius: int
    chunk_errors: int = 1

    def __post_init__(self) -> None:
        if self.positions // self.chunks <= self.chunk_errors:
            raise ValueError("the signatures are too short for this radius")

    @property
    def chunks(self) -> int:
        """The number of chunks needed so that, given ``radius`` mismatches, one has at most ``chunk_errors``."""
        return self.radius // (self.chunk_errors + 1) + 1

    def keys(self, signatures: pa.Array) -> pa.ListArray:
        """Return each signature's keys: one hash per chunk and combination of ``chunk_errors`` omitted positions."""
        values = signature_matrix(signatures).astype(np.uint64)
        hashes = splitmix64(
            values * np.uint64(self.positions)
            + np.arange(self.positions, dtype=np.uint64)
        ).T.copy()
        keys = np.stack(
            [hashes[list(probe)].sum(axis=0) for probe in self._probes()], axis=1
        )
        return list_array(
            keys.view(np.int64).ravel(), np.full(len(keys), keys.shape[1])
        )

    def _probes(self) -> Iterator[tuple[int, ...]]:
        for chunk in np.array_split(np.arange(self.positions), self.chunks):
            yield from combinations(chunk, len(chunk) - self.chunk_errors)


def signature_matrix(signatures: pa.Array) -> np.ndarray:
    """Decode binary signatures into a matrix with one row per signature."""
    return np.frombuffer(b"".join(signatures.to_pylist()), "<u2").reshape(
        len(signatures), -1
    )


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise Hamming distances between the rows of ``left`` and ``right``."""
    distances = np.empty((len(left), len(right)), np.uint16)
    for row, signature in zip(distances, left):
        (right != signature).sum(axis=1, dtype=np.uint16, out=row)
    return distances


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )
