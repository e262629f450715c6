"""Document fingerprinting with content-defined chunking, and containment scores between fingerprints.

A rolling gear hash of the last few bytes determines chunk boundaries, so an insertion only shifts
nearby boundaries. As in FastCDC (Xia et al., 2016), chunk sizes are normalised: the cut threshold is
stricter before the normal size and looser after it. A fingerprint is the set of a text's chunk
digests with their lengths. All operations are row-wise and need no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col

from tripmart.llm.words import splitmix64

# The 16-bit hash shifts by one bit per byte, so it depends only on the last 16 bytes.
WINDOW = 16
GEAR = splitmix64(np.arange(256, dtype=np.uint64)).astype(np.uint16)

# A fingerprint is a packed array of these records, in ascending order of digest.
CHUNK = np.dtype([("digest", "<u8"), ("length", "<u2")])


@dataclass(frozen=True)
class Chunker:
    """Content-defined chunker. Sizes are in bytes; ``normalisation`` scales the cut threshold around ``normal``."""

    shortest: int = 16
    normal: int = 64
    longest: int = 256
    normalisation: int = 4

    def __post_init__(self) -> None:
        if not WINDOW <= self.shortest <= self.normal <= self.longest < 1 << 16:
            raise ValueError(
                f"chunk sizes must ascend, from at least {WINDOW} to below 65536"
            )

    def chunks(self, data: bytes) -> Iterator[bytes]:
        """Split the data into consecutive chunks. Only the last can be smaller than ``shortest``."""
        hashes = _rolling_hashes(data)
        threshold = (1 << WINDOW) // self.normal
        strict_cuts = (hashes < threshold // self.normalisation).tobytes()
        loose_cuts = (hashes < threshold * self.normalisation).tobytes()
        start = 0
        while start < len(data):
            min_pos = start + self.shortest - 1
            normal_pos = start + self.normal - 1
            max_end = start + self.longest
            end = (
                strict_cuts.find(1, min_pos, normal_pos) + 1
                or loose_cuts.find(1, normal_pos, max_end) + 1
                or max_end
            )
            yield data[start:end]
            start = end

    def fingerprint(self, data: bytes) -> bytes:
        """Return the distinct chunks of the data as packed ``CHUNK`` records."""
        length_by_digest = {
            xxhash.xxh3_64_intdigest(chunk): len(chunk) for chunk in self.chunks(data)
        }
        return np.array(sorted(length_by_digest.items()), CHUNK).tobytes()


def fingerprint(text: Column | str, chunker: Chunker = Chunker()) -> Column:
    """Compute the binary fingerprint of a text's UTF-8 bytes, without truncation.

    Identical texts have identical fingerprints. Null or empty text has an empty fingerprint.
    """

    @arrow_udf("binary")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [chunker.fingerprint(data.as_py() or b"") for data in texts], pa.binary()
        )

    return fingerprint_udf(
        (col(text) if isinstance(text, str) else text).cast("binary")
    )


def containment(query: Column | str, reference: Column | str) -> Column:
    """Compute the fraction (0 to 1) of fingerprint ``query`` found in ``reference``, weighted by chunk length.

    Null fingerprints are treated as empty. An empty query scores 1 if the reference is also empty, else 0.
    """

    @arrow_udf("double")
    def containment_udf(queries: pa.Array, references: pa.Array) -> pa.Array:
        pairs = zip(queries, references)
        return pa.array(
            [_containment_ratio(a.as_py() or b"", b.as_py() or b"") for a, b in pairs],
            pa.float64(),
        )

    return containment_udf(query, reference)


def _rolling_hashes(data: bytes) -> np.ndarray:
    """Compute ``hash = 2 * hash + GEAR[byte]`` at every byte, doubling the window to avoid a per-byte loop."""
    hashes = GEAR.take(np.frombuffer(data, np.uint8))
    window_size = 1
    while window_size < WINDOW:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes


def _containment_ratio(query: bytes, reference: bytes) -> float:
    if not query:
        return float(not reference)
    query_chunks = np.frombuffer(query, CHUNK)
    reference_chunks = np.frombuffer(reference, CHUNK)
    is_shared = np.isin(
        query_chunks["digest"], reference_chunks["digest"], assume_unique=True
    )
    return query_chunks["length"][is_shared].sum() / query_chunks["length"].sum()
