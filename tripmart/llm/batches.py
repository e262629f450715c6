"""Utilities for applying Python functions to size-limited Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

MAX_BATCH_BYTES = 4 * 1024 * 1024


def split_batches[Rows: (pa.Array, pa.RecordBatch)](
    batches: Iterable[Rows], max_bytes: int = MAX_BATCH_BYTES
) -> Iterator[Rows]:
    """Split batches until each fits in ``max_bytes`` or has a single row, preserving row order."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > max_bytes:
            midpoint = len(batch) // 2
            yield from split_batches([batch[:midpoint], batch[midpoint:]], max_bytes)
        elif len(batch):
            yield batch


def map_batches(
    column: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int = MAX_BATCH_BYTES,
) -> Column:
    """Apply ``func`` to a column in size-limited batches. It must return one result per input value."""

    def apply_to_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(func, split_batches(batches, max_bytes))

    # The UDF is deterministic. The flag only stops the optimizer from duplicating the call at each reference.
    return arrow_udf(apply_to_batches, return_type).asNondeterministic()(column)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Reduce the Arrow batch size for jobs that run while this context is active. Results are unaffected.

    This limits memory use, since each batch is buffered several times off-heap and again in Python.
    """
    overrides = {"maxBytesPerBatch": MAX_BATCH_BYTES, "maxRecordsPerBatch": 1000}
    overrides = {
        f"spark.sql.execution.arrow.{key}": limit for key, limit in overrides.items()
    }
    original_conf = {key: spark.conf.get(key) for key in overrides}
    try:
        for key, limit in overrides.items():
            spark.conf.set(key, limit)
        yield
    finally:
        for key, original_value in original_conf.items():
            spark.conf.set(key, original_value)


def struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and the length of each list."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )
