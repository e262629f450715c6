"""Shared scratch space for intermediate results that must survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SCRATCH_DIR_CONF_KEY = "spark.checkpoint.dir"

# Use zstd because hex IDs make up half of a trip's bytes and the default codec cannot compress them.
# Keep row groups small because a task buffers one per open file.
_PARQUET_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.block.size": 16 * 1024 * 1024,
}
_MAX_WRITERS_CONF_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_CONCURRENT_WRITERS = 32


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path inside the folder that the cluster names in ``spark.checkpoint.dir``."""
    return (
        f"{_get_checkpoint_dir(spark).rstrip('/')}/tripmart/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Compute a DataFrame once by writing it to scratch space as Parquet and reading it back.

    This truncates the lineage like a checkpoint. It also enables column pruning downstream and gives
    the optimizer the actual data size for join planning.
    """
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitioned(df: DataFrame, partition_column: str, path: str) -> None:
    """Write compressed Parquet, partitioned by the given column.

    Each task keeps one writer open per partition value. It falls back to sorting, which can spill
    all of its rows to disk, only if it reaches the concurrent writer limit.
    """
    conf = df.sparkSession.conf
    original_max_writers = conf.get(_MAX_WRITERS_CONF_KEY)
    conf.set(_MAX_WRITERS_CONF_KEY, _MAX_CONCURRENT_WRITERS)
    try:
        df.write.options(**_PARQUET_WRITE_OPTIONS).partitionBy(
            partition_column
        ).parquet(path)
    finally:
        conf.set(_MAX_WRITERS_CONF_KEY, original_max_writers)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(SCRATCH_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SCRATCH_DIR_CONF_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tripmart-"))
    return sc.getCheckpointDir()
