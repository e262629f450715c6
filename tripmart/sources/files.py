"""Small-file operations on any file system that Spark can read: local, HDFS or an object store."""

import uuid
from typing import Any, NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

# Sibling directory of a published table that holds its staged writes and previous versions.
VERSIONS_DIR = "_editions"


class ParquetFooter(NamedTuple):
    """Schema and row count from a Parquet footer. ``schema`` is None for a non-Parquet file."""

    schema: str | None
    rows: int


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
    fs, path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def make_folder(spark: SparkSession, directory: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, path = _resolve_hadoop_path(spark, directory)
    fs.mkdirs(path)


def read_text(spark: SparkSession, file: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, path = _resolve_hadoop_path(spark, file)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, file: str, text: str) -> None:
    """Write a file atomically by renaming a temporary file. The target must not already exist."""
    temp_file = f"{file.rpartition('/')[0]}/_{uuid.uuid4().hex}"
    fs, path = _resolve_hadoop_path(spark, temp_file)
    stream = fs.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_file, file)


def publish_table(df: DataFrame, table_dir: str) -> None:
    """Write a plain Parquet table via a staging directory, so the target never mixes two versions.

    The previous version is retained under ``VERSIONS_DIR``.
    """
    spark, (parent_dir, _, table_name) = df.sparkSession, table_dir.rpartition("/")
    staging_dir = f"{parent_dir}/{VERSIONS_DIR}/{table_name}-{uuid.uuid4().hex}"
    df.write.parquet(staging_dir)
    if table_name in list_names(spark, parent_dir):
        move(spark, table_dir, f"{staging_dir}-previous")
    move(spark, staging_dir, table_dir)


def list_stale_versions(spark: SparkSession, parent_dir: str) -> list[str]:
    """Return the paths of staged writes and superseded versions for the tables published in a directory."""
    return [
        f"{parent_dir}/{VERSIONS_DIR}/{name}"
        for name in list_names(spark, f"{parent_dir}/{VERSIONS_DIR}")
    ]


def parquet_footer(spark: SparkSession, file: str) -> ParquetFooter:
    """Read a file's Parquet footer on the driver, without running a Spark job."""
    parquet = spark._jvm.org.apache.parquet.hadoop
    input_file = parquet.util.HadoopInputFile.fromPath(
        _resolve_hadoop_path(spark, file)[1], spark._jsc.hadoopConfiguration()
    )
    try:
        reader = parquet.ParquetFileReader.open(input_file)
    except Py4JJavaError as error:
        if "is not a Parquet file" not in str(error.java_exception.getMessage()):
            raise
        return ParquetFooter(None, 0)
    try:
        return ParquetFooter(
            reader.getFileMetaData().getSchema().toString(), reader.getRecordCount()
        )
    finally:
        reader.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, raising FileExistsError if the target exists."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(_resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"could not rename {source} to {target}")


def _resolve_hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
