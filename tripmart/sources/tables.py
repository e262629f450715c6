"""Read input tables from a data directory using their declared schemas.

A data directory contains one Parquet file or directory per table, named ``<table>.parquet``.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions.expressions import Scalar, literal
from tripmart.schemas import (
    ARCHIVE_TRIPS,
    LOOKUP_LINES,
    LOOKUP_TABLES,
    RAW_TRIPS,
    Schema,
    to_ddl,
)

_TABLE_SCHEMAS = {
    "raw_trips": RAW_TRIPS,
    "inbox_trips": RAW_TRIPS,
    "archive_trips": ARCHIVE_TRIPS,
    "lookup_lines": LOOKUP_LINES,
    **LOOKUP_TABLES,
}

# A row's position in its source Parquet files. It distinguishes identical rows and is stable across retries.
ROW_ID_COLUMNS = {
    "source_row": "_metadata.row_index",
    "source_file": "xxhash64(_metadata.file_path)",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from the data directory."""
    return spark.read.schema(to_ddl(_TABLE_SCHEMAS[name])).parquet(
        table_path(data_dir, name)
    )


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """Read raw trips from a Parquet file or directory, matching column names case-insensitively."""
    return spark.read.schema(to_ddl(RAW_TRIPS)).parquet(path)


def read_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw trip history from the data directory."""
    return read_trips(spark, table_path(data_dir, "raw_trips"))


def read_lookups(
    spark: SparkSession, data_dir: str, names: Iterable[str] = LOOKUP_TABLES
) -> dict[str, DataFrame]:
    """Read the given lookup tables (all five by default), keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in names}


def inline_table(
    spark: SparkSession, rows: Iterable[Sequence[Scalar]], schema: Schema
) -> DataFrame:
    """Build a small DataFrame, such as a load log, from SQL literals so it needs no Python worker."""
    structs = ", ".join(f"struct({', '.join(map(literal, row))})" for row in rows)
    return spark.sql(
        f"SELECT inline(cast(array({structs}) AS array<struct<{to_ddl(schema)}>>))"
    )
