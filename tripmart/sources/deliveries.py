"""Read monthly deliveries of raw trips, validating each Parquet file's schema before ingestion."""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from datetime import date
from functools import partial
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tripmart.functions.expressions import literal, with_columns
from tripmart.operators.joins import union_tables
from tripmart.schemas import RAW_TRIPS, RECORD_COLUMNS, Schema, to_ddl
from tripmart.sources.files import parquet_footer
from tripmart.sources.tables import inline_table

# Narrower types that can be losslessly upcast to each declared type.
_UPCASTABLE_TYPES = {"bigint": ("tinyint", "smallint", "int")}
_FILENAME_MONTH_PATTERN = re.compile(
    r"(?<!\d)(?!0000)(\d{4})-(0[1-9]|1[0-2])(?![0-9A-Za-z])"
)
_MAX_CONCURRENT_FOOTER_READS = 16


@dataclass(frozen=True)
class SourceFile:
    """Metadata for one delivered file. ``month`` is set only if the file has no ``file_month`` column."""

    path: str
    rows: int
    month: date | None
    problems: Mapping[str, str]  # Validation errors by column name

    def __str__(self) -> str:
        return f"{self.path}: {'; '.join(f'{name} {problem}' for name, problem in self.problems.items()) or 'fits'}"


@dataclass(frozen=True)
class Delivery:
    """The source files for one month. A single invalid file invalidates the entire delivery."""

    month: date | None  # None only for invalid files
    files: Sequence[SourceFile]

    @property
    def fits(self) -> bool:
        """Whether every file has every column of the raw table, with a compatible type."""
        return not any(file.problems for file in self.files)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the delivery's rows with the raw schema."""
        return delivery_rows(_read_files(spark, self.files), self.month)


class UnfitDelivery(ValueError):
    """Raised when a delivery fails validation, e.g. because of a missing column or an incompatible type."""


def read_delivery(
    spark: SparkSession, *paths: str, file_month: date | None = None
) -> DataFrame:
    """Read files or directories with the raw schema, or raise UnfitDelivery listing the invalid files.

    Columns are matched by name, ignoring order and case, so a reordered file cannot swap amounts.
    If a file has no ``file_month`` column, the value comes from the ``file_month`` argument, falling
    back to the YYYY-MM in the name of the file or its parent directory.
    """
    return _read_files(spark, inspect_files(spark, paths, file_month))


def find_deliveries(spark: SparkSession, *paths: str) -> list[Delivery]:
    """Return all deliveries under the given paths, including invalid ones, oldest first."""
    files = inspect_files(spark, paths)
    months_by_path = _read_file_months(
        spark, [f.path for f in files if not f.month and "file_month" not in f.problems]
    )
    files_by_month = defaultdict(list)
    for file in files:
        months = months_by_path[_normalize_uri(file.path)]
        if None in months:
            file = replace(
                file, problems={**file.problems, "file_month": "is null in some rows"}
            )
        for month in months or [file.month]:
            if (
                month or file.problems
            ):  # Skip valid files that have no rows and no month
                files_by_month[month].append(file)
    return [
        Delivery(month, files_by_month[month])
        for month in sorted(files_by_month, key=lambda month: month or date.min)
    ]


def read_deliveries(spark: SparkSession, deliveries: Iterable[Delivery]) -> DataFrame:
    """Read and union the given deliveries, which must all be valid."""
    return union_tables(
        [delivery.read(spark) for delivery in deliveries] or [_read_files(spark, [])]
    )


def inspect_files(
    spark: SparkSession, paths: Sequence[str], file_month: date | None = None
) -> list[SourceFile]:
    """Validate the schema of every file under the paths from its Parquet footer, without reading rows."""
    uris = (
        spark.read.schema(to_ddl(RAW_TRIPS))
        .option("recursiveFileLookup", True)
        .parquet(*paths)
        .inputFiles()
    )
    files = sorted(map(unquote, uris))
    with ThreadPoolExecutor(_MAX_CONCURRENT_FOOTER_READS) as pool:
        footers = list(pool.map(partial(parquet_footer, spark), files))
    sample_file_by_schema = {
        footer.schema: file for file, footer in zip(files, footers) if footer.schema
    }
    spark_schemas = {
        schema: _read_file_schema(spark, file)
        for schema, file in sample_file_by_schema.items()
    }
    return [
        _validate_file(file, row_count, spark_schemas.get(schema, {}), file_month)
        for file, (schema, row_count) in zip(files, footers)
    ]


def _read_file_schema(spark: SparkSession, file: str) -> Schema:
    try:
        return {
            name.lower(): dtype
            for name, dtype in spark.read.parquet(_escape_glob(file)).dtypes
        }
    except (
        AnalysisException
    ):  # Duplicate column names, or a type that Spark does not support
        return {}


def _validate_file(
    path: str, row_count: int, file_schema: Schema, file_month: date | None
) -> SourceFile:
    month = (
        None
        if "file_month" in file_schema
        else file_month or _parse_month_from_path(path)
    )
    problems = {}
    for name in RECORD_COLUMNS if month else RAW_TRIPS:
        if name not in file_schema:
            problems[name] = "is missing"
        elif file_schema[name] not in (
            RAW_TRIPS[name],
            *_UPCASTABLE_TYPES.get(RAW_TRIPS[name], ()),
        ):
            problems[name] = f"is {file_schema[name]}, not {RAW_TRIPS[name]}"
    return SourceFile(path, row_count, month, problems)


def _parse_month_from_path(path: str) -> date | None:
    matches = _FILENAME_MONTH_PATTERN.findall("/".join(path.split("/")[-2:]))
    return date(*map(int, matches[-1]), 1) if matches else None


def _read_file_months(
    spark: SparkSession, paths: Sequence[str]
) -> dict[str, list[date]]:
    months_by_path = defaultdict(list)
    if paths:
        months_df = spark.read.schema("file_month date").parquet(
            *map(_escape_glob, paths)
        )
        for path, month in (
            months_df.select("_metadata.file_path", "file_month").distinct().collect()
        ):
            months_by_path[_normalize_uri(unquote(path))].append(month)
    return months_by_path


def _read_files(spark: SparkSession, files: Sequence[SourceFile]) -> DataFrame:
    if errors := [str(file) for file in files if file.problems]:
        raise UnfitDelivery("\n".join(errors))
    paths_by_month = defaultdict(list)
    for file in files:
        paths_by_month[file.month].append(_escape_glob(file.path))
    df_by_month = {
        month: spark.read.schema(to_ddl(RAW_TRIPS)).parquet(*paths)
        for month, paths in paths_by_month.items()
    }
    dfs = [
        with_columns(df, file_month=literal(month)) if month else df
        for month, df in df_by_month.items()
    ]
    return union_tables(dfs or [inline_table(spark, [], RAW_TRIPS)])


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def _normalize_uri(path: str) -> str:
    return path.replace(":///", ":/", 1)


def delivery_months(trips_df: DataFrame) -> list[date]:
    """Return the distinct ``file_month`` values, oldest first."""
    return sorted(
        row.file_month for row in trips_df.select("file_month").distinct().collect()
    )


def delivery_rows(trips_df: DataFrame, *months: date) -> DataFrame:
    """Filter trips to the given delivery months."""
    return trips_df.filter(
        f"file_month IN ({', '.join(map(literal, months))})" if months else "false"
    )


def split_deliveries(trips_df: DataFrame) -> Iterator[tuple[date, DataFrame]]:
    """Yield a (month, DataFrame) pair for each delivery, oldest first."""
    for month in delivery_months(trips_df):
        yield month, delivery_rows(trips_df, month)
