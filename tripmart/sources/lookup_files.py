"""Parse manually maintained lookup CSV files into typed records and rejected lines."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_csv, posexplode, split

from tripmart.functions.expressions import literal, with_columns
from tripmart.schemas import (
    CODE_TABLES,
    LOOKUP_LINES,
    LOOKUP_TABLES,
    to_ddl,
    lookup_key,
)
from tripmart.sources.files import publish_table
from tripmart.sources.tables import table_path

ZONE_SEPARATOR = ","
CODE_SEPARATOR = ";"

_HEADER_LINE = 1
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


class ParsedLookup(NamedTuple):
    """The valid records of a lookup file, and its rejected lines with a ``reason`` column."""

    records: DataFrame
    rejected: DataFrame


def read_lookup_lines(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read a lookup CSV file as one row per line, with line numbers."""
    lines = posexplode(split("value", r"\r?\n")).alias("position", "line_text")
    return (
        spark.read.text(path, wholetext=True)
        .select(lines)
        .selectExpr(
            f"{_file_name_literal(table_name)} AS file_name",
            "position + 1L AS line_no",
            "line_text",
        )
    )


def parse_lookup(lines_df: DataFrame, table_name: str) -> ParsedLookup:
    """Parse the lines of ``<table_name>.csv``, skipping the header and empty lines.

    A record is valid if its field count and key type match the schema. Empty fields become null,
    other text is preserved verbatim, and duplicate keys are kept for the lookup checks to report.
    """
    schema = LOOKUP_TABLES[table_name]
    key, *label_columns = schema
    options = {
        "sep": CODE_SEPARATOR if table_name in CODE_TABLES else ZONE_SEPARATOR,
        "escape": '"',
        "columnNameOfCorruptRecord": "misshapen",
    }
    string_schema = to_ddl(dict.fromkeys([*schema, "misshapen"], "string"))
    parsed_df = lines_df.filter(
        f"file_name = {_file_name_literal(table_name)} AND line_no <> {_HEADER_LINE} AND line_text <> ''"
    ).withColumn("fields", from_csv("line_text", string_schema, options))

    typed_key = (
        _parse_integer(f"fields.{key}")
        if schema[key] == "bigint"
        else _empty_to_null(f"fields.{key}")
    )
    checked_df = with_columns(
        parsed_df,
        reason=f"""CASE WHEN fields.misshapen IS NOT NULL THEN 'field_count'
                        WHEN {typed_key} IS NULL THEN 'bad_key' END""",
    )
    valid_df = checked_df.filter("reason IS NULL").selectExpr(
        f"{typed_key} AS {key}",
        *(f"{_empty_to_null(f'fields.{name}')} AS {name}" for name in label_columns),
    )
    return ParsedLookup(
        valid_df,
        checked_df.filter("reason IS NOT NULL").select(*LOOKUP_LINES, "reason"),
    )


def _file_name_literal(table_name: str) -> str:
    return literal(f"{table_name}.csv")


def _empty_to_null(field: str) -> str:
    return f"nullif({field}, '')"


def _parse_integer(field: str) -> str:
    return f"if({field} RLIKE {literal(_INTEGER_PATTERN)}, try_cast({field} AS bigint), NULL)"


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """Read the valid records from a comma-separated zone file."""
    return parse_lookup(
        read_lookup_lines(spark, path, "zone_lookup"), "zone_lookup"
    ).records


def read_code_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the valid records from a semicolon-separated code file."""
    return parse_lookup(read_lookup_lines(spark, path, table_name), table_name).records


def load_lookups(
    lines_df: DataFrame, table_names: Iterable[str], data_dir: str
) -> None:
    """Write lookups to ``data_dir`` as typed tables, replacing any existing versions.

    Invalid lines are written to ``rejected_lines``.
    """
    for name in table_names:
        valid_df, rejected_df = parse_lookup(lines_df, name)
        publish_table(valid_df, table_path(data_dir, name))
        publish_table(rejected_df, f"{data_dir}/rejected_lines/{name}")


def filter_unique_keys(lookup_df: DataFrame, table_name: str) -> DataFrame:
    """Keep the records whose key occurs exactly once. A duplicate key would fan out the join to trips."""
    key = lookup_key(table_name)
    duplicate_keys_df = lookup_df.groupBy(key).count().filter("count > 1")
    return lookup_df.join(duplicate_keys_df, key, "left_anti")
