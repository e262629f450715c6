"""Reports of the values that fail code checks, for lookup table maintainers."""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, GroupedData

from tripmart.functions.expressions import literal, named_columns, stack
from tripmart.operators.joins import union_tables
from tripmart.quality.checks import RowCheck, join_parents, violates_any
from tripmart.quality.suites import (
    LOOKUP_TABLE_BY_COLUMN,
    accepted_value_checks,
    relationship_checks,
    usage_checks,
)
from tripmart.schemas import RAW_PICKUP, Lookups, lookup_key


def find_unaccepted_values(raw_df: DataFrame) -> DataFrame:
    """Return the codes that are not among the accepted values, with a row count for each."""
    grouped = _group_by_invalid_value(raw_df, accepted_value_checks(), "bad_value")
    return grouped.agg(*named_columns(row_count="count(*)"))


def find_orphan_keys(raw_df: DataFrame, lookups: Lookups) -> DataFrame:
    """Return the trip codes and zones missing from the lookups, with row counts and first and last pickups."""
    aggregations = named_columns(
        row_count="count(*)",
        first_pickup=f"min({RAW_PICKUP})",
        last_pickup=f"max({RAW_PICKUP})",
    )
    return _group_by_invalid_value(
        raw_df, relationship_checks(lookups), "key_value"
    ).agg(*aggregations)


def _group_by_invalid_value(
    raw_df: DataFrame, checks: Sequence[RowCheck], value_column: str
) -> GroupedData:
    stack_rows = [
        (literal(check.column), f"if({check.violated}, string({check.column}), NULL)")
        for check in checks
    ]
    return (
        join_parents(raw_df, checks)
        .filter(violates_any(checks))
        .selectExpr(RAW_PICKUP, stack(["column_name", value_column], stack_rows))
        .filter(f"{value_column} IS NOT NULL")
        .groupBy("column_name", value_column)
    )


def find_unused_codes(raw_df: DataFrame, lookups: Lookups) -> DataFrame:
    """Return the vendors, rate codes and store flags that no raw trip references."""
    checks = usage_checks(raw_df)
    return union_code_tables(
        {table: check.violations(lookups[table]) for table, check in checks.items()}
    )


def diff_lookups(
    current_lookups: Lookups, new_lookups: Lookups, raw_df: DataFrame
) -> DataFrame:
    """Return the keys that are 'added', 'dropped', 'relabelled' or 'repeated' in a new lookup version.

    ``uses`` counts the references to each key in the raw trips, which shows the impact of a change
    before the new version is adopted. For a duplicate key, the labels that sort first are reported.
    """

    def normalize_lookups(lookups: Lookups, labels_alias: str) -> Iterator[DataFrame]:
        for name, lookup_df in lookups.items():
            key_column, *label_columns = lookup_df.columns
            yield lookup_df.selectExpr(
                f"{literal(name)} AS table_name",
                f"string({key_column}) AS key_value",
                f"to_json(struct({', '.join(label_columns)})) AS {labels_alias}",
            )

    join_keys = ["table_name", "key_value"]
    stack_rows = [
        (literal(table), f"string({column})")
        for column, table in LOOKUP_TABLE_BY_COLUMN.items()
    ]
    usage_df = (
        raw_df.selectExpr(stack(join_keys, stack_rows))
        .groupBy(*join_keys)
        .agg(*named_columns(uses="count(*)"))
    )
    change_expr = """CASE WHEN count(new) > 1 THEN 'repeated'
                     WHEN count(new) > count(old) THEN 'added'
                     WHEN count(new) < count(old) THEN 'dropped'
                     WHEN min(new) <> min(old) THEN 'relabelled' END"""
    changes_df = (
        union_tables(
            [
                *normalize_lookups(current_lookups, "old"),
                *normalize_lookups(new_lookups, "new"),
            ]
        )
        .groupBy(*join_keys)
        .agg(
            *named_columns(
                change=change_expr, old_labels="min(old)", new_labels="min(new)"
            )
        )
        .filter("change IS NOT NULL")
    )
    return changes_df.join(usage_df, join_keys, "left").fillna({"uses": 0})


def union_code_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union code tables into one DataFrame of ``code_table``, ``code`` (as a string) and ``description``."""
    return union_tables(
        df.select(
            *named_columns(
                code_table=literal(name), code=f"string({lookup_key(name)})"
            ),
            "description",
        )
        for name, df in tables.items()
    )
