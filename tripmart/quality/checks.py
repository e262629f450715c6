"""Data quality check types.

Checks are declarative, so defining one does not run a job. ``check.violations(df)`` returns its
violations, and ``tripmart.quality.report`` counts the violations of many checks in one scan.
A null violates only ``not_null``.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tripmart.functions.expressions import Scalar, literal, named_columns
from tripmart.operators.joins import broadcast_if_small


@dataclass(frozen=True)
class RowCheck:
    """A row-level check that fails where ``condition`` and ``scope`` are both true.

    ``parent_keys`` is an optional single-column DataFrame that is left-joined on ``column`` first,
    so the condition can reference it.
    """

    column: str
    name: str
    condition: str
    scope: str = "true"
    parent_keys: DataFrame | None = None

    @property
    def violated(self) -> str:
        """A null-safe SQL predicate that is true for violating rows and false otherwise."""
        return f"((({self.scope}) AND ({self.condition})) IS TRUE)"

    def violations(self, df: DataFrame) -> DataFrame:
        """Return the rows that violate the check."""
        return join_parents(df, [self]).filter(self.violated).selectExpr(*df.columns)


@dataclass(frozen=True)
class KeyCheck:
    """A uniqueness check on ``key`` for the rows within ``scope``.

    Use ``hash_first`` for long keys in large tables: full keys are compared only when their hashes match.
    """

    column: str
    name: str
    key: tuple[str, ...]
    scope: str = "true"
    hash_first: bool = False

    def violations(self, df: DataFrame) -> DataFrame:
        """Return each duplicate key with its row count, ``n``."""
        return (
            df.filter(self.scope)
            .groupBy(*self.key)
            .agg(*named_columns(n="count(*)"))
            .filter("n > 1")
        )


Check = RowCheck | KeyCheck


def check_not_null(column: str) -> RowCheck:
    """Require values to be non-null."""
    return RowCheck(column, "not_null", f"{column} IS NULL")


def check_accepted_values(column: str, values: Iterable[Scalar]) -> RowCheck:
    """Require each value to be one of ``values``."""
    return RowCheck(
        column,
        "accepted_values",
        f"{column} NOT IN ({', '.join(map(literal, values))})",
    )


def check_range(column: str, min_value: Scalar, max_value: Scalar) -> RowCheck:
    """Require values to be between ``min_value`` and ``max_value``, inclusive."""
    out_of_range = f"{column} NOT BETWEEN {literal(min_value)} AND {literal(max_value)}"
    return RowCheck(column, "accepted_range", out_of_range)


def check_not_negative(column: str) -> RowCheck:
    """Require values to be non-negative."""
    return RowCheck(column, "not_negative", f"{column} < 0")


def check_not_before(
    column: str, earliest: datetime = datetime(1970, 1, 1)
) -> RowCheck:
    """Require timestamps to be at or after ``earliest``, to catch meter clock resets."""
    return RowCheck(column, "not_before_date", f"{column} < {literal(earliest)}")


def check_relationship(
    column: str, parent_df: DataFrame, parent_column: str
) -> RowCheck:
    """Require values to exist in ``parent_column`` of the parent table (referential integrity)."""
    key_alias = f"_{column}_in_{parent_column}"
    parent_keys = parent_df.selectExpr(f"{parent_column} AS {key_alias}").distinct()
    is_orphan = f"{column} IS NOT NULL AND {key_alias} IS NULL"
    return RowCheck(column, "relationships", is_orphan, parent_keys=parent_keys)


def check_codes_used(key_column: str, trips: DataFrame, trip_column: str) -> RowCheck:
    """Require each code table key to be used by a trip. Only the trips' distinct codes are joined."""
    return check_relationship(key_column, trips, trip_column)


def check_unique(column: str, *, hash_first: bool = False) -> KeyCheck:
    """Require non-null values to be unique."""
    return KeyCheck(
        column,
        "unique",
        (column,),
        scope=f"{column} IS NOT NULL",
        hash_first=hash_first,
    )


def check_unique_combination(columns: Sequence[str]) -> KeyCheck:
    """Require the composite key to be unique. Nulls compare as equal, as they do in a report's grain."""
    return KeyCheck("*", "unique_combination", tuple(columns))


def scope_check[C: (RowCheck, KeyCheck)](predicate: str, check: C) -> C:
    """Return a copy of the check restricted to rows matching ``predicate``."""
    return replace(check, scope=f"({check.scope}) AND ({predicate})")


def join_parents(df: DataFrame, checks: Iterable[Check]) -> DataFrame:
    """Left-join the parent keys referenced by the checks' conditions. No rows are added or dropped."""
    for check in checks:
        if isinstance(check, RowCheck) and check.parent_keys is not None:
            join_condition = expr(f"{check.column} = {check.parent_keys.columns[0]}")
            df = df.join(broadcast_if_small(check.parent_keys), join_condition, "left")
    return df


def violates_any(checks: Iterable[RowCheck]) -> str:
    """Return a SQL predicate that is true for rows violating at least one check."""
    return "(" + " OR ".join(check.violated for check in checks) + ")"
