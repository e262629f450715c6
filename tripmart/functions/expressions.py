"""Helpers for building SQL expression strings and using them with the DataFrame API."""

from collections.abc import Iterable, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

Scalar = str | int | float | date | datetime | None

PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def named_columns(**expressions: str) -> list[Column]:
    """Return one aliased Column per keyword argument, for ``select``, ``groupBy`` or ``agg``."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def with_columns(df: DataFrame, **expressions: str) -> DataFrame:
    """Add columns, or replace them in position. Every expression is evaluated against the original row."""
    return df.withColumns({name: expr(sql) for name, sql in expressions.items()})


def literal(value: Scalar) -> str:
    """Format a Python value as a SQL literal. A datetime becomes a TIMESTAMP_NTZ (no time zone)."""
    if value is None:
        return "NULL"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        escaped = value.replace("\\", "\\\\").replace("'", "\\'")
        return f"'{escaped}'"
    if isinstance(value, float):
        return f"double('{value}')"
    return str(value)


def all_not_null(columns: Iterable[str]) -> str:
    """Build a predicate that is true if all the columns are non-null."""
    return "(" + " AND ".join(f"{name} IS NOT NULL" for name in columns) + ")"


def stack(columns: Sequence[str], rows: Iterable[Sequence[str]]) -> str:
    """Build a ``stack`` call that expands each input row into ``rows``, each with one expression per column."""
    row_exprs = [", ".join(row) for row in rows]
    return f"stack({len(row_exprs)}, {', '.join(row_exprs)}) AS ({', '.join(columns)})"


def array(elements: Iterable[str]) -> str:
    """Build a SQL array from the given expressions."""
    return f"array({', '.join(elements)})"


def over(
    partition_by: Sequence[str], order_by: Sequence[str] = (), frame: str = ""
) -> str:
    """Build the OVER clause of a window function."""
    clauses = [
        f"PARTITION BY {', '.join(partition_by)}" if partition_by else "",
        f"ORDER BY {', '.join(order_by)}" if order_by else "",
        frame,
    ]
    return f"OVER ({' '.join(filter(None, clauses))})"
