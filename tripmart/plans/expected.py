"""DuckDB SQL reference implementations that produce each query's expected result for tests.

The statements in ``sql/`` favour clarity over scalability. For example, an incremental load is
expressed as a full rebuild over the rows it should have processed. Statements read the input
tables by name and can reference each other in two ways:

* A ``-- needs: clean_trips, enrich_zones`` line includes those statements as CTEs.
* ``{clean_trips with raw_trips = inbox_trips}`` inlines that statement with one input table overridden.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_DEPENDENCY_PATTERN = re.compile(r"^-- needs: (.*)", re.MULTILINE)
_TABLE_OVERRIDE_PATTERN = re.compile(r"\{(\w+) with (\w+) = (\w+)\}")


def has_expected_sql(name: str) -> bool:
    """Return whether the query has reference SQL. Approximate queries and ML models do not."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def expected_sql(name: str) -> str:
    """Return the self-contained reference SQL for a query."""
    return prepend_dependency_ctes(_read_sql(name))


def prepend_dependency_ctes(statement: str) -> str:
    """Prepend a statement's transitive dependencies as CTEs and expand table overrides."""
    ctes = _resolve_dependencies(statement) | {"result": statement}
    definitions = ",\n".join(f"{name} AS (\n{body})" for name, body in ctes.items())
    return _TABLE_OVERRIDE_PATTERN.sub(
        _expand_table_override, f"WITH {definitions}\nSELECT * FROM result"
    )


def _resolve_dependencies(statement: str) -> dict[str, str]:
    ctes: dict[str, str] = {}
    for line in _DEPENDENCY_PATTERN.findall(statement):
        for name in line.split(", "):
            body = _read_sql(name)
            ctes |= _resolve_dependencies(body) | {name: body}
    return ctes


def _expand_table_override(match: re.Match[str]) -> str:
    name, table, replacement = match.groups()
    return f"(WITH {table} AS (FROM {replacement}) FROM ({expected_sql(name)}))"


def _read_sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
