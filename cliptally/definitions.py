"""Reference implementations of the jobs in plain DuckDB SQL over the raw tables.

Each package stores the statements for its jobs in `sql/`. They favour clarity over performance, and the
tests validate the Spark jobs against them. Header lines such as `-- uses: daily_metrics` declare the other
statements that a statement depends on. A `{{daily_metrics}}` placeholder inlines that full definition as a
subquery, so raw table names resolve in the scope where the placeholder appears.
"""

import re
from functools import cache
from pathlib import Path

_DEPENDENCY_PREFIX = "-- uses:"


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def list_statement_names() -> list[str]:
    return list(_load_statements())


def get_job_sql(name: str) -> str:
    """Return a job's SQL with its dependencies included and placeholders expanded."""
    statement = prepend_dependency_ctes(_load_statements()[name])
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{get_job_sql(match[1])})", statement
    )


def prepend_dependency_ctes(statement: str) -> str:
    """Prepend a statement's direct and transitive dependencies as common table expressions."""
    ctes = [
        f"{name} as (\n{_load_statements()[name]})"
        for name in dict.fromkeys(_resolve_dependencies(statement))
    ]
    return (
        "with " + ",\n".join(ctes) + f"\nselect * from (\n{statement})"
        if ctes
        else statement
    )


def _resolve_dependencies(statement: str) -> list[str]:
    """Return the names of a statement's direct and transitive dependencies, in dependency order."""
    headers = [
        line.removeprefix(_DEPENDENCY_PREFIX)
        for line in statement.splitlines()
        if line.startswith(_DEPENDENCY_PREFIX)
    ]
    direct_deps = [name.strip() for header in headers for name in header.split(",")]
    return [
        dep
        for name in direct_deps
        for dep in (*_resolve_dependencies(_load_statements()[name]), name)
    ]
