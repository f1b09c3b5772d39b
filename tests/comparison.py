"""Helpers for comparing a job's result with its SQL definition."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(statement: str, source_dir: str) -> pa.Table:
    """Run a statement in DuckDB with the raw tables in `source_dir` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("set timezone = 'UTC'")
        for path in Path(source_dir).glob("*.parquet"):
            connection.execute(
                f"create view {path.stem} as from '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(statement))


def assert_matches_sql(result: DataFrame, statement: str, source_dir: str) -> None:
    """Assert that `result` matches the SQL output in column names, order, types and rows, ignoring row order."""
    actual = result.toArrow()
    expected = run_sql(statement, source_dir)
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for row, sql_row in zip(_sorted_rows(actual), _sorted_rows(expected), strict=True):
        assert row == sql_row or all(
            _is_close(row[name], sql_row[name]) for name in row
        ), f"{row} != {sql_row}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(dtype: pa.DataType) -> str:
        return (
            "instant"
            if pa.types.is_timestamp(dtype) and dtype.tz
            else str(dtype).removeprefix("large_")
        )

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[dict]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pylist()


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
