"""Helpers for comparing Spark results with DuckDB and inspecting query plans and output files."""

from collections import Counter
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

SNAPSHOT_TABLES = (
    "room",
    "student",
    "room_files",
    "student_files",
    "room_feed",
    "student_feed",
)


def query_duckdb(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the tables of a snapshot."""
    with duckdb.connect() as connection:
        for name in SNAPSHOT_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return connection.sql(sql).to_arrow_table()


def query_duckdb_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run ``sql`` in DuckDB and return the rows as tuples."""
    return _to_tuples(query_duckdb(sql, data_dir))


def rows_of(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as tuples in result order, optionally selecting only ``columns``."""
    return [
        tuple(row) for row in (result.select(*columns) if columns else result).collect()
    ]


def sorted_rows(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as tuples in ascending order, optionally selecting only ``columns``."""
    return sorted(rows_of(result, *columns))


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a Spark result matches the DuckDB result of ``sql`` on a snapshot."""
    assert_same_rows(result.toArrow(), query_duckdb(sql, data_dir))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same column names, types and rows, ignoring row order."""
    actual_columns, expected_columns = (
        list(zip(tbl.column_names, tbl.schema.types)) for tbl in (actual, expected)
    )
    assert (
        actual_columns == expected_columns
    ), f"columns {actual_columns} instead of {expected_columns}"
    actual_rows, expected_rows = (
        Counter(map(_round_floats, _to_tuples(tbl))) for tbl in (actual, expected)
    )
    extra, missing = (
        sorted(rows, key=repr)
        for rows in (actual_rows - expected_rows, expected_rows - actual_rows)
    )
    assert (
        not extra and not missing
    ), f"surplus rows such as {extra[:3]}, missing rows such as {missing[:3]}"


def within_one_edit(a: str, b: str) -> bool:
    """Return whether the Levenshtein distance between two strings is at most 1."""
    longer, shorter = sorted((a, b), key=len, reverse=True)
    if len(longer) == len(shorter):
        return sum(x != y for x, y in zip(longer, shorter)) <= 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def get_physical_plan(result: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    return result._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(query: DataFrame) -> int:
    """Run a single-table filter query and return the number of rows scanned after data skipping."""
    query.collect()
    scan = query._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def list_data_files(data_dir: Path | str) -> list[Path]:
    """List the files that Spark would read under ``data_dir``, sorted by path."""
    data_dir = Path(str(data_dir).removeprefix("file:"))
    relative_paths = (
        path.relative_to(data_dir)
        for path in sorted(data_dir.rglob("*"))
        if path.is_file()
    )
    return [
        data_dir / path
        for path in relative_paths
        if not any(part.startswith(("_", ".")) for part in path.parts)
    ]


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _round_floats(row: tuple) -> tuple[Any, ...]:
    return tuple(
        round(value, 9) if isinstance(value, float) else value for value in row
    )
