"""Helpers for building small test tables and comparing job results with DuckDB reference queries."""

import math
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fundarium.sources.filesystem import FileSystem
from fundarium.sources.store import TableStore
from fundarium.sources.warehouse import SCHEMAS

STORED_AT = datetime(2024, 6, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every table in ``SCHEMAS`` as Parquet. Rows default to sequential ids from 1 and fixed timestamps."""
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            (column, _ARROW_TYPES[dtype])
            for column, dtype in map(str.split, ddl.split(", "))
        )
        timestamps = dict.fromkeys(
            ("created_at", "updated_at", "received_at"), STORED_AT
        )
        rows = [
            {schema.names[0]: row_id, **timestamps, **row}
            for row_id, row in enumerate(tables.get(name, []), 1)
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def get_file_mtimes(directory: str | Path) -> dict[Path, int]:
    """Return the modification time of every file under a directory."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def make_records(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def sheet(table: str, source_file: str, headers: list, *rows: list) -> list[dict]:
    return [
        {
            "table_name": table,
            "source_file": source_file,
            "headers": headers,
            "cells": cells,
        }
        for cells in rows
    ]


def make_companies(*tickers: str) -> list[dict]:
    """Build one company record per ticker, all in sector 1. ``write_tables`` assigns their ids, starting at 1."""
    return [
        {"ticker": ticker, "company_name": f"{ticker} Ltd", "sector_id": 1}
        for ticker in tickers
    ]


def _row_sort_key(row: tuple) -> tuple:
    non_floats = [
        (value is None, value)
        for value in row
        if not isinstance(value, float) and value is not None
    ]
    return (
        repr(non_floats),
        [value is None for value in row],
        [round(v, 6) for v in row if isinstance(v, float)],
    )


def _arrow_to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def values(df, *columns: str) -> list[tuple]:
    """Collect the rows of a DataFrame as tuples, sorted with nulls first."""
    rows = _arrow_to_tuples((df.select(*columns) if columns else df).toArrow())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(sql: str, tables_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table_path in filter(Path.is_file, Path(tables_dir).glob("*.parquet")):
            conn.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return pa.table(conn.sql(sql))


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-10)
    return left == right


def assert_matches_sql(df, sql: str, tables_dir: str) -> int:
    """Assert that column names, types and rows match the SQL result, ignoring row order. Return the row count."""
    actual = df.toArrow()
    expected = run_sql(sql, tables_dir)
    assert [(f.name, f.type.id) for f in actual.schema] == [
        (f.name, f.type.id) for f in expected.schema
    ]
    actual_rows = sorted(_arrow_to_tuples(actual), key=_row_sort_key)
    expected_rows = sorted(_arrow_to_tuples(expected), key=_row_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    return len(actual_rows)


@contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override Spark session settings."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def failing_rename(number: int, for_good: bool = False, ignoring: str = "/audit/"):
    """Make the rename at zero-based index ``number`` fail, skipping targets that contain ``ignoring``.

    With ``for_good``, all later renames fail too, simulating a killed process.
    Yields a list that collects the target paths of the failed renames.
    """
    original_move = FileSystem.move
    attempted_targets = []
    failed_targets = []

    def move_or_fail(fs, source, target):
        if ignoring not in target:
            attempted_targets.append(target)
            if len(attempted_targets) == number + 1 or (for_good and failed_targets):
                failed_targets.append(target)
                raise OSError("rename refused")
        original_move(fs, source, target)

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(FileSystem, "move", move_or_fail)
        yield failed_targets


@contextmanager
def failing_writes(table_suffix: str, error: BaseException):
    """Raise ``error`` instead of publishing any table whose name ends with ``table_suffix``."""

    def publish_or_fail(store, *batches):
        if any(batch.table.endswith(table_suffix) for batch in batches):
            raise error
        original_publish(store, *batches)

    original_publish = TableStore.publish
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(TableStore, "publish", publish_or_fail)
        yield


def get_executed_plan(df) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    return (
        plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    ).toString()
