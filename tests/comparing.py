"""Helpers for comparing query results regardless of row order."""

from __future__ import annotations

import math
import os
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from spotledger.schemas import TABLES
from spotledger.sql_files import build_standalone_sql


def describe_differences(actual: pa.Table, expected: pa.Table) -> str:
    """Describe how two tables differ, or return an empty string. Only float columns are compared with a tolerance."""
    if actual.column_names != expected.column_names:
        return f"columns {actual.column_names} instead of {expected.column_names}"
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    actual_counts, expected_counts = (
        Counter(_rows(table, exact_cols)) for table in (actual, expected)
    )
    if actual_counts != expected_counts:
        extra, missing = (
            sorted(rows, key=repr)
            for rows in (
                actual_counts - expected_counts,
                expected_counts - actual_counts,
            )
        )
        return f"{len(extra)} unexpected rows, such as {extra[:2]}; {len(missing)} missing, such as {missing[:2]}"
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    for actual_row, expected_row in zip(
        *(_rows(table.sort_by(sort_keys), float_cols) for table in (actual, expected))
    ):
        if not all(map(_is_close, actual_row, expected_row)):
            return f"{float_cols} are {actual_row} instead of {expected_row}"
    return ""


def _rows(table: pa.Table, columns: list[str]) -> list[tuple]:
    return list(zip(*(table[name].to_pylist() for name in columns)))


def _is_close(one: float | None, other: float | None) -> bool:
    if one is None or other is None:
        return one is other
    return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12) or (
        math.isnan(one) and math.isnan(other)
    )


def run_sql_file(data_dir: os.PathLike, name: str) -> pa.Table:
    """Run the named ``.sql`` file in DuckDB against the Parquet tables in ``data_dir``."""
    return run_sql(data_dir, build_standalone_sql(name))


def run_sql(data_dir: os.PathLike, sql: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.execute("SET timezone = 'UTC'")
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(
    df: DataFrame, data_dir: os.PathLike, name: str, min_rows: int = 0
) -> None:
    """Assert that ``df`` matches the result of the named ``.sql`` file and has at least ``min_rows`` rows."""
    actual = df.toArrow()
    diff = describe_differences(actual, run_sql_file(data_dir, name))
    assert not diff, f"{name}: {diff}"
    assert len(actual) >= min_rows, f"{name} has only {len(actual)} rows"


def sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows of ``df`` as sorted tuples, nulls first."""
    rows = map(tuple, df.select(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
