"""Helpers for comparing results regardless of row order and querying a data directory with DuckDB."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hazeline.jobs import get_reference_sql
from hazeline.sources.inputs import INPUTS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for table in INPUTS:
        path = Path(data_dir, f"{table.name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table.name)
    return connection


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the reference SQL query ``name`` against ``data_dir`` and return the result."""
    return pa.table(connect_duckdb(data_dir).sql(get_reference_sql(name)))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order.

    Only the columns of ``expected`` are compared, and floats are compared with a small tolerance.
    """
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    # Sort by non-float columns first, so that floating-point error cannot reorder rows.
    columns = sorted(
        expected.column_names,
        key=lambda name: pa.types.is_floating(expected[name].type),
    )
    connection = duckdb.connect()
    actual_sorted, expected_sorted = (
        pa.table(connection.from_arrow(table.select(columns)).order("ALL"))
        for table in (actual, expected)
    )

    min_rows = min(actual_sorted.num_rows, expected_sorted.num_rows)
    row_matches = np.logical_and.reduce(
        [
            _compare_values(
                actual_sorted[name][:min_rows], expected_sorted[name][:min_rows]
            )
            for name in columns
        ]
    )
    first_mismatch = min_rows if row_matches.all() else int(row_matches.argmin())
    assert first_mismatch == actual_sorted.num_rows == expected_sorted.num_rows, (
        f"{actual_sorted.num_rows} rows, {expected_sorted.num_rows} expected; first difference:\n"
        f"  got    {actual_sorted.slice(first_mismatch, 1).to_pylist()}\n  wanted {expected_sorted.slice(first_mismatch, 1).to_pylist()}"
    )


def _compare_values(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> np.ndarray:
    if actual.equals(expected):
        return np.ones(len(actual), bool)
    if pa.types.is_floating(expected.type):
        is_close = np.isclose(
            actual.to_numpy(), expected.to_numpy(), rtol=1e-9, atol=1e-9
        )
        return is_close | (actual.is_null().to_numpy() & expected.is_null().to_numpy())
    return np.array(
        [a == b for a, b in zip(actual.to_pylist(), expected.to_pylist())], bool
    )
