"""Helpers for comparing query results with each other and with reference SQL."""

import math
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pricewright.sources.tables import SCHEMAS


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a data directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return pa.table(connection.sql(query))


def to_dicts(result: DataFrame | pa.Table) -> list[dict[str, Any]]:
    """Convert a DataFrame or Arrow table to a list of row dictionaries."""
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def index_by_key(
    result: DataFrame | pa.Table, *key_cols: str
) -> dict[Any, dict[str, Any]]:
    """Index rows by the given key columns, asserting that the key is unique."""
    rows = to_dicts(result)
    keys = [
        tuple(row[name] for name in key_cols) if key_cols[1:] else row[key_cols[0]]
        for row in rows
    ]
    assert len(set(keys)) == len(keys), f"{key_cols} is not a key"
    return dict(zip(keys, rows))


def _is_close(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-10)
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return left == right


def _sort_rows(table: pa.Table) -> list[list]:
    """Sort rows by their exact values first, so floating-point error cannot reorder them."""

    def sort_key(row: list) -> tuple[str, str]:
        exact_values = [value for value in row if not isinstance(value, (float, list))]
        return repr(exact_values), repr(
            [f"{value:.6g}" for value in row if isinstance(value, float)]
        )

    return sorted((list(row.values()) for row in table.to_pylist()), key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match within floating-point tolerance, ignoring row order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def smape(predicted: Any, actual: Any) -> float:
    """Return the symmetric mean absolute percentage error between predicted and actual prices."""
    predicted = np.asarray(predicted)
    actual = np.asarray(actual)
    return float(
        np.mean(200 * np.abs(predicted - actual) / (np.abs(predicted) + np.abs(actual)))
    )
