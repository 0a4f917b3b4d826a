"""Helpers for inspecting results and comparing them with DuckDB or NumPy references."""

from __future__ import annotations

import io
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

TOLERANCE = 1e-9


def values(df: DataFrame, column: str | None = None) -> list:
    """Collect a column's values in row order. Defaults to the last column."""
    return [row[column or -1] for row in df.collect()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain`` in formatted mode."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def read_csv_folder(folder: Path) -> pd.DataFrame:
    """Read all CSV files in a directory into one pandas DataFrame, without using Spark."""
    parts = [pd.read_csv(path, keep_default_na=False) for path in folder.glob("*.csv")]
    return pd.concat([part for part in parts if len(part)], ignore_index=True)


def pairwise_auc(labels: np.ndarray, scores: np.ndarray) -> float:
    """Compute ROC AUC by comparing every positive with every negative."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    positive = scores[labels == 1, None]
    negative = scores[labels == 0]
    return (positive > negative).mean() + (positive == negative).mean() / 2


def class_f1(labels: np.ndarray, predicted: np.ndarray, pos_label: int = 1) -> float:
    """Compute the F1 score for the class `pos_label`."""
    y_true = np.asarray(labels) == pos_label
    y_pred = np.asarray(predicted) == pos_label
    return 2 * (y_true & y_pred).sum() / max(y_true.sum() + y_pred.sum(), 1)


def run_sql(query: str, folder: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in `folder` registered as a view by name."""
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{files}'"
            )
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(result: DataFrame, query: str, folder: str) -> None:
    """Assert that `result` has the query's column names, types and rows, ignoring row order."""
    assert_same_table(result.toArrow(), run_sql(query, folder))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that tables are equal, ignoring row order and comparing floats within `TOLERANCE`."""
    assert actual.column_names == expected.column_names
    assert [_normalize_type(field.type) for field in actual.schema] == [
        _normalize_type(field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name in actual.column_names:
        actual_col, expected_col = (
            actual[name].combine_chunks(),
            expected[name].combine_chunks(),
        )
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"nulls differ in {name}"
        if pa.types.is_list(actual_col.type):
            assert actual_col.value_lengths().equals(
                expected_col.value_lengths()
            ), f"lengths differ in {name}"
            actual_col, expected_col = actual_col.flatten(), expected_col.flatten()
        if pa.types.is_floating(actual_col.type):
            actual_col, expected_col = (
                col.to_numpy(zero_copy_only=False) for col in (actual_col, expected_col)
            )
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=TOLERANCE, atol=TOLERANCE, err_msg=name
            )
        else:
            assert (
                actual_col.to_pylist() == expected_col.to_pylist()
            ), f"values differ in {name}"


def _normalize_type(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {_normalize_type(data_type.value_type)}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _sort_rows(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
