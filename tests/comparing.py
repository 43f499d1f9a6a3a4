"""Helpers for comparing a DataFrame with expected rows, ignoring row order."""

from datetime import date

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablelearn.sources.tables import SCHEMAS, input_path


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _exact_values(row: tuple) -> list:
    """Return sortable keys for int, string and date values, and a placeholder for the rest."""
    exact_types = int, str, date, np.integer
    return [(1, value) if isinstance(value, exact_types) else (0,) for value in row]


def _sort_key(row: tuple) -> tuple:
    approx_values = [
        value for value in row if isinstance(value, (float, list, np.ndarray))
    ]
    return _exact_values(row), [
        np.round(np.ravel(value), 4).tolist() for value in approx_values
    ]


def assert_rows_equal(
    df: DataFrame, expected: list[tuple], atol: float = 1e-12
) -> None:
    actual = _to_tuples(df.toArrow())
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _exact_values(actual_row) == _exact_values(expected_row)
        for actual_value, expected_value in zip(actual_row, expected_row):
            assert (actual_value is None) == (expected_value is None), (
                actual_row,
                expected_row,
            )
            if isinstance(actual_value, (float, list)):
                assert np.shape(actual_value) == np.shape(expected_value)
                assert np.allclose(
                    actual_value, expected_value, rtol=1e-9, atol=atol
                ), (actual_row, expected_row)


def run_sql(sql: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if name in sql:
                connection.read_parquet(input_path(folder, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    expected = run_sql(sql, folder)
    assert df.columns == expected.column_names
    assert_rows_equal(df, _to_tuples(expected))
