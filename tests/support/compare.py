"""Helpers for comparing tables regardless of row order, with floating-point tolerance."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type


def collect_rows(table: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Return the rows of a DataFrame, Arrow table or iterable as tuples."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        return list(zip(*(column.to_pylist() for column in table.columns)))
    return [tuple(row) for row in table]


def assert_same_rows(actual: object, expected: object) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual, expected = (
        sorted(collect_rows(table), key=_row_sort_key) for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected), (len(actual), len(expected))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that the column names, data types and rows match."""
    assert actual.column_names == expected.column_names
    assert list(map(_get_type_name, actual.schema)) == list(
        map(_get_type_name, expected.schema)
    )
    assert_same_rows(actual, expected)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with each input table registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def _get_type_name(field: pa.Field) -> str:
    return from_arrow_type(field.type, prefer_timestamp_ntz=True).simpleString()


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-8, abs_tol=1e-9)
    return found == wanted


def _row_sort_key(row: tuple) -> tuple[list[str], list[str]]:
    non_float_values = [str(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.9e}" for value in row if isinstance(value, float)
    ]
