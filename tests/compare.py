"""Helpers for comparing Spark results against reference SQL queries run in DuckDB."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    # By default DuckDB would spill into the working directory.
    connection = duckdb.connect(config={"temp_directory": ""})
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the query result, ignoring row order and float rounding."""
    assert_same_table(actual_df.toArrow(), connect(data_dir).sql(sql).to_arrow_table())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            scalar_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_values(
            name, actual[name].combine_chunks(), expected[name].combine_chunks()
        )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        return (
            f"array<{format_type(data_type.value_type)}>"
            if pa.types.is_nested(data_type)
            else str(data_type)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _assert_same_values(name: str, actual: pa.Array, expected: pa.Array) -> None:
    assert actual.is_null().equals(
        expected.is_null()
    ), f"{name} is null in other places"
    if pa.types.is_nested(actual.type):
        assert actual.value_lengths().equals(
            expected.value_lengths()
        ), f"{name} has other lengths"
        _assert_same_values(name, actual.flatten(), expected.flatten())
    elif pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual.drop_null(), expected.drop_null(), rtol=1e-9, atol=1e-9, err_msg=name
        )
    else:
        mismatch_indices = pc.indices_nonzero(pc.not_equal(actual, expected))[:5]
        assert (
            len(mismatch_indices) == 0
        ), f"{name}: {actual.take(mismatch_indices)} instead of {expected.take(mismatch_indices)}"


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
