"""Helpers for quoting, adding and hashing columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct, xxhash64


def quoted(name: str) -> str:
    """Quote a column name so Spark treats it literally, even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add expensive columns through a single-row generator so they are evaluated only once.

    Predicate pushdown through a projection inlines the projected expression once per reference. Spark cannot do
    this with a generator, so downstream operations never recompute these columns. A generator also starts a new
    method in the generated code, which keeps methods small enough for the JVM to compile.
    """
    struct_col = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(struct_col))) if columns else df


def row_hash(df: DataFrame) -> Column:
    """Return a 64-bit hash of all columns. Maps and variants are cast to string because Spark cannot hash them."""
    hash_cols = [
        (
            col(quoted(name)).cast("string")
            if "map<" in data_type or "variant" in data_type
            else quoted(name)
        )
        for name, data_type in df.dtypes
    ]
    return xxhash64(*hash_cols)
