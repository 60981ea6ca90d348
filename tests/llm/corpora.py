"""Helpers for building small test corpora. All text is synthetic, generated from syllables."""

from __future__ import annotations

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.compare import assert_same_table

SYLLABLES = "ba be bo da de di ka ke ku la le lo ma mi na ne no pa pe ra re ri sa se ta te to va vi zé".split()

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
    ),
}


def words(
    rng: random.Random, count: int, syllables: list[str] = SYLLABLES
) -> list[str]:
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(
    rng: random.Random, n_words: int, syllables: list[str] = SYLLABLES
) -> str:
    return "".join(
        word + rng.choice([" "] * 9 + [", ", ". ", ".\n"])
        for word in words(rng, n_words, syllables)
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id bigint, text string")


def make_numbered_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return documents(spark, list(enumerate(texts)))


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a string column for each name, with the column name as its value."""
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in names))


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame matches the DuckDB query result, comparing only the columns the query returns."""
    connection = duckdb.connect(config={"temp_directory": ""})
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    expected = connection.sql(sql).to_arrow_table()
    assert_same_table(actual_df.select(*expected.column_names).toArrow(), expected)
