"""DataFrame utilities shared across operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from sitecast.functions.columns import quoted
from sitecast.operators.joins import join_lookup
from sitecast.session import session_setting
from sitecast.sources.scratch import create_scratch_dir
from sitecast.sources.stored import StoredTable

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PARQUET_CODEC_CONF = "spark.sql.parquet.compression.codec"

# For rows of large, incompressible values: small row groups keep read batches small and files splittable.
WIDE_ROW_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(2 << 20),
    "parquet.page.size.row.check.min": "1",
}


def store(
    df: DataFrame, folder: str | None = None, options: dict[str, str] | None = None
) -> DataFrame:
    """Materialize a DataFrame to shared storage and read it back. Spark cleans up its shuffle files immediately.

    Data is written to a new path under `folder`, or under a scratch directory kept for the application's lifetime.
    """
    spark = df.sparkSession
    path = f"{folder or create_scratch_dir(spark, 'corpus')}/{uuid4().hex}"
    with session_setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        df.write.options(**(options or {"compression": "zstd"})).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_or_compute(
    spark: SparkSession, path: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read the table at `path`, computing and writing it first if no run has committed it yet."""
    table = StoredTable(spark, path)
    if not table.n_changes:
        df = compute()
        with session_setting(spark, _SHUFFLE_CLEANUP_CONF, "true"), session_setting(
            spark, _PARQUET_CODEC_CONF, "zstd"
        ):
            table.replace(df)
    return table.read()


def columns_except(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the quoted column names of `df`, excluding `names` (case-insensitive)."""
    excluded = {name.lower() for name in names}
    return [quoted(name) for name in df.columns if name.lower() not in excluded]


def attach(df: DataFrame, join_key: Column, lookup: DataFrame) -> DataFrame:
    """Join `join_key` to the first column of `lookup` and add its other columns. Null-safe and handles key skew."""
    lookup_key, *value_cols = lookup.columns
    wrapped = df.select(
        struct(*columns_except(df, value_cols)).alias("_row"),
        join_key.alias(lookup_key),
    )
    return join_lookup(wrapped, lookup, [lookup_key]).select("_row.*", *value_cols)


def with_position(df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Add a zero-based `position` using a distributed sort. The global window only sees one row per partition."""
    ordered = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    indexed = store(
        ordered.withColumns(
            {"_part": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = indexed.groupBy("_part").agg(
        count("*").alias("n_rows"), F.min("_serial").alias("first")
    )
    offset = (
        F.sum("n_rows").over(Window.orderBy("_part")) - col("n_rows") - col("first")
    )
    with_offsets = indexed.join(
        broadcast(partition_stats.select("_part", offset.alias("_shift"))), "_part"
    )
    return with_offsets.select(
        *map(quoted, df.columns), expr("_serial + _shift AS position")
    )
