"""Write multiple CSV tables with different headers in a single pass.

Spark's CSV writer uses one header for all its output, so each table would need its own job and scan. Here rows are
serialized with built-in expressions and routed by a single partitioned text write. No shuffle is needed: each task
prepends a table's header to its first line for that table, so every part file is a standalone CSV file.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    lit,
    monotonically_increasing_id,
    size,
    transform,
    when,
)

from sitecast.functions.columns import quoted
from sitecast.functions.text import csv_field, needs_quotes
from sitecast.functions.values import nan_to_null
from sitecast.sources.paths import SharedPath

# On an object store every move is a copy, so moves run concurrently.
_MAX_CONCURRENT_MOVES = 16


class CsvTable(NamedTuple):
    """The directory name and column names of an output table."""

    name: str
    header: Sequence[str]


def write_csv_tables(
    df: DataFrame,
    key_col: str,
    tables: Mapping[str, CsvTable],
    root: str,
    compressed: bool = False,
) -> list[str]:
    """Write each row to the table selected by the string column `key_col`, and return the table directories.

    Each table is a new directory of `.csv` part files (`.csv.gz` if `compressed`) under `root`. The remaining columns
    become the fields. Arrays expand to one field per element, so tables may differ in width. An empty table gets only
    its header, and a row whose key is not in `tables` is an error.

    Tables are staged until all are written, then each is committed with one rename, so a failure leaves no partial table.
    """
    spark = df.sparkSession
    output_dirs = [f"{root}/{table.name}" for table in tables.values()]
    for output_dir in output_dirs:
        SharedPath(spark, output_dir).require_new()
    column_names = pa.array(
        [list(table.header) for table in tables.values()], pa.list_(pa.string())
    )
    headers_df = spark.createDataFrame(pa.table({"names": column_names}))
    headers = headers_df.select(to_csv_line(headers_df)).toArrow()[0].combine_chunks()

    staging_dir = f"{root}/_unfinished-{uuid4().hex}"
    codec = "gzip" if compressed else None
    with SharedPath(spark, staging_dir).created_for_block():
        # A per-file record limit would roll over to new files that have no header.
        writer = _route_rows(df, key_col, list(tables), headers).write.option(
            "maxRecordsPerFile", 0
        )
        writer.partitionBy("table").text(f"{staging_dir}/parts", compression=codec)
        partition_dirs = [
            SharedPath(spark, f"{staging_dir}/parts/table={index}")
            for index in range(len(tables))
        ]
        if empty_indices := [
            index for index, path in enumerate(partition_dirs) if not path.exists()
        ]:
            header_only_df = spark.createDataFrame(
                pa.table({"table": empty_indices, "line": headers.take(empty_indices)})
            )
            header_only_df.write.mode("append").partitionBy("table").text(
                f"{staging_dir}/parts", compression=codec
            )
        _commit_output(spark, partition_dirs, output_dirs)
    return output_dirs


def _commit_output(
    spark: SparkSession, staged_dirs: Sequence[SharedPath], output_dirs: Sequence[str]
) -> None:
    """Rename part files from `.txt` to `.csv`, add `_SUCCESS` markers and move the staged directories into place."""

    def rename_to_csv(part: str) -> None:
        SharedPath(spark, part).move_to(".csv".join(part.rsplit(".txt", 1)))

    with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
        list(
            pool.map(
                rename_to_csv,
                [
                    f"{table}/{name}"
                    for table in staged_dirs
                    for name in table.child_names()
                ],
            )
        )
        list(
            pool.map(
                lambda table: SharedPath(spark, f"{table}/_SUCCESS").create_marker(),
                staged_dirs,
            )
        )
        list(pool.map(SharedPath.move_to, staged_dirs, output_dirs))


def to_csv_line(df: DataFrame) -> Column:
    """Serialize all columns as one CSV line, expanding arrays into multiple fields. NaN is treated as null."""

    def format_field(value: Column, data_type: str) -> Column:
        if data_type == "array<string>":
            return _format_text_fields(value)
        if data_type.startswith("array<"):
            return transform(
                value,
                lambda element: format_field(
                    element, data_type.removeprefix("array<")[:-1]
                ),
            )
        if data_type in ("double", "float", "bigint", "int", "date"):
            normalized = (
                nan_to_null(value) if data_type in ("double", "float") else value
            )
            return coalesce(normalized.cast("string"), lit(""))
        return csv_field(value.cast("string"))

    return concat_ws(
        ",",
        *(format_field(col(quoted(name)), data_type) for name, data_type in df.dtypes),
    )


def _format_text_fields(values: Column) -> Column:
    """Format a string array as comma-separated CSV fields, or null if the array is empty.

    Spark has no codegen for `transform`, so elements are formatted individually only if at least one needs quoting.
    """
    escaped = array_join(transform(values, csv_field), ",")
    unescaped = array_join(values, ",", "")
    return when(needs_quotes(array_join(values, "")), escaped).when(
        size(values) > 0, unescaped
    )


def _route_rows(
    df: DataFrame, key_col: str, keys: list[str], headers: pa.Array
) -> DataFrame:
    """Return each row's `table` index and `line`, sorted by table within partitions. Only `key_col` is sent to Python."""

    @arrow_udf("table int, header string")
    def route(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        header_emitted = np.zeros(len(keys), bool)
        for values in batches:
            table_indices = pc.index_in(values, pa.array(keys, values.type))
            if table_indices.null_count:
                raise ValueError(
                    f"No table is given for the rows of {values.filter(table_indices.is_null())[0]}"
                )
            batch_tables, first_rows = np.unique(table_indices, return_index=True)
            skip_header = np.ones(len(values), bool)
            skip_header[first_rows], header_emitted[batch_tables] = (
                header_emitted[batch_tables],
                True,
            )
            row_headers = headers.take(
                pa.array(table_indices.to_numpy(), mask=skip_header)
            )
            yield pa.StructArray.from_arrays(
                [table_indices, row_headers], ["table", "header"]
            )

    lines = df.select(
        quoted(key_col), to_csv_line(df.drop(key_col)), monotonically_increasing_id()
    )
    routed = lines.toDF("key", "line", "serial").withColumn(
        "to", route.asNondeterministic()("key")
    )
    with_headers = routed.selectExpr(
        "to.table", r"concat_ws('\n', to.header, line) AS line", "serial"
    )
    return with_headers.sortWithinPartitions("table", "serial").drop("serial")
