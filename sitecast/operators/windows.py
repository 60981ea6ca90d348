"""Sliding windows over series of any length.

Each series is partitioned into blocks that overlap by one window, so every window belongs entirely to exactly one
block and a skewed site is spread across tasks. A segment is a block collected into a single row, with its readings
in the sorted array `rows`. Windows are slices of segments: a reading is shuffled once and is copied into its
windows only after the last shuffle.

Blocks are sized either in rows, for windows that ignore gaps, or in clock hours.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, lit, pmod, sort_array, struct

from sitecast.operators import ordering

BLOCK_HOURS = 2_048

# A cell on a block boundary is replicated to both blocks, so blocks are this many times longer than a typical cell.
_CELLS_PER_BLOCK = 8

# Windows are sliced from short chunks of a segment, so that no query plan copies a long array once per window.
_WINDOWS_PER_CHUNK = 64

_ROWS_PER_TASK = 250_000
_MAX_TASKS = 500_000


class RowBlocks(NamedTuple):
    """Rows partitioned by the `key` columns, which identify a block of `length` window start positions."""

    rows: DataFrame
    key: list[str]
    length: int


def partition_row_blocks(
    df: DataFrame,
    series: Sequence[str],
    order_cols: Sequence[str],
    span: int,
    cells: ordering.CellCounts | None = None,
    multiple_of: int = 1,
) -> RowBlocks:
    """Assign each row a `_block` number, replicating rows near a boundary, and repartition by block.

    Block b contains every row of the `span`-row windows that start from index b * length up to the next block,
    and may have extra rows on either side. Its first row has the index min(`_first`). The block length is rounded
    up to a multiple of `multiple_of`.
    """
    with_offsets = ordering.assign_cell_offsets(df, series, order_cols, cells)
    length = max(
        ordering.SHORT_SERIES_ROWS,
        _CELLS_PER_BLOCK * with_offsets.typical_cell_rows,
        span,
    )
    length += -length % multiple_of
    first_block = f"greatest(_first - {span - 1}, 0) div {length}"
    last_block = f"(_first + _size - 1) div {length}"

    # Assign the blocks of a series to tasks round-robin, which spreads a long series more evenly than hashing.
    n_tasks = tasks_for_windows(df.sparkSession, with_offsets.n_rows)
    partitioned = (
        with_offsets.rows.withColumn(
            "_block", expr(f"explode(sequence({first_block}, {last_block}))")
        )
        .withColumn(
            "_task", pmod(F.hash(*series) + col("_block"), lit(n_tasks)).cast("int")
        )
        .drop("_size")
        .repartitionById(n_tasks, "_task")
    )
    return RowBlocks(partitioned, [*series, "_block", "_task"], length)


def tasks_for_windows(spark: SparkSession, n_rows: int) -> int:
    """Return the task count for windowing `n_rows` rows: a multiple of the core count that grows with the input.

    Adaptive query execution sizes partitions by shuffle bytes, which are a poor predictor of the windows' size.
    """
    cores = spark.sparkContext.defaultParallelism
    return min(cores * max(1, math.ceil(n_rows / _ROWS_PER_TASK / cores)), _MAX_TASKS)


def build_row_segments(
    df: DataFrame,
    series: Sequence[str],
    order_cols: Sequence[str],
    span: int,
    cells: ordering.CellCounts | None = None,
    multiple_of: int = 1,
) -> DataFrame:
    """Build segments for windows of `span` consecutive rows, with the series columns, `first_index` and `rows`."""
    payload_cols = [name for name in df.columns if name not in (*series, *order_cols)]
    blocks = partition_row_blocks(df, series, order_cols, span, cells, multiple_of)
    return (
        blocks.rows.groupBy(*blocks.key)
        .agg(
            F.min("_first").alias("_first"),
            _collect_sorted_rows([*order_cols, *payload_cols]),
        )
        .withColumn("first_index", col("_block") * blocks.length)
        .withColumn(
            "rows",
            expr(
                f"slice(rows, int(first_index - _first) + 1, {blocks.length + span - 1})"
            ),
        )
        .select(*series, "first_index", "rows")
    )


def assign_hour_blocks(hourly: DataFrame, before: int = 0, after: int = 0) -> DataFrame:
    """Add a `_block` number to a table with one row per series and clock `hour`, replicating rows near a boundary.

    Each block also includes the preceding `before` hours and the following `after` hours. `_own` is false for
    these overlap rows.
    """
    block_ids = f"sequence(floor((hour - {after}) / {BLOCK_HOURS}), floor((hour + {before}) / {BLOCK_HOURS}))"
    with_blocks = hourly.selectExpr("*", f"explode({block_ids}) AS _block")
    return with_blocks.selectExpr("*", f"_block = floor(hour / {BLOCK_HOURS}) AS _own")


def hour_block_window(*series: str) -> WindowSpec:
    """Return the window spec for the output of `assign_hour_blocks`. Range frames are measured in clock hours."""
    return Window.partitionBy(*series, "_block").orderBy("hour")


def build_hour_segments(
    hourly: DataFrame, series: Sequence[str], span: int
) -> DataFrame:
    """Build segments for windows of `span` clock hours from one row per series and `hour`. They may contain gaps."""
    payload_cols = [name for name in hourly.columns if name not in (*series, "hour")]
    return (
        assign_hour_blocks(hourly, after=span - 1)
        .repartition(*series, "_block")
        .groupBy(*series, "_block")
        .agg(_collect_sorted_rows(["hour", *payload_cols]))
        .selectExpr(*series, "0L AS first_index", "rows")
    )


def chunk_segments(
    segments: DataFrame, span: int, stride: int, n_windows: int
) -> DataFrame:
    """Split segments into chunks that each begin at a window start and hold up to `n_windows` sliding windows."""
    series = [name for name in segments.columns if name not in ("first_index", "rows")]
    first_start = f"int(pmod(-first_index, {stride}))"
    last_start = f"size(rows) - {span}"
    chunk_step = n_windows * stride
    chunk_starts = f"if({first_start} <= {last_start}, sequence({first_start}, {last_start}, {chunk_step}), NULL)"
    return segments.selectExpr("*", f"explode({chunk_starts}) AS _skip").selectExpr(
        *series,
        "first_index + _skip AS first_index",
        f"slice(rows, _skip + 1, {chunk_step - stride + span}) AS rows",
    )


def sliding_windows(
    segments: DataFrame, span: int, field: str, stride: int = 1
) -> DataFrame:
    """Explode segments into one row per window whose `start_index` is a multiple of `stride`.

    Select from the result with `steps` for slices of the `field` values, or with `row_at` for individual rows.
    """
    return (
        chunk_segments(segments, span, stride, _WINDOWS_PER_CHUNK)
        .selectExpr("*", f"rows.{field} AS _steps")
        .selectExpr("*", f"explode(sequence(0, size(rows) - {span}, {stride})) AS _at")
        .selectExpr("*", "first_index + _at AS start_index")
    )


def contiguous_windows(
    hourly: DataFrame, series: Sequence[str], span: int, field: str
) -> DataFrame:
    """Like `sliding_windows`, for every `span` consecutive clock hours of a series. `hour` is the window start."""
    segments = build_hour_segments(hourly.select(*series, "hour", field), series, span)
    windows = sliding_windows(segments, span, field).withColumn(
        "hour", row_at(0, "hour")
    )
    return windows.filter(row_at(span - 1, "hour") == col("hour") + (span - 1))


def steps(offset: int, length: int) -> Column:
    """Return an array of `length` steps starting at the zero-based `offset` in a window."""
    return expr(f"slice(_steps, _at + {offset + 1}, {length})")


def row_at(offset: int, field: str) -> Column:
    """Return `field` from the row at `offset` in a window."""
    return expr(f"rows[_at + {offset}].{field}")


def count_flagged_rows(flag_col: str, span: int) -> Column:
    """Count the rows in a window of `span` rows where `flag_col` is true. The column must not contain nulls."""
    return expr(f"size(array_remove(slice(rows.{flag_col}, _at + 1, {span}), false))")


def _collect_sorted_rows(columns: Sequence[str]) -> Column:
    return sort_array(collect_list(struct(*columns))).alias("rows")
