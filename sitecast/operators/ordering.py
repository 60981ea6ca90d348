"""Assign row indices within ordered series without sorting a long series in a single task.

Each series is partitioned into cells by its leading, coarse-grained sort column, usually the day. Cell sizes are
counted with map-side aggregation, and their prefix sum gives each cell's start offset. Rows then only need to be sorted
within their own cell. Skewed cells are split further with a range sort.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    expr,
    row_number,
    spark_partition_id,
    when,
)

from sitecast.functions.columns import quoted
from sitecast.operators.joins import fixed_row_bytes, join_lookup
from sitecast.sources.scratch import materialize, stash

# A series of up to this many rows is a single cell.
SHORT_SERIES_ROWS = 8_192

# A cell with more rows than this is treated as skewed.
MAX_CELL_ROWS = 32_768

# Skewed cells are split into about this many parts in total, or fewer if parts would be smaller than `MIN_PART_ROWS`.
_WANTED_PARTS = 100_000
MIN_PART_ROWS = 512

TIME_ORDER = ("_day", "_hour")

_AFTER_ALL_INTS = 2**31


class CellCounts(NamedTuple):
    """The result of `count_cells`: the cells of long series, each series' `n_rows`, and table-level statistics."""

    of_long_series: DataFrame
    lengths: DataFrame
    sizes: Row


class LocatedRows(NamedTuple):
    """The result of `assign_cell_offsets`."""

    rows: DataFrame
    n_rows: int
    typical_cell_rows: int


def with_time_order(readings: DataFrame) -> DataFrame:
    """Add the `TIME_ORDER` columns, which sort by date and then start_hour, with nulls last in each."""
    return readings.selectExpr(
        "*",
        f"coalesce(bigint(unix_date(date)), {_AFTER_ALL_INTS}) AS _day",
        f"coalesce(bigint(start_hour), {_AFTER_ALL_INTS}) AS _hour",
    )


def date_of(day: Column) -> Column:
    """Convert a `_day` sort key from `with_time_order` back to a date."""
    return date_from_unix_date(when(day < _AFTER_ALL_INTS, day).cast("int"))


def start_hour_of(hour: Column) -> Column:
    """Convert an `_hour` sort key from `with_time_order` back to a start_hour."""
    return when(hour < _AFTER_ALL_INTS, hour).cast("int")


def assign_cell_offsets(
    rows: DataFrame,
    series: Sequence[str],
    order: Sequence[str],
    cell_counts: CellCounts | None = None,
) -> LocatedRows:
    """Add `_first`, the start offset of a row's cell within its series, and `_size`, that cell's row count.

    A short series is a single cell whose `_size` is reported as 1. The `series` columns and `order[0]` must not be
    null. Without `cell_counts` the input is scanned an extra time, so materialize it first if it is costly to compute.
    """
    cell_keys = [*series, order[0]]
    cells, _, stats = cell_counts or count_cells(rows, series, order[0])
    if stats.n_cells == 0:
        return LocatedRows(
            rows.selectExpr("*", "0L AS _first", "1L AS _size"), stats.n_rows, 0
        )

    with_offsets = join_lookup(
        rows, cells, cell_keys, lookup_bytes=stats.n_cells * fixed_row_bytes(cells)
    )
    with_offsets = with_offsets.fillna({"_first": 0, "_size": 1})
    if stats.n_crowded_rows == 0:
        return LocatedRows(with_offsets, stats.n_rows, stats.typical_cell_rows)

    is_skewed = col("_size") > MAX_CELL_ROWS
    rows_per_part = min(
        max(stats.n_crowded_rows // _WANTED_PARTS, MIN_PART_ROWS), MAX_CELL_ROWS
    )
    split_rows = _split_skewed_cells(
        with_offsets.filter(is_skewed), cell_keys, order[1:], rows_per_part
    )
    return LocatedRows(
        with_offsets.filter(~is_skewed).unionByName(split_rows),
        stats.n_rows,
        max(stats.typical_cell_rows, rows_per_part),
    )


def with_row_index(
    rows: DataFrame,
    series: Sequence[str],
    order: Sequence[str],
    name: str,
    cell_counts: CellCounts | None = None,
) -> DataFrame:
    """Add the column `name` with each row's zero-based index within its series, sorted by `order`."""
    rank_in_cell = row_number().over(
        Window.partitionBy(*series, "_first").orderBy(*order)
    )
    with_offsets = assign_cell_offsets(rows, series, order, cell_counts).rows
    return with_offsets.withColumn(name, col("_first") + rank_in_cell - 1).drop(
        "_first", "_size"
    )


def with_site_index(
    readings: DataFrame, tie_breakers: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Drop readings without a site and add `site_index`, the zero-based row index within each site in time order."""
    rows = with_time_order(readings.filter("site IS NOT NULL"))
    return with_row_index(
        rows, ["site"], [*TIME_ORDER, *tie_breakers], "site_index"
    ).drop(*TIME_ORDER)


def order_readings(
    readings: DataFrame, tie_breakers: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Index readings by site and time, nulls last, adding a global `position` and a per-site `site_index`."""
    rows = with_time_order(readings).selectExpr(
        "*", "coalesce(site, 0) AS _site", "site IS NULL AS _no_site"
    )
    series = ["_site", "_no_site"]
    cell_counts = count_cells(rows, series, TIME_ORDER[0])
    site_offsets = with_prefix_sum(
        cell_counts.lengths, ["_no_site", "_site"], "n_rows", "_site_start"
    )
    indexed = with_row_index(
        rows, series, [*TIME_ORDER, *tie_breakers], "_index", cell_counts
    )
    return join_lookup(
        indexed, materialize(site_offsets.drop("n_rows")), series
    ).selectExpr(
        *map(quoted, readings.columns),
        "_site_start + _index AS position",
        "if(_no_site, NULL, _index) AS site_index",
    )


def with_prefix_sum(
    rows: DataFrame, order: Sequence[str], value_col: str, name: str
) -> DataFrame:
    """Add the column `name` with the exclusive prefix sum of the integer column `value_col` over the whole table.

    Rows are summed within range partitions; only one total per partition is collected to the driver.
    """
    partitioned = materialize(
        rows.repartitionByRange(*order).withColumn("_part", spark_partition_id())
    )
    part_totals = dict(partitioned.groupBy("_part").sum(value_col).collect())
    part_offsets = accumulate(
        (part_totals.get(part_id, 0) for part_id in range(max(part_totals, default=0))),
        initial=0,
    )
    part_offset = expr(
        f"array({', '.join(f'{offset}L' for offset in part_offsets)})[_part]"
    )
    return partitioned.withColumn(
        name, part_offset + _exclusive_prefix_sum(value_col, ["_part"], order)
    ).drop("_part")


def count_cells(rows: DataFrame, series: Sequence[str], cell_col: str) -> CellCounts:
    """Compute cell sizes and offsets in a single scan. The result is materialized, so reuse needs no further scan."""
    is_long = f"_length > {SHORT_SERIES_ROWS}"
    is_within_limit = f"_size <= {MAX_CELL_ROWS}"
    series_window = (
        Window.partitionBy(*series)
        .orderBy(cell_col)
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    cells = materialize(
        rows.groupBy(*series, cell_col)
        .agg(expr("count(*) AS _size"))
        .withColumns(
            {
                "_first": _exclusive_prefix_sum("_size", series, [cell_col]),
                "_length": F.sum("_size").over(series_window),
            }
        )
        .filter(f"{is_long} OR _first = 0")
    )
    weight = f"if({is_long} AND {is_within_limit}, double(_size), NULL)"
    stats = cells.selectExpr(
        "sum(if(_first = 0, _length, 0)) AS n_rows",
        f"count_if({is_long}) AS n_cells",
        f"sum(if({is_within_limit}, 0, _size)) AS n_crowded_rows",
        f"bigint(sum(_size * {weight}) / sum({weight})) AS typical_cell_rows",
    )
    lengths = cells.filter("_first = 0").selectExpr(*series, "_length AS n_rows")
    return CellCounts(
        cells.filter(is_long).drop("_length"), lengths, stats.fillna(0).collect()[0]
    )


def _split_skewed_cells(
    skewed_rows: DataFrame,
    cell: Sequence[str],
    order: Sequence[str],
    rows_per_part: int,
) -> DataFrame:
    """Split skewed cells into parts of at most `rows_per_part` consecutive rows and recompute `_first` and `_size`.

    A range sort samples its partition boundaries, so the sorted rows are persisted to keep parts stable across reads.
    """
    part_id = expr(f"monotonically_increasing_id() div {rows_per_part}")
    rows = stash(skewed_rows.orderBy(*cell, *order).withColumn("_part", part_id))
    part_offsets = materialize(
        rows.groupBy(*cell, "_first", "_part")
        .agg(expr("count(*) AS _size"))
        .withColumn(
            "_first", col("_first") + _exclusive_prefix_sum("_size", cell, ["_part"])
        )
    )
    return join_lookup(
        rows.drop("_first", "_size"), part_offsets, [*cell, "_part"], "inner"
    ).drop("_part")


def _exclusive_prefix_sum(
    value_col: str, partition_cols: Sequence[str], order: Sequence[str]
) -> Column:
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value_col).over(running_window) - col(value_col)
