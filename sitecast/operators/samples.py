"""Forecasting samples: an input window `x` and the following target window `y`, each shaped (steps, features)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    floor,
    greatest,
    lag,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from sitecast.functions.columns import quoted
from sitecast.functions.dates import to_hour_index, from_hour_index
from sitecast.operators.hourly import filter_valid_readings
from sitecast.operators.joins import join_lookup
from sitecast.operators.ordering import (
    TIME_ORDER,
    CellCounts,
    count_cells,
    date_of,
    start_hour_of,
    with_time_order,
)
from sitecast.operators.windows import (
    count_flagged_rows,
    row_at,
    partition_row_blocks,
    build_row_segments,
    sliding_windows,
    steps,
    contiguous_windows,
)
from sitecast.sources.scratch import materialize


@dataclass(frozen=True)
class SampleShape:
    """The number of input steps, the number of target steps and the stride between sample starts."""

    window: int = 24
    horizon: int = 24
    stride: int = 1

    def __post_init__(self) -> None:
        invalid = [
            name
            for name, size in asdict(self).items()
            if not isinstance(size, int) or size < 1
        ]
        if invalid:
            raise ValueError(
                f"{' and '.join(invalid)} must be a whole number of at least 1"
            )

    @property
    def span(self) -> int:
        return self.window + self.horizon

    @property
    def edges(self) -> dict[str, int]:
        """The start and end offsets of the input and target windows within a sample."""
        return {
            "x_start": 0,
            "x_end": self.window - 1,
            "y_start": self.window,
            "y_end": self.span - 1,
        }

    def count(self, n_rows: Column) -> Column:
        """Return the number of samples in a series of `n_rows` rows."""
        return greatest(floor((n_rows - self.span) / self.stride) + 1, lit(0))

    def tensors(self) -> list[Column]:
        """Return the `x` and `y` columns for a window from `sliding_windows`."""
        return [
            steps(0, self.window).alias("x"),
            steps(self.window, self.horizon).alias("y"),
        ]


DAY_AHEAD = SampleShape(window=24, horizon=24)
TWO_HOURS_AHEAD = SampleShape(window=24, horizon=2)


def feature_vector(readings: DataFrame, features: Sequence[str]) -> Column:
    """Build the `step` array column from the features in the given order, with null for missing values."""
    missing = [name for name in features if name not in readings.columns]
    if missing:
        raise ValueError(f"The readings lack the feature columns {', '.join(missing)}")
    values = ", ".join(f"nanvl(double({quoted(name)}), NULL)" for name in features)
    return expr(f"CAST(array({values}) AS array<double>) AS step")


def count_rows_per_day(
    readings: DataFrame, series: Sequence[str] = ("site",)
) -> CellCounts:
    """Run the counting pass of `build_samples` separately, for callers that also need the series lengths."""
    return count_cells(_prepare_series_rows(readings, series), series, TIME_ORDER[0])


def build_sample_segments(
    readings: DataFrame,
    features: Sequence[str],
    span: int,
    series: Sequence[str] = ("site",),
    tie_breakers: Sequence[str] = ("row_id",),
    cells: CellCounts | None = None,
    multiple_of: int = 1,
    further: Sequence[Column] = (),
) -> DataFrame:
    """Build the segments that `build_samples` slices into samples, with start indices aligned to `multiple_of`.

    The `step` field of `rows` holds the features and is followed by the extra columns in `further`.
    """
    step = feature_vector(readings, features)
    rows = _prepare_series_rows(readings, series).select(
        *series, *TIME_ORDER, *tie_breakers, step, *further
    )
    return build_row_segments(
        rows, series, [*TIME_ORDER, *tie_breakers, "step"], span, cells, multiple_of
    )


def build_samples(
    readings: DataFrame,
    features: Sequence[str] = (),
    shape: SampleShape = DAY_AHEAD,
    series: Sequence[str] = ("site",),
    tie_breakers: Sequence[str] = ("row_id",),
    cells: CellCounts | None = None,
    tallies: Mapping[str, Column] | None = None,
    labels: DataFrame | None = None,
) -> DataFrame:
    """Build sliding-window samples per series, with the start and end date and hour of each input and target.

    Rows are ordered by date and start_hour, nulls last, and then by `tie_breakers`. Steps are rows, not hours:
    gaps, duplicate hours and missing values are preserved. `window_start_idx` is the index of a sample's first
    row in its series. Rows with a null in `series` are excluded.

    `cells` is an optional precomputed result of `count_rows_per_day`. Each entry in `tallies` adds a column that
    counts the sample's rows matching a condition. `labels` is a lookup table keyed by series whose other columns
    are added before the segments are exploded, which keeps the join cheap.
    """
    flags = [
        coalesce(condition, lit(False)).alias(name)
        for name, condition in (tallies or {}).items()
    ]
    flag_counts = [
        count_flagged_rows(name, shape.span).alias(name) for name in tallies or {}
    ]
    segments = build_sample_segments(
        readings, features, shape.span, series, tie_breakers, cells, further=flags
    )
    label_cols = [] if labels is None else labels.drop(*series).columns
    segments = segments if labels is None else join_lookup(segments, labels, series)
    time_cols = [
        decode(row_at(offset, column)).alias(f"{edge}_{suffix}")
        for edge, offset in shape.edges.items()
        for column, decode, suffix in zip(
            TIME_ORDER, (date_of, start_hour_of), ("date", "hour")
        )
    ]
    return sliding_windows(segments, shape.span, "step", shape.stride).select(
        *series,
        col("start_index").alias("window_start_idx"),
        *time_cols,
        *shape.tensors(),
        *flag_counts,
        *label_cols,
    )


def build_contiguous_samples(
    hourly: DataFrame, features: Sequence[str], shape: SampleShape
) -> DataFrame:
    """Build samples of consecutive clock hours from a table with one row per site and `hour`.

    Samples start at hour indices that are multiples of the stride: 24 gives one per day, starting at midnight.
    """
    vectors = hourly.select("site", "hour", feature_vector(hourly, features))
    windows = contiguous_windows(vectors, ["site"], shape.span, "step")
    if shape.stride > 1:
        windows = windows.filter(f"pmod(hour, {shape.stride}) = 0")
    return windows.select(
        "site",
        *from_hour_index(col("hour"), "x_start_date", "x_start_hour"),
        *from_hour_index(col("hour") + (shape.span - 1), "y_end_date", "y_end_hour"),
        *shape.tensors(),
    )


def count_samples_per_site(readings: DataFrame, shape: SampleShape) -> DataFrame:
    """Return (site, n_rows, n_windows) for every site with at least one sample, using only row counts."""
    counts = (
        readings.filter("site IS NOT NULL")
        .groupBy("site")
        .agg(expr("count(*) AS n_rows"))
    )
    return counts.filter(f"n_rows >= {shape.span}").withColumn(
        "n_windows", shape.count(col("n_rows"))
    )


def tensor_shape(
    readings: DataFrame, features: Sequence[str], shape: SampleShape
) -> DataFrame:
    """Return one row with the dimensions of the stacked input and target tensors, without building them."""
    return count_samples_per_site(readings, shape).selectExpr(
        "coalesce(sum(n_windows), 0) AS n_samples",
        f"{shape.window} AS x_steps",
        f"{shape.horizon} AS y_steps",
        f"{len(features)} AS n_features",
    )


def first_samples(
    readings: DataFrame, features: Sequence[str], shape: SampleShape, count: int
) -> DataFrame:
    """Return the first `count` samples by site and position, shuffling only the rows they could contain."""
    sites = (
        count_samples_per_site(readings, shape)
        .select("site")
        .orderBy("site")
        .limit(count)
    )
    rank = row_number().over(Window.partitionBy("site").orderBy(*TIME_ORDER, "row_id"))
    leading_rows = (
        with_time_order(readings.join(broadcast(sites), "site"))
        .withColumn("_rank", rank)
        .filter(f"_rank <= {(count - 1) * shape.stride + shape.span}")
        .select("site", "date", "start_hour", "row_id", *map(quoted, features))
    )
    return (
        build_samples(materialize(leading_rows), features, shape)
        .orderBy("site", "window_start_idx")
        .limit(count)
    )


def get_latest_inputs(
    readings: DataFrame, features: Sequence[str], window: int = 24
) -> DataFrame:
    """Return each site's latest `window` rows with a valid time as an input `x` without a target.

    Spark also applies the rank limit on the map side, so each task emits at most `window` rows per site.
    """
    order_cols = ("date", "start_hour", "row_id")
    recency_rank = row_number().over(
        Window.partitionBy("site").orderBy(*map(desc, order_cols))
    )
    return (
        filter_valid_readings(readings)
        .select(
            "site",
            *order_cols,
            feature_vector(readings, features),
            recency_rank.alias("age"),
        )
        .filter(f"age <= {window}")
        .groupBy("site")
        .agg(sort_array(collect_list(struct(*order_cols, "step"))).alias("rows"))
        .filter(f"size(rows) = {window}")
        .selectExpr(
            "site",
            "rows[0].date AS x_start_date",
            "rows[0].start_hour AS x_start_hour",
            f"rows[{window - 1}].date AS x_end_date",
            f"rows[{window - 1}].start_hour AS x_end_hour",
            "rows.step AS x",
        )
    )


def audit_spans(readings: DataFrame, span: int) -> DataFrame:
    """Count each site's samples of `span` rows that contain a missing value, invalid time, gap or duplicate hour.

    Gaps, duplicates and the maximum duration are measured only on samples whose rows all have a valid time. No
    samples are built: each is flagged if the most recent issue as of its last row falls within its span.
    """
    rows = with_time_order(readings.filter("site IS NOT NULL")).select(
        "site",
        *TIME_ORDER,
        "row_id",
        expr("value IS NULL OR isnan(value) AS missing"),
        when(col("start_hour").between(0, 23), to_hour_index()).alias("hour"),
    )
    order_cols = [*TIME_ORDER, "row_id"]
    blocks = partition_row_blocks(rows, ["site"], order_cols, span)
    block_window = Window.partitionBy(*blocks.key).orderBy(*order_cols)
    cumulative_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    hour = col("hour")
    indexed_rows = blocks.rows.withColumns(
        {
            "index": F.min("_first").over(cumulative_window)
            + row_number().over(block_window)
            - 1,
            "step_hours": hour - lag(hour).over(block_window),
            "span_hours": hour - lag(hour, span - 1).over(block_window),
        }
    )

    def any_in_last_rows(n_rows: int, condition: str) -> Column:
        last_match_index = expr(f"max(if({condition}, index, {-span}))").over(
            cumulative_window
        )
        return col("index") - last_match_index < n_rows

    quality_flags = {
        "has_missing": any_in_last_rows(span, "missing"),
        "untimed": any_in_last_rows(span, "hour IS NULL"),
        "has_gap": any_in_last_rows(span - 1, "step_hours > 1"),
        "has_repeat": any_in_last_rows(span - 1, "step_hours = 0"),
    }
    return (
        indexed_rows.withColumns(quality_flags)
        .filter(
            f"index >= {span - 1} AND (index - {span - 1}) div {blocks.length} = _block"
        )
        .groupBy("site")
        .agg(
            expr("count(*) AS n_samples"),
            expr("count_if(has_missing) AS n_with_missing"),
            expr("count_if(untimed) AS n_untimed"),
            expr("count_if(has_gap AND NOT untimed) AS n_with_gap"),
            expr("count_if(has_repeat AND NOT untimed) AS n_with_repeat"),
            expr("max(if(untimed, NULL, span_hours)) AS max_span_hours"),
        )
    )


def _prepare_series_rows(readings: DataFrame, series: Sequence[str]) -> DataFrame:
    return with_time_order(
        readings.filter(" AND ".join(f"{name} IS NOT NULL" for name in series))
    )
