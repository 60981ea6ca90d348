"""Export samples as NPY files for training outside Spark.

Each split, `<output>/train` or `<output>/test`, contains numbered parts of three row-aligned files:
`part-<n>.x.npy` and `part-<n>.y.npy`, each of shape (samples, steps, features) with NaN for missing values, and
`part-<n>.metadata.parquet`. Readings are shuffled as packed segments and are only expanded into samples by the task
that writes the part. The output folder must be accessible from every executor.

Overlapping samples repeat each reading dozens of times, so a `compressed` part zips its two NPY files into
`part-<n>.npz`. Open it with `numpy.load` to get `x` and `y`, or unzip it to get the uncompressed files.
"""

from __future__ import annotations

import io
from collections.abc import Iterator, Sequence
from zipfile import ZIP_DEFLATED, ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    flatten,
    lit,
    regexp_extract,
    size,
    transform,
)

from sitecast.models.arrays import to_arrow
from sitecast.operators.joins import join_lookup
from sitecast.operators.ordering import date_of, start_hour_of, with_prefix_sum
from sitecast.operators.samples import (
    DAY_AHEAD,
    SampleShape,
    count_rows_per_day,
    build_sample_segments,
)
from sitecast.operators.splits import (
    DEFAULT_HOLD_OUT,
    TEST,
    TRAIN,
    HoldOut,
    draw_test_sites,
)
from sitecast.sources.folders import (
    BYTES_PER_TASK,
    create_new_folder,
    list_folder,
    resolve,
    write_file_atomically,
)
from sitecast.sources.scratch import materialize

SAMPLES_PER_PART = 8192

# Compressed size is a poor estimate of read cost, so the task count also depends on the number of files.
_FILES_PER_TASK = 16

_TENSOR = pa.list_(pa.list_(pa.float64()))
_TIME_FIELDS_DDL = ", ".join(
    f"{edge}_date date, {edge}_hour int" for edge in DAY_AHEAD.edges
)
_SAMPLE_ARRAY_SCHEMA = (
    f"site bigint, window_start_idx bigint, {_TIME_FIELDS_DDL}, split string, part int, position bigint, "
    "x array<array<double>>, y array<array<double>>"
)


def write_sample_arrays(
    readings: DataFrame,
    features: Sequence[str],
    output: str,
    shape: SampleShape = DAY_AHEAD,
    hold_out: HoldOut = DEFAULT_HOLD_OUT,
    samples_per_part: int = SAMPLES_PER_PART,
    compressed: bool = False,
) -> int:
    """Write all samples, split by site, to the new folder `output`, and return the sample count.

    Within a split, samples are ordered by site and window_start_idx, and every part but the last is full. Uncompressed
    parts can be memory-mapped but take 8 bytes per value per sample; `compressed` parts take a small fraction of that.
    """
    if samples_per_part < 1:
        raise ValueError("A part must hold at least one sample")
    daily_counts = count_rows_per_day(readings)
    segments = build_sample_segments(
        readings, features, shape.span, cells=daily_counts, multiple_of=shape.stride
    )
    file_system, root = create_new_folder(output)
    for split in (TRAIN, TEST):
        file_system.create_dir(f"{root}/{split}")

    sites = daily_counts.lengths.select(
        "site", shape.count(col("n_rows")).alias("n_samples")
    ).filter("n_samples > 0")
    indexed_segments = join_lookup(
        segments, _compute_site_offsets(sites, hold_out), ["site"], "inner"
    ).withColumns(
        {
            "first": expr(f"site_start + first_index div {shape.stride}"),
            "n_samples": shape.count(size("rows")),
        }
    )
    part_expr = f"explode(sequence(first div {samples_per_part}, (first + n_samples - 1) div {samples_per_part})) AS part"
    packed_segments = indexed_segments.filter("n_samples > 0").select(
        *("split", "site", "first_index", "first", "n_samples"),
        transform("rows._day", date_of).alias("date"),
        transform("rows._hour", start_hour_of).alias("hour"),
        flatten("rows.step").alias("values"),
    )

    def write_group(segments: pa.Table) -> pa.Table:
        segments = segments.sort_by("first")
        split = segments["split"][0].as_py()
        part = segments["part"][0].as_py()
        metadata, steps = _build_part(
            segments, part * samples_per_part, samples_per_part, shape, len(features)
        )
        tensors = dict(zip("xy", np.split(steps, [shape.window], axis=1)))
        _write_part(
            file_system,
            f"{root}/{split}/part-{part:06d}",
            metadata,
            tensors,
            compressed,
        )
        return pa.table({"n_samples": [len(metadata)]})

    part_counts = (
        packed_segments.selectExpr("*", part_expr)
        .groupBy("split", "part")
        .applyInArrow(write_group, "n_samples bigint")
    )
    return part_counts.agg(F.sum("n_samples")).first()[0] or 0


def read_sample_arrays(spark: SparkSession, folder: str) -> DataFrame:
    """Read `write_sample_arrays` output with each sample's split, part and position. Fails on an incomplete part."""
    file_system, root = resolve(folder)
    (train, train_bytes), (test, test_bytes) = (
        list_folder(spark, f"{folder}/{split}") for split in (TRAIN, TEST)
    )
    files = train.withColumn("split", lit(TRAIN)).union(
        test.withColumn("split", lit(TEST))
    )
    part = (
        regexp_extract("file_name", r"\Apart-([0-9]+)\.", 1)
        .try_cast("int")
        .alias("part")
    )
    n_tasks_by_size = (train_bytes + test_bytes) // BYTES_PER_TASK
    n_tasks = max(
        spark.sparkContext.defaultParallelism,
        n_tasks_by_size,
        files.count() // _FILES_PER_TASK,
    )

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from _read_part(
                    file_system, root, row["split"], row["part"]
                ).to_batches()

    parts = (
        files.select("split", part)
        .dropna()
        .repartition(n_tasks, "split", "part")
        .distinct()
    )
    return parts.mapInArrow(read_parts, _SAMPLE_ARRAY_SCHEMA)


def _compute_site_offsets(sites: DataFrame, hold_out: HoldOut) -> DataFrame:
    """Return each site's `split` and `site_start`, the offset of its first sample within that split."""
    site_splits = sites.select("*", draw_test_sites(sites, hold_out).split())
    offsets = with_prefix_sum(site_splits, ["split", "site"], "n_samples", "start")
    offsets = offsets.join(
        broadcast(offsets.groupBy("split").agg(F.min("start").alias("side_start"))),
        "split",
    )
    return materialize(
        offsets.selectExpr("site", "split", "start - side_start AS site_start")
    )


def _build_part(
    segments: pa.Table,
    first_sample: int,
    max_samples: int,
    shape: SampleShape,
    n_features: int,
) -> tuple[pa.Table, np.ndarray]:
    """Expand segments into metadata and time steps for up to `max_samples` samples, starting at `first_sample`."""
    dates, hours, values = (
        segments[name].combine_chunks() for name in ("date", "hour", "values")
    )
    segment_starts = segments["first"].to_numpy()
    sample_idx = np.arange(
        first_sample,
        min(
            first_sample + max_samples,
            segment_starts[-1] + segments["n_samples"][-1].as_py(),
        ),
    )
    segment_idx = np.searchsorted(segment_starts, sample_idx, "right") - 1
    offset_in_segment = (sample_idx - segment_starts[segment_idx]) * shape.stride
    start_rows = (
        np.cumsum([0, *dates.value_lengths().to_numpy()])[segment_idx]
        + offset_in_segment
    )

    window_start_idx = (
        segments["first_index"].to_numpy()[segment_idx] + offset_in_segment
    )
    metadata = {
        "site": segments["site"].take(segment_idx),
        "window_start_idx": window_start_idx,
    }
    for edge, offset in shape.edges.items():
        metadata[f"{edge}_date"] = dates.flatten().take(start_rows + offset)
        metadata[f"{edge}_hour"] = hours.flatten().take(start_rows + offset)
    steps = (
        values.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(dates.flatten()), n_features)
    )
    return pa.table(metadata), steps[start_rows[:, None] + np.arange(shape.span)]


def _write_part(
    file_system: fs.FileSystem,
    stem: str,
    metadata: pa.Table,
    tensors: dict[str, np.ndarray],
    compressed: bool,
) -> None:
    if compressed:
        # Repeated values are close together, so the fastest compression level is sufficient.
        with ZipFile(
            buffer := io.BytesIO(), "w", ZIP_DEFLATED, compresslevel=1
        ) as archive:
            for name, tensor in tensors.items():
                with archive.open(f"{name}.npy", "w", force_zip64=True) as member:
                    np.save(member, np.ascontiguousarray(tensor))
        write_file_atomically(file_system, f"{stem}.npz", buffer.getvalue())
    else:
        for name, tensor in tensors.items():
            np.save(buffer := io.BytesIO(), np.ascontiguousarray(tensor))
            write_file_atomically(file_system, f"{stem}.{name}.npy", buffer.getvalue())
    pq.write_table(metadata, buffer := io.BytesIO())
    write_file_atomically(file_system, f"{stem}.metadata.parquet", buffer.getvalue())


def _read_part(
    file_system: fs.FileSystem, root: str, split: str, part: int
) -> pa.Table:
    stem = f"{root}/{split}/part-{part:06d}"

    def read_file(suffix: str) -> io.BytesIO:
        with file_system.open_input_file(f"{stem}.{suffix}") as stream:
            return io.BytesIO(stream.read())

    metadata = pq.read_table(read_file("metadata.parquet"))
    if file_system.get_file_info(f"{stem}.npz").is_file:
        with np.load(read_file("npz")) as archive:
            x, y = archive["x"], archive["y"]
    else:
        x = np.load(read_file("x.npy"))
        y = np.load(read_file("y.npy"))
    if not len(x) == len(y) == len(metadata):
        raise ValueError(
            f"Part {part} of {split} has {len(x)} inputs, {len(y)} targets and {len(metadata)} rows"
        )
    location_cols = {
        "split": pa.repeat(split, len(x)),
        "part": np.full(len(x), part, np.int32),
        "position": np.arange(len(x)),
    }
    tensors = {"x": to_arrow(x, _TENSOR), "y": to_arrow(y, _TENSOR)}
    return pa.table(
        dict(zip(metadata.column_names, metadata.columns)) | location_cols | tensors
    )
