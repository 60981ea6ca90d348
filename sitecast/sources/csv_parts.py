"""Read the headers of CSV part files, and concatenate the parts for tools that expect a single file.

Spark would write a single file with a single task. Here each part's output offset is computed from the part sizes, and
tasks copy bounded byte ranges in parallel. Copying a range is idempotent, so tasks are safe to retry. The parts can be
on any file system, but the output must be on one that is mounted on every node, such as NFS or Lustre: HDFS and object
stores do not support random-access writes.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from sitecast.sources.folders import resolve
from sitecast.sources.paths import SharedPath

# Maximum number of bytes a task copies at a time. Affects the execution plan only, not the output.
RANGE_BYTES = 32 << 20

_HEADER = re.compile(rb'[\r\n]*+(?:[^"\r\n]++|"[^"]*+")*+(?:\r?\n|\r(?=[^\n]))')
# Increasing prefix sizes to try when searching a file for the end of its header.
_HEADER_BYTES = 1 << 12, 1 << 18, 1 << 24
_TABLES_AT_ONCE = 16


class _ByteRange(NamedTuple):
    """Bytes `start` to `end` of the file `part`, to be copied to offset `place` in the output file `name`."""

    part: str
    start: int
    end: int
    name: str
    place: int


def group_by_header(spark: SparkSession, tables: Sequence[str]) -> list[list[str]]:
    """Group tables (files or directories of part files) by identical header, skipping those without a header."""

    def read_table_header(table: str) -> bytes:
        part_sizes = _get_part_sizes(spark, table)
        return _read_header(spark, min(part_sizes)) if part_sizes else b""

    groups: dict[bytes, list[str]] = {}
    with ThreadPoolExecutor(_TABLES_AT_ONCE) as pool:
        for table, header in zip(tables, pool.map(read_table_header, tables)):
            groups.setdefault(header, []).append(table)
    return [group for header, group in groups.items() if header]


def concat_csv_parts(
    spark: SparkSession, tables: Mapping[str, str], root: str
) -> list[str]:
    """Concatenate each table's part files into a new file `<root>/<name>` and return the output paths.

    `tables` maps output file names to directories of part files. Each output has one header, followed by the records of
    all parts in file name order. A single job writes all outputs, which are moved into place only once all are complete.
    Fails if a part is compressed, has a different header or lacks a trailing newline. The parts are not modified.
    """
    file_system, base_path = _resolve_uri(SharedPath(spark, root).uri())
    if not isinstance(file_system, fs.LocalFileSystem):
        raise ValueError(
            f"Single files can be written only to a mounted file system, not to {root}"
        )
    output_files = [f"{root}/{name}" for name in tables]
    for file in output_files:
        SharedPath(spark, file).require_new()

    staging_dir = f"_unfinished-{uuid4().hex}"
    headers = {}
    ranges = []
    with SharedPath(spark, f"{root}/{staging_dir}").created_for_block():
        for name, table in tables.items():
            part_sizes = _get_part_sizes(spark, table)
            headers[name] = _read_header(spark, min(part_sizes)) if part_sizes else b""
            table_ranges = list(_plan_byte_ranges(name, part_sizes, len(headers[name])))
            with open(f"{base_path}/{staging_dir}/{name}", "xb") as output:
                output.truncate(
                    output.write(headers[name])
                    + sum(piece.end - piece.start for piece in table_ranges)
                )
            ranges += table_ranges
        if ranges:
            _copy_byte_ranges(spark, ranges, headers, f"{base_path}/{staging_dir}")
        for name, file in zip(tables, output_files):
            SharedPath(spark, f"{root}/{staging_dir}/{name}").move_to(file)
    return output_files


def _get_part_sizes(spark: SparkSession, table: str) -> dict[str, int]:
    """Return sizes by URI for the files Spark would read at a path, which excludes empty and hidden files."""
    path = SharedPath(spark, table)
    if not path.is_folder():
        return {path.uri(): size for _, size, _ in path.files() if size}
    folder = path.uri()
    return {
        f"{folder}/{name}": size
        for name, size, _ in sorted(path.files())
        if size and name[0] not in "_."
    }


def _read_header(spark: SparkSession, file: str) -> bytes:
    """Read a file up to the end of its first record."""
    for n_bytes in _HEADER_BYTES:
        prefix = SharedPath(spark, file).first_bytes(n_bytes)
        if (match := _HEADER.match(prefix)) or len(prefix) < n_bytes:
            return match[0] if match else prefix
    raise ValueError(f"The header of {file} does not end within {n_bytes} bytes")


def _plan_byte_ranges(
    name: str, part_sizes: Mapping[str, int], n_header_bytes: int
) -> Iterator[_ByteRange]:
    """Yield the byte ranges after each part's header. A header-only part gets an empty range so it is still validated."""
    offset = n_header_bytes
    for part, size in part_sizes.items():
        for start in range(n_header_bytes, size, RANGE_BYTES) or [size]:
            end = min(start + RANGE_BYTES, size)
            yield _ByteRange(part, start, end, name, offset)
            offset += end - start


def _copy_byte_ranges(
    spark: SparkSession,
    ranges: Sequence[_ByteRange],
    headers: Mapping[str, bytes],
    folder: str,
) -> None:
    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in (_ByteRange(**row) for row in batch.to_pylist()):
                _copy(piece, headers[piece.name], f"{folder}/{piece.name}")
            yield batch

    n_bytes = sum(piece.end - piece.start for piece in ranges)
    n_tasks = min(
        len(ranges), max(spark.sparkContext.defaultParallelism, n_bytes // RANGE_BYTES)
    )
    ranges_df = spark.createDataFrame(
        pa.table(list(zip(*ranges)), names=_ByteRange._fields)
    )
    ranges_df.repartition(n_tasks).mapInArrow(
        copy_partition, ranges_df.schema
    ).write.save(format="noop", mode="append")


def _copy(piece: _ByteRange, header: bytes, target: str) -> None:
    file_system, path = _resolve_uri(piece.part)
    # The target must already exist, so a task on a node without the shared mount fails instead of silently losing rows.
    with file_system.open_input_file(path) as part, open(target, "r+b") as output:
        if part.read_at(len(header), 0) != header:
            raise ValueError(
                f"{piece.part} is compressed, or has another header than the first part of its table"
            )
        if part.read_at(1, part.size() - 1) not in (b"\n", b"\r"):
            raise ValueError(f"{piece.part} ends in mid-line")
        output.seek(piece.place)
        if (
            piece.start
            + output.write(part.read_at(piece.end - piece.start, piece.start))
            != piece.end
        ):
            raise OSError(f"{piece.part} has shrunk since it was listed")
        output.flush()
        os.fsync(output.fileno())


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI for Arrow. Hadoop leaves paths unescaped, while Arrow expects them percent-encoded."""
    return resolve(quote(uri, safe=":/@"))
