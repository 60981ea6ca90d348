"""Read download folders into the file table, and write the file table back to folders.

Spark's file sources skip empty files and names that start with `_` or `.`, and cannot write a file under a given
name. Download folders need both, so tasks open the files directly through Arrow's file systems. The folder must
be accessible from every executor.
"""

from __future__ import annotations

import os
import posixpath
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import islice
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_set, concat, lit

from sitecast.functions.file_names import EXPORT_SUFFIX
from sitecast.operators.joins import join_lookup
from sitecast.sources.paths import SharedPath
from sitecast.sources.scratch import materialize, create_scratch_dir

BYTES_PER_TASK = 64 << 20

# A task emits a batch once it has buffered this many bytes of file content.
BYTES_PER_BATCH = 4 << 20

# Maximum number of listing entries held in memory. Longer listings spill to shared storage one page at a time.
NAMES_PER_PAGE = 100_000

FileSource = DataFrame | str | Sequence[str]

_LISTING_SCHEMA = "file_name string, size bigint, modified_at timestamp_ntz"
_ARROW_LISTING = pa.struct(
    {"file_name": pa.string(), "size": pa.int64(), "modified_at": pa.timestamp("us")}
)
_ARROW_READ = pa.struct({"content": pa.binary(), "read_error": pa.string()})


def list_folder(
    spark: SparkSession, folder: str, suffix: str = ""
) -> tuple[DataFrame, int]:
    """Return file_name, size and modified_at for files directly in `folder` ending in `suffix`, and their total size."""
    file_system, root = resolve(folder)
    if file_system.get_file_info(root).type != fs.FileType.Directory:
        raise FileNotFoundError(f"No such folder: {folder}")
    entries = (
        _list_local_files(root)
        if isinstance(file_system, fs.LocalFileSystem)
        else SharedPath(spark, folder).files()
    )
    return _build_listing_df(
        spark, (entry for entry in entries if entry[0].endswith(suffix))
    )


def read_folder(
    spark: SparkSession, folder: str, name: str | None = None, suffix: str = ""
) -> DataFrame:
    """Read each file directly in `folder` that ends in `suffix` into a file table row. Other files are not opened.

    The `folder` column identifies the measure and is set to `name`, or to the folder's base name by default. Unreadable
    files have null content and an error message in the additional `read_error` column.
    """
    return _read_listed_files(
        *list_folder(spark, folder, suffix), *resolve(folder), name
    )


def open_files(spark: SparkSession, source: FileSource) -> DataFrame:
    """Load a file table from one or more paths, each a folder or a single export. A DataFrame is returned unchanged."""
    if isinstance(source, DataFrame):
        return source
    if not isinstance(source, str):
        empty_df = _read_listed_files(
            *_build_listing_df(spark, []), fs.LocalFileSystem(), ""
        ).limit(0)
        return reduce(
            DataFrame.union, (open_files(spark, path) for path in source), empty_df
        )
    file_system, path = resolve(source)
    file_info = file_system.get_file_info(path)
    if file_info.is_file:
        listing_and_size = _build_listing_df(
            spark, [(file_info.base_name, file_info.size, file_info.mtime)]
        )
        return _read_listed_files(
            *listing_and_size, file_system, posixpath.dirname(path)
        )
    return read_folder(spark, source, suffix=EXPORT_SUFFIX)


def write_folders(files: DataFrame, root: str) -> int:
    """Write the non-null content of each file table row, byte for byte, to `<root>/<folder>/<file_name>`.

    `root` must not exist yet. Returns the number of files written.
    """
    return _write_files(files, *create_new_folder(root))


def write_missing_files(files: DataFrame, root: str, stored_by: str = "folder") -> int:
    """Like `write_folders`, but write only the files missing from `root`. Existing files are never overwritten.

    Files are compared by name only. `stored_by` is a low-cardinality, non-null string column that the stored rows are
    partitioned by; content is read only from partitions that contain a missing file.
    """
    spark, (file_system, base_path) = files.sparkSession, resolve(root)
    file_system.create_dir(base_path)
    join_keys, listings = ["folder", "file_name"], []
    for (folder,) in files.select("folder").distinct().collect():
        if (
            file_system.get_file_info(
                f"{base_path}/{_validate_path_component(folder)}"
            ).type
            != fs.FileType.NotFound
        ):
            listings.append(
                list_folder(spark, f"{root}/{folder}")[0]
                .select(lit(folder), "file_name")
                .toDF(*join_keys)
            )
    if not listings:
        return _write_files(files, file_system, base_path)
    file_keys = files.select(*join_keys, col(stored_by).alias("part"))
    missing = materialize(
        file_keys.join(reduce(DataFrame.union, listings), join_keys, "left_anti")
    )
    candidates = files.filter(
        col(stored_by).isin(missing.agg(collect_set("part")).first()[0])
    )
    return _write_files(
        join_lookup(candidates, missing.select(*join_keys), join_keys, "left_semi"),
        file_system,
        base_path,
    )


def _write_files(files: DataFrame, file_system: fs.FileSystem, base_path: str) -> int:
    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for folder, file_name, content in zip(*batch.columns):
                target = f"{base_path}/{_validate_path_component(folder.as_py())}/{_validate_path_component(file_name.as_py())}"
                write_file_atomically(file_system, target, content.as_buffer())
            yield pa.record_batch({"n_files": [batch.num_rows]})

    readable_files = files.filter("content IS NOT NULL").select(
        "folder", "file_name", "content"
    )
    return (
        readable_files.mapInArrow(write_partition, "n_files bigint")
        .agg(F.sum("n_files"))
        .first()[0]
        or 0
    )


def write_file_atomically(
    file_system: fs.FileSystem, path: str, content: bytes | pa.Buffer
) -> None:
    """Write to a temporary file and rename it once complete, so that tasks are safe to retry."""
    temp_path = f"{posixpath.dirname(path)}/.{uuid4().hex}.part"
    file_system.create_dir(posixpath.dirname(path))
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    file_system.move(temp_path, path)


def create_new_folder(location: str) -> tuple[fs.FileSystem, str]:
    """Create a folder and return its file system and path. Raises if the path already exists."""
    file_system, path = resolve(location)
    if file_system.get_file_info(path).type != fs.FileType.NotFound:
        raise FileExistsError(location)
    file_system.create_dir(path)
    return file_system, path


def resolve(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a path or URI to an Arrow file system, which can be serialized to tasks, and the path within it."""
    if location.startswith("file:") or "://" in location:
        file_system, path = fs.FileSystem.from_uri(
            location.replace("s3a://", "s3://", 1)
        )
        return file_system, path.rstrip("/")
    return fs.LocalFileSystem(), os.path.abspath(location)


def _list_local_files(folder: str) -> Iterator[tuple[str, int, int]]:
    """Like `SharedPath.files`, but include broken symlinks and names that Hadoop would hide or reject."""
    with os.scandir(folder) as entries:
        for entry in entries:
            try:
                if not entry.is_dir():
                    yield entry.name, entry.stat().st_size, entry.stat().st_mtime_ns // 1000
            except OSError:
                yield entry.name, 0, 0


def _build_listing_df(
    spark: SparkSession, entries: Iterable[tuple]
) -> tuple[DataFrame, int]:
    entries = iter(entries)
    n_bytes = 0
    spill_dir = None
    while True:
        page = list(islice(entries, NAMES_PER_PAGE))
        n_bytes += sum(size for _, size, _ in page)
        batch = pa.RecordBatch.from_struct_array(pa.array(page, _ARROW_LISTING))
        listing = spark.createDataFrame(pa.Table.from_batches([batch]), _LISTING_SCHEMA)
        if spill_dir is None and len(page) < NAMES_PER_PAGE:
            return listing, n_bytes
        spill_dir = spill_dir or create_scratch_dir(spark, "listing")
        listing.write.parquet(spill_dir, mode="append")
        if len(page) < NAMES_PER_PAGE:
            return spark.read.schema(_LISTING_SCHEMA).parquet(spill_dir), n_bytes


def _read_listed_files(
    listing: DataFrame,
    n_bytes: int,
    file_system: fs.FileSystem,
    root: str,
    name: str | None = None,
) -> DataFrame:
    @arrow_udf("content binary, read_error string")
    def read_contents(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for file_names in batches:
            yield from _read_files(file_system, root, file_names.to_pylist())

    folder = name or posixpath.basename(root)
    n_tasks = max(
        listing.sparkSession.sparkContext.defaultParallelism, n_bytes // BYTES_PER_TASK
    )
    # Spark never inlines a nondeterministic column into a filter, but still prunes it when only file names are used.
    return (
        listing.repartition(n_tasks, "file_name")
        .withColumn("read", read_contents.asNondeterministic()("file_name"))
        .withColumns(
            {"path": concat(lit(f"{folder}/"), "file_name"), "folder": lit(folder)}
        )
        .select(
            "path",
            "folder",
            "file_name",
            "read.content",
            "modified_at",
            "read.read_error",
        )
    )


def _read_files(
    file_system: fs.FileSystem, root: str, file_names: Iterable[str]
) -> Iterator[pa.Array]:
    """Yield each file's content or read error, batched by bytes because a file count does not bound memory use."""
    buffer, n_bytes = [], 0
    for file_name in file_names:
        try:
            with file_system.open_input_file(f"{root}/{file_name}") as stream:
                buffer.append((stream.read(), None))
        except OSError as error:
            buffer.append((None, f"{type(error).__name__}: {error}"))
        n_bytes += len(buffer[-1][0] or b"")
        if n_bytes >= BYTES_PER_BATCH:
            yield pa.array(buffer, _ARROW_READ)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.array(buffer, _ARROW_READ)


def _validate_path_component(name: str) -> str:
    if name in ("", ".", "..") or "/" in name:
        raise ValueError(f"{name!r} cannot be the name of a file or folder")
    return name
