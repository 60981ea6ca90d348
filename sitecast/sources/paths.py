"""File and directory operations that Spark's readers and writers lack, for any file system Spark can access."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class SharedPath:
    """A path on the cluster's file system, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._jvm = spark._jvm

    def __str__(self) -> str:
        return self._path.toString()

    def uri(self) -> str:
        """Return the fully qualified URI, including scheme and authority."""
        return self._file_system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether this path is a directory. Raises if it does not exist."""
        return self._file_system.getFileStatus(self._path).isDirectory()

    def require_new(self) -> None:
        """Raise if this path already exists, so that a job can fail fast before any expensive work."""
        if self.exists():
            raise FileExistsError(f"{self} already exists")

    def child_names(self) -> list[str]:
        """Return the sorted names of this directory's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        )

    def files(self) -> Iterator[tuple[str, int, int]]:
        """Yield the name, size and mtime (microseconds) of each file directly in this directory, fetched in pages."""
        statuses = self._file_system.listStatusIterator(self._path)
        while statuses.hasNext():
            if not (status := statuses.next()).isDirectory():
                yield status.getPath().getName(), status.getLen(), status.getModificationTime() * 1000

    def total_bytes(self) -> int:
        """Return the total size of all files under this path."""
        return self._file_system.getContentSummary(self._path).getLength()

    def matching_bytes(self) -> int:
        """Like `total_bytes`, but the path may be a glob pattern. Returns 0 if nothing matches."""
        matches = self._file_system.globStatus(self._path) or []
        return sum(
            self._file_system.getContentSummary(match.getPath()).getLength()
            for match in matches
        )

    def first_bytes(self, n_bytes: int) -> bytes:
        """Read the first `n_bytes` of this file, decompressing it if its extension matches a codec."""
        codec_factory = getattr(
            self._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        codec = codec_factory(self._file_system.getConf()).getCodec(self._path)
        stream = self._file_system.open(self._path)
        with closing(codec.createInputStream(stream) if codec else stream) as reader:
            return bytes(reader.readNBytes(n_bytes))

    def create_folder(self) -> None:
        """Create this directory if it does not exist."""
        self._file_system.mkdirs(self._path)

    def create_marker(self) -> None:
        """Create an empty marker file. Raises if it already exists."""
        self._file_system.create(self._path, False).close()

    def move_to(self, target: str) -> None:
        """Rename this file or directory. Raises if the target already exists."""
        destination = self._path_class(target)
        if self._file_system.exists(destination):
            raise FileExistsError(target)
        if not self._file_system.rename(self._path, destination):
            raise OSError(f"Could not move {self} to {target}")

    def create_temporary_folder(self) -> None:
        """Create a directory that is deleted when the application exits. Raises if the path already exists."""
        self.require_new()
        self.create_folder()
        self._file_system.deleteOnExit(self._path)

    @contextmanager
    def created_for_block(self) -> Iterator[None]:
        """Create a directory and delete it when the `with` block exits. Raises if the path already exists."""
        self.create_temporary_folder()
        try:
            yield
        finally:
            self._file_system.delete(self._path, True)
            self._file_system.cancelDeleteOnExit(self._path)
