"""Tests that Python memory usage is bounded regardless of a task's input size."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
from pyarrow import fs
from sitecast.sources import folders


def test_files_are_read_in_size_bounded_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(folders, "BYTES_PER_BATCH", 250)
    contents = {str(i): bytes([i]) * 100 for i in range(20)}
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    assert [
        len(batch)
        for batch in folders._read_files(fs.LocalFileSystem(), str(tmp_path), contents)
    ] == [3] * 6 + [2]
    assert (
        dict(
            folders.read_folder(spark, str(tmp_path))
            .select("file_name", "content")
            .collect()
        )
        == contents
    )
