"""Helpers for processing Arrow batches of text inside Spark tasks."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sitecast.functions.columns import quoted
from sitecast.llm.arrays import (
    lengths_to_offsets,
    pack_binary_rows,
    row_slices,
    run_offsets,
    unpack,
)
from sitecast.llm.frames import columns_except

# Texts are processed in slices of about this size to bound task memory. A single text is never split.
SLICE_BYTES = 12 << 20

# Spark flushes a batch only after it exceeds this size, so the limit leaves room for one more text in the slice.
_BATCH_BYTES = 11 << 20
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def byte_class(pattern: bytes) -> np.ndarray:
    """Return a 256-entry boolean lookup table of the byte values that match the pattern."""
    return np.array(
        [re.fullmatch(pattern, bytes([value])) is not None for value in range(256)]
    )


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")


def sanitize_text(text_col: str) -> Column:
    """Make a text column safe to decode in Python: nulls become empty strings, and invalid UTF-8 becomes U+FFFD."""
    return coalesce(make_valid_utf8(col(quoted(text_col)).cast("string")), lit(""))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python at about one slice, unless the session already sets a byte limit.

    Executors hold several off-heap copies of each batch. The setting is not restored, because plans run lazily.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, _BATCH_BYTES)


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of at most `max_bytes` of text. A longer text gets a slice of its own."""
    return row_slices(unpack(texts)[1], max_bytes)


def find_masked_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts and ends of the maximal True runs in `mask` within each text, and per-text run offsets."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    return (
        starts,
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
        np.searchsorted(starts, offsets),
    )


def split_words(
    texts: pa.Array, word_bytes: np.ndarray
) -> tuple[pa.StringArray, np.ndarray]:
    """Return the words (runs of `word_bytes`) and per-text offsets. `word_bytes` must include all bytes above 127."""
    data, offsets = unpack(texts)
    in_word = word_bytes[data]
    starts, ends, word_offsets = find_masked_runs(in_word, offsets)
    return (
        pack_binary_rows(data[in_word], lengths_to_offsets(ends - starts)).view(
            pa.string()
        ),
        word_offsets,
    )


def to_code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all words, and per-word offsets into them."""
    code_points = np.frombuffer(
        unpack(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    return code_points, lengths_to_offsets(pc.utf8_length(words).to_numpy())


def batch_by_length(
    words: pa.Array, batch_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of up to `batch_size` equal-length words as (indices, code points with one column per word)."""
    code_points, offsets = to_code_points(words)
    lengths = np.diff(offsets)
    order = np.argsort(lengths, kind="stable")
    for group in np.split(order, run_offsets(lengths[order])[1:-1]):
        for start in range(0, len(group), batch_size):
            indices = group[start : start + batch_size]
            yield indices, code_points[
                offsets[indices] + np.arange(lengths[indices[0]])[:, None]
            ]


def add_text_features(
    docs: DataFrame, text_col: str, extract: Callable[[pa.Array], Mapping], schema: str
) -> DataFrame:
    """Add the columns in `schema` by calling `extract` on each slice of texts. Only the text is sent to Python."""
    limit_arrow_batch_size(docs.sparkSession)
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    @arrow_udf(result_type)
    def featurize(texts: pa.Array) -> pa.Array:
        batches = [
            pa.RecordBatch.from_pydict(extract(texts[batch]), arrow_schema)
            for batch in slice_by_bytes(texts)
        ]
        # Workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    # Wrap the UDF in a generator (`inline`) so that a filter on its result does not evaluate it a second time.
    return docs.select(
        *columns_except(docs, result_type.names),
        inline(array(featurize(sanitize_text(text_col)))),
    )
