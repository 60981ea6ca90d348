"""Detect record boundaries in large CSV files in parallel, even when quoted fields contain line breaks.

Spark can read such a file as splits of lines, but a task cannot know whether its split starts inside a quoted field.
Each task therefore tracks the quote state for both cases. A sequential pass over per-split summaries then resolves the
actual state. Only the lines of multiline records are shuffled for reassembly. Field parsing is left to Spark.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import pairwise
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    expr,
    left,
    length,
    lit,
    replace,
    when,
    xxhash64,
)

from sitecast.operators.joins import join_lookup, measure_table_bytes
from sitecast.sources.paths import SharedPath
from sitecast.sources.scratch import materialize, stash

# A quote opens a quoted field only at the start of the field. Elsewhere, as in `5" hail`, it is a literal character.
_QUOTED_TEXT = r'"(?:[^"]++|"")*+'
_UNFINISHED_RECORD = rf'\A(?:(?:{_QUOTED_TEXT}"|(?!"))[^,]*+,)*+{_QUOTED_TEXT}\z'
_HEADER_ENDING_IN_CR = re.compile(rb'(?:[^"\r\n]|"[^"]*")*\r[^\n]')
_HEADER_BYTES = 1 << 16
_MAX_CONCURRENT_HEADER_READS = 16
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")

# Parser state before and after a line: whether a quoted field is open, and the number of completed records.
_LINE_STATE_ARROW_TYPE = pa.struct(
    {
        "begins_open": pa.bool_(),
        "ends_open": pa.bool_(),
        "record": pa.int64(),
        "n_ended": pa.int64(),
    }
)
_LINE_STATE_SPARK_TYPE = (
    "struct<begins_open: boolean, ends_open: boolean, record: bigint, n_ended: bigint>"
)


def ends_in_quoted_field(line: Column) -> Column:
    """Check whether a line ends inside a quoted field, assuming it starts a record."""
    return line.contains('"') & line.rlike(_UNFINISHED_RECORD)


def read_records(
    spark: SparkSession, paths: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the headers and the data records as two DataFrames with `file` and `text` columns.

    Skips blank lines and raises on an unterminated quoted field. The files are scanned once and their lines are
    persisted, because a second scan might produce different splits.
    """
    lines = stash(_track_quote_state(spark, paths))
    lines_with_state = lines.filter("serial IS NOT NULL")
    final_states = expr("max_by(struct(if_closed, if_open), serial) AS last")
    splits = lines_with_state.groupBy("file", "split").agg(final_states).groupBy("file")
    schema = "file string, split bigint, is_open boolean, n_earlier bigint, is_cut_off boolean"
    splits = materialize(splits.applyInArrow(_resolve_split_states, schema))
    if truncated := splits.filter("is_cut_off").first():
        raise ValueError(f"{truncated.file} ends inside a quoted field")
    n_bytes = measure_table_bytes(splits)

    def add_record_index(df: DataFrame) -> DataFrame:
        """Add `record`, the record's index within its file, for header lines and lines of multiline records."""
        resolved = join_lookup(df, splits, ["file", "split"], "inner", n_bytes)
        resolved = resolved.selectExpr(
            "*",
            "if(is_open, if_open, if_closed) AS place",
            "n_earlier + place.record AS n",
        )
        return resolved.withColumn(
            "record", expr("if(place.begins_open OR place.ends_open OR n = 0, n, NULL)")
        )

    single_line = (
        add_record_index(lines)
        .filter("record IS NULL AND NOT is_blank")
        .select("file", _normalize_line_endings(col("line")))
    )
    fragments = add_record_index(lines_with_state).filter(
        "record IS NOT NULL AND (place.begins_open OR NOT is_blank)"
    )
    text = expr(
        r"array_join(sort_array(collect_list(struct(split, serial, line))).line, '\n')"
    )
    assembled = stash(
        fragments.groupBy("file", "record").agg(_normalize_line_endings(text))
    )
    return assembled.filter("record = 0").drop("record"), single_line.union(
        assembled.filter("record > 0").drop("record")
    )


def _normalize_line_endings(record: Column) -> Column:
    """Convert the file's line endings to LF, even inside quoted fields, to match Spark's CSV reader."""
    normalized = replace(left(record, length(record) - 1), lit("\r\n"), lit("\n"))
    return when(record.endswith("\r"), normalized).otherwise(record).alias("text")


def _scan_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read every `line` with its `file` and `split`, using the line separator detected from each file's header."""

    def detect_line_sep(file: str) -> str:
        return (
            "\r"
            if _HEADER_ENDING_IN_CR.match(
                SharedPath(spark, file).first_bytes(_HEADER_BYTES)
            )
            else "\n"
        )

    files = [unquote(uri) for uri in spark.read.text(paths).inputFiles()]
    files_by_sep = {"\n": []}
    with ThreadPoolExecutor(_MAX_CONCURRENT_HEADER_READS) as pool:
        for file, sep in zip(files, pool.map(detect_line_sep, files)):
            files_by_sep.setdefault(sep, []).append(
                _GLOB_CHARACTER.sub(r"\\\g<0>", file)
            )
    columns = (
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "value AS line",
    )
    scans = [
        spark.read.text(group, lineSep=sep).selectExpr(*columns)
        for sep, group in files_by_sep.items()
    ]
    return reduce(DataFrame.union, scans)


def _track_quote_state(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return each line's state assuming its split starts outside (`if_closed`) or inside (`if_open`) a quoted field.

    Most lines are single-line records in both cases. Their states and `serial` are null.
    """
    lines = _scan_lines(spark, paths).selectExpr(
        "*",
        "monotonically_increasing_id() AS serial",
        r"btrim(line, ' \t\r') = '' AS is_blank",
    )

    @arrow_udf(f"if_closed {_LINE_STATE_SPARK_TYPE}, if_open {_LINE_STATE_SPARK_TYPE}")
    def track_states(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        current_split, last_states = None, []
        for batch in batches:
            splits, *line_flags = (
                column.to_numpy(zero_copy_only=False) for column in batch
            )
            chunks = []
            for start, end in pairwise(
                [0, *np.flatnonzero(splits[1:] != splits[:-1]) + 1, len(splits)]
            ):
                if splits[start] != current_split:
                    current_split, last_states = splits[start], [
                        {"ends_open": is_open, "n_ended": 0}
                        for is_open in (False, True)
                    ]
                candidates = [
                    _places(*(flags[start:end] for flags in line_flags), state)
                    for state in last_states
                ]
                last_states = [states[-1].as_py() for states in candidates]
                chunks.append(
                    pa.StructArray.from_arrays(candidates, ["if_closed", "if_open"])
                )
            yield pa.concat_arrays(chunks)

    line = col("line")
    stays_open = ~line.contains('"') | ends_in_quoted_field(concat(lit('"'), line))
    states = track_states.asNondeterministic()(
        xxhash64("file", "split"), ends_in_quoted_field(line), stays_open, "is_blank"
    )
    annotated = lines.withColumn("places", states).select(*lines.columns, "places.*")
    return annotated.withColumn(
        "serial", expr("if(if_closed IS NULL AND if_open IS NULL, NULL, serial)")
    )


def _places(
    opens_quote: np.ndarray,
    stays_open: np.ndarray,
    is_blank: np.ndarray,
    prev_state: dict,
) -> pa.StructArray:
    """Compute the parser states of consecutive lines, continuing from `prev_state`.

    `opens_quote` and `stays_open` indicate whether a line ends inside a quoted field when it starts outside or inside
    one, respectively. The state is null for a line outside a multiline record, unless it is last or may be a header.
    """
    # A line with the same end state in both cases resets the state. Any other line preserves or toggles it.
    last_reset = np.maximum.accumulate(
        np.where(opens_quote == stays_open, np.arange(1, len(opens_quote) + 1), 0)
    )
    toggles = np.append(0, np.cumsum(opens_quote & ~stays_open))
    ends_open = np.append(prev_state["ends_open"], opens_quote)[last_reset] ^ (
        (toggles[1:] - toggles[last_reset]) % 2 == 1
    )
    begins_open = np.append(prev_state["ends_open"], ends_open[:-1])
    ends_record = ~ends_open & (begins_open | ~is_blank)
    n_ended = prev_state["n_ended"] + np.cumsum(ends_record)
    state_arrays = [begins_open, ends_open, n_ended - ends_record, n_ended]
    null_mask = np.append(
        (~begins_open & ~ends_open & (n_ended > ends_record))[:-1], False
    )
    return pa.StructArray.from_arrays(
        state_arrays, fields=list(_LINE_STATE_ARROW_TYPE), mask=pa.array(null_mask)
    )


def _resolve_split_states(splits: pa.Table) -> pa.Table:
    """Determine whether each split of a file starts inside a quoted field, and how many records end before it."""
    splits = splits.sort_by("split")
    is_open = [False]
    record_offsets = [0]
    for final_states in splits["last"].to_pylist():
        state = final_states["if_open" if is_open[-1] else "if_closed"]
        is_open.append(state["ends_open"])
        record_offsets.append(record_offsets[-1] + state["n_ended"])
    start_states = {
        "is_open": is_open[:-1],
        "n_earlier": record_offsets[:-1],
        "is_cut_off": [is_open[-1]] * len(splits),
    }
    return pa.table({"file": splits["file"], "split": splits["split"], **start_states})
