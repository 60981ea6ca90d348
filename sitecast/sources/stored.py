"""Crash-safe Parquet tables with incremental commits.

Each commit writes a new Parquet folder (a batch), which becomes visible only once an empty marker file references it.
A partially written batch has no marker and is never read, and existing files are never modified or deleted. A table
supports a single writer at a time, whose threads may append concurrently.
"""

from __future__ import annotations

import re
import threading
from bisect import bisect_left
from collections.abc import Callable, Sequence
from functools import cache, reduce
from typing import NamedTuple
from uuid import uuid4

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, shiftright, unix_date
from pyspark.sql.types import StructType

from sitecast.operators.joins import can_broadcast, join_lookup, measure_table_bytes
from sitecast.sources.paths import SharedPath
from sitecast.sources.scratch import materialize
from sitecast.sources.tables import write_parquet

Schema = StructType | str
Transform = Callable[[DataFrame], DataFrame]
Scan = Callable[[Sequence["Batch"]], DataFrame]

# Compact the latest batches once there are at least this many and none exceeds this fraction of their total size.
# Each row is then rewritten O(log n) times, and small commits never trigger the rewrite of a large batch.
COMPACTION_FAN_IN = 8
_DOMINANT_SHARE = 0.6

# Date-partitioned tables have one partition per period of 2 ** 7 days, each sorted by date.
_PERIOD_BITS = 7
_PERIOD = "date_period"

# Maximum number of ranges in a date predicate. Beyond this, the closest ranges are merged.
_MAX_DATE_SPANS = 32


class Batch(NamedTuple):
    """A folder containing commits `first` through `last`. It supersedes earlier batches in that range."""

    last: int
    first: int
    label: str
    folder: str

    @property
    def marker(self) -> str:
        return f"{self.last:010d}.{self.first:010d}.{self.label}.{self.folder}"

    @classmethod
    def from_marker(cls, name: str) -> Batch:
        last, first, label, folder = name.split(".")
        return cls(int(last), int(first), label, folder)


class StoredTable:
    """A Parquet table with atomic appends.

    A write may have a label, which acts as an idempotency key: repeating it is a no-op, so reruns and replayed
    micro-batches are safe. `by_date` partitions the table for `read_days` and requires a schema with a `date` column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema | None = None,
        by_date: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.by_date = by_date
        self._bytes_of = cache(
            lambda batch: SharedPath(spark, f"{path}/{batch.folder}").total_bytes()
        )
        self.batches: list[Batch] = []
        self._labels: set[str] = set()
        self._numbering = threading.Lock()
        committed_batches = map(
            Batch.from_marker, SharedPath(spark, f"{path}/_commits").child_names()
        )
        for batch in sorted(
            committed_batches, key=lambda batch: (batch.last, -batch.first)
        ):
            self._record(batch)

    @property
    def n_changes(self) -> int:
        """The number of committed changes, excluding compactions."""
        return self.batches[-1].last + 1 if self.batches else 0

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return label in self._labels

    def append(
        self, rows: DataFrame, label: str | None = None, compact: bool = True
    ) -> None:
        """Append `rows` in one commit. Bulk writers can pass `compact=False` and compact once at the end."""
        if label is None or not self.has(label):
            folder = self._write(rows, label)
            with self._numbering:
                self._commit(Batch(self.n_changes, self.n_changes, label or "", folder))
                if compact:
                    self.compact()

    def replace(
        self, rows: DataFrame, label: str | None = None, partition_by: str | None = None
    ) -> None:
        """Overwrite the table with `rows`. Readers see the previous data until the commit."""
        if label is None or not self.has(label):
            self._commit(
                Batch(
                    self.n_changes,
                    0,
                    label or "",
                    self._write(rows, label, partition_by),
                )
            )

    def compact(self) -> None:
        """Merge the latest batches into one if there are enough of similar size."""
        for start in range(len(self.batches) - COMPACTION_FAN_IN + 1):
            tail = self.batches[start:]
            sizes = [self._bytes_of(batch) for batch in tail]
            if max(sizes) <= _DOMINANT_SHARE * sum(sizes):
                self._commit(
                    Batch(
                        tail[-1].last,
                        tail[0].first,
                        "",
                        self._write(self._resolve(tail, self._scan)),
                    )
                )
                return

    def read(self, restrict: Transform | None = None) -> DataFrame:
        """Read the current snapshot. `restrict` filters it by key before the batches are merged."""
        if not self.batches:
            if self.schema is None:
                raise FileNotFoundError(f"Nothing is stored at {self.path}")
            return self.spark.createDataFrame([], self.schema).limit(0)
        if len(self.batches) == 1:
            return self._scan(self.batches, restrict)
        return self._resolve(
            self.batches, lambda batches: self._scan(batches, restrict)
        )

    def read_days(self, days: DataFrame, exactly: bool = True) -> DataFrame:
        """Read the current rows for the (site, date) pairs in `days`.

        The dates are also pushed down as predicates, which enables partition pruning and Parquet page skipping in a
        `by_date` table. Callers that join the result anyway can pass `exactly=False`, which leaves non-matching rows
        in the result if removing them would require a shuffle.
        """
        days = materialize(days.select("site", "date").dropna().distinct())
        dates = days.select(unix_date("date")).distinct().toArrow()[0].to_numpy()
        range_filters = [
            f"date >= date_from_unix_date({start}) AND date <= date_from_unix_date({end})"
            for start, end in _get_covering_date_ranges(dates)
        ]
        date_filter = expr(" OR ".join(range_filters) or "false")
        if self.by_date:
            date_filter &= col(_PERIOD).isin(np.unique(dates >> _PERIOD_BITS).tolist())
        lookup_bytes = measure_table_bytes(days)
        if not exactly and not can_broadcast(lookup_bytes):
            return self.read(lambda df: df.filter(date_filter))
        return self.read(
            lambda df: join_lookup(
                df.filter(date_filter), days, days.columns, "left_semi", lookup_bytes
            )
        )

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted batch folders. They are safe to delete while no job is using the table."""
        active_folders = {batch.folder for batch in self.batches}
        names = SharedPath(self.spark, self.path).child_names()
        return [
            f"{self.path}/{name}"
            for name in names
            if name.startswith("batch-") and name not in active_folders
        ]

    def _resolve(self, batches: Sequence[Batch], scan: Scan) -> DataFrame:
        return scan(batches)

    def _scan(
        self, batches: Sequence[Batch], restrict: Transform | None = None
    ) -> DataFrame:
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        paths = [f"{self.path}/{batch.folder}" for batch in batches]
        if self.by_date:
            data_schema = (
                StructType.fromDDL(self.schema)
                if isinstance(self.schema, str)
                else self.schema
            )
            reader = reader.schema(
                StructType(list(data_schema)).add(_PERIOD, "integer")
            )
        df = (
            reduce(DataFrame.union, map(reader.parquet, paths))
            if self.by_date
            else reader.parquet(*paths)
        )
        df = restrict(df) if restrict else df
        return df.drop(_PERIOD) if self.by_date else df

    def _write(
        self, rows: DataFrame, label: str | None = None, partition_by: str | None = None
    ) -> str:
        if label is not None and not re.fullmatch(r"[\w-]+", label):
            raise ValueError(
                f"A label consists of letters, digits, '_' and '-', unlike {label!r}"
            )
        folder = f"batch-{uuid4().hex}"
        if self.by_date:
            with_period_df = rows.withColumn(
                _PERIOD, shiftright(unix_date("date"), _PERIOD_BITS)
            )
            sorted_df = with_period_df.hint("rebalance", _PERIOD).sortWithinPartitions(
                _PERIOD, "date"
            )
            write_parquet(sorted_df, f"{self.path}/{folder}", partition_by=_PERIOD)
        else:
            write_parquet(rows, f"{self.path}/{folder}", partition_by)
        self.schema = self.schema or rows.schema
        return folder

    def _commit(self, batch: Batch) -> None:
        SharedPath(self.spark, f"{self.path}/_commits/{batch.marker}").create_marker()
        self._record(batch)

    def _record(self, batch: Batch) -> None:
        self.batches[
            bisect_left(self.batches, batch.first, key=lambda existing: existing.last) :
        ] = [batch]
        self._labels.add(batch.label)


class KeyedTable(StoredTable):
    """A merge-on-read upsert table: appended rows replace all existing rows with the same key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        schema: Schema | None = None,
        by_date: bool = False,
    ):
        super().__init__(spark, path, schema, by_date)
        self.key = list(key)

    def _resolve(self, batches: Sequence[Batch], scan: Scan) -> DataFrame:
        batch_dfs = [
            scan([batch]).withColumn("_change", lit(batch.last)) for batch in batches
        ]
        updates_df = reduce(DataFrame.unionByName, batch_dfs[1:])
        max_lookup_bytes = measure_table_bytes(updates_df.select(*self.key, "_change"))
        if len(batches) == 2 and not can_broadcast(max_lookup_bytes):
            # With a single update batch, all of its rows are current, so only its keys need to be shuffled.
            unchanged_df = join_lookup(
                batch_dfs[0],
                updates_df.select(*self.key),
                self.key,
                "left_anti",
                max_lookup_bytes,
            )
            return unchanged_df.unionByName(updates_df).drop("_change")
        latest_commits_df = updates_df.groupBy(*self.key).agg(
            F.max("_change").alias("_newest")
        )
        joined_df = join_lookup(
            batch_dfs[0].unionByName(updates_df),
            latest_commits_df,
            self.key,
            lookup_bytes=max_lookup_bytes,
        )
        return joined_df.filter("_newest IS NULL OR _newest = _change").drop(
            "_change", "_newest"
        )


class AggregateTable(StoredTable):
    """A table of running aggregates, updated by appending partial aggregates without reading existing data.

    `combine` reduces each key's rows to one row with the same columns. It must be order-independent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine: Transform,
        schema: Schema,
        by_date: bool = False,
    ):
        super().__init__(spark, path, schema, by_date)
        self.combine = combine

    def add(self, rows: DataFrame, label: str | None = None) -> None:
        """Aggregate `rows` and append the partial result."""
        self.append(self.combine(rows), label)

    def _resolve(self, batches: Sequence[Batch], scan: Scan) -> DataFrame:
        return self.combine(scan(batches))


def _get_covering_date_ranges(dates: np.ndarray) -> list[tuple[int, int]]:
    """Return up to `_MAX_DATE_SPANS` inclusive (start, end) ranges covering all dates, split at the largest gaps."""
    dates = np.sort(dates)
    gaps = np.diff(dates)
    top_gap_indices = np.argsort(-gaps)[: _MAX_DATE_SPANS - 1]
    return [
        (span[0], span[-1])
        for span in np.split(
            dates, np.sort(top_gap_indices[gaps[top_gap_indices] > 1]) + 1
        )
        if len(span)
    ]
