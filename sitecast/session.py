"""SparkSession helpers and recommended settings for these jobs. The library also works with any other session."""

from __future__ import annotations

import re
import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from weakref import WeakKeyDictionary, WeakSet

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let Spark clean up unreferenced checkpoints, which would otherwise accumulate in long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Readings compress to about three bytes per row, so even small files benefit from multiple tasks.
    "spark.sql.files.openCostInBytes": "128k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # The longer jobs generate more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression makes building a plan many times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Input bytes per task in a session from `get_bounded_session`: about a million readings, or 40 MB of exports.
TASK_BYTES = 4 << 20

_MAX_PARTITIONS = 500_000
_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

_sibling_sessions: WeakKeyDictionary[SparkSession, SparkSession] = WeakKeyDictionary()
_bounded_sessions: WeakSet[SparkSession] = WeakSet()
_config_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Omit `master` under spark-submit; `settings` override the recommended settings."""
    builder = SparkSession.builder.appName("sitecast").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_bounded_session(spark: SparkSession, n_bytes: int = 0) -> SparkSession:
    """Return a sibling session of `spark` with bounded task sizes and enough shuffle partitions for `n_bytes` of input.

    Spark sizes tasks by compressed bytes, but readings are about 50x larger in a sort or hash table. The bounded
    session inherits the configuration of `spark` without modifying it, and preserves any stricter task size limits.
    DataFrames from both sessions can be combined; a query runs in the session of its first DataFrame.
    """
    with _config_lock:
        if spark not in _bounded_sessions and spark not in _sibling_sessions:
            _bounded_sessions.add(
                _sibling_sessions.setdefault(spark, spark.newSession())
            )
        bounded_session = _sibling_sessions.get(spark, spark)
        base_conf = spark.conf.getAll
        current_conf = bounded_session.conf.getAll
        byte_limits = {
            "spark.sql.files.maxPartitionBytes": TASK_BYTES,
            "spark.sql.files.openCostInBytes": TASK_BYTES // 32,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": 4 * TASK_BYTES,
            "spark.sql.execution.arrow.maxBytesPerBatch": TASK_BYTES,
        }
        target_conf = base_conf | {
            name: str(min(limit, _parse_byte_size(spark.conf.get(name))))
            for name, limit in byte_limits.items()
        }
        # Parquet row groups cannot be split across tasks, so intermediate tables need small row groups.
        target_conf.setdefault("parquet.block.size", str(TASK_BYTES))
        partition_counts = (
            spark.conf.get("spark.sql.shuffle.partitions"),
            base_conf.get(_PARTITIONS, 0),
            current_conf.get(_PARTITIONS, 0),
        )
        target_conf[_PARTITIONS] = str(
            max(
                min(n_bytes // TASK_BYTES, _MAX_PARTITIONS), *map(int, partition_counts)
            )
        )
        for name in target_conf.keys() | current_conf.keys():
            if target_conf.get(name) != current_conf.get(name) and _is_session_config(
                spark, name
            ):
                if name in target_conf:
                    bounded_session.conf.set(name, target_conf[name])
                else:
                    bounded_session.conf.unset(name)
        return bounded_session


def get_session_for_size(spark: SparkSession, n_bytes: int) -> SparkSession:
    """Return `spark` if `n_bytes` of input files fit in one task, otherwise a bounded session."""
    return get_bounded_session(spark, n_bytes) if n_bytes > TASK_BYTES else spark


def _is_session_config(spark: SparkSession, name: str) -> bool:
    return (
        spark.conf.isModifiable(name)
        or not name.startswith("spark.")
        or name.startswith("spark.sql.catalog.")
    )


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) << 10 * " kmgtp".index(unit or " ")


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting within a `with` block. Use for settings with no per-write option."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)
