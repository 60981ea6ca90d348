"""Helpers for starting streaming queries with exactly-once writes to stored tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sitecast.session import session_setting

_STATE_SETTINGS = {
    "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store with changelog checkpointing for streams started in this context.

    This keeps unbounded state off the heap and limits each micro-batch's cost to its own lookups. State store
    settings already configured on the session take precedence.
    """
    with ExitStack() as stack:
        for option, value in _STATE_SETTINGS.items():
            config_key = f"spark.sql.streaming.stateStore.{option}"
            stack.enter_context(
                session_setting(
                    spark, config_key, spark.conf.get(config_key, None) or value
                )
            )
        yield


def start_stream(
    df: DataFrame,
    output: str,
    process_batch: Callable[[DataFrame, str], object],
    every: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `process_batch` with each micro-batch and a label that is stable across replays.

    `every` is the trigger interval, such as '1 minute'. If unset, the query processes all available data and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        df.writeStream.outputMode(mode)
        .foreachBatch(
            lambda batch_df, batch_id: process_batch(
                batch_df, f"micro-batch-{batch_id}"
            )
        )
        .option("checkpointLocation", f"{output}/progress")
        .trigger(**trigger)
        .start()
    )
