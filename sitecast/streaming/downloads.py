"""A streaming job that downloads exports for newly reported incidents to a landing folder for `ingest_exports`.

Each chunk of results is staged and then moved into `<output>/landed`, so readers never see partial Parquet files.
That folder also serves as the download log: each attempted request appears once, with its payload or error. Each
micro-batch writes to its own subfolder and receives only new requests, so it never needs to read the others.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, localtimestamp
from pyspark.sql.streaming import StreamingQuery

from sitecast.catalogue import CATALOGUE, PM25_MEASURE, Measure
from sitecast.functions.portal import DEFAULT_BASE_URL
from sitecast.operators.fetching import (
    DEFAULT_POLICY,
    FETCHED,
    RESULT_SCHEMA,
    FetchPolicy,
    fetch_in_waves,
)
from sitecast.operators.manifest import FILE_KEY, exclude_known_requests
from sitecast.sources.paths import SharedPath
from sitecast.sources.scratch import materialize
from sitecast.sources.tables import build_file_stream_reader, write_parquet
from sitecast.sources.transports import Transport
from sitecast.streaming.intake import queue_requests

_LANDED_SCHEMA = f"{RESULT_SCHEMA}, modified_at timestamp_ntz"


def download_requests(
    incidents: DataFrame,
    files: DataFrame,
    output: str,
    transport: Transport,
    measure: str = PM25_MEASURE,
    policy: FetchPolicy = DEFAULT_POLICY,
    base_url: str = DEFAULT_BASE_URL,
    catalogue: Sequence[Measure] = CATALOGUE,
    every: str | None = None,
    on_landed: Callable[[DataFrame, str], None] | None = None,
) -> StreamingQuery:
    """Queue requests with `queue_requests` and fetch them immediately. Requests recorded as failed are not retried.

    `on_landed`, such as a `make_export_loader` callback with its own output folder, receives each micro-batch's
    payloads as a file table, plus a label. Both are identical if the micro-batch is replayed after a restart.
    """
    spark = incidents.sparkSession
    SharedPath(spark, f"{output}/landed").create_folder()

    def fetch_batch(requests_df: DataFrame, label: str) -> None:
        def write_results(results_df: DataFrame) -> None:
            chunk_name = f"wave-{uuid4().hex}"
            write_parquet(
                results_df.withColumn("modified_at", localtimestamp()),
                f"{output}/landing/{chunk_name}",
            )
            SharedPath(spark, f"{output}/landing/{chunk_name}").move_to(
                f"{batch_dir}/{chunk_name}"
            )

        batch_dir = f"{output}/landed/{label}"
        if SharedPath(spark, batch_dir).exists():
            requests_df = materialize(
                exclude_known_requests(requests_df, _read_landed(spark, batch_dir))
            )
        SharedPath(spark, batch_dir).create_folder()
        fetch_in_waves(requests_df, transport, write_results, policy)
        if on_landed:
            on_landed(_to_file_table(_read_landed(spark, batch_dir)), label)

    return queue_requests(
        incidents,
        files,
        output,
        measure,
        base_url,
        catalogue,
        every,
        on_queued=fetch_batch,
    )


def read_download_outcomes(spark: SparkSession, output: str) -> DataFrame:
    """Read every request attempted by `download_requests`, with its status, attempts, and content or error."""
    return _read_landed(spark, f"{output}/landed")


def stream_landed_files(spark: SparkSession, output: str) -> DataFrame:
    """Stream the payloads from `download_requests` as a file table, for consumers that run independently.

    Spark lists all landed folders on every trigger. Using `on_landed` instead avoids this overhead.
    """
    return _to_file_table(
        build_file_stream_reader(spark, _LANDED_SCHEMA).parquet(
            f"{output}/landed", recursiveFileLookup=True
        )
    )


def _to_file_table(outcomes: DataFrame) -> DataFrame:
    path_columns = concat_ws("/", *FILE_KEY).alias("path"), col("measure").alias(
        "folder"
    )
    return outcomes.filter(col("status") == FETCHED).select(
        *path_columns, "file_name", "content", "modified_at"
    )


def _read_landed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_LANDED_SCHEMA).parquet(path, recursiveFileLookup=True)
