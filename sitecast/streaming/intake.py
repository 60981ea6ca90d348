"""Streaming ingestion jobs that queue requests for new incidents and load incoming exports."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from sitecast.catalogue import CATALOGUE, PM25_MEASURE, Measure, resolve_measure
from sitecast.export_format import DEFAULT_FORMAT, ExportFormat
from sitecast.functions.portal import DEFAULT_BASE_URL
from sitecast.operators.cleaning import decode_exports
from sitecast.operators.incidents import (
    incident_ranges,
    split_by_year,
    validate_incidents,
)
from sitecast.operators.manifest import (
    RANGE_KEY,
    build_manifest,
    exclude_known_requests,
)
from sitecast.operators.parsing import (
    accepted_records,
    rejected_records,
    validate_records,
)
from sitecast.sources.scratch import short_lived_folder
from sitecast.sources.stored import StoredTable
from sitecast.sources.tables import repartition_files, write_table
from sitecast.streaming.runner import start_stream, state_on_disk

_QUEUE_SCHEMA = (
    "measure string, site bigint, start_date date, end_date date, url string, file_name string, "
    "param string, units string, ptype string"
)
_RECORD_SCHEMA = "path string, line_no bigint, measure string, site bigint, date date, start_hour int, value double"


def request_queue(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of requests queued by `queue_requests`, in the schema that `fetch_missing` expects."""
    return StoredTable(spark, f"{output}/queue", _QUEUE_SCHEMA)


def loaded_records(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of records accepted by `ingest_exports`."""
    return StoredTable(spark, f"{output}/records", _RECORD_SCHEMA)


def get_quarantine_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of rows quarantined by `queue_requests` or `ingest_exports`."""
    return StoredTable(spark, f"{output}/quarantine")


def queue_requests(
    incidents: DataFrame,
    files: DataFrame,
    output: str,
    measure: str = PM25_MEASURE,
    base_url: str = DEFAULT_BASE_URL,
    catalogue: Sequence[Measure] = CATALOGUE,
    every: str | None = None,
    on_queued: Callable[[DataFrame, str], None] | None = None,
) -> StreamingQuery:
    """Queue deduplicated requests for incoming incidents, skipping files already in the static `files` table.

    Incidents with a malformed date are quarantined. Requests are deduplicated by key in the state store, so a
    micro-batch never reads the queue. `on_queued` receives each micro-batch's new requests and a label. Both are
    identical if the micro-batch is replayed after a restart.
    """
    spark = incidents.sparkSession
    catalogue_entry = resolve_measure(measure, catalogue)
    queue_table = request_queue(spark, output)
    quarantine_table = get_quarantine_table(spark, output)
    existing_files_df = files.filter(col("folder") == measure).selectExpr(
        "folder AS measure", "file_name"
    )
    ranges_df = split_by_year(incident_ranges(incidents)).select(*RANGE_KEY)
    new_ranges_df = ranges_df.mapInArrow(
        _deduplicate_within_batches, ranges_df.schema
    ).dropDuplicates()
    malformed_df = (
        validate_incidents(incidents)
        .filter("verdict = 'malformed'")
        .selectExpr("struct(*) AS incident")
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with short_lived_folder(spark, "intake") as temp_dir:
            staged_df = write_table(batch_df, f"{temp_dir}/news")
            quarantine_table.append(
                staged_df.filter("incident IS NOT NULL").select("incident.*"), label
            )
            manifest_df = build_manifest(
                staged_df.filter("incident IS NULL").select(*RANGE_KEY),
                [catalogue_entry],
                base_url,
            )
            queued_df = write_table(
                exclude_known_requests(manifest_df, existing_files_df),
                f"{temp_dir}/queued",
            )
            queue_table.append(queued_df, label)
            if on_queued:
                on_queued(queued_df, label)

    with state_on_disk(spark):
        return start_stream(
            new_ranges_df.unionByName(malformed_df, allowMissingColumns=True),
            output,
            process_batch,
            every,
        )


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch to reduce skew, since streaming `dropDuplicates` only runs after the shuffle."""
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()


def ingest_exports(
    files: DataFrame,
    output: str,
    export_format: ExportFormat = DEFAULT_FORMAT,
    every: str | None = None,
) -> StreamingQuery:
    """Clean, parse and load each incoming export. Invalid records and unreadable files are quarantined."""
    return start_stream(
        files,
        output,
        make_export_loader(files.sparkSession, output, export_format),
        every,
    )


def make_export_loader(
    spark: SparkSession, output: str, export_format: ExportFormat = DEFAULT_FORMAT
) -> Callable[[DataFrame, str], None]:
    """Create the micro-batch handler used by `ingest_exports`. Loads are idempotent per label."""
    records_table = loaded_records(spark, output)
    quarantine_table = get_quarantine_table(spark, output)

    def load_batch(batch_df: DataFrame, label: str) -> None:
        unreadable_df = (
            decode_exports(batch_df)
            .filter("text IS NULL")
            .select("path", lit("unreadable").alias("reason"))
        )
        validated_df = validate_records(
            repartition_files(batch_df), export_format
        ).persist()
        try:
            records_table.append(accepted_records(validated_df), label)
            quarantine_table.append(
                rejected_records(validated_df).unionByName(
                    unreadable_df, allowMissingColumns=True
                ),
                label,
            )
        finally:
            validated_df.unpersist()

    return load_batch
