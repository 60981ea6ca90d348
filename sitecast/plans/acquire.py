"""Plans that build requests from the incident list and download the exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from sitecast.catalogue import PM25_MEASURE, WIND_SPEED_MEASURE
from sitecast.jobs import acquire
from sitecast.operators import manifest
from sitecast.operators.fetching import summarise_fetch
from sitecast.operators.incidents import incident_ranges, match_sites_by_name
from sitecast.sources.folders import create_new_folder, read_folder
from sitecast.sources.scratch import create_scratch_dir
from sitecast.sources.tables import load_catalogue, load_files, load_table
from sitecast.sources.transports import ReplayTransport


def validate_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each incident is valid for a download request, and report the reason if it is not."""
    validated = acquire.check_incidents(
        spark,
        load_table(spark, data_dir, "incidents"),
        create_scratch_dir(spark, "incidents"),
    )
    return validated.select("incident_id", "site", "start_date", "end_date", "verdict")


def match_incident_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up missing incident site IDs by site name."""
    return match_sites_by_name(
        load_table(spark, data_dir, "incidents"), load_table(spark, data_dir, "sites")
    )


def request_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one wind-speed request per incident and calendar year, with its URL and file name."""
    incidents = load_table(spark, data_dir, "incidents")
    output_dir = create_scratch_dir(spark, "manifest")
    requests = acquire.write_manifest(
        spark,
        incidents,
        WIND_SPEED_MEASURE,
        output_dir,
        catalogue=load_catalogue(spark, data_dir),
    )
    return requests.select("measure", *manifest.RANGE_KEY, "url", "file_name")


def manifest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the incident rows, date ranges and request chunks of a download run before it starts."""
    return manifest.summarise_manifest(load_table(spark, data_dir, "incidents"))


def pending_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests whose file has not been downloaded yet, for all measures."""
    requests = manifest.distinct_requests(
        _load_incident_ranges(spark, data_dir), load_catalogue(spark, data_dir)
    )
    pending = manifest.pending_requests(
        requests, load_table(spark, data_dir, "raw_files")
    )
    return pending.select(
        "measure", *manifest.RANGE_KEY, "file_name", "param", "units", "ptype"
    )


def coalesce_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each site's incident date ranges into the fewest per-year requests, so no day is downloaded twice."""
    return manifest.coalesce_ranges(_load_incident_ranges(spark, data_dir))


def backfill_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build backfill requests for incident days that have no PM2.5 reading in the archive."""
    return manifest.find_uncovered_ranges(
        _load_incident_ranges(spark, data_dir),
        load_table(spark, data_dir, "observations"),
    )


def download_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download the PM2.5 exports by replaying recorded portal responses, and return each request's outcome."""
    outcomes = _run_download(
        spark, data_dir, [PM25_MEASURE], create_scratch_dir(spark, "downloads")
    )
    return outcomes.select("file_name", "status", "attempts", "n_bytes", "sha256")


def resume_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the wind-speed download twice against the same store; the second run retries only the missing files."""
    output_dir = create_scratch_dir(spark, "downloads")
    first_run, second_run = (
        _run_download(spark, data_dir, [WIND_SPEED_MEASURE], output_dir).selectExpr(
            "file_name", f"status AS {run}_status", f"attempts AS {run}_attempts"
        )
        for run in ("first", "second")
    )
    stored_files = acquire.PayloadStore(
        spark, output_dir, load_table(spark, data_dir, "raw_files")
    ).files()
    n_bytes = expr("bigint(max(octet_length(content))) AS n_bytes")
    file_sizes = (
        stored_files.filter(col("folder") == WIND_SPEED_MEASURE)
        .groupBy("file_name")
        .agg(n_bytes)
    )
    return (
        first_run.join(second_run, "file_name")
        .join(file_sizes, "file_name", "left")
        .withColumn("attempts", col("first_attempts") + col("second_attempts"))
        .select("file_name", "first_status", "second_status", "attempts", "n_bytes")
    )


def mirror_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the PM2.5 download twice, syncing the store to a folder of plain files each time, and list those files."""
    output_dir = create_scratch_dir(spark, "downloads")
    create_new_folder(f"{output_dir}/files/{PM25_MEASURE}")
    for _ in range(2):
        _run_download(spark, data_dir, [PM25_MEASURE], output_dir)
        acquire.PayloadStore(spark, output_dir).mirror(f"{output_dir}/files")
    files = read_folder(spark, f"{output_dir}/files/{PM25_MEASURE}")
    return files.selectExpr(
        "file_name",
        "bigint(octet_length(content)) AS n_bytes",
        "sha2(content, 256) AS sha256",
    )


def fetch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download all measures in one run, and count successes and failures per measure."""
    catalogue = load_catalogue(spark, data_dir)
    measures = [entry.measure for entry in catalogue]
    outcomes = _run_download(
        spark, data_dir, measures, create_scratch_dir(spark, "downloads")
    )
    return summarise_fetch(
        manifest.build_manifest(_load_incident_ranges(spark, data_dir), catalogue),
        outcomes,
        measures,
    )


def download_attempt_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download all pending exports, twenty requests at a time, and return the outcome of each attempt."""
    output_dir = create_scratch_dir(spark, "downloads")
    _run_download(
        spark,
        data_dir,
        [entry.measure for entry in load_catalogue(spark, data_dir)],
        output_dir,
    )
    attempts = acquire.write_attempt_log(
        acquire.PayloadStore(spark, output_dir), f"{output_dir}/attempts"
    )
    return attempts.select(
        *manifest.FILE_KEY, "attempt", "outcome", "http_status", "n_bytes"
    )


def refetch_incomplete_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refetch every empty or partial download, and keep whichever version covers more hours."""
    store = acquire.PayloadStore(
        spark, create_scratch_dir(spark, "downloads"), load_files(spark, data_dir)
    )
    transport = ReplayTransport(load_table(spark, data_dir, "refetch_responses"))
    catalogue = load_catalogue(spark, data_dir)
    return acquire.refetch_incomplete(store, transport, catalogue=catalogue).drop(
        "error"
    )


def _load_incident_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return incident_ranges(load_table(spark, data_dir, "incidents"))


def _run_download(
    spark: SparkSession, data_dir: str, measures: Sequence[str], output_dir: str
) -> DataFrame:
    return acquire.download_exports(
        spark,
        load_table(spark, data_dir, "incidents"),
        measures,
        output_dir,
        ReplayTransport(load_table(spark, data_dir, "portal_responses")),
        existing=load_table(spark, data_dir, "raw_files"),
        catalogue=load_catalogue(spark, data_dir),
    )
