"""Jobs that download and store exports for the incident list."""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    expr,
    lit,
    localtimestamp,
    octet_length,
    sha2,
    when,
)

from sitecast.catalogue import CATALOGUE, Measure, resolve_measure
from sitecast.functions.portal import DEFAULT_BASE_URL
from sitecast.operators.export_audits import count_delivered_hours, classify_download
from sitecast.operators.fetching import (
    DEFAULT_POLICY,
    FAILED,
    FETCHED,
    RESULT_SCHEMA,
    SKIPPED,
    FetchPolicy,
    fetch_in_waves,
    explode_attempts,
)
from sitecast.operators.incidents import (
    CREATED,
    EXTINGUISHED,
    incident_ranges,
    require_well_formed,
    validate_incidents,
)
from sitecast.operators.joins import join_lookup
from sitecast.operators.manifest import (
    FILE_KEY,
    build_manifest,
    distinct_requests,
    pending_requests,
    build_file_requests,
)
from sitecast.operators.nearest import find_nearest_sites
from sitecast.sources.csv_files import read_incidents_csv, write_csv
from sitecast.sources.folders import write_missing_files
from sitecast.sources.paths import SharedPath
from sitecast.sources.scratch import materialize
from sitecast.sources.stored import StoredTable
from sitecast.sources.tables import write_table
from sitecast.sources.transports import Transport

# The request limit allows only a few fetch tasks, so repartition payloads across this many tasks for parsing.
_PARSING_TASKS_PER_WAVE = 4


class PayloadStore:
    """Storage for downloaded files under a folder, combined with an optional read-only table of existing files.

    `log` has one row per attempted request per run, with its payload or error. A payload is considered stored
    only after its batch is committed. `refetches` is the equivalent log for refetched files; a more complete
    payload there supersedes the earlier version.
    """

    LOG_SCHEMA = f"{RESULT_SCHEMA}, n_bytes bigint, sha256 string, run string, modified_at timestamp_ntz"
    REFETCH_SCHEMA = (
        "path string, expected_hours bigint, old_hours bigint, attempts int, new_hours bigint, action string, "
        "state string, sha256 string, error string, run string, folder string, file_name string, content binary, "
        "modified_at timestamp_ntz"
    )

    def __init__(
        self, spark: SparkSession, path: str, existing: DataFrame | None = None
    ):
        self.log = StoredTable(spark, f"{path}/payloads", self.LOG_SCHEMA)
        self.refetches = StoredTable(spark, f"{path}/refetches", self.REFETCH_SCHEMA)
        self.failures = StoredTable(spark, f"{path}/failures")
        self.existing = existing

    def attempts(self) -> DataFrame:
        """Return all attempts in `log` with their outcomes and timings. Attempts are committed with the payloads."""
        return explode_attempts(self.log.read())

    def files(self) -> DataFrame:
        """Return a file table of all stored files with the `run` that fetched each (empty for pre-existing files)."""
        originals_df = (
            self.log.read()
            .filter(col("status") == FETCHED)
            .withColumns({"path": concat_ws("/", *FILE_KEY), "folder": col("measure")})
            .select("path", "folder", "file_name", "content", "modified_at", "run")
        )
        if self.existing is not None:
            originals_df = (
                self.existing.withColumn("run", lit(""))
                .select(*originals_df.columns)
                .unionByName(originals_df)
            )
        if not self.refetches.batches:
            return originals_df
        candidates_df = self.refetches.read().filter("action = 'replaced'")
        max_hours_df = materialize(
            candidates_df.groupBy("path").agg(F.max("new_hours").alias("new_hours"))
        )
        replacements_df = join_lookup(
            candidates_df, max_hours_df, max_hours_df.columns, "left_semi"
        ).select(*originals_df.columns)
        return join_lookup(
            originals_df, max_hours_df, ["path"], "left_anti"
        ).unionByName(replacements_df)

    def mirror(self, root: str) -> int:
        """Write payloads missing from `root` as regular files and return the count.

        Only payloads from runs with missing files are read.
        """
        return write_missing_files(self.files(), root, stored_by="run")


def load_incidents(spark: SparkSession, source: DataFrame | str) -> DataFrame:
    """Read incidents from a CSV path, or return `source` unchanged if it is already a DataFrame."""
    return (
        source if isinstance(source, DataFrame) else read_incidents_csv(spark, source)
    )


def check_incidents(
    spark: SparkSession, incidents: DataFrame | str, output: str
) -> DataFrame:
    """Return all incidents with a validation verdict, and write the raw rejected rows to `<output>/rejected`."""
    validated_df = validate_incidents(load_incidents(spark, incidents))
    write_table(validated_df.filter("verdict != 'ok'"), f"{output}/rejected")
    return validated_df


def write_matched_incidents(
    fires_df: DataFrame, sites_df: DataFrame, output: str, sites_per_fire: int = 3
) -> DataFrame:
    """Match fires to sites with `find_nearest_sites`, write the resulting incident list as CSV, and return the matches.

    `fires_df` needs incident_id and both incident dates, and `sites_df` needs site; both need latitude and longitude.
    A fire with conflicting dates across rows is listed with each distinct date pair.
    """
    SharedPath(fires_df.sparkSession, output).require_new()
    matches_df = find_nearest_sites(fires_df, sites_df, sites_per_fire)
    dates_df = fires_df.select("incident_id", CREATED, EXTINGUISHED).distinct()
    write_csv(join_lookup(dates_df, matches_df, ["incident_id"], "inner"), output)
    return matches_df


def write_manifest(
    spark: SparkSession,
    incidents: DataFrame | str,
    measure: str,
    output: str,
    base_url: str = DEFAULT_BASE_URL,
    catalogue: Sequence[Measure] = CATALOGUE,
    strict: bool = False,
) -> DataFrame:
    """Write one measure's requests to `<output>/manifest` and return them.

    Incidents with malformed dates go to `<output>/quarantine`; in strict mode they fail the run before any write.
    """
    entry = resolve_measure(measure, catalogue)
    incidents = load_incidents(spark, incidents)
    validated_df = validate_incidents(incidents)
    if strict:
        require_well_formed(validated_df)
    write_table(validated_df.filter("verdict = 'malformed'"), f"{output}/quarantine")
    return write_table(
        build_manifest(incident_ranges(incidents), [entry], base_url),
        f"{output}/manifest",
    )


def download_exports(
    spark: SparkSession,
    incidents: DataFrame | str,
    measures: str | Sequence[str],
    output: str,
    transport: Transport,
    existing: DataFrame | None = None,
    policy: FetchPolicy = DEFAULT_POLICY,
    base_url: str = DEFAULT_BASE_URL,
    catalogue: Sequence[Measure] = CATALOGUE,
) -> DataFrame:
    """Download the exports for the incidents into the store at `output`; see `fetch_missing`. Rerun to resume."""
    entries = [
        resolve_measure(name, catalogue)
        for name in ([measures] if isinstance(measures, str) else measures)
    ]
    requests_df = distinct_requests(
        incident_ranges(load_incidents(spark, incidents)),
        sorted(set(entries)),
        base_url,
    )
    return fetch_missing(
        requests_df, PayloadStore(spark, output, existing), transport, policy
    )


def write_attempt_log(store: PayloadStore, output: str) -> DataFrame:
    """Write a store's `attempts` to `output` so they can be queried without the payloads, and return the table."""
    return write_table(store.attempts(), output)


def fetch_missing(
    requests_df: DataFrame,
    store: PayloadStore,
    transport: Transport,
    policy: FetchPolicy = DEFAULT_POLICY,
    run: str | None = None,
) -> DataFrame:
    """Fetch the distinct requests whose files are missing from the store, and return every request with its outcome.

    Progress is tracked only in the store. A new run retries earlier failures; passing the ID of an interrupted
    `run` resumes it without repeating logged requests. Requests that still fail are written to `store.failures`.
    """
    run = run or uuid4().hex
    is_current_run = col("run") == run
    history_df = (
        store.log.read()
        .groupBy(*FILE_KEY)
        .agg(
            F.sum("attempts").alias("earlier_attempts"),
            bool_or(is_current_run).alias("tried"),
        )
    )
    pending_df = materialize(
        pending_requests(requests_df, store.files())
        .join(history_df, FILE_KEY, "left")
        .filter("tried IS NOT TRUE")
        .drop("tried")
        .fillna({"earlier_attempts": 0})
    )
    metadata_cols = {
        "n_bytes": octet_length("content").cast("bigint"),
        "sha256": sha2("content", 256),
        "run": lit(run),
        "modified_at": localtimestamp(),
    }
    fetch_in_waves(
        pending_df,
        transport,
        lambda batch_df: store.log.append(
            batch_df.withColumns(metadata_cols), compact=False
        ),
        policy,
    )
    store.log.compact()

    results_df = (
        store.log.read()
        .filter(is_current_run)
        .select(*FILE_KEY, "status", "attempts", "n_bytes", "sha256", "error")
    )
    outcomes_df = materialize(
        requests_df.join(results_df, FILE_KEY, "left").fillna(
            {"status": SKIPPED, "attempts": 0}
        )
    )
    store.failures.replace(
        outcomes_df.filter(col("status") == FAILED).drop("n_bytes", "sha256")
    )
    return outcomes_df


def refetch_incomplete(
    store: PayloadStore,
    transport: Transport,
    policy: FetchPolicy = DEFAULT_POLICY,
    base_url: str = DEFAULT_BASE_URL,
    catalogue: Sequence[Measure] = CATALOGUE,
    run: str | None = None,
) -> DataFrame:
    """Refetch every empty or partial download in a store, keeping the version with more hours.

    Returns one row per file with its old and new hour counts, `action` (failed, replaced or kept), last error, and
    current state and hash. Passing the ID of an interrupted `run` resumes it without repeating logged requests.
    """
    run = run or uuid4().hex
    files_df = store.files()
    attempted_df = store.refetches.read().filter(col("run") == run).select("path")
    stored_df = files_df.selectExpr(
        "path", "folder", "file_name", "content", "sha2(content, 256) AS old_sha256"
    )
    incomplete_df = (
        count_delivered_hours(stored_df)
        .filter("state != 'complete'")
        .join(attempted_df, "path", "left_anti")
    )
    baseline_df = incomplete_df.withColumnsRenamed(
        {"folder": "measure", "found_hours": "old_hours"}
    )
    pending_df = materialize(build_file_requests(baseline_df, catalogue, base_url))

    def commit_batch(batch_df: DataFrame) -> None:
        comparison_df = _compare_versions(
            batch_df.repartition(_PARSING_TASKS_PER_WAVE, "path")
        )
        store.refetches.append(comparison_df.withColumn("run", lit(run)), compact=False)

    # Pass each stored file's metadata through with its request to avoid a lookup per batch.
    fetch_in_waves(
        pending_df,
        transport,
        commit_batch,
        policy,
        carried=["path", "old_hours", "old_sha256"],
    )
    store.refetches.compact()
    outcomes_df = store.refetches.read().filter(col("run") == run)
    return outcomes_df.drop("run", "folder", "file_name", "content", "modified_at")


def _compare_versions(fetched_df: DataFrame) -> DataFrame:
    """Build refetch log rows, keeping a payload only if it has more hours than the stored file."""
    files_df = fetched_df.withColumnRenamed("measure", "folder").withColumn(
        "payload", col("content")
    )
    new_hours = when(col("status") == FETCHED, col("found_hours"))
    return (
        count_delivered_hours(files_df.drop("attempt_log"))
        .withColumn("new_hours", new_hours)
        .select(
            *(
                "path",
                "folder",
                "file_name",
                "expected_hours",
                "old_hours",
                "attempts",
                "new_hours",
                "error",
            ),
            expr(
                "if(new_hours IS NULL, 'failed', if(new_hours > old_hours, 'replaced', 'kept')) AS action"
            ),
            classify_download("greatest(old_hours, new_hours)").alias("state"),
            expr("if(new_hours > old_hours, sha2(payload, 256), old_sha256) AS sha256"),
            expr("if(new_hours > old_hours, payload, NULL) AS content"),
            localtimestamp().alias("modified_at"),
        )
    )
