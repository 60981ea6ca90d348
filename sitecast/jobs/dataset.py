"""Resumable end-to-end pipeline: incidents, requests, downloads, cleaning, combining, samples and train/test split."""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sitecast.catalogue import CATALOGUE, PM25_MEASURE, Measure, resolve_measure
from sitecast.export_format import DEFAULT_FORMAT, ExportFormat
from sitecast.functions.portal import DEFAULT_BASE_URL
from sitecast.jobs.acquire import PayloadStore, fetch_missing, load_incidents
from sitecast.jobs.samples import split_samples
from sitecast.operators.cleaning import clean_files
from sitecast.operators.combining import (
    COMBINED_COLUMNS,
    combine_exports,
    validate_headers,
    union_by_name,
)
from sitecast.operators.fetching import DEFAULT_POLICY, FetchPolicy
from sitecast.operators.incidents import incident_ranges, validate_incidents
from sitecast.operators.manifest import build_manifest
from sitecast.operators.parsing import open_exports
from sitecast.operators.samples import TWO_HOURS_AHEAD, SampleShape
from sitecast.operators.splits import DEFAULT_HOLD_OUT, HoldOut
from sitecast.sources.csv_files import read_sites_csv
from sitecast.sources.paths import SharedPath
from sitecast.sources.stored import StoredTable
from sitecast.sources.tables import repartition_files
from sitecast.sources.transports import Transport

log = logging.getLogger(__name__)

# Maps each stage to a SQL expression for the report item that its output rows are counted under.
_REPORT_ITEMS = {
    "check": "concat('incidents ', verdict)",
    "manifest": "'requests'",
    "download": "concat('requests ', status)",
    "clean": "concat('files ', if(error IS NULL, if(modified, 'modified', 'unchanged'), 'unreadable'))",
    "review": "concat('files marked ', problem)",
    "combine": "'rows'",
    "split": "concat('samples ', split)",
}

_SAMPLE_SCHEMA = (
    "site bigint, window_start_idx bigint, x_start_date date, x_start_hour int, x_end_date date, x_end_hour int, "
    "y_start_date date, y_start_hour int, y_end_date date, y_end_hour int, x array<array<double>>, "
    "y array<array<double>>, split string"
)


@dataclass(frozen=True)
class Dataset:
    """The persisted samples with their `split`, and a report (stage, item, count) of each stage's output."""

    samples: DataFrame
    report: DataFrame


def dataset_samples(spark: SparkSession, output: str) -> StoredTable:
    """Return the samples table written by `build_dataset`, partitioned by `split` to allow partition pruning."""
    return StoredTable(spark, f"{output}/samples", _SAMPLE_SCHEMA)


def build_dataset(
    spark: SparkSession,
    incidents: DataFrame | str,
    sites: DataFrame | str,
    output: str,
    transport: Transport,
    existing: DataFrame | None = None,
    measure: str = PM25_MEASURE,
    shape: SampleShape = TWO_HOURS_AHEAD,
    hold_out: HoldOut = DEFAULT_HOLD_OUT,
    policy: FetchPolicy = DEFAULT_POLICY,
    base_url: str = DEFAULT_BASE_URL,
    catalogue: Sequence[Measure] = CATALOGUE,
    export_format: ExportFormat = DEFAULT_FORMAT,
) -> Dataset:
    """Build train and test samples for one measure from the incident list, checkpointing every stage under `output`.

    `existing` is a file table of previous downloads. Rerunning with the same `output` resumes the job: completed
    stages are read instead of recomputed, and no request is repeated. Resuming raises ValueError if the settings or
    inputs have changed; file changes are detected by path and modification time.
    """
    entry = resolve_measure(measure, catalogue)
    matches_measure = col("folder") == measure
    incidents = load_incidents(spark, incidents)
    sites = sites if isinstance(sites, DataFrame) else read_sites_csv(spark, sites)
    inputs = [
        incidents,
        sites,
        *(
            []
            if existing is None
            else [existing.filter(matches_measure).select("path", "modified_at")]
        ),
    ]
    _check_resume_compatible(
        spark,
        output,
        "settings",
        [entry, base_url, *map(asdict, (shape, hold_out, export_format))],
    )
    _check_resume_compatible(spark, output, "inputs", _compute_table_checksums(inputs))

    def run_stage(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        table = StoredTable(spark, f"{output}/{name}")
        if not table.has("done"):
            table.replace(build(), label="done")
        return table.read()

    store = PayloadStore(spark, f"{output}/downloads", existing)
    rejected = run_stage(
        "rejected", lambda: validate_incidents(incidents).filter("verdict != 'ok'")
    )
    manifest = run_stage(
        "manifest",
        lambda: build_manifest(incident_ranges(incidents), [entry], base_url),
    )
    outcomes = run_stage(
        "outcomes",
        lambda: fetch_missing(
            manifest.distinct(), store, transport, policy, run="dataset"
        ),
    )
    cleaned = run_stage(
        "cleaned",
        lambda: clean_files(
            repartition_files(store.files().filter(matches_measure)), export_format
        ),
    )
    exports = open_exports(cleaned, export_format)
    get_validation = cache(
        lambda: validate_headers(exports, export_format=export_format)
    )
    problems = run_stage("problems", lambda: get_validation().problems)
    combined = run_stage(
        "combined",
        lambda: combine_exports(
            exports, sites, get_validation().further_columns.get(measure), export_format
        ),
    )
    if not (samples_table := dataset_samples(spark, output)).has("done"):
        readings = combined.select("file_name", *COMBINED_COLUMNS)
        samples_table.replace(
            split_samples(readings, ["value"], shape, hold_out),
            "done",
            partition_by="split",
        )
    samples = samples_table.read()

    results = {"check": rejected, "manifest": manifest, "download": outcomes}
    results |= {
        "clean": cleaned,
        "review": problems,
        "combine": combined,
        "split": samples,
    }
    report = run_stage("report", lambda: _count_results(results))
    for row in sorted(report.collect()):
        log.info("%s: %s %d", *row)
    return Dataset(samples, report)


def _check_resume_compatible(
    spark: SparkSession, output: str, kind: str, values: list
) -> None:
    """Record a fingerprint of `values` for this `kind` on the first run, and raise ValueError if it later differs."""
    fingerprint = hashlib.sha256(
        json.dumps(values, sort_keys=True).encode()
    ).hexdigest()
    stored_fingerprints = SharedPath(spark, f"{output}/_{kind}").child_names()
    if not stored_fingerprints:
        SharedPath(spark, f"{output}/_{kind}/{fingerprint}").create_marker()
    elif stored_fingerprints != [fingerprint]:
        raise ValueError(
            f"{output} holds a dataset with other {kind}; choose a new folder"
        )


def _compute_table_checksums(tables: Sequence[DataFrame]) -> list:
    """Return an order-independent checksum (the sum of row hashes) for each non-empty table."""
    row_hashes = [
        table.selectExpr(
            f"{index} AS number",
            "CAST(xxhash64(to_json(struct(*))) AS decimal(28)) AS hash",
        )
        for index, table in enumerate(tables)
    ]
    return sorted(
        union_by_name(row_hashes)
        .groupBy("number")
        .agg(F.sum("hash").cast("string"))
        .collect()
    )


def _count_results(results: Mapping[str, DataFrame]) -> DataFrame:
    labelled = [
        df.selectExpr(f"'{stage}' AS stage", f"{_REPORT_ITEMS[stage]} AS item")
        for stage, df in results.items()
    ]
    return union_by_name(labelled).groupBy("stage", "item").count()
