"""Command-line interface with a subcommand for each pipeline stage and one for predefined queries."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from sitecast.catalogue import CATALOGUE, PM25_MEASURE
from sitecast.export_format import ExportFormat
from sitecast.functions.dates import COMMON_DATE_PATTERNS
from sitecast.jobs import acquire, consolidate, dataset, samples
from sitecast.operators.cleaning import summarise_cleaning
from sitecast.operators.fetching import DEFAULT_POLICY, FetchPolicy
from sitecast.operators.samples import DAY_AHEAD, SampleShape
from sitecast.operators.splits import DEFAULT_HOLD_OUT, HoldOut
from sitecast.plans import find_plans
from sitecast.session import build_session
from sitecast.sources.folders import read_folder
from sitecast.sources.tables import write_table
from sitecast.sources.transports import HttpTransport

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]

_OPTIONS = {
    "incidents": {"help": "the incident list as CSV"},
    "files": {"help": "a folder of exports, or one export"},
    "folders": {"nargs": "+", "help": "folders of exports"},
    "sites": {"help": "the site lookup as CSV"},
    "readings": {"help": "a combined CSV"},
    "store": {"help": "the output of earlier downloads"},
    "data_dir": {"help": "the folder that holds the Parquet tables"},
    "output": {"help": "where to write"},
    "--measure": {
        "default": PM25_MEASURE,
        "choices": [entry.measure for entry in CATALOGUE],
    },
    "--base-url": {"required": True, "help": "the address of the portal's export form"},
    "--existing": {
        "help": "a folder of earlier downloads of this measure, which are not fetched again"
    },
    "--single-files": {
        "action": "store_true",
        "help": "write a table as one file, on a file system that all mount",
    },
    "--max-in-flight": {"type": int, "default": DEFAULT_POLICY.max_in_flight},
    "--requests-per-wave": {
        "type": int,
        "default": DEFAULT_POLICY.requests_per_wave,
        "help": "downloads per commit",
    },
    "--date-pattern": {
        "action": "append",
        "help": "a Spark datetime pattern for dates, if not yyyy-MM-dd; repeatable",
    },
    "--name-date-pattern": {
        "action": "append",
        "help": "the same for days in hand-saved file names, if not yyyyMMdd",
    },
    "--mixed-name-dates": {
        "action": "store_true",
        "help": "also try all usual spellings of days in those names",
    },
    "--multiline-fields": {
        "action": "store_true",
        "help": "quoted fields of exports may hold line breaks",
    },
    "--as-files": {
        "metavar": "FOLDER",
        "help": "also write the stored exports that it lacks to this folder",
    },
    "--strict": {
        "action": "store_true",
        "help": "stop at a malformed date instead of setting it aside",
    },
    "--features": {"nargs": "+", "default": ["value"]},
    "--window": {"type": int, "default": DAY_AHEAD.window},
    "--horizon": {"type": int, "default": DAY_AHEAD.horizon},
    "--stride": {"type": int, "default": DAY_AHEAD.stride},
    "--test-share": {"type": float, "default": DEFAULT_HOLD_OUT.share},
    "--seed": {"type": int, "default": DEFAULT_HOLD_OUT.seed},
}
_PORTAL_OPTIONS = (
    "--measure",
    "--base-url",
    "--existing",
    "--max-in-flight",
    "--requests-per-wave",
)
_FORMAT_OPTIONS = (
    "--date-pattern",
    "--name-date-pattern",
    "--mixed-name-dates",
    "--multiline-fields",
)
_WINDOW_OPTIONS = ("--window", "--horizon", "--stride")
_SAMPLE_OPTIONS = ("--features", "--date-pattern", *_WINDOW_OPTIONS)
_SPLIT_OPTIONS = ("--test-share", "--seed")


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand and print the first rows of its result."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("sitecast").setLevel(logging.INFO)
    args.command(
        SparkSession.getActiveSession() or build_session(args.master), args
    ).show(truncate=60)


def _run_manifest(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Write a manifest with one request per incident and calendar year."""
    return acquire.write_manifest(
        spark,
        given.incidents,
        given.measure,
        given.output,
        given.base_url,
        strict=given.strict,
    )


def _run_download(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Download the exports for the listed incidents. Rerun to resume."""
    portal_settings = _build_portal_settings(spark, given)
    outcomes_df = acquire.download_exports(
        spark,
        given.incidents,
        given.measure,
        given.output,
        HttpTransport(),
        **portal_settings,
    )
    if given.as_files:
        acquire.PayloadStore(spark, given.output, portal_settings["existing"]).mirror(
            given.as_files
        )
    return outcomes_df.groupBy("status").count()


def _attempts(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Write the log of all download attempts recorded in a store."""
    attempts_df = acquire.write_attempt_log(
        acquire.PayloadStore(spark, given.store), given.output
    )
    return attempts_df.groupBy("measure", "outcome").count()


def _run_clean(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Strip the footer from each export and write the results to OUTPUT/files."""
    return summarise_cleaning(
        consolidate.write_cleaned_exports(
            spark, given.files, given.output, as_files=True
        )
    )


def _run_lookup(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Build the site lookup table from exports."""
    export_format = ExportFormat(multiline_fields=given.multiline_fields)
    return consolidate.write_site_lookup(
        spark, given.files, given.output, export_format
    )


def _run_combine(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Combine a folder's exports into one CSV table with site names."""
    settings = {
        "strict": given.strict,
        "export_format": _build_export_format(given),
        "single_files": given.single_files,
    }
    return consolidate.write_combined_exports(
        spark, given.files, given.sites, given.output, **settings
    )


def _run_import(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Clean and combine exports from multiple folders, and report the outcome for every export."""
    consolidate.import_folders(
        spark,
        given.folders,
        given.sites,
        given.output,
        given.strict,
        _build_export_format(given),
    )
    return spark.read.parquet(f"{given.output}/summary")


def _samples(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Build forecasting samples from combined readings."""
    return samples.write_samples(
        spark,
        given.readings,
        given.features,
        given.output,
        _shape(given),
        given.date_pattern,
    )


def _run_split(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Build site-disjoint train and test samples from combined readings."""
    settings = _shape(given), HoldOut(given.test_share, given.seed), given.date_pattern
    samples_df = samples.write_train_test(
        spark, given.readings, given.features, given.output, *settings
    )
    return samples_df.groupBy("split").count()


def _run_split_by_fire(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Build fire-disjoint train and test samples from combined readings."""
    settings = _shape(given), HoldOut(given.test_share, given.seed), given.date_pattern
    samples.write_fire_disjoint_split(
        spark, given.readings, given.incidents, given.features, given.output, *settings
    )
    return spark.read.parquet(f"{given.output}/report")


def _run_scale(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Build train and test samples from combined readings, scaled using statistics from the training sites."""
    settings = _shape(given), HoldOut(given.test_share, given.seed), given.date_pattern
    samples.write_scaled_train_test(
        spark, given.readings, given.features, given.output, *settings
    )
    return spark.read.parquet(f"{given.output}/scales")


def _run_dataset(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Run all stages, from incidents to train and test samples. Rerun to resume."""
    settings = {
        "measure": given.measure,
        "shape": _shape(given),
        "hold_out": HoldOut(given.test_share, given.seed),
    }
    settings |= {
        "export_format": _build_export_format(given),
        **_build_portal_settings(spark, given),
    }
    return dataset.build_dataset(
        spark, given.incidents, given.sites, given.output, HttpTransport(), **settings
    ).report


def _run_query(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Run a predefined query on a folder of tables and write the result as Parquet."""
    return write_table(find_plans()[given.name](spark, given.data_dir), given.output)


def _shape(given: argparse.Namespace) -> SampleShape:
    return SampleShape(given.window, given.horizon, given.stride)


def _build_export_format(given: argparse.Namespace) -> ExportFormat:
    name_patterns = [
        *(given.name_date_pattern or ()),
        *(COMMON_DATE_PATTERNS if given.mixed_name_dates else ()),
    ]
    patterns = {
        "date_pattern": given.date_pattern,
        "name_date_pattern": name_patterns or None,
    }
    return ExportFormat(**patterns, multiline_fields=given.multiline_fields)


def _build_portal_settings(spark: SparkSession, given: argparse.Namespace) -> dict:
    return {
        "existing": (
            read_folder(spark, given.existing, name=given.measure)
            if given.existing
            else None
        ),
        "policy": FetchPolicy(
            given.max_in_flight, requests_per_wave=given.requests_per_wave
        ),
        "base_url": given.base_url,
    }


def _build_parser() -> argparse.ArgumentParser:
    commands: dict[str, tuple[Command, Sequence[str]]] = {
        "manifest": (
            _run_manifest,
            ("incidents", "output", "--measure", "--base-url", "--strict"),
        ),
        "download": (
            _run_download,
            ("incidents", "output", *_PORTAL_OPTIONS, "--as-files"),
        ),
        "attempts": (_attempts, ("store", "output")),
        "clean": (_run_clean, ("files", "output")),
        "lookup": (_run_lookup, ("files", "output", "--multiline-fields")),
        "combine": (
            _run_combine,
            (
                "files",
                "sites",
                "output",
                "--strict",
                "--single-files",
                *_FORMAT_OPTIONS,
            ),
        ),
        "import": (
            _run_import,
            ("folders", "sites", "output", "--strict", *_FORMAT_OPTIONS),
        ),
        "samples": (_samples, ("readings", "output", *_SAMPLE_OPTIONS)),
        "split": (
            _run_split,
            ("readings", "output", *_SAMPLE_OPTIONS, *_SPLIT_OPTIONS),
        ),
        "split-by-fire": (
            _run_split_by_fire,
            ("readings", "incidents", "output", *_SAMPLE_OPTIONS, *_SPLIT_OPTIONS),
        ),
        "scale": (
            _run_scale,
            ("readings", "output", *_SAMPLE_OPTIONS, *_SPLIT_OPTIONS),
        ),
        "dataset": (
            _run_dataset,
            (
                "incidents",
                "sites",
                "output",
                *_PORTAL_OPTIONS,
                *_FORMAT_OPTIONS,
                *_WINDOW_OPTIONS,
                *_SPLIT_OPTIONS,
            ),
        ),
        "query": (_run_query, ("name", "data_dir", "output")),
    }
    options = _OPTIONS | {
        "name": {
            "choices": sorted(find_plans()),
            "metavar": "name",
            "help": "one of: %(choices)s",
        }
    }
    parser = argparse.ArgumentParser("sitecast", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True)
    for name, (command, option_names) in commands.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(command), description=inspect.getdoc(command)
        )
        subparser.set_defaults(command=command)
        for option_name in option_names:
            subparser.add_argument(option_name, **options[option_name])
    return parser
