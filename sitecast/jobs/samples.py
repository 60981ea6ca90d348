"""Jobs that write forecasting samples. Each accepts the readings as a DataFrame or as the path to a combined CSV.

CSV dates are parsed with `date_pattern`, one or more Spark datetime patterns (yyyy-MM-dd by default). A non-empty date
that is invalid under every pattern is treated as null. Such rows trigger a warning and are written with their raw date
string to a table next to the samples. `n_bad_dates` gives the number of these rows in each sample.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, expr, when

from sitecast.functions.columns import quoted
from sitecast.functions.dates import DatePatterns, parse_date
from sitecast.jobs.acquire import load_incidents
from sitecast.operators.joins import join_lookup
from sitecast.operators.samples import (
    DAY_AHEAD,
    SampleShape,
    build_samples,
    count_rows_per_day,
)
from sitecast.operators.scaling import FeatureScales, fit_scales
from sitecast.operators.site_groups import group_linked_sites
from sitecast.operators.splits import (
    DEFAULT_HOLD_OUT,
    HoldOut,
    draw_test_sites,
    report_split,
    split_by_group,
)
from sitecast.session import get_session_for_size, session_setting
from sitecast.sources.csv_files import read_csv_columns
from sitecast.sources.paths import SharedPath
from sitecast.sources.scratch import materialize, stash
from sitecast.sources.tables import write_table

log = logging.getLogger(__name__)

# Columns that, when present, determine the order of rows within the same hour.
TIE_BREAKERS = ("row_id", "file_name", "path", "line_no")


def read_combined_csv(
    spark: SparkSession,
    path: str,
    features: Sequence[str],
    date_pattern: DatePatterns | None = None,
) -> DataFrame:
    """Load readings from a combined CSV with an explicit schema. `bad_date` holds the raw text of unparseable dates."""
    columns = [
        "site bigint, date string, start_hour int, row_id bigint, path string, line_no bigint"
    ]
    columns += [
        f"{quoted(name)} double"
        for name in features
        if name not in ("site", "start_hour")
    ]
    readings = read_csv_columns(spark, path, ", ".join(columns), optional=TIE_BREAKERS)
    raw_date = col("date")
    parsed_date = parse_date(col("date"), date_pattern)
    return readings.withColumns(
        {
            "date": parsed_date,
            "bad_date": when((raw_date != "") & parsed_date.isNull(), raw_date),
        }
    )


def bad_dates_path(output: str) -> str:
    """Return the path of the invalid-date report for a job that reads a CSV and writes to `output`."""
    return f"{output.rstrip('/')}_bad_dates"


def write_samples(
    spark: SparkSession,
    readings: DataFrame | str,
    features: Sequence[str],
    output: str,
    shape: SampleShape = DAY_AHEAD,
    date_pattern: DatePatterns | None = None,
) -> DataFrame:
    """Write each site's samples and their metadata to the table at `output`, and return it."""
    readings = _load_readings(spark, readings, features, output, date_pattern)
    return write_table(
        build_samples(readings, features, shape, **_sample_options(readings)), output
    )


def split_samples(
    readings: DataFrame,
    features: Sequence[str],
    shape: SampleShape = DAY_AHEAD,
    hold_out: HoldOut = DEFAULT_HOLD_OUT,
) -> DataFrame:
    """Build all samples and assign their `split`. Test site selection reuses the row counts needed for windowing."""
    daily_counts = count_rows_per_day(readings)
    samples = build_samples(
        readings, features, shape, cells=daily_counts, **_sample_options(readings)
    )
    return samples.select(
        "*",
        draw_test_sites(
            daily_counts.lengths.filter(col("n_rows") >= shape.span), hold_out
        ).split(),
    )


def write_train_test(
    spark: SparkSession,
    readings: DataFrame | str,
    features: Sequence[str],
    output: str,
    shape: SampleShape = DAY_AHEAD,
    hold_out: HoldOut = DEFAULT_HOLD_OUT,
    date_pattern: DatePatterns | None = None,
) -> DataFrame:
    """Write the samples with their metadata to `<output>/split=train` and `<output>/split=test`, and return both."""
    readings = _load_readings(spark, readings, features, output, date_pattern)
    return write_table(
        split_samples(readings, features, shape, hold_out), output, partition_by="split"
    )


def write_fire_disjoint_split(
    spark: SparkSession,
    readings: DataFrame | str,
    incidents: DataFrame | str,
    features: Sequence[str],
    output: str,
    shape: SampleShape = DAY_AHEAD,
    hold_out: HoldOut = DEFAULT_HOLD_OUT,
    date_pattern: DatePatterns | None = None,
) -> DataFrame:
    """Like `write_train_test`, but hold out whole groups of fire-linked sites so that no fire appears in both splits.

    Writes three tables under `output`: `samples` with their site's `group_id`, the `sites` in each split, and a
    `report` of each split's actual and target size, which can differ because groups are kept intact. A site with no
    incidents forms its own group.
    """
    readings = _load_readings(spark, readings, features, output, date_pattern)
    daily_counts = count_rows_per_day(readings)
    eligible_sites = daily_counts.lengths.select(
        "site", shape.count(col("n_rows")).alias("n_windows")
    ).filter("n_windows > 0")
    groups = materialize(
        group_linked_sites(load_incidents(spark, incidents)).select("site", "group_id")
    )
    grouped_sites = join_lookup(eligible_sites, groups, ["site"]).withColumn(
        "group_id", coalesce("group_id", "site")
    )
    sites = write_table(split_by_group(grouped_sites, hold_out), f"{output}/sites")
    for split_stats in write_table(
        report_split(sites, hold_out), f"{output}/report"
    ).collect():
        log.info(
            "The %s side has %d sites with %d samples; its quota is %d sites, so it is off by %+d",
            *split_stats,
        )
    labels = sites.drop("n_windows")
    samples = build_samples(
        readings,
        features,
        shape,
        cells=daily_counts,
        labels=labels,
        **_sample_options(readings),
    )
    return write_table(samples, f"{output}/samples", partition_by="split")


def write_scaled_train_test(
    spark: SparkSession,
    readings: DataFrame | str,
    features: Sequence[str],
    output: str,
    shape: SampleShape = DAY_AHEAD,
    hold_out: HoldOut = DEFAULT_HOLD_OUT,
    date_pattern: DatePatterns | None = None,
) -> tuple[DataFrame, FeatureScales]:
    """Like `write_train_test`, but scale every feature using only training statistics to avoid data leakage.

    The `scales` are fitted on the train sites' rows, each counted once, and written under `output` next to the
    `samples`. Rows are scaled with the persisted statistics before being expanded into overlapping samples.
    """
    readings = _load_readings(spark, readings, features, output, date_pattern)
    daily_counts = count_rows_per_day(readings)
    eligible_sites = daily_counts.lengths.filter(col("n_rows") >= shape.span).select(
        "site"
    )
    test_selection = draw_test_sites(eligible_sites, hold_out)
    train_rows = join_lookup(
        readings,
        eligible_sites.filter(~test_selection.is_test()),
        ["site"],
        "left_semi",
    )
    scales = FeatureScales.of(
        write_table(fit_scales(train_rows, features), f"{output}/scales")
    )
    samples = build_samples(
        scales.apply(readings),
        features,
        shape,
        cells=daily_counts,
        **_sample_options(readings),
    )
    return (
        write_table(
            samples.select("*", test_selection.split()),
            f"{output}/samples",
            partition_by="split",
        ),
        scales,
    )


def _load_readings(
    spark: SparkSession,
    source: DataFrame | str,
    features: Sequence[str],
    output: str,
    patterns: DatePatterns | None,
) -> DataFrame:
    SharedPath(spark, output).require_new()
    if isinstance(source, DataFrame):
        return source
    spark = get_session_for_size(spark, SharedPath(spark, source).matching_bytes())
    readings = read_combined_csv(spark, source, features, patterns)
    # Partition by date validity so the report scans only invalid rows. Concurrent writers avoid a sort in each task.
    with session_setting(spark, "spark.sql.maxConcurrentOutputFileWriters", "4"):
        staged = stash(
            readings.withColumn("_is_bad", col("bad_date").isNotNull()),
            partition_by="_is_bad",
        )
    _report_bad_dates(staged.filter("_is_bad").drop("_is_bad"), bad_dates_path(output))
    return staged.drop("_is_bad")


def _report_bad_dates(invalid_df: DataFrame, path: str) -> None:
    metrics = Observation()
    write_table(
        invalid_df.observe(
            metrics, expr("count(*) AS n_rows"), expr("min(bad_date) AS example")
        ),
        path,
    )
    if n_rows := metrics.get["n_rows"]:
        log.warning(
            "%d dates such as %r do not fit the pattern; see %s",
            n_rows,
            metrics.get["example"],
            path,
        )


def _sample_options(readings: DataFrame) -> dict:
    tie_breakers = [name for name in TIE_BREAKERS if name in readings.columns]
    return {
        "tie_breakers": [
            name
            for name in tie_breakers
            if name != "path" or "file_name" not in tie_breakers
        ],
        "tallies": (
            {"n_bad_dates": col("bad_date").isNotNull()}
            if "bad_date" in readings.columns
            else None
        ),
    }
