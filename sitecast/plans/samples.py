"""Plans that build forecasting samples and split them into train and test sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from sitecast.catalogue import FEATURES, MEASURE_TO_FEATURE
from sitecast.jobs import upserts
from sitecast.jobs.dataset import build_dataset
from sitecast.jobs.sample_arrays import read_sample_arrays, write_sample_arrays
from sitecast.jobs.samples import (
    write_fire_disjoint_split,
    write_samples,
    write_scaled_train_test,
    write_train_test,
)
from sitecast.operators import samples
from sitecast.operators.fires import audit_fire_leakage, count_fires_per_sample
from sitecast.operators.hourly import (
    SITE_HOUR,
    hourly_series,
    measures_side_by_side,
    of_measure,
)
from sitecast.operators.ordering import order_readings
from sitecast.operators.samples import DAY_AHEAD, TWO_HOURS_AHEAD, SampleShape
from sitecast.operators.splits import draw_test_sites, summarise_split
from sitecast.sources.scratch import materialize, stash, create_scratch_dir
from sitecast.sources.tables import load_catalogue, load_table, write_table
from sitecast.sources.transports import ReplayTransport

CROSS_MEASURES = ("PM25HR", "TEMP", "HUMIDITY", "WINDSPD")
INITIAL_BUILD_CUTOFF = "2022-01-01"

_START_COLUMNS = ("site", "window_start_idx", "x_start_date", "x_start_hour")
_END_AND_TENSOR_COLUMNS = ("y_end_date", "y_end_hour", "x", "y")


def forecast_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build PM2.5 samples with 24 input steps and 2 target steps for each site."""
    output_path = f"{create_scratch_dir(spark, 'samples')}/samples"
    return write_samples(
        spark,
        _load_pm25_observations(spark, data_dir),
        ["value"],
        output_path,
        TWO_HOURS_AHEAD,
    )


def multivariate_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build samples with 24 input steps and 24 target steps from the eight logger features."""
    output_path = f"{create_scratch_dir(spark, 'samples')}/samples"
    return write_samples(
        spark,
        load_table(spark, data_dir, "logger_hours"),
        FEATURES,
        output_path,
        DAY_AHEAD,
    )


def strided_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build samples per site and measure with a stride of 24 rows, so input windows do not overlap."""
    readings = load_table(spark, data_dir, "observations")
    shape = SampleShape(window=24, horizon=24, stride=24)
    samples_df = samples.build_samples(
        readings, ["value"], shape, series=("site", "measure")
    )
    return samples_df.select("measure", *_START_COLUMNS, *_END_AND_TENSOR_COLUMNS)


def gap_free_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build PM2.5 samples from consecutive hours only, so no sample spans the gap between two fires."""
    series = hourly_series(load_table(spark, data_dir, "observations"))
    return samples.build_contiguous_samples(series, ["value"], TWO_HOURS_AHEAD)


def hourly_measure_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the eight separately downloaded measures into one row per site and hour."""
    pivoted_df = measures_side_by_side(load_table(spark, data_dir, "observations"))
    return write_table(pivoted_df, f"{create_scratch_dir(spark, 'hourly')}/hours")


def cross_measure_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build samples of PM2.5, temperature, humidity and wind speed from archive hours that have all four."""
    feature_by_measure = {
        measure: MEASURE_TO_FEATURE[measure] for measure in CROSS_MEASURES
    }
    hourly_df = stash(
        measures_side_by_side(
            load_table(spark, data_dir, "observations"), feature_by_measure
        ).dropna()
    )
    samples_df = samples.build_samples(
        hourly_df, list(feature_by_measure.values()), DAY_AHEAD, tie_breakers=()
    )
    return samples_df.select(*_START_COLUMNS, *_END_AND_TENSOR_COLUMNS)


def latest_input_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logger site's latest input window for inference."""
    return samples.get_latest_inputs(
        load_table(spark, data_dir, "logger_hours"), FEATURES, DAY_AHEAD.window
    )


def preview_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten PM2.5 samples, with each input truncated to its first five steps."""
    preview_df = samples.first_samples(
        _load_pm25_observations(spark, data_dir), ["value"], TWO_HOURS_AHEAD, count=10
    )
    return preview_df.select(*_START_COLUMNS, F.slice("x", 1, 5).alias("x_head"), "y")


def order_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each observation a global and a per-site row index, ordered by site and time."""
    return order_readings(
        load_table(spark, data_dir, "observations").select("row_id", *SITE_HOUR)
    )


def windows_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the PM2.5 samples per site."""
    return samples.count_samples_per_site(
        _load_pm25_observations(spark, data_dir), TWO_HOURS_AHEAD
    )


def dataset_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tensor shapes of the PM2.5 and logger datasets."""
    univariate = samples.tensor_shape(
        _load_pm25_observations(spark, data_dir), ["value"], TWO_HOURS_AHEAD
    )
    multivariate = samples.tensor_shape(
        load_table(spark, data_dir, "logger_hours"), FEATURES, DAY_AHEAD
    )
    return univariate.selectExpr("'univariate' AS dataset", "*").union(
        multivariate.selectExpr("'multivariate'", "*")
    )


def sample_span_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each site's PM2.5 samples that contain time gaps, duplicate hours or missing values."""
    return samples.audit_spans(
        _load_pm25_observations(spark, data_dir), TWO_HOURS_AHEAD.span
    )


def incident_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each PM2.5 sample, count the fires active at its site at the start of its target window."""
    return count_fires_per_sample(
        _load_pm25_observations(spark, data_dir),
        load_table(spark, data_dir, "incidents"),
        TWO_HOURS_AHEAD,
    )


def refresh_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write samples from readings loaded before 2022, then incrementally refresh them with all later loads."""
    readings = _load_pm25_observations(spark, data_dir)
    is_initial = col("loaded_at") < lit(INITIAL_BUILD_CUTOFF).cast("timestamp_ntz")
    table = upserts.samples_table(spark, create_scratch_dir(spark, "samples"))
    upserts.start_samples(
        table, readings.filter(is_initial), ["value"], TWO_HOURS_AHEAD
    )
    upserts.refresh_samples(
        table,
        readings,
        readings.filter(~is_initial),
        ["value"],
        TWO_HOURS_AHEAD,
        label="later-loads",
    )
    return upserts.read_samples(table, TWO_HOURS_AHEAD)


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the PM2.5 samples into train and test sets with disjoint sites."""
    output_path = f"{create_scratch_dir(spark, 'split')}/samples"
    split_df = write_train_test(
        spark,
        _load_pm25_observations(spark, data_dir),
        ["value"],
        output_path,
        TWO_HOURS_AHEAD,
    )
    return split_df.select("site", "window_start_idx", "split", "x", "y")


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and sorted site list of each split in `split_train_test`."""
    sample_counts = materialize(windows_per_site(spark, data_dir))
    return summarise_split(sample_counts, draw_test_sites(sample_counts))


def split_fire_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each test site in `split_train_test`, count the fires it shares with a train site."""
    sample_counts = materialize(windows_per_site(spark, data_dir))
    site_splits = sample_counts.select("site", draw_test_sites(sample_counts).split())
    return audit_fire_leakage(site_splits, load_table(spark, data_dir, "incidents"))


def fire_disjoint_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the PM2.5 samples by groups of sites linked by shared fires, to prevent train/test leakage."""
    incidents = load_table(spark, data_dir, "incidents")
    output_path = f"{create_scratch_dir(spark, 'split')}/by-fire"
    split_df = write_fire_disjoint_split(
        spark,
        _load_pm25_observations(spark, data_dir),
        incidents,
        ["value"],
        output_path,
        TWO_HOURS_AHEAD,
    )
    return split_df.select("site", "window_start_idx", "group_id", "split", "x", "y")


def scaled_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the logger samples, then centre and scale each feature using statistics from the train sites."""
    readings = load_table(spark, data_dir, "logger_hours")
    output_path = f"{create_scratch_dir(spark, 'split')}/scaled"
    split_df, scales = write_scaled_train_test(spark, readings, FEATURES, output_path)
    scale_cols = lit(list(scales.centres)).alias("centre"), lit(
        list(scales.spreads)
    ).alias("spread")
    return split_df.select(*split_df.drop("x", "y").columns, "x", "y", *scale_cols)


def sample_test_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the held-out test sites among logger sites with at least one sample."""
    sites = materialize(
        samples.count_samples_per_site(
            load_table(spark, data_dir, "logger_hours"), DAY_AHEAD
        )
    )
    holdout = draw_test_sites(sites)
    count_cols = expr(f"{holdout.n_sites}L AS n_sites"), expr(
        f"{holdout.n_test}L AS n_test"
    )
    return sites.select("site", holdout.is_test().alias("is_test"), *count_cols)


def export_sample_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the split logger samples as zipped NPY files with aligned metadata, then read them back."""
    output_path = f"{create_scratch_dir(spark, 'arrays')}/samples"
    write_sample_arrays(
        load_table(spark, data_dir, "logger_hours"),
        FEATURES,
        output_path,
        compressed=True,
    )
    return read_sample_arrays(spark, output_path).select(
        "site", "window_start_idx", "split", "part", "position", "x", "y"
    )


def incidents_to_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from incidents to split PM2.5 samples, replaying recorded portal responses."""
    dataset = build_dataset(
        spark,
        load_table(spark, data_dir, "incidents"),
        load_table(spark, data_dir, "sites"),
        create_scratch_dir(spark, "dataset"),
        ReplayTransport(load_table(spark, data_dir, "portal_responses")),
        existing=load_table(spark, data_dir, "raw_files"),
        catalogue=load_catalogue(spark, data_dir),
    )
    return dataset.samples.select(*_START_COLUMNS, "x", "y", "split")


def _load_pm25_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return of_measure(load_table(spark, data_dir, "observations"))
