"""Plans that run the streaming jobs over all available input. Each plan returns its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, substring_index

from sitecast.catalogue import PM25_MEASURE, WIND_SPEED_MEASURE
from sitecast.operators.hourly import of_measure
from sitecast.sources.scratch import create_scratch_dir
from sitecast.sources.tables import load_catalogue, load_table, stream_table
from sitecast.sources.transports import ReplayTransport
from sitecast.streaming import assembly, downloads, intake, monitors


def stream_request_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enqueue deduplicated PM2.5 download requests as incidents are reported."""
    output_dir = create_scratch_dir(spark, "stream")
    raw_files = load_table(spark, data_dir, "raw_files")
    intake.queue_requests(
        stream_table(spark, data_dir, "incidents"), raw_files, output_dir
    ).awaitTermination()
    return (
        intake.request_queue(spark, output_dir)
        .read()
        .select("file_name", "site", "start_date", "end_date")
    )


def stream_download_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download PM2.5 exports as requests are queued, store each payload once, and count its loaded records."""
    output_dir = create_scratch_dir(spark, "stream")
    records_dir = create_scratch_dir(spark, "stream")
    downloads.download_requests(
        stream_table(spark, data_dir, "incidents"),
        load_table(spark, data_dir, "raw_files"),
        output_dir,
        ReplayTransport(load_table(spark, data_dir, "portal_responses")),
        catalogue=load_catalogue(spark, data_dir),
        on_landed=intake.make_export_loader(spark, records_dir),
    ).awaitTermination()
    records = intake.loaded_records(spark, records_dir).read()
    record_counts = records.groupBy(
        substring_index("path", "/", -1).alias("file_name")
    ).count()
    outcomes = downloads.read_download_outcomes(spark, output_dir).selectExpr(
        "file_name",
        "status",
        "attempts",
        "bigint(octet_length(content)) AS n_bytes",
        "sha2(content, 256) AS sha256",
    )
    requests_df = (
        intake.request_queue(spark, output_dir)
        .read()
        .select("file_name", "site", "start_date", "end_date")
    )
    joined_df = requests_df.join(outcomes, "file_name").join(
        record_counts, "file_name", "left"
    )
    return joined_df.withColumn(
        "n_records", expr("nvl2(n_bytes, coalesce(count, 0), NULL)")
    ).drop("count")


def stream_ingest_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, parse and load each incoming export exactly once."""
    output_dir = create_scratch_dir(spark, "stream")
    intake.ingest_exports(
        stream_table(spark, data_dir, "raw_files"), output_dir
    ).awaitTermination()
    return intake.loaded_records(spark, output_dir).read()


def stream_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest value per measure, site and hour, handling duplicate, revised and late readings."""
    output_dir = create_scratch_dir(spark, "stream")
    monitors.track_latest_readings(
        _stream_observations(spark, data_dir), output_dir
    ).awaitTermination()
    return monitors.latest_readings(spark, output_dir).read().drop("loaded_at")


def stream_daily_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running daily counts and peaks for each measure and site."""
    output_dir = create_scratch_dir(spark, "stream")
    monitors.track_daily_peaks(
        _stream_observations(spark, data_dir), output_dir
    ).awaitTermination()
    peaks_df = monitors.daily_peaks(spark, output_dir).read()
    return peaks_df.select(
        "measure", "site", "date", "n_rows", "n_hours", "peak_value", "peak_hour"
    )


def stream_incident_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise one alert per fire, site and day when PM2.5 exceeds the smoke threshold during that fire."""
    output_dir = create_scratch_dir(spark, "stream")
    incidents = load_table(spark, data_dir, "incidents")
    monitors.raise_incident_alerts(
        _stream_observations(spark, data_dir), incidents, output_dir
    ).awaitTermination()
    return monitors.incident_alerts(spark, output_dir).read()


def stream_feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each feed's latest event time, last load time and late row count to detect stale feeds."""
    output_dir = create_scratch_dir(spark, "stream")
    monitors.track_feed_freshness(
        _stream_observations(spark, data_dir), output_dir
    ).awaitTermination()
    return monitors.feed_status(spark, output_dir).read()


def stream_smoke_wind_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the independent PM2.5 and wind speed streams on site and hour."""
    output_dir = create_scratch_dir(spark, "stream")
    pm25_df, wind_df = (
        of_measure(_stream_observations(spark, data_dir), measure)
        for measure in (PM25_MEASURE, WIND_SPEED_MEASURE)
    )
    assembly.join_pm25_with_wind(pm25_df, wind_df, output_dir).awaitTermination()
    return assembly.smoke_wind_pairs(spark, output_dir).read()


def stream_forecast_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each logger sample as soon as it is complete, and update it when an hourly reading is revised."""
    output_dir = create_scratch_dir(spark, "stream")
    assembly.emit_samples(
        stream_table(spark, data_dir, "logger_hours"), output_dir
    ).awaitTermination()
    return assembly.live_samples(spark, output_dir).read()


def _stream_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "observations")
