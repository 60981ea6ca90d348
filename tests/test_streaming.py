"""Test that each stream's final output is independent of arrival order, micro-batch boundaries and restarts."""

from __future__ import annotations

import os
import random

import pytest

from sitecast.operators.fetching import FetchPolicy
from sitecast.operators.hourly import of_measure
from sitecast.plans import acquire_sql, streams_sql
from sitecast.sources import stored
from sitecast.sources.paths import SharedPath
from sitecast.sources.tables import load_table, stream_table
from sitecast.sources.transports import ReplayTransport
from sitecast.streaming import assembly, downloads, intake, monitors
from tests import odd_tables
from tests.compare import assert_matches_sql, connect, collect_sorted_rows
from tests.stopping import stop_before_commit


@pytest.fixture
def check_stream(spark, odd_dir, tmp_path, monkeypatch):
    """Return a helper that checks a streaming job's output against reference SQL.

    Input rows are shuffled into three files. The job is interrupted mid-write, resumed, and then
    restarted to process a late-arriving file.
    """
    monkeypatch.setattr(stored, "COMPACTION_FAN_IN", 2)
    output = str(tmp_path / "output")

    def assert_stream_matches_sql(table_name, start_query, open_sink, expected_sql):
        rows = odd_tables.build_edge_case_tables()[table_name]
        random.Random(11).shuffle(rows)
        n_late = max(3, len(rows) // 100)
        source_dir = tmp_path / f"{table_name}.parquet"
        source_dir.mkdir()

        def run_query():
            start_query(
                stream_table(spark, str(tmp_path), table_name, files_per_batch=1),
                output,
            ).awaitTermination()

        odd_tables.write_rows(source_dir / "a.parquet", table_name, rows[n_late::2])
        odd_tables.write_rows(
            source_dir / "b.parquet", table_name, rows[n_late + 1 :: 2]
        )
        with stop_before_commit(open_sink(spark, output).path, after=1):
            run_query()
        run_query()
        odd_tables.write_rows(source_dir / "late.parquet", table_name, rows[:n_late])
        os.utime(source_dir / "late.parquet", (10**9, 10**9))
        run_query()
        assert_matches_sql(
            open_sink(spark, output)
            .read()
            .select(connect(odd_dir).sql(expected_sql).columns),
            expected_sql,
            odd_dir,
        )
        return output

    return assert_stream_matches_sql


def test_request_queue(spark, odd_dir, check_stream):
    def start_query(incidents, output):
        return intake.queue_requests(
            incidents, load_table(spark, odd_dir, "raw_files"), output
        )

    output = check_stream(
        "incidents", start_query, intake.request_queue, streams_sql.STREAM_REQUEST_QUEUE
    )
    assert collect_sorted_rows(
        intake.get_quarantine_table(spark, output).read(), "incident_id"
    ) == [(incident_id,) for incident_id in (*range(20, 30), 40)]


def test_download_stream_processes_each_request_once_across_restarts(
    spark, odd_dir, tmp_path, monkeypatch
):
    (tmp_path / "incidents.parquet").mkdir()
    rows = odd_tables.build_edge_case_tables()["incidents"]
    output = str(tmp_path / "output")
    files, responses = (
        load_table(spark, odd_dir, name) for name in ("raw_files", "portal_responses")
    )

    def run_query(file_name, new_rows):
        odd_tables.write_rows(
            tmp_path / "incidents.parquet" / file_name, "incidents", new_rows
        )
        incidents = stream_table(spark, str(tmp_path), "incidents")
        policy = FetchPolicy(2, requests_per_wave=40)
        transport = ReplayTransport(responses)
        downloads.download_requests(
            incidents, files, output, transport, policy=policy
        ).awaitTermination()

    def fail_after_first_batch(path, target, original_move_to=SharedPath.move_to):
        assert not list(tmp_path.glob("output/landed/*/wave-*")), "stopped by the test"
        original_move_to(path, target)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(SharedPath, "move_to", fail_after_first_batch)
        run_query("early.parquet", rows[:10])
    assert downloads.read_download_outcomes(spark, output).count() == 40
    run_query("all.parquet", rows)
    outcomes = downloads.read_download_outcomes(spark, output).select(
        "file_name", "status", "attempts"
    )
    expected_sql = f"SELECT file_name, status, attempts FROM ({acquire_sql.DOWNLOAD_EXPORTS}) WHERE attempts > 0"
    assert_matches_sql(outcomes, expected_sql, odd_dir)


def test_export_ingestion(spark, check_stream):
    output = check_stream(
        "raw_files",
        intake.ingest_exports,
        intake.loaded_records,
        streams_sql.STREAM_INGEST_EXPORTS,
    )
    quarantined = intake.get_quarantine_table(spark, output).read()
    assert quarantined.filter("reason = 'unreadable'").count() == 2
    assert quarantined.count() == quarantined.distinct().count() > 2


def test_latest_readings(check_stream):
    sql = streams_sql.STREAM_LATEST_READINGS
    check_stream(
        "observations", monitors.track_latest_readings, monitors.latest_readings, sql
    )


def test_daily_peaks(check_stream):
    check_stream(
        "observations",
        monitors.track_daily_peaks,
        monitors.daily_peaks,
        streams_sql.STREAM_DAILY_PEAKS,
    )


def test_incident_alerts(spark, odd_dir, check_stream):
    def start_query(observations, output):
        return monitors.raise_incident_alerts(
            observations, load_table(spark, odd_dir, "incidents"), output
        )

    check_stream(
        "observations",
        start_query,
        monitors.incident_alerts,
        streams_sql.STREAM_INCIDENT_ALERTS,
    )


def test_feed_freshness(check_stream):
    check_stream(
        "observations",
        monitors.track_feed_freshness,
        monitors.feed_status,
        streams_sql.STREAM_FEED_FRESHNESS,
    )


def test_smoke_wind_pairs(check_stream):
    def start_query(observations, output):
        return assembly.join_pm25_with_wind(
            of_measure(observations), of_measure(observations, "WINDSPD"), output
        )

    check_stream(
        "observations",
        start_query,
        assembly.smoke_wind_pairs,
        streams_sql.STREAM_SMOKE_WIND_PAIRS,
    )


def test_live_samples(check_stream):
    check_stream(
        "logger_hours",
        assembly.emit_samples,
        assembly.live_samples,
        streams_sql.STREAM_FORECAST_SAMPLES,
    )
