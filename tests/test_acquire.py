from __future__ import annotations

import os
import shutil
import time
from datetime import date

import pytest
from pyspark import TaskContext

from sitecast.catalogue import resolve_measure
from sitecast.jobs.acquire import (
    PayloadStore,
    check_incidents,
    download_exports,
    fetch_missing,
    refetch_incomplete,
    write_manifest,
)
from sitecast.operators.fetching import FetchPolicy, fetch_one, fetch_requests
from sitecast.operators.incidents import (
    MalformedDateError,
    incident_ranges,
    split_by_year,
)
from sitecast.operators.manifest import distinct_requests
from sitecast.plans.acquire_sql import REFETCH_INCOMPLETE_DOWNLOADS
from sitecast.sources.csv_files import read_incidents_csv
from sitecast.sources.tables import load_table
from sitecast.sources.transports import HttpTransport, ReplayTransport, Transport
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.stopping import stop_before_commit

INCIDENT_CSV = '''notes,site,incident_dateonly_extinguished,county,incident_dateonly_created
"two
lines, ""quoted""",1.0,01/02/22,x,12/30/21
,2,8/15/21,x,8/14/21
,2,8/15/21,x,8/14/21
,,3/1/22,x,2/30/22
,3,,x,8/14/21
,3,3/1/21,x,3/1/23
'''
FILES = [
    "TEMP_1_20211230_to_20211231.csv",
    "TEMP_1_20220101_to_20220102.csv",
    "TEMP_2_20210814_to_20210815.csv",
]


@pytest.fixture
def incidents(tmp_path):
    (tmp_path / "incidents.csv").write_text(INCIDENT_CSV)
    return str(tmp_path / "incidents.csv")


def make_scripted_transport(respond):
    """Return a fake transport that calls `respond(request, attempt)` and records waits instead of sleeping."""

    class ScriptedTransport(Transport):
        waits = []

        def get(self, request, attempt, timeout):
            return respond(request, attempt)

        def wait(self, seconds):
            self.waits.append(seconds)

    return ScriptedTransport()


def make_flaky_site_2_transport(succeed_on_attempt):
    def respond(request, attempt):
        if request["site"] == 2 and attempt < succeed_on_attempt:
            raise OSError("busy")
        return b"\x00\xff" + bytes([attempt])

    return make_scripted_transport(respond)


def test_split_by_year_covers_range_without_gaps_or_overlaps(spark):
    ranges = [
        (1, date(2019, 11, 1), date(2021, 2, 1)),
        (2, date(2023, 3, 1), date(2021, 3, 1)),
        (3, None, date.max),
    ]
    assert collect_sorted_rows(
        split_by_year(
            spark.createDataFrame(ranges, "site int, start_date date, end_date date")
        )
    ) == [
        (1, date(2019, 11, 1), date(2019, 12, 31)),
        (1, date(2020, 1, 1), date(2020, 12, 31)),
        (1, date(2021, 1, 1), date(2021, 2, 1)),
    ]


def test_manifest_from_csv_keeps_duplicates_and_quarantines_malformed_rows(
    spark, incidents, tmp_path
):
    manifest = write_manifest(spark, incidents, "TEMP", str(tmp_path / "out"))
    assert [name for (name,) in collect_sorted_rows(manifest, "file_name")] == [
        *FILES,
        FILES[-1],
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out/quarantine")),
        "incident_dateonly_created",
    ) == [("2/30/22",)]


def test_manifest_rejects_invalid_input_before_writing(spark, incidents, tmp_path):
    with pytest.raises(MalformedDateError, match="2/30/22"):
        write_manifest(spark, incidents, "TEMP", str(tmp_path / "out"), strict=True)
    with pytest.raises(ValueError, match="RELHUM.*DEWPNT, HUMIDITY"):
        write_manifest(spark, incidents, "RELHUM", str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_rejected_incidents_preserve_raw_values(spark, incidents, tmp_path):
    check_incidents(spark, incidents, str(tmp_path))
    rejected = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "rejected")),
        "verdict",
        "incident_dateonly_created",
    )
    assert rejected == [
        ("incomplete", "8/14/21"),
        ("malformed", "2/30/22"),
        ("reversed", "3/1/23"),
    ]


@pytest.mark.parametrize(
    "turn, status, attempts, waits",
    [(1, "fetched", 1, []), (3, "fetched", 3, [1, 2]), (4, "failed", 3, [1, 2])],
)
def test_retries_use_increasing_backoff(turn, status, attempts, waits):
    transport = make_flaky_site_2_transport(turn)
    request = {"measure": "TEMP", "file_name": "f", "site": 2, "earlier_attempts": 0}
    result = fetch_one(request, transport, FetchPolicy())
    assert (result["status"], result["attempts"], transport.waits) == (
        status,
        attempts,
        waits,
    )
    assert result["error"] == ("OSError: busy" if status == "failed" else None)


def test_concurrent_requests_do_not_exceed_max_in_flight(spark):
    def respond(request, attempt):
        start = time.monotonic()
        time.sleep(0.02)
        return f"{start} {time.monotonic()}".encode()

    requests = spark.range(0, 30, 1, 8).selectExpr(
        "'TEMP' AS measure", "string(id) AS file_name"
    )
    results = fetch_requests(
        requests, make_scripted_transport(respond), FetchPolicy(max_in_flight=2)
    ).collect()
    spans = [tuple(map(float, row.content.split())) for row in results]
    assert (
        len(spans) == 30
        and max(
            sum(start <= timestamp < end for start, end in spans)
            for timestamp, _ in spans
        )
        <= 2
    )


def test_rerun_fetches_only_failed_requests(spark, incidents, tmp_path):
    def run_download():
        policy = FetchPolicy(requests_per_wave=2)
        outcomes = download_exports(
            spark,
            incidents,
            "TEMP",
            str(tmp_path),
            make_flaky_site_2_transport(5),
            policy=policy,
        )
        return collect_sorted_rows(
            outcomes, "file_name", "status", "attempts"
        ), PayloadStore(spark, str(tmp_path))

    outcomes, store = run_download()
    assert outcomes == [
        (FILES[0], "fetched", 1),
        (FILES[1], "fetched", 1),
        (FILES[2], "failed", 3),
    ]
    assert collect_sorted_rows(store.failures.read(), "file_name", "error") == [
        (FILES[2], "OSError: busy")
    ]
    outcomes, store = run_download()
    assert outcomes == [
        (FILES[0], "skipped", 0),
        (FILES[1], "skipped", 0),
        (FILES[2], "fetched", 2),
    ]
    assert store.failures.read().count() == 0
    assert collect_sorted_rows(store.files(), "file_name", "content") == list(
        zip(FILES, [b"\0\xff\1", b"\0\xff\1", b"\0\xff\5"])
    )


def test_payloads_are_stored_exactly_once_when_tasks_crash_and_retry(
    spark, incidents, tmp_path
):
    def respond(request, attempt):
        if TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        return b"payload"

    outcomes = download_exports(
        spark, incidents, "TEMP", str(tmp_path), make_scripted_transport(respond)
    )
    assert collect_sorted_rows(outcomes, "status", "attempts") == [("fetched", 1)] * 3
    assert collect_sorted_rows(
        PayloadStore(spark, str(tmp_path)).files(), "file_name"
    ) == [(name,) for name in FILES]


def test_uncommitted_payloads_are_refetched(spark, incidents, tmp_path):
    download_exports(
        spark,
        incidents,
        "TEMP",
        str(tmp_path / "whole"),
        make_flaky_site_2_transport(1),
    )
    shutil.copytree(
        tmp_path / "whole",
        tmp_path / "stopped",
        ignore=shutil.ignore_patterns("_commits"),
    )
    outcomes = download_exports(
        spark,
        incidents,
        "TEMP",
        str(tmp_path / "stopped"),
        make_flaky_site_2_transport(1),
    )
    assert collect_sorted_rows(outcomes, "status") == [("fetched",)] * 3
    assert PayloadStore(spark, str(tmp_path / "stopped")).files().count() == 3


def test_fetch_commits_per_batch_and_repeats_only_uncommitted_batch(spark, tmp_path):
    request_count = spark.sparkContext.accumulator(0)

    def respond(request, attempt):
        request_count.add(1)
        return b"payload"

    def run_fetch():
        requests = spark.range(120).selectExpr(
            "'TEMP' AS measure", "string(id) AS file_name"
        )
        fetch_missing(
            requests,
            store := PayloadStore(spark, str(tmp_path)),
            make_scripted_transport(respond),
            policy,
        )
        return store

    policy = FetchPolicy(max_in_flight=1, requests_per_wave=2)
    with stop_before_commit("/payloads/", after=55):
        run_fetch()
    store = run_fetch()
    assert (store.log.n_changes, store.files().count(), request_count.value) == (
        60,
        120,
        122,
    )


def test_refetch_resumes_and_replaces_only_improved_files(spark, odd_dir, tmp_path):
    files = load_table(spark, odd_dir, "raw_files")
    transport = ReplayTransport(load_table(spark, odd_dir, "refetch_responses"))

    def run_refetch():
        store = PayloadStore(spark, str(tmp_path), files)
        return (
            refetch_incomplete(
                store, transport, FetchPolicy(requests_per_wave=3), run="night"
            ),
            store,
        )

    with stop_before_commit("/refetches/", after=1):
        run_refetch()
    outcomes, store = run_refetch()
    assert_matches_sql(outcomes.drop("error"), REFETCH_INCOMPLETE_DOWNLOADS, odd_dir)
    assert collect_sorted_rows(outcomes, "action") == [
        ("failed",),
        ("kept",),
        ("replaced",),
        ("replaced",),
    ]
    old_hashes, new_hashes = (
        collect_sorted_rows(df.selectExpr("path", "sha2(content, 256)"))
        for df in (files, store.files())
    )
    assert new_hashes == sorted(
        (
            dict(old_hashes) | dict(collect_sorted_rows(outcomes, "path", "sha256"))
        ).items()
    )


def test_resuming_named_run_does_not_repeat_attempted_requests(
    spark, incidents, tmp_path
):
    requests = distinct_requests(
        incident_ranges(read_incidents_csv(spark, incidents)), [resolve_measure("TEMP")]
    )
    fetch_missing(
        requests.filter("site = 2"),
        PayloadStore(spark, str(tmp_path)),
        make_flaky_site_2_transport(4),
        run="night",
    )
    outcomes = fetch_missing(
        requests,
        PayloadStore(spark, str(tmp_path)),
        make_flaky_site_2_transport(4),
        run="night",
    )
    assert collect_sorted_rows(outcomes, "site", "status", "attempts") == [
        (1, "fetched", 1),
        (1, "fetched", 1),
        (2, "failed", 3),
    ]


def test_http_transport_reads_full_payload_within_timeout(tmp_path):
    payload = bytes(range(256)) * 1_000
    (tmp_path / "export").write_bytes(payload)
    request = {"url": (tmp_path / "export").as_uri()}
    assert HttpTransport().get(request, 1, timeout=60).body == payload
    with pytest.raises(TimeoutError):
        HttpTransport().get(request, 1, timeout=1e-9)
    with pytest.raises(OSError):
        HttpTransport().get({"url": (tmp_path / "absent").as_uri()}, 1, timeout=60)
