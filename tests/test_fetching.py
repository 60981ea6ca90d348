"""Tests for concurrency limits, connections, attempt logging, and wave and micro-batch cost. No test opens a socket."""

from __future__ import annotations

import http.client
import io
import pickle
import random
import time
from collections.abc import Sequence
from pathlib import Path

import pytest
from sitecast.jobs.acquire import PayloadStore, fetch_missing, refetch_incomplete
from sitecast.operators.export_audits import download_completeness
from sitecast.operators.fetching import FetchPolicy, fetch_in_waves, fetch_requests
from sitecast.session import session_setting
from sitecast.sources.paths import SharedPath
from sitecast.sources.stored import Batch
from sitecast.sources.tables import stream_table
from sitecast.sources.transports import PortalResponse, HttpTransport, Transport
from sitecast.streaming.downloads import (
    read_download_outcomes,
    download_requests,
    stream_landed_files,
)
from sitecast.streaming.intake import make_export_loader, ingest_exports, loaded_records
from tests import odd_tables
from tests.compare import collect_sorted_rows
from tests.measuring import (
    get_total_bytes_read,
    with_read_counter,
    get_total_rows_read,
    describe_shuffle_schemas,
)
from tests.stopping import stop_before_commit


def make_stub_transport(handler) -> Transport:
    class StubTransport(Transport):
        def get(self, request, attempt, timeout):
            return handler(request, attempt)

    return StubTransport()


def make_requests(spark, count: int):
    return spark.range(count).selectExpr(
        "if(id % 2 = 0, 'TEMP', 'PRECIP') AS measure", "string(id) AS file_name"
    )


@pytest.mark.parametrize(
    "limit, n_cores, shares",
    [(20, 1, [20]), (20, 3, [7, 7, 6]), (20, 999, [5] * 4), (9, 8, [9])],
)
def test_concurrency_limit_is_fully_allocated(limit, n_cores, shares):
    assert [
        share.max_in_flight for share in FetchPolicy(limit).shares(n_cores)
    ] == shares


@pytest.mark.parametrize("requests_per_wave", [1000, 15])
def test_in_flight_requests_reach_but_never_exceed_limit(
    spark, tmp_path, requests_per_wave
):
    (marker_dir := tmp_path / "asked").mkdir()

    def respond_after_twenty_requests(request, attempt):
        (marker_dir / request["file_name"]).touch()
        deadline = time.monotonic() + 60
        while len(list(marker_dir.iterdir())) < 20 and time.monotonic() < deadline:
            time.sleep(0.01)
        time.sleep(0.05)
        return b""

    store = PayloadStore(spark, str(tmp_path / "store"))
    policy = FetchPolicy(requests_per_wave=requests_per_wave)
    fetch_missing(
        make_requests(spark, 150),
        store,
        make_stub_transport(respond_after_twenty_requests),
        policy,
    )
    intervals = collect_sorted_rows(store.attempts(), "started_at", "ended_at")
    assert (
        len(intervals) == 150
        and max(
            sum(start <= ts < end for start, end in intervals) for ts, _ in intervals
        )
        == 20
    )


@pytest.mark.parametrize(
    "n_requests, expected", [(11, [5, 6]), (48, [2] * 4 + [10] * 4)]
)
def test_requests_are_balanced_across_concurrent_waves(spark, n_requests, expected):
    wave_sizes = []
    policy = FetchPolicy(requests_per_wave=10)
    requests_df = make_requests(spark, n_requests)
    transport = make_stub_transport(lambda *args: b"")
    fetch_in_waves(
        requests_df,
        transport,
        lambda wave_df: wave_sizes.append(wave_df.count()),
        policy,
    )
    assert sorted(wave_sizes) == expected


def test_other_waves_are_committed_while_one_request_hangs(spark, tmp_path):
    def respond(request, attempt):
        deadline = time.monotonic() + 60
        while (
            request["file_name"] == "1"
            and len(list(tmp_path.glob("payloads/_commits/0*"))) < 9
        ):
            assert time.monotonic() < deadline
            time.sleep(0.01)
        return b""

    store = PayloadStore(spark, str(tmp_path))
    policy = FetchPolicy(attempts=1, requests_per_wave=10)
    outcomes_df = fetch_missing(
        make_requests(spark, 100), store, make_stub_transport(respond), policy
    )
    assert set(collect_sorted_rows(outcomes_df, "status")) == {("fetched",)}


def test_retry_backoff_releases_concurrency_slot(spark):
    transport = make_stub_transport(
        lambda request, attempt: PortalResponse(503 if attempt == 1 else 200, b"")
    )
    results_df = fetch_requests(
        make_requests(spark, 3), transport, FetchPolicy(1, first_wait_seconds=0.5)
    )
    attempts = collect_sorted_rows(
        results_df.selectExpr("inline(attempt_log)"), "started_at", "attempt"
    )
    assert [attempt for _, attempt in attempts] == [1, 1, 1, 2, 2, 2]
    assert (attempts[3][0] - attempts[0][0]).total_seconds() >= 0.5


def test_refetch_rows_read_per_request_do_not_grow_with_wave_count(spark, tmp_path):
    def measure_rows_per_request(n_files: int) -> float:
        name_exprs = (
            "'TEMP' AS folder",
            "concat('TEMP_', id, '_20220101_to_20220102.csv') AS file_name",
        )
        other_exprs = (
            "concat('TEMP/', file_name) AS path",
            "binary('') AS content",
            "localtimestamp() AS modified_at",
        )
        store = PayloadStore(
            spark,
            str(tmp_path / str(n_files)),
            spark.range(n_files).selectExpr(*name_exprs, *other_exprs),
        )
        rows_before = get_total_rows_read(spark)
        outcomes_df = refetch_incomplete(
            store,
            make_stub_transport(lambda *args: b""),
            FetchPolicy(requests_per_wave=20),
        )
        assert (
            outcomes_df.filter("action = 'kept' AND expected_hours = 48").count()
            == n_files
        )
        return (get_total_rows_read(spark) - rows_before) / n_files

    assert measure_rows_per_request(320) < 1.2 * measure_rows_per_request(40)


def test_refetch_reads_each_file_once_and_checks_completeness_without_shuffle(
    spark, tmp_path
):
    def build_export(site: int, hours: Sequence[int]) -> bytes:
        invalid_records = [
            f"9,0,2022-01-01,{site + 1}",
            f"9,23,2021-12-31,{site}",
            f"9,0,2022-01-02,{site}",
        ]
        invalid_records += [
            f"9,24,2021-12-31,{site}",
            f"9,-1,2022-01-02,{site}",
            f"n/a,0,2022-01-01,{site}",
            "",
        ]
        valid_records = [f"1.5,{hour},2022-01-01,{site}" for hour in hours]
        return "\n".join(
            ["value,start_hour,date,site", *invalid_records, *valid_records]
        ).encode()

    contents = [
        build_export(0, range(24)),
        build_export(1, [3, 3, 4]),
        build_export(2, []),
        b"\xff",
        None,
        build_export(5, range(1, 9)),
    ]
    files_df = spark.createDataFrame(
        list(enumerate(contents)), "site int, content binary"
    ).selectExpr(
        "'TEMP' AS folder",
        "concat('TEMP_', site, '_20220101_to_20220101.csv') AS file_name",
        "concat('TEMP/', file_name) AS path",
        "content",
        "localtimestamp() AS modified_at",
    )
    assert describe_shuffle_schemas(download_completeness(files_df)) == ""
    files_df, read_counter = with_read_counter(files_df)
    transport = make_stub_transport(
        lambda request, attempt: build_export(request["site"], range(1, 6))
    )
    outcomes_df = refetch_incomplete(
        PayloadStore(spark, str(tmp_path), files_df), transport
    )
    expected = [(0, 5, "replaced")] * 3 + [(2, 5, "replaced"), (8, 5, "kept")]
    assert collect_sorted_rows(
        outcomes_df, "old_hours", "new_hours", "action"
    ) == expected and read_counter.value == len(contents)


def test_micro_batch_rows_read_do_not_grow_with_history(spark, tmp_path):
    (tmp_path / "incidents.parquet").mkdir()
    output_dir = str(tmp_path / "output")
    unrelated_files_df = spark.sql("SELECT 'TEMP' AS folder, 'other.csv' AS file_name")

    def measure_rows_read(sites: Sequence[int]) -> int:
        rows = [
            (site, None, "8/14/21", "8/15/21", site, None, None, None) for site in sites
        ]
        odd_tables.write_rows(
            tmp_path / f"incidents.parquet/{sites[-1]}.parquet", "incidents", rows
        )
        rows_before = get_total_rows_read(spark)
        incidents_df = stream_table(spark, str(tmp_path), "incidents")
        download_requests(
            incidents_df,
            unrelated_files_df,
            output_dir,
            make_stub_transport(lambda *args: b"payload"),
        ).awaitTermination()
        return get_total_rows_read(spark) - rows_before

    baseline_rows, _, rows_with_history = map(
        measure_rows_read, [[*range(10)] * 2, range(3000), range(2990, 3010)]
    )
    assert 0 < rows_with_history <= 1.2 * baseline_rows
    outcomes_df = read_download_outcomes(spark, output_dir)
    assert (
        outcomes_df.count()
        == outcomes_df.select("file_name").distinct().count()
        == 3010
    )


def test_micro_batch_loads_only_its_payloads_exactly_once_across_restart(
    spark, tmp_path
):
    (tmp_path / "incidents.parquet").mkdir()
    output_dir, loaded_dir, reference_dir = (
        str(tmp_path / name) for name in ("output", "loaded", "apart")
    )
    unrelated_files_df = spark.sql("SELECT 'TEMP' AS folder, 'other.csv' AS file_name")
    other_batches_read = []

    def respond_once_per_site(request, attempt):
        (tmp_path / f"asked for {request['site']}").touch(exist_ok=False)
        return (
            f"site,date,start_hour,value\n{request['site']},2021-08-14,0,1.5\n".encode()
        )

    def load_batch(files_df, label):
        other_batches_read.append(
            {Path(file).parents[1].name for file in files_df.inputFiles()} - {label}
        )
        make_export_loader(spark, loaded_dir)(files_df, label)

    def process_incidents(*sites: int) -> None:
        rows = [
            (site, None, "8/14/21", "8/15/21", site, None, None, None) for site in sites
        ]
        odd_tables.write_rows(
            tmp_path / f"incidents.parquet/{len(other_batches_read)}.parquet",
            "incidents",
            rows,
        )
        incidents_df = stream_table(spark, str(tmp_path), "incidents")
        download_requests(
            incidents_df,
            unrelated_files_df,
            output_dir,
            make_stub_transport(respond_once_per_site),
            on_landed=load_batch,
        ).awaitTermination()

    process_incidents(1, 2)
    with stop_before_commit("loaded/records"):
        process_incidents(2, 3)
    process_incidents(1)
    ingest_exports(
        stream_landed_files(spark, output_dir), reference_dir
    ).awaitTermination()
    records_df = loaded_records(spark, loaded_dir).read()
    assert (
        collect_sorted_rows(records_df, "site") == [(1,), (2,), (3,)]
        and other_batches_read == [set()] * 4
    )
    assert collect_sorted_rows(records_df) == collect_sorted_rows(
        loaded_records(spark, reference_dir).read()
    )


def test_store_with_many_waves_opens_in_linear_time(spark, tmp_path, monkeypatch):
    batches = [Batch(wave, wave, "", f"batch-{wave}") for wave in range(50_000)] + [
        Batch(49_999, 2, "", "merged")
    ]
    monkeypatch.setattr(
        SharedPath, "child_names", lambda path: [batch.marker for batch in batches]
    )
    start_time = time.process_time()
    assert PayloadStore(spark, str(tmp_path)).log.batches == [*batches[:2], batches[-1]]
    assert time.process_time() - start_time < 20


def test_incremental_mirror_does_not_reread_existing_payloads(spark, tmp_path):
    def generate_payload(request, attempt=1):
        return random.Random(request["file_name"]).randbytes(50_000)

    def fetch_and_mirror(n_requests: int) -> tuple[int, int]:
        store = PayloadStore(spark, str(tmp_path / "store"))
        fetch_missing(
            make_requests(spark, n_requests),
            store,
            make_stub_transport(generate_payload),
        )
        # Disable vectored I/O because Spark omits it from the bytes-read metric.
        with session_setting(spark, "parquet.hadoop.vectored.io.enabled", "false"):
            bytes_before = get_total_bytes_read(spark)
            return (
                store.mirror(str(tmp_path / "files")),
                get_total_bytes_read(spark) - bytes_before,
            )

    n_initial, initial_bytes = fetch_and_mirror(200)
    (tmp_path / "files/TEMP/0").write_bytes(b"edited by hand")
    (n_incremental, incremental_bytes), (n_rerun, _) = fetch_and_mirror(
        204
    ), fetch_and_mirror(204)
    assert (n_initial, n_incremental, n_rerun) == (
        200,
        4,
        0,
    ) and incremental_bytes < initial_bytes / 10
    expected = {str(n): generate_payload({"file_name": str(n)}) for n in range(204)} | {
        "0": b"edited by hand"
    }
    assert {
        file.name: file.read_bytes() for file in tmp_path.glob("files/*/*")
    } == expected


def make_scripted_http_transport(
    *connection_responses: list[bytes],
) -> tuple[HttpTransport, list[list[bytes]]]:
    """Return a transport that replays the given raw responses, and a per-connection log of request paths and closes."""
    scripts = iter(connection_responses)
    request_logs = []

    class FakeSocket:
        def __init__(self):
            self.responses = iter(next(scripts))
            self.requests = []
            request_logs.append(self.requests)

        def sendall(self, request):
            self.requests.append(request.split(b" ")[1])

        def makefile(self, mode):
            return io.BytesIO(next(self.responses, b""))

        def close(self):
            self.requests.append(b"closed")

    class FakeConnection(http.client.HTTPConnection):
        def connect(self):
            self.sock = FakeSocket()

    transport = HttpTransport()
    transport.CONNECTIONS = {"http": FakeConnection}
    return transport, request_logs


def build_http_response(
    status: int,
    body: bytes = b"",
    header: str = "Server: test",
    length: int | None = None,
) -> bytes:
    return (
        f"HTTP/1.1 {status} X\r\n{header}\r\nContent-Length: {length or len(body)}\r\n\r\n".encode()
        + body
    )


def get(transport: HttpTransport, path: str) -> PortalResponse:
    return transport.get({"url": f"http://portal.example{path}"}, 1, timeout=60)


@pytest.fixture(autouse=True)
def no_proxy(monkeypatch):
    monkeypatch.setenv("no_proxy", "*")


def test_connection_is_reused_for_successes_errors_and_redirects():
    redirect = build_http_response(302, header="Location: /d")
    transport, request_logs = make_scripted_http_transport(
        [
            build_http_response(200, b"one"),
            build_http_response(503, b"busy"),
            redirect,
            build_http_response(200, b"two"),
        ]
    )
    assert [get(transport, path) for path in ("/a?x=1", "", "/c")] == [
        (200, b"one"),
        (503, b"busy"),
        (200, b"two"),
    ]
    transport.close()
    assert request_logs == [[b"/a?x=1", b"/", b"/c", b"/d", b"closed"]]


def test_stale_connection_reconnects_within_same_attempt():
    transport, request_logs = make_scripted_http_transport(
        [build_http_response(200, b"one")], [build_http_response(200, b"two")]
    )
    assert [get(transport, path).body for path in ("/a", "/b")] == [b"one", b"two"]
    assert request_logs == [[b"/a", b"/b", b"closed"], [b"/b"]]


def test_broken_connection_is_not_reused():
    transport, request_logs = make_scripted_http_transport(
        [build_http_response(200, b"cut", length=99)],
        [],
        [build_http_response(200, b"whole")],
    )
    for error in ("3 of 99 bytes", "without response"):
        with pytest.raises(ConnectionError, match=error):
            get(transport, "/a")
    assert get(transport, "/a").body == b"whole" and request_logs == [
        [b"/a", b"closed"],
        [b"/a", b"closed"],
        [b"/a"],
    ]


def test_redirect_to_local_file_is_rejected():
    transport, _ = make_scripted_http_transport(
        [build_http_response(302, header=f"Location: {Path(__file__).as_uri()}")]
    )
    with pytest.raises(ConnectionError, match="refusing a redirect"):
        get(transport, "/a")


def test_pickled_transport_excludes_idle_connections():
    transport, _ = make_scripted_http_transport([build_http_response(200)])
    get(transport, "/a")
    del transport.CONNECTIONS
    assert transport._idle and not pickle.loads(pickle.dumps(transport))._idle


@pytest.mark.parametrize("seconds_per_commit, is_joined", [(600, True), (0, False)])
def test_long_run_batches_fast_waves_into_fewer_commits(
    spark, seconds_per_commit, is_joined
):
    commits = []
    policy = FetchPolicy(requests_per_wave=2, seconds_per_commit=seconds_per_commit)
    requests_df = make_requests(spark, 64)
    transport = make_stub_transport(lambda *args: b"")
    fetch_in_waves(
        requests_df,
        transport,
        lambda waves_df: commits.append(collect_sorted_rows(waves_df, "file_name")),
        policy,
    )
    assert sorted(int(name) for commit in commits for (name,) in commit) == list(
        range(64)
    )
    assert (len(commits) < 32) == is_joined and max(map(len, commits[:16])) == 2


def test_long_refetch_uses_fewer_commits_than_waves(spark, tmp_path):
    name_exprs = (
        "'TEMP' AS folder",
        "concat('TEMP_', id, '_20220101_to_20220102.csv') AS file_name",
    )
    other_exprs = (
        "concat('TEMP/', file_name) AS path",
        "binary('') AS content",
        "localtimestamp() AS modified_at",
    )
    store = PayloadStore(
        spark, str(tmp_path), spark.range(32).selectExpr(*name_exprs, *other_exprs)
    )
    policy = FetchPolicy(requests_per_wave=1, seconds_per_commit=600)
    outcomes_df = refetch_incomplete(
        store, make_stub_transport(lambda *args: b""), policy
    )
    assert (
        outcomes_df.filter("action = 'kept'").count() == 32
        and store.refetches.n_changes < 32
    )


def test_single_refetch_wave_is_parsed_by_multiple_tasks(spark, tmp_path):
    name_exprs = (
        "'TEMP' AS folder",
        "concat('TEMP_', id, '_20220101_to_20220102.csv') AS file_name",
    )
    other_exprs = (
        "concat('TEMP/', file_name) AS path",
        "binary('') AS content",
        "localtimestamp() AS modified_at",
    )
    store = PayloadStore(
        spark, str(tmp_path), spark.range(40).selectExpr(*name_exprs, *other_exprs)
    )
    one_hour_transport = make_stub_transport(
        lambda request, _: b"site,date,start_hour,value\n%d,2022-01-01,0,1.5\n"
        % request["site"]
    )
    outcomes_df = refetch_incomplete(store, one_hour_transport)
    assert outcomes_df.filter("action = 'replaced' AND new_hours = 1").count() == 40
    assert (
        store.refetches.n_changes == 1 and len(store.refetches.read().inputFiles()) > 1
    )
