"""Fetch a table of requests through a transport, with a concurrency limit and retries.

Requests are sent in bounded batches called waves. Each wave runs as one multithreaded task that uses its share of the
concurrency limit, so the limit can be reached on any number of cores. Several waves run concurrently as separate jobs,
so a slow request only delays the commit of its own wave. To amortise the fixed job overhead in a long run with fast
responses, a job may process several consecutive waves and commit them together.
"""

from __future__ import annotations

import logging
import math
import threading
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, closing, nullcontext
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import partial
from queue import SimpleQueue
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, inline, lit, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sitecast.operators.manifest import FILE_KEY
from sitecast.operators.ordering import with_prefix_sum
from sitecast.sources.scratch import short_lived_folder
from sitecast.sources.transports import PortalResponse, Transport

log = logging.getLogger(__name__)

Request = dict[str, Any]

# Final statuses of a request, followed by the outcomes of a single attempt.
FETCHED = "fetched"
FAILED = "failed"
SKIPPED = "skipped"
OK = "ok"
HTTP_ERROR = "http_error"
TIMEOUT = "timeout"
NO_ANSWER = "no_answer"

RESULT_SCHEMA = (
    "measure string, file_name string, status string, attempts int, error string, content binary, attempt_log "
    "array<struct<attempt: int, outcome: string, http_status: int, started_at: timestamp, ended_at: timestamp>>"
)

# A task flushes its buffered payloads once they reach this many bytes.
_BYTES_PER_BATCH = 16 << 20

# Waves only run concurrently if each gets at least this many slots, so that one slow request cannot stall its wave.
_MIN_SLOTS_PER_TASK = 5

# Worker threads per concurrency slot. Threads without a slot are either backing off or waiting to acquire one.
_THREADS_PER_SLOT = 4

# Cap on waves per job, and the ramp-up rate: a job gets one wave per `_STORED_PER_WAVE` waves already committed.
_MAX_WAVES_PER_JOB = 16
_STORED_PER_WAVE = 8


@dataclass(frozen=True)
class FetchPolicy:
    """Concurrency, timeout and retry settings for portal requests. The retry backoff doubles after each attempt.

    Payloads are committed in waves of `requests_per_wave`, so an interruption only loses the waves in progress. If
    `seconds_per_commit` is set and recent timings show that several waves fit within it, they are committed together.
    """

    max_in_flight: int = 20
    attempts: int = 3
    timeout_seconds: float = 300.0
    first_wait_seconds: float = 1.0
    requests_per_wave: int = 1_000
    seconds_per_commit: float = 0.0

    def __post_init__(self) -> None:
        if (
            min(
                self.max_in_flight,
                self.attempts,
                self.timeout_seconds,
                self.requests_per_wave,
            )
            <= 0
        ):
            raise ValueError(
                "The request limit, the attempts, the timeout and the size of a wave must be positive"
            )

    def shares(self, max_concurrent_waves: int) -> list[FetchPolicy]:
        """Split this policy into at most `max_concurrent_waves` policies whose limits sum to `max_in_flight`."""
        n_shares = max(
            1, min(max_concurrent_waves, self.max_in_flight // _MIN_SLOTS_PER_TASK)
        )
        return [
            replace(self, max_in_flight=len(range(i, self.max_in_flight, n_shares)))
            for i in range(n_shares)
        ]


DEFAULT_POLICY = FetchPolicy(seconds_per_commit=10.0)


def fetch_in_waves(
    requests: DataFrame,
    transport: Transport,
    commit: Callable[[DataFrame], None],
    policy: FetchPolicy = DEFAULT_POLICY,
    carried: Sequence[str] = (),
) -> None:
    """Fetch requests in waves, calling `commit` with the `fetch_requests` result of one or more waves at a time.

    `commit` is called from multiple threads and must run exactly one action. Requests are staged once, partitioned by
    wave, so the cost of a wave does not depend on the number of waves. After a failure, waves in progress finish and
    no new ones start.
    """
    spark = requests.sparkSession
    n_requests = requests.count()
    n_waves = math.ceil(n_requests / policy.requests_per_wave)
    if n_waves == 1:
        commit(fetch_requests(requests, transport, policy, carried))
    if n_waves <= 1:
        return

    # Fill concurrent waves round-robin; otherwise the last wave would run alone at a fraction of the concurrency limit.
    policy_pool = policy.shares(min(n_waves, spark.sparkContext.defaultParallelism))
    parallelism = len(policy_pool)
    requests_per_round = len(policy_pool) * policy.requests_per_wave
    n_waves = n_requests // requests_per_round * parallelism + min(
        n_requests % requests_per_round, parallelism
    )
    indexed = with_prefix_sum(
        requests.withColumn("wave", lit(1)), FILE_KEY, "wave", "_index"
    )
    waves = indexed.withColumn(
        "wave",
        expr(
            f"(_index div {requests_per_round}) * {parallelism} + _index % {parallelism}"
        ),
    )
    prepared = _prepare_requests(waves.drop("_index"), transport, policy)
    with short_lived_folder(spark, "waves") as staging_dir:
        prepared.repartition("wave").write.parquet(
            f"{staging_dir}/requests", partitionBy="wave"
        )
        schema = prepared.drop("wave").schema

        def run_job(wave_ids: range) -> tuple[int, float]:
            start_time = time.monotonic()
            job_policy = policy_pool.pop()
            job_requests = spark.read.schema(schema).parquet(
                *(f"{staging_dir}/requests/wave={wave}" for wave in wave_ids)
            )
            commit(
                _fetch_in_one_task(
                    job_requests.coalesce(1), transport, job_policy, carried
                )
            )
            policy_pool.append(job_policy)
            return len(wave_ids), time.monotonic() - start_time

        def generate_jobs() -> Iterator[Callable[[], tuple[int, float]]]:
            next_wave = 0
            while next_wave < n_waves:
                waves_per_commit = int(policy.seconds_per_commit / seconds_per_wave)
                n_job_waves = max(
                    1,
                    min(
                        waves_per_commit,
                        n_committed // _STORED_PER_WAVE,
                        (n_waves - next_wave) // parallelism,
                    ),
                )
                wave_ids = range(
                    next_wave, next_wave + min(n_job_waves, _MAX_WAVES_PER_JOB)
                )
                next_wave = wave_ids.stop
                # Each job inherits its own copy of the caller's job group, so cancelling the caller cancels it too.
                yield partial(inheritable_thread_target(spark)(run_job), wave_ids)

        n_committed, seconds_per_wave = 0, math.inf
        for n_job_waves, seconds in _run_concurrently(generate_jobs(), parallelism):
            n_committed, seconds_per_wave = (
                n_committed + n_job_waves,
                seconds / n_job_waves,
            )
            log.info("%d of %d waves of requests are stored", n_committed, n_waves)


def fetch_requests(
    requests: DataFrame,
    transport: Transport,
    policy: FetchPolicy = DEFAULT_POLICY,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Fetch one wave of manifest rows, returning each request's status, attempts, and content or last error.

    The concurrency limit only holds with speculative execution disabled. Every action on the result resends the
    requests, so write it once and read it back. An optional `earlier_attempts` column continues the attempt numbering
    from previous runs. The `carried` columns are passed through to the result.
    """
    return _fetch_in_one_task(
        _prepare_requests(requests, transport, policy).repartition(1),
        transport,
        policy,
        carried,
    )


def _prepare_requests(
    requests: DataFrame, transport: Transport, policy: FetchPolicy
) -> DataFrame:
    if requests.sparkSession.conf.get("spark.speculation", "false").lower() == "true":
        log.warning(
            "Speculation is on, so a slow task's requests may be sent twice and exceed the request limit"
        )
    if "earlier_attempts" not in requests.columns:
        requests = requests.withColumn("earlier_attempts", lit(0))
    return transport.attach(requests, policy.attempts)


def _fetch_in_one_task(
    requests: DataFrame,
    transport: Transport,
    policy: FetchPolicy,
    carried: Sequence[str],
) -> DataFrame:
    schema = StructType(
        [
            *StructType.fromDDL(RESULT_SCHEMA),
            *(requests.schema[name] for name in carried),
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        semaphore = threading.Semaphore(policy.max_in_flight)

        def process_request(request: Request) -> Request:
            return fetch_one(request, transport, policy, semaphore) | {
                name: request[name] for name in carried
            }

        calls = (
            partial(process_request, request)
            for batch in batches
            for request in batch.to_pylist()
        )
        results, n_bytes = [], 0
        with closing(transport):
            for result in _run_concurrently(
                calls, _THREADS_PER_SLOT * policy.max_in_flight
            ):
                results.append(result)
                n_bytes += len(result["content"] or b"") + len(result["file_name"])
                if n_bytes >= _BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(results, arrow_schema)
                    results, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return requests.mapInArrow(fetch_partition, schema)


def _run_concurrently[T](
    calls: Iterable[Callable[[], T]], n_threads: int
) -> Iterator[T]:
    """Yield results in completion order. Calls are submitted only when a thread is free, and never after a failure."""
    with ThreadPoolExecutor(n_threads) as pool:
        completed, n_pending = SimpleQueue(), 0
        for call in calls:
            pool.submit(call).add_done_callback(completed.put)
            n_pending += 1
            while n_pending == n_threads or not completed.empty():
                n_pending -= 1
                yield completed.get().result()
        for _ in range(n_pending):
            yield completed.get().result()


def fetch_one(
    request: Request,
    transport: Transport,
    policy: FetchPolicy,
    limiter: AbstractContextManager = nullcontext(),
) -> Request:
    """Send one request, retrying until it succeeds or runs out of attempts. `limiter` is released during backoff."""
    attempt_log = []
    for attempt in range(1, policy.attempts + 1):
        if attempt > 1:
            transport.wait(policy.first_wait_seconds * 2 ** (attempt - 2))
        with limiter:
            started_at, attempt_no = (
                datetime.now(UTC),
                request["earlier_attempts"] + attempt,
            )
            outcome, response, error = _attempt_request(
                request, attempt_no, transport, policy.timeout_seconds
            )
            attempt_log.append(
                (
                    attempt_no,
                    outcome,
                    response and response.http_status,
                    started_at,
                    datetime.now(UTC),
                )
            )
        if outcome == OK:
            break
    result = (
        {"status": FETCHED, "content": response.body}
        if outcome == OK
        else {"status": FAILED, "content": None}
    )
    key = {name: request[name] for name in FILE_KEY}
    return (
        key | result | {"attempts": attempt, "error": error, "attempt_log": attempt_log}
    )


def _attempt_request(
    request: Request, attempt_no: int, transport: Transport, timeout: float
) -> tuple[str, PortalResponse | None, str | None]:
    """Make one attempt and return (outcome, response, error). Any transport exception counts as a failed attempt."""
    try:
        response = transport.get(request, attempt_no, timeout)
    except Exception as error:
        return (
            TIMEOUT if isinstance(error, TimeoutError) else NO_ANSWER,
            None,
            f"{type(error).__name__}: {error}",
        )
    response = (
        response
        if isinstance(response, PortalResponse)
        else PortalResponse(None, response)
    )
    if (response.http_status or 0) >= 400:
        return HTTP_ERROR, response, f"HTTP status {response.http_status}"
    return OK, response, None


def explode_attempts(results: DataFrame) -> DataFrame:
    """Explode stored results into one row per attempt, with its outcome, start and end times, and `n_bytes` stored."""
    attempts = results.select(*FILE_KEY, inline("attempt_log"), "n_bytes", "run")
    return attempts.withColumn("n_bytes", when(col("outcome") == OK, col("n_bytes")))


def summarise_fetch(
    manifest: DataFrame, outcomes: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Count each measure's manifest rows by status, including duplicates. Skipped requests count as succeeded."""
    all_measures = manifest.sparkSession.range(1).select(
        explode(lit(list(measures))).alias("measure")
    )
    request_counts = (
        manifest.groupBy(*FILE_KEY)
        .count()
        .join(outcomes.select(*FILE_KEY, "status"), FILE_KEY)
    )
    statuses_by_metric = {
        "total": (FETCHED, SKIPPED, FAILED),
        "succeeded": (FETCHED, SKIPPED),
        "skipped": (SKIPPED,),
        "failed": (FAILED,),
    }
    totals = [
        F.sum(when(col("status").isin(*statuses), col("count")).otherwise(0)).alias(
            name
        )
        for name, statuses in statuses_by_metric.items()
    ]
    return (
        request_counts.unionByName(all_measures, allowMissingColumns=True)
        .groupBy("measure")
        .agg(*totals)
    )
