"""Transports for fetching export payloads. Download jobs accept one of these or a custom implementation."""

from __future__ import annotations

import http.client
import time
import urllib.request
from collections import defaultdict
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any, NamedTuple
from urllib.error import HTTPError
from urllib.parse import SplitResult, urljoin, urlsplit

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, collect_list, row_number, sort_array, struct

from sitecast.operators.joins import fixed_row_bytes, join_lookup

_HEADERS = {"User-Agent": "sitecast"}


class PortalResponse(NamedTuple):
    """A response from the portal. A status of 400 or above indicates failure."""

    http_status: int | None
    body: bytes


class Transport:
    """Base class for transports. Subclasses must override `get`.

    Each task shares its own copy across its threads and closes it when done. A retried task resends its requests.
    """

    def attach(self, requests: DataFrame, attempts: int) -> DataFrame:
        """Add any columns to `requests` that `get` needs for up to `attempts` attempts per request."""
        return requests

    def get(
        self, request: Mapping[str, Any], attempt: int, timeout: float
    ) -> PortalResponse | bytes:
        """Return the response, or just its payload, for a manifest row. `attempt` is 1-based and counts across runs.

        Raise `TimeoutError` on timeout, and any other exception if there is no response.
        """
        raise NotImplementedError

    def wait(self, seconds: float) -> None:
        """Back off before the next attempt."""
        time.sleep(seconds)

    def close(self) -> None:
        """Release any resources held between requests."""


class HttpTransport(Transport):
    """Fetches each URL over the network, following redirects. The timeout applies to the entire response.

    Connections are pooled, so the number per host never exceeds the peak number of concurrent requests. Non-HTTP(S)
    schemes and proxied hosts fall back to `urllib`, which opens a new connection per request.
    """

    CHUNK_BYTES = 1 << 16
    MAX_REDIRECTS = 10
    REDIRECT_STATUSES = (301, 302, 303, 307, 308)
    CONNECTIONS = {
        "http": http.client.HTTPConnection,
        "https": http.client.HTTPSConnection,
    }

    def __init__(self):
        self._idle: dict[tuple[str, str], list[http.client.HTTPConnection]] = (
            defaultdict(list)
        )

    def __getstate__(self) -> dict:
        """Exclude pooled connections from the pickled state."""
        return vars(self) | {"_idle": defaultdict(list)}

    def get(
        self, request: Mapping[str, Any], attempt: int, timeout: float
    ) -> PortalResponse:
        url = request["url"]
        deadline = time.monotonic() + timeout
        for _ in range(self.MAX_REDIRECTS + 1):
            with self._open(url, timeout) as response:
                portal_response = PortalResponse(
                    response.status, self._read(response, deadline)
                )
            if (
                portal_response.http_status not in self.REDIRECT_STATUSES
                or "Location" not in response.headers
            ):
                return portal_response
            url = urljoin(url, response.headers["Location"])
            if urlsplit(url).scheme not in self.CONNECTIONS:
                raise ConnectionError(f"refusing a redirect to {url}")
        raise ConnectionError("too many redirects")

    def close(self) -> None:
        for connections in self._idle.values():
            while connections:
                connections.pop().close()

    def _open(self, url: str, timeout: float):
        url_parts = urlsplit(url)
        is_direct = (
            url_parts.scheme not in urllib.request.getproxies()
            or urllib.request.proxy_bypass(url_parts.netloc)
        )
        if url_parts.scheme in self.CONNECTIONS and is_direct:
            return self._open_pooled(url_parts, timeout)
        try:
            return urllib.request.urlopen(url, timeout=timeout)
        except HTTPError as response:
            return response

    @contextmanager
    def _open_pooled(
        self, url_parts: SplitResult, timeout: float
    ) -> Iterator[http.client.HTTPResponse]:
        """Yield a response from a pooled or new connection, which returns to the pool only after a successful read."""
        pool = self._idle[url_parts.scheme, url_parts.netloc]
        try:
            connection = pool.pop()
        except IndexError:
            connection = self.CONNECTIONS[url_parts.scheme](
                url_parts.netloc, timeout=timeout
            )

        def send_request() -> http.client.HTTPResponse:
            connection.request(
                "GET",
                f"{url_parts.path or '/'}?{url_parts.query}".removesuffix("?"),
                headers=_HEADERS,
            )
            return connection.getresponse()

        try:
            is_reused = connection.sock is not None
            try:
                response = send_request()
            except ConnectionError:
                # Servers close idle connections without notice, so reconnect instead of failing the request.
                if not is_reused:
                    raise
                connection.close()
                response = send_request()
            with response:
                yield response
        except BaseException:
            connection.close()
            raise
        pool.append(connection)

    def _read(self, response: http.client.HTTPResponse, deadline: float) -> bytes:
        payload = bytearray()
        while chunk := response.read1(self.CHUNK_BYTES):
            payload += chunk
            if time.monotonic() > deadline:
                raise TimeoutError("no full answer in time")
        content_length = response.headers.get("Content-Length")
        if content_length is not None and int(content_length) != len(payload):
            raise ConnectionError(f"got {len(payload)} of {content_length} bytes")
        return bytes(payload)


class ReplayTransport(Transport):
    """Replays a table of recorded portal responses: the nth attempt at a request returns its nth response.

    Responses are distributed to tasks through a join, so the table can be arbitrarily large.
    """

    REQUEST_KEY = ("param", "site", "start_date", "end_date")

    def __init__(self, responses: DataFrame):
        self.responses = responses

    def __getstate__(self) -> dict:
        """Exclude the DataFrame from the pickled state. Tasks only need the responses joined to their requests."""
        return {}

    def attach(self, requests: DataFrame, attempts: int) -> DataFrame:
        params, max_prior_attempts, n_requests = requests.selectExpr(
            "collect_set(param)", "max(earlier_attempts)", "count(*)"
        ).first()
        recorded_df = self.responses.filter(col("param").isin(params))
        keys_df = requests.select(*self.REQUEST_KEY)
        lookup_bytes = n_requests * (
            fixed_row_bytes(keys_df)
            + max((len(param.encode()) for param in params), default=0)
        )
        attempt_number = row_number().over(
            Window.partitionBy(*self.REQUEST_KEY).orderBy("response_id")
        )
        responses_df = (
            join_lookup(
                recorded_df, keys_df, self.REQUEST_KEY, "left_semi", lookup_bytes
            )
            .withColumn("turn", attempt_number)
            .filter(col("turn") <= (max_prior_attempts or 0) + attempts)
            .groupBy(*self.REQUEST_KEY)
            .agg(
                sort_array(
                    collect_list(struct("turn", "http_status", "elapsed_ms", "body"))
                ).alias("answers")
            )
        )
        # Bodies are far larger than their compressed size suggests, so they must never be broadcast.
        return requests.join(responses_df.hint("merge"), list(self.REQUEST_KEY), "left")

    def get(
        self, request: Mapping[str, Any], attempt: int, timeout: float
    ) -> PortalResponse:
        responses = request["answers"] or []
        if attempt > len(responses):
            raise ConnectionError("no answer")
        response = responses[attempt - 1]
        if response["elapsed_ms"] > timeout * 1000:
            raise TimeoutError(f"no full answer within {timeout:g} s")
        if response["http_status"] is None:
            raise ConnectionError("the connection broke")
        return PortalResponse(response["http_status"], response["body"] or b"")

    def wait(self, seconds: float) -> None:
        """Do nothing, since replayed responses need no backoff."""
