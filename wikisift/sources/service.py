"""Web service client that sends a DataFrame of requests from the executors."""

import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from email.utils import parsedate_to_datetime
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from wikisift.session import ship_package

# Columns that ``fetch`` appends to each request row.
FETCH_RESULT_SCHEMA = pa.schema(
    {
        "attempts": pa.int32(),
        "status": pa.int32(),
        "body": pa.string(),
        "error": pa.string(),
        "fetched_at": pa.timestamp("us"),
    }
)

# Return responses to Spark in small batches, since bodies can be large.
_RESPONSES_PER_BATCH = 500


class Request(NamedTuple):
    """A single request attempt. ``row`` is the input row, for transports that need its keys."""

    url: str
    headers: Mapping[str, str]
    timeout: float
    attempt: int
    row: Mapping[str, Any]


class Response(NamedTuple):
    """An HTTP response. ``retry_after`` is the server-requested delay in seconds."""

    status: int
    body: str | None = None
    retry_after: float = 0.0


# Sends one request. Any exception it raises is treated as a transport error.
Transport = Callable[[Request], Response]


@dataclass(frozen=True)
class FetchPolicy:
    """Rate limit, timeout and retry settings.

    ``requests_per_second`` is a cluster-wide limit that includes retries and is divided evenly
    among ``connections`` tasks. ``None`` disables rate limiting. Retries use exponential backoff,
    starting at ``backoff`` seconds and doubling up to ``max_wait``. A longer ``Retry-After`` delay
    from the server takes precedence and is not capped.
    """

    user_agent: str
    timeout: float = 10.0
    max_attempts: int = 3
    backoff: float = 1.0
    max_wait: float = 60.0
    requests_per_second: float | None = 50.0
    connections: int = 8

    def __post_init__(self):
        if not self.user_agent.strip():
            raise ValueError("user_agent must tell the service who is asking")
        if self.max_attempts < 1 or self.connections < 1:
            raise ValueError("max_attempts and connections must be at least 1")
        if self.requests_per_second is not None and self.requests_per_second <= 0:
            raise ValueError(
                "requests_per_second must be positive, or None for no limit"
            )


class HttpTransport:
    """Transport that sends HTTP GET requests over one keep-alive session per task.

    ``session_factory`` returns a ``requests.Session``; pass one to add proxies or authentication.
    """

    def __init__(self, session_factory: Callable[[], Any] | None = None):
        if session_factory is None:
            import requests

            session_factory = requests.Session
        self._make_session = session_factory
        self._session = None

    def __call__(self, request: Request) -> Response:
        if self._session is None:
            self._session = self._make_session()
        response = self._session.get(
            request.url, headers=request.headers, timeout=request.timeout
        )
        body = response.content.decode(errors="replace")
        return Response(
            response.status_code,
            body,
            _parse_retry_after(response.headers.get("Retry-After", "")),
        )


def _parse_retry_after(retry_after: str) -> float:
    """Parse a ``Retry-After`` header (seconds or HTTP date) into a delay in seconds, or 0 if invalid."""
    if retry_after.strip().isdecimal():
        return float(retry_after)
    try:
        retry_at = parsedate_to_datetime(retry_after)
    except ValueError:
        return 0.0
    return max(
        retry_at.replace(tzinfo=retry_at.tzinfo or UTC).timestamp() - time.time(), 0.0
    )


class _RateLimitedClient:
    """Client that sends one task's requests sequentially, with rate limiting and retries."""

    def __init__(self, transport: Transport, policy: FetchPolicy):
        self._transport, self._policy = transport, policy
        self._headers = {"User-Agent": policy.user_agent}
        rate = policy.requests_per_second
        self._spacing = policy.connections / rate if rate else 0.0
        self._next_turn = 0.0

    def outcome(self, row: Mapping[str, Any]) -> tuple:
        policy = self._policy
        for attempt in range(1, policy.max_attempts + 1):
            self._wait_for_turn()
            request = Request(row["url"], self._headers, policy.timeout, attempt, row)
            try:
                status, body, retry_after = self._transport(request)
                error = None if status == 200 else f"HTTP {status}"
            except Exception as exc:
                status, body, retry_after = None, None, 0.0
                error = f"{type(exc).__name__}: {exc}"
            if status is not None and status != 429 and status < 500:
                break
            backoff = (
                policy.backoff * 2 ** (attempt - 1)
                if attempt < policy.max_attempts
                else 0.0
            )
            delay = max(retry_after, min(backoff, policy.max_wait))
            self._next_turn = max(self._next_turn, time.monotonic() + delay)
        fetched_at = datetime.now(UTC).replace(tzinfo=None)
        return attempt, status, body if status == 200 else None, error, fetched_at

    def _wait_for_turn(self) -> None:
        if (delay := self._next_turn - time.monotonic()) > 0:
            time.sleep(delay)
        self._next_turn = time.monotonic() + self._spacing


def request_sort_key() -> Column:
    """Return the crawl sort key: the CRC32 of ``url`` (below 2^32), which interleaves endpoints evenly."""
    return F.crc32(F.coalesce("url", F.lit("")))


def fetch(
    requests_df: DataFrame, transport: Transport, policy: FetchPolicy
) -> DataFrame:
    """Fetch each row's ``url`` and append attempts, status, body, error and fetched_at columns.

    Transport errors, 429 and 5xx are retried. A request that ultimately fails has an ``error``
    and a null ``body``; it never fails the job. The result is lazy and every action resends the
    requests, so write it to storage before use, as the jobs in ``wikisift.jobs.crawl`` do.
    Each task sends requests in ``request_sort_key`` order, so a replay transport can read sorted
    recorded responses sequentially.
    """

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = _RateLimitedClient(transport, policy)
        for batch in batches:
            for start in range(0, batch.num_rows, _RESPONSES_PER_BATCH):
                sub_batch = batch.slice(start, _RESPONSES_PER_BATCH)
                values = zip(*(client.outcome(row) for row in sub_batch.to_pylist()))
                result_cols = [
                    pa.array(column, dtype)
                    for column, dtype in zip(values, FETCH_RESULT_SCHEMA.types)
                ]
                yield pa.record_batch(
                    sub_batch.columns + result_cols,
                    sub_batch.schema.names + FETCH_RESULT_SCHEMA.names,
                )

    ship_package(requests_df.sparkSession)
    result_schema = from_arrow_schema(FETCH_RESULT_SCHEMA, prefer_timestamp_ntz=True)
    output_schema = StructType(requests_df.schema.fields + result_schema.fields)
    partitioned_df = requests_df.repartition(
        policy.connections, "url"
    ).sortWithinPartitions(request_sort_key())
    return partitioned_df.mapInArrow(fetch_partition, output_schema)
