"""Clients for the API that returns pollution, weather or place names for a coordinate.

`HttpProvider` calls the API from the executors; `RecordedProvider` replays previously recorded calls.
"""

import json
import math
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import NamedTuple, Protocol
from urllib.parse import quote_plus

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, struct

from hazeline.schemas import RESPONSE_SCHEMA
from hazeline.sources.tables import read_table

POINT_KEY = ["sweep_id", "point_no"]

# Endpoint paths, relative to the provider's base URL.
ENDPOINT_PATHS = {
    "pollution": "/data/2.5/air_pollution",
    "weather": "/data/2.5/weather",
    "geocode": "/geo/1.0/reverse",
}


class Response(NamedTuple):
    """An API call result matching `schemas.RESPONSE_SCHEMA`. `http_status` is None if no response was received."""

    requested_at: datetime
    ended_at: datetime
    http_status: int | None
    body: str | None
    error_text: str | None


_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_RESPONSE_TYPE = pa.struct(
    zip(
        Response._fields,
        (_TIMESTAMP_TYPE, _TIMESTAMP_TYPE, pa.int32(), pa.string(), pa.string()),
    )
)


class Provider(Protocol):
    @property
    def calls_per_second(self) -> float:
        """The provider's rate limit."""

    def call(self, points_df: DataFrame, endpoints: Sequence[str]) -> DataFrame:
        """Add a `Response` struct column named after each endpoint. Requires sweep_id, point_no, lat and lon.

        Makes one request per point and endpoint, without retries. After a failure, the point's remaining endpoints
        may be skipped. Failures are recorded in the response and never fail the job.
        """


@dataclass(frozen=True)
class RecordedProvider:
    """Replays responses from one call table per endpoint. Unrecorded calls return an error response."""

    calls: Mapping[str, DataFrame]
    calls_per_second: float = math.inf

    def call(self, points_df: DataFrame, endpoints: Sequence[str]) -> DataFrame:
        for endpoint in endpoints:
            # Repartition by the join key first so that deduplication and the join share a single sort.
            recorded_df = self.calls[endpoint].select(*POINT_KEY, *Response._fields)
            recorded_df = recorded_df.repartition(*POINT_KEY).dropDuplicates(POINT_KEY)
            # Force a sort-merge join: bodies compress so well that the table can wrongly look small enough to broadcast.
            points_df = (
                points_df.join(recorded_df.hint("merge"), POINT_KEY, "left")
                .withColumn(
                    "error_text",
                    expr("IF(requested_at IS NULL, 'call not on record', error_text)"),
                )
                .select(*points_df.columns, struct(*Response._fields).alias(endpoint))
            )
        return points_df

    def points(self, endpoint: str) -> DataFrame:
        """Return the distinct points recorded for an endpoint."""
        return (
            self.calls[endpoint]
            .select(*POINT_KEY, "lat", "lon")
            .dropDuplicates(POINT_KEY)
        )


def load_recorded_provider(
    spark: SparkSession, data_dir: str, *endpoints: str
) -> RecordedProvider:
    """Create a provider that replays the `<endpoint>_calls` tables in `data_dir`."""
    return RecordedProvider(
        {name: read_table(spark, data_dir, f"{name}_calls") for name in endpoints}
    )


def _create_requests_session() -> AbstractContextManager:
    try:
        import requests
    except ImportError as error:
        raise ImportError(
            "Calling the live provider needs the requests package on every executor"
        ) from error
    return requests.Session()


@dataclass(frozen=True)
class HttpProvider:
    """Calls the live API from `workers` tasks that split the `calls_per_second` rate limit equally.

    A point's endpoints are called consecutively so that its pollution and weather data align in time. On throttling,
    a server error or no response, a task backs off for `pause_seconds`, or for the server's Retry-After duration,
    then continues with its next point. Keep speculative execution disabled: a speculative task would use an extra
    share of the rate limit. `open_session` creates each task's `requests.Session`; override it to configure a proxy
    or certificates.
    """

    base_url: str
    api_key: str = field(repr=False)
    calls_per_second: float = 1.0
    workers: int = 8
    timeout_seconds: float = 10.0
    pause_seconds: float = 30.0
    open_session: Callable[[], AbstractContextManager] = _create_requests_session

    def __post_init__(self) -> None:
        if not self.api_key or self.calls_per_second <= 0 or self.workers < 1:
            raise ValueError(
                "A provider needs an API key, a positive rate and at least one worker"
            )

    def call(self, points_df: DataFrame, endpoints: Sequence[str]) -> DataFrame:
        urls = [
            self.base_url.rstrip("/") + ENDPOINT_PATHS[endpoint]
            for endpoint in endpoints
        ]

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with self.open_session() as session:
                client = _RateLimitedClient(self, session)
                for batch in batches:
                    coordinates = zip(
                        batch["lat"].to_pylist(), batch["lon"].to_pylist()
                    )
                    results = [client.visit(urls, lat, lon) for lat, lon in coordinates]
                    for endpoint, url in zip(endpoints, urls):
                        responses = pa.array(
                            [result.get(url) for result in results], _RESPONSE_TYPE
                        )
                        batch = batch.append_column(endpoint, responses)
                    yield batch

        template_df = points_df.withColumns(
            dict.fromkeys(endpoints, lit(None).cast(f"struct<{RESPONSE_SCHEMA}>"))
        )
        return points_df.repartition(self.workers, *POINT_KEY).mapInArrow(
            fetch_partition, template_df.schema
        )


class _RateLimitedClient:
    """An HTTP client that enforces one task's share of the rate limit."""

    def __init__(self, provider: HttpProvider, session) -> None:
        self._provider = provider
        self._session = session
        self._interval = provider.workers / provider.calls_per_second
        self._next_turn = time.monotonic() + self._interval

    def visit(self, urls: Sequence[str], lat: float, lon: float) -> dict[str, Response]:
        """Request each URL for a point, stopping after the first failure, and return the responses by URL."""
        responses = {}
        for url in urls:
            responses[url] = self._get(
                url, {"lat": lat, "lon": lon, "APPID": self._provider.api_key}
            )
            if responses[url].error_text:
                break
        return responses

    def _hold(self, seconds: float) -> None:
        self._next_turn = max(self._next_turn, time.monotonic() + seconds)

    def _get(self, url: str, params: dict) -> Response:
        if (wait_seconds := self._next_turn - time.monotonic()) > 0:
            time.sleep(wait_seconds)
        requested_at = datetime.now(UTC)
        self._hold(self._interval)
        try:
            http_response = self._session.get(
                url, params=params, timeout=self._provider.timeout_seconds
            )
        except OSError as error:
            self._hold(self._provider.pause_seconds)
            api_key = self._provider.api_key
            redacted_error = (
                str(error).replace(api_key, "***").replace(quote_plus(api_key), "***")
            )
            return Response(
                requested_at,
                datetime.now(UTC),
                None,
                None,
                f"{type(error).__name__}: {redacted_error}",
            )
        status = http_response.status_code
        if status == 429 or status >= 500:
            retry_after = http_response.headers.get("Retry-After", "")
            self._hold(
                float(retry_after)
                if retry_after.isdecimal()
                else self._provider.pause_seconds
            )
        body = http_response.content.decode(errors="replace") if status == 200 else None
        return Response(
            requested_at,
            datetime.now(UTC),
            status,
            body,
            _format_http_error(url, status, body),
        )


def _format_http_error(url: str, status: int, body: str | None) -> str | None:
    if body is None:
        return f"status {status} from {url}" if 400 <= status <= 599 else None
    try:
        json.loads(body)
    except (ValueError, RecursionError):
        return f"no JSON from {url}"
    return None
