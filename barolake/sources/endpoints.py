"""Weather API client that runs on the executors, with one request per location.

Every call produces a row with the raw response body. Live responses are not reproducible,
so jobs persist these rows first and parse the stored copy.
"""

import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, date, datetime
from http.client import HTTPException
from time import sleep
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    date_add,
    explode,
    format_string,
    least,
    lit,
    make_dt_interval,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from barolake import schemas
from barolake.functions.geo import has_valid_coordinates
from barolake.functions.times import validate_period
from barolake.session import register_module_by_value

register_module_by_value(__name__)

# Takes a request row (including ``url`` and ``attempt``) and a timeout; returns (status, body).
Transport = Callable[[Mapping, float], tuple[int, str | None]]

NO_POSITION_ERROR = "the location has no real coordinates"
_MAX_WAIT_SECONDS = 10.0
_DAYS_PER_REQUEST = 366


def http_get(request: Mapping, timeout_seconds: float) -> tuple[int, str]:
    """Default transport. Return any HTTP status with its body; raise ``OSError`` on no response."""
    try:
        response = urllib.request.urlopen(request["url"], timeout=timeout_seconds)
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        return response.status, response.read().decode("utf-8", errors="replace")


@dataclass(frozen=True)
class Endpoint:
    """An API URL with timeout and retry settings. Maximum concurrency is ``tasks * threads``."""

    url: str
    timeout_seconds: float
    attempts: int
    first_wait_seconds: float = 1.0
    tasks: int = 8
    threads: int = 8
    transport: Transport = http_get

    @classmethod
    def live(cls, url: str, **overrides) -> Self:
        """Create an endpoint with a short timeout and retries for small, time-sensitive data."""
        return cls(url, **{"timeout_seconds": 15, "attempts": 3, **overrides})

    @classmethod
    def archive(cls, url: str, **overrides) -> Self:
        """Create an endpoint with a long timeout and no retries for large, non-urgent backfills."""
        return cls(url, **{"timeout_seconds": 60, "attempts": 1, **overrides})

    def call(self, request: Mapping) -> list[dict]:
        """Send a request, retrying with exponential backoff. Return one record per attempt.

        A request with a null ``url`` is not sent and produces a single error record.
        """
        if request["url"] is None:
            return [
                _build_response_record(
                    {**request, "attempt": 1}, None, NO_POSITION_ERROR, None
                )
            ]
        records = []
        for attempt in range(1, self.attempts + 1):
            if attempt > 1:
                sleep(
                    min(self.first_wait_seconds * 2 ** (attempt - 2), _MAX_WAIT_SECONDS)
                )
            records.append(self._attempt({**request, "attempt": attempt}))
            if records[-1]["error_text"] is None:
                break
        return records

    def _attempt(self, request: Mapping) -> dict:
        try:
            status, body = self.transport(request, self.timeout_seconds)
            error = None if status == 200 else f"HTTP status {status}"
        except (OSError, HTTPException) as exc:
            status, body, error = None, None, f"{type(exc).__name__}: {exc}"
        return _build_response_record(request, status, error, body)


def poll_current(
    locations: DataFrame, endpoint: Endpoint, poll_id: Column | int
) -> DataFrame:
    """Poll current conditions once for every location, continuing past individual failures.

    Return one row per location and attempt. A location with invalid coordinates gets an error row.
    """
    requests_df = locations.withColumns(
        {"poll_id": lit(poll_id).cast("long"), "url": _build_url(endpoint, "current")}
    )
    responses_df = _execute_requests(
        requests_df, endpoint, ["poll_id", "location_id"], stop_on_error=False
    )
    with_ids_df = responses_df.withColumn(
        "response_id", _call_id("poll_id", "location_id", "attempt")
    )
    return with_ids_df.select(*schemas.CURRENT_RESPONSE.names)


def fetch_archive(
    locations: DataFrame,
    endpoint: Endpoint,
    start: date,
    end: date,
    stop_on_error: bool = True,
) -> DataFrame:
    """Fetch every location's hourly history in one-year chunks. See ``fetch_periods``."""
    validate_period(start, end)
    step = make_dt_interval(lit(_DAYS_PER_REQUEST))
    chunk_start = explode(sequence(lit(start), lit(end), step))
    chunk_end = least(date_add("start_date", _DAYS_PER_REQUEST - 1), lit(end))
    periods_df = locations.withColumn("start_date", chunk_start).withColumn(
        "end_date", chunk_end
    )
    return fetch_periods(periods_df, endpoint, stop_on_error)


def fetch_periods(
    periods: DataFrame, endpoint: Endpoint, stop_on_error: bool = True
) -> DataFrame:
    """Send one request per input row, each a location with a ``start_date`` and an ``end_date``.

    Any error, including invalid coordinates, fails the job with a message naming the location.
    If ``stop_on_error`` is False, each error is recorded in its response row instead.
    """
    key_columns = ["location_id", "start_date", "end_date"]
    requests_df = periods.withColumn(
        "url", _build_url(endpoint, "hourly", "start_date", "end_date")
    )
    return (
        _execute_requests(requests_df, endpoint, key_columns, stop_on_error)
        .withColumn("request_id", _call_id(*key_columns, "collected_at"))
        .select(*schemas.ARCHIVE_RESPONSE.names)
    )


def _build_response_record(
    request: Mapping, status: int | None, error: str | None, body: str | None
) -> dict:
    response_fields = {"http_status": status, "error_text": error, "body": body}
    return {**request, **response_fields, "collected_at": datetime.now(UTC)}


def _call_id(*columns: str) -> Column:
    return shiftrightunsigned(xxhash64(*columns), 1)


def _build_url(endpoint: Endpoint, section: str, *param_columns: str) -> Column:
    separator = "&" if "?" in endpoint.url else "?"
    url = concat_ws(
        "&",
        lit(
            f"{endpoint.url}{separator}{section}={','.join(schemas.RESPONSE_FIELDS)}&timezone=UTC"
        ),
        format_string("latitude=%.6f&longitude=%.6f", "latitude", "longitude"),
        *[concat(lit(f"{name}="), col(name).cast("string")) for name in param_columns],
    )
    return when(has_valid_coordinates(), url)


def _execute_requests(
    requests_df: DataFrame, endpoint: Endpoint, kept: list[str], stop_on_error: bool
) -> DataFrame:
    schema = schemas.schema_of(
        schemas.select_fields(requests_df.schema, *kept),
        schemas.CALL_OUTCOME,
        attempt=schemas.INT,
    )
    arrow_schema = to_arrow_schema(schema)
    # Response bodies can be large, so each task buffers only a few per thread.
    chunk_size = 16 * endpoint.threads

    def send_request(request: Mapping) -> list[dict]:
        attempts = endpoint.call(request)
        if stop_on_error and (error := attempts[-1]["error_text"]):
            raise OSError(
                f"{request['name']!r}, location {request['location_id']}: {error}"
            )
        return attempts

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(endpoint.threads) as pool:
            for batch in batches:
                for offset in range(0, len(batch), chunk_size):
                    results = pool.map(
                        send_request, batch.slice(offset, chunk_size).to_pylist()
                    )
                    rows = [attempt for attempts in results for attempt in attempts]
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return requests_df.repartition(endpoint.tasks).mapInArrow(fetch_partition, schema)
