"""Tests for weather API calls. The transport is stubbed, so no network access is needed."""

import io
import urllib.error
from datetime import date
from urllib.parse import parse_qsl, urlsplit

import pytest

from barolake import schemas
from barolake.plans.backfill import download_history
from barolake.sources import endpoints
from barolake.sources.endpoints import Endpoint, fetch_archive, http_get, poll_current
from barolake.sources.table import Table
from barolake.streaming.ingest import start_polling
from barolake.streaming.runner import AVAILABLE_NOW
from tests.building import (
    TODAY,
    add_parquet_file,
    list_data_files,
    create_df,
    make_location,
)
from tests.comparing import collect_sorted_rows

URL = "https://weather.invalid/v1"
LOCATIONS = [
    make_location(1, "a", -23.5, 0.00001),
    make_location(2, "b"),
    make_location(3, "c"),
]


def fake_service():
    """Return a transport that echoes the request URL.

    Location 2 fails until its third attempt, and location 3 always times out.
    """

    def fake_transport(request, timeout_seconds):
        if request["location_id"] == 3:
            raise TimeoutError(f"no answer in {timeout_seconds} seconds")
        if request["location_id"] == 2 and request["attempt"] < 3:
            return 503, "busy"
        return 200, request["url"]

    return fake_transport


def parse_query_params(url):
    return dict(parse_qsl(urlsplit(url).query))


def test_poll_retries_and_records_every_attempt(spark):
    endpoint = Endpoint.live(URL, transport=fake_service(), first_wait_seconds=0)
    invalid_locations = [make_location(4, None), make_location(5, "e", 999.0)]
    responses_df = poll_current(
        create_df(spark, schemas.LOCATION, LOCATIONS + invalid_locations),
        endpoint,
        poll_id=7,
    )
    timeout_error = "TimeoutError: no answer in 15 seconds"
    assert collect_sorted_rows(
        responses_df, "location_id", "attempt", "http_status", "error_text"
    ) == [
        (1, 1, 200, None),
        (2, 1, 503, "HTTP status 503"),
        (2, 2, 503, "HTTP status 503"),
        (2, 3, 200, None),
        *[(3, attempt, None, timeout_error) for attempt in (1, 2, 3)],
        (4, 1, 200, None),
        (5, 1, None, endpoints.NO_POSITION_ERROR),
    ]
    assert parse_query_params(responses_df.filter("location_id = 1").first().body) == {
        "latitude": "-23.500000",
        "longitude": "0.000010",
        "current": ",".join(schemas.RESPONSE_FIELDS),
        "timezone": "UTC",
    }


def test_exponential_backoff_is_capped_at_ten_seconds(monkeypatch):
    delays = []
    monkeypatch.setattr(endpoints, "sleep", delays.append)
    Endpoint.live(URL, transport=fake_service(), attempts=7).call(
        {"location_id": 3, "url": URL}
    )
    assert delays == [1, 2, 4, 8, 10, 10]


def test_default_transport_returns_status_and_body_on_http_error(monkeypatch):
    def raise_http_error(url, timeout):
        raise urllib.error.HTTPError(
            url, 429, "", {}, io.BytesIO(f"wait {timeout}".encode())
        )

    monkeypatch.setattr("urllib.request.urlopen", raise_http_error)
    assert http_get({"url": URL}, 15) == (429, "wait 15")


def test_polling_stream_appends_one_poll_per_run(spark, lake):
    locations_df = create_df(spark, schemas.LOCATION, LOCATIONS[:1])
    endpoint = Endpoint.live(URL, transport=fake_service())
    for _ in range(2):
        start_polling(
            locations_df,
            endpoint,
            lake.current_responses,
            lake.checkpoint("poll"),
            AVAILABLE_NOW,
        ).awaitTermination()
    responses_df = Table(spark, lake.current_responses, schemas.CURRENT_RESPONSE).read()
    first, second = collect_sorted_rows(responses_df, "poll_id", "response_id")
    assert first[0] < second[0] and first[1] != second[1]


def test_long_date_range_is_split_into_yearly_requests(spark):
    endpoint = Endpoint.archive(f"{URL}?model=best", transport=fake_service())
    locations_df = create_df(spark, schemas.LOCATION, LOCATIONS[:1])
    responses_df = fetch_archive(
        locations_df, endpoint, date(2024, 1, 1), date(2025, 3, 1)
    )
    request_params = [
        parse_query_params(url) for (url,) in collect_sorted_rows(responses_df, "body")
    ]
    assert [
        (params["start_date"], params["end_date"]) for params in request_params
    ] == [
        ("2024-01-01", "2024-12-31"),
        ("2025-01-01", "2025-03-01"),
    ]
    assert (
        request_params[0]["hourly"] == ",".join(schemas.RESPONSE_FIELDS)
        and request_params[0]["model"] == "best"
    )


def test_download_aborts_on_error_and_writes_nothing(spark, lake):
    add_parquet_file(lake.locations, schemas.LOCATION, [LOCATIONS[0], LOCATIONS[2]])
    endpoint = Endpoint.archive(URL, transport=fake_service())
    with pytest.raises(
        Exception, match="location 3: TimeoutError: no answer in 60 seconds"
    ):
        download_history(
            spark, lake.locations, endpoint, lake.archive_responses, TODAY, TODAY
        )
    assert not list_data_files(lake.archive_responses)


def test_missing_coordinates_raise_or_record_error(spark):
    locations_df = create_df(
        spark, schemas.LOCATION, [LOCATIONS[0], make_location(5, "nowhere", None)]
    )
    args = locations_df, Endpoint.archive(URL, transport=fake_service()), TODAY, TODAY
    with pytest.raises(
        Exception, match=f"'nowhere', location 5: {endpoints.NO_POSITION_ERROR}"
    ):
        fetch_archive(*args).collect()
    responses_df = fetch_archive(*args, stop_on_error=False)
    assert collect_sorted_rows(responses_df, "location_id", "error_text") == [
        (1, None),
        (5, endpoints.NO_POSITION_ERROR),
    ]
