"""Tests for transforming live API responses into Silver rows."""

import json
from datetime import UTC, date, datetime

from pyspark.sql.functions import col

from barolake import schemas
from barolake.functions.times import parse_timestamp
from barolake.operators import events
from tests.building import (
    utc_time,
    create_df,
    landed,
    make_current_response,
    make_location,
    message,
    payload,
    expected_event_id,
)
from tests.comparing import collect_sorted_rows

EVENING = "2026-09-02T18:00"


def build_events_df(spark, *responses):
    locations = [make_location(1, "são_tomé", 0.34, 6.73), make_location(2, None)]
    responses_df = create_df(spark, schemas.CURRENT_RESPONSE, responses)
    return events.build_events(
        responses_df, create_df(spark, schemas.LOCATION, locations)
    )


def test_same_observation_gets_same_event_id(spark):
    responses = [
        make_current_response(i, 1, {"time": EVENING, "temperature_2m": i})
        for i in (1, 2)
    ]
    assert collect_sorted_rows(
        build_events_df(spark, *responses), "event.event_id", "event.city"
    ) == 2 * [(expected_event_id("são_tomé", EVENING), "são_tomé")]


def test_event_id_hashes_raw_timestamp_string(spark):
    responses = [
        make_current_response(1, 1, {"time": EVENING}),
        make_current_response(2, 1, {"time": f"{EVENING}:00"}),
    ]
    assert (
        len(
            set(
                collect_sorted_rows(
                    build_events_df(spark, *responses), "event.event_id"
                )
            )
        )
        == 2
    )


def test_message_is_keyed_by_city_and_includes_null_fields(spark):
    response = make_current_response(
        1, 1, {"time": EVENING, "temperature_2m": 22, "rain": "0.5"}
    )
    ((key, value),) = collect_sorted_rows(
        events.encode_messages(build_events_df(spark, response)), "msg_key", "msg_value"
    )
    assert key == "são_tomé".encode()
    assert json.loads(value) == dict.fromkeys(schemas.MEASURES) | {
        "event_id": expected_event_id("são_tomé", EVENING),
        "city": "são_tomé",
        "display_name": "São_Tomé",
        "latitude": 0.34,
        "longitude": 6.73,
        "observed_at": EVENING,
        "collected_at": "2026-09-02T12:00:01.000000+00:00",
        "temperature_c": 22.0,
    }


def test_encode_decode_round_trip(spark):
    current = {name: 0.1 * index for index, name in enumerate(schemas.RESPONSE_FIELDS)}
    events_df = build_events_df(
        spark, make_current_response(1, 1, current | {"time": "not a time"})
    )
    decoded_df = events.decode_messages(events.encode_messages(events_df))
    assert collect_sorted_rows(decoded_df.drop("message_key")) == collect_sorted_rows(
        events_df, "event.*"
    )


def test_responses_without_event_have_skip_reason(spark):
    responses = [
        make_current_response(1, 1, {"time": EVENING}, http_status=None),
        make_current_response(2, 2, {"time": EVENING}),
        make_current_response(3, 99, {"time": EVENING}),
        make_current_response(4, 1, {"temperature_2m": 22}),
        make_current_response(5, 1, None, body="<html>"),
    ]
    assert collect_sorted_rows(
        build_events_df(spark, *responses), "response_id", "skip_reason", "event"
    ) == [
        (1, "call_failed", None),
        (2, "unknown_location", None),
        (3, "unknown_location", None),
        (4, "no_observation", None),
        (5, "no_observation", None),
    ]


def test_parse_timestamp_accepts_only_iso_8601(spark):
    expected = {
        EVENING: utc_time("18:00"),
        f"{EVENING}:01.25Z": utc_time("18:00:01.25"),
        "2026-09-02T23:00:00-03:00": utc_time("02:00", days_later=1),
        "1969-12-31T23:59": datetime(1969, 12, 31, 23, 59, tzinfo=UTC),
        **dict.fromkeys(
            ["2026", "18:00", "2026-02-30T10:00", f"{EVENING}\n", "", None]
        ),
    }
    input_df = create_df(
        spark, schemas.schema_of(text=schemas.TEXT), [{"text": t} for t in expected]
    )
    assert (
        dict(
            collect_sorted_rows(
                input_df.withColumn("time", parse_timestamp(col("text")))
            )
        )
        == expected
    )


def test_bronze_keeps_null_empty_and_invalid_utf8_messages(spark):
    messages = [message(1, None, msg_key=None), message(2, b"ab\xff"), message(3, "")]
    bronze_df = events.to_bronze(create_df(spark, schemas.MESSAGE, messages))
    assert collect_sorted_rows(
        bronze_df, "kafka_offset", "event_key", "raw_payload"
    ) == [
        (1, None, None),
        (2, "a", "ab�"),
        (3, "a", ""),
    ]


def test_invalid_payloads_get_rejection_reason_and_valid_payloads_are_kept(spark):
    # The malformed payloads are synthetic.
    expected = {
        None: "no_payload",
        "": "no_payload",
        payload("a", EVENING)[:-1]: "not_an_object",
        f"[{payload('a', EVENING)}]": "not_an_object",
        payload("a", EVENING, event_id=None): "null_event_id",
        payload(None, EVENING, City="a"): "null_city",
        payload("a", None): "null_observed_at",
        payload("a", "junk"): "bad_observed_at",
        payload("", EVENING, event_id=""): None,
        payload("a", EVENING, temperature_c="hot", collected_at="junk"): None,
    }
    bronze_df = create_df(
        spark, schemas.BRONZE, [landed(0, raw_payload) for raw_payload in expected]
    )
    reasons_df = events.parse_events(bronze_df).select(
        "raw_payload", events.rejection_reason()
    )
    assert dict(collect_sorted_rows(reasons_df)) == expected
    valid_df = events.parse_valid_events(bronze_df)
    assert collect_sorted_rows(valid_df, "temperature_c", "collected_at") == 2 * [
        (None, None)
    ]


def test_payload_truncated_at_any_position_is_rejected(spark):
    nested = {"label": {"text": "}", "short": True}, "codes": [1.5, {"main": None}]}
    full_payload = payload(
        "a", EVENING, display_name=nested, rain_mm=nested, unknown=nested
    )
    payloads = [full_payload[:length] for length in range(len(full_payload))] + [
        f" {full_payload}\n"
    ]
    bronze_df = create_df(
        spark, schemas.BRONZE, [landed(0, raw_payload) for raw_payload in payloads]
    )
    assert collect_sorted_rows(events.parse_valid_events(bronze_df), "raw_payload") == [
        (payloads[-1],)
    ]


def test_deduplication_keeps_first_arrival_including_nulls(spark):
    observed_at = "2026-09-02T23:00:00-03:00"
    bronze_rows = [
        landed(
            1,
            payload("a", observed_at, temperature_c=1, rain_mm=1),
            ingested_at=utc_time("12:02"),
        ),
        landed(9, payload("a", observed_at, temperature_c=2)),
        landed(2, payload("a", observed_at, temperature_c=3), kafka_partition=1),
    ]
    deduplicated_df = events.get_first_arrivals(
        create_df(spark, schemas.BRONZE, bronze_rows)
    )
    assert collect_sorted_rows(
        deduplicated_df, "temperature_c", "rain_mm", "observation_date"
    ) == [(2.0, None, date(2026, 9, 3))]


def test_non_finite_numbers_are_encoded_as_null(spark):
    locations_df = create_df(
        spark, schemas.LOCATION, [make_location(1, "a", float("nan"), float("-inf"))]
    )
    responses_df = create_df(
        spark,
        schemas.CURRENT_RESPONSE,
        [make_current_response(1, 1, {"time": EVENING})],
    )
    ((value,),) = collect_sorted_rows(
        events.encode_messages(events.build_events(responses_df, locations_df)),
        "msg_value",
    )
    assert b'"latitude":null,"longitude":null' in value
