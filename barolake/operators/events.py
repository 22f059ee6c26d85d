"""Transformations for live observations: API response -> event -> message -> Bronze -> Silver.

All of them support both streaming and batch DataFrames, except the batch-only ``get_first_arrivals``.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    isnotnull,
    lit,
    make_valid_utf8,
    min_by,
    octet_length,
    struct,
    to_date,
    to_json,
    when,
)

from barolake import schemas
from barolake.frames import repartition_if_small
from barolake.functions.measures import finite_or_null
from barolake.functions.payloads import event_id, is_json_object, once, parse_json
from barolake.functions.times import parse_timestamp, format_timestamp
from barolake.operators.joins import lookup_join

REQUIRED_FIELDS = ("event_id", "city", "observed_at")
ALL_FIELDS = tuple(schemas.EVENT.names)
ARRIVAL_ORDER = ("ingested_at", *schemas.MESSAGE_KEY)
# Watermark delay: the Silver stream drops events that lag the latest observation by more than this.
LATENESS_LIMIT = timedelta(minutes=30)

_CURRENT_BODY_SCHEMA = schemas.schema_of(
    current=schemas.schema_of(
        time=schemas.TEXT, **dict.fromkeys(schemas.RESPONSE_FIELDS, schemas.DOUBLE)
    )
)


def is_successful_response() -> Column:
    """Check whether the response has HTTP status 200."""
    return col("http_status").eqNullSafe(200)


def parse_current_conditions() -> Column:
    """Parse a live response's ``current`` object; null if it is missing or the request failed."""
    return parse_json(
        when(is_successful_response(), col("body")), _CURRENT_BODY_SCHEMA
    )["current"]


def attach_locations(responses: DataFrame, locations: DataFrame) -> DataFrame:
    """Look up ``city``, display name and coordinates by ``location_id``; null for unknown locations."""
    return lookup_join(
        responses, locations.withColumnRenamed("name", "city"), ["location_id"], "left"
    )


def build_events(responses: DataFrame, locations: DataFrame) -> DataFrame:
    """Add an ``event`` struct to each live response, or a ``skip_reason`` if none can be built.

    Coordinates come from the locations table, since those in a response refer to a model grid point.
    The timestamp string is passed through unchanged and validated in the Silver layer.
    """
    parsed = (
        repartition_if_small(responses)
        .withColumn("current", once(parse_current_conditions()))
        .drop("body")
    )
    raw_timestamp = col("current.time")
    skip_reason = (
        when(~is_successful_response(), "call_failed")
        .when(col("city").isNull(), "unknown_location")
        .when(raw_timestamp.isNull(), "no_observation")
    )
    event = struct(
        event_id("city", raw_timestamp).alias("event_id"),
        "city",
        "display_name",
        "latitude",
        "longitude",
        raw_timestamp.alias("observed_at"),
        format_timestamp("collected_at").alias("collected_at"),
        *[
            col("current")[name].alias(column)
            for name, column in schemas.RESPONSE_FIELDS.items()
        ],
    )
    return (
        attach_locations(parsed, locations)
        .withColumns(
            {"skip_reason": skip_reason, "event": when(skip_reason.isNull(), event)}
        )
        .drop("current", "display_name", "latitude", "longitude")
    )


def encode_messages(events: DataFrame) -> DataFrame:
    """Serialize each event as a JSON message keyed by city, with all 17 fields and explicit nulls.

    ``sequence`` identifies the message for topics that do not assign their own offsets. NaN and
    infinity are written as null because JSON cannot represent them.
    """
    event = col("event")
    for name in ("latitude", "longitude", *schemas.MEASURES):
        event = event.withField(name, finite_or_null(f"event.{name}"))
    return events.filter(col("skip_reason").isNull()).select(
        col("city").cast("binary").alias("msg_key"),
        to_json(event, {"ignoreNullFields": "false"}).cast("binary").alias("msg_value"),
        col("collected_at").alias("msg_timestamp"),
        col("response_id").alias("sequence"),
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Deserialize ``encode_messages`` output to ``message_key`` and event fields, with string timestamps."""
    event = parse_json(col("msg_value").cast("string"), schemas.EVENT)
    return messages.select(
        col("msg_key").cast("string").alias("message_key"), once(event).alias("event")
    ).select("message_key", "event.*")


def to_bronze(messages: DataFrame) -> DataFrame:
    """Decode messages to strings, keep the broker metadata and add an ingestion timestamp."""
    return messages.select(
        col("msg_key").cast("string").alias("event_key"),
        col("msg_value").cast("string").alias("raw_payload"),
        col("msg_topic").alias("kafka_topic"),
        col("msg_partition").alias("kafka_partition"),
        col("msg_offset").alias("kafka_offset"),
        col("msg_timestamp").alias("kafka_timestamp"),
        current_timestamp().alias("ingested_at"),
    ).withColumns(
        {column: make_valid_utf8(column) for column in ("event_key", "raw_payload")}
    )


def parse_events(bronze: DataFrame, fields: Sequence[str] = ALL_FIELDS) -> DataFrame:
    """Parse each payload once and add the required fields and ``fields`` as columns.

    Time fields become timestamps (null if invalid). ``time_text`` keeps the raw ``observed_at`` string.
    """
    field_names = list(dict.fromkeys([*REQUIRED_FIELDS, *fields]))
    event = once(
        parse_json("raw_payload", schemas.select_fields(schemas.EVENT, *field_names))
    )
    timestamp_fields = [
        name for name in ("observed_at", "collected_at") if name in field_names
    ]
    return (
        repartition_if_small(bronze)
        .withColumn("event", event)
        .select(*bronze.columns, "event.*", col("event.observed_at").alias("time_text"))
        .withColumns({name: parse_timestamp(col(name)) for name in timestamp_fields})
    )


def parse_valid_events(
    bronze: DataFrame, fields: Sequence[str] = ALL_FIELDS
) -> DataFrame:
    """Parse Bronze rows and keep those with an event ID, a city and a valid observation timestamp."""
    return parse_events(bronze, fields).filter(is_valid_event())


def is_valid_event() -> Column:
    """Check whether a row from ``parse_events`` has all the required fields."""
    has_id, has_city, has_time = map(isnotnull, REQUIRED_FIELDS)
    return has_id & has_city & has_time


def rejection_reason() -> Column:
    """Return the reason ``parse_valid_events`` rejects a row from ``parse_events``, or null if valid."""
    is_missing_id = col("event_id").isNull()
    return (
        when(coalesce(octet_length("raw_payload"), lit(0)) == 0, "no_payload")
        .when(is_missing_id & ~is_json_object("raw_payload"), "not_an_object")
        .when(is_missing_id, "null_event_id")
        .when(col("city").isNull(), "null_city")
        .when(col("time_text").isNull(), "null_observed_at")
        .when(col("observed_at").isNull(), "bad_observed_at")
    )


def with_observation_date(events: DataFrame) -> DataFrame:
    """Add ``observation_date``, the UTC date used to partition Silver."""
    return events.withColumn("observation_date", to_date("observed_at"))


def get_first_arrivals(
    bronze: DataFrame, order_by: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Deduplicate to one Silver row per event ID, keeping the first valid message even if it was late.

    Partial aggregation runs before the shuffle, so a heavily duplicated ID shuffles one row per task.
    """
    fields = struct(*[name for name in ALL_FIELDS if name != "event_id"])
    deduplicated = (
        parse_valid_events(bronze)
        .groupBy("event_id")
        .agg(min_by(fields, struct(*order_by)).alias("first"))
        .select("event_id", "first.*")
    )
    return with_observation_date(deduplicated)
