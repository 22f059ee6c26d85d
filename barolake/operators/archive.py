"""Conversion of the parallel hourly arrays in archive responses to Silver rows.

Reruns produce overlapping responses, so processing has two steps. The first parses only timestamps
to select the latest response per city and date. The second explodes the selected responses' measures.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    explode_outer,
    get,
    grouping_id,
    lit,
    posexplode_outer,
    struct,
    to_date,
    to_json,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

from barolake import schemas
from barolake.frames import create_null_row_df, repartition_if_small
from barolake.functions.payloads import (
    CORRUPT_RECORD_COLUMN,
    event_id,
    once,
    parse_json,
)
from barolake.functions.times import is_date_in_period, parse_timestamp
from barolake.operators.events import (
    attach_locations,
    is_successful_response,
    with_observation_date,
)

CITY_DAY_KEY = ("city", "observation_date")

_TIMES_SCHEMA = schemas.schema_of(time=ArrayType(schemas.TEXT))


def _body_schema(element_type: DataType) -> StructType:
    array_fields = dict.fromkeys(schemas.RESPONSE_FIELDS, ArrayType(element_type))
    return schemas.schema_of(
        hourly=schemas.schema_of(_TIMES_SCHEMA, **array_fields),
        **{CORRUPT_RECORD_COLUMN: schemas.TEXT}
    )


def with_hourly_arrays(responses: DataFrame) -> DataFrame:
    """Replace ``body`` with a ``time`` array and one array of doubles per measure (null if absent).

    A single non-numeric value makes the typed parser discard the whole array. Only the affected
    bodies are reparsed as variants and cast per element, so just the invalid value becomes null.
    """
    body = when(is_successful_response(), col("body"))
    typed_body = parse_json(body, _body_schema(schemas.DOUBLE))
    corrupt_body = when(col("typed")[CORRUPT_RECORD_COLUMN].isNotNull(), body)
    variant_body = parse_json(corrupt_body, _body_schema(VariantType()))

    def extract_measure_array(name: str) -> Column:
        cast_values = transform(
            col("loose.hourly")[name], lambda value: to_json(value).try_cast("double")
        )
        return coalesce(cast_values, col("typed.hourly")[name])

    return (
        responses.withColumn("typed", once(typed_body))
        .withColumn("loose", once(variant_body))
        .withColumn("time", coalesce("loose.hourly.time", "typed.hourly.time"))
        .withColumns(
            {
                column: extract_measure_array(name)
                for name, column in schemas.RESPONSE_FIELDS.items()
            }
        )
        .drop("body", "typed", "loose")
    )


def count_hours_per_response_day(
    responses: DataFrame, locations: DataFrame
) -> DataFrame:
    """Count the ``hours`` with a valid timestamp per response and date.

    Every response appears in the output. One with no valid timestamps gets a row with a null date.
    """
    parsed = parse_json(
        when(is_successful_response(), col("body")),
        schemas.schema_of(hourly=_TIMES_SCHEMA),
    )
    request_columns = [
        "request_id",
        "location_id",
        "collected_at",
        "http_status",
        "error_text",
    ]
    response_days = (
        repartition_if_small(responses)
        .select(
            *request_columns, explode_outer(parsed["hourly"]["time"]).alias("time_text")
        )
        .withColumn("observation_date", to_date(parse_timestamp(col("time_text"))))
        .groupBy(*request_columns, "observation_date")
        .agg(count("observation_date").alias("hours"))
    )
    return attach_locations(response_days, locations.select("location_id", "name"))


def get_latest_response_days(
    response_days: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Select the latest response with data per city and date from ``count_hours_per_response_day``."""
    latest_response = F.max(
        struct("collected_at", "request_id", "location_id", "hours")
    )
    return (
        response_days.dropna(subset=CITY_DAY_KEY)
        .filter(is_date_in_period(col("observation_date"), start, end))
        .groupBy(*CITY_DAY_KEY)
        .agg(
            *[
                latest_response[name].alias(name)
                for name in ("request_id", "location_id", "hours")
            ]
        )
    )


def get_skipped_responses(response_days: DataFrame) -> DataFrame:
    """Return unusable responses from ``count_hours_per_response_day`` with their ``skip_reason``."""
    skip_reason = (
        when(~is_successful_response(), "call_failed")
        .when(col("city").isNull(), "unknown_location")
        .when(col("hours") == 0, "no_observation")
    )
    return (
        response_days.groupBy(
            "request_id", "location_id", "city", "http_status", "error_text"
        )
        .agg(F.sum("hours").alias("hours"))
        .withColumn("skip_reason", skip_reason)
        .filter(col("skip_reason").isNotNull())
        .drop("hours")
    )


def explode_hours(responses: DataFrame, locations: DataFrame) -> DataFrame:
    """Explode responses for known locations into one row per valid timestamp, with Silver columns.

    The ``time`` array alone determines the row count. Shorter measure arrays are padded with nulls,
    and extra values are ignored.
    """
    return _hours(
        attach_locations(repartition_if_small(responses), locations).filter(
            col("city").isNotNull()
        )
    )


def build_history_rows(
    responses: DataFrame, locations: DataFrame, latest_days: DataFrame
) -> DataFrame:
    """Build Silver rows from the response selected for each city and date in ``latest_days``.

    Locations are joined to the selected requests first, so the large bodies are joined only once.
    The hint forces a sort-merge join: bodies compress so well that Spark would otherwise broadcast them.
    """
    selected_requests = latest_days.groupBy("request_id", "location_id").agg(
        collect_list("observation_date").alias("dates_won")
    )
    bodies = responses.select("request_id", "collected_at", "http_status", "body").hint(
        "merge"
    )
    return (
        _hours(
            bodies.join(attach_locations(selected_requests, locations), "request_id")
        )
        .filter(array_contains("dates_won", col("observation_date")))
        .select(*schemas.SILVER.names)
    )


def _hours(enriched_responses: DataFrame) -> DataFrame:
    hourly = (
        with_hourly_arrays(enriched_responses)
        .select("*", posexplode_outer("time").alias("position", "time_text"))
        .withColumns({column: get(column, "position") for column in schemas.MEASURES})
        .withColumn("event_id", event_id("city", "time_text"))
        .withColumn("observed_at", parse_timestamp(col("time_text")))
        .filter(col("observed_at").isNotNull())
        .drop("time", "position", "time_text")
    )
    return with_observation_date(hourly)


def manifest(latest_days: DataFrame) -> DataFrame:
    """Return backfill row counts per city and day, per city, and in total."""
    level = get(array(*map(lit, ("day", "city", "total"))), bit_count(grouping_id()))
    # A rollup of empty input has no grand total, so add a null row to make it report zero.
    return (
        latest_days.unionByName(
            create_null_row_df(latest_days.sparkSession, latest_days.schema)
        )
        .rollup(*CITY_DAY_KEY)
        .agg(level.alias("level"), zeroifnull(F.sum("hours")).alias("rows_written"))
        .filter(col("city").isNotNull() | (col("level") == "total"))
        .select("level", *CITY_DAY_KEY, "rows_written")
    )
