"""Bronze payload audits for issues not visible in Silver: schema drift, bad IDs and revisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    get,
    lit,
    map_keys,
    map_values,
    max_by,
    min_by,
    posexplode,
    reverse,
    schema_of_variant,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DataType

from barolake import schemas
from barolake.frames import materialize, repartition_if_small
from barolake.functions.payloads import event_id, once, parse_json
from barolake.operators.events import ARRIVAL_ORDER, parse_valid_events
from barolake.operators.joins import lookup_join


def detect_schema_drift(bronze: DataFrame) -> DataFrame:
    """List each observed top-level field and JSON type, and whether it matches the event schema.

    Nearly all payloads share a few schemas, so rows are aggregated by schema before being exploded
    into fields.
    """
    type_prefixes = transform(
        map_values("fields"), lambda value: schema_of_variant(value).substr(1, 3)
    )
    payload_schemas = (
        repartition_if_small(bronze)
        .withColumn("fields", once(parse_json("raw_payload", "map<string, variant>")))
        .groupBy(map_keys("fields").alias("names"), type_prefixes.alias("marks"))
        .agg(
            count("*").alias("messages"),
            F.min("ingested_at").alias("first_seen"),
            F.max("ingested_at").alias("last_seen"),
        )
    )
    field_name = col("field_name")
    json_type = col("json_type")
    last_position = array_size("names") - array_position(reverse("names"), field_name)

    def matches_declared_type(expected_json_type: str, data_type: DataType) -> Column:
        declared_names = [
            field.name for field in schemas.EVENT if field.dataType == data_type
        ]
        return field_name.isin(declared_names) & json_type.isin(
            expected_json_type, "null"
        )

    is_expected = matches_declared_type("string", schemas.TEXT) | matches_declared_type(
        "number", schemas.DOUBLE
    )
    return (
        payload_schemas.select("*", posexplode("names").alias("position", "field_name"))
        .filter(col("position") == last_position)
        .groupBy("field_name", _json_type(get("marks", "position")).alias("json_type"))
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("expected", is_expected)
    )


def _json_type(type_prefix: Column) -> Column:
    """Map the three-letter prefix of a Spark type name to its JSON type."""
    json_types = {
        "STR": "string",
        "BOO": "boolean",
        "VOI": "null",
        "OBJ": "object",
        "ARR": "array",
    }
    matches = [when(type_prefix == prefix, name) for prefix, name in json_types.items()]
    return coalesce(*matches, lit("number"))


def audit_event_ids(bronze: DataFrame) -> DataFrame:
    """Find IDs that break deduplication: hash mismatches and multiple IDs per city and time."""
    id_variants = materialize(
        parse_valid_events(bronze, fields=())
        .groupBy("event_id", "city", "time_text", "observed_at")
        .agg(count("*").alias("messages"))
    )
    observation_key = ["city", "observed_at"]
    id_counts = id_variants.groupBy(*observation_key).agg(
        count_distinct("event_id").alias("ids_for_instant")
    )
    hash_checks = id_variants.withColumn(
        "hash_ok", col("event_id") == event_id("city", "time_text")
    )
    return lookup_join(hash_checks, id_counts, observation_key).filter(
        ~col("hash_ok") | (col("ids_for_instant") > 1)
    )


def observation_revisions(bronze: DataFrame) -> DataFrame:
    """Find events whose measures changed between polls."""
    versions = (
        parse_valid_events(bronze, schemas.MEASURES)
        .groupBy("event_id", *schemas.MEASURES)
        .agg(
            count("*").alias("messages"),
            F.min(struct(*ARRIVAL_ORDER, "city", "observed_at")).alias("first"),
            F.max(struct(*ARRIVAL_ORDER)).alias("last"),
        )
    )
    return (
        versions.groupBy("event_id")
        .agg(
            F.min("first")["city"].alias("city"),
            F.min("first")["observed_at"].alias("observed_at"),
            F.sum("messages").alias("messages"),
            count("*").alias("versions"),
            min_by("temperature_c", "first").alias("first_temperature_c"),
            max_by("temperature_c", "last").alias("last_temperature_c"),
        )
        .filter(col("versions") >= 2)
    )
