"""Explicit schemas for every layer, so that jobs do not rely on schema inference."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
BYTES = BinaryType()
FLAG = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE, INSTANT = DateType(), TimestampType()

# Maps the weather API field name of each of the ten measures to its column name.
RESPONSE_FIELDS = {
    "temperature_2m": "temperature_c",
    "relative_humidity_2m": "relative_humidity_pct",
    "apparent_temperature": "apparent_temperature_c",
    "precipitation": "precipitation_mm",
    "rain": "rain_mm",
    "weather_code": "weather_code",
    "cloud_cover": "cloud_cover_pct",
    "surface_pressure": "surface_pressure_hpa",
    "wind_speed_10m": "wind_speed_kmh",
    "wind_direction_10m": "wind_direction_deg",
}
MEASURES = tuple(RESPONSE_FIELDS.values())


def schema_of(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by ``columns`` as nullable fields."""
    base_fields = [field for base in bases for field in base.fields]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema with only the named fields, in the given order."""
    return StructType([schema[name] for name in names])


def _observation_schema(time_type: DataType) -> StructType:
    return schema_of(
        event_id=TEXT,
        city=TEXT,
        display_name=TEXT,
        latitude=DOUBLE,
        longitude=DOUBLE,
        observed_at=time_type,
        collected_at=time_type,
        **dict.fromkeys(MEASURES, DOUBLE),
    )


LOCATION = schema_of(
    location_id=LONG, name=TEXT, display_name=TEXT, latitude=DOUBLE, longitude=DOUBLE
)

CALL_OUTCOME = schema_of(
    collected_at=INSTANT, http_status=INT, error_text=TEXT, body=TEXT
)
CURRENT_RESPONSE = schema_of(
    schema_of(response_id=LONG, poll_id=LONG, location_id=LONG, attempt=INT),
    CALL_OUTCOME,
)
ARCHIVE_RESPONSE = schema_of(
    schema_of(request_id=LONG, location_id=LONG, start_date=DATE, end_date=DATE),
    CALL_OUTCOME,
)

# Event timestamps are serialized as strings because the event ID is a hash of the string form.
EVENT = _observation_schema(TEXT)

MESSAGE = schema_of(
    msg_key=BYTES,
    msg_value=BYTES,
    msg_topic=TEXT,
    msg_partition=INT,
    msg_offset=LONG,
    msg_timestamp=INSTANT,
)

BRONZE = schema_of(
    event_key=TEXT,
    raw_payload=TEXT,
    kafka_topic=TEXT,
    kafka_partition=INT,
    kafka_offset=LONG,
    kafka_timestamp=INSTANT,
    ingested_at=INSTANT,
)
MESSAGE_KEY = ("kafka_topic", "kafka_partition", "kafka_offset")

SILVER = schema_of(_observation_schema(INSTANT), observation_date=DATE)
# Union of both ingestion paths; ``source`` is 'live' or 'history'.
SOURCED_SILVER = schema_of(SILVER, source=TEXT)

HOURLY = schema_of(
    city=TEXT,
    display_name=TEXT,
    hour_start=INSTANT,
    avg_temperature_c=DOUBLE,
    min_temperature_c=DOUBLE,
    max_temperature_c=DOUBLE,
    avg_humidity_pct=DOUBLE,
    total_precipitation_mm=DOUBLE,
    avg_wind_speed_kmh=DOUBLE,
    max_wind_speed_kmh=DOUBLE,
    records_count=LONG,
)
GOLD = schema_of(HOURLY, updated_at=INSTANT)
GOLD_KEY = ("city", "hour_start")
