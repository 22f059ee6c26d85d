"""Row factories for every table, with defaults so that tests specify only the relevant fields."""

import hashlib
import json
import uuid
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barolake import schemas
from barolake.sources.lake import Lake

TODAY = date(2026, 9, 2)


def utc_time(time_of_day: str, days_later: int = 0) -> datetime:
    """Return the UTC datetime for ``time_of_day`` on ``TODAY``, offset by ``days_later`` days."""
    return datetime.fromisoformat(f"{TODAY}T{time_of_day}").replace(
        tzinfo=UTC
    ) + timedelta(days_later)


def format_time(time: datetime) -> str:
    return time.strftime("%Y-%m-%dT%H:%M")


def expected_event_id(city: str | None, observed_at: str | None) -> str:
    return hashlib.sha256(f"{city}|{observed_at}".encode()).hexdigest()


def make_location(
    location_id: int, name: str | None, latitude=10.0, longitude=20.0, **overrides
) -> dict:
    return {
        "location_id": location_id,
        "name": name,
        "display_name": name and name.title(),
        "latitude": latitude,
        "longitude": longitude,
    } | overrides


def make_current_response(
    response_id: int, location_id: int, current: dict | None, **overrides
) -> dict:
    return {
        "response_id": response_id,
        "poll_id": response_id,
        "location_id": location_id,
        "attempt": 1,
        "collected_at": utc_time("12:00") + timedelta(seconds=response_id),
        "http_status": 200,
        "body": json.dumps({"latitude": 0.5, "longitude": 0.5, "current": current}),
    } | overrides


def make_archive_response(
    request_id: int, location_id: int, hourly: dict | None, **overrides
) -> dict:
    return {
        "request_id": request_id,
        "location_id": location_id,
        "start_date": TODAY,
        "end_date": TODAY,
        "collected_at": utc_time("12:00", days_later=3),
        "http_status": 200,
        "body": json.dumps({"hourly": hourly}),
    } | overrides


def make_hourly_payload(start: datetime, temperatures: list) -> dict:
    """Build the ``hourly`` object of an archive response, with one hour per temperature."""
    times = [
        format_time(start + timedelta(hours=step)) for step in range(len(temperatures))
    ]
    return {"time": times, "temperature_2m": temperatures}


def payload(city: str | None, time: datetime | str | None, **overrides) -> str:
    observed_at = format_time(time) if isinstance(time, datetime) else time
    return json.dumps(
        {
            "event_id": expected_event_id(city, observed_at),
            "city": city,
            "observed_at": observed_at,
        }
        | overrides
    )


def message(offset: int, value: str | bytes | None, **overrides) -> dict:
    return {
        "msg_key": b"a",
        "msg_value": value.encode() if isinstance(value, str) else value,
        "msg_topic": "weather.raw",
        "msg_partition": 0,
        "msg_offset": offset,
        "msg_timestamp": utc_time("12:00"),
    } | overrides


def landed(offset: int, raw_payload: str | None, **overrides) -> dict:
    return {
        "event_key": "a",
        "raw_payload": raw_payload,
        "kafka_topic": "weather.raw",
        "kafka_partition": 0,
        "kafka_offset": offset,
        "kafka_timestamp": utc_time("12:00"),
        "ingested_at": utc_time("12:01"),
    } | overrides


def make_observation(
    city: str | None, time: datetime | None, temperature_c=20.0, **overrides
) -> dict:
    return {
        "event_id": expected_event_id(city, time and format_time(time)),
        "city": city,
        "observed_at": time,
        "collected_at": time,
        "temperature_c": temperature_c,
        "observation_date": time and time.date(),
    } | overrides


def make_gold_row(
    city: str, hour_start: datetime, temperature=20.0, **overrides
) -> dict:
    return {
        "city": city,
        "hour_start": hour_start,
        "avg_temperature_c": temperature,
        "min_temperature_c": temperature,
        "max_temperature_c": temperature,
        "records_count": 1,
        "updated_at": utc_time("12:00"),
    } | overrides


def _to_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: StructType, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def add_parquet_file(folder: str, schema: StructType, rows: Iterable[dict]) -> None:
    """Atomically add a Parquet file to a folder, as an upstream job would."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    staging_path = Path(folder, "_incoming")
    pq.write_table(_to_arrow_table(schema, rows), staging_path)
    staging_path.rename(staging_path.with_name(f"{uuid.uuid4().hex}.parquet"))


def list_data_files(folder: str) -> set[Path]:
    """Return the relative paths of the folder's Parquet files that are visible to readers."""
    files = (path.relative_to(folder) for path in Path(folder).rglob("*.parquet"))
    return {path for path in files if not str(path).startswith("_")}


def write_lake(folder: Path, **tables: list[dict]) -> Lake:
    """Write a snapshot with one file per table. History uses naive timestamps and integer codes."""
    tables.setdefault("locations", [make_location(1, "a")])
    timestamp_ntz = pa.timestamp("us")
    table_specs = {
        "locations": (schemas.LOCATION, {}),
        "current_responses": (schemas.CURRENT_RESPONSE, {}),
        "archive_responses": (schemas.ARCHIVE_RESPONSE, {}),
        "topic_messages": (schemas.MESSAGE, {}),
        "bronze_messages": (schemas.BRONZE, {}),
        "silver_live": (schemas.SILVER, {}),
        "silver_history": (
            schemas.SILVER,
            {
                "observed_at": timestamp_ntz,
                "collected_at": timestamp_ntz,
                "weather_code": pa.int32(),
            },
        ),
        "gold_hours": (
            schemas.GOLD,
            {"hour_start": timestamp_ntz, "updated_at": timestamp_ntz},
        ),
    }
    for name, (schema, type_overrides) in table_specs.items():
        table = _to_arrow_table(schema, tables.get(name, []))
        types = {
            field.name: type_overrides.get(field.name, field.type)
            for field in table.schema
        }
        pq.write_table(table.cast(pa.schema(types)), folder / f"{name}.parquet")
    return Lake(str(folder))
