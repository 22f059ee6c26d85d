"""Alerts for live temperatures that break a city's record high or low."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, inline, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from barolake import schemas
from barolake.frames import materialize
from barolake.functions.measures import is_valid_temperature, valid_temperature_or_null
from barolake.operators.events import with_observation_date
from barolake.operators.joins import lookup_join
from barolake.operators.observations import filter_with_city_and_time
from barolake.sources.lake import silver_table
from barolake.sources.table import Table
from barolake.streaming.runner import DEFAULT_INTERVAL_SECONDS, start_stream

ALERT_SCHEMA = schemas.schema_of(
    city=schemas.TEXT,
    observed_at=schemas.INSTANT,
    kind=schemas.TEXT,
    temperature_c=schemas.DOUBLE,
    record_c=schemas.DOUBLE,
)
_ALERT_KEY = ("city", "observed_at", "kind", "temperature_c")


def alerts_table(spark: SparkSession, path: str) -> Table:
    return silver_table(
        spark, path, schemas.schema_of(ALERT_SCHEMA, observation_date=schemas.DATE)
    )


def compute_record_temperatures(gold: DataFrame) -> DataFrame:
    """Compute each city's record ``high`` and ``low`` from its valid temperatures."""
    return gold.groupBy("city").agg(
        F.max(valid_temperature_or_null("max_temperature_c")).alias("high"),
        F.min(valid_temperature_or_null("min_temperature_c")).alias("low"),
    )


def detect_record_alerts(
    readings: DataFrame, record_temperatures: DataFrame
) -> DataFrame:
    """Return distinct alerts for readings strictly above the record high or below the low."""
    temperature = col("temperature_c")
    conditions = {"high": temperature > col("high"), "low": temperature < col("low")}
    alerts = [
        when(condition, struct(lit(kind).alias("kind"), col(kind).alias("record_c")))
        for kind, condition in conditions.items()
    ]
    return (
        lookup_join(readings, record_temperatures, ["city"])
        .select(
            "city",
            "observed_at",
            "temperature_c",
            inline(array_compact(array(*alerts))),
        )
        .distinct()
    )


def start_record_alerts(
    spark: SparkSession,
    silver_path: str,
    gold: DataFrame,
    table_path: str,
    checkpoint: str,
    interval_seconds: float | None = DEFAULT_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Append each alert once. Record temperatures are read from Gold only at startup."""
    record_temperatures = materialize(compute_record_temperatures(gold))
    table = alerts_table(spark, table_path)

    def write_alerts(readings: DataFrame, _write_id: str) -> None:
        alerts = with_observation_date(
            detect_record_alerts(readings, record_temperatures)
        )
        table.append_new(alerts, _ALERT_KEY)

    readings = (
        filter_with_city_and_time(silver_table(spark, silver_path).stream())
        .filter(is_valid_temperature("temperature_c"))
        .select("city", "observed_at", "temperature_c")
    )
    return start_stream(readings, write_alerts, checkpoint, interval_seconds)
