"""First stage of the live pipeline: poll the weather API and publish its responses as events."""

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from barolake import schemas
from barolake.frames import cached
from barolake.operators.events import build_events, encode_messages
from barolake.sources.endpoints import Endpoint, poll_current
from barolake.sources.locations import load_locations
from barolake.sources.table import Table
from barolake.sources.topics import Topic
from barolake.streaming.runner import start_stream

log = logging.getLogger(__name__)

POLL_INTERVAL_SECONDS = 60

SKIP_LOG_SCHEMA = schemas.schema_of(
    schemas.select_fields(
        schemas.CURRENT_RESPONSE,
        "response_id",
        "location_id",
        "collected_at",
        "http_status",
        "error_text",
    ),
    city=schemas.TEXT,
    skip_reason=schemas.TEXT,
)


def start_polling(
    locations: DataFrame,
    endpoint: Endpoint,
    responses_path: str,
    checkpoint: str,
    interval_seconds: float | None = POLL_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Poll the endpoint for every location once per interval and store each response or error."""
    spark = locations.sparkSession
    responses = Table(spark, responses_path, schemas.CURRENT_RESPONSE)

    def poll_locations(_tick: DataFrame, write_id: str) -> None:
        started_ms = time.time_ns() // 1_000_000
        responses.append(
            poll_current(locations, endpoint, poll_id=started_ms), write_id
        )

    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    return start_stream(ticks, poll_locations, checkpoint, interval_seconds)


def start_ingest(
    spark: SparkSession,
    locations_path: str,
    responses_path: str,
    topic: Topic,
    skip_log_path: str,
    checkpoint: str,
    interval_seconds: float | None = POLL_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Publish one message per usable response, keyed by city.

    Other responses are written to the skip log with their location and error. The log is a table
    because a service outage causes every location to be skipped at once.
    """
    locations = load_locations(spark, locations_path)
    skip_log = Table(spark, skip_log_path, SKIP_LOG_SCHEMA)

    def publish_batch(responses: DataFrame, write_id: str) -> None:
        with cached(build_events(responses, locations)) as events:
            topic.publish(encode_messages(events), write_id)
            skipped = events.filter(col("skip_reason").isNotNull())
            if reasons := dict(skipped.groupBy("skip_reason").count().collect()):
                skip_log.append(skipped, write_id)
                log.warning(
                    "skipped responses %s; each is logged in %s", reasons, skip_log_path
                )

    responses = Table(spark, responses_path, schemas.CURRENT_RESPONSE).stream()
    return start_stream(responses, publish_batch, checkpoint, interval_seconds)
