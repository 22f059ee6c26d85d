"""Recover events from rejected messages whose missing id or city can be reliably derived."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
)

from barolake import schemas
from barolake.frames import materialize
from barolake.functions.payloads import event_id
from barolake.operators.events import (
    ALL_FIELDS,
    ARRIVAL_ORDER,
    REQUIRED_FIELDS,
    is_valid_event,
    parse_events,
    parse_valid_events,
    with_observation_date,
)
from barolake.operators.joins import lookup_join
from barolake.plans.silver_upkeep import mark_recovered, recovered_table
from barolake.sources.lake import bronze_table

log = logging.getLogger(__name__)


def replay_rejected(
    spark: SparkSession, bronze_path: str, silver_path: str
) -> DataFrame:
    """Append repairable events to Silver and return each rejected row's ``outcome``.

    The outcome is 'unrepairable' if no repair is possible, 'known' if Silver or a valid message
    already has the id, 'recovered' for the first arrival of a new id, and 'repeat' for its later
    duplicates. A rerun reports all repairable rows as 'known'.
    """
    bronze = bronze_table(spark, bronze_path).read()
    silver = recovered_table(spark, silver_path).finish_writes()
    # Materialize so the row ids that distinguish exact duplicates stay stable.
    rejected = materialize(
        _repair_invalid_events(bronze).withColumn("row", monotonically_increasing_id())
    )
    existing_ids = parse_valid_events(bronze, fields=()).select("event_id")
    existing_ids = existing_ids.union(silver.read().select("event_id")).distinct()
    first_arrivals = materialize(
        rejected.filter(col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(min_by("row", struct(*ARRIVAL_ORDER)).alias("first_row"))
        .join(existing_ids, "event_id", "left_anti")
    )
    outcome = (
        when(col("event_id").isNull(), "unrepairable")
        .when(col("first_row").isNull(), "known")
        .when(col("row") == col("first_row"), "recovered")
        .otherwise("repeat")
    )
    classified = lookup_join(rejected, first_arrivals, ["event_id"], "left").withColumn(
        "outcome", outcome
    )
    silver.append(
        mark_recovered(
            with_observation_date(classified.filter("outcome = 'recovered'"))
        )
    )
    log.info(
        "rejected messages by outcome: %s",
        dict(classified.groupBy("outcome").count().collect()),
    )
    return classified.select(
        *schemas.MESSAGE_KEY, "ingested_at", "outcome", *REQUIRED_FIELDS
    )


def _repair_invalid_events(bronze: DataFrame) -> DataFrame:
    """Return invalid messages with their repaired event fields, all null if unrepairable.

    A missing id is derived from the city and time. A missing city is taken from the message key,
    provided that the key reproduces the event id.
    """
    city = coalesce("city", "event_key")
    expected_id = event_id(city, "time_text")
    can_derive_missing_id = col("event_id").isNull() & col("city").isNotNull()
    is_repairable = col("observed_at").isNotNull() & (
        can_derive_missing_id | (col("event_id") == expected_id)
    )
    fields = {name: col(name) for name in ALL_FIELDS} | {
        "event_id": expected_id,
        "city": city,
    }
    repaired_columns = [
        when(is_repairable, value).alias(name) for name, value in fields.items()
    ]
    return (
        parse_events(bronze)
        .filter(~is_valid_event())
        .select(*ARRIVAL_ORDER, *repaired_columns)
    )
