"""Audits of the configured locations and the weather API's responses."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    greatest,
    lit,
    lower,
    regexp_replace,
    transform,
    unix_date,
    when,
)

from barolake import schemas
from barolake.frames import repartition_if_small
from barolake.functions.geo import has_valid_coordinates
from barolake.functions.payloads import once
from barolake.functions.times import HOUR, parse_timestamp, time_bucket_index
from barolake.operators.archive import with_hourly_arrays
from barolake.operators.events import parse_current_conditions, is_successful_response
from barolake.operators.joins import lookup_join
from barolake.operators.sequences import EQUAL_ROW_SLICES, find_runs


def audit_locations(locations: DataFrame) -> DataFrame:
    """Return every configured location, with its first failed check (if any) in ``problem``.

    Locations without a name or valid coordinates are never polled. Duplicate names cause event ID
    collisions, while names that differ only in case or whitespace are treated as separate cities.
    """
    normalized_name = lower(regexp_replace("name", r"(?U)\s", "")).alias("folded")
    name_groups = locations.groupBy("name", normalized_name).agg(
        F.min("location_id").alias("first_equal")
    )
    normalized_groups = name_groups.groupBy("folded").agg(
        F.min("first_equal").alias("first_similar")
    )
    joined = lookup_join(
        locations, lookup_join(name_groups, normalized_groups, ["folded"]), ["name"]
    )
    problem = (
        when(col("name").isNull(), "no_name")
        .when(~has_valid_coordinates().eqNullSafe(True), "no_position")
        .when(col("first_equal") < col("location_id"), "repeated_name")
        .when(col("first_similar") < col("location_id"), "similar_name")
        .when(col("display_name").isNull(), "no_label")
    )
    return joined.select(*locations.columns, problem.alias("problem"))


def summarize_poll_health(responses: DataFrame, locations: DataFrame) -> DataFrame:
    """Count retried, failed and unusable polls per location, including unconfigured locations."""
    usable_at = when(parse_timestamp(col("time_text")).isNotNull(), col("collected_at"))
    polls = (
        repartition_if_small(responses)
        .withColumn("time_text", once(parse_current_conditions()["time"]))
        .groupBy("location_id", "poll_id")
        .agg(
            count("*").alias("calls"),
            bool_or(is_successful_response()).alias("answered"),
            F.max(usable_at).alias("usable_at"),
        )
    )
    counters = {
        "calls": F.sum("calls"),
        "polls": count("*"),
        "retried_polls": count_if(col("calls") > 1),
        "failed_polls": count_if(~col("answered")),
        "usable_polls": count("usable_at"),
        "unusable_polls": count_if(col("answered") & col("usable_at").isNull()),
    }
    poll_stats = polls.groupBy("location_id").agg(
        *[counter.alias(name) for name, counter in counters.items()],
        F.max("usable_at").alias("last_usable_at"),
    )
    configured_locations = locations.select("location_id", col("name").alias("city"))
    return configured_locations.join(poll_stats, "location_id", "full").fillna(
        0, list(counters)
    )


def find_poll_outages(responses: DataFrame, min_polls: int = 2) -> DataFrame:
    """Find runs of at least ``min_polls`` consecutive failed polls for each location."""
    polls = responses.groupBy("location_id", "poll_id").agg(
        F.min("collected_at").alias("polled_at"),
        (~bool_or(is_successful_response())).alias("failed"),
    )
    failed = col("failed")
    polled_at = col("polled_at")
    # Any poll that follows a failure extends the run, so the run includes the recovery poll.
    outages = find_runs(
        polls,
        key=["location_id"],
        point=["polled_at", "poll_id", "failed"],
        width=EQUAL_ROW_SLICES,
        continues=lambda earlier, _later: earlier["failed"],
        figures={
            "last_failed_at": (F.max, when(failed, polled_at)),
            "failed_polls": (F.sum, failed.cast("int")),
            "recovered_at": (F.max, when(~failed, polled_at)),
        },
        keep=col("failed_polls") >= min_polls,
    )
    return outages.select(
        "location_id",
        col("first.poll_id").alias("first_poll_id"),
        col("first.polled_at").alias("started_at"),
        "last_failed_at",
        "failed_polls",
        "recovered_at",
    )


def audit_archive_responses(responses: DataFrame) -> DataFrame:
    """Check each archive response for missing hours and measure/time array length mismatches."""
    time_count = array_size("time")
    is_parsed = col("time").isNotNull()
    status = (
        when(~is_successful_response(), "failed")
        .when(is_parsed, "parsed")
        .otherwise("unusable")
    )
    expected_hours = 24 * greatest(datediff("end_date", "start_date") + 1, lit(0)).cast(
        "long"
    )
    first_hour = 24 * unix_date("start_date").cast("long")
    parsed_times = array_compact(transform("time", lambda text: parse_timestamp(text)))
    hour_offsets = transform(
        "readable", lambda time: time_bucket_index(time, HOUR) - first_hour
    )
    covered_hours = array_distinct(
        F.filter(hour_offsets, lambda hour: (hour >= 0) & (hour < expected_hours))
    )
    length_diffs = array(
        *[array_size(measure) - time_count for measure in schemas.MEASURES]
    )

    def count_arrays_where(predicate: Callable[[Column], Column]) -> Column:
        return when(is_parsed, array_size(F.filter("surplus", predicate)))

    return (
        with_hourly_arrays(repartition_if_small(responses))
        .withColumns({"readable": parsed_times, "surplus": length_diffs})
        .select(
            "request_id",
            "location_id",
            status.alias("status"),
            expected_hours.alias("expected_hours"),
            time_count.cast("long").alias("time_entries"),
            (time_count - array_size("readable")).cast("long").alias("bad_times"),
            (expected_hours - array_size(covered_hours)).alias("missing_hours"),
            count_arrays_where(lambda diff: diff.isNull()).alias("absent_arrays"),
            count_arrays_where(lambda diff: diff < 0).alias("short_arrays"),
            count_arrays_where(lambda diff: diff > 0).alias("long_arrays"),
        )
    )
