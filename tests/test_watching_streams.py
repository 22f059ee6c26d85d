"""Tests for streams that update a table. Batch boundaries and restarts must not affect results."""

from functools import partial
from random import Random

import pyarrow.parquet as pq
import pytest

from barolake import schemas
from barolake.equivalent_sql import load_statement
from barolake.functions.times import HOUR
from barolake.sources.dataset import Dataset
from barolake.sources.lake import gold_table
from barolake.sources.topics import FolderTopic
from barolake.streaming import aggregates, alerts, sessions
from barolake.streaming.runner import AVAILABLE_NOW
from tests.building import (
    add_parquet_file,
    utc_time,
    list_data_files,
    landed,
    message,
    make_observation,
    payload,
)
from tests.comparing import assert_matches_sql, collect_sorted_rows, run_sql
from tests.stopping import stopped_before_move


@pytest.fixture
def check_in_pieces(spark, awkward_lake, lake):
    """Stream out-of-order rows in three runs, interrupt one, and compare with the reference SQL."""

    def check(query, source, schema, start, open_table):
        input_path = f"{lake.root}/inbox"
        table = open_table(spark, lake.report("result"))

        def run_stream():
            stream = start(
                spark, input_path, table.path, lake.checkpoint(query), AVAILABLE_NOW
            )
            stream.awaitTermination()

        rows = pq.read_table(f"{awkward_lake}/{source}.parquet").to_pylist()
        Random(1).shuffle(rows)
        add_parquet_file(input_path, schema, rows[0::3])
        run_stream()
        add_parquet_file(input_path, schema, rows[1::3])
        with stopped_before_move(into="_writes/done"):
            run_stream()
        add_parquet_file(input_path, schema, rows[2::3])
        run_stream()
        columns = run_sql(awkward_lake, load_statement(query)).columns
        assert_matches_sql(
            table.read().select(*columns), awkward_lake, load_statement(query)
        )

    return check


@pytest.fixture
def check_on_silver(check_in_pieces):
    return partial(check_in_pieces, source="silver_live", schema=schemas.SILVER)


@pytest.fixture
def check_on_bronze(check_in_pieces):
    return partial(check_in_pieces, source="bronze_messages", schema=schemas.BRONZE)


def test_hourly_gold(check_on_silver):
    check_on_silver(
        "stream_hourly_gold", start=aggregates.start_hourly_gold, open_table=gold_table
    )


def test_sliding_precipitation(check_on_silver):
    start = aggregates.start_sliding_precipitation
    open_table = aggregates.precipitation_table
    check_on_silver("stream_sliding_precipitation", start=start, open_table=open_table)


def test_record_alerts(check_on_silver, awkward_lake):
    def start(spark, silver_path, *args):
        gold_df = Dataset(spark, awkward_lake).gold
        return alerts.start_record_alerts(spark, silver_path, gold_df, *args)

    check_on_silver("stream_record_alerts", start=start, open_table=alerts.alerts_table)


def test_quality_monitor(check_on_bronze):
    start = aggregates.start_quality_monitor
    open_table = aggregates.message_quality_table
    check_on_bronze("stream_quality_monitor", start=start, open_table=open_table)


def test_feed_sessions(check_on_bronze):
    start = sessions.start_feed_sessions
    open_table = sessions.sessions_table
    check_on_bronze("stream_feed_sessions", start=start, open_table=open_table)


def test_latest_conditions(check_in_pieces):
    def start(spark, topic_path, *args):
        return aggregates.start_latest_conditions(
            spark, FolderTopic(spark, topic_path), *args
        )

    open_table = aggregates.conditions_table
    check_in_pieces(
        "stream_latest_conditions", "topic_messages", schemas.MESSAGE, start, open_table
    )


def test_late_message_merges_two_sessions_across_midnight(spark, lake):
    table = sessions.sessions_table(spark, lake.report("sessions"))

    def ingest_and_get_sessions(*timestamps):
        add_parquet_file(
            lake.bronze,
            schemas.BRONZE,
            [landed(0, "", kafka_timestamp=t) for t in timestamps],
        )
        sessions.start_feed_sessions(
            spark, lake.bronze, table.path, lake.checkpoint("sessions"), AVAILABLE_NOW
        ).awaitTermination()
        return collect_sorted_rows(table.read(), "first_at", "last_at", "messages")

    assert len(ingest_and_get_sessions(utc_time("23:50"), utc_time("00:10", 1))) == 2
    assert ingest_and_get_sessions(utc_time("00:00", 1)) == [
        (utc_time("23:50"), utc_time("00:10", 1), 3)
    ]


def test_watermark_bounds_state_and_drops_late_rows(spark, lake):
    for batch_times in (["06:00", "12:00"], ["06:30", "12:30"]):
        add_parquet_file(
            lake.silver.live,
            schemas.SILVER,
            [make_observation("a", utc_time(time)) for time in batch_times],
        )
        stream = aggregates.start_hourly_gold(
            spark,
            lake.silver.live,
            lake.gold,
            lake.checkpoint("gold"),
            AVAILABLE_NOW,
            HOUR,
        )
        stream.awaitTermination()
    counts = dict(
        collect_sorted_rows(
            gold_table(spark, lake.gold).read(), "hour_start", "records_count"
        )
    )
    assert counts == {utc_time("06:00"): 1, utc_time("12:00"): 2}
    assert stream.lastProgress.stateOperators[0].numRowsTotal == 1


def get_rewritten_partitions(table_path, action):
    files_before = list_data_files(table_path)
    action()
    return sorted(
        {file.parent.name[-2:] for file in files_before ^ list_data_files(table_path)}
    )


@pytest.mark.parametrize(
    ("start", "hours"),
    [
        (aggregates.start_hourly_gold, ["06"]),
        (aggregates.start_sliding_precipitation, ["03", "04", "05", "06"]),
    ],
)
def test_late_observation_rewrites_only_affected_hourly_partitions(
    spark, lake, start, hours
):
    def ingest_batch(*times):
        rows = [
            make_observation("a", utc_time(time), precipitation_mm=1.0)
            for time in times
        ]
        add_parquet_file(lake.silver.live, schemas.SILVER, rows)
        paths = lake.silver.live, lake.report("table"), lake.checkpoint("stream")
        start(spark, *paths, AVAILABLE_NOW).awaitTermination()

    ingest_batch("06:00", "07:00", "12:00")
    assert (
        get_rewritten_partitions(lake.report("table"), lambda: ingest_batch("06:30"))
        == hours
    )


def test_late_message_rewrites_only_affected_session_partitions(spark, lake):
    table = sessions.sessions_table(spark, lake.report("sessions"))

    def ingest_batch(*keys_and_times):
        rows = [
            landed(0, "", event_key=k, kafka_timestamp=utc_time(t))
            for k, t in keys_and_times
        ]
        add_parquet_file(lake.bronze, schemas.BRONZE, rows)
        paths = lake.bronze, table.path, lake.checkpoint("sessions")
        sessions.start_feed_sessions(spark, *paths, AVAILABLE_NOW).awaitTermination()

    ingest_batch(("a", "05:55"), ("a", "09:00"), ("b", "06:20"), ("b", "07:00"))
    assert get_rewritten_partitions(
        table.path, lambda: ingest_batch(("a", "06:05"))
    ) == ["05", "06"]
    assert (
        collect_sorted_rows(table.read(), "event_key", "messages")
        == [("a", 1), ("a", 2)] + [("b", 1)] * 2
    )


def test_conditions_table_preserves_initial_bucket_count(spark, lake):
    topic = FolderTopic(spark, lake.messages)
    path = lake.report("conditions")
    for num_buckets, time in [(5, "06:00"), (7, "07:00")]:
        events = [message(0, payload(city, utc_time(time))) for city in "abcdefgh"]
        add_parquet_file(lake.messages, schemas.MESSAGE, events)
        aggregates.start_latest_conditions(
            spark,
            topic,
            path,
            lake.checkpoint("conditions"),
            AVAILABLE_NOW,
            num_buckets,
        ).awaitTermination()
    table = aggregates.conditions_table(spark, path)
    assert table.partition_by == "bucket_of_5"
    assert (
        collect_sorted_rows(table.read(), "observed_at") == [(utc_time("07:00"),)] * 8
    )
