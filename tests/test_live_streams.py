"""Tests for live pipeline stream output across micro-batches, failures and restarts."""

import json

import pytest

from barolake import schemas
from barolake.functions.times import HOUR
from barolake.plans.end_to_end import run_live_path
from barolake.sources.lake import bronze_table, gold_table, silver_table
from barolake.sources.topics import FolderTopic
from barolake.streaming.aggregates import start_hourly_gold
from barolake.streaming.bronze import start_bronze
from barolake.streaming.ingest import start_ingest
from barolake.streaming.replay import replay_by_hour
from barolake.streaming.runner import AVAILABLE_NOW, await_all, start_stream
from barolake.streaming.silver import start_silver, deduplicate_within_batches
from tests.building import (
    add_parquet_file,
    utc_time,
    list_data_files,
    create_df,
    landed,
    make_current_response,
    make_location,
    message,
    make_observation,
    payload,
)
from tests.comparing import collect_sorted_rows
from tests.stopping import stopped_before_move

# Inject failures just before and just after a batch is committed to a table.
FAILURE_POINTS = ["_writes/ready", "_writes/done"]


def append_bronze_file(lake, *event_times, **fields):
    rows = [
        landed(0, payload("a", utc_time(event_time), **fields))
        for event_time in event_times
    ]
    add_parquet_file(lake.bronze, schemas.BRONZE, rows)


def run_silver(spark, lake, **options):
    paths = lake.bronze, lake.silver.live, lake.checkpoint("silver")
    stream = start_silver(spark, *paths, AVAILABLE_NOW, **options)
    stream.awaitTermination()
    return stream


def read_silver_rows(spark, lake, *columns):
    return sorted(
        collect_sorted_rows(silver_table(spark, lake.silver.live).read(), *columns)
    )


@pytest.mark.parametrize("stop", FAILURE_POINTS)
def test_ingest_logs_skipped_responses_and_recovers_without_data_loss(
    spark, lake, stop
):
    add_parquet_file(lake.locations, schemas.LOCATION, [make_location(1, "a")])
    responses = [
        make_current_response(1, 1, {"time": "2026-09-02T10:00"}),
        make_current_response(2, 1, None, http_status=None, error_text="timed out"),
    ]
    add_parquet_file(lake.current_responses, schemas.CURRENT_RESPONSE, responses)
    topic = FolderTopic(spark, lake.messages)
    skip_log_path = lake.report("skipped")
    args = (
        lake.locations,
        lake.current_responses,
        topic,
        skip_log_path,
        lake.checkpoint("ingest"),
    )
    with stopped_before_move(into=stop):
        start_ingest(spark, *args, AVAILABLE_NOW).awaitTermination()
    start_ingest(spark, *args, AVAILABLE_NOW).awaitTermination()

    ((value,),) = collect_sorted_rows(topic.read(), "msg_value")
    assert json.loads(value)["observed_at"] == "2026-09-02T10:00"
    assert collect_sorted_rows(
        spark.read.parquet(skip_log_path), "city", "error_text"
    ) == [("a", "timed out")]


@pytest.mark.parametrize("stop", FAILURE_POINTS)
def test_bronze_writes_messages_exactly_once_after_failure(spark, lake, stop):
    args = FolderTopic(spark, lake.messages), lake.bronze, lake.checkpoint("bronze")
    add_parquet_file(
        lake.messages, schemas.MESSAGE, [message(1, "same"), message(2, "same")]
    )
    with stopped_before_move(into=stop):
        start_bronze(spark, *args, AVAILABLE_NOW).awaitTermination()
    add_parquet_file(
        lake.messages,
        schemas.MESSAGE,
        [message(3, None), message(4, "", msg_topic="other")],
    )
    start_bronze(spark, *args, AVAILABLE_NOW).awaitTermination()

    bronze_rows = collect_sorted_rows(
        bronze_table(spark, lake.bronze).read(), "kafka_offset", "ingested_at"
    )
    assert [offset for offset, ingested_at in bronze_rows if ingested_at] == [1, 2, 3]


def test_watermark_lags_one_batch_and_drops_rows_at_boundary(spark, lake):
    batches = [
        ["10:00", "10:00", "10:15"],
        ["12:00"],
        ["10:05", "12:00"],
        ["10:10", "11:30", "11:31", "10:00"],
    ]
    bronze_rows = [
        landed(
            0,
            payload("a", utc_time(event_time)),
            ingested_at=utc_time("13:00") + batch_index * HOUR,
        )
        for batch_index, event_times in enumerate(batches)
        for event_time in event_times
    ]
    replayed_df = replay_by_hour(create_df(spark, schemas.BRONZE, bronze_rows), lake)
    assert sorted(collect_sorted_rows(replayed_df, "batch_hour", "observed_at")) == [
        (utc_time("13:00"), utc_time("10:00")),
        (utc_time("13:00"), utc_time("10:15")),
        (utc_time("14:00"), utc_time("12:00")),
        (utc_time("15:00"), utc_time("10:05")),
        (utc_time("16:00"), utc_time("11:31")),
    ]


@pytest.mark.parametrize(("forget_ids", "ids_held"), [(False, 4), (True, 1)])
def test_silver_restores_dedup_state_and_watermark_on_restart(
    spark, lake, forget_ids, ids_held
):
    append_bronze_file(lake, "10:00", "12:00", temperature_c=1)
    run_silver(spark, lake, forget_ids=forget_ids)
    initial_files = list_data_files(lake.silver.live)
    append_bronze_file(lake, "11:30", "11:31", "12:00", "15:00", temperature_c=2)
    stream = run_silver(spark, lake, forget_ids=forget_ids)

    assert read_silver_rows(spark, lake, "observed_at", "temperature_c") == [
        (utc_time("10:00"), 1),
        (utc_time("11:31"), 2),
        (utc_time("12:00"), 1),
        (utc_time("15:00"), 2),
    ]
    assert stream.lastProgress.stateOperators[0].numRowsTotal == ids_held
    files_before_rerun = list_data_files(lake.silver.live)
    run_silver(spark, lake, forget_ids=forget_ids)
    assert initial_files < files_before_rerun == list_data_files(lake.silver.live)


@pytest.mark.parametrize("stop", FAILURE_POINTS)
def test_silver_deduplicates_against_interrupted_batch(spark, lake, stop):
    append_bronze_file(lake, "12:00", temperature_c=1)
    with stopped_before_move(into=stop):
        run_silver(spark, lake)
    append_bronze_file(lake, "12:00", "12:15", temperature_c=2)
    run_silver(spark, lake)
    assert read_silver_rows(spark, lake, "observed_at", "temperature_c") == [
        (utc_time("12:00"), 1),
        (utc_time("12:15"), 2),
    ]


def test_event_id_reused_hours_later_is_written_once(spark, lake):
    append_bronze_file(lake, "10:00", event_id="reused")
    append_bronze_file(lake, "14:00")
    run_silver(spark, lake)
    append_bronze_file(lake, "15:00", event_id="reused")
    append_bronze_file(lake, "09:00", "15:00", event_id="late, then timely")
    run_silver(spark, lake)
    ids_by_time = dict(read_silver_rows(spark, lake, "observed_at", "event_id"))
    assert len(read_silver_rows(spark, lake, "event_id")) == 3
    assert (ids_by_time[utc_time("10:00")], ids_by_time[utc_time("15:00")]) == (
        "reused",
        "late, then timely",
    )


def test_deduplicates_within_batches_before_shuffle(spark):
    duplicates = [
        make_observation("a", utc_time("10:00"), float(i)) for i in range(3000)
    ]
    df = create_df(
        spark,
        schemas.SILVER,
        [*duplicates, make_observation("b", utc_time("10:00"), -1.0)],
    ).coalesce(1)
    assert collect_sorted_rows(
        deduplicate_within_batches(df), "city", "temperature_c"
    ) == [("a", 0.0), ("b", -1.0)]


def test_streams_can_start_before_input_exists(spark, lake):
    topic = FolderTopic(spark, lake.messages)
    interval = 0.1
    streams = [
        start_bronze(spark, topic, lake.bronze, lake.checkpoint("bronze"), interval),
        start_silver(
            spark, lake.bronze, lake.silver.live, lake.checkpoint("silver"), interval
        ),
        start_hourly_gold(
            spark, lake.silver.live, lake.gold, lake.checkpoint("gold"), interval
        ),
    ]
    try:
        for event_times in (["10:00"], ["10:00", "10:15"]):
            messages = [
                message(0, payload("a", utc_time(event_time)))
                for event_time in event_times
            ]
            add_parquet_file(lake.messages, schemas.MESSAGE, messages)
            # The first call may return after a file listing that began before the new files existed.
            for stream in streams:
                stream.processAllAvailable()
                stream.processAllAvailable()
    finally:
        for stream in streams:
            stream.stop()
    gold_df = gold_table(spark, lake.gold).read()
    assert collect_sorted_rows(gold_df, "hour_start", "records_count") == [
        (utc_time("10:00"), 2)
    ]


def test_await_all_stops_other_streams_when_one_fails(spark, lake):
    def start_rate_stream(name, write_batch):
        rate_df = (
            spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
        )
        return start_stream(
            rate_df, write_batch, lake.checkpoint(name), interval_seconds=1
        )

    healthy_stream = start_rate_stream("healthy", lambda _batch, _id: None)
    with pytest.raises(Exception, match="division by zero"):
        await_all(
            [healthy_stream, start_rate_stream("failing", lambda _batch, _id: 1 / 0)]
        )
    assert not healthy_stream.isActive


def test_live_pipeline_produces_same_gold_after_failure_at_each_stage(spark, lake):
    add_parquet_file(lake.locations, schemas.LOCATION, [make_location(1, "a")])
    readings = [("10:00", 10), ("10:00", 99), ("10:15", 200), ("04:00", 5)]
    responses = [
        make_current_response(
            response_id,
            1,
            {"time": f"2026-09-02T{event_time}", "temperature_2m": value},
        )
        for response_id, (event_time, value) in enumerate(readings)
    ]
    add_parquet_file(lake.current_responses, schemas.CURRENT_RESPONSE, responses[:1])
    for stage_path in (lake.messages, lake.bronze, lake.silver.live, lake.gold):
        with stopped_before_move(into=f"{stage_path}/_writes/done"):
            run_live_path(spark, lake.locations, lake.current_responses, lake)
    add_parquet_file(lake.current_responses, schemas.CURRENT_RESPONSE, responses[1:])
    run_live_path(spark, lake.locations, lake.current_responses, lake)

    gold_df = gold_table(spark, lake.gold).read()
    assert sorted(
        collect_sorted_rows(gold_df, "hour_start", "avg_temperature_c", "records_count")
    ) == [
        (utc_time("04:00"), 5.0, 1),
        (utc_time("10:00"), 105.0, 2),
    ]
