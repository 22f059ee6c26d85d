"""Tests for the Bronze and Silver maintenance jobs."""

from pyspark.sql.functions import lit

from barolake import schemas
from barolake.plans import bronze_upkeep, silver_upkeep
from barolake.plans.backfill import run_backfill
from barolake.sources.lake import (
    SilverFolders,
    bronze_table,
    silver_table,
    sourced_table,
)
from barolake.sources.topics import FolderTopic
from barolake.streaming.runner import AVAILABLE_NOW
from barolake.streaming.silver import start_silver
from tests.building import (
    add_parquet_file,
    make_archive_response,
    utc_time,
    list_data_files,
    create_df,
    make_hourly_payload,
    landed,
    make_location,
    message,
    make_observation,
    payload,
)
from tests.comparing import collect_sorted_rows
from tests.stopping import stopped_before_move


def test_catch_up_fills_offset_gaps_without_duplicates(spark, lake):
    add_parquet_file(
        lake.bronze, schemas.BRONZE, [landed(offset, "old") for offset in (1, 2, 4)]
    )
    messages = [message(offset, "new") for offset in (2, 3, 4, 5)]
    messages += [
        message(2, "new", msg_partition=1),
        message(6, "new", msg_topic="other"),
    ]
    add_parquet_file(lake.messages, schemas.MESSAGE, messages)
    topic = FolderTopic(spark, lake.messages)
    original_files = list_data_files(lake.bronze)

    with stopped_before_move(into="_writes/done"):
        bronze_upkeep.catch_up(spark, topic, lake.bronze)
    assert bronze_upkeep.catch_up(spark, topic, lake.bronze).isEmpty()
    bronze_df = bronze_table(spark, lake.bronze).read()
    assert collect_sorted_rows(
        bronze_df, "kafka_partition", "kafka_offset", "raw_payload"
    ) == [
        (0, 1, "old"),
        (0, 2, "old"),
        (0, 3, "new"),
        (0, 4, "old"),
        (0, 5, "new"),
        (1, 2, "new"),
    ]
    assert original_files <= list_data_files(lake.bronze)


def test_quarantine_counts_rows_per_reason_and_is_idempotent(spark, lake):
    payloads = [None, "", "[]", payload("a", "junk"), payload("a", utc_time("10:00"))]
    add_parquet_file(
        lake.bronze, schemas.BRONZE, [landed(0, text) for text in payloads]
    )
    for _ in range(2):
        counts = bronze_upkeep.quarantine_invalid(
            spark, lake.bronze, lake.report("quarantine")
        )
        assert counts == {"no_payload": 2, "not_an_object": 1, "bad_observed_at": 1}


def test_recovery_adds_only_events_missing_from_all_silver_partitions(spark, lake):
    silver = silver_table(spark, lake.silver.live)
    wrong_partition_row = make_observation(
        "a", utc_time("10:00"), 1.0, observation_date=utc_time("00:00", -5).date()
    )
    silver.append(create_df(spark, schemas.SILVER, [wrong_partition_row]))
    events = [
        payload("a", utc_time(time_of_day), temperature_c=2)
        for time_of_day in ("10:00", "10:15", "10:15")
    ]
    add_parquet_file(lake.bronze, schemas.BRONZE, map(landed, range(3), events))

    recovered_counts = [
        silver_upkeep.recover_late_events(spark, lake.bronze, silver.path)
        for _ in range(2)
    ]
    assert recovered_counts == [{"2026-09-02": 1}, {}]
    assert collect_sorted_rows(silver.read(), "observed_at", "temperature_c") == [
        (utc_time("10:00"), 1.0),
        (utc_time("10:15"), 2.0),
    ]


def test_merge_prefers_live_rows_and_does_not_fill_nulls_from_duplicates(spark, lake):
    live_rows = [
        make_observation("a", utc_time("10:00"), None, collected_at=utc_time("10:05")),
        make_observation("a", utc_time("10:00"), 1.0, collected_at=None),
        make_observation("a", utc_time("10:00"), event_id=None),
    ]
    add_parquet_file(lake.silver.live, schemas.SILVER, live_rows)
    add_parquet_file(
        lake.silver.history,
        schemas.SILVER,
        [make_observation("a", utc_time("10:00"), 2.0)],
    )
    merged = silver_upkeep.merged_table(spark, lake.report("merged"))
    assert silver_upkeep.merge_paths(spark, lake.silver, merged.path) == 1
    assert collect_sorted_rows(merged.read(), "source", "temperature_c", "copies") == [
        ("live", None, 3)
    ]


def write_small_files(lake):
    """Write single-row files to live Silver: ten in today's partition and one in tomorrow's."""
    for day, file_count in enumerate([10, 1]):
        for minute in range(file_count):
            row = make_observation("a", utc_time(f"10:0{minute}", day))
            partition_dir = (
                f"{lake.silver.live}/observation_date={row['observation_date']}"
            )
            add_parquet_file(partition_dir, schemas.SILVER, [row])


def test_compaction_merges_small_files_and_respects_rows_per_file(spark, lake):
    write_small_files(lake)
    compacted = sourced_table(spark, lake.report("compacted"))
    silver_upkeep.compact(spark, lake.silver, compacted.path, rows_per_file=4)
    assert len(list_data_files(compacted.path)) == 3 + 1
    silver_upkeep.compact_in_place(spark, compacted.path)
    assert len(list_data_files(compacted.path)) == 1 + 1
    assert collect_sorted_rows(compacted.read()) == collect_sorted_rows(
        lake.silver.read(spark)
    )


def test_compact_in_place_skips_compact_partitions_and_recovers_from_interruption(
    spark, lake
):
    write_small_files(lake)
    original_rows = collect_sorted_rows(lake.silver.read(spark))
    original_files = list_data_files(lake.silver.live)
    with stopped_before_move(into=f"{lake.silver.live}/observation_date"):
        silver_upkeep.compact_in_place(spark, lake.silver.live)
    assert collect_sorted_rows(lake.silver.read(spark)) == original_rows
    silver_upkeep.compact_in_place(spark, lake.silver.live)
    assert collect_sorted_rows(lake.silver.read(spark)) == original_rows
    assert [
        file in original_files for file in sorted(list_data_files(lake.silver.live))
    ] == [False, True]


def test_recompaction_preserves_rows_and_backfill_replaces_only_history_rows(
    spark, lake
):
    add_parquet_file(
        lake.silver.live,
        schemas.SILVER,
        [make_observation("a", utc_time("10:00"), 1.0)],
    )
    add_parquet_file(
        lake.silver.history,
        schemas.SILVER,
        [make_observation("a", utc_time("11:00"), 2.0)],
    )
    folders = lake.silver
    for name in ("once", "twice"):
        compacted = sourced_table(spark, lake.report(name))
        silver_upkeep.compact(spark, folders, compacted.path)
        assert collect_sorted_rows(compacted.read()) == collect_sorted_rows(
            lake.silver.read(spark)
        )
        folders = SilverFolders(compacted.path, f"{compacted.path}/")

    add_parquet_file(lake.locations, schemas.LOCATION, [make_location(1, "a")])
    response = make_archive_response(
        1, 1, make_hourly_payload(utc_time("11:00"), [3.0])
    )
    add_parquet_file(lake.archive_responses, schemas.ARCHIVE_RESPONSE, [response])
    run_backfill(
        spark,
        lake.locations,
        lake.archive_responses,
        compacted.path,
        lake.report("log"),
    )
    assert collect_sorted_rows(compacted.read(), "source", "temperature_c") == [
        ("history", 3.0),
        ("live", 1.0),
    ]


def test_compact_in_place_preserves_columns_present_in_only_some_files(spark, lake):
    write_small_files(lake)
    late_df = silver_upkeep.mark_recovered(
        create_df(spark, schemas.SILVER, [make_observation("b", utc_time("09:00"))])
    )
    late_df = late_df.withColumn("note", lit("by hand"))
    table = silver_table(spark, lake.silver.live, late_df.schema.toNullable())
    table.append(late_df)
    original_rows = collect_sorted_rows(table.read())
    silver_upkeep.compact_in_place(spark, table.path)
    assert (
        collect_sorted_rows(table.read()) == original_rows
        and len(list_data_files(table.path)) == 2
    )


def test_catch_up_on_file_sink_bronze_is_idempotent_and_propagates_to_silver(
    spark, lake
):
    events = [payload("a", utc_time(f"10:0{minute}")) for minute in range(3)]
    add_parquet_file(f"{lake.root}/inbox", schemas.BRONZE, [landed(0, events[0])])
    writer = (
        bronze_table(spark, f"{lake.root}/inbox")
        .stream()
        .writeStream.trigger(availableNow=True)
    )
    writer.start(
        lake.bronze, checkpointLocation=lake.checkpoint("sink")
    ).awaitTermination()
    add_parquet_file(lake.messages, schemas.MESSAGE, map(message, range(3), events))

    topic = FolderTopic(spark, lake.messages)
    assert [
        bronze_upkeep.catch_up(spark, topic, lake.bronze).count() for _ in range(2)
    ] == [2, 0]
    assert collect_sorted_rows(
        bronze_table(spark, lake.bronze).read(), "kafka_offset"
    ) == [(0,), (1,), (2,)]
    folders = lake.bronze, lake.silver.live, lake.checkpoint("silver")
    start_silver(spark, *folders, AVAILABLE_NOW).awaitTermination()
    assert (
        collect_sorted_rows(sourced_table(spark, lake.silver.live).read(), "source")
        == [("live",)] * 3
    )
