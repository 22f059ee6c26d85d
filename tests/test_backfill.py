"""Tests for backfilling the history table from archive responses."""

import pytest

from barolake import schemas
from barolake.operators import archive
from barolake.plans.backfill import run_backfill
from barolake.plans.end_to_end import run_backfill_to_gold
from barolake.plans.silver_upkeep import compact
from barolake.sources.lake import gold_table, silver_table, sourced_table
from tests.building import (
    TODAY,
    add_parquet_file,
    make_archive_response,
    utc_time,
    list_data_files,
    create_df,
    make_hourly_payload,
    make_location,
    make_observation,
    expected_event_id,
)
from tests.comparing import collect_sorted_rows
from tests.stopping import stopped_before_move

LOCATIONS = [make_location(1, "a"), make_location(2, "b")]
TOMORROW = utc_time("00:00", 1).date()


@pytest.fixture
def history(spark, lake):
    """Seed the history table with rows for two cities today and one of them tomorrow."""
    add_parquet_file(lake.locations, schemas.LOCATION, LOCATIONS)
    existing_rows = [
        make_observation("a", utc_time("01:00"), 1.0),
        make_observation("a", utc_time("02:00"), 2.0),
        make_observation("b", utc_time("01:00"), 3.0),
        make_observation("a", utc_time("01:00", 1), 4.0),
        make_observation(None, utc_time("01:00"), 5.0),
    ]
    table = silver_table(spark, lake.silver.history)
    table.append(create_df(spark, schemas.SILVER, existing_rows))
    return table


def backfill(spark, lake, *responses, into=None, **options):
    add_parquet_file(lake.archive_responses, schemas.ARCHIVE_RESPONSE, responses)
    target_path = into or lake.silver.history
    report_path = lake.report("backfill")
    return run_backfill(
        spark,
        lake.locations,
        lake.archive_responses,
        target_path,
        report_path,
        **options
    )


def read_temperatures(table):
    return sorted(
        value for (value,) in collect_sorted_rows(table.read(), "temperature_c")
    )


def test_explode_hours_emits_one_row_per_valid_timestamp(spark):
    payload = make_hourly_payload(utc_time("22:00"), [20, "19", 18.5]) | {
        "precipitation": [0.5],
        "wind_speed_10m": [1, 2, 3, 4, 5],
    }
    payload["time"].append("junk")
    responses_df = create_df(
        spark, schemas.ARCHIVE_RESPONSE, [make_archive_response(1, 1, payload)]
    )
    hourly_df = archive.explode_hours(
        responses_df, create_df(spark, schemas.LOCATION, LOCATIONS)
    )
    measures = ["temperature_c", "precipitation_mm", "wind_speed_kmh", "rain_mm"]
    assert collect_sorted_rows(hourly_df, "observed_at", *measures) == [
        (utc_time("22:00"), 20.0, 0.5, 1.0, None),
        (utc_time("23:00"), None, None, 2.0, None),
        (utc_time("00:00", 1), 18.5, None, 3.0, None),
    ]
    assert (expected_event_id("a", "2026-09-02T22:00"),) in collect_sorted_rows(
        hourly_df, "event_id"
    )


def test_overwrites_only_affected_city_days(spark, lake, history):
    unaffected_files = {
        file for file in list_data_files(history.path) if str(TOMORROW) in str(file)
    }
    backfill(
        spark,
        lake,
        make_archive_response(1, 1, make_hourly_payload(utc_time("09:00"), [9])),
    )
    assert read_temperatures(history) == [3.0, 4.0, 5.0, 9.0]
    assert unaffected_files and unaffected_files <= list_data_files(history.path)
    backfill(spark, lake)
    assert read_temperatures(history) == [3.0, 4.0, 5.0, 9.0]


def test_uses_latest_response_for_each_city_day(spark, lake, history):
    result = backfill(
        spark,
        lake,
        make_archive_response(
            3,
            1,
            make_hourly_payload(utc_time("23:00"), [10, 11, 12]),
            collected_at=utc_time("00:00", 2),
        ),
        make_archive_response(1, 1, make_hourly_payload(utc_time("05:00"), [20, 21])),
        make_archive_response(2, 1, make_hourly_payload(utc_time("05:00"), [30])),
    )
    assert read_temperatures(history) == [3.0, 5.0, 11.0, 12.0, 30.0]
    assert collect_sorted_rows(result.manifest) == [
        ("city", "a", None, 3),
        ("day", "a", TODAY, 1),
        ("day", "a", TOMORROW, 2),
        ("total", None, None, 3),
    ]


def test_skips_and_reports_invalid_responses(spark, lake, history):
    backfill(
        spark,
        lake,
        make_archive_response(
            1, 1, make_hourly_payload(utc_time("05:00"), [20]), http_status=500
        ),
        make_archive_response(2, 99, make_hourly_payload(utc_time("05:00"), [20])),
        make_archive_response(3, 1, {"time": []}),
    )
    assert read_temperatures(history) == [1.0, 2.0, 3.0, 4.0, 5.0]
    skipped_df = spark.read.parquet(lake.report("backfill/skipped"))
    assert collect_sorted_rows(skipped_df, "request_id", "skip_reason") == [
        (1, "call_failed"),
        (2, "unknown_location"),
        (3, "no_observation"),
    ]


def test_overwrites_only_days_in_date_range(spark, lake, history):
    two_day_response = make_archive_response(
        1, 1, make_hourly_payload(utc_time("23:00"), [10, 11]), end_date=TOMORROW
    )
    backfill(spark, lake, two_day_response, start=TOMORROW, end=TOMORROW)
    assert read_temperatures(history) == [1.0, 2.0, 3.0, 5.0, 11.0]
    with pytest.raises(ValueError, match="before the start"):
        backfill(spark, lake, start=TOMORROW, end=TODAY)


def test_backfill_into_compacted_silver_preserves_streamed_rows(spark, lake, history):
    add_parquet_file(
        lake.silver.live,
        schemas.SILVER,
        [make_observation("a", utc_time("01:00"), 0.5)],
    )
    table = sourced_table(spark, lake.report("compacted"))
    compact(spark, lake.silver, table.path)
    response = make_archive_response(1, 1, make_hourly_payload(utc_time("09:00"), [9]))
    backfill(spark, lake, response, into=table.path)
    assert read_temperatures(table) == [0.5, 3.0, 4.0, 5.0, 9.0]


def test_rerun_refreshes_gold_after_failure_between_silver_and_gold_writes(
    spark, lake, history
):
    response = make_archive_response(1, 1, make_hourly_payload(utc_time("09:00"), [9]))
    add_parquet_file(lake.archive_responses, schemas.ARCHIVE_RESPONSE, [response])
    add_parquet_file(
        lake.silver.live,
        schemas.SILVER,
        [make_observation("a", utc_time("09:30"), 11.0)],
    )
    paths = (
        lake.locations,
        lake.archive_responses,
        lake.silver,
        lake.gold,
        lake.report("backfill"),
    )
    with stopped_before_move(into=lake.gold):
        run_backfill_to_gold(spark, *paths)
    assert collect_sorted_rows(run_backfill_to_gold(spark, *paths)) == [
        ("a", utc_time("09:00"), "insert")
    ]
    gold_df = gold_table(spark, lake.gold).read()
    assert collect_sorted_rows(gold_df, "city", "avg_temperature_c") == [("a", 10.0)]
