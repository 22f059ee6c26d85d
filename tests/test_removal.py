"""Tests for data retention, city retirement, message repair and location versioning."""

from pathlib import Path

import pytest

from barolake import schemas
from barolake.plans.locations import history_table, rebuild_history
from barolake.plans.removal import expire_old_rows, retire_cities
from barolake.plans.repair import replay_rejected
from barolake.session import setting
from barolake.sources.lake import bronze_table, gold_table, silver_table, with_gold_date
from tests.building import (
    TODAY,
    add_parquet_file,
    utc_time,
    list_data_files,
    create_df,
    make_gold_row,
    landed,
    make_location,
    make_observation,
    payload,
    format_time,
    expected_event_id,
)
from tests.comparing import collect_sorted_rows
from tests.stopping import stopped_before_move


@pytest.fixture
def filled(spark, lake):
    """Seed the lake: Gold has 09:00 for both cities, but one ``b`` row was not collected before that load."""
    messages = [
        payload("a", utc_time("09:00")),
        payload("b", utc_time("08:00")),
        "junk",
        "junk",
    ]
    bronze_rows = [
        landed(offset, text, event_key="b") for offset, text in enumerate(messages)
    ]
    bronze_rows.append(landed(9, "junk", event_key=None, ingested_at=utc_time("13:00")))
    live_rows = [
        make_observation(city, utc_time("09:00", day))
        for city in "ab"
        for day in (0, 1)
    ]
    history_rows = [make_observation("a", utc_time("09:30"))]
    history_rows.append(
        make_observation("b", utc_time("09:30"), collected_at=utc_time("12:00"))
    )
    gold_df = create_df(
        spark, schemas.GOLD, [make_gold_row(city, utc_time("09:00")) for city in "ab"]
    )
    bronze_table(spark, lake.bronze).append(
        create_df(spark, schemas.BRONZE, bronze_rows)
    )
    silver_table(spark, lake.silver.live).append(
        create_df(spark, schemas.SILVER, live_rows)
    )
    silver_table(spark, lake.silver.history).append(
        create_df(spark, schemas.SILVER, history_rows)
    )
    gold_table(spark, lake.gold).append(with_gold_date(gold_df))
    return lake


@pytest.mark.parametrize("stop_in", [None, "silver_live.parquet/observation_date"])
def test_expires_old_rows_unless_missing_downstream(spark, filled, stop_in):
    def expire():
        cutoffs = utc_time("13:00"), utc_time("09:00", 1)
        return expire_old_rows(
            spark, filled.bronze, filled.silver, filled.gold, *cutoffs
        )

    recent_files = {
        file
        for file in list_data_files(filled.silver.live)
        if str(TODAY) not in str(file)
    }
    if stop_in:
        with stopped_before_move(into=stop_in):
            expire()
    counts = collect_sorted_rows(expire())
    assert [row[:4] for row in counts] == [
        ("bronze", TODAY, 1, 1),
        ("history", TODAY, 0, 1),
        ("live", TODAY, 0, 1),
        ("live", utc_time("09:00", 1).date(), 2, 0),
    ]
    assert collect_sorted_rows(
        bronze_table(spark, filled.bronze).read(), "kafka_offset"
    ) == [(1,), (9,)]
    assert recent_files <= list_data_files(filled.silver.live)
    if not stop_in:
        assert [row[4] for row in counts] == [3, 1, 1, 0]
        assert not list(Path(filled.root).glob("*/_writes/replaced/*"))


@pytest.mark.parametrize(
    "stop_in", ["retired/live/_writes/done", "messages.parquet/_writes/ready"]
)
def test_interrupted_retirement_archives_rows_exactly_once_on_retry(
    spark, filled, stop_in
):
    def retire():
        layers = filled.bronze, filled.silver, filled.gold
        return collect_sorted_rows(
            retire_cities(spark, filled.locations, *layers, filled.report("retired"))
        )

    with pytest.raises(FileNotFoundError):
        retire()
    add_parquet_file(
        filled.locations,
        schemas.LOCATION,
        [make_location(1, "a", None), make_location(2, "B")],
    )
    rows_to_archive = collect_sorted_rows(
        silver_table(spark, filled.silver.live).read().filter("city = 'b'")
    )
    with stopped_before_move(into=stop_in):
        retire()
    assert [row for row in retire() if row[1] != "a"] == [
        ("bronze", "b", 0, 3),
        ("bronze", None, 1, 0),
        ("gold", "b", 0, 1),
        ("history", "b", 0, 1),
        ("live", "b", 0, 2),
    ]
    archived_df = spark.read.parquet(f"{filled.report('retired')}/live")
    assert collect_sorted_rows(archived_df, *schemas.SILVER.names) == rows_to_archive


def test_repairs_missing_event_id_or_city_only_when_derivable(spark, filled):
    def make_payload_without_city(city, time_of_day):
        return payload(
            None,
            utc_time(time_of_day),
            event_id=expected_event_id(city, format_time(utc_time(time_of_day))),
        )

    outcomes = {
        payload("a", utc_time("10:00"), event_id=None, temperature_c=3): [
            "recovered",
            "repeat",
        ],
        make_payload_without_city("a", "11:00"): ["recovered"],
        make_payload_without_city("b", "11:00"): ["unrepairable"],
        payload("a", "soon", event_id=None): ["unrepairable"],
        payload(None, utc_time("10:00"), event_id=None): ["unrepairable"],
        payload("b", utc_time("08:00"), event_id=None): ["known"],
        payload("b", utc_time("09:00"), event_id=None): ["known"],
    }
    rows = [
        (n, text, outcome)
        for n, text in enumerate(outcomes, 10)
        for outcome in outcomes[text]
    ]
    add_parquet_file(
        filled.bronze,
        schemas.BRONZE,
        [landed(offset, text) for offset, text, _ in rows],
    )
    first_run, second_run = (
        replay_rejected(spark, filled.bronze, filled.silver.live) for _ in range(2)
    )
    actual_outcomes = collect_sorted_rows(
        first_run.filter("kafka_offset >= 10"), "kafka_offset", "outcome"
    )
    assert actual_outcomes == [(offset, outcome) for offset, _, outcome in rows]
    assert set(collect_sorted_rows(second_run, "outcome")) == {
        ("known",),
        ("unrepairable",),
    }
    recovered_df = (
        silver_table(spark, filled.silver.live)
        .with_stored_columns()
        .read()
        .filter("recovered")
    )
    expected = [("a", utc_time("10:00"), 3.0), ("a", utc_time("11:00"), None)]
    assert (
        collect_sorted_rows(recovered_df, "city", "observed_at", "temperature_c")
        == expected
    )


def test_location_history_forward_fills_attributes_and_versions_reverted_values(
    spark, lake
):
    states = [
        (None, None),
        ("A", 1.0),
        (None, None),
        ("A", float("nan")),
        ("B", None),
        ("A", 1.0),
    ]
    silver_rows = [
        make_observation(
            "a", utc_time(f"0{hour}:00"), display_name=name, latitude=lat, longitude=2.0
        )
        for hour, (name, lat) in enumerate(states)
    ]
    add_parquet_file(lake.silver.live, schemas.SILVER, [*silver_rows, silver_rows[1]])
    history = history_table(spark, lake.report("history"))
    for coalesce_enabled in ("true", "false"):
        with setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", coalesce_enabled
        ):
            rebuild_history(spark, lake.silver, history.path)
        assert collect_sorted_rows(history.read()) == [
            ("a", 1, None, None, None, utc_time("00:00"), utc_time("01:00"), 1),
            ("a", 2, "A", 1.0, 2.0, utc_time("01:00"), utc_time("04:00"), 4),
            ("a", 3, "B", 1.0, 2.0, utc_time("04:00"), utc_time("05:00"), 1),
            ("a", 4, "A", 1.0, 2.0, utc_time("05:00"), None, 1),
        ]
