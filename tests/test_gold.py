"""Tests for the hourly rollup and Gold load strategies."""

import math

import pytest

from barolake import schemas
from barolake.operators.observations import aggregate_hourly
from barolake.sources.lake import gold_table, with_gold_date
from tests.building import utc_time, create_df, make_gold_row, make_observation
from tests.comparing import assert_same_rows, collect_sorted_rows


@pytest.fixture
def stored(spark, lake):
    """Return a Gold table seeded as if it was last loaded at noon today."""
    gold_rows = [
        make_gold_row("a", utc_time("09:00"), 1.0, display_name="A"),
        make_gold_row("b", utc_time("09:00"), 2.0),
        make_gold_row("a", utc_time("09:00", -1), 3.0),
    ]
    table = gold_table(spark, lake.gold)
    table.append(with_gold_date(create_df(spark, schemas.GOLD, gold_rows)))
    return table


def read_temperatures(table):
    rows = collect_sorted_rows(table.read(), "city", "hour_start", "avg_temperature_c")
    return {(city, hour): value for city, hour, value in rows}


def test_hourly_rollup_ignores_nulls_and_propagates_nan(spark):
    silver_rows = [
        make_observation(
            "a",
            utc_time("18:00"),
            22.0,
            relative_humidity_pct=60.0,
            wind_speed_kmh=10.0,
        ),
        make_observation(
            "a", utc_time("18:15"), 24.0, display_name="A", wind_speed_kmh=20.0
        ),
        make_observation("a", utc_time("18:59:59.999999"), None, precipitation_mm=0.25),
        make_observation("a", utc_time("19:00"), None),
        make_observation("b", utc_time("18:00"), math.nan),
        make_observation("b", utc_time("18:00"), -1.5),
    ]
    assert_same_rows(
        collect_sorted_rows(
            aggregate_hourly(create_df(spark, schemas.SILVER, silver_rows))
        ),
        [
            ("a", "A", utc_time("18:00"), 23.0, 22.0, 24.0, 60.0, 0.25, 15.0, 20.0, 3),
            ("a", None, utc_time("19:00"), None, None, None, None, 0.0, None, None, 1),
            (
                "b",
                None,
                utc_time("18:00"),
                math.nan,
                -1.5,
                math.nan,
                None,
                0.0,
                None,
                None,
                2,
            ),
        ],
    )
