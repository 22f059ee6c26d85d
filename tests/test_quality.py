"""Tests for the Silver data quality checks."""

import math

import pytest

from barolake import schemas
from barolake.plans.quality import QualityError, run_quality
from tests.building import add_parquet_file, utc_time, make_observation

NOON = utc_time("12:00")


def test_accepts_boundary_values_null_temperatures_and_empty_strings(spark, lake):
    live_rows = [
        make_observation("", NOON, value, event_id="") for value in (-100.0, 70.0, None)
    ]
    add_parquet_file(lake.silver.live, schemas.SILVER, live_rows)
    add_parquet_file(lake.silver.history, schemas.SILVER, [make_observation("a", NOON)])
    assert run_quality(spark, lake.silver) == 4


@pytest.mark.parametrize(
    ("rows", "rule", "observed"),
    [
        ([], "total_rows", 0),
        ([make_observation(None, None, event_id=None)], "null_event_id", 1),
        (
            [make_observation("a", NOON, 71.0), make_observation(None, NOON)],
            "null_city",
            1,
        ),
        ([make_observation("a", None)], "null_observed_at", 1),
        (
            [make_observation("a", NOON, t) for t in (-100.25, 70.25, math.nan)],
            "invalid_temperature",
            3,
        ),
    ],
)
def test_raises_on_first_failed_rule(spark, lake, rows, rule, observed):
    add_parquet_file(lake.silver.history, schemas.SILVER, rows)
    with pytest.raises(QualityError, match=rule) as exc_info:
        run_quality(spark, lake.silver)
    assert (exc_info.value.rule, exc_info.value.observed) == (rule, observed)
