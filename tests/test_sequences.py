"""Test that time-sliced operators match a single pass over each full series."""

from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_seconds

from barolake import schemas
from barolake.functions.times import DAY, HOUR, MINUTE, to_micros
from barolake.operators import sequences
from barolake.reports.series import temperature_smoothing
from barolake.session import configure
from tests.building import utc_time, create_df, make_gold_row
from tests.comparing import assert_same_rows, collect_sorted_rows

POINT_SCHEMA = schemas.schema_of(
    key=schemas.TEXT, time=schemas.INSTANT, value=schemas.INT
)
KEYS = ("a", "b", None)
SPANS = [MINUTE, 7 * MINUTE, HOUR, 100 * DAY]


def make_series(key):
    """Yield an irregular time series that spans the Unix epoch and has long runs of equal values."""
    rng = Random(str(key))
    time = utc_time("20:00").replace(1969, 12, 31)
    value = 0
    for _ in range(150):
        time += rng.choice([1, 1, 1, 2, 40]) * MINUTE
        value = rng.choice([value] * 9 + [rng.randrange(5)])
        yield time, value


@pytest.fixture(scope="module")
def points(spark):
    """Create the test series with partition coalescing off, so this small input spans several slices."""
    session = configure(spark.newSession())
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        {"key": key, "time": t, "value": value}
        for key in KEYS
        for t, value in make_series(key)
    ]
    return create_df(session, POINT_SCHEMA, rows)


@pytest.mark.parametrize("width", [*SPANS, sequences.EQUAL_ROW_SLICES], ids=str)
def test_find_consecutive_pairs(points, width):
    pairs_df = sequences.find_consecutive_pairs(
        points, ["key"], ["time", "value"], width, lambda a, b: a["value"] != b["value"]
    )
    expected = [
        (key, *a, *b)
        for key in KEYS
        for a, b in pairwise(make_series(key))
        if a[1] != b[1]
    ]
    assert_same_rows(
        collect_sorted_rows(pairs_df, "key", "earlier.*", "later.*"), expected
    )


@pytest.mark.parametrize("width", [*SPANS, sequences.EQUAL_ROW_SLICES], ids=str)
def test_find_runs(points, width):
    runs_df = sequences.find_runs(
        points,
        ["key"],
        ["time", "value"],
        width,
        continues=lambda earlier, later: earlier["value"] == later["value"],
        figures={"length": (F.sum, lit(1))},
        keep=col("length") >= 4,
    )
    expected = []
    for key in KEYS:
        runs = []
        for time, value in make_series(key):
            if not runs or runs[-1][0] != value:
                runs.append((value, []))
            runs[-1][1].append(time)
        expected += [
            (key, times[0], times[-1], len(times))
            for _, times in runs
            if len(times) >= 4
        ]
    assert_same_rows(
        collect_sorted_rows(runs_df, "key", "first.time", "last.time", "length"),
        expected,
    )


@pytest.mark.parametrize("width", SPANS, ids=str)
def test_range_window_over_overlapping_slices(points, width):
    lookback, lookahead = 45 * MINUTE, 2 * MINUTE
    window = sequences.sliced_window("time", "key").rangeBetween(
        -to_micros(lookback), to_micros(lookahead)
    )
    sliced_df = sequences.assign_overlapping_slices(
        points, "time", lookback, width, lookahead
    )
    totals_df = sliced_df.withColumn("total", F.sum("value").over(window)).filter(
        sequences.OWN
    )
    expected = [
        (
            key,
            time,
            sum(
                value
                for other_time, value in make_series(key)
                if -lookback <= other_time - time <= lookahead
            ),
        )
        for key in KEYS
        for time, _ in make_series(key)
    ]
    assert_same_rows(collect_sorted_rows(totals_df, "key", "time", "total"), expected)


@pytest.mark.parametrize("width", SPANS, ids=str)
def test_compute_preceding_max(points, width):
    trending_df = points.withColumn(
        "value", col("value") * 20 + unix_seconds("time") / 60
    )
    rows = collect_sorted_rows(trending_df, "time", "value")
    expected = {
        time: max(
            (value for other_time, value in rows if other_time < time), default=None
        )
        for time, _ in rows
    }
    assert (
        dict(
            collect_sorted_rows(
                sequences.compute_preceding_max(trending_df, "time", "value", width)
            )
        )
        == expected
    )


@pytest.mark.parametrize("half_life", SPANS, ids=str)
def test_exponential_smoothing_matches_recurrence(spark, half_life):
    rng = Random(1)
    time = utc_time("00:00")
    smoothed = None
    gold_rows = []
    expected = []
    for _ in range(2000):
        step = rng.choice([1] * 50 + [5, 900]) * HOUR
        temperature = rng.uniform(-30, 40)
        time = time + step
        decay = 0.5 ** (step / half_life)
        smoothed = (
            temperature
            if smoothed is None
            else decay * smoothed + (1 - decay) * temperature
        )
        gold_rows.append(make_gold_row("a", time, temperature))
        expected.append((time, smoothed))
    smoothed_df = temperature_smoothing(
        create_df(spark, schemas.GOLD, gold_rows), half_life
    )
    assert_same_rows(
        collect_sorted_rows(smoothed_df, "hour_start", "smoothed_c"), expected
    )
