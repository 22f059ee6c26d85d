"""Check that approximate aggregates are within their stated error bounds of the exact values."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from barolake.catalog import QUERIES
from barolake.equivalent_sql import load_statement
from barolake.functions.times import MILLISECOND
from tests.comparing import collect_sorted_rows, collect_sql_rows


def collect_exact_rows(lake_root, columns, statement_name, condition="true"):
    return collect_sql_rows(
        lake_root,
        f"SELECT {columns} FROM ({load_statement(statement_name)}) WHERE {condition}",
    )


def hour_start(timestamp):
    return timestamp.replace(minute=0, second=0, microsecond=0)


def assert_quantiles(values, estimates, probabilities, rank_error):
    values = sorted(values)
    tolerance = rank_error * len(values) + 1
    for estimate, probability in zip(estimates, probabilities, strict=True):
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= probability * len(values)
            <= max_rank + tolerance
        )


def test_temperature_percentiles(spark, folder):
    valid_condition = "city IS NOT NULL AND isfinite(temperature_c) AND temperature_c BETWEEN -100 AND 70"
    temperatures = defaultdict(list)
    for city, value in collect_exact_rows(
        folder, "city, temperature_c", "silver_union", valid_condition
    ):
        temperatures[city].append(value)

    result = collect_sorted_rows(QUERIES["temperature_percentiles"](spark, folder))
    assert len(result) == len(temperatures)
    for city, observation_count, *estimates in result:
        assert observation_count == len(temperatures[city])
        assert_quantiles(
            temperatures[city], estimates, (0.05, 0.5, 0.95), rank_error=0.01
        )


def test_ingest_latency_percentiles(spark, folder):
    latencies = defaultdict(list)
    for ingested_at, collected_at in collect_exact_rows(
        folder, "ingested_at, collected_at", "parsed_bronze"
    ):
        if collected_at:
            latencies[hour_start(ingested_at)].append(
                (ingested_at - collected_at) // MILLISECOND
            )

    result = collect_sorted_rows(QUERIES["ingest_latency_percentiles"](spark, folder))
    assert len(result) == len(latencies)
    for hour, message_count, *estimates, max_latency in result:
        assert (message_count, max_latency) == (
            len(latencies[hour]),
            max(latencies[hour]),
        )
        assert_quantiles(
            latencies[hour], estimates, (0.5, 0.95, 0.99), rank_error=0.001
        )


def test_distinct_events_estimate(spark, folder):
    rows_by_period = defaultdict(list, {("all", None): []})
    for ingested_at, *values in collect_exact_rows(
        folder, "ingested_at, event_id, city", "valid_messages"
    ):
        hour = hour_start(ingested_at)
        for period in [("hour", hour), ("day", hour.replace(hour=0)), ("all", None)]:
            rows_by_period[period].append(values)

    result = collect_sorted_rows(QUERIES["distinct_events_estimate"](spark, folder))
    assert len(result) == len(rows_by_period)
    for grain, period_start, message_count, *estimates in result:
        assert message_count == len(rows_by_period[grain, period_start])
        for index, estimate in enumerate(estimates):
            exact_count = len(
                {values[index] for values in rows_by_period[grain, period_start]}
            )
            assert estimate == pytest.approx(exact_count, rel=0.05, abs=2)
