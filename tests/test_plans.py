"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest
from pyspark.sql.functions import col, spark_partition_id, when, xxhash64

from barolake import schemas
from barolake.catalog import QUERIES
from barolake.frames import broadcast_if_small, materialize, repartition_if_small
from barolake.operators import archive
from barolake.operators.events import parse_valid_events
from barolake.operators.joins import lookup_join
from barolake.sources.dataset import Dataset
from barolake.sources.lake import bronze_table
from tests.building import add_parquet_file, utc_time, make_observation
from tests.watching import get_query_plan, plans_written

READ_ONLY_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.split(".")[1] in ("reports", "audits", "operators")
]


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_query_requires_no_broadcast_cross_join_or_udf(at_scale, awkward_lake, name):
    with plans_written() as intermediate_plans:
        result_df = QUERIES[name](at_scale, awkward_lake)
    for plan in [*intermediate_plans, get_query_plan(result_df)]:
        assert not re.search("Broadcast|CartesianProduct|EvalPython", plan)


def test_table_is_broadcast_only_if_measured_size_is_small(spark, at_scale):
    def has_broadcast_hint(df):
        return "broadcast" in df._jdf.queryExecution().analyzed().toString()

    assert has_broadcast_hint(broadcast_if_small(spark.range(10), row_bytes=8))
    assert not has_broadcast_hint(
        broadcast_if_small(spark.range(10), row_bytes=col("id") * 2**20)
    )
    assert not has_broadcast_hint(broadcast_if_small(at_scale.range(10), row_bytes=8))


def test_stream_with_small_initial_input_does_not_shuffle_payloads(spark, lake):
    add_parquet_file(lake.bronze, schemas.BRONZE, [])
    assert "Exchange" not in get_query_plan(
        parse_valid_events(bronze_table(spark, lake.bronze).stream())
    )


def test_hourly_rollup_reads_seven_columns_and_shuffles_once(spark, sample_lake):
    plan = get_query_plan(QUERIES["hourly_weather"](spark, sample_lake))
    assert [
        len(read_schema.split(","))
        for read_schema in re.findall("ReadSchema: (.*)", plan)
    ] == [7, 7]
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1 and "partial_avg" in plan


def test_date_range_filter_is_pushed_down(spark, sample_lake):
    plan = get_query_plan(QUERIES["temperature_evolution"](spark, sample_lake))
    assert "GreaterThanOrEqual(hour_start" in plan and "LessThan(hour_start" in plan


@pytest.mark.parametrize(
    "name", ["batch_dedup", "observation_revisions", "normalize_current"]
)
def test_payload_is_parsed_once(spark, sample_lake, name):
    assert get_query_plan(QUERIES[name](spark, sample_lake)).count("from_json(") == 1


def test_archive_bodies_are_not_broadcast(spark, sample_lake):
    dataset = Dataset(spark, sample_lake)
    responses_df = dataset.archive_responses
    locations_df = dataset.locations
    latest_df = materialize(
        archive.get_latest_response_days(
            archive.count_hours_per_response_day(responses_df, locations_df)
        )
    )
    plan = get_query_plan(
        archive.build_history_rows(responses_df, locations_df, latest_df)
    )
    assert not re.search(r"BroadcastExchange\nInput .*body", plan)


def test_only_small_input_is_repartitioned_for_parsing(spark):
    assert "Exchange" in get_query_plan(repartition_if_small(spark.range(10**3)))
    assert "Exchange" not in get_query_plan(repartition_if_small(spark.range(10**9)))


def test_lookup_join_distributes_skewed_key_across_partitions(at_scale):
    skewed_key = when(col("id") % 3 > 0, 0).otherwise(col("id"))
    skewed_df = at_scale.range(90_000, numPartitions=16).select(
        skewed_key.alias("key"), xxhash64("id")
    )
    joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    partitions_pdf = (
        joined_df.withColumn("task", spark_partition_id()).toArrow().to_pandas()
    )
    assert partitions_pdf[partitions_pdf.key == 0].task.nunique() > 3
