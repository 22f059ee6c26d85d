"""Tests for Parquet table writes and recovery from an interruption at any step."""

import dataclasses
from pathlib import Path

import pytest
from pyspark.sql.functions import col, sha2

from barolake import schemas
from barolake.session import setting
from barolake.sources.table import Table
from tests.building import add_parquet_file, list_data_files, create_df
from tests.comparing import collect_sorted_rows
from tests.stopping import stopped_before_move

SCHEMA = schemas.schema_of(key=schemas.TEXT, value=schemas.INT, part=schemas.INT)
EXISTING_ROWS = [("a", 1, 1), ("b", 2, 1), ("c", 3, 2), ("d", 4, None)]


def rows(spark, *values):
    return create_df(
        spark, SCHEMA, [dict(zip(SCHEMA.names, row, strict=True)) for row in values]
    )


@pytest.fixture
def table(spark, tmp_path):
    seeded_table = Table(spark, f"{tmp_path}/table", SCHEMA, "part", sort_by=["key"])
    seeded_table.append(rows(spark, *EXISTING_ROWS))
    return seeded_table


def test_missing_table_reads_as_empty(spark, tmp_path):
    df = Table(spark, f"{tmp_path}/absent", SCHEMA, "part").read()
    assert df.schema == SCHEMA and df.isEmpty()


def test_read_includes_rows_from_file_sink_and_other_writers(spark, table, tmp_path):
    shared_table = Table(spark, f"{tmp_path}/shared", SCHEMA, "part")
    writer = table.stream().writeStream.partitionBy("part").trigger(availableNow=True)
    writer.start(
        shared_table.path, checkpointLocation=f"{tmp_path}/checkpoint"
    ).awaitTermination()
    shared_table.append(rows(spark, ("e", 5, 1)))
    assert collect_sorted_rows(shared_table.read()) == [*EXISTING_ROWS, ("e", 5, 1)]


def test_partitioned_append_rejects_unpartitioned_layout(spark, tmp_path):
    rows(spark, *EXISTING_ROWS).write.parquet(f"{tmp_path}/flat")
    flat_table = Table(spark, f"{tmp_path}/flat", SCHEMA, "part")
    with pytest.raises(ValueError, match="not partitioned by part"):
        flat_table.append(rows(spark, ("e", 5, 1)))
    assert collect_sorted_rows(flat_table.read()) == EXISTING_ROWS


def test_append_is_idempotent_per_write_id(spark, table):
    assert table.append(rows(spark, ("e", 5, 1)), "batch-1")
    assert not table.append(rows(spark, ("e", 5, 1)), "batch-1")
    assert collect_sorted_rows(table.read()) == [*EXISTING_ROWS, ("e", 5, 1)]


def test_append_new_skips_existing_keys(spark, table):
    table.append_new(rows(spark, ("d", 9, None), ("e", 5, None)), ["key"])
    assert collect_sorted_rows(table.read()) == [*EXISTING_ROWS, ("e", 5, None)]


@pytest.mark.parametrize("incoming", [[(None, 9, 1)], [("a", 8, 1), ("a", 9, 1)]])
def test_upsert_rejects_null_and_duplicate_keys(spark, table, incoming):
    with pytest.raises(ValueError, match="null or repeated key"):
        table.upsert(rows(spark, *incoming), ["key"])
    assert collect_sorted_rows(table.read()) == EXISTING_ROWS


@pytest.mark.parametrize("moves", range(7))
def test_interrupted_upsert_is_atomic(spark, table, moves):
    updates_df = rows(spark, ("b", None, 1), ("c", 7, 2), ("e", 8, 3))
    expected = [("a", 1, 1), ("b", None, 1), ("c", 7, 2), ("d", 4, None), ("e", 8, 3)]
    with stopped_before_move(into=table.path, after=moves):
        table.upsert(updates_df, ["key"])
    assert collect_sorted_rows(table.read()) == (expected if moves else EXISTING_ROWS)
    assert table.upsert(updates_df, ["key"]) == 3
    assert (
        collect_sorted_rows(spark.read.schema(SCHEMA).parquet(table.path)) == expected
    )


@pytest.mark.parametrize("moves", range(4))
def test_interrupted_append_writes_rows_exactly_once_on_retry(spark, table, moves):
    new_rows = [("e", 5, 1), ("f", 6, 3)]
    with stopped_before_move(into=table.path, after=moves):
        table.append(rows(spark, *new_rows), "batch-1")
    assert (
        collect_sorted_rows(table.read())
        == EXISTING_ROWS + new_rows[: max(moves - 1, 0)]
    )
    table.append(rows(spark, *new_rows), "batch-1")
    assert collect_sorted_rows(table.read()) == EXISTING_ROWS + new_rows


def test_overwrite_clears_other_partitions_and_retains_replaced_files(spark, table):
    table.overwrite(rows(spark, ("z", 0, 2)))
    assert collect_sorted_rows(table.read()) == [("z", 0, 2)]
    replaced_df = spark.read.option("recursiveFileLookup", True).parquet(
        f"{table.path}/_writes/replaced"
    )
    assert collect_sorted_rows(replaced_df, "key") == [row[:1] for row in EXISTING_ROWS]


def test_overwrite_leaves_table_unchanged_when_validation_fails(spark, table):
    def fail_validation(staged_df):
        raise RuntimeError(f"only {staged_df.count()} row")

    with pytest.raises(RuntimeError, match="only 1 row"):
        table.overwrite(rows(spark, ("z", 0, 2)), check=fail_validation)
    assert collect_sorted_rows(table.read()) == EXISTING_ROWS


def test_write_splits_only_large_partitions_across_tasks(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/skewed", SCHEMA, "part")
    skewed_df = spark.range(50_000, numPartitions=8).select(
        sha2(col("id").cast("string"), 256).alias("key"),
        (col("id") % 1000 == 0).cast("int").alias("part"),
    )
    with setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "512k"):
        table.append(skewed_df)
    partition_dirs = [file.parent.name for file in list_data_files(table.path)]
    assert partition_dirs.count("part=0") > 3 and partition_dirs.count("part=1") == 1


@pytest.mark.parametrize("versions_kept", [0, 2])
def test_version_retention_deletes_only_files_written_by_current_process(
    spark, tmp_path, versions_kept
):
    table = Table(
        spark, f"{tmp_path}/table", SCHEMA, "part", versions_kept=versions_kept
    )
    add_parquet_file(
        f"{table.path}/part=1", schemas.select_fields(SCHEMA, "key"), [{"key": "a"}]
    )
    (external_file,) = list_data_files(table.path)
    for value in range(5):
        table.upsert(rows(spark, ("a", value, 1)), ["key"])
    replaced_dir = Path(table.path, "_writes/replaced")
    replaced_files = [file.name for file in replaced_dir.rglob("*.parquet")]
    assert (
        external_file.name in replaced_files
        and len(replaced_files)
        == len(list(replaced_dir.iterdir()))
        == 1 + versions_kept
    )
    assert collect_sorted_rows(table.read()) == [("a", 4, 1)]


@pytest.mark.parametrize("moves", range(4))
def test_interrupted_file_replacement_in_unpartitioned_table_is_atomic(
    spark, tmp_path, moves
):
    flat_table = Table(spark, f"{tmp_path}/flat", SCHEMA)
    flat_table.append(rows(spark, EXISTING_ROWS[0]).coalesce(1))
    first_file = flat_table.partitions()
    replacement_df = rows(spark, EXISTING_ROWS[2]).coalesce(1)
    flat_table.append(rows(spark, EXISTING_ROWS[1]).coalesce(1))
    with stopped_before_move(into=flat_table.path, after=moves):
        flat_table.replace(replacement_df, first_file)
    expected = EXISTING_ROWS[1:3] if moves else EXISTING_ROWS[:2]
    assert (
        collect_sorted_rows(flat_table.read())
        == collect_sorted_rows(flat_table.finish_writes().read())
        == expected
    )
    assert len(flat_table.partitions()) == 2


def test_append_rejects_different_partition_column(spark, table):
    with pytest.raises(ValueError, match="not partitioned by value"):
        dataclasses.replace(table, partition_by="value").append(
            rows(spark, *EXISTING_ROWS)
        )
