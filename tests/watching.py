"""Helpers for inspecting Spark query plans and job metrics, including intermediate writes."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def plans_written() -> Iterator[list[str]]:
    """Capture the query plan of every DataFrame written as Parquet within the block."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, *args, **options) -> None:
        plans.append(get_query_plan(writer._df))
        original_write(writer, *args, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
        yield plans


@contextmanager
def rows_shuffled(spark: SparkSession) -> Iterator[Callable[[], int]]:
    """Yield a function that sums shuffle write and output records for jobs run in the block."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex

    def count_written_records() -> int:
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        status_store = sc._jsc.sc().statusStore()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
        stage_ids = {
            stage_id
            for job in jobs
            for stage_id in job.stageIds
            if tracker.getStageInfo(stage_id)
        }
        stages = map(status_store.lastStageAttempt, stage_ids)
        return sum(
            stage.shuffleWriteRecords() + stage.outputRecords() for stage in stages
        )

    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield count_written_records
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
