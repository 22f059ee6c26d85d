"""Shared helpers for operators on document DataFrames."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, pmod, sequence, xxhash64

from barolake.frames import materialize

_STANDARD_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    return docs_df.select(col("doc_id").cast("long"), col("text").cast("string"))


def deduplicate_with_counts(docs_df: DataFrame) -> DataFrame:
    """Deduplicate rows and add a ``copies`` count. Text is not shuffled if all ids are unique."""
    if docs_df.groupBy("doc_id").count().filter(col("count") > 1).isEmpty():
        return docs_df.withColumn("copies", lit(1))
    return materialize(docs_df.groupBy(docs_df.columns).agg(count("*").alias("copies")))


def scratch_name(label: str) -> str:
    """Return a temporary column name that cannot collide with the caller's columns."""
    return f"{label}_{uuid.uuid4().hex}"


def apply_preserving_columns(
    docs_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` with non-standard columns aliased, then drop any columns it added."""
    names = [
        name if name in _STANDARD_COLUMNS else scratch_name("extra")
        for name in docs_df.columns
    ]
    return transform(docs_df.toDF(*names)).select(names).toDF(*docs_df.columns)


def compute_num_buckets(df: DataFrame, weight: Column, target_weight: int) -> int:
    """Return the bucket count (at least 1) that keeps average weight within ``target_weight``."""
    total_weight = df.agg(F.sum(weight)).first()[0] or 1
    return -(-total_weight // target_weight)


def hash_bucket(num_buckets: Column | int, *key_cols: Column | str) -> Column:
    """Hash the key to a bucket in ``[0, num_buckets)``, deterministically across task retries."""
    return pmod(xxhash64(*key_cols), lit(num_buckets))


def explode_buckets(num_buckets: Column | int) -> Column:
    """Replicate the row once for each bucket in ``[0, num_buckets)``."""
    return explode(sequence(lit(0).cast("long"), lit(num_buckets).cast("long") - 1))
