"""Join helpers that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

_JOIN_KEY = "_lookup_key"


def lookup_join(
    df: DataFrame,
    lookup_table: DataFrame,
    key_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a ``lookup_table`` with one or a few rows per key, using null-safe equality.

    There is no broadcast hint because lookup tables grow with the data. Spark broadcasts the table
    only while it is below the session's threshold. Above that, both sides are shuffled and adaptive
    query execution (AQE) splits skewed partitions across tasks. AQE can only do this when both join
    inputs come directly from a shuffle, which is not the case for a table just aggregated by the
    same key. Joining on a struct of the key columns forces that shuffle.
    """
    key_struct = struct(*key_columns)
    return (
        df.withColumn(_JOIN_KEY, key_struct)
        .join(
            lookup_table.withColumn(_JOIN_KEY, key_struct).drop(*key_columns),
            _JOIN_KEY,
            how,
        )
        .drop(_JOIN_KEY)
    )
