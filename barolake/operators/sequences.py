"""Order-dependent time series operators that avoid sorting an entire series in one task.

A window partitioned only by city sends all of a high-volume feed to one executor. To avoid this
skew, these operators partition by key *and* time slice. Results stay exact at slice boundaries,
either by replicating preceding rows into each slice or by a second pass over two rows per slice.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lag,
    lead,
    lit,
    sequence,
    spark_partition_id,
    struct,
    unix_micros,
    when,
)

from barolake.frames import materialize
from barolake.functions.times import to_micros, time_bucket_index, count_whole_intervals

SLICE, OWN = "_slice", "_own"
# Suits hourly series: about 1,500 rows per slice, few of them near a boundary.
HOURLY_SLICE_WIDTH = timedelta(days=64)
# Pass as the width to balance slices by row count at any density, at the cost of a shuffle.
EQUAL_ROW_SLICES = None

# A predicate on two consecutive rows, passed as (earlier, later) structs.
PairPredicate = Callable[[Column, Column], Column]
# An aggregate function that can merge its partial results (sum, min or max), and its input column.
AggregateSpec = tuple[Callable[[str], Column], Column]


def assign_overlapping_slices(
    df: DataFrame,
    time_col: str,
    lookback: timedelta,
    width: timedelta,
    lookahead: timedelta = timedelta(0),
) -> DataFrame:
    """Assign each row to its ``SLICE`` and replicate it to other slices whose windows need it.

    A ``sliced_window`` then covers the full ``lookback`` and ``lookahead`` range of each row
    where ``OWN`` is true. Filter on ``OWN`` afterwards to drop the replicated rows.
    """
    first_slice = count_whole_intervals(
        unix_micros(time_col) - to_micros(lookahead), width
    )
    last_slice = count_whole_intervals(
        unix_micros(time_col) + to_micros(lookback), width
    )
    sliced = df.withColumn(SLICE, explode(sequence(first_slice, last_slice)))
    return sliced.withColumn(OWN, col(SLICE) == time_bucket_index(time_col, width))


def sliced_window(time_col: str, *key: Column | str) -> WindowSpec:
    """Return the window for ``assign_overlapping_slices``. Range frames are in microseconds."""
    return Window.partitionBy(*key, SLICE).orderBy(unix_micros(time_col))


def _assign_slices(
    df: DataFrame, key: Sequence[str], point: Sequence[str], width: timedelta | None
) -> DataFrame:
    if width is EQUAL_ROW_SLICES:
        return df.repartitionByRange(*key, *point).withColumn(
            SLICE, spark_partition_id()
        )
    return df.withColumn(SLICE, time_bucket_index(point[0], width))


def find_consecutive_pairs(
    df: DataFrame,
    key: Sequence[str],
    point: Sequence[str],
    width: timedelta | None,
    keep: PairPredicate,
) -> DataFrame:
    """Return consecutive rows per key that satisfy ``keep``, as ``earlier`` and ``later`` structs.

    ``point`` lists the struct columns in sort order. The first must be the timestamp.
    """
    window = Window.partitionBy(*key, SLICE).orderBy("later")
    is_match = keep(col("earlier"), col("later"))
    return (
        _assign_slices(df, key, point, width)
        .select(*key, SLICE, struct(*point).alias("later"))
        .withColumns(
            {
                "earlier": lag("later").over(window),
                "inner": lag(lit(True)).over(window) & lead(lit(True)).over(window),
            }
        )
        .filter(col("inner").isNull() | is_match)
        # Move each slice's first and last rows to the null slice, so lag can find predecessors
        # across slice boundaries.
        .withColumn(SLICE, when(col("inner"), col(SLICE)))
        .withColumn("earlier", coalesce("earlier", lag("later").over(window)))
        .filter(col("earlier").isNotNull() & is_match)
        .select(*key, "earlier", "later")
    )


def find_runs(
    df: DataFrame,
    key: Sequence[str],
    point: Sequence[str],
    width: timedelta | None,
    continues: PairPredicate,
    figures: Mapping[str, AggregateSpec],
    keep: Column | None = None,
) -> DataFrame:
    """Group each key's rows into maximal runs whose consecutive rows satisfy ``continues``.

    See ``find_consecutive_pairs`` for ``point``. Each run has its ``first`` and ``last`` point and
    the aggregates in ``figures``. ``keep`` filters complete runs, mostly before the second shuffle.
    """
    keep = lit(True) if keep is None else keep
    window = Window.partitionBy(*key, SLICE).orderBy("first")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def aggregate_endpoint(endpoint_col: str, flag_col: str) -> Column:
        # Aggregate each field separately, since struct aggregates cannot use hash aggregation.
        fields = [
            F.max(when(col(flag_col), col(endpoint_col)[name])).alias(name)
            for name in point
        ]
        return struct(*fields).alias(endpoint_col)

    def merge_segments(segments: DataFrame) -> DataFrame:
        extends_previous = col("open_before") & continues(col("previous"), col("first"))
        return (
            segments.withColumn("previous", lag("last").over(window))
            .withColumn("starts", ~extends_previous.eqNullSafe(True))
            .withColumns(
                {
                    "run": count_if("starts").over(cumulative_window),
                    "next_starts": lead("starts").over(window),
                }
            )
            .withColumn("ends", coalesce("next_starts", lit(True)))
            .groupBy(*key, SLICE, "run")
            .agg(
                aggregate_endpoint("first", "starts"),
                aggregate_endpoint("last", "ends"),
                (col("run") == 1).alias("open_before"),
                bool_or(col("next_starts").isNull()).alias("open_after"),
                *[
                    agg_func(name).alias(name)
                    for name, (agg_func, _) in figures.items()
                ],
            )
        )

    single_row_segments = _assign_slices(df, key, point, width).select(
        *key,
        SLICE,
        struct(*point).alias("first"),
        struct(*point).alias("last"),
        lit(True).alias("open_before"),
        *[expr.alias(name) for name, (_, expr) in figures.items()],
    )
    # Only a slice's first and last segments can cross its boundaries. Merge them in the null slice.
    is_complete = ~col("open_before") & ~col("open_after")
    segments = (
        merge_segments(single_row_segments)
        .filter(~is_complete | keep)
        .withColumn(SLICE, when(is_complete, col(SLICE)))
    )
    return merge_segments(segments).filter(keep).select(*key, "first", "last", *figures)


def with_preceding_aggregates(
    df: DataFrame,
    key: Sequence[str],
    time_col: str,
    figures: Mapping[str, AggregateSpec],
) -> DataFrame:
    """Add running aggregates over each key's preceding rows, or null for its first row.

    Timestamps must be unique per key. Each slice starts with a seed row that carries the
    aggregates of all preceding slices.
    """

    def aggregate_preceding(window: WindowSpec) -> dict[str, Column]:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: agg_func(name).over(preceding_window)
            for name, (agg_func, _) in figures.items()
        }

    input_exprs = {name: expr for name, (_, expr) in figures.items()}
    sliced = materialize(
        _assign_slices(df, key, [time_col], EQUAL_ROW_SLICES).withColumns(input_exprs)
    )
    seed_rows = (
        sliced.groupBy(*key, SLICE)
        .agg(*[agg_func(name).alias(name) for name, (agg_func, _) in figures.items()])
        .withColumns(aggregate_preceding(Window.partitionBy(*key).orderBy(SLICE)))
    )
    return (
        sliced.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(
            aggregate_preceding(
                Window.partitionBy(*key, SLICE).orderBy(asc_nulls_first(time_col))
            )
        )
        .filter(col(time_col).isNotNull())
        .drop(SLICE)
    )


def compute_preceding_max(
    df: DataFrame, time_col: str, value_col: str, width: timedelta
) -> DataFrame:
    """Return the maximum over strictly earlier rows as ``greatest``, per distinct timestamp."""
    preceding_frame = (Window.unboundedPreceding, -1)
    max_by_time = (
        df.groupBy(time_col)
        .agg(F.max(value_col).alias("peak"))
        .withColumn(SLICE, time_bucket_index(time_col, width))
    )
    # This window is unpartitioned, but holds only one row per slice regardless of input size.
    prior_slices_max = (
        max_by_time.groupBy(SLICE)
        .agg(F.max("peak").alias("peak"))
        .select(
            SLICE,
            F.max("peak")
            .over(Window.orderBy(SLICE).rowsBetween(*preceding_frame))
            .alias("past"),
        )
    )
    within_slice_max = F.max("peak").over(
        Window.partitionBy(SLICE).orderBy(time_col).rowsBetween(*preceding_frame)
    )
    return max_by_time.join(prior_slices_max, SLICE).select(
        time_col, greatest("past", within_slice_max).alias("greatest")
    )
