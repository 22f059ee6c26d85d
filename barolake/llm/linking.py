"""Link matching members within groups without enumerating all pairs.

Only connectivity is needed, so pairs already in the same component are skipped and the result has
about one edge per member. Large groups are hash-partitioned into blocks of bounded weight, each
processed by one task along with a copy of the group's leader. Members connected to the leader are
thereby connected across blocks, so only the remaining, unlinked members are replicated to probe the
other blocks. No match is lost, and a group of duplicates takes linear work regardless of its size.

The ``visitor`` column flags replicated probe rows; residents are the rows in their own block.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    desc,
    explode,
    lit,
    max_by,
    sequence,
    when,
)

from barolake.frames import materialize
from barolake.llm.arrays import (
    RaggedArray,
    iter_bounded_slices,
    mark_key_changes,
    concat_ranges,
    find_runs,
    rebatch_by_group,
)
from barolake.llm.documents import explode_buckets, hash_bucket
from barolake.operators.components import label_local_components
from barolake.operators.joins import lookup_join

# A Matcher takes a batch with the payload columns and returns a match predicate for rows i and j.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]
Matcher = Callable[[pa.RecordBatch], PairPredicate]

_COMPARISON_KEYS = ["group", "block", "party"]
_PASSTHROUGH_COLUMNS = ["group", "block", "blocks", "leader", "node", "weight"]
_MAX_BATCH_BYTES = 2**22
_MAX_BATCH_PAIRS = 2**15


def find_spanning_edges(
    members_df: DataFrame, payloads_df: DataFrame, matcher: Matcher, block_weight: int
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all within-group matches.

    ``members_df`` has the integer columns ``group``, ``node``, ``weight`` and ``centrality``. The
    member with the highest centrality is the leader. This choice only affects performance: it saves
    work when most other members match the leader. ``payloads_df`` has ``node`` and the columns that
    ``matcher`` reads. Both DataFrames are read more than once.
    """
    tiebreaker = hash_bucket(2**20, "group", "node") / 2**20
    groups_df = members_df.groupBy("group").agg(
        ceil(F.sum("weight") / block_weight).alias("blocks"),
        max_by("node", col("centrality") + tiebreaker).alias("leader"),
    )
    joined_df = lookup_join(members_df.drop("centrality"), groups_df, ["group"])
    is_leader = col("node") == col("leader")
    block_ids = when(is_leader, sequence(lit(0), col("blocks") - 1)).otherwise(
        array(hash_bucket(col("blocks"), "node"))
    )
    assigned_df = joined_df.withColumns(
        {"visitor": is_leader, "party": lit(0), "label": col("node")}
    )
    assigned_df = assigned_df.withColumn("block", explode(block_ids))
    components_df = materialize(
        _find_local_components(assigned_df, payloads_df, matcher, among_residents=True)
    )
    edges_df = components_df.select("node", "root")

    unlinked_df = components_df.filter(
        (col("blocks") > 1) & (col("root") != col("leader"))
    )
    if not unlinked_df.isEmpty():
        cross_block_df = _visits(components_df, unlinked_df, block_weight).withColumn(
            "label", col("root")
        )
        merged_df = _find_local_components(
            cross_block_df, payloads_df, matcher, among_residents=False
        )
        edges_df = edges_df.union(
            merged_df.filter(col("label") != col("root")).select("label", "root")
        )
    return edges_df.toDF("a", "b").filter(col("a") != col("b")).distinct()


def _visits(
    components_df: DataFrame, unlinked_df: DataFrame, block_weight: int
) -> DataFrame:
    """Split unlinked members into bounded-weight buckets (``party``) to probe the other blocks."""
    bucket_counts_df = unlinked_df.groupBy("group").agg(
        ceil(F.sum("weight") / block_weight).alias("parties")
    )
    residents_df = lookup_join(components_df, bucket_counts_df, ["group"]).withColumn(
        "visitor", lit(False)
    )
    probes_df = (
        lookup_join(unlinked_df, bucket_counts_df, ["group"])
        .withColumns(
            {"visitor": lit(True), "party": hash_bucket(col("parties"), "node")}
        )
        .withColumnRenamed("block", "own_block")
        .withColumn("block", explode_buckets(col("blocks")))
        .filter(col("block") != col("own_block"))
        .drop("own_block")
    )
    return probes_df.unionByName(
        residents_df.withColumn("party", explode_buckets(col("parties")))
    )


def _find_local_components(
    assigned_df: DataFrame,
    payloads_df: DataFrame,
    matcher: Matcher,
    among_residents: bool,
) -> DataFrame:
    """Add ``root``, the node representing each row's component within its comparison set.

    A comparison set is the rows that share ``_COMPARISON_KEYS``. Rows with the same ``label`` start
    in the same component. The first row of each set, a probe row, keeps its own label as its root.
    """
    schema = ", ".join(
        f"`{name}` long" for name in (*_PASSTHROUGH_COLUMNS, "label", "root")
    )
    return (
        assigned_df.withColumn("weight", col("weight").cast("long"))
        .join(payloads_df, "node")
        .repartition(*_COMPARISON_KEYS)
        .sortWithinPartitions(*_COMPARISON_KEYS, desc("visitor"), "node")
        .mapInArrow(
            partial(_find_roots, matcher=matcher, among_residents=among_residents),
            schema,
        )
    )


def _find_roots(
    batches: Iterator[pa.RecordBatch], *, matcher: Matcher, among_residents: bool
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, _COMPARISON_KEYS, _MAX_BATCH_BYTES):
        predicate = matcher(batch)
        _, sizes = find_runs(
            mark_key_changes(*(batch[key].to_numpy() for key in _COMPARISON_KEYS))
        )
        probe_flags = RaggedArray.of_lengths(
            batch["visitor"].to_numpy(zero_copy_only=False), sizes
        )
        labels, component_ids = np.unique(
            batch["label"].to_numpy(), return_inverse=True
        )
        for left, right in _pairs(probe_flags, among_residents):
            is_disconnected = component_ids[left] != component_ids[right]
            left = left[is_disconnected]
            right = right[is_disconnected]
            if len(left) and (is_match := predicate(left, right)).any():
                endpoints = (
                    component_ids[left[is_match]],
                    component_ids[right[is_match]],
                )
                component_ids = label_local_components(*endpoints, len(labels))[
                    component_ids
                ]
        first_rows = np.repeat(probe_flags.offsets[:-1], sizes)
        in_first_component = component_ids == component_ids[first_rows]
        roots = np.where(
            in_first_component,
            batch["label"].to_numpy()[first_rows],
            labels[component_ids],
        )
        yield batch.select([*_PASSTHROUGH_COLUMNS, "label"]).append_column(
            "root", pa.array(roots)
        )


def _pairs(
    probe_flags: RaggedArray, among_residents: bool
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of row index pairs to compare.

    ``probe_flags`` marks the probe rows in each comparison set. Rows are processed in rounds of
    doubling size (the first row of each set, then the next two, the next four and so on), so
    duplicates are connected before most of their pairs are generated.
    """
    row_indices = np.arange(len(probe_flags.values))
    set_ids = probe_flags.rows
    first_resident = probe_flags.offsets[:-1] + probe_flags.sums(
        probe_flags.values, np.int64
    )
    first_candidate = np.maximum(row_indices + 1, first_resident[set_ids])
    pair_counts = (probe_flags.offsets[1:][set_ids] - first_candidate) * (
        probe_flags.values | among_residents
    )
    round_ids = np.log2(row_indices - probe_flags.offsets[set_ids] + 1).astype(np.int64)
    for round_id in range(round_ids.max() + 1):
        active_rows = np.flatnonzero((round_ids == round_id) & (pair_counts > 0))
        for batch_slice in iter_bounded_slices(
            pair_counts[active_rows], _MAX_BATCH_PAIRS
        ):
            left = active_rows[batch_slice]
            yield np.repeat(left, pair_counts[left]), concat_ranges(
                first_candidate[left], pair_counts[left]
            )
