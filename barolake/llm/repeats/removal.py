"""Exact substring deduplication: remove long substrings that also occur in an earlier document.

The goal follows Lee et al., "Deduplicating training data makes language models better" (2022).
Candidate passages are bucketed by ``home`` (see ``sharding``), and buckets are packed into shards
of bounded size. Each shard's suffix array and LCP array group identical windows, and occurrences
outside the earliest document are duplicates. A skewed bucket too large for one shard, such as that
of a line on a third of all pages, is split across several. Their remaining substrings, still in
suffix order, are then merged by binary search to find the earliest document across shards.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, lit, octet_length, shiftright
from pyspark.sql.pandas.types import from_arrow_schema

from barolake.frames import broadcast_if_small, materialize
from barolake.llm.arrays import (
    RaggedArray,
    mark_key_changes,
    splitmix64,
    find_runs,
    rebatch_by_group,
)
from barolake.llm.documents import (
    deduplicate_with_counts,
    explode_buckets,
    select_id_and_text,
    hash_bucket,
    compute_num_buckets,
)
from barolake.llm.repeats.sharding import POSITION_SHIFT, Block, extract_shared_passages
from barolake.llm.repeats.suffix_arrays import (
    build_lcp_array,
    merge_sorted_runs,
    build_suffix_array,
)

# A search result row is either a run of duplicate windows or a shard's sorted substrings to merge.
_REPEATS_SCHEMA = pa.schema({"place": pa.int64(), "windows": pa.int64()})
_UNMERGED_SCHEMA = pa.schema(
    {
        "home": pa.int64(),
        "lane": pa.int64(),
        "strings": pa.binary(),
        "places": pa.binary(),
    }
)
_SEARCH_RESULT_SCHEMA = pa.unify_schemas([_REPEATS_SCHEMA, _UNMERGED_SCHEMA])
_SPANS_TYPE = "array<struct<start: long, end: long>>"
_RESULT_SCHEMA = (
    f"doc_id long, n_bytes long, removed {_SPANS_TYPE}, kept binary, copies long"
)
_ROW_BYTES = 64


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 50,
    block_bytes: int = 2**22,
    shard_bytes: int = 2**19,
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` that also occur under a smaller ``doc_id``.

    Returns, for each row, ``doc_id``, ``n_bytes``, the maximal ``removed`` UTF-8 byte spans
    (``end`` is exclusive) and the ``kept`` bytes. A span may end inside a character, so ``kept`` is
    binary. The result is exact. Matches are computed on the original input, may overlap, and never
    cross document boundaries.

    Null text is treated as empty. Duplicates within a document, or between rows with the same id,
    are preserved. Rows with a null id are unchanged and cause no removals. Empty input gives an
    empty result. Each task holds about ``block_bytes`` of documents, or one longer document, and
    sorts about ``shard_bytes`` of suffixes at a time.
    """
    if min_bytes < 2:
        raise ValueError("a repeat must have at least two bytes")
    texts = select_id_and_text(docs).withColumn(
        "text", coalesce("text", lit("")).cast("binary")
    )
    texts = deduplicate_with_counts(texts)
    num_blocks = compute_num_buckets(
        texts, octet_length("text") + _ROW_BYTES, block_bytes
    )
    bucketed_texts = texts.withColumn(
        "block", hash_bucket(num_blocks, "doc_id", "text")
    )

    passages = materialize(
        extract_shared_passages(bucketed_texts.drop("copies"), num_blocks, min_bytes)
    )
    search_fn = partial(_search_shards, width=min_bytes, shard_bytes=shard_bytes)
    search_results = materialize(
        _split_skewed_buckets(passages, shard_bytes)
        .repartition("home", "part")
        .sortWithinPartitions("home", "part")
        .mapInArrow(search_fn, from_arrow_schema(_SEARCH_RESULT_SCHEMA))
    )
    cross_shard_repeats = (
        search_results.where(col("home").isNotNull())
        .select(_UNMERGED_SCHEMA.names)
        .groupBy("home", "lane")
        .applyInArrow(
            lambda group: _merge_shards(group, min_bytes),
            from_arrow_schema(_REPEATS_SCHEMA),
        )
    )
    repeats = (
        search_results.where(col("home").isNull())
        .select(_REPEATS_SCHEMA.names)
        .union(cross_shard_repeats)
    )
    repeats = repeats.withColumn("block", shiftright("place", POSITION_SHIFT))
    return (
        bucketed_texts.groupBy("block")
        .cogroup(repeats.groupBy("block"))
        .applyInArrow(
            lambda rows, block_repeats: _remove_spans(rows, block_repeats, min_bytes),
            _RESULT_SCHEMA,
        )
        .withColumn("copies", explode_buckets(col("copies")))
        .drop("copies")
    )


def _split_skewed_buckets(passages: DataFrame, shard_bytes: int) -> DataFrame:
    """Salt skewed buckets, adding each bucket's split count (``parts``) and a salt (``part``)."""
    num_parts = ceil(F.sum(octet_length("text")) / shard_bytes).alias("parts")
    skewed_buckets = materialize(
        passages.groupBy("home").agg(num_parts).where(col("parts") > 1)
    )
    with_num_parts = passages.join(
        broadcast_if_small(skewed_buckets, 24), "home", "left"
    ).fillna({"parts": 1})
    return with_num_parts.withColumn("part", hash_bucket(col("parts"), "place"))


def _search_shards(
    batches: Iterator[pa.RecordBatch], *, width: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    for shard in rebatch_by_group(batches, ["home", "part"], shard_bytes):
        yield from pa.concat_tables(
            _search_shard(shard, width), promote_options="default"
        ).to_batches()


def _search_shard(shard: pa.RecordBatch, width: int) -> tuple[pa.Table, pa.Table]:
    """Return a shard's duplicate windows and the substrings of split buckets left to merge."""
    texts = RaggedArray.of_bytes(shard["text"])
    starts = build_suffix_array(texts.values, width)
    substring_ids = np.cumsum(build_lcp_array(texts.values, starts, width) < width)
    passage_indices = texts.rows[starts]
    in_bounds = starts + width <= texts.offsets[1:][passage_indices]
    starts = starts[in_bounds]
    substring_ids = substring_ids[in_bounds]
    passage_indices = passage_indices[in_bounds]

    doc_ids = shard["doc_id"].to_numpy()[passage_indices]
    positions = (shard["place"].to_numpy() - texts.offsets[:-1])[
        passage_indices
    ] + starts
    run_starts, counts = find_runs(mark_key_changes(substring_ids))
    is_duplicate = doc_ids > np.repeat(np.minimum.reduceat(doc_ids, run_starts), counts)

    merge_indices = np.flatnonzero(
        ~is_duplicate & (shard["parts"].to_numpy() > 1)[passage_indices]
    )
    run_starts, counts = find_runs(mark_key_changes(substring_ids[merge_indices]))
    run_starts = merge_indices[run_starts]
    windows = np.ndarray(
        len(texts.values) - width + 1, f"S{width}", texts.values, strides=(1,)
    )
    records = np.empty(len(run_starts), _record_dtype(width))
    records["text"] = windows[starts[run_starts]]
    records["doc_id"], records["places"] = doc_ids[run_starts], counts
    buckets = shard.select(["home", "parts"]).take(passage_indices[run_starts])
    unmerged = _partition_for_merge(
        records, RaggedArray.of_lengths(positions[merge_indices], counts), buckets
    )
    return _run_length_encode(positions[is_duplicate]), unmerged


def _record_dtype(width: int) -> np.dtype:
    """Return the dtype for a substring, its earliest document in a shard and its count there."""
    return np.dtype([("text", f"S{width}"), ("doc_id", "<i8"), ("places", "<i4")])


def _partition_for_merge(
    records: np.ndarray, positions: RaggedArray, buckets: pa.RecordBatch
) -> pa.Table:
    """Hash-partition each bucket's substrings into ``parts`` merge groups, preserving order."""
    width = records.dtype["text"].itemsize
    text_bytes = np.ascontiguousarray(records["text"]).view(np.uint8).reshape(-1, width)
    weights = splitmix64(np.arange(1, width + 1, dtype=np.uint64))
    hashes = splitmix64(np.einsum("ij,j->i", text_bytes, weights)).view(np.int64)
    bucket_ids = buckets["home"].to_numpy()
    partition_ids = hashes % buckets["parts"].to_numpy()
    order = np.lexsort((partition_ids, bucket_ids))
    starts, lengths = find_runs(
        mark_key_changes(bucket_ids[order], partition_ids[order])
    )
    grouped_records = RaggedArray.of_lengths(records[order], lengths)
    positions = positions.take(order)
    positions = RaggedArray(
        positions.values, positions.offsets[grouped_records.offsets]
    )
    keys = bucket_ids[order[starts]], partition_ids[order[starts]]
    return pa.table(
        [*keys, grouped_records.to_binary(), positions.to_binary()], _UNMERGED_SCHEMA
    )


def _merge_shards(unmerged: pa.Table, width: int) -> pa.Table:
    """Return windows that are earliest in their shard but occur in an earlier document elsewhere."""
    shards = RaggedArray.of_bytes(unmerged["strings"].combine_chunks()).view(
        _record_dtype(width)
    )
    positions = (
        RaggedArray.of_bytes(unmerged["places"].combine_chunks()).view(np.int64).values
    )
    merged = merge_sorted_runs(shards[row] for row in range(len(shards)))
    records = shards.values
    min_doc_ids = merged["doc_id"][np.searchsorted(merged["text"], records["text"])]
    return _run_length_encode(
        positions[np.repeat(records["doc_id"] > min_doc_ids, records["places"])]
    )


def _run_length_encode(positions: np.ndarray) -> pa.Table:
    positions = np.sort(positions)
    starts, lengths = find_runs(mark_key_changes(positions - np.arange(len(positions))))
    return pa.table([positions[starts], lengths], _REPEATS_SCHEMA)


def _remove_spans(rows: pa.Table, repeats: pa.Table, width: int) -> pa.Table:
    block = Block(rows)
    repeats = repeats.sort_by("place")
    starts = repeats["place"].to_numpy() - (block.number << POSITION_SHIFT)
    ends = starts + repeats["windows"].to_numpy() + width - 1
    doc_indices = block.rows_at(starts)
    is_span_start = mark_key_changes(doc_indices)
    is_span_start[1:] |= starts[1:] > ends[:-1]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    doc_indices = doc_indices[is_span_start]

    texts = block.texts
    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(texts.values)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    span_lengths = RaggedArray(
        ends - starts, np.searchsorted(doc_indices, np.arange(len(texts) + 1))
    )
    kept_bytes = RaggedArray.of_lengths(
        texts.values[keep_mask],
        texts.lengths - span_lengths.sums(span_lengths.values, np.int64),
    )
    doc_offsets = texts.offsets[doc_indices]
    spans = pa.StructArray.from_arrays(
        [starts - doc_offsets, ends - doc_offsets], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": block.ids,
            "n_bytes": texts.lengths,
            "removed": pa.ListArray.from_arrays(
                span_lengths.offsets.astype(np.int32), spans
            ),
            "kept": kept_bytes.to_binary(),
            "copies": block.rows["copies"].cast(pa.int64()),
        }
    )
