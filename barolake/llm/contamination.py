"""Detect short benchmark items in long documents using size-partitioned MinHash.

MinHash estimates Jaccard similarity, which is low between a short item and a long document that
contains it. Items are therefore partitioned by size, as in Zhu et al., "LSH Ensemble" (2016), and
each partition is probed with overlapping document windows twice as long as its largest item. The
sizes give a lower bound on the similarity of a contained item, which determines how many hash
functions the partition needs. An item with a MinHash collision in any window is then verified by
computing its exact containment in the full document. The documents are never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat, octet_length, sort_array

from barolake.frames import materialize
from barolake.llm.arrays import (
    RaggedArray,
    mark_key_changes,
    find_in_sorted,
    map_texts,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)
from barolake.llm.documents import hash_bucket, compute_num_buckets
from barolake.llm.words import (
    PUNCTUATION,
    WHITE_SPACE,
    to_sorted_sets,
    hash_shingles,
    hash_words,
)

_LEAKS_TYPE = "array<struct<item_id: long, containment: double>>"
# Upper bounds on index size: bytes per item signature, and shingle bytes per byte of item text.
_SIGNATURE_BYTES = 2048
_BYTES_PER_TEXT_BYTE = 4
_FILTER_SLOTS = 2**20


def find_leaks(
    docs_df: DataFrame,
    items_df: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    false_negative_rate: float = 1e-6,
    index_bytes: int = 2**26,
) -> DataFrame:
    """Add a ``leaks`` column with each matched item's ``item_id`` and ``containment``, in id order.

    Containment is the fraction of an item's distinct shingles that occur anywhere in the document,
    and must be at least ``threshold``. Matching ignores ASCII case and punctuation. A leak is
    missed with probability at most ``false_negative_rate``, regardless of where its shingles occur.
    There are no false positives.

    The index sent to tasks is limited to roughly ``index_bytes``. Larger item sets are
    hash-partitioned into multiple indexes, each requiring one pass over the documents.

    Null and empty texts have no leaks. Items with fewer than ``shingle_words`` words have no
    shingles and never match. Items are deduplicated, and a null ``item_id`` is reported as null.
    Each row of ``docs_df`` is checked independently. If ``items_df`` is empty, no row has leaks.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    items_df = items_df.select(col("item_id").cast("long"), col("text").cast("string"))
    items_df = materialize(items_df.filter(col("text").isNotNull()).distinct())
    item_bytes = _SIGNATURE_BYTES + _BYTES_PER_TEXT_BYTE * octet_length("text").cast(
        "long"
    )
    num_buckets = compute_num_buckets(items_df, item_bytes, index_bytes)
    docs_df = docs_df.withColumn("leaks", array().cast(_LEAKS_TYPE))
    for bucket in range(num_buckets):
        bucket_items = items_df.filter(
            hash_bucket(num_buckets, "item_id", "text") == bucket
        ).toArrow()
        index = _ContainmentIndex(
            bucket_items, shingle_words, threshold, false_negative_rate
        )
        leaks = concat("leaks", map_texts(index.search, "text", _LEAKS_TYPE))
        docs_df = (materialize(docs_df) if bucket else docs_df).withColumn(
            "leaks", sort_array(leaks)
        )
    return docs_df


@dataclass(frozen=True)
class _SizePartition:
    """MinHash index for items with more than ``stride / 2`` and at most ``stride`` shingles."""

    stride: int
    functions: int
    keys: np.ndarray
    items_by_key: RaggedArray

    def probe(
        self, windows: RaggedArray, prefilter: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each document index with the items that collide with any of its windows."""
        minhashes = windows.values[:, : self.functions]
        window_ids, hash_ids = np.nonzero(
            prefilter.take(minhashes & (_FILTER_SLOTS - 1))
        )
        slots = find_in_sorted(
            self.keys, _pack_keys(hash_ids, minhashes[window_ids, hash_ids])
        )
        is_hit = slots < len(self.keys)
        doc_indices = windows.rows[window_ids[is_hit]]
        slots = slots[is_hit]
        for start, length in zip(
            *find_runs(mark_key_changes(doc_indices)), strict=True
        ):
            postings = self.items_by_key.take(np.unique(slots[start : start + length]))
            yield doc_indices[start], np.unique(postings.values)


class _ContainmentIndex:
    """Size-partitioned MinHash index of a bounded item set, with shingles for verification."""

    def __init__(
        self, items: pa.Table, width: int, threshold: float, false_negative_rate: float
    ) -> None:
        self._width, self._threshold = width, threshold
        self._ids = items["item_id"].combine_chunks()
        self._sets = to_sorted_sets(self._shingles(items["text"].combine_chunks()))
        self._occupied = np.zeros(_FILTER_SLOTS, bool)
        sizes = self._sets.lengths
        strides = {1 << int(size - 1).bit_length() for size in sizes if size}
        self._partitions = [
            self._partition(stride, false_negative_rate) for stride in sorted(strides)
        ]

    def search(self, texts: pa.Array) -> pa.Array:
        shingles = self._shingles(texts)
        leaks: list[list[tuple[int, float]]] = [[] for _ in range(len(texts))]
        for doc_index, candidates in self._candidates(shingles):
            item_shingles = self._sets.take(candidates)
            doc_shingles = np.sort(shingles[doc_index])
            scores = (
                item_shingles.sums(
                    find_in_sorted(doc_shingles, item_shingles.values)
                    < len(doc_shingles)
                )
                / item_shingles.lengths
            )
            is_contained = scores >= self._threshold
            leaks[doc_index] += zip(
                candidates[is_contained], scores[is_contained], strict=True
            )
        ids = self._ids.take(
            pa.array([item for doc_leaks in leaks for item, _ in doc_leaks], pa.int64())
        )
        scores = pa.array(
            [score for doc_leaks in leaks for _, score in doc_leaks], pa.float64()
        )
        entries = pa.StructArray.from_arrays([ids, scores], ["item_id", "containment"])
        return pa.ListArray.from_arrays(
            lengths_to_offsets(list(map(len, leaks))).astype(np.int32), entries
        )

    def _shingles(self, texts: pa.Array) -> RaggedArray:
        words = hash_words(texts, WHITE_SPACE + PUNCTUATION)
        return hash_shingles(words, self._width, short_texts=False)

    def _partition(self, stride: int, false_negative_rate: float) -> _SizePartition:
        sizes = self._sets.lengths
        item_indices = np.flatnonzero((sizes > stride // 2) & (sizes <= stride))
        # To collide, the item's minimum must come from a shared shingle and be the window minimum.
        min_size = sizes[item_indices].min()
        collision_prob = self._threshold * min_size / (min_size + 2 * stride)
        num_hashes = math.ceil(
            math.log(false_negative_rate) / math.log1p(-collision_prob)
        )
        signatures = _compute_block_signatures(
            self._sets.take(item_indices), stride, num_hashes
        ).values
        self._occupied[signatures & (_FILTER_SLOTS - 1)] = True
        keys = _pack_keys(np.arange(num_hashes), signatures).ravel()
        order = np.argsort(keys)
        starts, lengths = find_runs(mark_key_changes(keys[order]))
        items_by_key = RaggedArray.of_lengths(
            item_indices[order // num_hashes].astype(np.int32), lengths
        )
        return _SizePartition(stride, num_hashes, keys[order[starts]], items_by_key)

    def _candidates(self, shingles: RaggedArray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield candidate items per document, merging block signatures to avoid rehashing."""
        if not self._partitions:
            return
        stride = self._partitions[0].stride
        num_hashes = max(partition.functions for partition in self._partitions)
        blocks = _compute_block_signatures(shingles, stride, num_hashes)
        for partition in self._partitions:
            while stride < partition.stride:
                blocks = _merge_adjacent_signatures(blocks, step=2)
                stride = 2 * stride
            yield from partition.probe(
                _merge_adjacent_signatures(blocks, step=1), self._occupied
            )


def _pack_keys(hash_ids: np.ndarray, minhashes: np.ndarray) -> np.ndarray:
    return hash_ids << 32 | minhashes


def _strided_positions(
    rows: RaggedArray, step: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return every ``step``-th position per row, its row's last position, and per-row counts."""
    counts = -(-rows.lengths // step)
    starts = np.repeat(rows.offsets[:-1], counts) + step * concat_ranges(
        np.zeros_like(counts), counts
    )
    return starts, np.repeat(rows.offsets[1:] - 1, counts), counts


def _compute_block_signatures(
    shingles: RaggedArray, stride: int, num_hashes: int
) -> RaggedArray:
    """Compute a MinHash signature for each block of ``stride`` consecutive shingles in a row."""
    starts, row_ends, counts = _strided_positions(shingles, stride)
    values = (shingles.values >> 32).astype(np.uint32)
    blocks = values[np.minimum(starts + np.arange(stride)[:, None], row_ends)]
    multipliers = (
        splitmix64(np.arange(1, num_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    minhashes = np.stack(
        [(blocks * multiplier).min(axis=0) for multiplier in multipliers]
    )
    return RaggedArray.of_lengths(np.ascontiguousarray(minhashes.T), counts)


def _merge_adjacent_signatures(blocks: RaggedArray, step: int) -> RaggedArray:
    """Merge the signature of every ``step``-th block with the next one in the same row."""
    starts, row_ends, counts = _strided_positions(blocks, step)
    next_signatures = blocks.values[np.minimum(starts + 1, row_ends)]
    return RaggedArray.of_lengths(
        np.minimum(blocks.values[starts], next_signatures), counts
    )
