"""Split a corpus into passages so that equal strings always get the same shard key, ``home``.

Comparing every shard of a corpus with every other would be quadratic. Instead each window (a
fixed-length substring) gets an anchor: the minimum hash of its shorter k-grams (a minimizer;
Roberts et al., 2004). Equal windows have equal anchors, and about ten consecutive windows share
one, so only a few bytes per anchor are shuffled to find the anchors that occur in multiple
documents. The first such document is the anchor's shard key. A duplicated span has one shard key
throughout, so it is shuffled as a single passage. Other windows cannot repeat and are not shuffled.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barolake.llm.arrays import (
    RaggedArray,
    mark_key_changes,
    find_in_sorted,
    splitmix64,
    find_runs,
)
from barolake.llm.words import HASH_MULTIPLIER

# ``place`` is the block number, left-shifted by this many bits, plus the byte offset in the block.
POSITION_SHIFT = 32

_ANCHOR_OCCURRENCE_DTYPE = np.dtype([("anchor", "<u4"), ("row", "<u2")])
_ANCHOR_ASSIGNMENT_DTYPE = np.dtype([("anchor", "<u4"), ("home", "<i8")])
_PACKED_SCHEMA = "block long, bucket long, records binary"
_BLOCKS_PER_BUCKET = 4
_WINDOWS_PER_BATCH = 2**15
_WINDOWS_PER_PASSAGE = 2**14


class Block:
    """The documents of one block, concatenated in an order that is deterministic across tasks."""

    def __init__(self, rows: pa.Table) -> None:
        self.number = rows["block"][0].as_py()
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.ids = self.rows["doc_id"].combine_chunks()
        self.texts = RaggedArray.of_bytes(self.rows["text"].combine_chunks())

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.texts.offsets, positions, "right") - 1


def extract_shared_passages(
    blocked_df: DataFrame, num_blocks: int, width: int
) -> DataFrame:
    """Return passages covering, exactly once, each ``width``-byte window that documents may share.

    ``blocked_df`` has ``block``, ``doc_id`` and binary ``text``. The result has ``home`` (the shard
    key), ``doc_id``, ``place`` (the global position of the first byte) and ``text``.
    """
    num_buckets = -(-num_blocks // _BLOCKS_PER_BUCKET)
    assignments_df = (
        blocked_df.groupBy("block")
        .applyInArrow(
            lambda rows: _find_anchor_occurrences(rows, width, num_buckets),
            _PACKED_SCHEMA,
        )
        .groupBy("bucket")
        .applyInArrow(_assign_anchor_shards, _PACKED_SCHEMA)
    )
    return (
        blocked_df.groupBy("block")
        .cogroup(assignments_df.groupBy("block"))
        .applyInArrow(
            lambda rows, assignments: _extract_block_passages(
                rows, assignments, width, num_buckets
            ),
            "home long, doc_id long, place long, text binary",
        )
    )


def _find_anchor_occurrences(rows: pa.Table, width: int, num_buckets: int) -> pa.Table:
    """Return each anchor in a block with its first two documents, enough to detect sharing."""
    block = Block(rows)
    starts, _, anchors = _find_anchor_runs(block, width, num_buckets)
    order = np.argsort(anchors, kind="stable")
    anchors = anchors[order]
    doc_rows = block.rows_at(starts)[order]
    is_distinct = mark_key_changes(anchors, doc_rows)
    anchors = anchors[is_distinct]
    doc_rows = doc_rows[is_distinct]
    is_first = mark_key_changes(anchors)
    in_first_two = is_first | np.roll(is_first, 1)
    anchors = anchors[in_first_two]
    doc_rows = doc_rows[in_first_two]
    records = np.empty(len(anchors), _ANCHOR_OCCURRENCE_DTYPE)
    records["anchor"], records["row"] = anchors, doc_rows
    return _pack_records(np.full(len(anchors), block.number), anchors >> 32, records)


def _assign_anchor_shards(occurrences: pa.Table) -> pa.Table:
    """Assign a shard key to each shared anchor in this bucket, and group the results by block."""
    records = RaggedArray.of_bytes(occurrences["records"].combine_chunks()).view(
        _ANCHOR_OCCURRENCE_DTYPE
    )
    packed = records.values["anchor"].astype(np.uint64) << 32
    packed |= np.arange(len(packed), dtype=np.uint64)
    packed.sort()
    is_first = mark_key_changes(packed >> 32)
    shared_idx = packed[~(is_first & np.roll(is_first, -1))].astype(np.uint32)
    blocks = occurrences["block"].to_numpy()[
        np.searchsorted(records.offsets, shared_idx, "right") - 1
    ]
    anchors = records.values["anchor"][shared_idx]
    doc_keys = blocks << 16 | records.values["row"][shared_idx]
    starts, lengths = find_runs(mark_key_changes(anchors))
    assignments = np.empty(len(shared_idx), _ANCHOR_ASSIGNMENT_DTYPE)
    assignments["anchor"] = anchors
    assignments["home"] = np.repeat(np.minimum.reduceat(doc_keys, starts), lengths)
    distinct_idx = np.flatnonzero(mark_key_changes(anchors, blocks))
    order = distinct_idx[np.argsort(blocks[distinct_idx], kind="stable")]
    return _pack_records(
        blocks[order],
        np.full(len(order), occurrences["bucket"][0].as_py()),
        assignments[order],
    )


def _pack_records(
    blocks: np.ndarray, buckets: np.ndarray, records: np.ndarray
) -> pa.Table:
    """Pack each run of records with the same block and bucket into one row."""
    starts, lengths = find_runs(mark_key_changes(blocks, buckets))
    packed = RaggedArray.of_lengths(records, lengths).to_binary()
    return pa.table(
        {"block": blocks[starts], "bucket": buckets[starts], "records": packed}
    )


def _extract_block_passages(
    rows: pa.Table, assignments: pa.Table, width: int, num_buckets: int
) -> pa.Table:
    block = Block(rows)
    assignments = assignments.sort_by("bucket")
    records = RaggedArray.of_bytes(assignments["records"].combine_chunks()).view(
        _ANCHOR_ASSIGNMENT_DTYPE
    )
    shared_anchors = (
        assignments["bucket"].to_numpy()[records.rows] << 32 | records.values["anchor"]
    )
    starts, window_counts, anchors = _find_anchor_runs(block, width, num_buckets)
    match_idx = find_in_sorted(shared_anchors, anchors)
    is_shared = match_idx < len(shared_anchors)
    starts, window_counts, shard_keys = (
        starts[is_shared],
        window_counts[is_shared],
        records.values["home"][match_idx[is_shared]],
    )

    is_start = mark_key_changes(shard_keys, starts // _WINDOWS_PER_PASSAGE)
    is_start[1:] |= starts[1:] != (starts + window_counts)[:-1]
    ends = (
        starts[is_start]
        + np.add.reduceat(window_counts, np.flatnonzero(is_start))
        + width
        - 1
    )
    starts, text = starts[is_start], block.texts.values.tobytes()
    passages = [
        text[start:end]
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    ]
    return pa.table(
        {
            "home": shard_keys[is_start],
            "doc_id": block.ids.take(block.rows_at(starts)),
            "place": (block.number << POSITION_SHIFT) + starts,
            "text": pa.array(passages, pa.binary()),
        }
    )


def _find_anchor_runs(
    block: Block, width: int, num_buckets: int
) -> tuple[np.ndarray, ...]:
    """Return the start, window count and anchor of each run of windows with the same anchor.

    An anchor's high 32 bits are its bucket. Only windows inside a document with an id are valid.
    """
    texts = block.texts
    has_id = block.ids.is_valid().to_numpy(zero_copy_only=False)
    window_counts = np.maximum(texts.lengths - width + 1, 0) * has_id
    span_lengths = np.column_stack(
        [window_counts, texts.lengths - window_counts]
    ).ravel()
    is_valid = np.repeat(np.tile([True, False], len(texts)), span_lengths)
    data = np.concatenate([texts.values, np.zeros(width - 1, np.uint8)])
    starts = [np.empty(0, np.int64)]
    run_minimizers = [np.empty(0, np.uint64)]
    for offset in range(0, len(is_valid), _WINDOWS_PER_BATCH):
        minimizers = _compute_minimizers(
            data[offset : offset + _WINDOWS_PER_BATCH + width - 1], width
        )
        is_start = mark_key_changes(
            minimizers, is_valid[offset : offset + _WINDOWS_PER_BATCH]
        )
        is_start[::_WINDOWS_PER_PASSAGE] = True
        starts.append(offset + np.flatnonzero(is_start))
        run_minimizers.append(minimizers[starts[-1] - offset])
    starts = np.concatenate(starts)
    hashes = splitmix64(np.concatenate(run_minimizers))
    anchors = (hashes % np.uint64(num_buckets << 32)).view(np.int64)
    is_valid_run = is_valid[starts]
    return (
        starts[is_valid_run],
        np.diff(starts, append=len(is_valid))[is_valid_run],
        anchors[is_valid_run],
    )


def _compute_minimizers(data: np.ndarray, width: int) -> np.ndarray:
    """Return each window's minimum k-gram hash, for a fixed k of up to two thirds of ``width``."""
    hashes, kgram_length = data.astype(np.uint64), 1
    while 3 * kgram_length <= width:
        hashes = (
            hashes[:-kgram_length] * pow(HASH_MULTIPLIER, kgram_length, 2**64)
            + hashes[kgram_length:]
        )
        kgram_length *= 2
    hashes *= HASH_MULTIPLIER
    num_kgrams = width - kgram_length + 1
    num_compared = 1
    while num_compared < num_kgrams:
        step = min(num_compared, num_kgrams - num_compared)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        num_compared += step
    return hashes
