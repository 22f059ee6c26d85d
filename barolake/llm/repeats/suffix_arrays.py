"""Suffix arrays, longest common prefix (LCP) arrays and merging of sorted runs, in NumPy."""

from collections import deque
from collections.abc import Iterable

import numpy as np

from barolake.llm.arrays import mark_key_changes, sliding_uint64

_INITIAL_DEPTH = 4
_LANE_BYTES = 64


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the offsets of all suffixes, sorted by their first ``depth`` bytes, then by position.

    Uses the prefix doubling of Larsson and Sadakane, "Faster suffix sorting" (2007). Suffixes that
    share their first h bytes form a group. Sorting a group by the rank of the suffix h bytes
    ahead doubles h, and singleton groups are excluded from all later sorts.
    """
    size, sorted_depth = len(data), min(_INITIAL_DEPTH, depth)
    symbols = np.concatenate([data + np.int64(1), np.zeros(sorted_depth, np.int64)])
    keys = sum(
        symbols[i : i + size] << 9 * (sorted_depth - 1 - i) for i in range(sorted_depth)
    )
    suffix_array = np.arange(size)
    rank = np.zeros(size + 1, np.int64)
    unsorted_idx = suffix_array.copy()
    suffixes = suffix_array.copy()
    while True:
        keys, order = _stable_sort(keys)
        suffix_array[unsorted_idx] = suffixes = suffixes[order]
        is_start = mark_key_changes(keys)
        rank[suffixes] = group_ranks = (
            np.maximum.accumulate(unsorted_idx * is_start) + 1
        )
        is_tied = ~(is_start & np.roll(is_start, -1))
        if sorted_depth >= depth or not is_tied.any():
            return suffix_array
        unsorted_idx = unsorted_idx[is_tied]
        suffixes = suffixes[is_tied]
        step = min(sorted_depth, depth - sorted_depth)
        keys = group_ranks[is_tied] * (size + 1) + rank.take(
            suffixes + step, mode="clip"
        )
        sorted_depth += step


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor, capped at ``depth`` bytes.

    Kasai et al. (2001) scan the text from left to right, since the LCP drops by at most one byte
    from one position to the next. Here the text is split into lanes that are processed in lockstep.
    """
    size, chunks = len(data), sliding_uint64(data)
    predecessor = np.full(size + 1, size)
    predecessor[suffix_array[1:]] = suffix_array[:-1]
    lcp = np.zeros(size, np.int64)
    lane_lcp = np.zeros(size, np.int64)
    for step in range(min(_LANE_BYTES, size)):
        pos = np.arange(step, size, _LANE_BYTES)
        pred_pos = predecessor[pos]
        lane_lcp = lane_lcp[: len(pos)]
        limit = np.minimum(depth, size - np.maximum(pos, pred_pos))
        lanes = np.flatnonzero(lane_lcp < limit)
        while len(lanes):
            diff_bits = (
                chunks[pos[lanes] + lane_lcp[lanes]]
                ^ chunks[pred_pos[lanes] + lane_lcp[lanes]]
            )
            equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - 1)) // 8
            lane_lcp[lanes] = np.minimum(lane_lcp[lanes] + equal_bytes, limit[lanes])
            lanes = lanes[(diff_bits == 0) & (lane_lcp[lanes] < limit[lanes])]
        lcp[pos] = lane_lcp
        # Suffixes that tie at full depth are unsorted beyond it, so their LCP may not carry over.
        can_reuse_lcp = (lane_lcp < depth) | (predecessor[pos + 1] == pred_pos + 1)
        lane_lcp = np.maximum(lane_lcp - 1, 0) * can_reuse_lcp
    return lcp[suffix_array]


def merge_sorted_runs(sorted_runs: Iterable[np.ndarray]) -> np.ndarray:
    """Merge runs that are sorted and unique on ``text``, keeping the minimum ``doc_id`` per text.

    Runs are merged pairwise, by binary searching one for the strings of the other.
    """
    queue = deque(run.copy() for run in sorted_runs)
    while len(queue) > 1:
        run, other = queue.popleft(), queue.popleft()
        insert_idx = np.searchsorted(run["text"], other["text"])
        is_match = run["text"].take(insert_idx, mode="clip") == other["text"]
        min_doc_ids = np.minimum(
            run["doc_id"][insert_idx[is_match]], other["doc_id"][is_match]
        )
        run["doc_id"][insert_idx[is_match]] = min_doc_ids
        queue.append(np.insert(run, insert_idx[~is_match], other[~is_match]))
    return queue[0]


def _stable_sort(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted keys and their original indices. Sorting both as one integer is far faster."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    packed = keys << index_bits | np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & ((1 << index_bits) - 1)
