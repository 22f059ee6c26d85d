"""NumPy utilities for processing Arrow batches with bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Intermediate arrays are tens of times larger than the input text.
_MAX_TEXT_BATCH_BYTES = 2**20


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows in a flat array. Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Self:
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> Self:
        """Build from the bytes of an Arrow string or binary array. Nulls become empty rows."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets or bytes(8), np.int64)[texts.offset :][
            : len(texts) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @classmethod
    def of_lists(cls, lists: pa.Array) -> Self:
        """Build from a numeric Arrow list array. Nulls become empty rows."""
        lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls.of_lengths(lists.flatten().to_numpy(), lengths)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> Self:
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        return self.of_lengths(self.values[concat_ranges(starts, lengths)], lengths)

    def heads(self, max_length: int) -> Self:
        """Return each row truncated to at most ``max_length`` values."""
        lengths = np.minimum(self.lengths, max_length)
        return self.of_lengths(
            self.values[concat_ranges(self.offsets[:-1], lengths)], lengths
        )

    def sums(self, weights: np.ndarray, dtype: type = np.float64) -> np.ndarray:
        """Sum ``weights`` by row. ``weights`` must have one entry per value."""
        sums = np.zeros(len(self), dtype)
        is_nonempty = self.lengths > 0
        sums[is_nonempty] = np.add.reduceat(
            weights, self.offsets[:-1][is_nonempty], dtype=dtype
        )
        return sums

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding the raw bytes of each row."""
        offsets = (self.offsets * self.values.itemsize).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)

    def view(self, dtype: np.dtype | type) -> Self:
        """Reinterpret rows of bytes as rows of ``dtype``. This is the inverse of ``to_binary``."""
        return type(self)(
            self.values.view(dtype), self.offsets // np.dtype(dtype).itemsize
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mark_key_changes(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at index 0 and wherever any key differs from its previous value."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return changed


def find_runs(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run, given a mask of run starts."""
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def find_in_sorted(sorted_array: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in ``sorted_array``, or the array's length if not found."""
    if not len(sorted_array):
        return np.zeros(len(targets), np.int64)
    indices = np.searchsorted(sorted_array, targets)
    return np.where(
        sorted_array.take(indices, mode="clip") == targets, indices, len(sorted_array)
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a zero-padded little-endian uint64 at every byte offset, including ``len(data)``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def iter_bounded_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices, each with a total weight of at most ``limit``.

    An entry that exceeds the limit gets its own slice.
    """
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    return iter_bounded_slices(
        pc.binary_length(texts).fill_null(0).to_numpy(), _MAX_TEXT_BATCH_BYTES
    )


def rebatch_by_text_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches to bound the byte size of the ``text`` column in each."""
    for batch in batches:
        yield from (batch[row_slice] for row_slice in iter_text_slices(batch["text"]))


def map_texts(
    func: Callable[[pa.Array], pa.Array], text_col: Column | str, return_type: str
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, in slices of bounded size."""

    def process_batch(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(batch[row_slice]) for row_slice in iter_text_slices(batch)]
        )

    def process_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(process_batch, batches)
        # Python workers are reused, so Arrow's pool would retain its peak memory in later stages.
        pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each reference.
    return arrow_udf(process_partition, return_type).asNondeterministic()(text_col)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: list[str], limit: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by integer ``keys`` into batches of about ``limit`` bytes.

    Groups are never split across batches, so the caller must bound the group size.
    """
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        is_group_start = mark_key_changes(*(batch[key].to_numpy() for key in keys))
        is_group_start[0] = bool(buffer) and any(
            buffer[-1][key][-1] != batch[key][0] for key in keys
        )
        boundaries = np.flatnonzero(is_group_start)
        offsets = lengths_to_offsets(_estimate_row_bytes(batch))
        start = 0
        while True:
            remaining_bytes = limit - sum(chunk.nbytes for chunk in buffer)
            boundaries = boundaries[
                offsets[boundaries] >= offsets[start] + remaining_bytes
            ]
            if not len(boundaries):
                break
            yield pa.concat_batches([*buffer, batch[start : boundaries[0]]])
            buffer, start = [], boundaries[0]
        buffer.append(batch[start:])
    if buffer:
        yield pa.concat_batches(buffer)


def _estimate_row_bytes(batch: pa.RecordBatch) -> np.ndarray:
    sizes = np.full(len(batch), 8 * batch.num_columns)
    for column in batch.columns:
        if pa.types.is_list(column.type):
            sizes += 8 * pc.list_value_length(column).fill_null(0).to_numpy()
        elif not pa.types.is_primitive(column.type):
            sizes += pc.binary_length(column).fill_null(0).to_numpy()
    return sizes
