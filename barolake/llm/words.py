"""Vectorised tokenisation of text batches into 64-bit word and shingle hashes."""

import string

import numpy as np
import pyarrow as pa

from barolake.llm.arrays import (
    RaggedArray,
    mark_key_changes,
    sliding_uint64,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
)

WHITE_SPACE = string.whitespace
PUNCTUATION = string.punctuation

# The 64-bit golden ratio constant, which is odd.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def hash_words(
    texts: pa.Array, separators: str = WHITE_SPACE, marks: str = ""
) -> RaggedArray:
    """Hash each text's words in order, lowercasing ASCII letters. A null text has no words.

    ``separators`` delimit words, and each character in ``marks`` is its own token. Both are ASCII.
    """
    data, starts, lengths = _find_word_spans(texts, separators, marks)
    return RaggedArray(_hash_spans(data, starts.values, lengths), starts.offsets)


def hash_stems_and_words(texts: pa.Array, stem_bytes: int) -> RaggedArray:
    """Hash each word's first ``stem_bytes`` bytes, then the whole word if it is longer.

    Words are split on whitespace and punctuation.
    """
    data, starts, lengths = _find_word_spans(texts, WHITE_SPACE + PUNCTUATION, marks="")
    has_suffix = lengths > stem_bytes
    offsets = lengths_to_offsets(1 + has_suffix)
    hashes = np.empty(offsets[-1], np.uint64)
    hashes[offsets[:-1]] = _hash_spans(
        data, starts.values, np.minimum(lengths, stem_bytes)
    )
    hashes[offsets[:-1][has_suffix] + 1] = _hash_spans(
        data, starts.values[has_suffix], lengths[has_suffix]
    )
    return RaggedArray(hashes, offsets[starts.offsets])


def _find_word_spans(
    texts: pa.Array, separators: str, marks: str
) -> tuple[np.ndarray, RaggedArray, np.ndarray]:
    """Return the lowercased bytes, the start offsets of each text's words, and the word lengths."""
    raw = RaggedArray.of_bytes(texts)
    translation_table = bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + " " * len(separators)).encode(),
    )
    data = np.frombuffer(raw.values.tobytes().translate(translation_table), np.uint8)
    in_word = data != ord(" ")
    is_boundary = np.append(mark_key_changes(in_word), True)
    is_boundary[raw.offsets] = True
    if marks:
        is_mark = np.isin(np.arange(256), list(marks.encode())).take(data)
        is_boundary[:-1] |= is_mark
        is_boundary[1:] |= is_mark
    starts = np.flatnonzero(in_word & is_boundary[:-1])
    lengths = np.flatnonzero(in_word & is_boundary[1:]) + 1 - starts
    return data, RaggedArray(starts, np.searchsorted(starts, raw.offsets)), lengths


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each byte span. Most words fit in one uint64; longer ones add a term per extra chunk."""
    chunks = sliding_uint64(data)
    hashes = splitmix64(
        chunks[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
    ) + lengths.view(np.uint64)
    long_idx = np.flatnonzero(lengths > 8)
    counts = (lengths[long_idx] - 1) // 8
    chunk_offsets = RaggedArray.of_lengths(
        8 * concat_ranges(np.ones_like(counts), counts), counts
    )
    word_idx = long_idx[chunk_offsets.rows]
    masks = _LOW_BYTE_MASKS.take(lengths[word_idx] - chunk_offsets.values, mode="clip")
    terms = splitmix64(
        (chunks[starts[word_idx] + chunk_offsets.values] & masks)
        + splitmix64(chunk_offsets.values.view(np.uint64))
    )
    hashes[long_idx] += chunk_offsets.sums(terms, np.uint64)
    return splitmix64(hashes)


def hash_shingles(
    words: RaggedArray, width: int, short_texts: bool = True
) -> RaggedArray:
    """Hash each row's shingles of ``width`` consecutive words, in order.

    With ``short_texts``, a non-empty row with fewer than ``width`` words yields one shingle.
    """
    if width < 1:
        raise ValueError("a shingle needs at least one word")
    padded, positions = pad_rows(words, width - 1, 0)
    hashes = padded[: len(padded) - width + 1].copy()
    for step in range(1, width):
        hashes *= HASH_MULTIPLIER
        hashes += padded[step:][: len(hashes)]
    counts = np.minimum(
        words.lengths, np.maximum(words.lengths - width + 1, int(short_texts))
    )
    return RaggedArray.of_lengths(
        splitmix64(hashes[positions[concat_ranges(words.offsets[:-1], counts)]]), counts
    )


def pad_rows(
    rows: RaggedArray, pad_width: int, fill_value: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pad before and after every row, and return the flat array and each value's new position."""
    positions = np.arange(len(rows.values)) + pad_width * (rows.rows + 1)
    padded = np.full(
        len(rows.values) + pad_width * (len(rows) + 1), fill_value, rows.values.dtype
    )
    padded[positions] = rows.values
    return padded, positions


def to_sorted_sets(rows: RaggedArray) -> RaggedArray:
    """Return each row's distinct values in ascending order."""
    sorted_rows = RaggedArray(rows.values.copy(), rows.offsets)
    for row in range(len(sorted_rows)):
        sorted_rows[row].sort()
    is_distinct = mark_key_changes(sorted_rows.values)
    is_distinct[rows.offsets[:-1][rows.lengths > 0]] = True
    return RaggedArray.of_lengths(
        sorted_rows.values[is_distinct], sorted_rows.sums(is_distinct, np.int64)
    )
