"""Byte-level BPE encoding and decoding with a given vocabulary.

Text is pre-tokenized into words, and each word starts with one token per byte. Two contiguous
arrays hold the token boundaries and the merge rank of each adjacent pair. Each step scans for the
lowest rank, deletes that boundary and updates the two adjacent ranks, until no pair can be merged.
The steps are vectorized over a batch's distinct words, one per matrix row. No shuffle is required.
"""

import hashlib
import heapq
import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from barolake.llm.arrays import RaggedArray, map_texts, lengths_to_offsets
from barolake.llm.documents import scratch_name
from barolake.llm.pretokens import WordSplitter

_NO_MERGE = np.iinfo(np.uint32).max
# Sentinel for a position that has been merged into the preceding token.
_MERGED = -1
_SHORT_WORD_BYTES = 128
_ROUND_TRIP_COLUMNS = {
    "token_ids": "array<int>",
    "ids_sha256": "string",
    "decoded": "string",
}


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: token ids, special tokens (never split) and merges in rank order.

    Each row of ``merges`` holds the ids of the left, right and merged tokens.
    """

    ids: dict[bytes, int]
    special_ids: dict[bytes, int]
    merges: np.ndarray

    @classmethod
    def load(cls, path: str | Path) -> Self:
        """Load a ``tokenizers`` JSON file, ignoring its truncation and padding settings."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_plain_byte_level(config)
        model = config["model"]
        alphabet = _byte_alphabet()
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        ids = model["vocab"]
        merges = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
        # Deduplicate merges, keeping the last occurrence of each.
        merges = list(dict.fromkeys(reversed(merges)))[::-1]
        return cls(
            {
                token.translate(alphabet).encode("latin-1"): token_id
                for token, token_id in ids.items()
            },
            {
                token["content"].encode(): token["id"]
                for token in config["added_tokens"]
            },
            np.array(merges, np.int32).reshape(-1, 3),
        )


def encode(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize ``text`` into a ``token_ids`` column, without truncating or adding special tokens.

    Null or empty text yields no tokens. Special token strings in the text map to their ids. Rank
    ties are broken by merging the leftmost pair. Rows, including duplicates, encode independently.
    """
    return docs_df.withColumn(
        "token_ids", map_texts(Encoder(vocabulary).encode, "text", "array<int>")
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, keeping special tokens.

    A null list yields an empty string, null and unknown ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    return df.withColumn(
        "decoded", arrow_udf(_make_decoder(vocabulary), "string")("token_ids")
    )


def round_trip(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in a single UDF, using one Python worker per task instead of two.

    Also adds ``ids_sha256``, the digest of the token ids as little-endian 32-bit integers.
    """
    encoder = Encoder(vocabulary)
    decode_batch = _make_decoder(vocabulary)
    temp_col = scratch_name("tokens")

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        id_lists = encoder.encode(texts)
        ids = RaggedArray.of_lists(id_lists)
        digests = [
            hashlib.sha256(ids[row].astype("<u4")).hexdigest()
            for row in range(len(ids))
        ]
        return pa.StructArray.from_arrays(
            [id_lists, digests, decode_batch(id_lists)], list(_ROUND_TRIP_COLUMNS)
        )

    schema = ", ".join(
        f"{field} {data_type}" for field, data_type in _ROUND_TRIP_COLUMNS.items()
    )
    result_df = docs_df.withColumn(
        temp_col, map_texts(encode_and_decode, "text", schema)
    )
    return result_df.withColumns(
        {field: col(temp_col)[field] for field in _ROUND_TRIP_COLUMNS}
    ).drop(temp_col)


class Encoder:
    """BPE encoder for Arrow string arrays. Each token id is stored at its first byte's offset."""

    def __init__(
        self, vocabulary: Vocabulary, short_word_bytes: int = _SHORT_WORD_BYTES
    ) -> None:
        self._splitter = WordSplitter(vocabulary.special_ids)
        self._special_ids = vocabulary.special_ids
        self._short_word_bytes = short_word_bytes
        self._byte_ids = np.array(
            [vocabulary.ids[bytes([byte])] for byte in range(256)], np.int32
        )
        left, right, self._results = vocabulary.merges.T
        self._pairs = pd.Index(left.astype(np.int64) << 32 | right)

    def encode(self, texts: pa.Array) -> pa.Array:
        text_bytes = RaggedArray.of_bytes(texts)
        word_offsets = self._splitter.borders(text_bytes)
        words = (
            RaggedArray(text_bytes.values, word_offsets).to_binary().dictionary_encode()
        )
        encoded_words = (
            self._encode_words(words.dictionary).to_binary().take(words.indices)
        )
        ids = RaggedArray.of_bytes(encoded_words).view(np.int32)
        return RaggedArray(
            ids.values, ids.offsets[np.searchsorted(word_offsets, text_bytes.offsets)]
        ).to_lists()

    def _encode_words(self, words: pa.Array) -> RaggedArray:
        word_bytes = RaggedArray.of_bytes(words)
        tokens = RaggedArray(self._byte_ids[word_bytes.values], word_bytes.offsets)
        lengths = word_bytes.lengths
        for row in np.flatnonzero(
            pc.is_in(words, pa.array(self._special_ids, pa.binary()))
        ):
            tokens[row][0], tokens[row][1:] = (
                self._special_ids[word_bytes[row].tobytes()],
                _MERGED,
            )
            lengths[row] = 1
        is_short = lengths <= self._short_word_bytes
        self._merge_by_scanning(
            tokens.values, tokens.offsets[:-1][is_short], lengths[is_short]
        )
        for row in np.flatnonzero(~is_short):
            tokens[row][:] = self._merge_by_heap(tokens[row].tolist())
        is_token = tokens.values != _MERGED
        return RaggedArray.of_lengths(
            tokens.values[is_token], tokens.sums(is_token, np.int64)
        )

    def _merge_by_scanning(
        self, tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Apply BPE merges in place, using a vectorized scan for each word's lowest rank.

        Each step removes one token per row, so a word is added when the matrix width equals its
        length. ``boundaries[word, i]`` is the start offset of token ``i``, and ``ranks[word, i]``
        is the merge rank of tokens ``i`` and ``i + 1``.
        """
        max_length = lengths.max(initial=1)
        boundaries, ranks = np.empty((0, max_length), np.int32), np.empty(
            (0, max_length - 1), np.uint32
        )
        for width in range(max_length, 1, -1):
            new_boundaries = (starts[lengths == width, None] + np.arange(width)).astype(
                np.int32
            )
            new_ranks = self._ranks(
                tokens[new_boundaries[:, :-1]], tokens[new_boundaries[:, 1:]]
            )
            boundaries, ranks = np.vstack([boundaries, new_boundaries]), np.vstack(
                [ranks, new_ranks]
            )

            best_pair = ranks.argmin(axis=1)
            active_rows = np.flatnonzero(
                ranks[np.arange(len(best_pair)), best_pair] != _NO_MERGE
            )
            boundaries, ranks, best_pair = (
                array.take(active_rows, axis=0)
                for array in (boundaries, ranks, best_pair)
            )
            rows = np.arange(len(best_pair))
            tokens[boundaries[rows, best_pair]] = self._results[ranks[rows, best_pair]]
            tokens[boundaries[rows, best_pair + 1]] = _MERGED
            boundaries, ranks = _delete_from_rows(
                boundaries, best_pair + 1
            ), _delete_from_rows(ranks, best_pair)

            for adjacent_pair in (best_pair - 1, best_pair):
                rows = np.flatnonzero(
                    (adjacent_pair >= 0) & (adjacent_pair < width - 2)
                )
                columns = adjacent_pair[rows]
                left = tokens[boundaries[rows, columns]]
                right = tokens[boundaries[rows, columns + 1]]
                ranks[rows, columns] = self._ranks(left, right)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up merge ranks. Unknown pairs get index -1, which is ``_NO_MERGE`` as uint32."""
        pairs = left.astype(np.int64) << 32 | right
        return (
            self._pairs.get_indexer(pairs.ravel())
            .astype(np.uint32)
            .reshape(pairs.shape)
        )

    def _merge_by_heap(self, tokens: list[int]) -> list[int]:
        """Apply BPE merges using a min-heap, avoiding quadratic scan time on long words."""
        next_index = list(range(1, len(tokens) + 1))
        prev_index = list(range(-1, len(tokens)))
        heap: list[tuple[int, int]] = []

        def get_rank(start: int) -> int | None:
            if start < 0 or next_index[start] == len(tokens):
                return None
            return self._rank_of_pair.get(
                tokens[start] << 32 | tokens[next_index[start]]
            )

        def push_pair(start: int) -> None:
            if (rank := get_rank(start)) is not None:
                heapq.heappush(heap, (rank, start))

        for start in range(len(tokens)):
            push_pair(start)
        while heap:
            rank, start = heapq.heappop(heap)
            if rank == get_rank(start):
                end = next_index[next_index[start]]
                tokens[start], tokens[next_index[start]] = (
                    int(self._results[rank]),
                    _MERGED,
                )
                next_index[start], prev_index[end] = end, start
                push_pair(prev_index[start])
                push_pair(start)
        return tokens

    @cached_property
    def _rank_of_pair(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self._pairs.tolist())}


def _make_decoder(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    vocab_entries = (*vocabulary.ids.items(), *vocabulary.special_ids.items())
    id_to_token = {token_id: token for token, token_id in vocab_entries}
    unknown_id = max(id_to_token) + 1
    lookup_table = pa.array(
        [id_to_token.get(token_id, b"") for token_id in range(unknown_id + 1)],
        pa.large_binary(),
    )

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        token_bytes = RaggedArray.of_bytes(
            lookup_table.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
        )
        row_offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        texts = (
            RaggedArray(token_bytes.values, token_bytes.offsets[row_offsets])
            .to_binary()
            .to_pylist()
        )
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    return decode_batch


def _delete_from_rows(matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
    num_rows, width = matrix.shape
    return np.delete(matrix, np.arange(num_rows) * width + columns).reshape(
        num_rows, width - 1
    )


def _byte_alphabet() -> dict[int, int]:
    """Map placeholder code points back to byte values.

    Vocabulary files encode space and non-printable Latin-1 bytes as code points from U+0100.
    """
    escaped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return dict(enumerate(escaped_bytes, start=256))


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    bpe_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported = {
        "a model other than plain BPE": model["type"] != "BPE"
        or any(map(model.get, bpe_options)),
        "a normalizer": config.get("normalizer"),
        "splitting other than plain byte-level": pre_tokenizer.get("type")
        != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        "added tokens that depend on their surroundings": any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        ),
    }
    if found := [feature for feature, used in unsupported.items() if used]:
        raise ValueError(
            f"this tokenizer is not supported, as it has {' and '.join(found)}"
        )
