"""Tests for the batching and word-hashing helpers."""

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from barolake.llm.arrays import (
    RaggedArray,
    iter_bounded_slices,
    map_texts,
    rebatch_by_group,
)
from barolake.llm.words import (
    to_sorted_sets,
    hash_shingles,
    hash_stems_and_words,
    hash_words,
)

TEXTS = st.lists(st.none() | st.text("aAb\0É\xa0 \n\t\x0b", max_size=40), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 4))
def test_hashes_are_equal_iff_shingles_are_equal(texts, width):
    hashes = hash_shingles(hash_words(pa.array(texts, pa.string())), width)
    pairs = set()
    for row, text in enumerate(texts):
        words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
        starts = range(min(len(words), max(1, len(words) - width + 1)))
        shingles = [tuple(words[start : start + width]) for start in starts]
        pairs.update(zip(shingles, hashes[row].tolist(), strict=True))
        assert to_sorted_sets(hashes)[row].tolist() == sorted(set(hashes[row].tolist()))
    assert len(pairs) == len(dict(pairs)) == len({value for _, value in pairs})


def test_long_word_hashes_depend_on_every_byte_and_on_order():
    words = ["x" * 100, "x" * 99 + "y", "x" * 99, "x" * 8 + "a" * 8 + "b" * 8]
    words.append("x" * 8 + "b" * 8 + "a" * 8)
    assert len(set(hash_words(pa.array(words)).values)) == len(words)


def test_punctuation_and_stems_are_separate_tokens():
    def hash_text(text):
        return hash_words(pa.array([text])).values.tolist()

    assert hash_words(pa.array(["So,no!!"]), marks=",!").values.tolist() == hash_text(
        "so , no ! !"
    )
    stemmed = hash_stems_and_words(pa.array(["Rain, rainy"]), stem_bytes=4)
    assert stemmed.values.tolist() == hash_text("rain rain rainy")


def test_ragged_array_respects_slice_offset():
    ragged = RaggedArray.of_bytes(pa.array(["skip", "ab", None, "é"])[1:])
    assert [ragged[row].tobytes() for row in range(3)] == [b"ab", b"", "é".encode()]


def test_oversized_entry_gets_its_own_slice():
    slices = iter_bounded_slices(np.array([2, 2, 9, 1, 3, 1]), limit=4)
    assert [(part.start, part.stop) for part in slices] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 12), max_size=60), st.integers(1, 9), st.integers(1, 100)
)
def test_rebatching_preserves_rows_and_does_not_split_groups(keys, batch_rows, limit):
    table = pa.table({"key": pa.array(sorted(keys), pa.int64())})
    batches = rebatch_by_group(table.to_batches(batch_rows), ["key"], limit)
    keys_per_batch = [batch["key"].to_pylist() for batch in batches]
    assert sum(keys_per_batch, []) == sorted(keys)
    assert all(
        previous[-1] != current[0] for previous, current in pairwise(keys_per_batch)
    )
    assert all(
        8 * batch_keys.index(batch_keys[-1]) < limit for batch_keys in keys_per_batch
    )


def test_map_texts_preserves_order_and_limits_batch_size(spark):
    def get_text_and_batch_sizes(texts):
        sizes = pc.binary_length(texts).to_pylist()
        return pa.array([[size, sum(sizes)] for size in sizes])

    docs_df = spark.range(60, numPartitions=1).selectExpr(
        "id", "repeat('a', int(id) * 9000) AS text"
    )
    rows = docs_df.select(
        "id", map_texts(get_text_and_batch_sizes, "text", "array<long>")
    ).collect()
    assert [(doc_id, text_bytes) for doc_id, (text_bytes, _) in rows] == [
        (n, n * 9000) for n in range(60)
    ]
    assert max(batch_bytes for _, (_, batch_bytes) in rows) <= 2**20
