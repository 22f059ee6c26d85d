"""Test suffix arrays and substring deduplication against reference implementations."""

from collections import Counter
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from barolake.llm.repeats.removal import remove_repeats
from barolake.llm.repeats.suffix_arrays import (
    build_lcp_array,
    merge_sorted_runs,
    build_suffix_array,
)
from tests.llm import brute_force
from tests.llm.writing import TextGenerator, documents

BYTE_FRAGMENTS = st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 9, b"abc\0" * 5])


def run_repeat_removal(spark, rows, **options):
    docs_df = documents(spark, rows).withColumns({"block": lit("x"), "kept": lit(1)})
    results = remove_repeats(docs_df, **options).collect()
    return Counter(
        (doc_id, size, tuple(spans), bytes(retained_bytes))
        for doc_id, size, spans, retained_bytes in results
    )


@settings(deadline=None, database=None)
@given(
    st.lists(BYTE_FRAGMENTS, max_size=30).map(b"".join),
    st.sampled_from([1, 3, 4, 9, 50, 1000]),
)
def test_suffix_and_lcp_arrays_match_brute_force(text, depth):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data, depth)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:][:depth]
    )
    prefixes = [b"", *(text[start:][:depth] for start in suffix_array)]
    expected = [len(commonprefix(pair)) for pair in pairwise(prefixes)]
    assert build_lcp_array(data, suffix_array, depth).tolist() == expected


def test_sorts_suffixes_of_text_too_long_for_packed_keys():
    data = np.random.default_rng(0).integers(1, 40, 2**21 + 9, dtype=np.uint8)
    prefixes = np.ndarray(
        len(data), "S6", np.append(data, np.zeros(5, np.uint8)), strides=(1,)
    )
    sorted_prefixes = prefixes[build_suffix_array(data, 6)]
    assert (sorted_prefixes[:-1] <= sorted_prefixes[1:]).all()


def test_merge_deduplicates_strings_keeping_lowest_doc_id():
    record_dtype = [("text", "S2"), ("doc_id", "i8")]
    shards = [
        [(b"a", 5), (b"c", 1)],
        [(b"\0a", 9), (b"a", 2)],
        [(b"c", 3), (b"\xff", 4)],
    ]
    merged = merge_sorted_runs(np.array(shard, record_dtype) for shard in shards)
    assert merged.tolist() == [(b"\0a", 9), (b"a", 2), (b"c", 1), (b"\xff", 4)]


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"block_bytes": 9000, "shard_bytes": 2000},
        {"min_bytes": 7, "block_bytes": 50_000, "shard_bytes": 20_000},
    ],
)
def test_repeat_removal_matches_brute_force(spark, options):
    generator = TextGenerator()
    passages = [generator.text(num_words) for num_words in (5, 7, 8, 9, 12, 80)]
    long_text = generator.text(15_000)
    texts = [
        None,
        "",
        "short",
        long_text,
        generator.edited(long_text, 200),
        "\0" * 70,
        "ab" * 20_000,
        "ba" * 99,
    ]
    texts += [
        generator.edited(passages[-1], generator.random.randrange(4)) for _ in range(80)
    ]
    for _ in range(160):
        texts.append(
            generator.text(3).join(generator.random.choices(passages, k=3))
            + generator.text(20)
        )
    generator.random.shuffle(texts)
    rows = [
        *enumerate(texts, -5),
        (None, long_text),
        (-5, texts[0]),
        (-5, texts[1]),
        (2**62, "\0" * 50),
    ]
    expected = brute_force.remove_repeated_spans(rows, options.get("min_bytes", 50))
    assert run_repeat_removal(spark, rows, **options) == expected


def test_repeat_requires_50_byte_match_in_single_earlier_document(spark):
    text = "".join(map(chr, range(48, 108)))
    rows = [
        (1, text[:30]),
        (2, text[30:]),
        (3, text + text),
        (4, text[:49]),
        (5, f"é{text[:50]}!"),
    ]
    changed_rows = [row for row in run_repeat_removal(spark, rows) if row[2]]
    assert changed_rows == [(5, 53, ((2, 52),), "é!".encode())]


def test_handles_empty_input_and_null_text(spark):
    assert not run_repeat_removal(spark, [])
    assert list(run_repeat_removal(spark, [(1, None)])) == [(1, 0, (), b"")]
