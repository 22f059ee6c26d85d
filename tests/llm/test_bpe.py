"""Tests for byte-pair encoding (BPE), using the ``tokenizers`` library as the reference."""

import os
import random
import subprocess
import sys
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from tokenizers import Tokenizer

from barolake.llm import bpe
from barolake.llm.arrays import RaggedArray
from barolake.llm.corpus import load_default_vocabulary
from barolake.llm.pretokens import WordSplitter
from tests.llm.writing import TextGenerator, documents

TEXT_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\N{EM SPACE}\N{COMBINING TILDE}'sdtma1٣.!é中😀\0",
    "  ",
    "re",
    "ve",
]
TEXT_FRAGMENTS += ["'ll", "<|endoftext|>", "<|endof", "text|>"]


@pytest.fixture(scope="module")
def vocabulary():
    return load_default_vocabulary()


@pytest.fixture(scope="module")
def encoders(vocabulary):
    return bpe.Encoder(vocabulary), bpe.Encoder(vocabulary, short_word_bytes=0)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )


def test_encode_matches_reference_and_round_trips(spark, vocabulary, library):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30))) for _ in range(3000)
    ]
    texts += [
        None,
        "",
        " ",
        "<|endoftext|",
        "a" * 50_001,
        " " * 5000,
        TextGenerator().text(200_000),
    ]
    texts.append(TextGenerator().text(5000).replace(" ", ""))
    encoded_df = bpe.encode(documents(spark, list(enumerate(texts))), vocabulary)
    rows = bpe.decode(encoded_df, vocabulary).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (
            row.token_ids
            == library.encode(row.text or "", add_special_tokens=False).ids
        )
        assert row.decoded == (row.text or "")


def test_word_boundaries_match_reference_for_every_character(library):
    code_points = [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]
    texts = [
        "".join(map(chr, code_points[start : start + 300]))
        for start in range(0, len(code_points), 299)
    ]
    text_bytes = RaggedArray.of_bytes(pa.array(texts))
    words = (
        RaggedArray(text_bytes.values, WordSplitter([]).borders(text_bytes))
        .to_binary()
        .cast(pa.string())
    )
    pre_tokenize = library.pre_tokenizer.pre_tokenize_str
    assert words.to_pylist() == [
        text[slice(*span)] for text in texts for _, span in pre_tokenize(text)
    ]


def test_decode_matches_reference_for_arbitrary_ids(spark, vocabulary, library):
    rng = random.Random(2)
    id_sequences = [
        rng.choices([*range(90, 260), 50_256, 60_000], k=12) for _ in range(500)
    ]
    tokens_df = spark.createDataFrame(
        [(ids,) for ids in id_sequences], "token_ids array<int>"
    )
    for row in bpe.decode(tokens_df, vocabulary).collect():
        assert row.decoded == library.decode(row.token_ids, skip_special_tokens=False)


def test_decode_skips_null_and_negative_ids(spark, vocabulary):
    tokens_df = spark.createDataFrame(
        [(None,), ([],), ([None, -1, 64],)], "token_ids array<int>"
    )
    assert [row.decoded for row in bpe.decode(tokens_df, vocabulary).collect()] == [
        "",
        "",
        "a",
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.text("abehnrt", max_size=60), max_size=5))
def test_heap_and_scan_produce_same_merges(encoders, words):
    scan_ids, heap_ids = (
        encoder.encode(pa.array(words, pa.string())) for encoder in encoders
    )
    assert scan_ids == heap_ids


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    token_to_id = {bytes([byte]): byte for byte in range(256)} | {
        b"bc": 300,
        b"ab": 301,
        b"aa": 302,
    }
    merges = np.array([[*b"bc", 300], [*b"ab", 301], [*b"aa", 302]])
    encoded = bpe.Encoder(bpe.Vocabulary(token_to_id, {}, merges)).encode(
        pa.array(["abc", "aaa"])
    )
    assert encoded.to_pylist() == [[ord("a"), 300], [302, ord("a")]]


def test_word_splitter_matches_pre_tokenizer_regex():
    pattern = (
        r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    )
    texts = [
        "".join(text)
        for size in range(6)
        for text in product(" \n\xa0'sl٣😀", repeat=size)
    ]
    text_bytes = RaggedArray.of_bytes(pa.array(texts))
    words = (
        RaggedArray(text_bytes.values, WordSplitter([]).borders(text_bytes))
        .to_binary()
        .cast(pa.string())
    )
    assert words.to_pylist() == [
        word for text in texts for word in regex.findall(pattern, text)
    ]


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark, vocabulary):
    schema = "doc_id long, text string, token_ids string, ids string"
    docs_df = documents(spark, [(None, "a", "old", "mine")] * 2, schema)
    assert bpe.encode(docs_df, vocabulary).collect() == [(None, "a", [64], "mine")] * 2
    assert (
        bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary).collect()
        == []
    )


def test_encoder_unpickles_on_workers_without_this_package(encoders):
    worker_script = "import pickle, sys; sys.modules['barolake'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", worker_script],
        input=cloudpickle.dumps(encoders[0]),
        check=True,
    )


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="a normalizer"):
        bpe.Vocabulary.load(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
