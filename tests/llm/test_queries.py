"""Test the queries on the sample corpus against reference implementations."""

import hashlib
import math
import os
import struct
import zlib
from collections import Counter

import pyarrow.parquet as pq
from tokenizers import Tokenizer

from barolake.llm import queries
from tests.llm import brute_force


def read_table_rows(data_dir, table_name, *columns):
    rows = pq.read_table(f"{data_dir}/{table_name}.parquet").select(columns).to_pylist()
    return [tuple(row.values()) for row in rows]


def sha256(content):
    return hashlib.sha256(content).hexdigest()


def test_token_round_trip(spark, sample_lake):
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    expected = Counter()
    for doc_id, text in read_table_rows(sample_lake, "documents", "doc_id", "text"):
        ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = reference_tokenizer.decode(ids, skip_special_tokens=False).encode()
        expected[
            doc_id,
            len(ids),
            sha256(struct.pack(f"<{len(ids)}I", *ids)),
            sha256(decoded),
        ] += 1
    assert Counter(queries.token_round_trip(spark, sample_lake).collect()) == expected


def test_nearest_embeddings(spark, sample_lake):
    rows = [
        (vec_id, [math.floor(1024 * x) for x in embedding])
        for vec_id, embedding in read_table_rows(
            sample_lake, "embeddings", "vec_id", "embedding"
        )
    ]
    expected = brute_force.top_k_inner_products(
        [row for row in rows if row[0] % 100 == 0], rows, k=10
    )
    assert sorted(queries.nearest_embeddings(spark, sample_lake).collect()) == expected


def test_near_duplicates(spark, sample_lake):
    expected = brute_force.similarity_classes(
        read_table_rows(sample_lake, "documents", "doc_id", "text"), 2
    )
    assert Counter(queries.near_duplicates(spark, sample_lake).collect()) == expected


def test_without_boilerplate(spark, sample_lake):
    rows = read_table_rows(sample_lake, "documents", "doc_id", "text", "source")
    result_df = queries.without_boilerplate(spark, sample_lake).select("doc_id", "text")
    assert Counter(result_df.collect()) == brute_force.remove_common_lines(
        rows, 0.02, 5
    )


def test_benchmark_leaks(spark, sample_lake):
    items = read_table_rows(sample_lake, "benchmark", "item_id", "text")
    expected = {
        doc_id: [
            item_id for item_id, _ in brute_force.find_contained_items(text, items, 0.8)
        ]
        for doc_id, text in read_table_rows(sample_lake, "documents", "doc_id", "text")
    }
    actual = queries.benchmark_leaks(spark, sample_lake).collect()
    assert {row.doc_id: row.item_ids for row in actual} == expected and any(
        expected.values()
    )
    assert all(row.contaminated == bool(row.item_ids) for row in actual)


def test_repeated_passages(spark, sample_lake):
    reference_rows = brute_force.remove_repeated_spans(
        read_table_rows(sample_lake, "documents", "doc_id", "text"), 50
    )
    expected = [
        (doc_id, size, size - len(retained_bytes), len(spans), sha256(retained_bytes))
        for doc_id, size, spans, retained_bytes in reference_rows
    ]
    assert sorted(queries.repeated_passages(spark, sample_lake).collect()) == sorted(
        expected
    )


def test_toxicity_scores(spark, sample_lake):
    labels = dict(read_table_rows(sample_lake, "labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, sample_lake).collect()
    assert len(rows) == len(read_table_rows(sample_lake, "documents", "doc_id"))
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert (
        confusion_matrix[1, 1] >= 4 * (confusion_matrix[1, 0] + confusion_matrix[0, 1])
        and confusion_matrix[1, 1] > 10
    )


def test_pseudo_likelihoods(spark, sample_lake):
    rows = queries.pseudo_likelihoods(spark, sample_lake).collect()
    assert sorted(row[:1] for row in rows) == sorted(
        read_table_rows(sample_lake, "documents", "doc_id")
    )
    assert all(
        -math.inf < row.pseudo_log_likelihood < 0 for row in rows if row.n_tokens
    )
