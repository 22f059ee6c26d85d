"""Test top-k search against brute-force pairwise scoring."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from barolake.llm import search
from barolake.llm.search import quantize, top_inner_products
from tests.llm import brute_force

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def run_search(spark, queries, candidates, **options):
    input_dfs = [
        spark.createDataFrame(rows, VECTOR_SCHEMA) for rows in (queries, candidates)
    ]
    input_dfs = [
        df.withColumns({"score": lit("x"), "rank": lit(0)}) for df in input_dfs
    ]
    return sorted(map(tuple, top_inner_products(*input_dfs, **options).collect()))


def make_anisotropic_vectors(count, width=16):
    """Generate integer vectors with widely varying norms and a few dominant directions."""
    rng = np.random.default_rng(0)
    directions = rng.normal(size=(width, width)) / np.arange(1, width + 1)[:, None]
    vectors = (
        rng.normal(size=(count, width)) @ directions * rng.lognormal(3, 1, (count, 1))
    )
    return vectors.astype(int).tolist()


@pytest.mark.parametrize("block_components", [2**20, 900])
def test_results_are_exact_with_ties_and_duplicates(spark, block_components):
    vectors = make_anisotropic_vectors(400)
    vectors += [vectors[0]] * 250 + np.random.default_rng(1).integers(
        -1, 2, (100, 16)
    ).tolist()
    vectors += [[0] * 16, [], [5, -3], [2**40] * 16, [-(2**40)] * 16, [2**40] * 17]
    rows = list(enumerate(vectors))
    queries = rows[:-6:9] + rows[-6:]
    candidates = rows + rows[:20]
    actual = run_search(
        spark, queries, candidates, k=7, block_components=block_components
    )
    assert actual == brute_force.top_k_inner_products(queries, candidates, k=7)


def test_score_bounds_prune_most_candidate_pairs(monkeypatch):
    pair_counts = []
    exact_scores = search._exact_scores

    def exact_scores_spy(left, rows, right, columns):
        pair_counts.append(len(rows))
        return exact_scores(left, rows, right, columns)

    monkeypatch.setattr(search, "_exact_scores", exact_scores_spy)
    table = pa.table(
        {"vec_id": range(20_000), "vector": make_anisotropic_vectors(20_000)}
    )
    assert len(search._search_tile(table[:100], table, k=10)) == 1000
    assert sum(pair_counts) < 0.02 * 100 * 20_000


def test_ignores_nulls_and_returns_all_candidates_when_fewer_than_k(spark):
    rows = [(1, [1]), (2, [-2]), (None, [9]), (3, None), (4, [None])]
    assert run_search(spark, rows + rows, rows) == [(1, 1, 2, -2), (2, 1, 1, -2)]
    assert run_search(spark, [], rows) == run_search(spark, rows, []) == []
    assert run_search(spark, rows[:1], rows[:1]) == []


def test_quantize_rounds_down_and_drops_non_finite_embeddings(spark):
    embeddings = [
        [0.5, -0.0001],
        [],
        None,
        [None],
        [float("nan")],
        [1.0, float("-inf")],
    ]
    embeddings_df = spark.createDataFrame(
        enumerate(embeddings), "vec_id long, embedding array<float>"
    )
    assert quantize(embeddings_df).collect() == [(0, [512, -1]), (1, [])]
