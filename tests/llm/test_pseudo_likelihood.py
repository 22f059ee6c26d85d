"""Tests for the window network's numerical correctness and its scores on held-out text."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from barolake.llm.pseudo_likelihood import (
    TrainingConfig,
    score_documents,
    hash_tokens,
    train_masked_model,
)
from barolake.llm.window_network import WindowNetwork
from tests.llm.writing import TextGenerator, documents

SMALL_TRAINING_CONFIG = TrainingConfig(vocabulary_size=60, epochs=2, batch_tokens=256)


def make_paired_text(rng, num_pairs=30):
    """Generate random ``aN bN`` word pairs.

    Each ``a`` word is predictable only from the next word, and each ``b`` from the previous one.
    """
    return " ".join(
        f"a{pair_id} b{pair_id}" for pair_id in rng.choices(range(30), k=num_pairs)
    )


def score_masked_tokens(predictor, text):
    """Yield each token's vocabulary ID and its log-probability when masked."""
    network, (_, tokens) = predictor.network, predictor.examples(
        hash_tokens(pa.array([text]))
    )
    padded = [network.border] * 2 + tokens.values.tolist() + [network.border] * 2
    for i, token in enumerate(tokens.values):
        context = np.array([padded[i : i + 2] + padded[i + 3 : i + 5]])
        yield token, network.log_probabilities(
            predictor.weights, context, np.array([token])
        )[0]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [(doc_id, f"{make_paired_text(rng)} rare{doc_id}") for doc_id in range(1500)]
    return train_masked_model(
        documents(spark, [*rows, (None, None), (0, "")]), SMALL_TRAINING_CONFIG
    )


@pytest.fixture
def network():
    return WindowNetwork.for_counts(
        np.arange(40, 0, -1), window=2, embedding_size=3, hidden_size=4
    )


@pytest.mark.parametrize("scale", [1, 500])
def test_predictions_sum_to_one(network, scale):
    contexts = np.tile([3, 40, 7, 0], (40, 1))
    scores = network.log_probabilities(
        scale * network.initial_weights(0), contexts, np.arange(40)
    )
    assert np.exp(scores).sum() == pytest.approx(1, abs=1e-5)


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(0)
    weights = 3 * network.initial_weights(0).astype(np.float64)
    examples = rng.integers(0, 41, (50, 4)), rng.integers(0, 40, 50)
    gradient = np.zeros_like(weights)
    score = network.log_probabilities(weights, *examples, gradient).sum()
    steps = 1e-7 * np.eye(len(weights))
    perturbed_scores = [
        network.log_probabilities(weights + step, *examples).sum() for step in steps
    ]
    assert gradient == pytest.approx(
        (score - np.array(perturbed_scores)) / 1e-7, abs=1e-4
    )


def test_predicts_held_out_text_from_bidirectional_context(spark, model):
    rng = random.Random(1)
    text = make_paired_text(rng, 300)
    shuffled = " ".join(rng.sample(text.split(), 600))
    oov_text = " ".join(f"new{i}" for i in range(50))
    scored_df = score_documents(
        documents(spark, list(enumerate([text, shuffled, oov_text]))), model
    )
    paired_ppl, shuffled_ppl, oov_ppl = (
        row.pseudo_perplexity for row in scored_df.orderBy("doc_id").collect()
    )
    # With one-sided context, every other word would be a 1-in-30 guess (perplexity sqrt(30)).
    assert paired_ppl < 1.5 < 30**0.5
    assert shuffled_ppl > 60 and oov_ppl > 1500


def test_score_is_sum_of_masked_token_log_probabilities(spark, model):
    texts = ["a1 b1, A2 b3 unseen", "b7"]
    scored_rows = score_documents(
        documents(spark, list(enumerate(texts))).coalesce(1), model
    ).collect()
    for row in scored_rows:
        token_scores = score_masked_tokens(model.predictor, row.text)
        expected = sum(
            score - np.log(1501) * (token == 60) for token, score in token_scores
        )
        assert row.pseudo_log_likelihood == pytest.approx(expected, rel=1e-4)
    assert [row.n_tokens for row in scored_rows] == [6, 1]


@pytest.mark.parametrize("carried_counts", [1, 300, 2**20])
def test_scores_rare_tokens_by_frequency(at_scale, carried_counts):
    generator = TextGenerator(vocabulary=600)
    texts = [generator.text(40) for _ in range(150)]
    word_counts = Counter(word for text in texts for word in text.split())
    rare_total = sum(count for _, count in word_counts.most_common()[20:])
    corpus_df = documents(at_scale, list(enumerate(texts)))
    model = train_masked_model(corpus_df, TrainingConfig(vocabulary_size=20, mixes=1))
    assert (model.counts.count(), model.rare_uses) == (len(word_counts), rare_total)

    docs_df = documents(
        at_scale, [(0, text) for text in (*texts[:20], texts[0], "unseen", "")]
    )
    scored_rows = score_documents(docs_df, model, carried_counts).collect()
    assert len(scored_rows) == 23
    for row in scored_rows:
        token_scores = zip(
            row.text.split(),
            score_masked_tokens(model.predictor, row.text),
            strict=True,
        )
        expected = sum(
            score + (token == 20) * np.log(max(word_counts[word], 1) / (rare_total + 1))
            for word, (token, score) in token_scores
        )
        assert row.pseudo_log_likelihood == pytest.approx(expected, rel=1e-5)


def test_handles_empty_long_and_duplicate_texts_and_column_collisions(spark, model):
    rows = [(None, None), (1, " "), (1, " "), (2, "a1 b1 " * 300_000)]
    docs_df = documents(spark, rows).withColumns(
        {"scores": lit(1), "n_tokens": lit("x")}
    )
    *empty_docs, long_doc = (
        score_documents(docs_df, model)
        .orderBy("doc_id")
        .drop("doc_id", "text")
        .collect()
    )
    assert empty_docs == [(1, 0, 0.0, None)] * 3 and long_doc.n_tokens == 600_000


def test_model_trained_on_empty_corpus_scores_zero(spark):
    model = train_masked_model(documents(spark, []))
    assert score_documents(documents(spark, []), model).collect() == []
    assert score_documents(documents(spark, [(1, "a b")]), model).first()[2:] == (
        2,
        0.0,
        1.0,
    )
