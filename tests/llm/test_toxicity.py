"""Test toxicity classification on held-out documents, using nonsense words as toxic terms."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from barolake.llm.kneser_ney import SmoothingConfig, fit_class_models, tokenize
from barolake.llm.toxicity import held_out, score_toxicity, train_toxicity_model
from tests.llm.writing import TextGenerator, documents

LABEL_SCHEMA = "doc_id long, toxic int"
TOXIC_WORDS = ["zyx", "quxxy", "wexxlor", "wexxing", "wexxish"]


@pytest.fixture(scope="module")
def labelled(spark):
    """Build labelled documents from a base set in which one in seven is toxic.

    Also add many near-duplicates of one toxic text that contains a rare, harmless word.
    """
    generator, rows = TextGenerator(), []
    for doc_id in range(1200):
        num_words = generator.random.randint(20, 400)
        num_toxic_words = max(2, num_words // 50) * (doc_id % 7 == 0)
        text = generator.sprinkled(
            generator.text(num_words), TOXIC_WORDS, num_toxic_words
        )
        rows.append((doc_id, text, min(num_toxic_words, 1)))
    prefix = generator.text(60)
    suffix = generator.sprinkled(generator.text(60), TOXIC_WORDS, 3)
    rows += [
        (n, f"{prefix} {generator.text(2)} heron {suffix}", 1)
        for n in range(2000, 2200)
    ]
    return documents(spark, rows, "doc_id long, text string, toxic int")


@pytest.fixture(scope="module")
def model(spark, labelled):
    edge_cases_df = spark.createDataFrame(
        [(None, 1), (1, None), (-1, 1), (7, 0), (7, 1)], LABEL_SCHEMA
    )
    labels_df = (
        labelled.select("doc_id", "toxic").union(edge_cases_df).filter(~held_out())
    )
    return train_toxicity_model(labelled, labels_df, docs_per_class=500)


def test_classifies_held_out_documents_accurately(labelled, model):
    rows = score_toxicity(labelled.filter(held_out()), model).collect()
    assert sum(row.toxic for row in rows) > 50
    assert sum(row.is_toxic != row.toxic for row in rows) <= 0.005 * len(rows)


def test_classifies_word_variants_long_texts_and_rare_words(spark, model):
    generator = TextGenerator()
    long_text = generator.text(200_000)
    expected_labels = {
        f"{generator.text(30)} WEXXENED, wexxful!": True,
        f"{long_text} {generator.sprinkled(generator.text(9000), TOXIC_WORDS, 4000)}": True,
        long_text: False,
        f"heron {generator.text(20)} heron": False,
        "wholly unknown 言葉": False,
    }
    scored_df = score_toxicity(
        documents(spark, list(enumerate(expected_labels))), model
    )
    assert [row.is_toxic for row in scored_df.orderBy("doc_id").collect()] == [
        *expected_labels.values()
    ]


def test_conditional_probabilities_sum_to_one_for_both_classes(labelled, model):
    tokens = tokenize(labelled.toArrow()["text"].combine_chunks(), stem_bytes=4).values
    vocabulary = np.unique(tokens)
    toxic_token = tokenize(pa.array(["wexx"]), stem_bytes=4).values[0]
    for context in (*tokens[:20], toxic_token, 0, 12_345):
        vocab_probs = model.classes.probabilities(
            np.full(len(vocabulary), context), vocabulary
        )
        oov_probs = model.classes.probabilities(
            np.array([context]), np.array([54_321])
        )[0]
        assert vocab_probs.sum(axis=0) + oov_probs * (
            2**32 - len(vocabulary)
        ) == pytest.approx([1, 1])


def test_kneser_ney_probabilities_match_hand_computed_values(spark):
    # Of five distinct bigrams, two end in "b" and one in "c". "b c" has continuation count 2.
    train_df = spark.createDataFrame(
        [(False, "a b c")] * 9 + [(False, "x b c")], ["is_toxic", "text"]
    )
    _, b, c = tokenize(pa.array(["a b c"]), stem_bytes=4).values
    actual = fit_class_models(train_df, SmoothingConfig()).probabilities(
        np.array([c, b, b]), np.array([b, c, b])
    )
    assert actual[:, 0] == pytest.approx([1.25 / 5, 1.25 / 2, 0.75 / 2 * 1.25 / 5])


def test_handles_texts_without_words_duplicates_and_column_collisions(spark, model):
    docs_df = documents(spark, [(None, None), (1, ""), (1, ""), (2, " ?! ")])
    scored_df = score_toxicity(
        docs_df.withColumns({"toxicity": lit("x"), "ratio": lit(5)}), model
    )
    assert [row[2:] for row in scored_df.collect()] == [(0.0, 5, False)] * 4
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_model_trained_without_labels_flags_no_documents(spark):
    docs_df = documents(spark, [(1, "zyx")])
    model = train_toxicity_model(docs_df, spark.createDataFrame([], LABEL_SCHEMA))
    assert score_toxicity(docs_df, model).collect() == [(1, "zyx", 0.5, False)]
