"""Test near-duplicate clustering against exact pairwise similarity."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from barolake.llm import linking
from barolake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from barolake.session import setting
from tests.llm import brute_force
from tests.llm.writing import TextGenerator, documents


def make_near_duplicate_corpus():
    """Build a corpus of duplicates, edit chains and variants near the similarity threshold.

    About a third of the documents share one passage.
    """
    generator = TextGenerator()
    passage = generator.text(60)
    long_text = generator.text(40_000)
    texts = [None, "", " \n", "Word", "word ", "É", "é", "a b", "A\tB"]
    texts += [long_text, generator.edited(long_text, 300)]
    texts += [
        f"{passage} {generator.text(generator.random.randint(1, 60))}"
        for _ in range(170)
    ]
    for num_words, num_variants in [(6, 20), (12, 30), (45, 40), (70, 40), (200, 120)]:
        original = generator.text(num_words)
        edit_counts = [
            generator.random.randint(0, 1 + num_words // 14)
            for _ in range(num_variants)
        ]
        texts += [
            generator.edited(original, count) + " end" * (count % 2)
            for count in edit_counts
        ]
    texts.append(generator.text(150))
    for _ in range(60):
        texts.append(generator.edited(texts[-1], 3))
    generator.random.shuffle(texts)
    return [
        *enumerate(texts),
        (None, passage),
        (None, passage),
        (3, texts[3]),
        (4, texts[5]),
    ]


@pytest.mark.parametrize(
    ("width", "block_docs", "broadcast"), [(2, 16, "-1"), (5, 2048, "10m")]
)
def test_clusters_match_brute_force(spark, width, block_docs, broadcast):
    rows = make_near_duplicate_corpus()
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", broadcast):
        clusters_df = cluster_near_duplicates(
            documents(spark, rows), SimilarityConfig(width), block_docs
        )
        assert Counter(
            map(tuple, clusters_df.collect())
        ) == brute_force.similarity_classes(rows, width)


def test_deduplicates_with_inclusive_threshold_and_preserves_columns(spark):
    rows = [
        (1, "a b c d"),
        (2, "a b c d e"),
        (3, "p q r"),
        (4, "p q r s"),
        (4, "p q r s"),
    ]
    rows += [(None, "a b c d"), (5, None), (6, None)]
    extra_columns = {
        name: lit(name) for name in ("kept", "component_id", "node", "rows", "a.b")
    }
    deduplicated = drop_near_duplicates(
        documents(spark, rows).withColumns(extra_columns), SimilarityConfig(1)
    ).collect()
    assert Counter(row.doc_id for row in deduplicated) == Counter([1, 3, 4, None, 5, 6])
    assert {row[2:] for row in deduplicated} == {tuple(extra_columns)}


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_comparison_count_is_linear_for_large_matching_group(spark):
    comparison_count = spark.sparkContext.accumulator(0)

    def make_matcher_with_outlier(batch):
        nodes = batch["node"].to_numpy()

        def match_pairs(left, right):
            comparison_count.add(len(left))
            return (nodes[left] != 7) & (nodes[right] != 7)

        return match_pairs

    nodes_df = spark.range(5000).toDF("node")
    members_df = nodes_df.selectExpr(
        "node", "0L AS group", "1 AS weight", "0 AS centrality"
    )
    edges_df = linking.find_spanning_edges(
        members_df, nodes_df, make_matcher_with_outlier, block_weight=100
    )
    assert edges_df.count() == 4998
    assert comparison_count.value < 3 * 5000


def test_variants_matching_only_the_original_cluster_in_one_pass(spark, monkeypatch):
    generator = TextGenerator()
    original = generator.text(400)
    texts = [generator.edited(original, 7) for _ in range(600)] + [original]
    monkeypatch.setattr(
        linking, "_visits", lambda *_: pytest.fail("some member was a stray")
    )
    clusters_df = cluster_near_duplicates(
        documents(spark, list(enumerate(texts))), block_docs=50
    )
    assert {row.component_id for row in clusters_df.collect()} == {0}


def test_sketch_parameters_are_derived_from_false_negative_rate():
    assert (SimilarityConfig().run_length, SimilarityConfig().least_agreement) == (
        3,
        31,
    )
    assert SimilarityConfig(threshold=0.5).run_length == 1
    with pytest.raises(ValueError, match="too small"):
        SimilarityConfig(threshold=0.1)
