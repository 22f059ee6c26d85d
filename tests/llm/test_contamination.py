"""Test benchmark leak detection against brute-force pairwise containment."""

import pytest

from barolake.llm.contamination import find_leaks
from tests.llm import brute_force
from tests.llm.writing import TextGenerator, documents

ITEM_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize(("threshold", "index_bytes"), [(0.8, 2**26), (0.5, 40_000)])
def test_leaks_match_brute_force(spark, threshold, index_bytes):
    generator = TextGenerator()
    texts = [
        generator.text(num_words)
        for num_words in (5, 6, 9, 14, 20, 21, 36, 37, 60, 300) * 3
    ]
    items = [
        *enumerate(texts),
        (0, texts[0]),
        (90, None),
        (91, ""),
        (92, "ba be"),
        (93, texts[4]),
    ]
    docs = [None, "", "ba be", generator.text(150_000) + f" {texts[3]}"]
    for item in texts:
        words = item.split()
        middle = len(item.split()) // 2
        halves = " ".join(words[: middle + 2]), " ".join(words[middle - 2 :])
        docs += [
            item,
            f"{generator.text(333)} {', '.join(words).upper()}! {generator.text(70)}",
            f"{generator.text(50)} {generator.edited(item, 1 + len(words) // 30)} {generator.text(9)}",
            f"{halves[1]} {generator.text(900)} {halves[0]}",
            " ".join(words[: 4 + round(0.8 * (len(words) - 4))]),
            generator.text(200),
        ]
    input_dfs = documents(spark, list(enumerate(docs))), spark.createDataFrame(
        items, ITEM_SCHEMA
    )
    rows = find_leaks(
        *input_dfs, threshold=threshold, index_bytes=index_bytes
    ).collect()
    assert (
        len(rows) == len(docs)
        and 60 < sum(bool(row.leaks) for row in rows) < len(docs) - 30
    )
    for row in rows:
        assert row.leaks == brute_force.find_contained_items(row.text, items, threshold)


def test_handles_nulls_duplicates_column_collisions_and_empty_tables(spark):
    text = "one two three four five"
    schema = "doc_id long, text string, leaks int, item_id string"
    docs_df = documents(spark, [(None, text, 7, "mine")] * 2, schema)
    items_df = spark.createDataFrame([(None, text)], ITEM_SCHEMA)
    assert (
        find_leaks(docs_df, items_df).collect()
        == [(None, text, [(None, 1.0)], "mine")] * 2
    )
    assert (
        find_leaks(docs_df, items_df.limit(0)).collect()
        == [(None, text, [], "mine")] * 2
    )
    assert find_leaks(documents(spark, []), items_df).collect() == []
    assert find_leaks(documents(spark, [(1, None)]), items_df).collect() == [
        (1, None, [])
    ]
