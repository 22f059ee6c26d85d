"""Tests for boilerplate line removal against a brute-force Python reference."""

from collections import Counter

from pyspark.sql.functions import lit, try_parse_url

from barolake.llm.boilerplate import remove_boilerplate
from barolake.session import setting
from tests.llm import brute_force
from tests.llm.writing import TextGenerator, documents

PAGE_SCHEMA = "doc_id long, text string, source string"


def test_matches_brute_force_with_and_without_broadcast_joins(spark):
    generator = TextGenerator()
    common_lines = [generator.text(4) for _ in range(40)] + ["", " \r"]
    weights = [1 / (rank + 1) for rank in range(len(common_lines))]
    rows = [(None, None, "big"), (-1, "", None)]
    for doc_id in range(400):
        lines = [
            generator.text(6),
            *generator.random.choices(common_lines, weights, k=5),
            generator.text(6),
        ]
        host = generator.random.choice(
            ["big", "big", "big", "", None, f"site{doc_id % 9}"]
        )
        rows.append((doc_id, generator.random.choice(["\n", "\r\n"]).join(lines), host))
    rows += rows[10:13]
    for threshold in ("10m", "-1"):
        with setting(spark, "spark.sql.autoBroadcastJoinThreshold", threshold):
            cleaned_df = remove_boilerplate(
                documents(spark, rows, PAGE_SCHEMA), max_share=0.1, min_pages=3
            )
            actual = Counter(map(tuple, cleaned_df.select("doc_id", "text").collect()))
        assert actual == brute_force.remove_common_lines(rows, 0.1, 3)


def test_removes_line_only_on_hosts_where_it_exceeds_max_share(spark):
    texts = ["menu\na\nmenu", "menu\nb", "c", "d"]
    rows = [
        (doc_id, text, "https://even.example/x") for doc_id, text in enumerate(texts)
    ]
    rows += [
        (doc_id, text, "http://over.example/")
        for doc_id, text in enumerate(texts[:3], 4)
    ]
    pages_df = documents(spark, rows, "doc_id long, text string, url string")
    cleaned_df = remove_boilerplate(
        pages_df, try_parse_url("url", lit("HOST")), 0.5, min_pages=2
    )
    actual = (
        cleaned_df.orderBy("doc_id")
        .select("text", "n_lines", "n_lines_removed")
        .collect()
    )
    assert [row.text for row in actual[:4]] == texts
    assert actual[4:] == [("a", 3, 2), ("b", 2, 1), ("c", 1, 0)]


def test_long_boilerplate_only_pages_become_empty(spark):
    text = "\n".join(f"line {number}" for number in range(30_000))
    cleaned_df = remove_boilerplate(
        documents(spark, [(1, text, "a")] * 2, PAGE_SCHEMA), min_pages=2
    )
    assert cleaned_df.select("text", "n_lines_removed").collect() == [("", 30_000)] * 2


def test_preserves_other_columns_and_uses_no_python_udfs(spark):
    extra_columns = {
        name: lit(name)
        for name in ("site", "lines", "line", "pages", "host", "n_lines")
    }
    page_df = spark.sql("SELECT CAST(NULL AS string) AS text, 'a' AS source")
    cleaned_df = remove_boilerplate(page_df.withColumns(extra_columns))
    assert cleaned_df.collect() == [
        (None, "a", "site", "lines", "line", "pages", "host", 0, 0)
    ]
    plan = cleaned_df._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))
    assert remove_boilerplate(documents(spark, [], PAGE_SCHEMA)).collect() == []
