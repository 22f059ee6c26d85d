"""Test the pipeline on a synthetic corpus with known toxic, duplicate and contaminated rows."""

import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from barolake.frames import materialize
from tests.llm.writing import TextGenerator, documents

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = "\nAll rights reserved."


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Write a corpus where IDs 1xxx are toxic, 2xxx are duplicates and 3xxx are contaminated."""
    generator = TextGenerator()
    data_dir = tmp_path_factory.mktemp("corpus")
    benchmark_text = generator.text(30)
    texts = {n: generator.text(150) + FOOTER * (n % 3 == 0) for n in range(300)}
    texts |= {
        n: generator.sprinkled(generator.text(150), ["zyx", "quxxy"], 4)
        for n in range(1000, 1040)
    }
    texts |= {
        2000: texts[1],
        2001: generator.edited(texts[2], 1),
        3000: f"{generator.text(900)} {benchmark_text}",
    }
    # Documents 300 and 2002 become duplicates only after the footer is removed.
    texts |= {
        300: "ba be bi bo bu",
        2002: "ba be bi bo bu" + FOOTER,
        303: generator.text(100_000),
    }
    rows = [(n, text, "xx", f"site{n % 2}", len(text)) for n, text in texts.items()]
    rows += [rows[4], (301, None, None, None, None), (302, "", "xx", "", 0)]
    rows.append((None, "ba", None, None, None))
    extra_columns = {
        name: lit(name) for name in ("toxicity", "is_toxic", "n_lines", "leaks", "kept")
    }
    documents(spark, rows, SCHEMA).withColumns(extra_columns).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = [(n, int(1000 <= n < 2000)) for n in texts]
    documents(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    items_df = documents(spark, [(0, benchmark_text)], "item_id long, text string")
    items_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, corpus):
    docs_df = spark.read.parquet(f"{corpus}/documents.parquet")
    removed_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, corpus))
        assert output_df.dtypes == docs_df.dtypes
        removed_ids[name] = {row.doc_id for row in docs_df.collect()} - {
            row.doc_id for row in output_df.collect()
        }
        docs_df = output_df
    assert removed_ids == {
        "toxicity": set(range(1000, 1040)),
        "line_dedup": set(),
        "near_dedup": {2000, 2001, 2002},
        "decontamination": {3000},
    }
    for row in docs_df.filter(col("n_chars").isNotNull()).collect():
        assert FOOTER not in row.text and row.n_chars == len(row.text)
        assert list(row[5:]) == docs_df.columns[5:]


def test_writes_tokens_for_each_clean_document(spark, corpus, tmp_path):
    corpus_pipeline.main([corpus, f"{tmp_path}/tokens"])
    rows = spark.read.parquet(f"{tmp_path}/tokens").orderBy("doc_id").collect()
    assert [row.doc_id for row in rows] == [None, *range(304)]
    assert all(row.round_trips and row.n_tokens == len(row.token_ids) for row in rows)


def test_each_stage_handles_empty_input(spark, corpus):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, [], SCHEMA), corpus).collect() == []
