"""From raw documents to tokens: drop toxic documents, boilerplate, copies and benchmark leaks.

Each stage takes the session, the previous stage's output and the corpus directory. Its result is
materialized as Parquet in shared storage, so losing an executor recomputes at most part of one
stage. All stages but the last preserve their input columns, and all return an empty result for
empty input. See the operators' docstrings for how edge cases are handled.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, when

from barolake.frames import materialize
from barolake.llm import bpe
from barolake.llm.boilerplate import remove_boilerplate
from barolake.llm.contamination import find_leaks
from barolake.llm.corpus import Corpus, load_default_vocabulary
from barolake.llm.documents import apply_preserving_columns
from barolake.llm.near_duplicates import drop_near_duplicates
from barolake.llm.toxicity import held_out, score_toxicity, train_toxicity_model
from barolake.session import configure


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the corpus labels. Keep those without text."""
    model = train_toxicity_model(docs, Corpus(spark, sf_dir).labels.filter(~held_out()))
    return apply_preserving_columns(
        docs, lambda df: score_toxicity(df, model).filter("NOT is_toxic")
    )


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that are frequent within a document's source, and update ``n_chars``.

    All documents are kept, even if their text becomes empty.
    """
    configure(spark)

    def strip_boilerplate(df: DataFrame) -> DataFrame:
        n_chars = when(col("n_lines_removed") > 0, length("text")).otherwise(
            col("n_chars")
        )
        return remove_boilerplate(df, host="source").withColumn("n_chars", n_chars)

    return apply_preserving_columns(docs, strip_boilerplate)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest ID per near-duplicate group. Keep documents without words."""
    configure(spark)
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the corpus's benchmark."""
    items = Corpus(spark, sf_dir).benchmark
    return apply_preserving_columns(
        docs, lambda df: find_leaks(df, items).filter(size("leaks") == 0)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and flag whether it round-trips. Null text is treated as empty."""
    configure(spark)
    return bpe.round_trip(docs, load_default_vocabulary()).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (col("decoded") == coalesce("text", lit(""))).alias("round_trips"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_copies),
    ("decontamination", drop_contaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in ``sf_dir`` and return the remaining documents' tokens."""
    docs = Corpus(spark, sf_dir).documents
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus", help="folder of the documents, labels and benchmark")
    parser.add_argument("output", help="a new folder for the tokens, as Parquet")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    run(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
