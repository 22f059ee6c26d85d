"""Queries that run each operator on a full corpus table with production settings.

The corpus directory contains ``documents``, ``embeddings``, ``benchmark`` and ``labels`` as
``NAME.parquet``. For operators with large outputs, the query returns their sizes and digests.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    lit,
    octet_length,
    sha2,
    size,
)

from barolake.llm import bpe, search
from barolake.llm.boilerplate import remove_boilerplate
from barolake.llm.contamination import find_leaks
from barolake.llm.corpus import Corpus, load_default_vocabulary
from barolake.llm.near_duplicates import SimilarityConfig, cluster_near_duplicates
from barolake.llm.pseudo_likelihood import score_documents, train_masked_model
from barolake.llm.repeats.removal import remove_repeats
from barolake.llm.toxicity import held_out, score_toxicity, train_toxicity_model


def token_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return bpe.round_trip(
        Corpus(spark, corpus_dir).documents, load_default_vocabulary()
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        "ids_sha256",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """For every 100th vector, return the top 10 other vectors by quantized inner product."""
    vectors = search.quantize(Corpus(spark, corpus_dir).embeddings)
    return search.top_inner_products(
        vectors.filter(col("vec_id") % 100 == 0), vectors, k=10
    )


def without_boilerplate(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove from each document the lines that occur frequently in its source."""
    cleaned = remove_boilerplate(Corpus(spark, corpus_dir).documents)
    return cleaned.select("doc_id", "source", "n_lines", "n_lines_removed", "text")


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster near duplicates by word bigrams and flag the document to keep in each cluster."""
    return cluster_near_duplicates(
        Corpus(spark, corpus_dir).documents, SimilarityConfig(shingle_words=2)
    )


def benchmark_leaks(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's contamination flag and matching benchmark items."""
    corpus = Corpus(spark, corpus_dir)
    return find_leaks(corpus.documents, corpus.benchmark).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        col("leaks.item_id").alias("item_ids"),
        coalesce(array_max("leaks.containment"), lit(0.0)).alias("max_containment"),
    )


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return how much of each document duplicates earlier ones, and a digest of the remainder."""
    return remove_repeats(Corpus(spark, corpus_dir).documents).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it was held out from training."""
    corpus = Corpus(spark, corpus_dir)
    model = train_toxicity_model(corpus.documents, corpus.labels.filter(~held_out()))
    return score_toxicity(corpus.documents, model).select(
        "doc_id",
        held_out().alias("held_out"),
        col("toxicity").alias("score"),
        col("is_toxic").cast("int").alias("predicted"),
    )


def pseudo_likelihoods(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document with a masked language model trained on the full corpus."""
    docs = Corpus(spark, corpus_dir).documents.select("doc_id", "text")
    return score_documents(docs, train_masked_model(docs)).drop("text")
