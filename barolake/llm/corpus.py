"""Readers for training corpus tables and the tokenizer vocabulary."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from barolake.llm.bpe import Vocabulary
from barolake.session import configure


class Corpus:
    """Reader for the ``NAME.parquet`` tables under a base path on any Spark-supported storage."""

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self._spark = configure(spark)
        self._folder = base_path.rstrip("/")

    @property
    def documents(self) -> DataFrame:
        """Documents: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
        return self._read("documents")

    @property
    def labels(self) -> DataFrame:
        """Toxicity labels for a subset of the documents: ``doc_id`` and ``toxic`` (0 or 1)."""
        return self._read("labels")

    @property
    def benchmark(self) -> DataFrame:
        """Benchmark items that must not appear in training data: ``item_id`` and ``text``."""
        return self._read("benchmark")

    @property
    def embeddings(self) -> DataFrame:
        """Embedding vectors: ``vec_id`` and ``embedding``."""
        return self._read("embeddings")

    @property
    def conversations(self) -> DataFrame:
        """Conversation turns: ``conv_id``, ``turn``, ``role`` and ``text``."""
        return self._read("conversations")

    @property
    def pages(self) -> DataFrame:
        """Web pages: ``page_id``, ``url`` and ``html``."""
        return self._read("pages")

    def _read(self, table_name: str) -> DataFrame:
        return self._spark.read.parquet(f"{self._folder}/{table_name}.parquet")


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the 50,000-merge byte-level BPE vocabulary, by default from ``TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError("set TOKENIZER_DIR to the folder that holds byte_bpe_50k.json")
    return Vocabulary.load(Path(directory, "byte_bpe_50k.json"))
