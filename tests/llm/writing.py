"""Synthetic text generation for tests."""

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = "doc_id long, text string"


class TextGenerator:
    """Generate synthetic text from a fixed vocabulary with Zipf-distributed word frequencies."""

    def __init__(self, seed: int = 0, vocabulary: int = 3000) -> None:
        self.random = random.Random(seed)
        syllables = [
            consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiouäé"
        ]
        self._words = [
            "".join(self.random.choices(syllables, k=self.random.randint(1, 5)))
            for _ in range(vocabulary)
        ]
        self._weights = [1 / (rank + 1) for rank in range(vocabulary)]

    def text(self, num_words: int) -> str:
        return " ".join(self.random.choices(self._words, self._weights, k=num_words))

    def edited(self, text: str, num_edits: int) -> str:
        """Return the text with ``num_edits`` randomly chosen words replaced."""
        words = text.split(" ")
        for position in self.random.sample(range(len(words)), num_edits):
            words[position] = self.random.choice(self._words)
        return " ".join(words)

    def sprinkled(self, text: str, extra_words: list[str], count: int) -> str:
        words = text.split(" ")
        for word in self.random.choices(extra_words, k=count):
            words.insert(self.random.randrange(len(words) + 1), word)
        return " ".join(words)


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(rows, schema).coalesce(3)
