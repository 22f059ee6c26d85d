"""Kneser-Ney bigram models for ordinary and toxic text, with shared backoff counts.

Both models are interpolated with absolute discounting. N-grams use continuation counts (the number
of distinct preceding tokens), so duplicate texts are counted only once.

Independently estimated models would differ by chance on every rare n-gram, and that noise would
outweigh the few discriminative ones. An n-gram therefore keeps per-class counts only if it is
significantly more frequent in toxic text. All others are pooled into shared counts, to which both
models back off:

    class bigram -> shared bigram -> class unigram -> shared unigram -> uniform

Each word is predicted in two steps, first its stem and then its full form, so an unseen form of a
known toxic word still contributes to the score.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit, log, when

from barolake.frames import materialize
from barolake.llm.arrays import RaggedArray, rebatch_by_text_size
from barolake.llm.words import hash_stems_and_words, pad_rows
from barolake.operators.joins import lookup_join

_CLASSES = ("ordinary", "toxic")
_BOUNDARY_TOKEN = 0
_TOKEN_SPACE_SIZE = 2.0**32


@dataclass(frozen=True)
class SmoothingConfig:
    """Smoothing and pruning parameters for the n-gram models.

    An n-gram is discriminative (the ``telling`` column) and keeps per-class counts if it is at
    least ``min_ratio`` times as frequent in toxic text and passes a G-test corrected for multiple
    comparisons. At most ``max_ngrams`` of each order are stored, which bounds the model size sent
    to tasks. The probability mass of the rarer, pruned n-grams goes to the backoff.
    """

    discount: float = 0.75
    min_ratio: float = 8.0
    max_ngrams: int = 200_000
    stem_bytes: int = 4


class _NgramOrder:
    """Tables for one n-gram order, with a column per class and a final row for unseen keys."""

    def __init__(self, ngrams: pd.DataFrame, discount: float) -> None:
        counts = ngrams[list(_CLASSES)].to_numpy()
        totals = ngrams[[f"all_{name}" for name in _CLASSES]].to_numpy()
        is_discriminative = ngrams["telling"].to_numpy(bool)
        context_ids, self._contexts = pd.factorize(ngrams["context"])
        self._ngrams = pd.Index(
            _pack_keys(ngrams["context"].to_numpy(), ngrams["token"].to_numpy())
        )

        def compute_backoff(masses: np.ndarray) -> np.ndarray:
            num_rows = len(self._contexts) + 1
            return 1 - np.column_stack(
                [np.bincount(context_ids, mass, num_rows) for mass in masses.T]
            )

        class_masses = (
            is_discriminative[:, None]
            * np.maximum(counts - discount, 0)
            / np.maximum(totals, 1)
        )
        shared_masses = (
            ~is_discriminative * (counts.sum(axis=1) - discount) / totals.sum(axis=1)
        )
        masses = (
            class_masses
            + compute_backoff(class_masses)[context_ids] * shared_masses[:, None]
        )
        self._masses = np.vstack([masses, [0, 0]])
        self._backoffs = compute_backoff(masses)

    def interpolate(
        self, contexts: np.ndarray, tokens: np.ndarray, lower_order_probs: np.ndarray
    ) -> np.ndarray:
        masses = self._masses.take(
            self._ngrams.get_indexer(_pack_keys(contexts, tokens)), axis=0
        )
        return (
            masses
            + self._backoffs.take(self._contexts.get_indexer(contexts), axis=0)
            * lower_order_probs
        )


@dataclass(frozen=True)
class ClassModels:
    unigrams: _NgramOrder
    bigrams: _NgramOrder
    stem_bytes: int

    def probabilities(self, contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return P(token | context), with one column for ordinary text and one for toxic text."""
        uniform_probs = np.full(2, 1 / _TOKEN_SPACE_SIZE)
        empty_context = np.full(1, _BOUNDARY_TOKEN, np.int32)
        unigram_probs = self.unigrams.interpolate(empty_context, tokens, uniform_probs)
        return self.bigrams.interpolate(contexts, tokens, unigram_probs)

    def log_ratios(self, texts: pa.Array) -> pa.Array:
        """Return each text's toxic/ordinary log-likelihood ratio per token (null if no tokens)."""
        tokens = tokenize(texts, self.stem_bytes)
        padded, positions = pad_rows(tokens, 1, _BOUNDARY_TOKEN)
        ordinary_probs, toxic_probs = self.probabilities(
            padded[positions - 1], tokens.values
        ).T
        ratios = tokens.sums(np.log(toxic_probs / ordinary_probs)) / np.maximum(
            tokens.lengths, 1
        )
        return pa.array(ratios, mask=tokens.lengths == 0)


def tokenize(texts: pa.Array, stem_bytes: int) -> RaggedArray:
    hashes = hash_stems_and_words(texts, stem_bytes)
    return RaggedArray(hashes.values.astype(np.int32), hashes.offsets)


def fit_class_models(labelled_df: DataFrame, smoothing: SmoothingConfig) -> ClassModels:
    """Fit both models on the full ``text`` of every row, labelled by the boolean ``is_toxic``."""
    trigrams_df = labelled_df.select("is_toxic", "text").mapInArrow(
        lambda batches: _extract_trigrams(batches, smoothing.stem_bytes),
        "is_toxic boolean, earlier int, context int, token int",
    )
    is_toxic = col("is_toxic")
    bigrams_df = materialize(
        trigrams_df.distinct()
        .groupBy("context", "token")
        .agg(count_if(~is_toxic).alias("ordinary"), count_if(is_toxic).alias("toxic"))
    )
    unigrams_df = materialize(
        bigrams_df.groupBy("token")
        .agg(*(count_if(col(name) > 0).alias(name) for name in _CLASSES))
        .withColumn("context", lit(_BOUNDARY_TOKEN))
    )
    unigrams = _select_ngrams(unigrams_df, smoothing)
    bigrams = _select_ngrams(bigrams_df, smoothing)
    # Drop shared bigrams that would mask the per-class unigram counts of a discriminative token.
    bigrams = bigrams[
        bigrams["telling"]
        | ~bigrams["token"].isin(unigrams["token"][unigrams["telling"]])
    ]
    discount = smoothing.discount
    return ClassModels(
        _NgramOrder(unigrams, discount),
        _NgramOrder(bigrams, discount),
        smoothing.stem_bytes,
    )


def _pack_keys(contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return (contexts.astype(np.int64) << 32) + tokens


def _extract_trigrams(
    batches: Iterator[pa.RecordBatch], stem_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        tokens = tokenize(batch["text"], stem_bytes)
        padded, positions = pad_rows(tokens, 2, _BOUNDARY_TOKEN)
        yield pa.record_batch(
            {
                "is_toxic": batch["is_toxic"].take(tokens.rows),
                "earlier": padded[positions - 2],
                "context": padded[positions - 1],
                "token": tokens.values,
            }
        )


def _select_ngrams(counts_df: DataFrame, smoothing: SmoothingConfig) -> pd.DataFrame:
    """Collect the discriminative n-grams, then the most frequent, with their context totals.

    N-grams with a count of one are pruned because almost no mass remains after discounting.
    """
    pooled_count = col("ordinary") + col("toxic")
    global_totals = counts_df.agg(
        *map(F.sum, _CLASSES), count_if(pooled_count > 1)
    ).first()
    ordinary_total, toxic_total, num_tests = (total or 1 for total in global_totals)
    context_totals_df = counts_df.groupBy("context").agg(
        *(F.sum(name).alias(f"all_{name}") for name in _CLASSES)
    )

    def compute_deviance(name: str, total: int) -> Column:
        expected = pooled_count * (total / (ordinary_total + toxic_total))
        return when(col(name) > 0, 2 * col(name) * log(col(name) / expected)).otherwise(
            0
        )

    is_discriminative = (
        col("toxic") / toxic_total
        >= smoothing.min_ratio * col("ordinary") / ordinary_total
    ) & (
        compute_deviance("ordinary", ordinary_total)
        + compute_deviance("toxic", toxic_total)
        >= 2 * math.log(num_tests)
    )
    return (
        lookup_join(counts_df.where(pooled_count > 1), context_totals_df, ["context"])
        .withColumn("telling", is_discriminative)
        .orderBy(desc("telling"), pooled_count.desc(), "context", "token")
        .limit(smoothing.max_ngrams)
        .toArrow()
        .to_pandas()
    )
