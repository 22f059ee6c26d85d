"""Toxicity scoring by comparing language models of toxic and non-toxic text.

The feature is the per-token log-likelihood ratio of the two models (see ``kneser_ney``). A logistic
regression, fitted to the labels, calibrates it into a probability.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    crc32,
    exp,
    explode,
    lit,
    xxhash64,
)

from barolake.frames import broadcast_if_small, materialize
from barolake.llm.arrays import RaggedArray, map_texts
from barolake.llm.documents import select_id_and_text
from barolake.llm.kneser_ney import ClassModels, SmoothingConfig, fit_class_models
from barolake.llm.words import to_sorted_sets, hash_shingles, hash_words

_VARIANT_SHINGLE_WORDS, _VARIANT_HASHES = 3, 16
_NEWTON_STEPS = 40
# Keeps the coefficients finite when the classes are perfectly separable.
_L2_PENALTY = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    classes: ClassModels
    intercept: float
    slope: float


def held_out() -> Column:
    """Return a predicate selecting a third of all ids as a holdout set for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    docs_per_class: int = 4000,
    smoothing: SmoothingConfig = SmoothingConfig(),
) -> ToxicityModel:
    """Train on the full texts of at most ``docs_per_class`` ids from each class.

    ``labels`` has ``doc_id`` and ``toxic``, 0 or 1. The sample is drawn by a hash of the id. Labels
    with a null, or without a document, are ignored; an id with both labels is toxic. Duplicate rows
    count once. If there are no labels, every text with words scores 0.5.
    """
    texts = select_id_and_text(docs)
    labels = materialize(
        labels.filter(col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("is_toxic"))
        .join(texts.select("doc_id"), "doc_id", "left_semi")
    )
    toxic_labels, non_toxic_labels = (
        labels.filter(col("is_toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(docs_per_class)
        for label in (True, False)
    )
    sampled_labels = broadcast_if_small(
        materialize(toxic_labels.union(non_toxic_labels)), 24
    )
    sample_df = materialize(texts.join(sampled_labels, "doc_id"))
    class_models = fit_class_models(_drop_near_duplicates(sample_df), smoothing)

    log_ratios = (
        sample_df.withColumn(
            "ratio", map_texts(class_models.log_ratios, "text", "double")
        )
        .groupBy("doc_id", "is_toxic")
        .agg(F.max("ratio").alias("ratio"))
        .toArrow()
        .drop_null()
        .sort_by("doc_id")
    )
    is_toxic = log_ratios["is_toxic"].to_numpy().astype(int)
    # Reweight the sample, since its class balance differs from that of the full label set.
    class_counts = np.array(
        labels.agg(count_if(~col("is_toxic")), count_if("is_toxic")).first()
    )
    weights = class_counts[is_toxic] / np.bincount(is_toxic, minlength=2)[is_toxic]
    return ToxicityModel(
        class_models, *_fit_logistic(log_ratios["ratio"].to_numpy(), is_toxic, weights)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add ``toxicity``, from 0 to 1, and ``is_toxic``, true at or above the ``threshold``.

    The score uses the full ``text`` and no other column. A text that is null or has no words scores
    0. Rows are scored independently, without a shuffle.
    """
    logit = model.intercept + model.slope * map_texts(
        model.classes.log_ratios, "text", "double"
    )
    scored_df = docs.withColumn("toxicity", coalesce(1 / (1 + exp(-logit)), lit(0.0)))
    return scored_df.withColumn("is_toxic", col("toxicity") >= threshold)


def _drop_near_duplicates(sample_df: DataFrame) -> DataFrame:
    """Drop texts whose bottom-k shingle hashes mostly occur in earlier texts of the same class.

    Otherwise many variants of one toxic text would make each of its rare words look toxic.
    """

    def compute_bottom_k_hashes(texts: pa.Array) -> pa.Array:
        shingle_sets = to_sorted_sets(
            hash_shingles(hash_words(texts), _VARIANT_SHINGLE_WORDS)
        )
        return (
            RaggedArray(shingle_sets.values.view(np.int64), shingle_sets.offsets)
            .heads(_VARIANT_HASHES)
            .to_lists()
        )

    hashed_df = sample_df.withColumn(
        "hashes", map_texts(compute_bottom_k_hashes, "text", "array<long>")
    )
    min_doc_id = F.min("doc_id").over(Window.partitionBy("is_toxic", "hash"))
    near_duplicates = materialize(
        hashed_df.select("doc_id", "is_toxic", explode("hashes").alias("hash"))
        .withColumn("seen", (min_doc_id < col("doc_id")).cast("int"))
        .groupBy("doc_id")
        .agg(avg("seen").alias("share_seen"))
        .filter(col("share_seen") >= 0.5)
    )
    return sample_df.join(
        broadcast_if_small(near_duplicates, 24), "doc_id", "left_anti"
    )


def _fit_logistic(
    ratios: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> list[float]:
    """Fit a weighted logistic regression by Newton's method and return its intercept and slope."""
    scale = np.sqrt(np.mean(ratios**2)) if ratios.any() else 1.0
    features, coefs = np.column_stack([np.ones(len(ratios)), ratios / scale]), np.zeros(
        2
    )

    def loss(params: np.ndarray) -> float:
        log_losses = np.logaddexp(0, features @ params * (1 - 2 * labels))
        return weights @ log_losses + _L2_PENALTY * params @ params / 2

    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(features @ coefs / 2)) / 2
        gradient = features.T @ (weights * (probs - labels)) + _L2_PENALTY * coefs
        hessian = (
            features.T * weights * probs * (1 - probs)
        ) @ features + _L2_PENALTY * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefs = min((coefs - step / 2**halvings for halvings in range(8)), key=loss)
    return (coefs / [1, scale]).tolist()
