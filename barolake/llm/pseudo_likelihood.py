"""Document scoring with masked pseudo-likelihood (Salazar et al., 2020).

Each token is masked in turn and predicted from its left and right context, and the
log-probabilities are summed. The network is trained on every token in the corpus with iterative
parameter mixing (McDonald et al., 2010): each task trains on its own partition, and a shuffle
averages the tasks' weights.

The network predicts the most frequent tokens individually and all others as one out-of-vocabulary
(OOV) class. That class's probability is divided among its tokens in proportion to their corpus
counts. The count table includes every token, so it grows with the corpus and stays distributed.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exp,
    explode,
    lit,
    log,
    struct,
    try_divide,
    xxhash64,
)

from barolake.frames import broadcast_if_small, materialize
from barolake.llm.arrays import RaggedArray, map_texts, rebatch_by_text_size
from barolake.llm.documents import hash_bucket, scratch_name
from barolake.llm.window_network import WindowNetwork
from barolake.llm.words import PUNCTUATION, pad_rows, hash_words

_WEIGHT_CHUNK_SCHEMA = "start long, tokens long, weights binary"
_SCORES_TYPE = "struct<tokens: long, sum: double, uncounted: array<long>>"
_WEIGHTS_PER_CHUNK = 2048
_SCORING_BATCH_TOKENS = 2**14


@dataclass(frozen=True)
class TrainingConfig:
    """Network and training hyperparameters. ``window`` is the number of context tokens per side.

    The corpus is hashed into ``mixes`` buckets, and weights are averaged after training on each.
    Every bucket costs one scan of the texts. Each token is a training target once per epoch.
    """

    vocabulary_size: int = 8192
    window: int = 2
    embedding_size: int = 12
    hidden_size: int = 24
    epochs: int = 1
    mixes: int = 3
    batch_tokens: int = 8192
    learning_rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class Predictor:
    """A network and its vocabulary of token hashes, ordered by descending frequency.

    All OOV tokens share the id ``len(vocabulary)``.
    """

    vocabulary: np.ndarray
    network: WindowNetwork
    weights: np.ndarray

    def examples(self, hashes: RaggedArray) -> tuple[np.ndarray, RaggedArray]:
        """Return each token's context, padded at text boundaries, and each text's token ids."""
        window = self.network.window
        vocab_indices = pc.index_in(hashes.values, pa.array(self.vocabulary))
        tokens = RaggedArray(
            vocab_indices.fill_null(len(self.vocabulary)).to_numpy(), hashes.offsets
        )
        padded, positions = pad_rows(tokens, window, self.network.border)
        context_columns = [
            padded[positions + offset]
            for offset in range(-window, window + 1)
            if offset
        ]
        return np.column_stack(context_columns), tokens

    def log_probabilities(self, contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        scores = np.empty(len(tokens))
        for start in range(0, len(tokens), _SCORING_BATCH_TOKENS):
            batch = slice(start, start + _SCORING_BATCH_TOKENS)
            scores[batch] = self.network.log_probabilities(
                self.weights, contexts[batch], tokens[batch]
            )
        return scores


@dataclass(frozen=True)
class MaskedModel:
    """A trained network and a ``counts`` table with the frequency (``uses``) of each ``token`` hash.

    An OOV token gets ``uses / (rare_uses + 1)`` of the OOV class's probability. Unseen tokens are
    given a count of 1.
    """

    predictor: Predictor
    counts: DataFrame
    rare_uses: int


def train_masked_model(
    docs: DataFrame, training: TrainingConfig = TrainingConfig()
) -> MaskedModel:
    """Train a masked language model on the full ``text`` of every row, including duplicates.

    Tokens are lowercased words and ASCII punctuation marks; vocabulary ties are broken by hash.
    Null and empty texts are ignored, and a corpus without tokens gives a model that scores every
    text 0. The weights depend on how the rows are partitioned, as in any parallel training.
    """
    texts = docs.select(col("text").cast("string"))
    model = _initialize_model(texts, training)
    predictor = model.predictor
    num_steps = training.epochs * training.mixes
    for step in range(num_steps):
        bucket_texts = texts.where(
            hash_bucket(training.mixes, "text") == step % training.mixes
        )
        rate = training.learning_rate * (1 - step / num_steps)
        train_fn = partial(
            _train_partition, predictor=predictor, training=training, rate=rate
        )
        averaged = (
            bucket_texts.mapInArrow(train_fn, _WEIGHT_CHUNK_SCHEMA)
            .groupBy("start")
            .applyInArrow(_average_weights, _WEIGHT_CHUNK_SCHEMA)
        )
        if chunks := averaged.toArrow().sort_by("start")["weights"].to_pylist():
            predictor = replace(
                predictor, weights=np.frombuffer(b"".join(chunks), np.float32)
            )
    return replace(model, predictor=predictor)


def score_documents(
    docs: DataFrame, model: MaskedModel, max_local_counts: int = 2**20
) -> DataFrame:
    """Add ``n_tokens``, ``pseudo_log_likelihood`` and ``pseudo_perplexity`` for the full ``text``.

    Lower perplexity means a text is more similar to the training corpus. A null, empty or blank
    text has no tokens, a log-likelihood of 0 and a null perplexity. Every row is returned,
    including duplicates, and identical texts get identical scores.

    The counts of at most ``max_local_counts`` OOV tokens are sent to each task. The remaining
    counts are applied with a join, so this limit does not affect the scores. Texts are shuffled
    only if the caller keeps the column and the scores are too large to broadcast.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    digest = struct(xxhash64(text).alias("hash"), xxhash64(lit(1), text).alias("check"))
    # At most n OOV tokens can each account for more than 1/n of all OOV occurrences.
    local_counts = model.counts.where(
        col("uses") > model.rare_uses // max_local_counts
    ).toArrow()
    log_uses = pd.Series(
        np.log(local_counts["uses"].to_numpy()), local_counts["token"].to_numpy()
    )
    score_fn = partial(
        _score_texts,
        predictor=model.predictor,
        log_uses=log_uses,
        rare_uses=model.rare_uses,
    )
    partial_scores = docs.select(
        digest.alias("digest"), map_texts(score_fn, text, _SCORES_TYPE).alias("scores")
    )
    partial_scores = materialize(
        partial_scores.select("digest", "scores.*").dropDuplicates(["digest"])
    )

    join_key, tokens_col, sum_col = map(scratch_name, ("digest", "tokens", "sum"))
    scores = materialize(_apply_remaining_counts(partial_scores, model.counts)).toDF(
        join_key, tokens_col, sum_col
    )
    return (
        docs.withColumn(join_key, digest)
        .join(broadcast_if_small(scores, 64), join_key, "left")
        .withColumns(
            {
                "n_tokens": col(tokens_col),
                "pseudo_log_likelihood": col(sum_col),
                "pseudo_perplexity": exp(-try_divide(sum_col, tokens_col)),
            }
        )
        .drop(join_key, tokens_col, sum_col)
    )


def hash_tokens(texts: pa.Array) -> RaggedArray:
    words = hash_words(texts, marks=PUNCTUATION)
    return RaggedArray(words.values.view(np.int64), words.offsets)


def _score_texts(
    texts: pa.Array, *, predictor: Predictor, log_uses: pd.Series, rare_uses: int
) -> pa.Array:
    """Sum the token log-probabilities of each text.

    OOV tokens missing from ``log_uses`` are scored with a count of 1 and listed in ``uncounted``.
    """
    hashes = hash_tokens(texts)
    contexts, tokens = predictor.examples(hashes)
    scores = predictor.log_probabilities(contexts, tokens.values)
    needs_count = tokens.values == len(predictor.vocabulary)
    oov_positions = np.flatnonzero(needs_count)
    scores[oov_positions] -= np.log(rare_uses + 1)
    lookup_indices = log_uses.index.get_indexer(hashes.values[oov_positions])
    matched_positions = oov_positions[lookup_indices >= 0]
    scores[matched_positions] += log_uses.to_numpy()[
        lookup_indices[lookup_indices >= 0]
    ]
    needs_count[matched_positions] = False
    unmatched_hashes = RaggedArray.of_lengths(
        hashes.values[needs_count], hashes.sums(needs_count, np.int64)
    )
    columns = [tokens.lengths, tokens.sums(scores), unmatched_hashes.to_lists()]
    return pa.StructArray.from_arrays(columns, ["tokens", "sum", "uncounted"])


def _apply_remaining_counts(partial_scores: DataFrame, counts: DataFrame) -> DataFrame:
    """Add the log counts of each text's ``uncounted`` tokens to its score.

    Returns ``digest``, ``tokens`` and the final ``sum``. Counts of 1 are skipped, as log(1) is 0.
    """
    corrections = (
        partial_scores.select("digest", explode("uncounted").alias("token"))
        .join(counts.where(col("uses") > 1), "token")
        .groupBy("digest")
        .agg(F.sum(log("uses")).alias("gain"))
    )
    total = col("sum") + coalesce("gain", lit(0.0))
    return partial_scores.join(corrections, "digest", "left").select(
        "digest", "tokens", total.alias("sum")
    )


def _initialize_model(texts: DataFrame, training: TrainingConfig) -> MaskedModel:
    counts = texts.mapInArrow(_count_tokens, "token long, uses long").groupBy("token")
    counts = materialize(counts.agg(F.sum("uses").alias("uses")))
    total_count = counts.agg(F.sum("uses")).first()[0] or 0
    vocab = (
        counts.orderBy(desc("uses"), "token").limit(training.vocabulary_size).toArrow()
    )
    vocab_counts = vocab["uses"].to_numpy()
    oov_count = total_count - int(vocab_counts.sum())
    network = WindowNetwork.for_counts(
        np.append(vocab_counts, oov_count),
        training.window,
        training.embedding_size,
        training.hidden_size,
    )
    weights = network.initial_weights(training.seed)
    return MaskedModel(
        Predictor(vocab["token"].to_numpy(), network, weights), counts, oov_count
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = [
            hash_tokens(chunk["text"]).values for chunk in rebatch_by_text_size([batch])
        ]
        counts = pa.chunked_array(hashes, pa.int64()).value_counts()
        yield pa.record_batch(counts.flatten(), names=["token", "uses"])


def _train_partition(
    batches: Iterator[pa.RecordBatch],
    *,
    predictor: Predictor,
    training: TrainingConfig,
    rate: float,
) -> Iterator[pa.RecordBatch]:
    """Train on one partition and yield the weights in chunks that can be averaged in parallel."""
    rng = np.random.default_rng(training.seed)

    def iter_minibatches() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in rebatch_by_text_size(batches):
            contexts, tokens = predictor.examples(hash_tokens(batch["text"]))
            order = rng.permutation(len(contexts))
            for start in range(0, len(order), training.batch_tokens):
                indices = order[start : start + training.batch_tokens]
                yield contexts.take(indices, axis=0), tokens.values[indices]

    weights, num_tokens = predictor.network.fit(
        predictor.weights, iter_minibatches(), rate
    )
    if num_tokens:
        starts = np.arange(0, len(weights), _WEIGHTS_PER_CHUNK)
        chunks = RaggedArray(weights, np.append(starts, len(weights))).to_binary()
        token_counts = np.full(len(starts), num_tokens)
        yield pa.record_batch(
            {"start": starts, "tokens": token_counts, "weights": chunks}
        )


def _average_weights(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Average one chunk of weights across tasks, weighted by each task's token count."""
    weighted_sum, num_tokens = 0.0, 0
    for batch in batches:
        token_counts = batch["tokens"].to_numpy()
        weights = (
            RaggedArray.of_bytes(batch["weights"])
            .view(np.float32)
            .values.reshape(len(batch), -1)
        )
        weighted_sum = weighted_sum + token_counts @ weights
        num_tokens = num_tokens + token_counts.sum()
    mean = (weighted_sum / num_tokens).astype(np.float32).tobytes()
    yield pa.record_batch(
        {"start": [key[0].as_py()], "tokens": [num_tokens], "weights": [mean]}
    )
