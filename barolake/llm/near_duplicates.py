"""Near-duplicate detection with bottom-k MinHash sketches.

1. Hash each document's shingles with one hash function and keep the k smallest as its sketch.
   Documents with identical shingle sets are linked directly and share one representative.
2. Add every sketch value to an inverted index. A common shingle would produce a huge posting list,
   so the key also includes the next few sketch values. Similar documents share such runs.
3. Filter documents that share a posting list by their estimated similarity: how many of the
   union's k smallest values occur in both. Group the passing pairs into candidate components.
4. Within each candidate component, verify the pairs that pass the filter with the exact Jaccard
   similarity of their full sets. Only these documents' texts are shuffled for comparison.

Neither filtering nor verification materializes all pairs; see ``linking``.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    every,
    explode,
    first,
    get,
    lit,
    min_by,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from barolake.frames import broadcast_if_small, materialize
from barolake.llm.arrays import (
    RaggedArray,
    mark_key_changes,
    splitmix64,
    find_runs,
    rebatch_by_text_size,
)
from barolake.llm.documents import (
    deduplicate_with_counts,
    select_id_and_text,
    scratch_name,
)
from barolake.llm.linking import PairPredicate, find_spanning_edges
from barolake.llm.words import to_sorted_sets, hash_shingles, hash_words
from barolake.operators.components import connected_components
from barolake.operators.joins import lookup_join

_SKETCH_SCHEMA = (
    "doc_id long, n_shingles long, set_hash long, set_check long, sketch array<long>"
)
_SET_KEY_COLUMNS = ["n_shingles", "set_hash", "set_check"]
# A document's weight in a block is its shingle count divided by this value, rounded up.
_SHINGLES_PER_WEIGHT_UNIT = 512
_PADDING = np.iinfo(np.int64).max


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    For a pair at the ``threshold``, the inverted index and the sketch filter each have a false
    negative probability of at most ``miss_chance``. More similar pairs are missed far less often,
    and pairs with at most ``sketch_size`` shingles are never missed.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketch_size: int = 64
    miss_chance: float = 1e-8

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        if self._chance_of_no_run(1) > self.miss_chance:
            raise ValueError(
                "the sketch is too small for this threshold and chance of a miss"
            )

    @cached_property
    def run_length(self) -> int:
        """Number of consecutive sketch values similar documents share with high probability."""
        numerator, denominator = self._ratio
        # With wraparound, a small union always contains a shared run of at least this length.
        guaranteed_run = (
            math.ceil(numerator / (denominator - numerator))
            if numerator < denominator
            else self.sketch_size
        )
        lengths = range(1, min(guaranteed_run, self.sketch_size) + 1)
        return max(n for n in lengths if self._chance_of_no_run(n) <= self.miss_chance)

    @cached_property
    def least_agreement(self) -> int:
        """Minimum number of union sketch values similar documents share with high probability."""
        k, p = self.sketch_size, self.threshold
        cdf = accumulate(
            math.comb(k, n) * p**n * (1 - p) ** (k - n) for n in range(k + 1)
        )
        return next(n for n, prob in enumerate(cdf) if prob > self.miss_chance)

    def sets(self, texts: pa.Array) -> RaggedArray:
        shingles = hash_shingles(hash_words(texts), self.shingle_words)
        return to_sorted_sets(
            RaggedArray(shingles.values.view(np.int64), shingles.offsets)
        )

    def reached_by(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        numerator, denominator = self._ratio
        return intersection * denominator >= union * numerator

    @cached_property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator().as_integer_ratio()

    def _chance_of_no_run(self, length: int) -> float:
        run_probs = [1.0] + [0.0] * (length - 1)
        for _ in range(self.sketch_size):
            extended_probs = [prob * self.threshold for prob in run_probs[:-1]]
            run_probs = [sum(run_probs) * (1 - self.threshold), *extended_probs]
        return sum(run_probs)


def cluster_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_docs: int = 2048,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Text is split on ASCII whitespace, and ASCII letters are lowercased. A text shorter than one
    shingle counts as a single shingle. Documents are linked if the Jaccard similarity of their
    shingle sets is at least the threshold. ``component_id`` is the minimum id in the connected
    component, and the document with that id is kept.

    A null or blank text has an empty set and no edges. A row with a null id has no edges either:
    its component is null and it is kept. Rows that share an id form one document with the edges of
    all its texts. Empty input gives an empty result. Each task compares ``block_docs`` documents
    at a time.
    """
    texts = select_id_and_text(docs)
    sketches = materialize(
        texts.mapInArrow(
            lambda batches: _compute_sketches(batches, config), _SKETCH_SCHEMA
        )
    )
    valid_sketches = sketches.filter(
        col("doc_id").isNotNull() & (col("n_shingles") > 0)
    )
    representative_aggs = F.min("doc_id").alias("node"), first("sketch").alias("sketch")
    representatives = materialize(
        valid_sketches.groupBy(*_SET_KEY_COLUMNS).agg(*representative_aggs)
    )
    duplicate_edges = lookup_join(
        valid_sketches.drop("sketch"), representatives.drop("sketch"), _SET_KEY_COLUMNS
    )
    duplicate_edges = (
        duplicate_edges.filter(col("doc_id") != col("node"))
        .select("doc_id", "node")
        .toDF("a", "b")
    )

    postings = _build_inverted_lists(representatives, config.run_length)
    candidate_edges = find_spanning_edges(
        postings.drop("places").withColumn("weight", lit(1)),
        representatives.select("node", "n_shingles", "sketch"),
        lambda batch: _make_sketch_predicate(
            RaggedArray.of_lists(batch["sketch"]),
            batch["n_shingles"].to_numpy(),
            config,
        ),
        block_docs,
    )
    candidate_docs = _join_texts(connected_components(candidate_edges), postings, texts)
    verified_edges = find_spanning_edges(
        candidate_docs.drop("text"),
        candidate_docs.select("node", "text"),
        lambda batch: _make_exact_predicate(config.sets(batch["text"]), config),
        block_docs,
    )

    components = materialize(
        connected_components(verified_edges.union(duplicate_edges))
    )
    min_ids = components.groupBy("component").agg(F.min("node").alias("smallest"))
    clusters = lookup_join(components, min_ids, ["component"]).withColumnRenamed(
        "node", "doc_id"
    )
    component_id = coalesce("smallest", "doc_id")
    return sketches.join(clusters, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that ``cluster_near_duplicates`` keeps, with all their columns.

    If several rows share a kept id, only the row with the smallest hash is returned.
    """
    id_col, kept_col, row_col = map(scratch_name, ("doc_id", "kept", "row"))
    duplicate_ids = materialize(
        cluster_near_duplicates(docs, config)
        .groupBy(col("doc_id").alias(id_col))
        .agg(every("kept").alias(kept_col), count("doc_id").alias("rows"))
        .filter(~col(kept_col) | (col("rows") > 1))
        .drop("rows")
    )
    join_condition = col("doc_id") == col(id_col)
    unique_docs = docs.join(
        broadcast_if_small(duplicate_ids, 24), join_condition, "left_anti"
    )
    if duplicate_ids.filter(kept_col).isEmpty():
        return unique_docs
    shared_id_docs = docs.join(
        broadcast_if_small(duplicate_ids.filter(kept_col), 24),
        join_condition,
        "left_semi",
    )
    row_structs = shared_id_docs.select("doc_id", struct("*").alias(row_col))
    deduplicated = row_structs.groupBy("doc_id").agg(
        min_by(row_col, xxhash64(to_json(row_col))).alias(row_col)
    )
    return unique_docs.union(deduplicated.select(f"{row_col}.*"))


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], config: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        sets = config.sets(batch["text"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sets.lengths,
                "set_hash": sets.sums(sets.values, np.int64),
                "set_check": sets.sums(
                    splitmix64(sets.values.view(np.uint64)).view(np.int64), np.int64
                ),
                "sketch": sets.heads(config.sketch_size).to_lists(),
            }
        )


def _build_inverted_lists(representatives: DataFrame, run_length: int) -> DataFrame:
    """Return the entries of posting lists with multiple members, deduplicating identical lists.

    A document's ``centrality`` is the total length of its posting lists. Edits of one text may each
    be similar to the original but not to each other, and the original has the highest centrality.
    """
    size = F.size("sketch")
    run = [get("sketch", (col("at") + offset) % size) for offset in range(run_length)]
    postings = representatives.withColumn(
        "at", explode(sequence(lit(0), size - 1))
    ).select(xxhash64(*run).alias("group"), "node", "set_hash", "n_shingles")
    candidate_groups = materialize(
        postings.groupBy("group")
        .agg(count("*").alias("members"), bit_xor("set_hash").alias("membership"))
        .filter(col("members") > 1)
        .groupBy("members", "membership")
        .agg(F.min("group").alias("group"))
        .select("group", "members")
    )
    return materialize(
        postings.join(broadcast_if_small(candidate_groups, 24), "group").select(
            "group",
            "node",
            F.sum("members").over(Window.partitionBy("node")).alias("centrality"),
            ceil(col("n_shingles") / _SHINGLES_PER_WEIGHT_UNIT).alias("places"),
        )
    )


def _join_texts(
    components: DataFrame, postings: DataFrame, texts: DataFrame
) -> DataFrame:
    """Join each member of a candidate component to its text, block weight and centrality."""
    nodes = postings.groupBy("node").agg(
        F.max("places").alias("weight"), F.max("centrality").alias("centrality")
    )
    members = materialize(components.toDF("node", "group").join(nodes, "node"))
    texts = deduplicate_with_counts(texts).select(col("doc_id").alias("node"), "text")
    return materialize(texts.join(broadcast_if_small(members, 40), "node"))


def _make_sketch_predicate(
    sketches: RaggedArray, sizes: np.ndarray, config: SimilarityConfig
) -> PairPredicate:
    """Build a predicate that filters candidate pairs by set size and union sketch overlap."""
    k = config.sketch_size
    matrix = np.full((len(sketches), k), _PADDING)
    matrix[np.arange(k) < sketches.lengths[:, None]] = sketches.values

    def is_candidate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        max_sizes = np.maximum(sizes[left], sizes[right])
        mask = config.reached_by(np.minimum(sizes[left], sizes[right]), max_sizes)
        left, right = left[mask], right[mask]
        merged = np.hstack([matrix[left], matrix[right]])
        merged.sort(axis=1)
        in_both = (merged[:, 1:] == merged[:, :-1]) & (merged[:, 1:] != _PADDING)
        intersection = in_both.sum(axis=1)
        # The n-th shared value is in the union's bottom k if it is in the first k + n merged values.
        min_matches = config.least_agreement
        mask[mask] = np.where(
            max_sizes[mask] <= k,
            config.reached_by(intersection, sizes[left] + sizes[right] - intersection),
            in_both[:, : k + min_matches - 1].sum(axis=1) >= min_matches,
        )
        return mask

    return is_candidate


def _make_exact_predicate(sets: RaggedArray, config: SimilarityConfig) -> PairPredicate:
    """Build a predicate that applies the sketch filter, then checks exact Jaccard similarity."""
    sizes = sets.lengths
    is_candidate = _make_sketch_predicate(sets.heads(config.sketch_size), sizes, config)
    shingles = pa.array(sets.values).dictionary_encode()
    encoded_sets = RaggedArray(shingles.indices.to_numpy(), sets.offsets)
    in_left_set = np.zeros(len(shingles.dictionary), bool)

    def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mask = is_candidate(left, right)
        left, right = left[mask], right[mask]
        intersection = np.empty(len(left), np.int64)
        for start, length in zip(*find_runs(mark_key_changes(left)), strict=True):
            left_set = encoded_sets[left[start]]
            right_sets = encoded_sets.take(right[start : start + length])
            in_left_set[left_set] = True
            intersection[start : start + length] = right_sets.sums(
                in_left_set[right_sets.values], np.int64
            )
            in_left_set[left_set] = False
        mask[mask] = config.reached_by(
            intersection, sizes[left] + sizes[right] - intersection
        )
        return mask

    return is_similar
