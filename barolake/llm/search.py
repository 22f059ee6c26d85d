"""Exact top-k maximum inner product search.

Queries and candidates are hash-partitioned into blocks, and a task searches one pair of blocks. It
scans candidates by descending norm, so a query stops early once ``|q| |p|`` is below its k-th
score. Both sides are rotated by the candidates' SVD, which concentrates most of an inner product in
the leading dimensions. That partial sum plus the Cauchy-Schwarz bound on the residual prunes most
pairs, and the rest are scored exactly in integer arithmetic. See Teflioudi et al., "LEMP" (2015),
and Li et al., "FEXIPRO" (2017).
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    forall,
    least,
    lit,
    row_number,
    size,
    transform,
)

from barolake.llm.arrays import RaggedArray, mark_key_changes, concat_ranges, find_runs
from barolake.llm.documents import explode_buckets, hash_bucket, compute_num_buckets

_LEADING_ENERGY_RATIO = 0.9
_QUERIES_PER_BATCH = 512
_CANDIDATES_PER_BATCH = 2048
_COMPONENTS_PER_BATCH = 2**20
# Bounds are widened by this fraction of |q| |p|, which far exceeds any floating-point error.
_BOUND_TOLERANCE = 1e-9
_INT64_INFO = np.iinfo(np.int64)


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and a ``vector`` of ``floor(scale * x)`` for each ``x`` in ``embedding``.

    Rows whose embedding is null, or contains a null, NaN or infinite component, are dropped.
    """
    embedding = col("embedding").cast("array<double>")
    return embeddings.filter(
        forall(embedding, lambda x: F.abs(x) < float("inf"))
    ).select("vec_id", transform(embedding, lambda x: floor(x * scale)).alias("vector"))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    block_components: int = 2**20,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have a ``vec_id`` and an integer ``vector``; rows with a null in either are ignored.
    A candidate with the query's own id is skipped, and ties go to the smaller id. Shorter vectors
    are zero-padded. Scores are clamped to the range of a long. Duplicate candidates each take a
    rank. Queries are deduplicated, and different queries with the same id share a ranking. The
    result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    key_cols, queries = ("vec_id", "vector"), _filter_valid_vectors(queries).distinct()
    # Keep at most k duplicates of a candidate, since it cannot take more than k ranks.
    candidate_counts = _filter_valid_vectors(candidates).groupBy(*key_cols).count()
    candidates = candidate_counts.withColumn(
        "count", explode_buckets(least("count", lit(k)))
    ).drop("count")
    num_query_blocks, num_candidate_blocks = (
        compute_num_buckets(df, size("vector") + 1, block_components)
        for df in (queries, candidates)
    )
    tiled_queries = queries.withColumn(
        "query_block", hash_bucket(num_query_blocks, *key_cols)
    )
    tiled_queries = tiled_queries.withColumn(
        "candidate_block", explode_buckets(num_candidate_blocks)
    )
    tiled_candidates = candidates.withColumn(
        "candidate_block", hash_bucket(num_candidate_blocks, *key_cols)
    )
    tiled_candidates = tiled_candidates.withColumn(
        "query_block", explode_buckets(num_query_blocks)
    )
    tile_cols = ("query_block", "candidate_block")
    top_k_per_tile = (
        tiled_queries.groupBy(*tile_cols)
        .cogroup(tiled_candidates.groupBy(*tile_cols))
        .applyInArrow(
            partial(_search_tile, k=k), "query_id long, vec_id long, score long"
        )
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    rank = row_number().over(rank_window).alias("rank")
    return top_k_per_tile.select("query_id", rank, "vec_id", "score").filter(
        col("rank") <= k
    )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    rows = rows.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    return rows.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )


class _VectorSet(NamedTuple):
    """Vectors and their norms. The dot product of two ``bounding`` rows upper-bounds the score."""

    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    bounding: np.ndarray


def _search_tile(queries: pa.Table, candidates: pa.Table, *, k: int) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(queries) and len(candidates):
        arrays = [
            RaggedArray.of_lists(table["vector"].combine_chunks())
            for table in (queries, candidates)
        ]
        width = max(1, *(array.lengths.max() for array in arrays))
        ids, vectors = _sort_and_prune_by_norm(
            candidates["vec_id"].to_numpy(), _to_padded_matrix(arrays[1], width), k
        )
        project = partial(_project_vectors, *_compute_principal_axes(vectors))
        candidate_set = project(ids, vectors)
        ids = queries["vec_id"].to_numpy()
        vectors = _to_padded_matrix(arrays[0], width)
        for start in range(0, len(ids), _QUERIES_PER_BATCH):
            batch = slice(start, start + _QUERIES_PER_BATCH)
            results.append(
                _search_top_k(project(ids[batch], vectors[batch]), candidate_set, k)
            )
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


def _to_padded_matrix(vectors: RaggedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < vectors.lengths[:, None]] = vectors.values
    return matrix


def _sort_and_prune_by_norm(
    ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort by descending norm and keep the first ``k + 1`` ids per distinct vector.

    The extra id is needed because one may be skipped as a self-match.
    """
    _, group_ids = np.unique(
        vectors.view(f"V{vectors[0].nbytes}")[:, 0], return_inverse=True
    )
    order = np.lexsort((ids, group_ids, -np.linalg.norm(vectors, axis=1)))
    dense_ranks = np.cumsum(mark_key_changes(group_ids[order], ids[order]))
    starts, lengths = find_runs(mark_key_changes(group_ids[order]))
    order = order[dense_ranks - np.repeat(dense_ranks[starts], lengths) <= k]
    return ids[order], vectors[order]


def _compute_principal_axes(vectors: np.ndarray) -> tuple[np.ndarray, int]:
    """Return the right singular vectors and how many of them capture most of the squared norm."""
    matrix = vectors.astype(np.float64)
    axes, energy, _ = np.linalg.svd(matrix.T @ matrix)
    return (
        axes,
        int(np.searchsorted(np.cumsum(energy), _LEADING_ENERGY_RATIO * energy.sum()))
        + 1,
    )


def _project_vectors(
    axes: np.ndarray, num_leading: int, ids: np.ndarray, vectors: np.ndarray
) -> _VectorSet:
    rotated = vectors @ axes
    norms = np.linalg.norm(vectors, axis=1)
    residuals = np.linalg.norm(rotated[:, num_leading:], axis=1)
    bounding = np.column_stack(
        [rotated[:, :num_leading], residuals, norms * _BOUND_TOLERANCE**0.5]
    )
    return _VectorSet(ids, vectors, norms, bounding)


def _search_top_k(queries: _VectorSet, candidates: _VectorSet, k: int) -> np.ndarray:
    """Return each query's top ``k`` matches as three rows: query ids, candidate ids and scores."""
    top_k = np.empty((3, 0), np.int64)
    thresholds = np.full(len(queries.ids), -np.inf)
    start = 0
    while start < len(candidates.ids):
        norm_bounds = queries.norms * candidates.norms[start] * (1 + _BOUND_TOLERANCE)
        active_queries = np.flatnonzero(norm_bounds >= thresholds)
        if not len(active_queries):
            break
        # Start with small batches, because nothing is pruned until the thresholds are set.
        end = start + min(start + 2 * k, _CANDIDATES_PER_BATCH)
        bounds = queries.bounding[active_queries] @ candidates.bounding[start:end].T
        rows, columns = np.nonzero(bounds >= thresholds[active_queries, None])
        rows = active_queries[rows]
        columns = columns + start
        is_not_self = queries.ids[rows] != candidates.ids[columns]
        rows = rows[is_not_self]
        columns = columns[is_not_self]
        scores = _exact_scores(queries, rows, candidates, columns)
        new_pairs = np.stack([rows, candidates.ids[columns], scores])[
            :, scores >= thresholds[rows]
        ]
        top_k, ranks = _keep_top_k(np.hstack([top_k, new_pairs]), k)
        kth_best = top_k[:, (ranks == k - 1) & (top_k[2] > _INT64_INFO.min)]
        thresholds[kth_best[0]] = kth_best[2]
        start = end
    top_k[0] = queries.ids[top_k[0]]
    return top_k


def _keep_top_k(pairs: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    rows, ids, scores = pairs
    pairs = pairs[:, np.lexsort((ids, ~scores, rows))]
    starts, lengths = find_runs(mark_key_changes(pairs[0]))
    ranks = concat_ranges(np.zeros_like(starts), lengths)
    return pairs[:, ranks < k], ranks[ranks < k]


def _exact_scores(
    left: _VectorSet, rows: np.ndarray, right: _VectorSet, columns: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(rows), np.int64)
    batch_size = max(1, _COMPONENTS_PER_BATCH // left.vectors.shape[1])
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = np.einsum(
            "ij,ij->i", left.vectors[rows[batch]], right.vectors[columns[batch]]
        )
    for pair_idx in np.flatnonzero(left.norms[rows] * right.norms[columns] > 2.0**62):
        exact_score = (
            left.vectors[rows[pair_idx]].astype(object)
            @ right.vectors[columns[pair_idx]]
        )
        scores[pair_idx] = min(max(exact_score, _INT64_INFO.min), _INT64_INFO.max)
    return scores
