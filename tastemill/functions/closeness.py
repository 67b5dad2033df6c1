"""Similarity search between one block of query vectors and one block of candidates.

Matrix multiplication is fast, but its rounding error depends on a vector's position in the matrix, which would
break ties between identical vectors arbitrarily. It is therefore only used to shortlist candidates, with a
tolerance for that error, and the shortlisted pairs are then rescored individually.
"""

from collections.abc import Iterator
from enum import Enum

import numpy as np

_SCORES_PER_BATCH = 1 << 20
_PAIRS_PER_BATCH = 1 << 10


class SimilarityMetric(Enum):
    """The metric used to rank candidates: dot product (higher is better) or Euclidean distance (lower is better)."""

    SCORE = "score"
    DISTANCE = "distance"

    @property
    def sign(self) -> int:
        """The multiplier that converts a metric value to a cost, where lower is better."""
        return -1 if self is SimilarityMetric.SCORE else 1


def iter_similarity_batches(
    queries: np.ndarray, candidates: np.ndarray, metric: SimilarityMetric
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each batch of queries as a slice and a query-by-candidate similarity matrix, where higher is better."""
    half_sq_norms = 0.5 * np.einsum("ij,ij->i", candidates, candidates)
    batch_size = max(32, _SCORES_PER_BATCH // len(candidates))
    for start in range(0, len(queries), batch_size):
        batch = slice(start, start + batch_size)
        similarity = queries[batch] @ candidates.T
        if metric is SimilarityMetric.DISTANCE:
            similarity -= half_sq_norms
        yield batch, similarity


def find_nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centroid."""
    return np.concatenate(
        [
            similarity.argmax(axis=1)
            for _, similarity in iter_similarity_batches(
                points, centroids, SimilarityMetric.DISTANCE
            )
        ]
    )


def find_top_k_candidates(
    queries: np.ndarray,
    candidates: np.ndarray,
    k: int,
    metric: SimilarityMetric,
    excluded: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the top ``k`` candidates for each query, best first, breaking ties by lower index.

    ``excluded`` is a 2 x n array of pairs to skip: query indices in the first row, candidate indices in the second.
    Returns the number of results per query, followed by the flattened candidate indices and metric values.
    """
    excluded = excluded[:, np.argsort(excluded[0])]
    excess_duplicates = _find_excess_duplicates(
        candidates, k + np.bincount(excluded[0], minlength=1).max()
    )
    tolerance = _rounding_error_bound(queries, candidates, metric)
    kth = max(len(candidates) - k, 0)
    results = []
    for batch, similarity in iter_similarity_batches(queries, candidates, metric):
        # Zero tolerance means every value is exactly zero, so rank by index to avoid rescoring all the ties.
        similarity[tolerance[batch] == 0] = -np.arange(len(candidates))
        similarity[:, excess_duplicates] = -np.inf
        start, end = np.searchsorted(excluded[0], [batch.start, batch.stop])
        similarity[excluded[0, start:end] - batch.start, excluded[1, start:end]] = (
            -np.inf
        )

        threshold = np.maximum(
            np.partition(similarity, kth, axis=1)[:, kth] - tolerance[batch],
            np.finfo(float).min,
        )
        query_idx, candidate_idx = np.divmod(
            np.flatnonzero(similarity >= threshold[:, None]), len(candidates)
        )
        values = _compute_pair_scores(
            queries[batch], query_idx, candidates, candidate_idx, metric
        )
        top_k = top_k_indices_per_row(query_idx, metric.sign * values, k)
        results.append(
            (
                np.bincount(query_idx[top_k], minlength=len(similarity)),
                candidate_idx[top_k],
                values[top_k],
            )
        )
    lengths, indices, values = map(np.concatenate, zip(*results))
    return lengths, indices, values


def top_k_indices_per_row(rows: np.ndarray, costs: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each row's ``k`` lowest-cost entries, stably sorted. ``rows`` must be ascending."""
    counts = np.bincount(rows)
    ranks = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.lexsort((costs, rows))[ranks < k]


def compute_paired_scores(queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Score each query against the target in the same row, matching ``find_top_k_candidates`` bit for bit."""
    indices = np.arange(len(queries))
    return _compute_pair_scores(
        queries, indices, targets, indices, SimilarityMetric.SCORE
    )


def count_higher_ranked(
    queries: np.ndarray,
    target_scores: np.ndarray,
    target_ids: np.ndarray,
    candidates: np.ndarray,
    candidate_ids: np.ndarray,
) -> np.ndarray:
    """For each query, count the candidates that score higher than its target, or tie with it and have a lower id."""
    tolerance = _rounding_error_bound(queries, candidates, SimilarityMetric.SCORE)[
        :, None
    ]
    counts = np.zeros(len(queries), np.int64)
    for batch, margin in iter_similarity_batches(
        queries, candidates, SimilarityMetric.SCORE
    ):
        margin -= target_scores[batch, None]
        query_idx, candidate_idx = np.nonzero(np.abs(margin) <= tolerance[batch])
        exact_margin = (
            _compute_pair_scores(
                queries[batch],
                query_idx,
                candidates,
                candidate_idx,
                SimilarityMetric.SCORE,
            )
            - target_scores[batch][query_idx]
        )
        ranks_higher = (exact_margin > 0) | (
            (exact_margin == 0)
            & (candidate_ids[candidate_idx] < target_ids[batch][query_idx])
        )
        counts[batch] = (margin > tolerance[batch]).sum(axis=1) + np.bincount(
            query_idx[ranks_higher], minlength=len(margin)
        )
    return counts


def _compute_pair_scores(
    queries: np.ndarray,
    query_idx: np.ndarray,
    candidates: np.ndarray,
    candidate_idx: np.ndarray,
    metric: SimilarityMetric,
) -> np.ndarray:
    values = np.empty(len(query_idx))
    for start in range(0, len(query_idx), _PAIRS_PER_BATCH):
        batch = slice(start, start + _PAIRS_PER_BATCH)
        left = queries.take(query_idx[batch], axis=0)
        right = candidates.take(candidate_idx[batch], axis=0)
        if metric is SimilarityMetric.DISTANCE:
            left = right = left - right
        values[batch] = np.einsum("ij,ij->i", left, right)
    return np.sqrt(values) if metric is SimilarityMetric.DISTANCE else values


def _rounding_error_bound(
    queries: np.ndarray, candidates: np.ndarray, metric: SimilarityMetric
) -> np.ndarray:
    """Return an upper bound on the floating-point error of each query's similarities."""
    query_norms = np.linalg.norm(queries, axis=1)
    max_norm = np.linalg.norm(candidates, axis=1).max()
    magnitude = (
        query_norms * max_norm
        if metric is SimilarityMetric.SCORE
        else (query_norms + max_norm) ** 2
    )
    return 4 * (queries.shape[1] + 2) * np.finfo(float).eps * magnitude


def _find_excess_duplicates(vectors: np.ndarray, max_copies: int) -> np.ndarray:
    """Return the indices of duplicate vectors beyond the first ``max_copies``, which can never reach the top k."""
    as_bytes = np.ascontiguousarray(vectors).view(f"V{vectors[0].nbytes}").ravel()
    order = np.argsort(as_bytes, kind="stable")
    sorted_bytes = as_bytes[order]
    return order[max_copies:][sorted_bytes[max_copies:] == sorted_bytes[:-max_copies]]
