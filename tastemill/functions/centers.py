"""Centroid initialization for k-means from a small set of weighted candidate points."""

import numpy as np

from tastemill.functions.closeness import find_nearest_centroid

_MIN_IMPROVEMENT = 0.005


def compute_cluster_sums(
    points: np.ndarray,
    labels: np.ndarray,
    n_clusters: int,
    weights: np.ndarray | int = 1,
) -> np.ndarray:
    """Return one row per cluster: the weighted count of its points, followed by their weighted sum."""
    columns = (
        np.bincount(labels, weights * values, n_clusters)
        for values in (np.ones(len(points)), *points.T)
    )
    return np.column_stack(list(columns))


def centroids_from_sums(sums: np.ndarray) -> np.ndarray:
    """Compute centroids from the output of ``compute_cluster_sums``, dropping empty clusters."""
    non_empty = sums[sums[:, 0] > 0]
    return non_empty[:, 1:] / non_empty[:, :1]


def refine_centroids(
    points: np.ndarray,
    centroids: np.ndarray,
    n_iter: int,
    weights: np.ndarray | int = 1,
) -> np.ndarray:
    """Run ``n_iter`` iterations of Lloyd's algorithm, moving each centroid to the mean of its assigned points."""
    for _ in range(n_iter):
        centroids = centroids_from_sums(
            compute_cluster_sums(
                points,
                find_nearest_centroid(points, centroids),
                len(centroids),
                weights,
            )
        )
    return centroids


def init_centroids(
    points: np.ndarray,
    weights: np.ndarray,
    k: int,
    seed: int,
    n_init: int = 8,
    n_trials: int = 8,
) -> np.ndarray:
    """Return up to ``k`` centroids from the best of ``n_init`` greedy k-means++ runs (Arthur and Vassilvitskii, 2007).

    Every run can miss a small cluster, so a local search then swaps centroids for high-cost points while the total
    cost keeps improving.
    """
    rng = np.random.default_rng(seed % 2**64)
    sq_norms = np.einsum("ij,ij->i", points, points)

    def compute_sq_dists(indices: np.ndarray) -> np.ndarray:
        return np.maximum(
            sq_norms[indices, None] - 2 * points[indices] @ points.T + sq_norms, 0
        )

    def run_kmeans_plus_plus() -> np.ndarray:
        selected = rng.choice(len(points), 1, p=weights / weights.sum())
        [sq_dists] = compute_sq_dists(selected)
        while len(selected) < k and sq_dists.any():
            candidates = rng.choice(
                len(points), n_trials, p=weights * sq_dists / (weights @ sq_dists)
            )
            new_sq_dists = np.minimum(compute_sq_dists(candidates), sq_dists)
            best = (new_sq_dists @ weights).argmin()
            selected = np.append(selected, candidates[best])
            sq_dists = new_sq_dists[best]
        return refine_centroids(
            points, np.unique(points[selected], axis=0), 12, weights
        )

    def compute_cost(centroids: np.ndarray) -> float:
        return (
            np.square(points - centroids[find_nearest_centroid(points, centroids)]).sum(
                axis=1
            )
            @ weights
        )

    def apply_best_swap(centroids: np.ndarray) -> np.ndarray:
        sq_dists = (
            sq_norms[:, None]
            - 2 * points @ centroids.T
            + np.einsum("ij,ij->i", centroids, centroids)
        )
        labels, (nearest, second_nearest) = (
            sq_dists.argmin(axis=1),
            np.partition(sq_dists, 1, axis=1)[:, :2].T,
        )
        candidates = np.argsort(-weights * nearest)[: n_init * n_trials]
        swaps = []
        for point_idx, point_sq_dists in zip(candidates, compute_sq_dists(candidates)):
            new_sq_dists = np.minimum(nearest, point_sq_dists)
            removal_costs = np.bincount(
                labels,
                weights * (np.minimum(second_nearest, point_sq_dists) - new_sq_dists),
                len(centroids),
            )
            swaps.append(
                (
                    weights @ new_sq_dists + removal_costs.min(),
                    removal_costs.argmin(),
                    point_idx,
                )
            )
        _, centroid_idx, point_idx = min(swaps)
        return refine_centroids(
            points,
            np.vstack([np.delete(centroids, centroid_idx, axis=0), points[point_idx]]),
            12,
            weights,
        )

    centroids = min((run_kmeans_plus_plus() for _ in range(n_init)), key=compute_cost)
    while len(centroids) > 1 and compute_cost(updated := apply_best_swap(centroids)) < (
        1 - _MIN_IMPROVEMENT
    ) * compute_cost(centroids):
        centroids = updated
    return centroids
