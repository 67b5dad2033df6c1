"""K-means clustering for vector tables.

MLlib's ``KMeans`` does not accept initial centroids, and its own initialization often merges two distinct groups
into one cluster. Centroids are instead initialized from candidates sampled from all rows, weighted by squared
distance (k-means||, Bahmani et al., 2012), then refined by Lloyd iterations until almost no assignments change.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.centers import (
    compute_cluster_sums,
    centroids_from_sums,
    init_centroids,
)
from tastemill.functions.closeness import find_nearest_centroid
from tastemill.functions.draws import DEFAULT_SEED, uniform_hash
from tastemill.functions.vectors import euclidean_distance, to_matrix
from tastemill.operators.blocks import sum_batch_summaries
from tastemill.workspace import materialize, materialize_with_metrics

_SAMPLES_PER_CLUSTER = 20
_SAMPLING_ROUNDS = 4
_MAX_ITERATIONS = 300
_CONVERGENCE_THRESHOLD = 0.995


def cluster_vectors(vectors: DataFrame, k: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Return ``id, cluster_id, cluster_size, distance``, where ``distance`` is measured to the cluster mean.

    There are exactly ``k`` clusters unless there are fewer distinct vectors. They are numbered from 1 in order
    of their lowest id.
    """
    if k < 1:
        raise ValueError("There must be at least one cluster.")
    centers = _fit_centroids(vectors, k, seed)

    @F.arrow_udf("long")
    def assign_cluster(features: pa.Array) -> pa.Array:
        return pa.array(find_nearest_centroid(to_matrix(features), centers))

    labelled = vectors.select(
        "id", "features", assign_cluster("features").alias("label")
    )
    # K-means can leave clusters empty. Reseed each with the vector farthest from its mean, plus its duplicates.
    for new_label in range(k, 2 * k):
        members, n_clusters, any_splittable = _with_cluster_stats(labelled)
        if n_clusters == k or not any_splittable:
            break
        outlier = (
            members.filter("mixed")
            .orderBy(F.desc("distance"), "id")
            .select("features")
            .limit(1)
            .scalar()
        )
        updated_label = F.when(F.col("features") == outlier, new_label).otherwise(
            F.col("label")
        )
        labelled = materialize(labelled.withColumn("label", updated_label))
    return members.select("id", "cluster_id", "cluster_size", "distance")


def _fit_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """Fit centroids, iterating until nearly every vector is closest to the mean of its own cluster."""
    n_vectors = vectors.count()
    if not n_vectors:
        return np.zeros((0, 0))
    centers = init_centroids(
        *_sample_candidate_centroids(
            vectors, n_vectors, _SAMPLES_PER_CLUSTER * k, seed
        ),
        k,
        seed,
    )
    means = centers
    for iteration in range(_MAX_ITERATIONS):
        sums = sum_batch_summaries(
            vectors,
            partial(_reassign_clusters, centers, means),
            (len(means), means.shape[1] + 2),
        )
        if iteration and sums[:, -1].sum() >= _CONVERGENCE_THRESHOLD * n_vectors:
            return centers
        centers = means[sums[:, 0] > 0]
        means = centroids_from_sums(sums[:, :-1])
    raise RuntimeError(f"The clusters have not settled after {_MAX_ITERATIONS} passes.")


def _sample_candidate_centroids(
    vectors: DataFrame, n_vectors: int, n_samples: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate centroids covering the whole table, including small outlying groups, and their row counts."""
    candidates = to_matrix(
        vectors.orderBy(uniform_hash(F.col("id"), seed, "cluster"))
        .limit(n_samples)
        .toArrow()["features"]
    )

    def min_squared_distance(features: pa.Array) -> pa.Array:
        batch = to_matrix(features)
        return pa.array(
            np.square(batch - candidates[find_nearest_centroid(batch, candidates)]).sum(
                axis=1
            ),
            pa.float64(),
        )

    for round_index in range(_SAMPLING_ROUNDS):
        sampling_key = F.try_divide(
            -F.log1p(-uniform_hash(F.col("id"), seed, f"cluster {round_index}")), "gap"
        )
        distances = vectors.withColumn(
            "gap", F.arrow_udf(min_squared_distance, "double")("features")
        )
        sample = (
            distances.orderBy(sampling_key.asc_nulls_last(), "id")
            .limit(n_samples)
            .toArrow()
        )
        candidates = np.unique(
            np.vstack([candidates, to_matrix(sample["features"])]), axis=0
        )
    sums = sum_batch_summaries(
        vectors,
        lambda batch: compute_cluster_sums(
            batch, find_nearest_centroid(batch, candidates), len(candidates)
        ),
        (len(candidates), candidates.shape[1] + 1),
    )
    return centroids_from_sums(sums), sums[sums[:, 0] > 0, 0]


def _reassign_clusters(
    centers: np.ndarray, means: np.ndarray, batch: np.ndarray
) -> np.ndarray:
    """Return ``compute_cluster_sums`` by nearest mean, with an extra column counting unchanged assignments."""
    labels = find_nearest_centroid(batch, means)
    n_unchanged = np.bincount(
        labels[labels == find_nearest_centroid(batch, centers)], minlength=len(means)
    )
    return np.column_stack(
        [compute_cluster_sums(batch, labels, len(means)), n_unchanged]
    )


def _with_cluster_stats(labelled: DataFrame) -> tuple[DataFrame, int, bool]:
    """Broadcast-join per-cluster statistics (at most ``k`` rows) onto the vectors.

    Also returns the number of clusters and whether any cluster contains more than one distinct vector.
    """
    features_hash = F.xxhash64("features")
    clusters = labelled.groupBy("label").agg(
        F.count("*").alias("cluster_size"),
        F.min("id").alias("lowest_id"),
        vector_to_array(Summarizer.mean(array_to_vector("features"))).alias("mean"),
        (F.min(features_hash) != F.max(features_hash)).alias("mixed"),
    )
    clusters, stats = materialize_with_metrics(
        clusters, lowest_ids=F.collect_list("lowest_id"), mixed=F.max("mixed")
    )
    sorted_ids = F.lit(sorted(stats["lowest_ids"])).cast("array<long>")
    clusters = clusters.withColumn(
        "cluster_id", F.array_position(sorted_ids, F.col("lowest_id"))
    )
    members = labelled.join(F.broadcast(clusters), "label")
    members = members.withColumn(
        "distance", euclidean_distance(F.col("features"), F.col("mean"))
    )
    return members, len(stats["lowest_ids"]), bool(stats["mixed"])
