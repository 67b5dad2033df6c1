"""Tests for PCA, 2D projections and clustering, using NumPy as the reference."""

import numpy as np
import pandas as pd
import pytest
from tastemill.operators import latent, pca
from tastemill.operators.clusters import cluster_vectors
from tastemill.queries.dataset import SPLIT_CTE, VALID_RATINGS_CTE, build_dump_cte
from tastemill.queries.descriptions import PICK_GENRE_SQL
from tests.helpers import (
    assert_same_table,
    pairwise_distances,
    compute_pca_coordinates,
    rows,
    run_sql,
    query_vectors,
    make_vectors_df,
)


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_raters(data_dir):
    return (
        run_sql(data_dir, f"WITH {VALID_RATINGS_CTE} FROM raters")
        .to_pandas()
        .set_index("user_id")
    )


def test_pca_is_numerically_stable_with_large_offset(spark):
    points = np.random.default_rng(1).normal(size=(200, 3)) * [3, 2, 1]
    actual = rows(pca.plane(make_vectors_df(spark, points + 1e9).repartition(5)))
    np.testing.assert_allclose(
        np.array(actual)[:, 1:], compute_pca_coordinates(points, 2), atol=1e-5
    )


def test_identical_vectors_have_null_variance_ratios_and_correlation(spark):
    identical_df = make_vectors_df(spark, np.full((3, 2), 0.1))
    assert rows(pca.compute_explained_variance(identical_df)) == [
        (1, 0.0, None, None),
        (2, 0.0, None, None),
    ]
    assert rows(pca.compute_explained_variance(identical_df.limit(1))) == []
    attributes_df = spark.range(3).selectExpr("id", "id * 2 AS size")
    assert rows(
        latent.compute_component_correlations(identical_df, attributes_df, ["size"], 1)
    ) == [("size", 1, 3, None)]


def assert_projection_matches_dump(projection_df, data_dir, entity, attributes_sql):
    _, matrix = query_vectors(
        data_dir, f"WITH {build_dump_cte(entity)} FROM {entity}_dump"
    )
    points = projection_df.toPandas().sort_values(f"{entity}_id")[["x", "y"]]
    np.testing.assert_allclose(points, compute_pca_coordinates(matrix, 2), atol=1e-9)
    sql = f"WITH {SPLIT_CTE}, {build_dump_cte(entity)} SELECT id AS {entity}_id, {attributes_sql}"
    assert_same_table(projection_df.drop("x", "y").toArrow(), run_sql(data_dir, sql))


def compute_neighbor_preservation(vectors, points, k):
    """Return the mean fraction of each vector's k nearest neighbors that are preserved in the 2D projection."""
    original_knn, projected_knn = (
        np.argpartition(pairwise_distances(space, space), k, axis=1)[:, : k + 1]
        for space in (vectors, points)
    )
    return (
        np.mean(
            [
                len(np.intersect1d(*pair)) - 1
                for pair in zip(original_knn, projected_knn)
            ]
        )
        / k
    )


def best_kmeans_cost(points, k):
    rng, costs = np.random.default_rng(3), []
    for _ in range(30):
        centers = points[rng.integers(len(points), size=1)]
        while len(centers) < k:
            squared_distances = pairwise_distances(points, centers).min(axis=1) ** 2
            candidates = rng.choice(
                points, 6, p=squared_distances / squared_distances.sum()
            )
            candidate_costs = np.minimum(
                pairwise_distances(candidates, points) ** 2, squared_distances
            ).sum(axis=1)
            centers = np.vstack([centers, candidates[candidate_costs.argmin()]])
        for _ in range(20):
            labels = pairwise_distances(points, centers).argmin(axis=1)
            centers = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        costs.append((pairwise_distances(points, centers).min(axis=1) ** 2).sum())
    return min(costs)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_recovers_well_separated_clusters_of_unequal_size(spark, seed):
    rng = np.random.default_rng(seed)
    true_labels = np.repeat(np.arange(20), rng.integers(5, 150, 20))
    points = rng.normal(size=(20, 16))[true_labels] + rng.normal(
        0, 0.25, (len(true_labels), 16)
    )
    actual = rows(
        cluster_vectors(make_vectors_df(spark, points), 20, seed), "id", "cluster_id"
    )
    assert [cluster for _, cluster in actual] == (true_labels + 1).tolist()


def test_fewer_distinct_vectors_than_clusters(spark):
    points = np.array([[0.1, 0.2], [0.3, 0.7], [0.9, 0.9]] * 7)
    actual = rows(cluster_vectors(make_vectors_df(spark, points), 5))
    assert actual == [
        pytest.approx((i, i % 3 + 1, 7, 0.0), abs=1e-12) for i in range(21)
    ]
