"""Tests for exact and approximate vector search, using brute-force search as the reference."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.recommendation import ALS

from tastemill.functions.closeness import (
    SimilarityMetric,
    find_top_k_candidates,
    count_higher_ranked,
    compute_paired_scores,
)
from tastemill.operators.matching import find_nearest_neighbors, find_top_matches
from tastemill.operators.model import recommend
from tastemill.operators.tiles import TilingPlan
from tastemill.queries import recommendations
from tastemill.sources.models import load_model
from tests.helpers import pairwise_distances, make_ratings_df, rows, make_vectors_df

# Sample from a small set of values so that ties and duplicate vectors are common.
MATRIX_STRATEGY = st.lists(
    st.tuples(*[st.sampled_from([-1.0, 0.0, 0.5, 2.0])] * 2), min_size=1, max_size=12
).map(np.array)
HYPOTHESIS_SETTINGS = settings(
    deadline=None, database=None, derandomize=True, max_examples=300
)


@HYPOTHESIS_SETTINGS
@given(
    MATRIX_STRATEGY,
    MATRIX_STRATEGY,
    st.integers(1, 14),
    st.sampled_from(SimilarityMetric),
    st.randoms(use_true_random=False),
)
def test_top_k_search_matches_brute_force(queries, candidates, k, metric, rng):
    pairs = [
        (row, column)
        for row in range(len(queries))
        for column in range(len(candidates))
    ]
    excluded_pairs = rng.sample(pairs, rng.randint(0, len(pairs)))
    lengths, columns, values = find_top_k_candidates(
        queries, candidates, k, metric, np.array(excluded_pairs, int).reshape(-1, 2).T
    )
    metric_fn = np.dot if metric is SimilarityMetric.SCORE else math.dist
    expected = []
    for row, query in enumerate(queries):
        eligible = [
            (metric_fn(query, candidate), i)
            for i, candidate in enumerate(candidates)
            if (row, i) not in excluded_pairs
        ]
        expected.append(
            sorted(eligible, key=lambda entry: (metric.sign * entry[0], entry[1]))[:k]
        )
    assert lengths.tolist() == [len(top_k) for top_k in expected]
    assert columns.tolist() == [column for top_k in expected for _, column in top_k]
    assert values.tolist() == pytest.approx(
        [value for top_k in expected for value, _ in top_k]
    )


def test_identical_vectors_tie_regardless_of_position():
    rng = np.random.default_rng(2)
    queries = rng.normal(size=(37, 64))
    candidates = np.tile(rng.normal(size=(3, 64)), (67, 1))
    _, columns, _ = find_top_k_candidates(
        queries, candidates, 201, SimilarityMetric.SCORE, np.zeros((2, 0), int)
    )
    ranking = columns.reshape(37, 201)
    assert (np.diff(ranking.reshape(37, 3, 67)) == 3).all()
    targets = ranking[:, 100]
    scores = compute_paired_scores(queries, candidates[targets])
    assert (
        count_higher_ranked(queries, scores, targets, candidates, np.arange(201)) == 100
    ).all()


def test_nearest_neighbors_are_exact_with_large_offset(spark, any_limits):
    points = 1e8 + np.array([[0.0], [1.0], [3.0], [7.0], [7.0]])
    actual = rows(find_nearest_neighbors(make_vectors_df(spark, points), 2))
    assert actual[0] == (0, [1, 2], [1.0, 3.0]) and actual[3] == (3, [4, 2], [0.0, 4.0])


def test_query_with_all_candidates_excluded_returns_empty_list(spark, cramped):
    queries_df = make_vectors_df(spark, np.ones((2, 64)))
    candidates_df = make_vectors_df(spark, np.ones((100, 64)))
    excluded_df = spark.range(500).selectExpr("0L AS id", "id AS match")
    result_df = find_top_matches(
        queries_df, candidates_df, 2, SimilarityMetric.SCORE, barred=excluded_df
    )
    assert rows(result_df) == [(0, [], []), (1, [0, 1], [64.0, 64.0])]


def test_multi_stage_replication_joins_each_pair_exactly_once(spark):
    tiling = TilingPlan(down=1100, across=33, partitions=4)
    vectors_df = make_vectors_df(spark, np.ones((40, 1)))
    queries_df = tiling.place_queries(tiling.on_one_grid(vectors_df))
    candidates_df = tiling.place_candidates(tiling.on_one_grid(vectors_df))
    assert (queries_df.count(), candidates_df.count()) == (40 * 33, 40 * 1100)
    assert rows(queries_df.join(candidates_df, "block"), "id", "match") == [
        (a, b) for a in range(40) for b in range(40)
    ]


def test_rejects_mismatched_vector_dimensions(spark):
    with pytest.raises(ValueError, match="equally long"):
        find_top_matches(
            make_vectors_df(spark, np.ones((2, 3))),
            make_vectors_df(spark, np.ones((2, 4))),
            1,
            SimilarityMetric.SCORE,
        )


def test_loaded_mllib_model_reproduces_mllib_recommendations(spark, out):
    rng = np.random.default_rng(3)
    ratings = [
        (user, movie, float(rng.integers(1, 6)), 0)
        for user in range(12)
        for movie in range(20)
    ]
    als_model = ALS(
        rank=3, maxIter=2, seed=1, userCol="user_id", itemCol="movie_id"
    ).fit(make_ratings_df(spark, ratings))
    als_model.save(out)
    users_df = spark.createDataFrame([(3,), (3,), (5,), (99,)], "user_id long")
    expected_df = als_model.recommendForUserSubset(users_df, 5).selectExpr(
        "user_id", "posexplode(recommendations.movie_id)"
    )
    result_df = recommend(load_model(spark, out), 5, users_df)
    assert rows(result_df, "user_id", result_df["pos"] - 1, "movie_id") == rows(
        expected_df
    )


def validate_and_compute_recall(results, query_ids, match_ids, costs, k, sign):
    """Assert that long-format results have k sorted, correctly scored matches per query, and return recall@k."""
    results = np.array(rows(results), object).reshape(len(query_ids), k, 4)
    assert (results[..., 0] == query_ids[:, None]).all() and (
        results[..., 1] == np.arange(1, k + 1)
    ).all()
    match_costs = np.take_along_axis(
        costs, np.searchsorted(match_ids, results[..., 2].astype(np.int64)), axis=1
    )
    np.testing.assert_allclose(
        sign * results[..., 3].astype(float), match_costs, atol=1e-6
    )
    for entries in results:
        sort_keys = [(sign * value, match) for _, _, match, value in entries]
        assert sort_keys == sorted(set(sort_keys))
    return (match_costs <= np.sort(costs, axis=1)[:, k - 1, None] + 1e-6).mean()


def pairwise_distances_excluding_self(points):
    return pairwise_distances(points, points) + np.diag(np.full(len(points), np.inf))
