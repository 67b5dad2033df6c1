"""Test ranking metrics against MLlib and approximate estimators against exact results."""

import numpy as np
import pytest
from pyspark.ml.evaluation import RankingEvaluator
from pyspark.sql import functions as F

from tastemill.operators import evaluation, sketches
from tastemill.operators.bootstrap import bootstrap_means
from tastemill.queries import descriptions, metrics
from tastemill.queries.dataset import GENRES_CTE, VALID_RATINGS_CTE
from tastemill.sources.tables import MOVIES_SCHEMA
from tests.helpers import assert_same_table, rows, run_sql

PAIRS_SCHEMA = "recommended array<long>, relevant array<long>"


@pytest.mark.parametrize(
    ("recommended", "relevant", "expected"),
    [
        ([1, 2, 3, 4, 5], [1, 3, 9], (0.555556, 0.666667, 0.703918)),
        ([1, 2, 3, 4, 5], [5], (0.2, 0, 0)),
        ([1], [1, 2, 3], (0.333333, 0.333333, 0.469279)),
        ([1, 2, 3], [1, 2, 3, 4, 5], (0.6, 1, 1)),
        ([1, 2, 3], [2, 2], (0.5, 0.333333, 0.63093)),
        ([1, 1, 2], [1], (2.0, 0.666667, 1.63093)),
        ([1, 2, 3], [], (0, 0, 0)),
        ([], [1], (0, 0, 0)),
    ],
)
def test_ranking_metrics_for_single_user(spark, recommended, relevant, expected):
    metrics_df = evaluation.compute_user_metrics(
        spark.createDataFrame([(recommended, relevant)], PAIRS_SCHEMA), k=3
    )
    assert rows(metrics_df, *evaluation.metric_names(3)) == [
        pytest.approx(expected, abs=1e-6)
    ]


def test_mean_metrics_match_mllib(spark):
    rng = np.random.default_rng(1)
    lists = [
        [
            rng.integers(30, size=rng.integers(0, max_len)).tolist()
            for max_len in (25, 14)
        ]
        for _ in range(300)
    ]
    pairs = spark.createDataFrame(lists, PAIRS_SCHEMA)
    mllib_df = pairs.select(
        *(F.col(name).cast("array<double>") for name in pairs.columns)
    ).toDF("prediction", "label")
    metric_names = "meanAveragePrecision", "precisionAtK", "ndcgAtK"
    expected = [
        RankingEvaluator(metricName=name, k=10).evaluate(mllib_df)
        for name in metric_names
    ]
    assert rows(
        evaluation.summarize_metrics(evaluation.compute_user_metrics(pairs, 10), k=10)
    ) == [pytest.approx((300, *expected))]


def assert_matches_reference_bootstrap(interval, values):
    resampled_means = (
        np.random.default_rng(0).choice(values, (20_000, len(values))).mean(axis=1)
    )
    std_error = values.std() / np.sqrt(len(values))
    assert (interval["n_users"], interval["mean_value"]) == (
        len(values),
        pytest.approx(values.mean()),
    )
    bounds = interval["lower_bound"], interval["upper_bound"]
    assert bounds == pytest.approx(
        tuple(np.percentile(resampled_means, [2.5, 97.5])), abs=0.3 * std_error + 1e-12
    )


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_bootstrap_intervals_match_numpy_resampling(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    user_metrics = run_sql(data_dir, metrics.USER_RANKING_METRICS_SQL)
    intervals = metrics.metric_bootstrap_intervals(spark, data_dir).collect()
    assert {row["metric"] for row in intervals} == set(evaluation.metric_names())
    for interval in intervals:
        assert_matches_reference_bootstrap(
            interval, np.sort(user_metrics[interval["metric"]].to_numpy())
        )


def test_difference_intervals_contain_mean_difference(spark, odd_dir):
    means = (
        run_sql(odd_dir, metrics.RECOMMENDER_COMPARISON_SQL)
        .to_pandas()
        .set_index("recommender")
    )
    diffs = (means.loc["model"] - means.loc["popular"]).rename({"mean_ap": "ap"})
    intervals = metrics.recommender_difference_intervals(spark, odd_dir).collect()
    assert len(intervals) == 3
    for metric, n_users, mean, lower, upper in intervals:
        assert (
            n_users == means["n_users"]["model"]
            and lower < mean < upper
            and mean == pytest.approx(diffs[metric])
        )


def test_bootstrap_with_many_strata_is_order_independent(spark):
    df = spark.range(1200).select(
        F.exp(F.col("id") % 900 / 200).alias("skewed"), F.lit(0.25).alias("constant")
    )
    constant, skewed = bootstrap_means(df, df.columns).orderBy("metric").collect()
    assert_matches_reference_bootstrap(skewed, df.toPandas()["skewed"].to_numpy())
    assert (constant["lower_bound"], constant["upper_bound"]) == (0.25, 0.25)
    repartitioned = (
        bootstrap_means(df.repartition(3, "skewed"), df.columns)
        .where("metric = 'skewed'")
        .first()
    )
    assert repartitioned[3:] == skewed[3:]


def test_audience_estimates_are_exact_at_low_cardinality(spark, odd_dir):
    exact_sql = f"""
    WITH {VALID_RATINGS_CTE}, {GENRES_CTE}
    SELECT grain, label, count(*) AS n_ratings, count(DISTINCT user_id) AS approx_users FROM (
        SELECT 'movie' AS grain, movie_id::VARCHAR AS label, user_id FROM valid
        UNION ALL SELECT 'genre', genre, user_id FROM valid JOIN movie_genres USING (movie_id)
        UNION ALL SELECT 'all', 'all', user_id FROM valid) GROUP BY ALL"""
    assert_same_table(
        descriptions.audience_size_approx(spark, odd_dir).toArrow(),
        run_sql(odd_dir, exact_sql),
    )


def test_large_audience_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    ratings = spark.range(300_000).select(
        F.col("id").alias("user_id"), (F.col("id") % 3).alias("movie_id")
    )
    movies = spark.createDataFrame(
        [(0, None, "Drama"), (1, None, "Drama|War")], MOVIES_SCHEMA
    )
    estimates = rows(
        sketches.estimate_audience_sizes(ratings, movies), "label", "approx_users"
    )
    exact = {
        "0": 100_000,
        "1": 100_000,
        "2": 100_000,
        "War": 100_000,
        "Drama": 200_000,
        "all": 300_000,
    }
    assert dict(estimates) == pytest.approx(exact, rel=0.03)
    duplicated = ratings.union(ratings).repartition(3, "user_id")
    assert (
        rows(
            sketches.estimate_audience_sizes(duplicated, movies),
            "label",
            "approx_users",
        )
        == estimates
    )


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_approx_quantiles_are_observed_values_within_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sources = {
        "ratings_per_user": "n_ratings FROM raters",
        "ratings_per_movie": "n_ratings FROM rated",
        "rating_ts": "ts FROM valid",
    }
    exact = {
        name: np.sort(
            run_sql(data_dir, f"WITH {VALID_RATINGS_CTE} SELECT {sources[name]}")[0]
        )
        for name in sources
    }
    estimates = descriptions.activity_quantiles_approx(spark, data_dir).collect()
    assert len(estimates) == 21
    for name, pct, n, estimate in estimates:
        ranks = np.flatnonzero(exact[name] == estimate) + 1
        assert (
            n == len(exact[name])
            and np.abs(ranks - n * pct / 100).min() <= 0.001 * n + 1
        )
