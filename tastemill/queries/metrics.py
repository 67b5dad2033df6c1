"""Evaluation metrics for the saved model and the served recommendation lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.operators import audits, evaluation, outcomes
from tastemill.operators.bootstrap import bootstrap_means
from tastemill.operators.model import compute_full_ranks, recommend_as_lists
from tastemill.operators.popularity import top_movies
from tastemill.queries.dataset import (
    MEAN_METRICS_SELECT,
    METRICS_CTE,
    OUTCOMES_CTE,
    SCORES_CTE,
    SPLIT_CTE,
    VALID_RATINGS_CTE,
    Dataset,
)


def saved_model_ranking_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the saved model's MAP, precision, NDCG and number of unscored users on validation and test."""
    data = Dataset(spark, data_dir)
    held_out = data.split.held_out
    recommendations = recommend_as_lists(data.model, users=held_out)
    return evaluation.ranking_report(
        evaluation.build_ground_truth(held_out, "split"), recommendations, "split"
    )


SAVED_MODEL_RANKING_REPORT_SQL = f"""
WITH {SPLIT_CTE}, {SCORES_CTE}, pairs AS (FROM truth JOIN model_lists USING (user_id)), {METRICS_CTE}
SELECT split, count(ap) AS n_users, count(*) - count(ap) AS n_dropped, {MEAN_METRICS_SELECT}
FROM truth LEFT JOIN measured USING (split, user_id) GROUP BY split"""


def recommender_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the saved model with the popularity baseline on the test users that both can serve."""
    return evaluation.compare_recommenders(
        _compare_model_to_baseline(Dataset(spark, data_dir))
    )


RECOMMENDER_COMPARISON_SQL = f"""
WITH {SPLIT_CTE}, {SCORES_CTE},
entrants(recommender) AS (VALUES ('popular'), ('model')),
popular AS (SELECT list(movie_id ORDER BY popularity DESC, movie_id)[:100] FROM train_totals),
pairs AS (
    SELECT recommender, user_id, relevant, if(recommender = 'model', recommended, (FROM popular)) AS recommended
    FROM truth JOIN model_lists USING (user_id), entrants WHERE split = 'test'),
{METRICS_CTE},
duels AS (SELECT *, ap - min(ap) OVER (PARTITION BY user_id) > 1e-12 AS won FROM measured)
SELECT recommender, count(user_id) AS n_users, {MEAN_METRICS_SELECT}, count(*) FILTER (won) AS n_wins
FROM entrants LEFT JOIN duels USING (recommender) GROUP BY recommender"""


def holdout_full_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test movie's rank in the saved model's full ranking, to show how far misses are from the cutoff."""
    data = Dataset(spark, data_dir)
    return compute_full_ranks(data.model, data.split.test)


HOLDOUT_FULL_RANK_SQL = f"""
WITH {SPLIT_CTE}, {SCORES_CTE}
SELECT user_id, movie_id, score, pos AS full_rank, pos / (SELECT count(*) FROM movie_vectors) AS rank_share
FROM (SELECT DISTINCT user_id, movie_id FROM labelled WHERE split = 'test')
LEFT JOIN rankings USING (user_id, movie_id)"""


def rating_prediction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's MAE and RMSE over the full rating history, grouped by rating value."""
    data = Dataset(spark, data_dir)
    return audits.compute_error_by_rating(data.model, data.ratings)


RATING_PREDICTION_ERROR_SQL = f"""
WITH {VALID_RATINGS_CTE}, {SCORES_CTE}
SELECT rating, count(*) AS n_rows, count(score) AS n_scored, avg(score) AS mean_prediction,
       avg(abs(score - rating)) AS mae, sqrt(avg((score - rating) ** 2)) AS rmse
FROM valid LEFT JOIN scores USING (user_id, movie_id) GROUP BY rating"""


def user_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average precision, precision and NDCG of each user's served list against their latest ratings."""
    metrics = evaluation.compute_user_metrics(Dataset(spark, data_dir).served_pairs)
    return metrics.select(
        "user_id",
        "n_truth",
        F.size("hits").cast("long").alias("n_hits"),
        *evaluation.metric_names(),
    )


USER_RANKING_METRICS_SQL = f"""
WITH {OUTCOMES_CTE}, {METRICS_CTE}
SELECT user_id, n_truth, len(hits) AS n_hits, ap, precision_at_100, ndcg_at_100 FROM measured"""


def metrics_at_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, NDCG and hit rate of the served lists at each cutoff k, to choose a list length."""
    return evaluation.metrics_at_cutoffs(Dataset(spark, data_dir).served_pairs)


METRICS_AT_CUTOFFS_SQL = f"""
WITH {OUTCOMES_CTE}, {METRICS_CTE},
cutoffs AS (SELECT unnest([1, 5, 10, 20, 50, 100, 200]::BIGINT[]) AS k),
shortened AS (SELECT *, [p FOR p IN hits IF p <= k] AS early FROM found, cutoffs)
SELECT k, count(user_id) AS n_users, avg(len(early) / k) AS precision_at_k,
       avg(len(list_distinct([recommended[p] FOR p IN early])) / n_truth) AS recall_at_k,
       avg(coalesce(list_sum([1 / log2(p + 1) FOR p IN early]), 0 * n_truth)
           / list_sum([1 / log2(p + 2) FOR p IN range(least(n_truth, k))])) AS ndcg_at_k,
       avg(sign(len(early))) AS hit_rate
FROM cutoffs LEFT JOIN shortened USING (k) GROUP BY k"""


def metrics_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking metrics for the served lists, bucketed by each user's rating count."""
    data = Dataset(spark, data_dir)
    return outcomes.compute_metrics_by_activity(data.served_pairs, data.ratings)


METRICS_BY_ACTIVITY_SQL = f"""
WITH {OUTCOMES_CTE}, {METRICS_CTE}
SELECT (2 ** floor(log2(n_ratings + 0.5)))::BIGINT AS band_start, count(*) AS n_users,
       count(hits[1]) AS n_users_hit, {MEAN_METRICS_SELECT}
FROM measured JOIN raters USING (user_id) GROUP BY band_start"""


def metric_bootstrap_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% confidence intervals for the served lists' mean metrics, to quantify sampling noise."""
    return bootstrap_means(
        evaluation.compute_user_metrics(Dataset(spark, data_dir).served_pairs),
        evaluation.metric_names(),
    )


def recommender_difference_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% confidence intervals for the saved model's gain over popularity, paired by test user."""
    differences = evaluation.metric_differences(
        _compare_model_to_baseline(Dataset(spark, data_dir))
    )
    return bootstrap_means(differences, differences.columns)


def _compare_model_to_baseline(data: Dataset) -> DataFrame:
    test = data.split.test
    baseline = top_movies(data.split.train_totals("movie_id"))
    return evaluation.evaluate_against_baseline(
        evaluation.build_ground_truth(test),
        recommend_as_lists(data.model, users=test),
        baseline,
    )
