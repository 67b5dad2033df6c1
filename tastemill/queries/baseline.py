"""Queries that build, tune and evaluate the popularity baseline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.text import concat_ids
from tastemill.operators import evaluation, popularity, tuning
from tastemill.operators.backtest import run_yearly_backtest
from tastemill.operators.biases import fit_biases
from tastemill.operators.profiles import top_movies_by_genre
from tastemill.plans.experiments import tune_baseline
from tastemill.plans.export import write_popularity_export
from tastemill.plans.refresh import refresh_popular
from tastemill.queries.dataset import (
    DELIVERED_RATINGS_CTE,
    GENRES_CTE,
    MEAN_METRICS_SELECT,
    METRICS_CTE,
    SPLIT_CTE,
    VALID_RATINGS_CTE,
    Dataset,
)

_TRIALS_CLAUSE = f"""{SPLIT_CTE},
tops AS (
    SELECT prior, row_number() OVER (PARTITION BY prior ORDER BY score DESC, movie_id) AS pos,
           movie_id, n_ratings, score
    FROM (SELECT *, rating_sum / (n_ratings + prior) AS score
          FROM train_totals, unnest([1, 5, 10, 20, 50, 100]::BIGINT[]) AS priors(prior))
    QUALIFY pos <= 100),
pairs AS (SELECT * FROM truth, (SELECT prior, list(movie_id ORDER BY pos) AS recommended FROM tops GROUP BY prior)),
{METRICS_CTE},
trials AS (SELECT split, prior, count(*) AS n_users, {MEAN_METRICS_SELECT} FROM measured GROUP BY split, prior)"""


def popular_top_100(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 training-set movies by damped mean rating for each candidate damping prior."""
    top_movies_df = popularity.top_movies_by_prior(
        Dataset(spark, data_dir).split.train_totals("movie_id")
    )
    return top_movies_df.select("prior", "pos", "movie_id", "n_ratings", "score")


POPULAR_TOP_100_SQL = f"WITH {_TRIALS_CLAUSE} SELECT * FROM tops"


def baseline_experiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the split, tune the damping prior on validation users, and evaluate the best prior on test users."""
    data = Dataset(spark, data_dir)
    return tune_baseline(spark, data.store_split(), data.new_output())


BASELINE_EXPERIMENT_JOB_SQL = f"""
WITH {_TRIALS_CLAUSE},
tied AS (SELECT prior FROM trials WHERE split = 'val' QUALIFY mean_ap >= max(mean_ap) OVER () - 1e-12)
SELECT * FROM trials WHERE split = 'val' OR prior = (SELECT max(prior) FROM tied)"""


def tune_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation metrics for each candidate prior directly from the ratings, without using the test set."""
    split = Dataset(spark, data_dir).split
    return tuning.prior_trials(split.train_totals("movie_id"), split.val)


TUNE_PRIOR_SQL = (
    f"WITH {_TRIALS_CLAUSE} SELECT * EXCLUDE (split) FROM trials WHERE split = 'val'"
)


def pair_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test user's held-out movies and the global top 100 (prior 10) as comma-separated IDs."""
    pairs_df = _build_test_pairs(Dataset(spark, data_dir))
    id_string_cols = (concat_ids(F.col(name)) for name in ("relevant", "recommended"))
    return pairs_df.select("user_id", *id_string_cols).toDF(
        "user_id", "true_movies", "recommended"
    )


PAIR_GLOBAL_SQL = f"""
WITH {_TRIALS_CLAUSE}
SELECT user_id, array_to_string(relevant, ',') AS true_movies, array_to_string(recommended, ',') AS recommended
FROM pairs WHERE split = 'test' AND prior = 10"""


def ranking_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking metrics for the global top 100 (prior 10) against each test user's three latest ratings."""
    return evaluation.summarize_metrics(
        evaluation.compute_user_metrics(_build_test_pairs(Dataset(spark, data_dir)))
    )


RANKING_REPORT_SQL = f"""
WITH {_TRIALS_CLAUSE} SELECT count(*) AS n_users, {MEAN_METRICS_SELECT} FROM measured WHERE split = 'test' AND prior = 10"""


def popularity_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each training-set movie's rating totals and damped mean to CSV, then read the export back."""
    data = Dataset(spark, data_dir)
    return write_popularity_export(data.split, data.new_output()).select(
        "movie_id", "n_ratings", "rating_sum", "popularity"
    )


POPULARITY_EXPORT_SQL = f"WITH {SPLIT_CTE} SELECT * FROM train_totals"


def popular_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 movies per genre over all valid ratings, for cold-start users with only a favorite genre."""
    data = Dataset(spark, data_dir)
    top_movies_df = top_movies_by_genre(data.movie_totals, data.movies)
    return top_movies_df.select(
        "genre", "pos", "movie_id", "title", "n_ratings", "score"
    )


POPULAR_BY_GENRE_SQL = f"""
WITH {VALID_RATINGS_CTE}, {GENRES_CTE}
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY score DESC, movie_id) AS pos,
       movie_id, title, n_ratings, score
FROM rated JOIN movie_genres USING (movie_id) QUALIFY pos <= 100"""


def popular_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 movies as of each delivery day, using stored totals instead of rescanning the history."""
    data = Dataset(spark, data_dir)
    return refresh_popular(
        spark, data.path("movie_ratings"), data.path("rating_lines"), data.new_output()
    )


POPULAR_DAILY_REFRESH_SQL = f"""
WITH {VALID_RATINGS_CTE}, {DELIVERED_RATINGS_CTE},
known AS (
    SELECT regexp_extract(file_name, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AS since, movie_id, rating
    FROM delivered WHERE since <> '' UNION ALL SELECT '', movie_id, rating FROM valid),
to_date AS (
    SELECT delivery_day, movie_id, count(*) AS n_ratings, sum(rating) / (count(*) + 100) AS score
    FROM (SELECT DISTINCT since AS delivery_day FROM known WHERE since <> '') JOIN known ON since <= delivery_day
    GROUP BY delivery_day, movie_id)
SELECT delivery_day, row_number() OVER (PARTITION BY delivery_day ORDER BY score DESC, movie_id) AS pos,
       movie_id, n_ratings, score
FROM to_date QUALIFY pos <= 100"""


def popularity_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the baseline by year, building each year's recommendations from earlier years only."""
    return run_yearly_backtest(Dataset(spark, data_dir).ratings)


POPULARITY_BACKTEST_SQL = f"""
WITH {VALID_RATINGS_CTE},
dated AS (
    SELECT *, year(make_timestamp(ts * 1000000)) AS rating_year FROM valid WHERE ts BETWEEN 0 AND 253402300799),
past AS (
    SELECT y.rating_year, movie_id, sum(rating) / (count(*) + 100) AS score
    FROM (SELECT DISTINCT rating_year FROM dated) y JOIN dated d ON d.rating_year < y.rating_year GROUP BY ALL),
pairs AS (
    SELECT * FROM (SELECT rating_year, list(DISTINCT movie_id) AS relevant FROM dated GROUP BY rating_year, user_id)
    JOIN (SELECT rating_year, list(movie_id ORDER BY score DESC, movie_id)[:100] AS recommended
          FROM past GROUP BY rating_year) USING (rating_year)),
{METRICS_CTE}
SELECT rating_year, count(*) AS n_users, {MEAN_METRICS_SELECT} FROM measured GROUP BY rating_year"""


def bias_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit damped user and movie biases around the global mean, to rank movies while controlling for user bias."""
    return fit_biases(Dataset(spark, data_dir).ratings)


_BIAS_SWEEP = """
movies_{this} AS MATERIALIZED (
    SELECT movie_id, count(*) AS n, sum(residual - bias) / (count(*) + 10) AS bias
    FROM centered JOIN users_{last} USING (user_id) GROUP BY movie_id),
users_{this} AS MATERIALIZED (
    SELECT user_id, count(*) AS n, sum(residual - bias) / (count(*) + 10) AS bias
    FROM centered JOIN movies_{this} USING (movie_id) GROUP BY user_id)"""

BIAS_BASELINE_SQL = f"""
WITH {VALID_RATINGS_CTE},
centered AS MATERIALIZED (SELECT user_id, movie_id, rating - avg(rating) OVER () AS residual FROM valid),
users_0 AS (SELECT user_id, 0 AS bias FROM raters),
{",".join(_BIAS_SWEEP.format(last=iteration, this=iteration + 1) for iteration in range(10))}
SELECT 'user' AS side, user_id AS id, n AS n_ratings, bias FROM users_10
UNION ALL SELECT 'movie', * FROM movies_10"""


def _build_test_pairs(data: Dataset) -> DataFrame:
    top_movies_df = popularity.top_movies(data.split.train_totals("movie_id"), prior=10)
    return evaluation.attach_shared_list(
        evaluation.build_ground_truth(data.split.test), top_movies_df
    )
