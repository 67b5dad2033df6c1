"""Queries for cohort assignment, the train/validation/test split, and split audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.text import concat_ids
from tastemill.operators import audits, evaluation
from tastemill.operators.cohorts import SplitConfig, assign_cohorts
from tastemill.operators.holdout import rank_by_recency
from tastemill.plans.split import split_ratings
from tastemill.queries.dataset import SPLIT_CTE, VALID_RATINGS_CTE, Dataset


def split_by_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the default split, which holds out the three latest ratings of high-activity users only."""
    data = Dataset(spark, data_dir)
    return split_ratings(spark, data.path("movie_ratings"), data.new_output()).drop(
        "cohort"
    )


SPLIT_BY_ACTIVITY_JOB_SQL = f"WITH {SPLIT_CTE} SELECT * FROM labelled"


def cohorts_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign all users, regardless of rating count, to cohorts of exactly 60%, 20% and the remainder."""
    return assign_cohorts(
        Dataset(spark, data_dir).ratings, SplitConfig("random")
    ).select("user_id", "cohort")


COHORTS_RANDOM_SQL = f"""
WITH {VALID_RATINGS_CTE},
shuffled AS (
    SELECT user_id, count(*) OVER () AS n, row_number() OVER (ORDER BY md5('42:' || user_id)) AS place FROM raters)
SELECT user_id, CASE WHEN place <= 3 * n // 5 THEN 'train'
                     WHEN place <= 3 * n // 5 + n // 5 THEN 'val' ELSE 'test' END AS cohort
FROM shuffled"""


def split_random_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a split based on ``cohorts_random``. Users with few ratings may end up with no training rows."""
    data = Dataset(spark, data_dir)
    return split_ratings(
        spark, data.path("movie_ratings"), data.new_output(), mode="random"
    )


SPLIT_RANDOM_JOB_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT ranked.*, cohort, if(recency_rank <= 3, cohort, 'train') AS split
FROM ranked JOIN ({COHORTS_RANDOM_SQL}) USING (user_id)"""


def user_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's rating count, holdout eligibility and cohort in the default split."""
    return assign_cohorts(Dataset(spark, data_dir).ratings)


USER_COHORTS_SQL = f"WITH {SPLIT_CTE} SELECT * FROM cohorts"


def recency_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each user's valid ratings by recency, starting at 1 for the latest."""
    return rank_by_recency(Dataset(spark, data_dir).ratings)


RECENCY_RANK_SQL = f"WITH {VALID_RATINGS_CTE} SELECT * FROM ranked"


def holdout_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation and test rows of the default split without ranking the full history."""
    return Dataset(spark, data_dir).split.held_out


HOLDOUT_ROWS_SQL = f"WITH {SPLIT_CTE} SELECT * FROM labelled WHERE split <> 'train'"


def truth_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each validation and test user's distinct ground-truth movies as comma-separated IDs."""
    ground_truth = evaluation.build_ground_truth(
        Dataset(spark, data_dir).split.held_out, "split"
    )
    return ground_truth.select(
        "user_id", "split", concat_ids(F.col("relevant")).alias("true_movies")
    )


TRUTH_LISTS_SQL = f"""
WITH {SPLIT_CTE} SELECT user_id, split, array_to_string(relevant, ',') AS true_movies FROM truth"""


def split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each split's size and count held-out ratings of cold-start movies or of user-movie pairs in train."""
    return audits.summarize_splits(Dataset(spark, data_dir).split)


SPLIT_AUDIT_SQL = f"""
WITH {SPLIT_CTE}
SELECT split, count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       avg(rating) AS mean_rating, count(*) - count(n_ratings) AS n_cold_rows, count(seen) AS n_seen_rows
FROM labelled LEFT JOIN train_totals USING (movie_id)
LEFT JOIN (SELECT DISTINCT user_id, movie_id, true AS seen FROM train) USING (user_id, movie_id)
GROUP BY split"""


def holdout_time_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training rows newer than each held-out rating, to measure temporal leakage from per-user cutoffs."""
    return audits.measure_time_leakage(Dataset(spark, data_dir).split)


HOLDOUT_TIME_LEAKAGE_SQL = f"""
WITH {SPLIT_CTE}
SELECT user_id, recency_rank, split, movie_id,
       (SELECT count(*) FROM train t WHERE t.movie_id = h.movie_id) AS n_movie_train,
       (SELECT count(*) FROM train t WHERE t.movie_id = h.movie_id AND t.ts > h.ts) AS n_movie_later,
       (SELECT count(*) FROM train t WHERE t.ts > h.ts) AS n_all_later
FROM labelled h WHERE split <> 'train'"""
