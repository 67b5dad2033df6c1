"""Queries that run a streaming job over all available input files and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from tastemill.operators.model import explode_factors
from tastemill.queries.dataset import (
    DELIVERED_RATINGS_CTE,
    SERVED_LISTS_CTE,
    VALID_RATINGS_CTE,
    Dataset,
)
from tastemill.streaming.ingest import follow_deliveries
from tastemill.streaming.monitoring import follow_hit_rate
from tastemill.streaming.popular import follow_monthly_popular, follow_popular
from tastemill.streaming.users import follow_latest_ratings, follow_newcomers


def stream_ratings_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and deduplicate incoming ratings."""
    data = Dataset(spark, data_dir)
    return follow_deliveries(spark, data.path("rating_lines"), data.new_output())


STREAM_RATINGS_INGEST_SQL = f"WITH {DELIVERED_RATINGS_CTE} SELECT DISTINCT user_id, movie_id, rating, ts FROM delivered"


def stream_popular_top_100(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 movies by damped mean rating over all ratings processed so far."""
    data = Dataset(spark, data_dir)
    return follow_popular(spark, data.path("movie_ratings"), data.new_output())


STREAM_POPULAR_TOP_100_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT row_number() OVER (ORDER BY score DESC, movie_id) AS pos, * FROM rated QUALIFY pos <= 100"""


def stream_monthly_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most popular movies per event-time month, updated for late-arriving ratings."""
    data = Dataset(spark, data_dir)
    return follow_monthly_popular(spark, data.path("movie_ratings"), data.new_output())


STREAM_MONTHLY_POPULAR_SQL = f"""
WITH {VALID_RATINGS_CTE},
monthly AS (
    SELECT strftime(make_timestamp(ts * 1000000), '%Y-%m') AS rating_month, movie_id, count(*) AS n_ratings,
           sum(rating) / (count(*) + 10) AS score
    FROM valid WHERE ts BETWEEN 0 AND 253402300799 GROUP BY ALL)
SELECT rating_month, row_number() OVER (PARTITION BY rating_month ORDER BY score DESC, movie_id) AS pos,
       movie_id, n_ratings, score
FROM monthly QUALIFY pos <= 10"""


def stream_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's three latest ratings (the streaming holdout set), regardless of arrival order."""
    data = Dataset(spark, data_dir)
    return follow_latest_ratings(spark, data.path("movie_ratings"), data.new_output())


STREAM_LATEST_RATINGS_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT user_id, recency_rank, movie_id, rating, ts, n_ratings
FROM ranked JOIN raters USING (user_id) WHERE recency_rank <= 3"""


def stream_list_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily hit rate of incoming ratings against the top 50 movies in each user's served list."""
    data = Dataset(spark, data_dir)
    return follow_hit_rate(
        spark,
        data.path("rating_lines"),
        data.path("prediction_lines"),
        data.new_output(),
    )


STREAM_LIST_HIT_RATE_SQL = f"""
WITH {DELIVERED_RATINGS_CTE}, {SERVED_LISTS_CTE}
SELECT ts // 86400 AS epoch_day, count(*) AS n_ratings, count(recommended) AS n_listed,
       count(*) FILTER (list_contains(recommended[:50], movie_id)) AS n_hit_50,
       n_hit_50 / nullif(n_listed, 0) AS hit_rate
FROM delivered LEFT JOIN served USING (user_id) GROUP BY epoch_day"""


def stream_newcomer_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally fit vectors for users missing from the saved model and return one row per vector element."""
    data = Dataset(spark, data_dir)
    vectors = follow_newcomers(
        spark, data.path("rating_lines"), data_dir, data.new_output()
    )
    return explode_factors(vectors).select(
        "user_id", "dim", "factor_value", "n_ratings"
    )
