"""Recommendation and export queries based on the saved model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.text import concat_ids
from tastemill.operators.corating import find_corating_neighbors, recommend_by_corating
from tastemill.operators.model import (
    recommend_users_for_movies,
    recommend,
    recommend_approximate,
)
from tastemill.operators.skew import skew_aware_join
from tastemill.plans import export
from tastemill.queries.dataset import SCORES_CTE, SPLIT_CTE, VALID_RATINGS_CTE, Dataset
from tastemill.workspace import materialize_as_parquet

# Ranks each movie's neighbors by the Jaccard similarity of their raters. Requires a preceding CTE named "watched".
_CORATING_CLAUSE = """
audience AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS size FROM (SELECT DISTINCT user_id, movie_id FROM watched)),
shared AS (
    SELECT a.movie_id, b.movie_id AS neighbor_id, count(*) AS n_common,
           count(*) / (a.size + b.size - count(*)) AS similarity
    FROM audience a JOIN audience b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id, a.size, b.size),
corated AS (
    SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, neighbor_id) AS pos,
           neighbor_id, n_common, similarity
    FROM shared)"""


def recommend_top_100(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 movies from the full catalog for each user in the model, including already rated ones."""
    return recommend(Dataset(spark, data_dir).model)


RECOMMEND_TOP_100_SQL = f"WITH {SCORES_CTE} SELECT user_id, pos, movie_id, score FROM rankings WHERE pos <= 100"


def recommend_top_100_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ``recommend_top_100`` by scoring each user against a small candidate set."""
    return recommend_approximate(Dataset(spark, data_dir).model)


def recommend_unseen_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the serving lists: 100 unrated movies per user, falling back to popularity for cold-start users."""
    data = Dataset(spark, data_dir)
    return export.export_serving_lists(
        spark, data.path("movie_ratings"), data_dir, data.new_output()
    )


RECOMMEND_UNSEEN_WITH_FALLBACK_SQL = f"""
WITH {VALID_RATINGS_CTE}, {SCORES_CTE},
offers AS (
    SELECT *, 'model' AS origin FROM scores
    UNION ALL SELECT user_id, movie_id, score, 'popular' FROM raters ANTI JOIN user_vectors USING (user_id), rated)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS pos,
       movie_id, score, origin
FROM offers ANTI JOIN valid USING (user_id, movie_id) QUALIFY pos <= 100"""


def movie_audience_top_20(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each movie, return the 20 highest-scoring users who have not rated it."""
    data = Dataset(spark, data_dir)
    return recommend_users_for_movies(data.model, data.ratings, 20)


MOVIE_AUDIENCE_TOP_20_SQL = f"""
WITH {VALID_RATINGS_CTE}, {SCORES_CTE}
SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY score DESC, user_id) AS pos, user_id, score
FROM scores ANTI JOIN valid USING (user_id, movie_id) QUALIFY pos <= 20"""


def movie_corating_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's 20 nearest neighbors by the Jaccard similarity of their raters. Needs no trained model."""
    return find_corating_neighbors(Dataset(spark, data_dir).ratings, 20)


MOVIE_CORATING_NEIGHBORS_SQL = f"""
WITH {VALID_RATINGS_CTE}, watched AS (FROM valid), {_CORATING_CLAUSE} SELECT * FROM corated WHERE pos <= 20"""


def corating_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build top-100 item-based baseline lists for test users from the 50 co-rating neighbors of each rated movie."""
    split = Dataset(spark, data_dir).split
    train_pairs = materialize_as_parquet(
        split.train_totals("user_id", "movie_id").select("user_id", "movie_id")
    )
    test_user_history = skew_aware_join(
        train_pairs, split.test.select("user_id").distinct(), "user_id", how="semi"
    )
    return recommend_by_corating(
        test_user_history, find_corating_neighbors(train_pairs, 50), 100
    )


CORATING_RECOMMEND_SQL = f"""
WITH {SPLIT_CTE}, watched AS (FROM train), {_CORATING_CLAUSE},
voted AS (
    SELECT user_id, neighbor_id AS movie_id, sum(floor(similarity * 1e9)) / 1e9 AS score
    FROM audience JOIN corated USING (movie_id) JOIN truth USING (user_id)
    WHERE split = 'test' AND pos <= 50 GROUP BY user_id, neighbor_id)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS pos, movie_id, score
FROM voted ANTI JOIN train USING (user_id, movie_id) QUALIFY pos <= 100"""


def model_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the saved model and return each test user's ground truth and top-500 list as comma-separated IDs."""
    data = Dataset(spark, data_dir)
    return export.export_model(
        spark, data.store_split(), data_dir, data.new_output()
    ).select(
        "user_id",
        concat_ids(F.col("relevant")).alias("true_movies"),
        concat_ids(F.col("recommended")).alias("recommended"),
        F.size(F.array_intersect("recommended", "relevant"))
        .cast("long")
        .alias("n_hits"),
    )


MODEL_EXPORT_JOB_SQL = f"""
WITH {SPLIT_CTE}, {SCORES_CTE}
SELECT user_id, array_to_string(relevant, ',') AS true_movies,
       string_agg(movie_id, ',' ORDER BY pos) AS recommended,
       count(*) FILTER (list_contains(relevant, movie_id)) AS n_hits
FROM truth JOIN rankings USING (user_id) WHERE split = 'test' AND pos <= 500 GROUP BY user_id, relevant"""


def factor_sample_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export 10% of the movie vectors and 1% of the user vectors as text, and return the written lines."""
    lines = export.export_samples(
        spark, data_dir, Dataset(spark, data_dir).new_output()
    )
    return lines.select(
        "side",
        F.regexp_extract("line", r"id=(-?[0-9]+)", 1).cast("long").alias("id"),
        "line",
    )
