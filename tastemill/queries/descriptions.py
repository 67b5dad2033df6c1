"""Descriptive statistics for users, movies, genres and tags."""

from pyspark.sql import DataFrame, SparkSession

from tastemill.operators import audits, profiles, sketches, tags
from tastemill.queries.dataset import (
    GENRES_CTE,
    SPLIT_CTE,
    VALID_RATINGS_CTE,
    Dataset,
    build_dump_cte,
    build_min_max_scale_sql,
)


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's activity and mean rating, both raw and min-max scaled across all users."""
    return profiles.profile_users(Dataset(spark, data_dir).raw_ratings)


USER_PROFILES_SQL = f"""
WITH {VALID_RATINGS_CTE},
everyone AS (SELECT user_id, count(*) AS n_rows FROM movie_ratings WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT user_id, n_rows, coalesce(n_ratings, 0) AS n_ratings, mean_rating, log_activity,
       {build_min_max_scale_sql("mean_rating")} AS mean_scaled, {build_min_max_scale_sql("log_activity")} AS activity_scaled
FROM everyone LEFT JOIN raters USING (user_id)"""


def movie_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title, genres, training-set popularity and tag count of each movie in the saved model."""
    data = Dataset(spark, data_dir)
    return profiles.movie_attributes(
        data.model.movies, data.movies, data.split.train_totals("movie_id"), data.tags
    )


MOVIE_ATTRIBUTES_SQL = f"""
WITH {SPLIT_CTE}
SELECT movie_id, title, genres, coalesce(n_ratings, 0) AS n_ratings, popularity,
       {build_min_max_scale_sql("popularity")} AS popularity_scaled,
       (SELECT count(tag) FROM movie_tags t WHERE t.movie_id = v.movie_id) AS n_tags
FROM movie_vectors v LEFT JOIN movies USING (movie_id) LEFT JOIN train_totals USING (movie_id)"""


def split_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the catalog's ``genres`` column into one trimmed, deduplicated row per movie and genre."""
    return profiles.movie_genres(Dataset(spark, data_dir).movies).drop("title")


SPLIT_GENRES_SQL = f"WITH {GENRES_CTE} SELECT movie_id, genre FROM movie_genres"


def pick_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one genre per movie, uniformly and deterministically, for coloring an embedding plot."""
    return profiles.pick_genres(Dataset(spark, data_dir).movies)


PICK_GENRE_SQL = f"""
WITH {GENRES_CTE},
choices AS (
    SELECT movie_id, list(genre ORDER BY place) AS names,
           ('0x' || left(md5('genre:42:' || movie_id), 12))::BIGINT / 16 ** 12 AS draw
    FROM movie_genres GROUP BY movie_id)
SELECT movie_id, names[floor(draw * len(names))::BIGINT + 1] AS genre FROM movies LEFT JOIN choices USING (movie_id)"""


def distinct_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the legend for ``pick_genre``: each sampled genre, its movie count, and the distinct genre count."""
    return profiles.genre_legend(pick_genre(spark, data_dir))


DISTINCT_GENRES_SQL = f"""
SELECT genre, count(*) AS n_movies, count(*) OVER () AS n_genres
FROM ({PICK_GENRE_SQL}) WHERE genre IS NOT NULL GROUP BY genre"""


def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movies and ratings per genre, and how many of those movies are in the saved model and the vector dump."""
    data = Dataset(spark, data_dir)
    return profiles.genre_counts(
        data.movies,
        data.movie_totals,
        n_modeled=data.model.movies,
        n_dumped=data.dumped_vectors("movie"),
    )


GENRE_COUNTS_SQL = f"""
WITH {VALID_RATINGS_CTE}, {GENRES_CTE}, {build_dump_cte("movie")}
SELECT genre, count(*) AS n_movies,
       count(*) FILTER (movie_id IN (SELECT movie_id FROM movie_vectors)) AS n_modeled,
       count(*) FILTER (movie_id IN (SELECT id FROM movie_dump)) AS n_dumped,
       coalesce(sum(n_ratings), 0)::BIGINT AS n_ratings
FROM movie_genres LEFT JOIN rated USING (movie_id) GROUP BY genre"""


def movie_tag_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each movie's tags into a single string for term frequency analysis."""
    return tags.build_tag_text(Dataset(spark, data_dir).tags)


MOVIE_TAG_TEXT_SQL = """
SELECT movie_id, count(*) AS n_tags, count(DISTINCT tag) AS n_distinct_tags,
       string_agg(tag, ' ' ORDER BY tag) AS tag_text
FROM movie_tags WHERE movie_id IS NOT NULL AND tag IS NOT NULL GROUP BY movie_id"""


def movie_tag_text_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``movie_tag_text`` in chunks of 200 tags, for movies with too many tags to fit in a single value."""
    return tags.build_tag_text_parts(Dataset(spark, data_dir).tags, 200)


MOVIE_TAG_TEXT_PARTS_SQL = """
SELECT movie_id, part, count(*) AS n_tags, string_agg(tag, ' ' ORDER BY tag) AS tag_text
FROM (SELECT movie_id, tag, (row_number() OVER (PARTITION BY movie_id ORDER BY tag) - 1) // 200 + 1 AS part
      FROM movie_tags WHERE movie_id IS NOT NULL AND tag IS NOT NULL)
GROUP BY movie_id, part"""


def model_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users and movies that have ratings but cannot be scored by the saved model, and vectors with no ratings."""
    data = Dataset(spark, data_dir)
    return audits.measure_model_coverage(data.model, data.ratings)


MODEL_COVERAGE_AUDIT_SQL = f"""
WITH {VALID_RATINGS_CTE},
ids AS (
    SELECT 'user' AS side, features, n_ratings FROM raters FULL JOIN user_vectors USING (user_id)
    UNION ALL SELECT 'movie', features, n_ratings FROM rated FULL JOIN movie_vectors USING (movie_id))
SELECT side, CASE WHEN features IS NULL THEN 'no_vector'
                  WHEN list_min(features) = 0 AND list_max(features) = 0 THEN 'zero_vector'
                  WHEN n_ratings IS NULL THEN 'unrated' ELSE 'covered' END AS status,
       count(*) AS n_ids, coalesce(sum(n_ratings), 0)::BIGINT AS n_ratings
FROM ids GROUP BY ALL"""


def audience_size_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user counts per movie, per genre and across all ratings."""
    data = Dataset(spark, data_dir)
    return sketches.estimate_audience_sizes(data.ratings, data.movies)


def activity_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of ratings per user, ratings per movie and rating timestamps, to help choose thresholds."""
    return sketches.estimate_activity_quantiles(Dataset(spark, data_dir).ratings)
