"""Error analysis and catalog exposure metrics for the served recommendations."""

from pyspark.sql import DataFrame, SparkSession

from tastemill.operators import exposure, outcomes, tags
from tastemill.operators.model import recommend_as_lists
from tastemill.plans.diagnosis import analyze_errors
from tastemill.queries.dataset import (
    GENRES_CTE,
    OUTCOMES_CTE,
    SCORES_CTE,
    SERVED_LISTS_CTE,
    Dataset,
)
from tastemill.workspace import materialize

_TERMS_CLAUSE = r"""
terms AS (
    SELECT * FROM (
        SELECT movie_id, lower(unnest(regexp_extract_all(tag, '[\p{L}\p{Nd}'']+'))) AS term FROM movie_tags)
    WHERE term NOT IN ('a', 'an', 'and', 'for', 'in', 'is', 'it', 'of', 'on', 'the', 'to', 'with'))"""


def hit_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's most recently rated movies that appear in their top 50 recommendations."""
    return outcomes.get_hits(Dataset(spark, data_dir).served_pairs)


HIT_MOVIES_SQL = f"WITH {OUTCOMES_CTE} SELECT * FROM hit"


def missed_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently rated movies of users whose full recommendation list contains none of them."""
    return outcomes.get_misses(Dataset(spark, data_dir).served_pairs)


MISSED_MOVIES_SQL = f"WITH {OUTCOMES_CTE} SELECT * FROM missed"


def error_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tag term frequencies for hit and missed movies, with weights for a word cloud."""
    data = Dataset(spark, data_dir)
    input_paths = (
        data.path("prediction_lines"),
        data.path("movie_ratings"),
        data.path("movie_tags"),
    )
    return analyze_errors(spark, *input_paths, data.new_output(), latest=3)


ERROR_ANALYSIS_JOB_SQL = f"""
WITH {OUTCOMES_CTE}, {_TERMS_CLAUSE}
SELECT outcome, term, count(*) AS n, count(*) / max(count(*)) OVER (PARTITION BY outcome) AS weight
FROM (SELECT 'hit' AS outcome, movie_id FROM hit UNION ALL SELECT 'missed', movie_id FROM missed)
JOIN terms USING (movie_id) GROUP BY outcome, term"""


def missed_head_tag_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tag term frequencies for the first 50 misses, as a quick spot check."""
    data = Dataset(spark, data_dir)
    return tags.compute_term_frequencies(
        data.tags, missed=outcomes.get_misses(data.served_pairs, first=50)
    ).drop("outcome")


MISSED_HEAD_TAG_TERMS_SQL = f"""
WITH {OUTCOMES_CTE}, {_TERMS_CLAUSE}
SELECT term, count(*) AS n, count(*) / max(count(*)) OVER () AS weight
FROM (FROM missed ORDER BY user_id, movie_id LIMIT 50) JOIN terms USING (movie_id) GROUP BY term"""


def tag_outcome_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift of each untokenized tag for hit movies relative to missed movies."""
    data = Dataset(spark, data_dir)
    return tags.compute_tag_lift(
        data.tags,
        outcomes.get_hits(data.served_pairs),
        outcomes.get_misses(data.served_pairs),
    )


TAG_OUTCOME_CONTRAST_SQL = f"""
WITH {OUTCOMES_CTE},
sides AS (
    SELECT lower(trim(tag, ' ')) AS tag, count(pos) AS n_hit, count(*) - count(pos) AS n_missed
    FROM (FROM hit UNION ALL BY NAME FROM missed) JOIN movie_tags USING (movie_id)
    WHERE trim(tag, ' ') <> '' GROUP BY 1)
SELECT *, ((n_hit + 1) / sum(n_hit + 1) OVER ()) / ((n_missed + 1) / sum(n_missed + 1) OVER ()) AS lift FROM sides"""


def hit_rate_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hit rate of the served recommendations per genre."""
    data = Dataset(spark, data_dir)
    return outcomes.compute_hit_rate_by_genre(data.served_pairs, data.movies)


HIT_RATE_BY_GENRE_SQL = f"""
WITH {OUTCOMES_CTE}, {GENRES_CTE}
SELECT genre, count(*) AS n_pairs, count(*) FILTER (pos <= 50) AS n_hit_50, count(pos) AS n_hit_any,
       n_hit_50 / n_pairs AS hit_rate
FROM outcomes JOIN movie_genres USING (movie_id) GROUP BY genre"""


def hit_rate_by_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure popularity bias by counting recommendations, relevant movies and hits per popularity decile."""
    data = Dataset(spark, data_dir)
    return outcomes.compute_hit_rate_by_popularity(data.served_pairs, data.movie_totals)


HIT_RATE_BY_POPULARITY_SQL = f"""
WITH {OUTCOMES_CTE},
deciles AS (
    SELECT movie_id, 10 * (row_number() OVER (ORDER BY score DESC, movie_id) - 1) // count(*) OVER () + 1 AS decile
    FROM rated),
facts AS (
    SELECT movie_id, 'movie' AS kind FROM rated
    UNION ALL SELECT movie_id, 'slot' FROM slots SEMI JOIN outcomes USING (user_id) WHERE pos <= 50
    UNION ALL SELECT movie_id, 'pair' FROM outcomes
    UNION ALL SELECT movie_id, 'hit' FROM hit)
SELECT decile, count(*) FILTER (kind = 'movie') AS n_movies, count(*) FILTER (kind = 'slot') AS n_slots,
       count(*) FILTER (kind = 'pair') AS n_pairs, count(*) FILTER (kind = 'hit') AS n_hit_50,
       n_hit_50 / nullif(n_pairs, 0) AS hit_rate
FROM deciles JOIN facts USING (movie_id) GROUP BY decile"""


def catalog_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's exposure count and rank, including movies never served and IDs missing from the catalog."""
    data = Dataset(spark, data_dir)
    return exposure.compute_movie_exposure(data.served_lists, data.movies)


CATALOG_EXPOSURE_SQL = f"""
WITH {SERVED_LISTS_CTE}
SELECT movie_id, movie_id IN (SELECT movie_id FROM movies) AS in_catalog, count(pos) AS n_users,
       count(*) FILTER (pos <= 50) AS n_users_top_50, min(pos) AS best_pos, avg(pos) AS mean_pos
FROM movies FULL JOIN (SELECT movie_id, min(pos) AS pos FROM slots GROUP BY user_id, movie_id) USING (movie_id)
GROUP BY movie_id"""


def list_diversity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize recommendation diversity: catalog coverage, Gini coefficient and mean overlap between users."""
    data = Dataset(spark, data_dir)
    return exposure.compute_list_diversity(data.served_lists, data.movies)


LIST_DIVERSITY_SUMMARY_SQL = f"""
WITH {SERVED_LISTS_CTE},
shown AS (SELECT count(DISTINCT user_id) AS c FROM movies LEFT JOIN slots USING (movie_id) GROUP BY movie_id),
sums AS (
    SELECT count(*) AS m, count(*) FILTER (c > 0) AS listed, sum(c) AS total,
           coalesce(sum(c * (c - 1)), 0) AS shared, (SELECT count(*) FROM served) AS n_users,
           (SELECT sum(abs(a.c - b.c)) FROM shown a, shown b) AS gaps
    FROM shown)
SELECT n_users, listed AS n_movies_listed, listed / nullif(m, 0) AS coverage,
       gaps / nullif(2 * m * total, 0) AS gini, shared / nullif(n_users * (n_users - 1), 0) AS mean_shared
FROM sums"""


def list_overlap_between_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each user's top 100 served recommendations with the top 100 from the saved model."""
    data = Dataset(spark, data_dir)
    served_df = materialize(data.served_lists)
    return exposure.compute_list_changes(
        served_df, recommend_as_lists(data.model, 100, users=served_df), 100
    )


LIST_OVERLAP_BETWEEN_MODELS_SQL = f"""
WITH {SERVED_LISTS_CTE}, {SCORES_CTE}
SELECT user_id, len(list_intersect(s.recommended[:100], m.recommended)) AS n_kept,
       len(m.recommended) - n_kept AS n_added, len(list_distinct(s.recommended[:100])) - n_kept AS n_removed,
       n_kept / (n_kept + n_added + n_removed) AS jaccard,
       coalesce(s.recommended[1] = m.recommended[1], false) AS same_first
FROM served s JOIN model_lists m USING (user_id)"""
