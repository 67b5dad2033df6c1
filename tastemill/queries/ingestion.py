"""Queries that ingest CSV deliveries and text dumps, upsert them into stored tables, and audit data quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.operators import audits
from tastemill.operators.model import explode_factors
from tastemill.plans import ingest, refresh
from tastemill.queries.dataset import (
    DELIVERED_RATINGS_CTE,
    DIMENSIONS,
    SERVED_LISTS_CTE,
    VALID_RATINGS_CTE,
    Dataset,
    build_csv_cte,
    build_dump_cte,
)
from tastemill.sources.deliveries import RATINGS_CSV_FORMAT
from tastemill.sources.lines import read_lines


def ratings_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw rating lines into a typed table, skipping repeated headers and malformed lines."""
    data = Dataset(spark, data_dir)
    return ingest.ingest_ratings(spark, data.path("rating_lines"), data.new_output())


RATINGS_CSV_INGEST_SQL = f"WITH {DELIVERED_RATINGS_CTE} SELECT line_id, user_id, movie_id, rating, ts FROM delivered"


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the blank, header, malformed, accepted and duplicate lines in each ratings file."""
    lines = read_lines(spark, Dataset(spark, data_dir).path("rating_lines"))
    return audits.summarize_ingested_files(RATINGS_CSV_FORMAT.parse(lines))


DELIVERY_AUDIT_SQL = f"""
WITH {DELIVERED_RATINGS_CTE},
arrivals AS (
    SELECT line_id, ts, row_number() OVER (PARTITION BY user_id, movie_id, rating, ts ORDER BY line_id) AS nth
    FROM delivered),
classed AS (
    SELECT file_name, ts, nth,
           CASE WHEN trim(record, ' ') = '' THEN 'blank' WHEN record = 'userId,movieId,rating,timestamp' THEN 'header'
                WHEN len(fields) <> 4 THEN 'shape' WHEN nth IS NULL THEN 'value' END AS flaw
    FROM records LEFT JOIN arrivals USING (line_id))
SELECT file_name, count(*) AS n_lines, count(*) FILTER (flaw = 'blank') AS n_blank,
       count(*) FILTER (flaw = 'header') AS n_header, count(*) FILTER (flaw = 'shape') AS n_bad_shape,
       count(*) FILTER (flaw = 'value') AS n_bad_value, count(nth) AS n_accepted,
       count(*) FILTER (nth > 1) AS n_repeated, min(ts) AS min_ts, max(ts) AS max_ts
FROM classed GROUP BY file_name"""


def tags_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw tag lines into a typed table, removing CSV quoting without normalizing the text."""
    data = Dataset(spark, data_dir)
    return ingest.ingest_tags(spark, data.path("tag_lines"), data.new_output())


TAGS_CSV_INGEST_SQL = f"""
WITH {build_csv_cte("tag_lines")}
SELECT line_id, numbers[1] AS user_id, numbers[2] AS movie_id, nullif(fields[3], '') AS tag, numbers[4] AS ts
FROM records WHERE len(fields) = 4 AND user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL"""


def catalog_csv_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and updated movies into a copy of the catalog."""
    data = Dataset(spark, data_dir)
    return ingest.merge_catalog(
        spark, data.path("movies"), data.path("movie_lines"), data.new_output()
    )


CATALOG_CSV_MERGE_SQL = f"""
WITH {build_csv_cte("movie_lines")},
sent AS (
    SELECT numbers[1] AS movie_id, nullif(fields[2], '') AS title, nullif(fields[3], '') AS genres
    FROM records WHERE len(fields) = 3 AND movie_id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY numbers[1]))
SELECT coalesce(s.movie_id, m.movie_id) AS movie_id, if(s.movie_id IS NULL, m.title, s.title) AS title,
       if(s.movie_id IS NULL, m.genres, s.genres) AS genres,
       CASE WHEN m.movie_id IS NULL THEN 'inserted' WHEN s.movie_id IS NULL THEN 'kept'
            WHEN s.title IS DISTINCT FROM m.title OR s.genres IS DISTINCT FROM m.genres THEN 'updated'
            ELSE 'kept' END AS change_type
FROM movies m FULL JOIN sent s ON s.movie_id = m.movie_id"""


def ratings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming ratings into the history, keeping the latest rating per user and movie."""
    data = Dataset(spark, data_dir)
    return refresh.upsert_ratings(
        spark, data.path("movie_ratings"), data.path("rating_lines"), data.new_output()
    )


RATINGS_UPSERT_SQL = f"""
WITH {VALID_RATINGS_CTE}, {DELIVERED_RATINGS_CTE},
earlier AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC) = 1),
winners AS (
    SELECT * FROM (FROM earlier UNION ALL BY NAME FROM delivered)
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, line_id DESC NULLS LAST) = 1)
SELECT user_id, movie_id, w.rating, w.ts,
       CASE WHEN e.ts IS NULL THEN 'inserted' WHEN e.ts = w.ts AND e.rating = w.rating THEN 'kept'
            ELSE 'updated' END AS change_type
FROM winners w LEFT JOIN earlier e USING (user_id, movie_id)"""


def factor_dump_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the user and movie vector dumps into typed tables and return one row per vector element."""
    data = Dataset(spark, data_dir)
    dump_paths = data.path("user_factor_lines"), data.path("movie_factor_lines")
    return explode_factors(
        ingest.import_vectors(spark, *dump_paths, data.new_output(), DIMENSIONS)
    )


FACTOR_DUMP_IMPORT_SQL = f"""
WITH {build_dump_cte("user")}, {build_dump_cte("movie")}
SELECT side, id, generate_subscripts(features, 1) AS dim, unnest(features) AS factor_value
FROM (SELECT 'user' AS side, * FROM user_dump UNION ALL SELECT 'movie', * FROM movie_dump)"""


def prediction_dump_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the recommendation list dump into a typed table and return one row per list position."""
    data = Dataset(spark, data_dir)
    recommendations = ingest.import_lists(
        spark, data.path("prediction_lines"), data.new_output()
    )
    exploded = recommendations.select(
        "user_id", F.posexplode("recommended").alias("pos", "movie_id")
    )
    return exploded.withColumn("pos", (F.col("pos") + 1).cast("long"))


PREDICTION_DUMP_IMPORT_SQL = f"WITH {SERVED_LISTS_CTE} SELECT * FROM slots"


def ratings_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls, out-of-range values, duplicates and unknown movies in the rating history."""
    data = Dataset(spark, data_dir)
    return audits.audit_rating_quality(data.raw_ratings, data.movies)


RATINGS_QUALITY_REPORT_SQL = f"""
WITH {VALID_RATINGS_CTE},
counts AS (
    SELECT count(*) AS "all", count(*) - count(user_id) AS null_user_id,
           count(*) - count(movie_id) AS null_movie_id, count(*) - count(rating) AS null_rating,
           count(*) - count(ts) AS null_ts, count(*) FILTER (rating NOT BETWEEN 0.5 AND 5) AS off_scale,
           count(*) - count(DISTINCT (user_id, movie_id, rating, ts)) AS exact_repeat,
           count(user_id || ':' || movie_id) - count(DISTINCT user_id || ':' || movie_id) AS repeated_pair,
           count(movie_id) FILTER (movie_id NOT IN (SELECT movie_id FROM movies)) AS unknown_movie,
           (SELECT count(*) FROM valid) AS "valid"
    FROM movie_ratings)
SELECT check_name, n_rows, n_rows / nullif(max(n_rows) OVER (), 0) AS share
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME check_name VALUE n_rows)"""
