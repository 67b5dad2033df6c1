"""Source tables of a data directory and the derived views shared across queries, as DataFrames and SQL CTEs."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tastemill.operators.holdout import Split, draw_split, filter_valid_ratings
from tastemill.operators.model import FactorModel
from tastemill.operators.outcomes import join_latest_ratings
from tastemill.operators.popularity import aggregate_ratings
from tastemill.plans.split import split_ratings
from tastemill.sources import dumps, tables
from tastemill.sources.lines import read_lines
from tastemill.sources.models import load_model
from tastemill.workspace import new_scratch_path

# Dimensionality of the factor vectors in a data directory's dumps.
DIMENSIONS = 64


@dataclass(frozen=True)
class Dataset:
    """A directory with one ``<table>.parquet`` per table. Its two vector tables can also be loaded as a saved model."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def new_output(self) -> str:
        """Return a new path in the shared scratch directory, for queries that run a job that writes output."""
        return new_scratch_path(self.spark, "output")

    def store_split(self) -> str:
        """Run the default split job and return its output path."""
        output_path = self.new_output()
        split_ratings(self.spark, self.path("movie_ratings"), output_path)
        return output_path

    def dumped_vectors(self, side: str) -> DataFrame:
        lines_df = read_lines(self.spark, self.path(f"{side}_factor_lines"))
        return dumps.latest_vectors(dumps.parse_vectors(lines_df, DIMENSIONS))

    @cached_property
    def raw_ratings(self) -> DataFrame:
        return tables.read_ratings(self.spark, self.path("movie_ratings"))

    @cached_property
    def ratings(self) -> DataFrame:
        """The valid ratings."""
        return filter_valid_ratings(self.raw_ratings)

    @cached_property
    def movie_totals(self) -> DataFrame:
        """Rating totals per movie over all valid ratings, not just the training set."""
        return aggregate_ratings(self.ratings, "movie_id")

    @cached_property
    def split(self) -> Split:
        """The default train/validation/test split, computed without writing the split files."""
        return draw_split(self.ratings)

    @cached_property
    def movies(self) -> DataFrame:
        return tables.read_movies(self.spark, self.path("movies"))

    @cached_property
    def tags(self) -> DataFrame:
        return tables.read_tags(self.spark, self.path("movie_tags"))

    @cached_property
    def model(self) -> FactorModel:
        return load_model(self.spark, self.folder)

    @cached_property
    def served_lists(self) -> DataFrame:
        return dumps.latest_lists(
            dumps.parse_lists(read_lines(self.spark, self.path("prediction_lines")))
        )

    @cached_property
    def served_pairs(self) -> DataFrame:
        """Served recommendation lists joined with the movies from each user's three latest ratings."""
        return join_latest_ratings(self.served_lists, self.ratings)


VALID_RATINGS_CTE = """
valid AS (
    SELECT user_id, movie_id, rating, ts FROM movie_ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL AND rating BETWEEN 0.5 AND 5),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, movie_id, rating DESC) AS recency_rank
    FROM valid),
raters AS (
    SELECT user_id, count(*) AS n_ratings, avg(rating) AS mean_rating, log10(count(*)) AS log_activity
    FROM valid GROUP BY user_id),
rated AS (
    SELECT movie_id, count(*) AS n_ratings, sum(rating) / (count(*) + 100) AS score FROM valid GROUP BY movie_id)"""

SPLIT_CTE = f"""{VALID_RATINGS_CTE},
shuffled AS (
    SELECT user_id, n_ratings, n_ratings > 4 AS frequent, count(*) OVER () // 5 AS fifth,
           row_number() OVER (PARTITION BY n_ratings > 4 ORDER BY md5('42:' || user_id)) AS place
    FROM raters),
cohorts AS (
    SELECT user_id, n_ratings, frequent,
           CASE WHEN frequent AND place <= fifth THEN 'val'
                WHEN frequent AND place <= 2 * fifth THEN 'test' ELSE 'train' END AS cohort
    FROM shuffled),
labelled AS (
    SELECT ranked.*, if(recency_rank <= 3, cohort, 'train') AS split FROM ranked JOIN cohorts USING (user_id)),
train AS (SELECT * FROM labelled WHERE split = 'train'),
train_totals AS (
    SELECT movie_id, count(*) AS n_ratings, sum(rating) AS rating_sum,
           sum(rating) / (count(*) + 100) AS popularity
    FROM train GROUP BY movie_id),
truth AS (
    SELECT split, user_id, list_sort(list(DISTINCT movie_id)) AS relevant
    FROM labelled WHERE split <> 'train' GROUP BY split, user_id)"""

GENRES_CTE = """
genre_pieces AS (
    SELECT movie_id, title, trim(unnest(string_split(genres, '|')), ' ') AS genre,
           generate_subscripts(string_split(genres, '|'), 1) AS place
    FROM movies),
movie_genres AS (
    SELECT movie_id, title, genre, min(place) AS place FROM genre_pieces WHERE genre <> '' GROUP BY ALL)"""

SCORES_CTE = """
scores AS (
    SELECT user_id, movie_id, list_dot_product(u.features::DOUBLE[], m.features::DOUBLE[]) AS score
    FROM user_vectors u, movie_vectors m),
rankings AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS pos FROM scores),
model_lists AS (
    SELECT user_id, list(movie_id ORDER BY pos) AS recommended FROM rankings WHERE pos <= 100 GROUP BY user_id)"""

SERVED_LISTS_CTE = r"""
printed_lists AS (
    SELECT line_id, [TRY_CAST(digits AS BIGINT) FOR digits IN regexp_extract_all(line, '[0-9]+')] AS ids
    FROM prediction_lines
    WHERE regexp_full_match(line, 'Row\(userId=[0-9]+, movieId=\[([0-9]+(, [0-9]+)*)?\]\)')),
served AS (
    SELECT ids[1] AS user_id, arg_max(ids[2:], line_id) AS recommended
    FROM printed_lists WHERE list_count(ids) = len(ids) GROUP BY ids[1]),
slots AS (
    SELECT user_id, generate_subscripts(recommended, 1) AS pos, unnest(recommended) AS movie_id FROM served)"""

OUTCOMES_CTE = f"""{VALID_RATINGS_CTE}, {SERVED_LISTS_CTE},
outcomes AS (
    SELECT DISTINCT user_id, movie_id, list_position(recommended, movie_id)::BIGINT AS pos,
           len(recommended) AS list_length
    FROM ranked JOIN served USING (user_id) WHERE recency_rank <= 3),
hit AS (SELECT user_id, movie_id, pos FROM outcomes WHERE pos <= 50),
missed AS (
    SELECT user_id, movie_id, list_length FROM outcomes QUALIFY count(pos) OVER (PARTITION BY user_id) = 0),
pairs AS (
    SELECT * FROM (SELECT user_id, list(movie_id) AS relevant FROM outcomes GROUP BY user_id)
    JOIN served USING (user_id))"""

# Computes ranking metrics. Requires a CTE named "pairs" with list columns "relevant" and "recommended".
METRICS_CTE = """
found AS (
    SELECT *, len(relevant) AS n_truth,
           [p FOR p IN range(1, len(recommended) + 1) IF list_contains(relevant, recommended[p])] AS hits
    FROM pairs),
measured AS (
    SELECT *, coalesce(list_sum([j / hits[j] FOR j IN range(1, len(hits) + 1)]), 0) / n_truth AS ap,
           len([p FOR p IN hits IF p <= 100]) / 100 AS precision_at_100,
           coalesce(list_sum([1 / log2(p + 1) FOR p IN hits IF p <= 100]), 0)
               / list_sum([1 / log2(p + 2) FOR p IN range(least(n_truth, 100))]) AS ndcg_at_100
    FROM found)"""

MEAN_METRICS_SELECT = "avg(ap) AS mean_ap, avg(precision_at_100) AS precision_at_100, avg(ndcg_at_100) AS ndcg_at_100"


def build_csv_cte(table: str) -> str:
    """Build the ``records`` CTE, which parses the lines of ``table`` into unquoted ``fields`` and integer ``numbers``."""
    field_pattern = '"(?:[^"]|"")*"|[^,"]*'
    return f"""
bare AS (SELECT *, if(ends_with(line, chr(13)), left(line, -1), line) AS record FROM {table}),
cut AS (
    SELECT *, if(regexp_full_match(record, '({field_pattern})(,({field_pattern}))*'),
                 [if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)
                  FOR f IN regexp_extract_all(record || ',', '({field_pattern}),', 1)], []) AS fields
    FROM bare),
records AS (
    SELECT *, [if(regexp_full_match(f, '[0-9]+'), TRY_CAST(f AS BIGINT), NULL) FOR f IN fields] AS numbers
    FROM cut)"""


DELIVERED_RATINGS_CTE = rf"""{build_csv_cte("rating_lines")},
delivered AS (
    SELECT line_id, file_name, numbers[1] AS user_id, numbers[2] AS movie_id,
           TRY_CAST(fields[3] AS DOUBLE) AS rating, numbers[4] AS ts
    FROM records
    WHERE len(fields) = 4 AND user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL
      AND regexp_full_match(fields[3], '[0-9]+(\.[0-9]+)?') AND rating BETWEEN 0.5 AND 5)"""


def build_dump_cte(side: str) -> str:
    """Build the ``<side>_dump`` CTE, which selects ``id, features`` from the last well-formed line for each ID."""
    number_pattern = r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?"
    return rf"""
{side}_printed AS (
    SELECT line_id, TRY_CAST(regexp_extract(line, '[0-9]+') AS BIGINT) AS id,
           [TRY_CAST(v AS DOUBLE) FOR v IN string_split(regexp_extract(line, '\[(.*)\]', 1), ', ')] AS features
    FROM {side}_factor_lines
    WHERE regexp_full_match(line, 'Row\(id=[0-9]+, features=\[{number_pattern}(, {number_pattern})*\]\)')),
{side}_dump AS (
    SELECT id, arg_max(features, line_id) AS features FROM {side}_printed
    WHERE id IS NOT NULL AND len(features) = 64 AND len([v FOR v IN features IF isfinite(v)]) = 64 GROUP BY id)"""


def build_min_max_scale_sql(column: str) -> str:
    """Build a SQL expression that min-max scales ``column`` to [0, 1] over all rows."""
    min_expr = f"min({column}) OVER ()"
    max_expr = f"max({column}) OVER ()"
    return f"({column} - {min_expr}) / if({max_expr} = {min_expr}, 1, {max_expr} - {min_expr})"
