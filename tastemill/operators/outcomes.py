"""Hit and miss analysis of recommendation lists by movie and user, based on the pairs tables from ``evaluation``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.ratings import floor_power_of_two, integer_divide
from tastemill.operators import evaluation
from tastemill.operators.holdout import latest_ratings
from tastemill.operators.ordering import add_cumulative_sum
from tastemill.operators.popularity import with_popularity
from tastemill.operators.profiles import movie_genres
from tastemill.operators.skew import prefilter_by_keys, measure_table_size
from tastemill.workspace import materialize, materialize_with_metrics

# A hit at or above this list position counts as a high-confidence hit.
DEFAULT_HIT_CUTOFF = 50


def join_latest_ratings(
    lists_df: DataFrame, ratings: DataFrame, n_latest: int = 3, *, stored: bool = False
) -> DataFrame:
    """Join each recommendation list to the movies in its user's ``n_latest`` most recent valid ratings (0 for all).

    The lists are materialized unless ``stored`` indicates that they are already cheap to re-read.
    """
    lists_df = lists_df if stored else materialize(lists_df)
    filtered_ratings_df = prefilter_by_keys(
        ratings, measure_table_size(lists_df.select("user_id"), stored=True)
    )
    ground_truth_df = (
        latest_ratings(filtered_ratings_df, n_latest)
        if n_latest
        else filtered_ratings_df
    )
    return evaluation.join_personalized_lists(
        evaluation.build_ground_truth(ground_truth_df), lists_df
    )


def get_relevant_positions(pairs_df: DataFrame) -> DataFrame:
    """Return ``user_id, movie_id, pos``: each relevant movie's first position in the user's list, or null if absent."""
    positions = F.transform(
        "relevant",
        lambda movie_id: F.struct(
            movie_id.alias("movie_id"),
            F.array_position("recommended", movie_id).alias("pos"),
        ),
    )
    return pairs_df.select("user_id", F.inline(positions)).withColumn(
        "pos", F.nullifzero("pos")
    )


def get_hits(pairs_df: DataFrame, cutoff: int = DEFAULT_HIT_CUTOFF) -> DataFrame:
    """Return ``user_id, movie_id, pos`` for the relevant movies in the top ``cutoff`` positions."""
    return get_relevant_positions(pairs_df).filter(F.col("pos") <= cutoff)


def get_misses(pairs_df: DataFrame, first: int | None = None) -> DataFrame:
    """Return ``user_id, movie_id, list_length`` for all relevant movies of users with no hit anywhere in their list.

    A user whose only hit ranks beyond the hit cutoff therefore counts as neither a hit nor a miss. For previews,
    ``first`` limits the number of rows, ordered by user and then movie.
    """
    no_hits_df = pairs_df.filter(~F.arrays_overlap("recommended", "relevant"))
    misses_df = no_hits_df.select(
        "user_id",
        F.explode("relevant").alias("movie_id"),
        F.size("recommended").cast("long").alias("list_length"),
    )
    return (
        misses_df
        if first is None
        else misses_df.orderBy("user_id", "movie_id").limit(first)
    )


def compute_metrics_by_activity(pairs_df: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute mean metrics per activity bucket. Users are bucketed by rating count, rounded down to a power of two."""
    activity_buckets_df = ratings.groupBy("user_id").agg(
        floor_power_of_two(F.count("*")).alias("band_start")
    )
    return (
        evaluation.compute_user_metrics(pairs_df)
        .join(activity_buckets_df, "user_id")
        .groupBy("band_start")
        .agg(
            F.count("*").alias("n_users"),
            F.count_if(F.size("hits") > 0).alias("n_users_hit"),
            *evaluation.mean_metrics(),
        )
    )


def compute_hit_rate_by_genre(
    pairs_df: DataFrame, movies_df: DataFrame, cutoff: int = DEFAULT_HIT_CUTOFF
) -> DataFrame:
    """Compute relevant (user, movie) pairs, hits within ``cutoff``, hits at any position and hit rate per genre."""
    by_genre = movie_genres(
        _count_outcomes_by_movie(pairs_df, cutoff).join(movies_df, "movie_id")
    ).groupBy("genre")
    return by_genre.agg(
        *map(_sum_or_zero, ("n_pairs", f"n_hit_{cutoff}", "n_hit_any")),
        _hit_rate(cutoff),
    )


def compute_hit_rate_by_popularity(
    pairs_df: DataFrame, totals_df: DataFrame, cutoff: int = DEFAULT_HIT_CUTOFF
) -> DataFrame:
    """Compute impressions, relevant pairs, hits and hit rate per ``decile`` of rated movies (1 is the most popular)."""
    movies_df, metrics = materialize_with_metrics(
        with_popularity(totals_df).select("movie_id", "popularity"), n=F.count("*")
    )
    ranked_df = add_cumulative_sum(
        movies_df, [F.desc("popularity"), "movie_id"], F.lit(1), "rank"
    )
    impressions_df = pairs_df.select(
        F.explode(F.slice("recommended", 1, cutoff)).alias("movie_id")
    )
    for counts_df in (
        impressions_df.groupBy("movie_id").agg(F.count("*").alias("n_slots")),
        _count_outcomes_by_movie(pairs_df, cutoff),
    ):
        ranked_df = ranked_df.join(counts_df, "movie_id", "left")
    decile = integer_divide(10 * (F.col("rank") - 1), metrics["n"]) + 1
    return ranked_df.groupBy(decile.alias("decile")).agg(
        F.count("*").alias("n_movies"),
        *map(_sum_or_zero, ("n_slots", "n_pairs", f"n_hit_{cutoff}")),
        _hit_rate(cutoff),
    )


def _count_outcomes_by_movie(pairs_df: DataFrame, cutoff: int) -> DataFrame:
    return (
        get_relevant_positions(pairs_df)
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("n_pairs"),
            F.count_if(F.col("pos") <= cutoff).alias(f"n_hit_{cutoff}"),
            F.count("pos").alias("n_hit_any"),
        )
    )


def _sum_or_zero(name: str) -> Column:
    return F.coalesce(F.sum(name), F.lit(0)).alias(name)


def _hit_rate(cutoff: int) -> Column:
    return F.try_divide(F.sum(f"n_hit_{cutoff}"), F.sum("n_pairs")).alias("hit_rate")
