"""Catalog exposure, diversity and churn metrics for served recommendation lists (``user_id, recommended``)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.operators.ordering import add_cumulative_sum
from tastemill.operators.outcomes import DEFAULT_HIT_CUTOFF
from tastemill.workspace import materialize_with_metrics


def compute_movie_exposure(
    recommendations: DataFrame, movies: DataFrame, cutoff: int = DEFAULT_HIT_CUTOFF
) -> DataFrame:
    """Compute list counts and position statistics for every movie in the catalog or in a list.

    Only a movie's first occurrence in each list counts.
    """
    recommended = F.col("recommended")
    # Looking up each entry's first position is quadratic, so only do it for lists that contain duplicates.
    duplicates_nulled = F.transform(
        recommended,
        lambda movie, i: F.when(F.array_position(recommended, movie) == i + 1, movie),
    )
    deduplicated = F.when(
        F.size(F.array_distinct(recommended)) == F.size(recommended), recommended
    ).otherwise(duplicates_nulled)
    entries = recommendations.select(
        F.posexplode(deduplicated).alias("at", "movie_id")
    ).dropna()
    position = (F.col("at") + 1).cast("long")
    count_cols = ["n_users", f"n_users_top_{cutoff}"]
    exposure = entries.groupBy("movie_id").agg(
        F.count("*").alias(count_cols[0]),
        F.count_if(position <= cutoff).alias(count_cols[1]),
        F.min(position).alias("best_pos"),
        F.avg(position).alias("mean_pos"),
    )
    catalog = movies.select("movie_id", F.lit(True).alias("in_catalog"))
    return (
        catalog.join(exposure, "movie_id", "full")
        .fillna(0, count_cols)
        .fillna(False, ["in_catalog"])
    )


def compute_list_diversity(recommendations: DataFrame, movies: DataFrame) -> DataFrame:
    """Return one row with catalog coverage, the Gini index of exposure and the mean list overlap between users.

    The Gini index and overlap are defined over all pairs of movies and of users, but can be derived from the number
    of lists containing each movie: a movie in ``c`` lists is shared by ``c * (c - 1)`` ordered pairs of users.
    """
    recommendations, metrics = materialize_with_metrics(
        recommendations.select(F.array_distinct("recommended").alias("movies")),
        n=F.count("*"),
    )
    list_counts = (
        recommendations.select(F.explode("movies").alias("movie_id"))
        .groupBy("movie_id")
        .agg(F.count("*").alias("lists"))
    )
    histogram = (
        movies.join(list_counts, "movie_id", "left")
        .fillna(0, ["lists"])
        .groupBy("lists")
        .count()
    )
    histogram = add_cumulative_sum(histogram, ["lists"], F.col("count"), "up_to")

    exposure = F.col("lists").cast("double") * F.col("count")
    n_movies = F.sum("count")
    twice_mean_rank = 2 * F.col("up_to") - F.col("count") + 1
    n_listed = F.coalesce(F.sum(F.when(F.col("lists") > 0, F.col("count"))), F.lit(0))
    gini_numerator = F.sum(exposure * twice_mean_rank) - (n_movies + 1) * F.sum(
        exposure
    )
    n_user_pairs = F.lit(metrics["n"] * (metrics["n"] - 1.0))
    return histogram.agg(
        F.lit(metrics["n"]).cast("long").alias("n_users"),
        n_listed.alias("n_movies_listed"),
        F.try_divide(n_listed, n_movies).alias("coverage"),
        F.try_divide(gini_numerator, n_movies * F.sum(exposure)).alias("gini"),
        F.try_divide(
            F.coalesce(F.sum(exposure * (F.col("lists") - 1)), F.lit(0)), n_user_pairs
        ).alias("mean_shared"),
    )


def compute_list_changes(old: DataFrame, new: DataFrame, length: int) -> DataFrame:
    """Count the movies kept, added and removed in the top ``length`` positions, for each user with both lists."""

    def truncate_lists(recommendations: DataFrame, output_col: str) -> DataFrame:
        return recommendations.select(
            "user_id",
            F.array_distinct(F.slice("recommended", 1, length)).alias(output_col),
        )

    n_kept = F.size(F.array_intersect("old", "new")).cast("long")
    return (
        truncate_lists(old, "old")
        .join(truncate_lists(new, "new"), "user_id")
        .select(
            "user_id",
            n_kept.alias("n_kept"),
            (F.size("new") - n_kept).alias("n_added"),
            (F.size("old") - n_kept).alias("n_removed"),
            F.try_divide(n_kept, F.size("old") + F.size("new") - n_kept).alias(
                "jaccard"
            ),
            F.coalesce(F.get("old", 0) == F.get("new", 0), F.lit(False)).alias(
                "same_first"
            ),
        )
    )
