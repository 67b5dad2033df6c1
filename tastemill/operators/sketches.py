"""Approximate statistics from mergeable sketches, whose size does not grow with the number of ratings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.text import parse_genres
from tastemill.operators.blocks import union_all

DEFAULT_PERCENTILES = (1, 10, 25, 50, 75, 90, 99)


def estimate_audience_sizes(
    ratings: DataFrame, movies_df: DataFrame, precision: int = 14
) -> DataFrame:
    """Return ``grain, label, n_ratings, approx_users`` for each movie, each genre and ``all``.

    Ratings are scanned once to build a theta sketch per movie; coarser grains are unions of those sketches. A
    sketch retains the ``2 ** precision`` smallest user hashes, so it is exact below that size and unaffected by
    row order or duplicates. The default precision has a relative error of about 0.8%.
    """
    sketches_df = ratings.groupBy("movie_id").agg(
        F.count("*").alias("n_ratings"),
        F.theta_sketch_agg("user_id", precision).alias("users"),
    )
    genre_groups = F.transform(
        parse_genres(F.col("genres")), lambda genre: F.array(F.lit("genre"), genre)
    )
    base_groups = F.array(
        F.array(F.lit("movie"), F.col("movie_id").cast("string")), F.lit(["all", "all"])
    )
    exploded_df = sketches_df.join(movies_df, "movie_id", "left").withColumn(
        "group", F.explode(F.concat(base_groups, genre_groups))
    )
    return exploded_df.groupBy(
        F.col("group")[0].alias("grain"), F.col("group")[1].alias("label")
    ).agg(
        F.sum("n_ratings").alias("n_ratings"),
        F.theta_sketch_estimate(F.theta_union_agg("users", precision)).alias(
            "approx_users"
        ),
    )


def estimate_activity_quantiles(
    ratings: DataFrame,
    percentiles: Sequence[int] = DEFAULT_PERCENTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Return ``measure_name, pct, n, estimate`` for ratings per user, ratings per movie and rating timestamps.

    Each estimate is an observed value with a rank error of at most about ``n / accuracy``.
    """
    measures = {
        "ratings_per_user": ratings.groupBy("user_id").count().select("count"),
        "ratings_per_movie": ratings.groupBy("movie_id").count().select("count"),
        "rating_ts": ratings.select("ts"),
    }
    estimates = F.percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], accuracy
    ).alias("estimates")
    summary_dfs = (
        values_df.toDF("value").agg(
            F.lit(name).alias("measure_name"), F.count("*").alias("n"), estimates
        )
        for name, values_df in measures.items()
    )
    quantiles_df = union_all(*summary_dfs).select(
        "measure_name", "n", F.posexplode("estimates").alias("at", "estimate")
    )
    return quantiles_df.select(
        "measure_name",
        F.lit(list(percentiles))[F.col("at")].cast("long").alias("pct"),
        "n",
        "estimate",
    )
