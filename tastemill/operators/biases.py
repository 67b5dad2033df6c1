"""Estimate user and movie rating biases."""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.operators.popularity import aggregate_ratings
from tastemill.operators.skew import SkewAwareJoiner, SizedTable, measure_table_size
from tastemill.workspace import materialize_as_parquet


def fit_biases(ratings: DataFrame, damping: float = 10, sweeps: int = 10) -> DataFrame:
    """Fit ``rating ~ global mean + user bias + movie bias`` and return ``side, id, n_ratings, bias``.

    Each sweep updates the movie biases and then the user biases to ``sum(residuals) / (n_ratings + damping)``.
    Ratings are first aggregated to one row per user-movie pair, and each step partially aggregates before its shuffle.
    """
    if sweeps < 1:
        raise ValueError("Fitting biases takes at least one sweep.")
    pair_totals = materialize_as_parquet(
        aggregate_ratings(ratings, "user_id", "movie_id")
    )
    global_mean = (
        pair_totals.agg(F.try_divide(F.sum("rating_sum"), F.sum("n_ratings"))).first()[
            0
        ]
        or 0.0
    )

    def update_biases(key: str, with_other_bias: DataFrame) -> SizedTable:
        residual_sum = F.sum(
            F.col("rating_sum") - F.col("n_ratings") * (global_mean + F.col("bias"))
        )
        count = F.sum("n_ratings")
        return measure_table_size(
            with_other_bias.groupBy(key).agg(
                count.alias("n"), (residual_sum / (count + damping)).alias("bias")
            )
        )

    with ExitStack() as stack:
        user_joiner, movie_joiner = (
            SkewAwareJoiner(pair_totals, key, scope=stack, n_joins=sweeps)
            for key in ("user_id", "movie_id")
        )
        user_biases = None
        for _ in range(sweeps):
            movie_biases = update_biases(
                "movie_id",
                (
                    user_joiner.join(user_biases)
                    if user_biases
                    else pair_totals.withColumn("bias", F.lit(0.0))
                ),
            )
            user_biases = update_biases("user_id", movie_joiner.join(movie_biases))
    biases = user_biases.frame.select(F.lit("user"), "*").union(
        movie_biases.frame.select(F.lit("movie"), "*")
    )
    return biases.toDF("side", "id", "n_ratings", "bias")
