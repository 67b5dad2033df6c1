"""Popularity baseline that recommends the movies with the highest damped mean rating.

Lists are built from *totals*: tables with ``movie_id``, ``n_ratings`` and ``rating_sum``. Totals are additive, so
they can be stored and updated incrementally without re-reading old ratings.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemill.functions.ratings import damped_mean
from tastemill.operators.ordering import top_k_per_group

# Candidate damping priors for tuning, and the default used without tuning.
CANDIDATE_PRIORS = (1, 5, 10, 20, 50, 100)
DEFAULT_PRIOR = 100
DEFAULT_LIST_LENGTH = 100


def aggregate_ratings(ratings: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute ``n_ratings`` and ``rating_sum`` per key."""
    return ratings.groupBy(*keys).agg(
        F.count("rating").alias("n_ratings"), F.sum("rating").alias("rating_sum")
    )


def merge_totals(totals_df: DataFrame, *keys: str) -> DataFrame:
    """Sum all non-key columns per key, preserving their names."""
    return totals_df.groupBy(*keys).agg(
        *(
            F.sum(col_name).alias(col_name)
            for col_name in totals_df.columns
            if col_name not in keys
        )
    )


def with_popularity(totals_df: DataFrame, prior: int = DEFAULT_PRIOR) -> DataFrame:
    """Add each movie's damped mean rating as ``popularity``."""
    return totals_df.withColumn("popularity", damped_mean(prior))


def top_movies(
    totals_df: DataFrame,
    prior: Column | int = DEFAULT_PRIOR,
    length: int = DEFAULT_LIST_LENGTH,
    per: Sequence[str] = (),
) -> DataFrame:
    """Return the top movies overall or ``per`` group, with ``score`` and ``pos``. Ties are broken by lowest ID."""
    return top_k_per_group(
        totals_df.withColumn("score", damped_mean(prior)),
        per,
        [F.desc("score"), "movie_id"],
        length,
    )


def top_movies_by_prior(
    totals_df: DataFrame,
    priors: Sequence[int] = CANDIDATE_PRIORS,
    length: int = DEFAULT_LIST_LENGTH,
) -> DataFrame:
    """Return the top movies for each ``prior`` in a single pass over the totals."""
    return top_movies(
        cross_join_priors(totals_df, priors), F.col("prior"), length, per=["prior"]
    )


def cross_join_priors(df: DataFrame, priors: Sequence[int]) -> DataFrame:
    """Replicate each row once per distinct ``prior``."""
    if not priors or any(prior < 0 or prior != int(prior) for prior in priors):
        raise ValueError(
            f"Priors must be one or more whole numbers from 0 up, unlike {priors}."
        )
    return df.withColumn(
        "prior", F.explode(F.lit(sorted(set(priors))).cast("array<long>"))
    )


def compute_cumulative_totals(
    totals_df: DataFrame, period_col: str, dates: Sequence
) -> DataFrame:
    """Compute each movie's cumulative totals as of each of ``dates`` (inclusive) from its totals per ``period_col``."""
    movie_window = Window.partitionBy("movie_id").orderBy(period_col)
    cumulative_df = totals_df.select(
        "movie_id",
        F.col(period_col).alias("since"),
        F.lead(period_col).over(movie_window).alias("until"),
        F.sum("n_ratings").over(movie_window).alias("n_ratings"),
        F.sum("rating_sum").over(movie_window).alias("rating_sum"),
    )
    as_of_dates = F.lit(list(dates)).cast(
        f"array<{totals_df.schema[period_col].dataType.simpleString()}>"
    )
    valid_from = F.col("since")
    valid_to = F.col("until")
    dates_in_range = F.filter(
        as_of_dates,
        lambda date: (date >= valid_from) & (valid_to.isNull() | (date < valid_to)),
    )
    return cumulative_df.select(
        F.explode(dates_in_range).alias(period_col),
        "movie_id",
        "n_ratings",
        "rating_sum",
    )


def collect_recommendations(ranked_df: DataFrame) -> DataFrame:
    """Aggregate a single ``top_movies`` list into one row with an ordered ``recommended`` array."""
    return ranked_df.agg(
        F.sort_array(F.collect_list(F.struct("pos", "movie_id")))["movie_id"].alias(
            "recommended"
        )
    )
