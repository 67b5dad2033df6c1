"""Walk-forward backtest of the popularity baseline, which keeps evaluation ratings out of the training data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.ratings import utc_date
from tastemill.operators import evaluation
from tastemill.operators.popularity import (
    DEFAULT_PRIOR,
    aggregate_ratings,
    top_movies,
    compute_cumulative_totals,
)
from tastemill.workspace import materialize_with_metrics


def run_yearly_backtest(ratings: DataFrame, prior: int = DEFAULT_PRIOR) -> DataFrame:
    """For each UTC ``rating_year`` after the first, evaluate the top movies of all prior years on its ratings."""
    year = F.col("rating_year")
    ratings_with_year = ratings.withColumn(
        "rating_year", F.year(utc_date(F.col("ts"))).cast("long")
    ).filter(year.isNotNull())
    yearly_totals, stats = materialize_with_metrics(
        aggregate_ratings(ratings_with_year, "rating_year", "movie_id"),
        years=F.collect_set(year),
    )
    eval_years = sorted(stats["years"])[1:]
    train_totals = compute_cumulative_totals(
        yearly_totals.withColumn("rating_year", year + 1), "rating_year", eval_years
    )
    ground_truth = (
        ratings_with_year.filter(year.isin(eval_years))
        .select(year, "user_id", "movie_id")
        .distinct()
    )
    hits = evaluation.find_shared_hits(
        ground_truth,
        top_movies(train_totals, prior, per=["rating_year"]),
        "rating_year",
    )
    return evaluation.summarize_metrics(evaluation.with_metrics(hits), "rating_year")
