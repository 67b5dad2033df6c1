"""Incrementally update popularity rankings. Movie totals are streaming aggregates with map-side partial aggregation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.ratings import utc_month
from tastemill.operators.holdout import filter_valid_ratings
from tastemill.operators.popularity import (
    DEFAULT_PRIOR,
    DEFAULT_LIST_LENGTH,
    aggregate_ratings,
    top_movies,
)
from tastemill.sources.versions import VersionedTable
from tastemill.streaming.runner import (
    DEFAULT_FILES_PER_BATCH,
    build_foreach_batch_writer,
    run_streams,
    stream_ratings,
)
from tastemill.workspace import materialize, materialize_with_metrics

_TOP_MOVIES_SCHEMA = "pos long, movie_id long, n_ratings long, score double"
_MONTHLY_TOTALS_SCHEMA = (
    "rating_month string, movie_id long, n_ratings long, rating_sum double"
)


def follow_popular(
    spark: SparkSession,
    ratings: str,
    output: str,
    prior: int = DEFAULT_PRIOR,
    length: int = DEFAULT_LIST_LENGTH,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
    every: str = "",
    file_format: str = "",
) -> DataFrame:
    """Overwrite the ``list`` table with the popularity ranking after each micro-batch and return the final ranking."""
    ranking_table = VersionedTable(spark, f"{output}/list", _TOP_MOVIES_SCHEMA, ["pos"])

    def process_batch(totals: DataFrame, batch_id: int) -> None:
        # Force evaluation: Spark only commits a batch's state if the batch is computed, which a replay would skip.
        ranking_table.replace(
            batch_id, materialize(top_movies(totals, prior, length).drop("rating_sum"))
        )

    stream = aggregate_ratings(
        filter_valid_ratings(
            stream_ratings(spark, ratings, files_per_batch, file_format)
        ),
        "movie_id",
    )
    run_streams(
        spark,
        build_foreach_batch_writer(stream, output, process_batch, "complete"),
        every=every,
    )
    return ranking_table.read()


def follow_monthly_popular(
    spark: SparkSession,
    ratings: str,
    output: str,
    prior: int = 10,
    length: int = 10,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
    every: str = "",
    file_format: str = "",
) -> DataFrame:
    """Maintain and return the ``lists`` table, which holds a popularity ranking per event-time month (UTC).

    A late-arriving rating updates the month of its event time.
    """
    totals_table = VersionedTable(
        spark, f"{output}/totals", _MONTHLY_TOTALS_SCHEMA, ["rating_month", "movie_id"]
    )
    ranking_table = VersionedTable(
        spark,
        f"{output}/lists",
        f"rating_month string, {_TOP_MOVIES_SCHEMA}",
        ["rating_month", "pos"],
    )

    def process_batch(updated_totals: DataFrame, batch_id: int) -> None:
        updated_totals, metrics = materialize_with_metrics(
            updated_totals, months=F.collect_set("rating_month")
        )
        totals_table.upsert(batch_id, updated_totals)
        affected_totals = totals_table.read().filter(
            F.col("rating_month").isin(metrics["months"])
        )
        ranking_table.upsert(
            batch_id,
            top_movies(affected_totals, prior, length, per=["rating_month"]).drop(
                "rating_sum"
            ),
        )

    valid_ratings = filter_valid_ratings(
        stream_ratings(spark, ratings, files_per_batch, file_format)
    )
    ratings_with_month = valid_ratings.withColumn(
        "rating_month", utc_month(F.col("ts"))
    ).dropna(subset="rating_month")
    stream = aggregate_ratings(ratings_with_month, "rating_month", "movie_id")
    run_streams(
        spark,
        build_foreach_batch_writer(stream, output, process_batch, "update"),
        every=every,
    )
    return ranking_table.read()
