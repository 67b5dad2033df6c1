"""Monitor the hit rate of served recommendations against incoming ratings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.ratings import epoch_day
from tastemill.operators.outcomes import DEFAULT_HIT_CUTOFF
from tastemill.operators.popularity import merge_totals
from tastemill.operators.skew import skew_aware_join, measure_table_size
from tastemill.sources.deliveries import RATINGS_CSV_FORMAT
from tastemill.sources.dumps import latest_lists, parse_lists
from tastemill.sources.lines import accepted, read_lines
from tastemill.sources.versions import VersionedTable
from tastemill.streaming.runner import (
    DEFAULT_FILES_PER_BATCH,
    build_foreach_batch_writer,
    run_streams,
    stream_lines,
)
from tastemill.workspace import materialize


def follow_hit_rate(
    spark: SparkSession,
    deliveries: str,
    dump: str,
    output: str,
    depth: int = DEFAULT_HIT_CUTOFF,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
    every: str = "",
    file_format: str = "",
) -> DataFrame:
    """Count all ratings, ratings by users with recommendations, and top-``depth`` hits per event-time day.

    Maintains and returns the ``days`` table. A late-arriving rating updates the day of its event time.
    """
    hits_col = f"n_hit_{depth}"
    schema = f"epoch_day long, n_ratings long, n_listed long, {hits_col} long, hit_rate double"
    daily_table = VersionedTable(spark, f"{output}/days", schema, ["epoch_day"])
    recommendations = latest_lists(parse_lists(read_lines(spark, dump)))
    top_k = measure_table_size(
        recommendations.select(
            "user_id", F.slice("recommended", 1, depth).alias("head")
        )
    )

    def count_ratings_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        event_counts = batch_df.groupBy(
            "user_id", "movie_id", epoch_day(F.col("ts")).alias("epoch_day")
        ).count()
        batch_totals = (
            skew_aware_join(event_counts, top_k, "user_id")
            .groupBy("epoch_day")
            .agg(
                F.sum("count").alias("n_ratings"),
                count_ratings_if(F.col("head").isNotNull()).alias("n_listed"),
                count_ratings_if(F.array_contains("head", F.col("movie_id"))).alias(
                    hits_col
                ),
            )
        )
        batch_totals = materialize(batch_totals)
        previous_totals = (
            daily_table.read(before=batch_id)
            .join(batch_totals, "epoch_day", "semi")
            .drop("hit_rate")
        )
        totals = merge_totals(batch_totals.unionByName(previous_totals), "epoch_day")
        daily_table.upsert(
            batch_id, totals.withColumn("hit_rate", F.try_divide(hits_col, "n_listed"))
        )

    stream = accepted(
        RATINGS_CSV_FORMAT.parse(
            stream_lines(spark, deliveries, files_per_batch, file_format)
        )
    )
    run_streams(
        spark, build_foreach_batch_writer(stream, output, process_batch), every=every
    )
    return daily_table.read()
