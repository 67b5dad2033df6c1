"""Keep per-user results current.

Each batch is reduced like any batch query, which a very active user cannot overload, and then combined with
what was stored *before* that batch. A replayed batch therefore writes the same rows again.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.ratings import RATING_COLUMNS
from tastemill.operators.factorization import FOLD_IN_REG, fold_in
from tastemill.operators.holdout import latest_ratings, filter_valid_ratings
from tastemill.operators.popularity import merge_totals, aggregate_ratings
from tastemill.operators.skew import skew_aware_join, measure_table_size
from tastemill.sources.deliveries import RATINGS_CSV_FORMAT
from tastemill.sources.lines import accepted
from tastemill.sources.models import load_model
from tastemill.sources.versions import VersionedTable
from tastemill.streaming.runner import (
    DEFAULT_FILES_PER_BATCH,
    build_foreach_batch_writer,
    run_streams,
    stream_lines,
    stream_ratings,
)
from tastemill.workspace import materialize

_LATEST_RATINGS_SCHEMA = "user_id long, recency_rank long, movie_id long, rating double, ts long, n_ratings long"
_PAIR_TOTALS_SCHEMA = "user_id long, movie_id long, n_ratings long, rating_sum double"
_USER_VECTORS_SCHEMA = "user_id long, n_ratings long, features array<double>"


def follow_latest_ratings(
    spark: SparkSession,
    ratings: str,
    output: str,
    keep: int = 3,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
    every: str = "",
    file_format: str = "",
) -> DataFrame:
    """Keep each user's latest ratings by event time, and their number of ratings, in ``latest``. Returns it."""
    table = VersionedTable(
        spark, f"{output}/latest", _LATEST_RATINGS_SCHEMA, ["user_id", "recency_rank"]
    )

    def update(arrived: DataFrame, batch: int) -> None:
        counts = materialize(
            arrived.groupBy("user_id").agg(F.count("*").alias("n_ratings"))
        )
        known = table.read(before=batch).join(counts, "user_id", "semi")
        counts = merge_totals(
            counts.union(
                known.filter(F.col("recency_rank") == 1).select(*counts.columns)
            ),
            "user_id",
        )
        latest = latest_ratings(arrived.union(known.select(*RATING_COLUMNS)), keep)
        table.upsert(batch, latest.join(counts, "user_id"))

    stream = filter_valid_ratings(
        stream_ratings(spark, ratings, files_per_batch, file_format)
    )
    run_streams(spark, build_foreach_batch_writer(stream, output, update), every=every)
    return table.read()


def follow_newcomers(
    spark: SparkSession,
    deliveries: str,
    model: str,
    output: str,
    reg: float = FOLD_IN_REG,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
    every: str = "",
    file_format: str = "",
) -> DataFrame:
    """Give each user whom the model lacks a vector in ``vectors``, and refit it whenever they rate. Returns it."""
    factors = load_model(spark, model)
    modeled = measure_table_size(
        factors.users.select(F.col("id").alias("user_id")), stored=True
    )
    history = VersionedTable(
        spark, f"{output}/history", _PAIR_TOTALS_SCHEMA, ["user_id", "movie_id"]
    )
    vectors = VersionedTable(
        spark, f"{output}/vectors", _USER_VECTORS_SCHEMA, ["user_id"]
    )

    def update(arrived: DataFrame, batch: int) -> None:
        new = materialize(
            skew_aware_join(
                aggregate_ratings(arrived, *history.key), modeled, "user_id", how="anti"
            )
        )
        old = skew_aware_join(
            history.read(before=batch),
            new.select("user_id").distinct(),
            "user_id",
            how="semi",
        )
        totals = materialize(merge_totals(new.unionByName(old), *history.key))
        history.upsert(batch, totals)
        vectors.upsert(
            batch,
            fold_in(totals, factors.movies, reg).withColumnRenamed("id", "user_id"),
        )

    stream = accepted(
        RATINGS_CSV_FORMAT.parse(
            stream_lines(spark, deliveries, files_per_batch, file_format)
        )
    )
    run_streams(spark, build_foreach_batch_writer(stream, output, update), every=every)
    return vectors.read()
