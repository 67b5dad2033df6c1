"""Data quality checks for the models' implicit assumptions about ratings, input files, splits and saved vectors."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemill.functions.ratings import RATING_COLUMNS, is_valid, is_valid_rating
from tastemill.operators.blocks import parallelism_for_rows, union_all
from tastemill.operators.holdout import Split
from tastemill.operators.model import FactorModel, predict
from tastemill.operators.ordering import add_cumulative_sum
from tastemill.operators.skew import skew_aware_join
from tastemill.workspace import materialize_as_parquet

# Each time bucket spans 2 ** 21 seconds, or about 24 days.
_SPAN_BITS = 21


def audit_rating_quality(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return ``check_name, n_rows, share`` for ten checks on raw ratings. A row can match multiple checks."""
    row_count = F.col("copies")
    row_checks = {
        "all": row_count,
        **{
            f"null_{name}": F.when(F.col(name).isNull(), row_count)
            for name in RATING_COLUMNS
        },
        "off_scale": F.when(~is_valid_rating(F.col("rating")), row_count),
        "exact_repeat": row_count - 1,
        "valid": F.when(is_valid(), row_count),
    }
    deduplicated = ratings.groupBy(*RATING_COLUMNS).agg(F.count("*").alias("copies"))
    by_pair = deduplicated.groupBy("user_id", "movie_id").agg(
        *(F.sum(count).alias(name) for name, count in row_checks.items())
    )
    n_duplicate_pairs = F.when(
        F.col("user_id").isNotNull() & F.col("movie_id").isNotNull(), F.col("all") - 1
    )
    by_movie = by_pair.groupBy("movie_id").agg(
        *(F.sum(name).alias(name) for name in row_checks),
        F.sum(n_duplicate_pairs).alias("repeated_pair"),
    )
    by_movie = by_movie.join(
        movies.select("movie_id", F.lit(True).alias("known")), "movie_id", "left"
    )
    n_unmatched = F.when(
        F.col("movie_id").isNotNull() & F.col("known").isNull(), F.col("all")
    )
    checks = {name: F.col(name) for name in (*row_checks, "repeated_pair")} | {
        "unknown_movie": n_unmatched
    }

    def summarize_check(name: str, count: Column) -> Column:
        n_rows = F.coalesce(F.sum(count), F.lit(0))
        share = F.try_divide(n_rows, F.sum("all"))
        return F.struct(
            F.lit(name).alias("check_name"),
            n_rows.alias("n_rows"),
            share.alias("share"),
        )

    return by_movie.agg(
        F.array(*(summarize_check(*check) for check in checks.items())).alias("lines")
    ).select(F.inline("lines"))


def summarize_ingested_files(parsed_lines: DataFrame) -> DataFrame:
    """Return each ratings file's line counts by status, duplicate count and timestamp range."""
    is_accepted = F.col("status") == "accepted"
    statuses = ("blank", "header", "bad_shape", "bad_value", "accepted")
    file_stats = parsed_lines.groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        *(
            F.count_if(F.col("status") == status).alias(f"n_{status}")
            for status in statuses
        ),
        F.min(F.when(is_accepted, F.col("ts"))).alias("min_ts"),
        F.max(F.when(is_accepted, F.col("ts"))).alias("max_ts"),
    )
    # Count first occurrences instead of duplicates, so partial aggregation can deduplicate before the shuffle.
    first_seen = (
        parsed_lines.filter(is_accepted)
        .groupBy(*RATING_COLUMNS)
        .agg(F.min_by("file_name", "line_id").alias("file_name"))
    )
    file_stats = file_stats.join(
        first_seen.groupBy("file_name").agg(F.count("*").alias("n_first")),
        "file_name",
        "left",
    )
    n_duplicates = (F.col("n_accepted") - F.coalesce("n_first", F.lit(0))).alias(
        "n_repeated"
    )
    return file_stats.select(
        "file_name",
        "n_lines",
        *(f"n_{status}" for status in statuses),
        n_duplicates,
        "min_ts",
        "max_ts",
    )


def summarize_splits(split: Split) -> DataFrame:
    """Return each split's size and its counts of cold (movie not in train) and seen (user-movie pair in train) rows."""
    train_pairs = materialize_as_parquet(split.train_totals("user_id", "movie_id"))
    seen_pairs = train_pairs.select("user_id", "movie_id", F.lit(True).alias("seen"))
    flagged = split.held_out.join(seen_pairs, ["user_id", "movie_id"], "left")
    flagged = skew_aware_join(
        flagged,
        train_pairs.select("movie_id", F.lit(True).alias("warm")).distinct(),
        "movie_id",
    )
    train = train_pairs.withColumns(
        {"split": F.lit("train"), "seen": F.lit(True), "warm": F.lit(True)}
    )
    held_out = flagged.withColumns(
        {"n_ratings": F.lit(1), "rating_sum": F.col("rating")}
    ).select(*train.columns)

    def count_ratings_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n_ratings")).otherwise(0))

    return (
        train.union(held_out)
        .groupBy("split")
        .agg(
            F.sum("n_ratings").alias("n_rows"),
            F.count_distinct("user_id").alias("n_users"),
            F.count_distinct("movie_id").alias("n_movies"),
            (F.sum("rating_sum") / F.sum("n_ratings")).alias("mean_rating"),
            count_ratings_if(F.col("warm").isNull()).alias("n_cold_rows"),
            count_ratings_if(F.col("seen")).alias("n_seen_rows"),
        )
    )


def measure_time_leakage(split: Split) -> DataFrame:
    """For each held-out row, count its movie's train rows, and the later train rows for that movie and overall.

    An inequality join on timestamp would be quadratic, so held-out timestamps are unioned with the train rows and
    bucketed by time. A window function counts within each bucket, which has at most one row per second regardless
    of skew, and a cumulative sum adds the counts from later buckets.
    """
    train = split.ledger.select("movie_id", "ts", "copies", F.lit(False).alias("asked"))
    events = train.union(split.held_out.select("movie_id", "ts", F.lit(0), F.lit(True)))
    events = events.withColumn("span", F.shiftright("ts", _SPAN_BITS))

    def aggregate_by(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.sum("copies").alias("copies"), F.max("asked").alias("asked")
        )

    def count_later_rows(output_col: str, *keys: str) -> DataFrame:
        buckets = add_cumulative_sum(
            aggregate_by(by_bucket, *keys, "span"),
            [F.desc("span")],
            F.col("copies"),
            "so_far",
            keys,
        )
        buckets = buckets.filter("asked").select(
            *keys, "span", (F.col("so_far") - F.col("copies")).alias("beyond")
        )
        by_second = aggregate_by(events, *keys, "span", "ts").join(
            buckets, [*keys, "span"]
        )
        window = (
            Window.partitionBy(*keys, "span")
            .orderBy(F.desc("ts"))
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        counts = by_second.withColumn(
            output_col, F.col("beyond") + F.sum("copies").over(window) - F.col("copies")
        )
        return counts.filter("asked").select(*keys, "ts", output_col)

    with parallelism_for_rows(events.sparkSession, events.count()):
        by_bucket = materialize_as_parquet(aggregate_by(events, "movie_id", "span"))
        by_movie = by_bucket.groupBy("movie_id").agg(
            F.sum("copies").alias("n_movie_train")
        )
        result = skew_aware_join(split.held_out, by_movie, "movie_id")
        result = skew_aware_join(
            result, count_later_rows("n_movie_later", "movie_id"), "movie_id", "ts"
        )
        result = skew_aware_join(result, count_later_rows("n_all_later"), "ts")
    return result.select(
        "user_id",
        "recency_rank",
        "split",
        "movie_id",
        "n_movie_train",
        "n_movie_later",
        "n_all_later",
    )


def measure_model_coverage(model: FactorModel, ratings: DataFrame) -> DataFrame:
    """Count ids and ratings by side and status: ``no_vector``, ``zero_vector``, ``unrated`` or ``covered``."""
    status = (
        F.when(F.col("zero").isNull(), "no_vector")
        .when(F.col("zero"), "zero_vector")
        .when(F.col("count").isNull(), "unrated")
        .otherwise("covered")
    )

    def classify_ids(side: str, vectors: DataFrame) -> DataFrame:
        rating_counts = ratings.groupBy(F.col(f"{side}_id").alias("id")).count()
        model_ids = vectors.select(
            "id", F.forall("features", lambda value: value == 0).alias("zero")
        )
        return rating_counts.join(model_ids, "id", "full").select(
            F.lit(side).alias("side"), status.alias("status"), "count"
        )

    coverage = union_all(
        *(classify_ids(*side) for side in model.sides().items())
    ).fillna(0, ["count"])
    return coverage.groupBy("side", "status").agg(
        F.count("*").alias("n_ids"), F.sum("count").alias("n_ratings")
    )


def compute_error_by_rating(model: FactorModel, ratings: DataFrame) -> DataFrame:
    """Return the total and scored row counts, mean prediction, MAE and RMSE for each rating value."""
    row_count = F.col("count")
    prediction = F.col("prediction")
    n_scored = F.sum(F.when(prediction.isNotNull(), row_count).otherwise(0))
    error = prediction - F.col("rating")

    def weighted_mean(value: Column) -> Column:
        return F.try_divide(F.sum(row_count * value), n_scored)

    return (
        predict(model, ratings.groupBy("user_id", "movie_id", "rating").count())
        .groupBy("rating")
        .agg(
            F.sum(row_count).alias("n_rows"),
            n_scored.alias("n_scored"),
            weighted_mean(prediction).alias("mean_prediction"),
            weighted_mean(F.abs(error)).alias("mae"),
            F.sqrt(weighted_mean(error * error)).alias("rmse"),
        )
    )
