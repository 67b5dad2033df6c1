"""Deduplicate incoming rows and merge them with stored ones. Conflicts are resolved by aggregation, not windows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.operators.skew import prefilter_by_keys, measure_table_size
from tastemill.workspace import materialize

RATING_KEY = ["user_id", "movie_id"]


def deduplicate_by_last_line(df: DataFrame, key: str, *value_cols: str) -> DataFrame:
    """For each ``key``, return ``value_cols`` from the row with the highest ``line_id``, including null values."""
    return (
        df.groupBy(key)
        .agg(F.max_by(F.struct(*value_cols), "line_id").alias("last"))
        .select(key, "last.*")
    )


def deduplicate_ratings(ratings: DataFrame) -> DataFrame:
    """Keep the latest rating per user and movie, breaking timestamp ties by the highest rating."""
    latest_rating = F.max_by("rating", F.struct("ts", "rating"))
    return ratings.groupBy(*RATING_KEY).agg(
        latest_rating.alias("rating"), F.max("ts").alias("ts")
    )


def compute_rating_changes(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return incoming ratings that supersede ``current``, with ``change_type`` ``inserted``, ``updated`` or ``kept``.

    Both tables have a sortable ``arrival`` column that breaks timestamp ties, so stale late-arriving ratings and
    replayed batches produce no changes. A row is ``kept`` if only its ``arrival`` changed.
    """
    latest = incoming.groupBy(*RATING_KEY).agg(
        F.max(F.struct("ts", "arrival", "rating")).alias("new")
    )
    latest = materialize(
        latest.select(*RATING_KEY, "new.rating", "new.ts", "new.arrival")
    )
    prefiltered = prefilter_by_keys(
        current, measure_table_size(latest.select(*RATING_KEY), stored=True)
    )
    version = F.struct("ts", "arrival")
    old_version = F.col("old")
    existing = prefiltered.select(
        *RATING_KEY, version.alias("old"), F.col("rating").alias("old_rating")
    )
    is_unchanged = (F.col("ts") == old_version["ts"]) & (
        F.col("rating") == F.col("old_rating")
    )
    change_type = (
        F.when(old_version.isNull(), "inserted")
        .when(is_unchanged, "kept")
        .otherwise("updated")
    )
    changes = latest.join(existing, RATING_KEY, "left").filter(
        old_version.isNull() | (version > old_version)
    )
    return changes.select(*latest.columns, change_type.alias("change_type"))


def upsert_catalog(movies: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert each movie's last incoming row and return the full catalog with a ``change_type`` per movie."""
    entry = F.struct("title", "genres")
    old = movies.select("movie_id", entry.alias("old"))
    new = deduplicate_by_last_line(incoming, "movie_id", "title", "genres").select(
        "movie_id", entry.alias("new")
    )
    change_type = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("old") != F.col("new"), "updated")
        .otherwise("kept")
    )
    merged = old.join(new, "movie_id", "full").withColumn(
        "entry", F.coalesce("new", "old")
    )
    return merged.select("movie_id", "entry.*", change_type.alias("change_type"))
