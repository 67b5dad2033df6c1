"""Incrementally merge incoming ratings into stored state. Both jobs read the history only once and are idempotent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.operators import merging, popularity
from tastemill.operators.holdout import filter_valid_ratings
from tastemill.sources.deliveries import RATINGS_CSV_FORMAT
from tastemill.sources.files import is_parquet_path
from tastemill.sources.lines import accepted, read_lines
from tastemill.sources.tables import RATINGS_SCHEMA, read_ratings
from tastemill.sources.versions import VersionedTable
from tastemill.workspace import materialize_with_metrics

_DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
# Sentinel key for historical data, which must sort before every delivery.
_HISTORY_DAY_KEY = ""
_FILE_TOTALS_SCHEMA = "delivery_day string, file_name string, movie_id long, n_ratings long, rating_sum double"
_DAILY_LISTS_SCHEMA = (
    "delivery_day string, pos long, movie_id long, n_ratings long, score double"
)


def upsert_ratings(
    spark: SparkSession, history: str, deliveries: str, output: str
) -> DataFrame:
    """Upsert into the ``ratings`` table, which holds the latest rating per user and movie. Only changed rows are written.

    Returns the table with this run's ``change_type`` for each row: ``inserted``, ``updated`` or ``kept``.
    """
    table = VersionedTable(
        spark,
        f"{output}/ratings",
        f"{RATINGS_SCHEMA}, arrival string",
        merging.RATING_KEY,
    )
    if table.latest_version() < 0:
        history_df = merging.deduplicate_ratings(
            filter_valid_ratings(read_ratings(spark, history))
        )
        table.replace(0, history_df.withColumn("arrival", F.lit(_HISTORY_DAY_KEY)))
    existing_df = table.read()
    # Parquet input has stable line IDs. Text input is renumbered on every run, so order it by file name first.
    file_key = F.lit("") if is_parquet_path(spark, deliveries) else F.col("file_name")
    arrival_key = F.format_string("%s %020d", file_key, "line_id")
    incoming_df = accepted(
        RATINGS_CSV_FORMAT.parse(read_lines(spark, deliveries)).withColumn(
            "arrival", arrival_key
        )
    )
    changes_df, metrics = materialize_with_metrics(
        merging.compute_rating_changes(existing_df, incoming_df), n=F.count("*")
    )
    if metrics["n"]:
        table.upsert(table.latest_version() + 1, changes_df.drop("change_type"))
    unchanged_df = existing_df.join(changes_df, merging.RATING_KEY, "anti").withColumn(
        "change_type", F.lit("kept")
    )
    return unchanged_df.unionByName(changes_df).drop("arrival")


def refresh_popular(
    spark: SparkSession,
    history: str,
    deliveries: str,
    output: str,
    prior: int = popularity.DEFAULT_PRIOR,
    length: int = popularity.DEFAULT_LIST_LENGTH,
) -> DataFrame:
    """Upsert incoming ratings into the movie ``totals`` table, then write and return the daily top movies as ``lists``.

    The delivery day is the first date in the file name; files without a date are skipped. Totals are keyed by
    file, so files can arrive in any order or batching, and reprocessing a file never double-counts it.
    """
    totals_table = VersionedTable(
        spark,
        f"{output}/totals",
        _FILE_TOTALS_SCHEMA,
        ["delivery_day", "file_name", "movie_id"],
    )
    lists_table = VersionedTable(
        spark, f"{output}/lists", _DAILY_LISTS_SCHEMA, ["delivery_day", "pos"]
    )
    if totals_table.latest_version() < 0:
        history_totals_df = popularity.aggregate_ratings(
            filter_valid_ratings(read_ratings(spark, history)), "movie_id"
        )
        totals_table.replace(
            0,
            history_totals_df.withColumns(
                {
                    "delivery_day": F.lit(_HISTORY_DAY_KEY),
                    "file_name": F.lit(_HISTORY_DAY_KEY),
                }
            ),
        )

    lines_df = read_lines(spark, deliveries).withColumn(
        "delivery_day", F.regexp_extract("file_name", _DATE_PATTERN, 0)
    )
    incoming_df = RATINGS_CSV_FORMAT.parse(lines_df).filter(
        (F.col("status") == "accepted") & (F.col("delivery_day") != "")
    )
    totals_table.upsert(
        totals_table.latest_version() + 1,
        popularity.aggregate_ratings(incoming_df, *totals_table.key),
    )

    daily_totals_df = popularity.merge_totals(
        totals_table.read().drop("file_name"), "delivery_day", "movie_id"
    )
    materialized_df, metrics = materialize_with_metrics(
        daily_totals_df, days=F.collect_set("delivery_day")
    )
    cumulative_df = popularity.compute_cumulative_totals(
        materialized_df,
        "delivery_day",
        sorted(set(metrics["days"]) - {_HISTORY_DAY_KEY}),
    )
    daily_top_df = popularity.top_movies(
        cumulative_df, prior, length, per=["delivery_day"]
    )
    lists_table.replace(
        lists_table.latest_version() + 1, daily_top_df.drop("rating_sum")
    )
    return lists_table.read()
