"""Read and write typed tables as Parquet or CSV with a header. Explicit schemas avoid a schema inference scan."""

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastemill.functions.text import parse_csv_fields
from tastemill.operators.skew import skew_aware_join
from tastemill.sources.files import is_parquet_path
from tastemill.sources.lines import with_columns_evaluated_once

RATINGS_SCHEMA = "user_id long, movie_id long, rating double, ts long"
MOVIES_SCHEMA = "movie_id long, title string, genres string"
TAGS_SCHEMA = "user_id long, movie_id long, tag string, ts long"
POPULARITY_SCHEMA = (
    "movie_id long, popularity double, n_ratings long, rating_sum double"
)

# Quotes inside a field are escaped by doubling, backslashes are literal, and whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_table(
    spark: SparkSession, path: str, schema: str, with_line: bool = False
) -> DataFrame:
    """Read a Parquet table, resolving columns by name, or a CSV table using ``read_csv``."""
    if is_parquet_path(spark, path):
        return spark.read.schema(schema).parquet(path)
    return read_csv(spark, path, schema, with_line)


def read_csv(
    spark: SparkSession, path: str, schema: str, with_line: bool = False
) -> DataFrame:
    """Read CSV, resolving columns by each file's header and falling back to position for unrecognized names.

    Only blank lines and repeated headers are skipped. Unparseable values become null, as do all values of a line
    with malformed quoting or a different field count than its header. ``with_line`` adds the raw ``line`` column
    for use in a quarantine table.
    """
    raw_df = spark.read.text(path).filter(F.trim("value") != "")
    lines = raw_df.select("_metadata.file_path", F.col("value").alias("line"))
    first_splits = raw_df.filter(F.col("_metadata.file_block_start") == 0)
    first_splits = first_splits.select(
        "_metadata.file_path", "value", F.monotonically_increasing_id().alias("place")
    )
    headers = first_splits.groupBy("file_path").agg(
        F.min_by("value", "place").alias("line")
    )
    headers = headers.select(
        "file_path", parse_csv_fields(F.col("line")).alias("header")
    )

    schema_fields = StructType.fromDDL(schema).fields
    header_names = F.transform("header", _normalize_column_name)
    schema_names = F.array(
        *(_normalize_column_name(F.lit(field.name)) for field in schema_fields)
    )

    def resolve_column_index(name: Column, index: Column) -> Column:
        fallback_index = F.when(
            ~F.array_contains(schema_names, F.get(header_names, index)), index
        )
        return F.coalesce(
            F.nullifzero(F.array_position(header_names, name)) - 1, fallback_index
        ).cast("int")

    lines = skew_aware_join(
        lines,
        headers.withColumn("places", F.transform(schema_names, resolve_column_index)),
        "file_path",
    )
    lines = with_columns_evaluated_once(lines, fields=parse_csv_fields(F.col("line")))
    lines = lines.filter(~(F.col("fields") == F.col("header")).eqNullSafe(True))
    valid_fields = F.when(
        F.array_size("fields") == F.array_size("header"), F.col("fields")
    )
    typed_columns = (
        F.nullif(F.get(valid_fields, F.col("places")[i]), F.lit(""))
        .try_cast(field.dataType)
        .alias(field.name)
        for i, field in enumerate(schema_fields)
    )
    return lines.select(*typed_columns, *(["line"] if with_line else []))


def _normalize_column_name(name: Column) -> Column:
    """Normalize a column name so that ``userId`` matches ``user_id`` and ``timestamp`` matches ``ts``."""
    return F.regexp_replace(
        F.regexp_replace(F.lower(name), "[^a-z0-9]", ""), "^timestamp$", "ts"
    )


def get_compression_options(codec: str) -> dict[str, str]:
    """Return CSV or text writer options for a Spark codec or ``none``. Readers infer the codec from the extension."""
    return {"compression": codec, "zlib.compress.level": "BEST_SPEED"}


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new directory of CSV files with headers and return a DataFrame that reads them back."""
    df.write.options(**CSV_OPTIONS).csv(path)
    return df.sparkSession.read.options(**CSV_OPTIONS, multiLine=True).csv(
        path, df.schema
    )


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet directory and return a DataFrame that reads it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_quarantine(invalid_df: DataFrame, path: str) -> None:
    """Write invalid rows to a new Parquet directory and log a warning if there are any."""
    observation = Observation()
    invalid_df.observe(observation, F.count("*").alias("rows")).write.parquet(path)
    if count := observation.get["rows"]:
        logging.getLogger(__name__).warning(
            "Set %d unusable rows aside in %s", count, path
        )


def read_ratings(spark: SparkSession, path: str, with_line: bool = False) -> DataFrame:
    """Read ratings as ``user_id, movie_id, rating, ts``, including invalid rows."""
    return read_table(spark, path, RATINGS_SCHEMA, with_line)


def read_movies(spark: SparkSession, path: str) -> DataFrame:
    """Read the movie catalog as ``movie_id, title, genres``."""
    return read_table(spark, path, MOVIES_SCHEMA)


def read_tags(spark: SparkSession, path: str) -> DataFrame:
    """Read tags as ``user_id, movie_id, tag, ts``."""
    return read_table(spark, path, TAGS_SCHEMA)


def read_popularity(spark: SparkSession, path: str) -> DataFrame:
    """Read popularity scores as ``movie_id, popularity``, plus ``n_ratings, rating_sum`` if present in the file."""
    return read_table(spark, path, POPULARITY_SCHEMA)


def write_popularity(popularity: DataFrame, path: str) -> DataFrame:
    """Write popularity scores as CSV for ``read_popularity`` and return a DataFrame that reads them back."""
    write_csv(
        popularity.select("movie_id", "popularity", "n_ratings", "rating_sum"), path
    )
    return read_csv(popularity.sparkSession, path, POPULARITY_SCHEMA)
