"""Ingest raw text files into typed tables. Malformed lines are quarantined and never fail a job."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.operators import merging
from tastemill.operators.blocks import union_all
from tastemill.sources import dumps
from tastemill.sources.deliveries import (
    MOVIES_CSV_FORMAT,
    RATINGS_CSV_FORMAT,
    TAGS_CSV_FORMAT,
)
from tastemill.sources.files import prepare_output_paths
from tastemill.sources.lines import accepted, read_lines, get_rejected_lines
from tastemill.sources.tables import write_quarantine, read_movies, write_parquet
from tastemill.workspace import cached


def ingest_ratings(
    spark: SparkSession, deliveries: str, output: str, overwrite: bool = False
) -> DataFrame:
    """Load rating CSV files into the ``ratings`` table and return it."""
    return write_with_quarantine(
        RATINGS_CSV_FORMAT.parse(read_lines(spark, deliveries)),
        accepted,
        output,
        "ratings",
        overwrite,
    )


def ingest_tags(
    spark: SparkSession, deliveries: str, output: str, overwrite: bool = False
) -> DataFrame:
    """Load tag CSV files into the ``tags`` table and return it. Tag text is not normalized."""
    return write_with_quarantine(
        TAGS_CSV_FORMAT.parse(read_lines(spark, deliveries)),
        accepted,
        output,
        "tags",
        overwrite,
    )


def merge_catalog(
    spark: SparkSession,
    movies: str,
    deliveries: str,
    output: str,
    overwrite: bool = False,
) -> DataFrame:
    """Upsert incoming movies into the catalog, write the result as a new ``movies`` table, and return it."""
    catalog_df = read_movies(spark, movies)

    def apply_updates(parsed_df: DataFrame) -> DataFrame:
        return merging.upsert_catalog(catalog_df, accepted(parsed_df))

    return write_with_quarantine(
        MOVIES_CSV_FORMAT.parse(read_lines(spark, deliveries)),
        apply_updates,
        output,
        "movies",
        overwrite,
    )


def import_vectors(
    spark: SparkSession,
    user_dump: str,
    movie_dump: str,
    output: str,
    dimensions: int = 0,
    overwrite: bool = False,
) -> DataFrame:
    """Load text dumps of factor vectors into the ``user_vectors`` and ``movie_vectors`` tables.

    Vectors must have length ``dimensions``, which defaults to the most common length. Returns ``side, id, features``.
    """
    vector_dfs = (
        import_vector_dump(spark, dump, output, side, dimensions, overwrite).select(
            F.lit(side).alias("side"), "*"
        )
        for side, dump in (("user", user_dump), ("movie", movie_dump))
    )
    return union_all(*vector_dfs)


def import_vector_dump(
    spark: SparkSession,
    dump: str,
    output: str,
    side: str,
    dimensions: int,
    overwrite: bool,
) -> DataFrame:
    """Load one vector dump into the ``<side>_vectors`` table. Returns ``id, features``."""
    parsed_df = dumps.parse_vectors(read_lines(spark, dump), dimensions)
    return write_with_quarantine(
        parsed_df, dumps.latest_vectors, output, f"{side}_vectors", overwrite
    )


def import_lists(
    spark: SparkSession, dump: str, output: str, overwrite: bool = False
) -> DataFrame:
    """Load a text dump of recommendation lists into the ``lists`` table. Returns ``user_id, recommended``."""
    return write_with_quarantine(
        dumps.parse_lists(read_lines(spark, dump)),
        dumps.latest_lists,
        output,
        "lists",
        overwrite,
    )


def write_with_quarantine(
    parsed_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    output: str,
    name: str,
    overwrite: bool,
) -> DataFrame:
    """Write the ``name`` and ``<name>_quarantine`` tables, parsing each line only once. Returns the ``name`` table."""
    table_path, quarantine_path = prepare_output_paths(
        parsed_df.sparkSession, output, name, f"{name}_quarantine", overwrite=overwrite
    )
    line_unless_accepted = F.when(F.col("status") != "accepted", F.col("line"))
    with cached(parsed_df.withColumn("line", line_unless_accepted)) as lines_df:
        write_quarantine(get_rejected_lines(lines_df), quarantine_path)
        return write_parquet(transform(lines_df), table_path)
