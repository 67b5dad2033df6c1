"""Read and write splits as CSV with headers, partitioned into ``split=train``, ``split=val`` and ``split=test``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.ratings import RATING_COLUMNS
from tastemill.operators.blocks import union_all
from tastemill.operators.holdout import Split
from tastemill.sources.files import exists
from tastemill.sources.tables import (
    CSV_OPTIONS,
    RATINGS_SCHEMA,
    get_compression_options,
)

SPLIT_PARTITION_DIRS = {name: f"split={name}" for name in ("train", "val", "test")}
SPLIT_SCHEMA = f"{RATINGS_SCHEMA}, recency_rank long, cohort string"


def write_split(
    labeled_ratings: DataFrame, root: str, compression: str = "none"
) -> None:
    """Write all three ``SPLIT_PARTITION_DIRS`` in one pass. An empty split gets a header-only file.

    The paths must first be prepared with ``prepare_output_paths``.
    """
    spark = labeled_ratings.sparkSession
    df = labeled_ratings.select(*RATING_COLUMNS, "recency_rank", "cohort", "split")
    df.write.options(**CSV_OPTIONS, **get_compression_options(compression)).partitionBy(
        "split"
    ).csv(root, mode="append")
    for partition_dir in SPLIT_PARTITION_DIRS.values():
        if not exists(spark, f"{root}/{partition_dir}"):
            df.drop("split").limit(0).write.options(**CSV_OPTIONS).csv(
                f"{root}/{partition_dir}"
            )


def read_split_rows(spark: SparkSession, root: str, *split_names: str) -> DataFrame:
    """Read the named splits, or all three by default, and add a ``split`` column."""
    reader = spark.read.options(**CSV_OPTIONS).schema(SPLIT_SCHEMA)
    split_dfs = (
        reader.csv(f"{root}/{SPLIT_PARTITION_DIRS[name]}").withColumn(
            "split", F.lit(name)
        )
        for name in split_names or SPLIT_PARTITION_DIRS
    )
    return union_all(*split_dfs)


def read_split(spark: SparkSession, root: str) -> Split:
    """Load a stored split for training and evaluation."""
    return Split.of_rows(
        read_split_rows(spark, root, "train"),
        read_split_rows(spark, root, "val", "test"),
    )
