"""Read raw text as a table of ``line_id, file_name, line``, where ``line_id`` increases in arrival order.

Parsers add a ``status`` and typed columns to this table. Valid lines are ``accepted``, while ``blank`` and ``header``
lines are ignored. Any other status marks a malformed line and gives the rejection reason.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.operators.blocks import ensure_parallelism
from tastemill.operators.ordering import add_cumulative_sum
from tastemill.operators.skew import skew_aware_join
from tastemill.sources.files import is_parquet_path
from tastemill.workspace import materialize_as_parquet

LINES_SCHEMA = "line_id long, file_name string, line string"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files or a Parquet table of their lines. Text files are assumed to have arrived in path order."""
    lines = (
        spark.read.schema(LINES_SCHEMA).parquet(path)
        if is_parquet_path(spark, path)
        else _read_numbered_lines(spark, path)
    )
    return ensure_parallelism(lines, "line_id")


def source_file_name() -> Column:
    """Return each row's source ``file_name``, decoded because Spark reports it percent-encoded."""
    return F.url_decode(
        F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
    ).alias("file_name")


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns while preventing predicate pushdown from duplicating their expensive expressions in filters."""
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )


def accepted(parsed: DataFrame) -> DataFrame:
    """Return the ``line_id`` and typed columns of the accepted lines."""
    return parsed.filter(F.col("status") == "accepted").drop(
        "file_name", "line", "status"
    )


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the malformed lines with their rejection ``reason``, for a quarantine table."""
    rejected = parsed.filter(~F.col("status").isin("accepted", "blank", "header"))
    return rejected.select(
        "line_id", "file_name", "line", F.col("status").alias("reason")
    )


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Number lines by file path and position. Each file split is read in order, so only the splits need sorting."""
    raw_lines = spark.read.text(path, lineSep="\n").select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        source_file_name(),
        F.monotonically_increasing_id().alias("read_order"),
        F.col("value").alias("line"),
    )
    raw_lines = materialize_as_parquet(raw_lines)
    split_keys = ["file_path", "file_block_start"]
    file_splits = raw_lines.groupBy(*split_keys).agg(
        F.count("*").alias("n_lines"), F.max("read_order").alias("last_read")
    )
    file_splits = add_cumulative_sum(
        file_splits, split_keys, F.col("n_lines"), "last_line"
    )
    line_id = F.col("last_line") - (F.col("last_read") - F.col("read_order"))
    return skew_aware_join(raw_lines, file_splits, *split_keys).select(
        line_id.alias("line_id"), "file_name", "line"
    )
