"""Create file source streams and run streaming queries that resume from a checkpoint."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tastemill.functions.ratings import RATING_COLUMNS
from tastemill.session import configured
from tastemill.sources.deliveries import RATINGS_CSV_FORMAT
from tastemill.sources.files import is_parquet_path
from tastemill.sources.lines import LINES_SCHEMA, accepted, source_file_name
from tastemill.sources.tables import RATINGS_SCHEMA

DEFAULT_FILES_PER_BATCH = 1000

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def stream_ratings(
    spark: SparkSession, path: str, files_per_batch: int, file_format: str = ""
) -> DataFrame:
    """Stream typed ratings from files arriving under ``path``. See ``stream_lines`` for ``file_format``.

    CSV is parsed strictly as ``userId,movieId,rating,timestamp``. Malformed lines are dropped; use
    ``follow_deliveries`` to quarantine them with their rejection reasons.
    """
    if _is_parquet(spark, path, file_format):
        return (
            spark.readStream.schema(RATINGS_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(_to_glob_pattern(path))
        )
    return accepted(
        RATINGS_CSV_FORMAT.parse(stream_lines(spark, path, files_per_batch, "csv"))
    ).select(*RATING_COLUMNS)


def stream_lines(
    spark: SparkSession, path: str, files_per_batch: int, file_format: str = ""
) -> DataFrame:
    """Stream raw lines from ``csv`` files or from ``parquet`` tables of lines.

    If ``file_format`` is not set, it is inferred from the existing files. An empty directory defaults to ``csv``.
    """
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    if _is_parquet(spark, path, file_format):
        return reader.schema(LINES_SCHEMA).parquet(_to_glob_pattern(path))
    raw_df = reader.text(_to_glob_pattern(path), lineSep="\n")
    return raw_df.select(
        F.lit(None).cast("long").alias("line_id"),
        source_file_name(),
        F.col("value").alias("line"),
    )


def build_foreach_batch_writer(
    stream: DataFrame,
    output: str,
    process_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> DataStreamWriter:
    """Build a checkpointed writer that calls ``process_batch`` with each micro-batch and its ID.

    After a restart, Spark replays the uncommitted batch with the same ID.
    """
    return (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{output}/_progress")
        .foreachBatch(process_batch)
    )


def run_streams(
    spark: SparkSession, *writers: DataStreamWriter, every: str = ""
) -> None:
    """Process all available files and stop, or keep running if ``every`` sets a trigger interval (e.g. ``1 minute``).

    Late ratings are never dropped, so there is no watermark to evict state. The state store therefore defaults to
    RocksDB, which is not limited by executor heap size, unless the session configures another provider.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    queries = []
    try:
        with configured(
            spark,
            {
                _STATE_STORE_PROVIDER_KEY: spark.conf.get(
                    _STATE_STORE_PROVIDER_KEY, None
                )
                or _ROCKSDB_PROVIDER
            },
        ):
            for writer in writers:
                queries.append(writer.trigger(**trigger).start())
        # Poll each query in turn so that a failure in any of them is raised.
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def _is_parquet(spark: SparkSession, path: str, file_format: str) -> bool:
    if file_format not in ("", "csv", "parquet"):
        raise ValueError(
            f"A stream's file format is csv or parquet, not {file_format!r}."
        )
    return file_format == "parquet" if file_format else is_parquet_path(spark, path)


def _to_glob_pattern(path: str) -> str:
    """Return a glob that matches only ``path``. The streaming file source only accepts a single file as a glob."""
    parent, separator, name = path.rstrip("/").rpartition("/")
    return f"{parent}{separator}{{{name}}}"
