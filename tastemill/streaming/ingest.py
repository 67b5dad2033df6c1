"""Ingest rating files as they arrive."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tastemill.functions.ratings import RATING_COLUMNS
from tastemill.sources.deliveries import RATINGS_CSV_FORMAT
from tastemill.sources.lines import accepted, get_rejected_lines
from tastemill.sources.tables import RATINGS_SCHEMA
from tastemill.streaming.runner import (
    DEFAULT_FILES_PER_BATCH,
    run_streams,
    stream_lines,
)


def follow_deliveries(
    spark: SparkSession,
    deliveries: str,
    output: str,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
    every: str = "",
    file_format: str = "",
) -> DataFrame:
    """Append each incoming rating to ``ratings`` exactly once, no matter how late its duplicates arrive.

    Malformed lines are written to ``quarantine``. Returns the ratings table.
    """
    parsed = RATINGS_CSV_FORMAT.parse(
        stream_lines(spark, deliveries, files_per_batch, file_format)
    )
    deduplicated = (
        accepted(parsed)
        .select(*RATING_COLUMNS)
        .mapInArrow(_deduplicate_map_side, RATINGS_SCHEMA)
        .dropDuplicates()
    )

    def build_append_writer(df: DataFrame, table_name: str) -> DataStreamWriter:
        options = {
            "path": f"{output}/{table_name}",
            "checkpointLocation": f"{output}/_progress/{table_name}",
        }
        return df.writeStream.format("parquet").options(**options)

    run_streams(
        spark,
        build_append_writer(deduplicated, "ratings"),
        build_append_writer(get_rejected_lines(parsed), "quarantine"),
        every=every,
    )
    return spark.read.schema(RATINGS_SCHEMA).parquet(f"{output}/ratings")


def _deduplicate_map_side(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch before the shuffle to avoid skew.

    Streaming deduplication has no map-side step, so every copy of a heavily repeated row would go to a single task.
    """
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()
