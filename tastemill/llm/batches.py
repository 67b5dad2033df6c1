"""Run vectorized functions over a DataFrame in Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastemill.operators.blocks import ensure_parallelism

SLICE_BYTES = 1 << 19
_ROW_OVERHEAD_BYTES = 128
_MERGE_CHUNK_SIZE = 1 << 16


def prepare_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id, text`` and ``extra_cols``, fill null texts with "", and ensure enough parallelism."""
    texts_df = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce("text", F.lit("")).alias("text"),
        *extra_cols,
    )
    return ensure_parallelism(texts_df, "doc_id")


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices of about ``target_bytes``. Oversized rows are never split."""
    for batch in batches:
        row_bytes = np.full(len(batch), _ROW_OVERHEAD_BYTES)
        for column in batch.columns:
            if column.type in (
                pa.string(),
                pa.binary(),
                pa.large_string(),
                pa.large_binary(),
            ):
                row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
        starts = np.flatnonzero(
            np.diff((np.cumsum(row_bytes) - row_bytes) // target_bytes, prepend=-1)
        )
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable],
    schema: str,
    target_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to every slice of ``df``. It must return the columns of ``schema`` in order."""
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, target_bytes):
            yield pa.record_batch(list(func(batch)), schema=output_schema)
        # Python workers are reused, and would otherwise retain the peak memory of their largest task indefinitely.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], Iterable], schema: str
) -> DataFrame:
    """Like ``map_slices``, but apply ``func`` to each group. The caller must bound the group size."""
    output_schema = arrow_schema(schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.table(list(func(group)), schema=output_schema), schema
    )


def sum_arrays(
    df: DataFrame,
    update: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
    finalize: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> np.ndarray:
    """Aggregate ``df`` into an array by calling ``update(acc, batch)``, which adds each slice to ``acc`` in place.

    Per-task partial sums are merged in chunks. ``finalize`` transforms the sums element-wise before they are collected.
    """
    length = int(np.prod(shape))
    schema = "start long, stripe binary"

    def serialize_chunk(start: int, chunk: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"start": [start], "stripe": [chunk.tobytes()]})

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc = np.zeros(length)
        for batch in split_batches(batches):
            update(acc.reshape(shape), batch)
        for start in range(0, length, _MERGE_CHUNK_SIZE):
            if (chunk := acc[start : start + _MERGE_CHUNK_SIZE]).any():
                yield serialize_chunk(start, chunk)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for start, chunk in zip(batch["start"].to_pylist(), batch["stripe"]):
                sums[start] = sums.get(start, 0) + np.frombuffer(chunk.as_py())
        yield from (
            serialize_chunk(start, finalize(chunk)) for start, chunk in sums.items()
        )

    result = finalize(np.zeros(1)).repeat(length)
    for start, chunk in (
        df.mapInArrow(accumulate, schema)
        .repartition("start")
        .mapInArrow(merge, schema)
        .collect()
    ):
        result[start : start + _MERGE_CHUNK_SIZE] = np.frombuffer(chunk, result.dtype)
    return result.reshape(shape)


def make_text_udf(
    func: Callable[[pa.Array], np.ndarray],
) -> Callable[[Column | str], Column]:
    """Wrap ``func`` in an Arrow UDF that returns one double per text, for filtering documents without a shuffle."""

    @F.arrow_udf("double")
    def apply(texts: pa.Array) -> pa.Array:
        batches = split_batches([pa.record_batch({"text": texts.fill_null("")})])
        return pa.array(
            np.concatenate([np.zeros(0), *(func(batch["text"]) for batch in batches)])
        )

    return apply
