"""Vector arithmetic on Spark array columns, and conversions between Arrow lists and NumPy matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

ArrowColumn = pa.Array | pa.ChunkedArray

_UNROLLED_TERMS = 64


def dot(left: str, right: str) -> Column:
    """Compute the dot product of two equal-length array columns, in double precision.

    Spark interprets higher-order functions but generates code for plain arithmetic, so the leading terms are
    unrolled. This is about three times as fast.
    """
    terms = [
        f"coalesce(double(get({left}, {i})) * get({right}, {i}), 0D)"
        for i in range(_UNROLLED_TERMS)
    ]
    tail_slices = ", ".join(
        f"slice({name}, {_UNROLLED_TERMS + 1}, size({name}))" for name in (left, right)
    )
    terms.append(
        f"aggregate(zip_with({tail_slices}, (a, b) -> double(a) * b), 0D, (total, term) -> total + term)"
    )
    return F.expr(" + ".join(terms))


def squared_norm(vector: Column) -> Column:
    """Compute the squared L2 norm of an array column, in double precision."""
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def euclidean_distance(left: Column, right: Column) -> Column:
    """Compute the Euclidean distance between two array columns, in double precision."""
    return F.sqrt(
        squared_norm(F.zip_with(left, right, lambda a, b: a.cast("double") - b))
    )


def flatten_values(lists: ArrowColumn) -> np.ndarray:
    """Flatten an Arrow list column into a NumPy array."""
    return pc.list_flatten(lists).to_numpy()


def list_offsets(lists: ArrowColumn) -> np.ndarray:
    """Return each list's start offset in the output of ``flatten_values``, followed by the total length."""
    return np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())])


def to_matrix(lists: ArrowColumn, dtype: type = np.float64) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return np.asarray(flatten_values(lists), dtype).reshape(len(lists), -1)


def to_list_array(
    values: np.ndarray, lengths: np.ndarray | None = None
) -> pa.ListArray:
    """Build an Arrow list array from the rows of a matrix, or from flat values split by ``lengths``."""
    if lengths is None:
        lengths = np.full(values.shape[0], values.shape[1])
    offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.array(values.reshape(-1)))
