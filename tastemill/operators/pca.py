"""Principal component analysis (PCA) of a vector table.

Spark aggregates the covariance, and only that small matrix is decomposed on the driver. MLlib's ``PCA`` is not
used because it does not center its output, normalize the components' signs or report their variances.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.vectors import to_list_array, to_matrix
from tastemill.operators.blocks import sum_batch_summaries


class PrincipalComponents(NamedTuple):
    """A fitted PCA. ``axes`` has unit columns in descending sample variance, each with its largest loading positive."""

    n_vectors: int
    mean: np.ndarray
    variances: np.ndarray
    axes: np.ndarray


def compute_moments(
    vectors: DataFrame, origin: np.ndarray
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the count, sum and sum of outer products of ``features`` after subtracting ``origin``."""

    def compute_gram_matrix(batch: np.ndarray) -> np.ndarray:
        augmented = np.column_stack([np.ones(len(batch)), batch - origin])
        return augmented.T @ augmented

    gram_matrix = sum_batch_summaries(
        vectors, compute_gram_matrix, (len(origin) + 1, len(origin) + 1)
    )
    return int(gram_matrix[0, 0]), gram_matrix[0, 1:], gram_matrix[1:, 1:]


def fit_pca(vectors: DataFrame) -> PrincipalComponents:
    """Fit PCA by eigendecomposition of the covariance matrix of the centered, unscaled ``features``."""
    # Shift by one of the vectors to avoid catastrophic cancellation when the data has a large common offset.
    first_row = vectors.select("features").first()
    if first_row is None:
        return PrincipalComponents(0, np.zeros(0), np.zeros(0), np.zeros((0, 0)))
    origin = np.array(first_row[0], np.float64)
    n, vector_sum, outer_product_sum = compute_moments(vectors, origin)
    variances, axes = np.linalg.eigh(
        (outer_product_sum - np.outer(vector_sum, vector_sum) / n) / max(n - 1, 1)
    )
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(axes))])
    variances[variances <= variances[-1] * len(variances) * np.finfo(float).eps] = 0
    return PrincipalComponents(
        n, origin + vector_sum / n, variances[::-1], axes[:, ::-1]
    )


def reduce_dimensions(vectors: DataFrame, k: int) -> DataFrame:
    """Project each ``id``'s ``features`` onto the first ``k`` principal components."""
    components = fit_pca(vectors)
    # Mask zero-variance components so their coordinates are exactly zero rather than floating-point noise.
    axes = (components.axes * (components.variances > 0))[:, :k]
    project = partial(_project_batches, components.mean, np.ascontiguousarray(axes.T))
    return vectors.select("id", "features").mapInArrow(
        project, "id long, features array<double>"
    )


def plane(vectors: DataFrame) -> DataFrame:
    """Project vectors onto the first two principal components and return ``id, x, y``."""
    return to_xy_points(reduce_dimensions(vectors, 2))


def to_xy_points(vectors: DataFrame) -> DataFrame:
    """Return ``id, x, y`` from the first two elements of ``features``."""
    x, y = (
        F.coalesce(F.get("features", index), F.lit(0)).cast("double")
        for index in range(2)
    )
    return vectors.select("id", x.alias("x"), y.alias("y"))


def compute_explained_variance(vectors: DataFrame) -> DataFrame:
    """Return each component's variance, explained variance ratio and cumulative ratio. Empty below two vectors."""
    components = fit_pca(vectors)
    variances = components.variances if components.n_vectors > 1 else np.zeros(0)
    variance_table = pa.table(
        {
            "component": np.arange(len(variances)) + 1,
            "component_variance": variances,
            "so_far": variances.cumsum(),
        }
    )
    total_variance = F.lit(float(variances.sum()))
    return vectors.sparkSession.createDataFrame(variance_table).select(
        "component",
        "component_variance",
        F.try_divide("component_variance", total_variance).alias("share"),
        F.try_divide("so_far", total_variance).alias("cumulative_share"),
    )


def _project_batches(
    mean: np.ndarray, axes: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # Unlike matrix multiplication, einsum yields bitwise-identical coordinates for identical vectors.
        coordinates = np.einsum("ij,kj->ik", to_matrix(batch["features"]) - mean, axes)
        yield pa.record_batch(
            {"id": batch["id"], "features": to_list_array(coordinates)}
        )
