"""Registry for looking up and running queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tastemill.queries import (
    baseline,
    descriptions,
    errors,
    factor_space,
    ingestion,
    metrics,
    recommendations,
    splitting,
    streams,
    training,
)
from tastemill.sources.files import prepare_output_paths
from tastemill.sources.tables import write_parquet

_QUERY_MODULES = (
    splitting,
    ingestion,
    descriptions,
    baseline,
    training,
    recommendations,
    metrics,
    errors,
    factor_space,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def run_query(
    spark: SparkSession, name: str, data: str, output: str = "", overwrite: bool = False
) -> DataFrame:
    """Run a predefined query on a data directory. If ``output`` is set, write the result there as the ``name`` table."""
    if name not in QUERIES:
        raise ValueError(
            f"There is no query {name!r}. Choose from: {', '.join(sorted(QUERIES))}."
        )
    if not output:
        return QUERIES[name](spark, data)
    [table_path] = prepare_output_paths(spark, output, name, overwrite=overwrite)
    return write_parquet(QUERIES[name](spark, data), table_path)
