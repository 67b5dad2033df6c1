"""Top-k, cumulative sums and min-max scaling that avoid sorting a large group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemill.functions.draws import hash_bucket
from tastemill.session import get_resource_limits
from tastemill.workspace import materialize_with_metrics

SortOrder = Sequence[Column | str]


def top_k_per_group(
    df: DataFrame, keys: SortOrder, order_by: SortOrder, k: int, rank_col: str = "pos"
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark limits each group to ``k`` rows in every map task, so skewed groups are small by the time they are
    shuffled. That optimization only applies up to a threshold for ``k``; above it, a salted first pass is used.
    """
    if not keys:
        df = df.orderBy(*order_by).limit(k)
    elif k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salt = hash_bucket(
            get_resource_limits(df.sparkSession).shuffle_partitions, *df.columns
        )
        df = _filter_by_row_number(df, [*keys, salt], order_by, k, rank_col)
    return _filter_by_row_number(df, keys, order_by, k, rank_col).withColumn(
        rank_col, F.col(rank_col).cast("long")
    )


def add_cumulative_sum(
    df: DataFrame,
    order_by: SortOrder,
    value: Column,
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, the inclusive cumulative sum of ``value``, grouped by the ``within`` columns.

    Rows are range-partitioned, so a large group spans many tasks. Each partition is summed independently, then
    its first group is offset by that group's total from preceding partitions. ``order_by`` must be unique within
    a group, and the group columns must not be null. A ``value`` of 1 yields row numbers.
    """
    range_partitioned_df = df.withColumn(output_col, value).repartitionByRange(
        *within, *order_by
    )
    partitioned_df, metrics = materialize_with_metrics(
        range_partitioned_df.withColumn("_slice", F.spark_partition_id()),
        last=F.max("_slice"),
    )
    cumulative_window = (
        Window.partitionBy("_slice", *within)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_df = partitioned_df.repartitionById(
        (metrics["last"] or 0) + 1, "_slice"
    ).withColumn(output_col, F.sum(output_col).over(cumulative_window))
    if metrics["last"]:
        # Only a partition's first and last groups can cross its boundaries, so broadcast at most two rows each.
        cumulative_df = cumulative_df.join(
            F.broadcast(_compute_partition_offsets(partitioned_df, output_col, within)),
            ["_slice", *within],
            "left",
        )
        cumulative_df = cumulative_df.withColumn(
            output_col, F.col(output_col) + F.coalesce("_carried", F.lit(0))
        )
    return cumulative_df.select(*df.columns, output_col)


def min_max_scale(df: DataFrame, column_map: Mapping[str, str]) -> DataFrame:
    """Add columns min-max scaled to [0, 1]. ``column_map`` maps each output column to its input column.

    Constant columns scale to 0, and nulls are preserved.
    """
    range_exprs = {
        output_col: F.struct(F.min(input_col), F.max(input_col))
        for output_col, input_col in column_map.items()
    }
    df, metrics = materialize_with_metrics(df, **range_exprs)
    for output_col, input_col in column_map.items():
        min_value, max_value = metrics[output_col]
        value_range = 1.0 if min_value == max_value else max_value - min_value
        df = df.withColumn(
            output_col, (F.col(input_col) - F.lit(min_value)) / value_range
        )
    return df


def _filter_by_row_number(
    df: DataFrame, keys: SortOrder, order_by: SortOrder, k: int, rank_col: str
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def _compute_partition_offsets(
    partitioned_df: DataFrame, value_col: str, within: Sequence[str]
) -> DataFrame:
    """Return the total from preceding partitions for the first and last group of each partition."""
    subtotals_df = partitioned_df.groupBy("_slice", *within).agg(
        F.sum(value_col).alias("_part")
    )
    subtotal = F.struct(*within, "_part")
    boundary_groups_df = subtotals_df.groupBy("_slice").agg(
        F.array_distinct(F.array(F.min(subtotal), F.max(subtotal))).alias("_ends")
    )
    preceding_window = (
        Window.partitionBy(*within)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return boundary_groups_df.select("_slice", F.inline("_ends")).select(
        "_slice", *within, F.sum("_part").over(preceding_window).alias("_carried")
    )
