"""Test the operators that distribute skewed joins and global ordering across multiple tasks."""

from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tastemill.operators.ordering import (
    add_cumulative_sum,
    min_max_scale,
    top_k_per_group,
)
from tastemill.operators.skew import (
    count_rows_per_key,
    skew_aware_join,
    prefilter_by_keys,
    measure_table_size,
)
from tastemill.session import BROADCAST_BYTES_KEY, configured
from tests.helpers import rows


@pytest.fixture
def facts(spark):
    """Return a skewed fact table of 3,000 rows, half of which have key 0."""
    return spark.range(3000).select(
        "id", F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 400).alias("key")
    )


def test_only_skewed_key_is_detected_as_hot(cramped, facts):
    key_stats = count_rows_per_key(facts, "key")
    assert (key_stats.n_keys, key_stats.n_rows, key_stats.highest["n_rows"]) == (
        201,
        3000,
        1500,
    )
    assert rows(key_stats.hot()) == [(0, 1500)]


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_skew_aware_join_matches_regular_join(spark, any_limits, facts, how):
    lookup_df = spark.range(200).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("value")
    )
    expected = facts.join(lookup_df, "key", how)
    assert rows(
        skew_aware_join(facts, lookup_df, "key", how=how), *expected.columns
    ) == rows(expected)


def test_skew_aware_join_distributes_hot_key_across_partitions(spark, cramped, facts):
    joined = skew_aware_join(
        facts, spark.range(400).toDF("key").withColumn("value", -F.col("key")), "key"
    )
    partition_counts = (
        joined.groupBy(F.spark_partition_id()).agg(F.count("value")).collect()
    )
    assert max(count for _, count in partition_counts) < 3000 / 3


def test_broadcast_depends_on_measured_bytes_not_row_count(spark, facts):
    narrow = spark.range(10).toDF("key")
    wide = narrow.withColumn("texts", F.array(F.repeat(F.lit("x"), 5000)))
    with configured(spark, {BROADCAST_BYTES_KEY: 10_000}):
        assert (
            measure_table_size(narrow).broadcastable
            and not measure_table_size(wide).broadcastable
        )
        assert prefilter_by_keys(facts, measure_table_size(narrow)).count() == 1540
        assert (
            prefilter_by_keys(
                facts, measure_table_size(spark.range(1, 5000).toDF("key"))
            ).count()
            == 3000
        )


def test_cumulative_sum_handles_groups_spanning_partitions(any_limits, facts):
    summed = add_cumulative_sum(
        facts, [F.desc("id")], F.col("id"), "total", within=["key"]
    )
    groups = facts.toPandas().sort_values("id", ascending=False).groupby("key")["id"]
    assert rows(summed, "id", "total") == sorted(
        pair for _, ids in groups for pair in zip(ids, accumulate(ids))
    )


def test_cumulative_sum_assigns_global_row_numbers(any_limits, facts):
    numbered = add_cumulative_sum(facts, ["key", "id"], F.lit(1), "number")
    assert [number for *_, number in rows(numbered, "key", "id", "number")] == list(
        range(1, 3001)
    )


@pytest.mark.parametrize("k", [3, 1200])
def test_top_k_per_group_below_and_above_window_group_limit_threshold(facts, k):
    top_k_df = top_k_per_group(facts, ["key"], [F.desc("id")], k).where("key = 0")
    assert rows(top_k_df, "pos", "id") == [
        (pos, 3000 - 2 * pos) for pos in range(1, k + 1)
    ]


def test_min_max_scale_handles_constant_and_null_values(spark):
    values = [(1, 2.0, 7.0, None), (2, 6.0, 7.0, None), (3, None, None, None)]
    df = spark.createDataFrame(values, "id int, a double, b double, c double")
    scaled = min_max_scale(df, {"x": "a", "y": "b", "z": "c"})
    assert rows(scaled, "id", "x", "y", "z") == [
        (1, 0.0, 0.0, None),
        (2, 1.0, 0.0, None),
        (3, None, None, None),
    ]
