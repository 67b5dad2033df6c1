"""Test that connected components converges in few iterations regardless of the shuffle partition count."""

import numpy as np

from tastemill.llm.components import connected_components
from tastemill.session import configured
from tests import helpers


def test_small_graph_converges_in_one_pass_with_many_shuffle_partitions(spark):
    chain = np.random.default_rng(6).permutation(300).tolist()
    edges = spark.createDataFrame(list(zip(chain, chain[1:])), "node long, root long")
    settings = {
        "spark.sql.shuffle.partitions": 40,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, settings), helpers.recorded_stages(spark) as stages:
        assert helpers.rows(connected_components(edges)) == [
            (node, 0) for node in range(1, 300)
        ]
    assert len(stages) < 16
