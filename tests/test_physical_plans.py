"""Test the physical plan properties needed to scale, such as pushdown, shuffles and join strategies."""

import re
from contextlib import ExitStack

import pytest

from tastemill.operators.holdout import latest_ratings
from tastemill.operators.model import FactorModel, recommend
from tastemill.operators.popularity import top_movies
from tastemill.operators.skew import SkewAwareJoiner, measure_table_size
from tastemill.operators.tags import build_tag_text
from tastemill.queries.catalog import QUERIES
from tastemill.queries.dataset import Dataset
from tastemill.sources.deliveries import RATINGS_CSV_FORMAT
from tastemill.sources.lines import accepted, read_lines
from tastemill.workspace import materialize

PAIRWISE_QUERIES = [
    "ranking_report",
    "recommend_top_100",
    "movie_corating_neighbors",
    "holdout_time_leakage",
    "list_diversity_summary",
]


@pytest.fixture
def plan(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.fixture
def data(spark, small_dir):
    return Dataset(spark, small_dir)


def test_validity_filter_is_pushed_down_to_scan(data, plan):
    assert "GreaterThanOrEqual(rating,0.5), LessThanOrEqual(rating,5.0)" in plan(
        data.movie_totals
    )


def test_tag_text_prunes_unused_columns(data, plan):
    assert "ReadSchema: struct<movie_id:bigint,tag:string>" in plan(
        build_tag_text(data.tags)
    )


def test_latest_ratings_applies_window_limit_before_shuffle(data, plan):
    assert "row_number(), 3, Partial" in plan(latest_ratings(data.ratings, 3))


def test_top_movies_avoids_global_sort(data, plan):
    assert "TakeOrderedAndProject" in plan(top_movies(data.movie_totals))


def test_recommend_does_not_shuffle_users_for_small_catalog(spark, data, plan):
    users = materialize(
        data.model.users.repartition(spark.sparkContext.defaultParallelism)
    )
    assert "Exchange" not in plan(recommend(FactorModel(users, data.model.movies)))


def test_repeated_joins_shuffle_fact_table_only_once(cramped, data, capsys):
    with ExitStack() as scope:
        joined = SkewAwareJoiner(data.ratings, "movie_id", scope=scope).join(
            measure_table_size(data.movie_totals)
        )
        joined.collect()
        joined.explain()
    plan_above_cache = capsys.readouterr().out.split("InMemoryRelation")[0]
    assert "SortMergeJoin" in plan_above_cache and "Exchange" not in plan_above_cache


def test_csv_parser_splits_each_line_only_once(spark, data, plan):
    parsed = accepted(
        RATINGS_CSV_FORMAT.parse(read_lines(spark, data.path("rating_lines")))
    )
    assert plan(parsed.filter("user_id > 5")).count("split(") == 1


@pytest.mark.parametrize("name", PAIRWISE_QUERIES)
def test_pairwise_queries_avoid_cross_joins_and_row_wise_python_udfs(
    spark, small_dir, plan, name
):
    plan_text = plan(QUERIES[name](spark, small_dir))
    assert not any(
        node in plan_text
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    )


@pytest.mark.parametrize(
    "name",
    [
        "recommend_top_100",
        "rating_prediction_error",
        "movie_audience_top_20",
        "hit_movies",
    ],
)
def test_only_hot_keys_are_broadcast_above_size_threshold(
    spark, cramped, odd_dir, plan, name
):
    broadcasts = re.findall(
        r"\) BroadcastExchange\nInput \[\d+\]: (.*)",
        plan(QUERIES[name](spark, odd_dir)),
    )
    assert all(
        re.fullmatch(r"\[\w+#\w+, _salts#\w+\]", columns) for columns in broadcasts
    )
