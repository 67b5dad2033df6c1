"""Test that each query with reference SQL returns exactly the same result as that SQL."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from tastemill.queries.catalog import QUERIES
from tastemill.session import configured
from tests.helpers import LOW_LIMITS_CONF, assert_same_table, run_sql

REFERENCE_SQL = {
    name: getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
}

SCENARIOS = {
    "typical_data": ("small_dir", {}),
    "odd_rows_on_the_paths_for_large_data": ("odd_dir", LOW_LIMITS_CONF),
    "empty_tables": ("empty_dir", {}),
}


@pytest.fixture(scope="module", params=SCENARIOS)
def scenario(request, spark):
    """Return the data directory and a result future for each selected query.

    Small queries spend most of their time waiting, so they run concurrently.
    """
    fixture_name, conf = SCENARIOS[request.param]
    data_dir = request.getfixturevalue(fixture_name)
    cases = [
        item.callspec.params
        for item in request.session.items
        if "scenario" in item.fixturenames
    ]
    query_names = [case["name"] for case in cases if case["scenario"] == request.param]

    def run_query(name):
        return QUERIES[name](spark, data_dir).toArrow()

    with configured(spark, conf), ThreadPoolExecutor(4) as pool:
        return data_dir, {name: pool.submit(run_query, name) for name in query_names}


@pytest.mark.parametrize(
    "name", [name for name in REFERENCE_SQL if REFERENCE_SQL[name]]
)
def test_query_matches_reference_sql(scenario, name):
    data_dir, futures = scenario
    assert_same_table(futures[name].result(), run_sql(data_dir, REFERENCE_SQL[name]))
