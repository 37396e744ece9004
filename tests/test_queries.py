"""Run every query on typical, edge-case and empty data, comparing with reference SQL if defined."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cartlake.queries.catalog import QUERIES, get_reference_sql
from cartlake.sources.shop import Inputs
from tests.comparison import assert_matches_sql, get_physical_plan

SHOP_FIXTURES = ("shop", "odd_shop_planned_as_large", "empty_shop")
MAX_CONCURRENT_QUERIES = 6


@pytest.fixture(scope="module")
def odd_shop_planned_as_large(spark, odd_shop):
    """Return the edge-case data with auto-broadcast disabled, so joins are planned as at scale."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return Inputs(session, odd_shop.folder)


def check(name, inputs):
    result_df = QUERIES[name](inputs.spark, inputs.folder)
    plan = get_physical_plan(result_df)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan
    if sql := get_reference_sql(name):
        assert_matches_sql(result_df, sql, inputs)
    else:
        assert result_df.isEmpty() == inputs.products.isEmpty()


@pytest.fixture(scope="module", params=SHOP_FIXTURES)
def checks(request):
    """Check the selected queries concurrently, since each mostly waits on small Spark jobs."""
    inputs = request.getfixturevalue(request.param)
    selected_tests = request.session.items
    cases = [
        item.callspec.params for item in selected_tests if "checks" in item.fixturenames
    ]
    query_names = [case["name"] for case in cases if case["checks"] == request.param]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    yield {name: pool.submit(check, name, inputs) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query(checks, name):
    checks[name].result()
