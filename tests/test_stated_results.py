"""Test that each deterministic query matches its reference SQL and avoids slow plan operators."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.stated_queries import QUERY_SQL_PAIRS
from tests.support import assert_matches_sql, on_each_write, get_physical_plan

SLOW_OPERATOR_PATTERN = re.compile(
    "Python|Pandas|Arrow|CartesianProduct|NestedLoopJoin"
)


def assert_scales(plan: str) -> None:
    assert not SLOW_OPERATOR_PATTERN.search(plan), plan


def check(spark, query, sql, data_dir):
    result = query(spark, data_dir)
    assert_matches_sql(result, sql, data_dir)
    assert_scales(get_physical_plan(result))


@pytest.fixture(scope="module")
def checks(request, spark):
    """Run the selected cases concurrently, since each uses only one core, and yield their futures.

    Many results are read back from stored tables, so the plan of every write is checked as well.
    """
    cases = [item for item in request.session.items if item.module is request.module]
    pool, futures = ThreadPoolExecutor(6), {}
    with on_each_write(assert_scales):
        for case in cases:
            query, sql, fixture_name = (
                case.callspec.params[key] for key in ("query", "sql", "tables")
            )
            data_dir = request.getfixturevalue(fixture_name)
            futures[case.name] = pool.submit(check, spark, query, sql, data_dir)
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("query", "sql"),
    QUERY_SQL_PAIRS,
    ids=[query.__name__ for query, _ in QUERY_SQL_PAIRS],
)
def test_result_matches_sql(checks, request, query, sql, tables):
    checks[request.node.name].result()
