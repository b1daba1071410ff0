"""Compare named queries with their equivalent SQL on sample data and edge-case data."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from tests.comparing import assert_same_result, run_sql
from tests.conditions import large_data_paths
from threadmill.plans.catalog import get_equivalent_sql, get_named_queries

QUERIES = get_named_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if get_equivalent_sql(name)]


def check(spark, name: str, data_dir: str) -> int:
    """Assert that the query matches its equivalent SQL, if any, and return its row count."""
    result_df = QUERIES[name](spark, data_dir)
    if name not in QUERIES_WITH_SQL:
        return result_df.toArrow().num_rows
    expected = run_sql(data_dir, get_equivalent_sql(name))
    assert_same_result(result_df, expected)
    return expected.num_rows


def run_checks_concurrently(
    request, spark, data_dir: str
) -> Iterator[dict[str, Future]]:
    """Run a test class's selected checks concurrently, since one small query leaves cores idle."""
    selected_tests = (test for test in request.session.items if test.cls is request.cls)
    names = [test.callspec.params["name"] for test in selected_tests]
    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(check, spark, name, data_dir) for name in names}
    pool.shutdown(cancel_futures=True)


class TestOnSampleData:
    @pytest.fixture(scope="class")
    @classmethod
    def checks(cls, request, spark, data_root):
        yield from run_checks_concurrently(request, spark, str(data_root / "sf0.01"))

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_matches_sql(self, checks, name):
        assert checks[name].result() > 0


class TestOnAwkwardRowsAsIfLarge:
    @pytest.fixture(scope="class")
    @classmethod
    def checks(cls, request, spark, awkward_dir):
        with large_data_paths(spark):
            yield from run_checks_concurrently(request, spark, awkward_dir)

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_matches_sql(self, checks, name):
        assert checks[name].result() > 0
