"""Compare each named query with its reference SQL on sample, edge-case and empty tables."""

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from reachmark.queries.catalog import QUERIES, get_query_sql
from tests.comparing import assert_matches_sql, physical_plan

SESSION_BY_DATASET = {
    "sample_dir": "spark",
    "awkward_dir": "spread_spark",
    "empty_dir": "spark",
}


def check(spark: SparkSession, name: str, data_dir: str) -> None:
    result_df = QUERIES[name](spark, data_dir)
    sql = get_query_sql(name)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", physical_plan(result_df)
    )
    if sql is None:
        result_df.collect()
    else:
        assert_matches_sql(result_df, sql, data_dir)


@pytest.fixture(scope="module")
def checks(request) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected checks concurrently, since one small query leaves most cores idle."""
    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if getattr(item, "function", None) is test_query
    ]
    get_fixture = request.getfixturevalue
    pool = ThreadPoolExecutor(6)
    yield {
        (name, tables): pool.submit(
            check, get_fixture(SESSION_BY_DATASET[tables]), name, get_fixture(tables)
        )
        for name, tables in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", SESSION_BY_DATASET)
def test_query(checks, name, tables):
    checks[name, tables].result()


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
