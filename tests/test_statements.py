"""Tests that every query with reference SQL matches it on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from reelmood.plans.catalog import all_queries
from reelmood.plans.statements import has_statement, statement
from tests.compare import assert_same, run_sql

QUERIES = {name: query for name, query in all_queries().items() if has_statement(name)}


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently, as serial runs on small tables leave most cores idle."""

    def run_query(name, data_dir):
        return QUERIES[name](spark, data_dir).toArrow()

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_tests]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_query_matches_reference_sql(request, results, name, tables):
    expected = run_sql(statement(name), request.getfixturevalue(tables))
    assert expected.num_rows > 0 or tables == "empty_dir"
    assert_same(results[name, tables].result(), expected)
