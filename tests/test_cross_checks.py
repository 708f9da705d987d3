"""Cross-check each named query against its DuckDB SQL on edge-case, typical and empty datasets."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from laneledger.plans import extracts
from laneledger.plans.catalog import get_cross_check_sql, get_named_queries
from tests.comparing import assert_matches_cross_check, physical_plan

QUERIES = get_named_queries()

# Extracts only select from the reports, so one dataset is enough to cover them.
CASES = [
    (folder, name)
    for folder in ("awkward_dir", "small_dir", "empty_dir")
    for name in get_cross_check_sql()
    if folder == "awkward_dir" or QUERIES[name].__module__ != extracts.__name__
]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected cases concurrently, since a single small query underutilizes Spark."""

    def check_query(name, data_dir):
        result_df = QUERIES[name](spark.newSession(), data_dir)
        assert not re.search(
            "Cartesian|NestedLoop|EvalPython", physical_plan(result_df)
        )
        assert_matches_cross_check(result_df, name, data_dir)

    tests = [test for test in request.session.items if test.module is request.module]
    selected_cases = [
        (test.callspec.params["folder"], test.callspec.params["name"]) for test in tests
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (folder, name): pool.submit(check_query, name, request.getfixturevalue(folder))
        for folder, name in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder, name", CASES)
def test_query_matches_reference_sql(comparisons, folder, name):
    comparisons[folder, name].result()
