"""Test queries on sample, edge-case and empty tables, against reference SQL where available."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_matches_reference_sql
from tillhouse.catalog import get_all_queries
from tillhouse.sql_definitions import SQL_FILES

QUERIES = get_all_queries()
CONCURRENT_QUERIES = 6


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected test cases concurrently, since each is too small to use all cores."""

    def run_query(name: str, data_dir: str):
        return QUERIES[name](spark.newSession(), data_dir).toArrow()

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["folder"])
        for item in selected_tests
    ]
    with ThreadPoolExecutor(CONCURRENT_QUERIES) as pool:
        yield {
            (name, folder): pool.submit(
                run_query, name, request.getfixturevalue(folder)
            )
            for name, folder in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", [name for name in QUERIES if name in SQL_FILES])
def test_query_matches_reference_sql(request, results, name, folder):
    result = results[name, folder].result()
    assert_matches_reference_sql(result, request.getfixturevalue(folder), name)
    assert (
        result.num_rows > 0 or folder != "awkward_dir"
    ), "the awkward data does not reach this"


@pytest.mark.parametrize("folder", ["empty_dir"])
@pytest.mark.parametrize("name", [name for name in QUERIES if name not in SQL_FILES])
def test_estimates_and_models_return_no_rows_for_empty_input(results, name, folder):
    assert results[name, folder].result().num_rows == 0
