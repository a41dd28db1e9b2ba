"""Test every query against its SQL specification on realistic, messy and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import row_multiset, run_sql
from tieout.catalog import QUERIES
from tieout.errors import MissingFeedError
from tieout.specs import list_spec_names, build_spec_sql

QUERIES_WITH_SPECS = [name for name in QUERIES if name in list_spec_names()]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future per selected case. Queries run in a thread pool because they mostly wait."""

    def run_query(name, data_dir):
        df = QUERIES[name](spark, data_dir)
        return df.columns, row_multiset(df)

    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.module is request.module and "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (name, tables): pool.submit(run_query, name, request.getfixturevalue(tables))
        for name, tables in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "messy_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SPECS)
def test_query_matches_sql_specification(request, results, name, tables):
    expected_columns, expected_rows = run_sql(
        request.getfixturevalue(tables), build_spec_sql(name)
    )
    columns, rows = results[name, tables].result()
    assert expected_rows
    assert columns == expected_columns
    assert rows == row_multiset(expected_rows)


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables_return_no_rows(results, name, tables):
    if name == "daily_reconciliation":
        assert isinstance(results[name, tables].exception(), MissingFeedError)
    else:
        _, rows = results[name, tables].result()
        assert not rows
