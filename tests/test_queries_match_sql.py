"""Check each query that has reference SQL against it on typical, edge-case and empty data."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from gridfence import plans
from gridfence.session import overridden
from tests.comparison import assert_matches_sql, iter_queries_with_sql
from tests.tables import LARGE_DATA_SETTINGS

QUERIES = {
    query.__name__: (query, sql)
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    for query, sql in iter_queries_with_sql(importlib.import_module(module.name))
}
SETTINGS = {"small_dir": {}, "odd_dir": LARGE_DATA_SETTINGS, "empty_dir": {}}


@pytest.fixture(scope="module", params=SETTINGS)
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since each one leaves most cores idle."""
    data_dir = request.getfixturevalue(request.param)
    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }

    def compare(name):
        query, sql = QUERIES[name]
        session = spark.newSession()
        with overridden(session, SETTINGS[request.param]):
            assert_matches_sql(query(session, data_dir), sql, data_dir)

    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(compare, name) for name in QUERIES if name in selected_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
