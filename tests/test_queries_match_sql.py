"""Tests that every deterministic built-in query exactly matches its DuckDB reference SQL."""

from __future__ import annotations

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgerframe.plans.directory import Query, all_queries
from tests.support import assert_matches_sql


def get_reference_sql(query: Query) -> str | None:
    module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query.__name__.upper(), None)


QUERIES = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}


@pytest.fixture(scope="module")
def results(spark, sample, request):
    """Yield a future per selected query. Small queries mostly wait, so they run concurrently."""
    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.originalname == "test_query_matches_its_sql"
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(lambda q=QUERIES[name]: q(spark, sample).toArrow())
        for name in selected_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_its_sql(name, results, sample):
    assert_matches_sql(results[name].result(), sample, get_reference_sql(QUERIES[name]))
