"""Test that queries with reference SQL match DuckDB and avoid cross joins and row-at-a-time Python UDFs."""

import importlib
import importlib.util
import re

import pytest

from citydesk.plans.catalog import named_queries
from tests.support import assert_results_equal, physical_plan, sql


def iter_queries_with_sql():
    for name, query in named_queries().items():
        module = f"{query.__module__}_sql"
        statement = importlib.util.find_spec(module) and getattr(
            importlib.import_module(module), name.upper(), None
        )
        if statement:
            yield pytest.param(query, statement, id=name)


@pytest.mark.parametrize(("query", "statement"), list(iter_queries_with_sql()))
def test_query_matches_reference_sql(spark, rough, query, statement):
    expected = sql(rough.folder, statement)
    assert expected.num_rows > 0
    result = query(spark, rough.folder)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", physical_plan(result)
    )
    assert_results_equal(result, expected)


def test_all_queries_have_docstrings():
    assert all(query.__doc__ for query in named_queries().values())
