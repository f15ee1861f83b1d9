"""Check that each query with reference SQL returns the same rows as that SQL on typical, edge-case and empty data."""

import importlib
import pkgutil
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pytest

from orderlens import plans, streaming
from tests.support import assert_same_rows, run_sql


def discover_reference_queries() -> Iterator[tuple[Callable, str]]:
    """Yield (function, SQL) for each function with a matching uppercase constant in its sibling ``_sql`` module."""
    for package in (plans, streaming):
        module_names = {
            module.name for module in pkgutil.iter_modules(package.__path__)
        }
        for name in sorted(
            name for name in module_names if f"{name}_sql" in module_names
        ):
            impl, sql = (
                importlib.import_module(f"{package.__name__}.{module}")
                for module in (name, f"{name}_sql")
            )
            for function in filter(callable, vars(impl).values()):
                if function.__module__ == impl.__name__ and hasattr(
                    sql, function.__name__.upper()
                ):
                    yield function, getattr(sql, function.__name__.upper())


REFERENCE_SQL = dict(discover_reference_queries())


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected test cases concurrently, since single-threaded planning dominates a small query's runtime."""

    def run_query(query, data_dir):
        result_df = query(spark, data_dir)
        return result_df.columns, result_df.collect()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_same_rows_as_sql
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["query"], case["data"]): pool.submit(
            run_query, case["query"], request.getfixturevalue(case["data"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["shop_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_same_rows_as_sql(request, results, query, data):
    expected = run_sql(request.getfixturevalue(data), REFERENCE_SQL[query])
    columns, rows = results[query, data].result()
    assert columns == [name for name, *_ in expected.description]
    assert_same_rows(rows, expected.fetchall())
