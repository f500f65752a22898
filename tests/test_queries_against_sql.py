"""Check that each query with reference SQL matches DuckDB's result for that SQL."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from lapsewise import plans
from lapsewise.execution import tuned
from lapsewise.plans.datasets import prepare_in_batches
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_same_rows,
    get_data_dir,
    connect_duckdb,
)


def iter_queries_with_sql():
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if module_info.name.endswith("_sql") and not module_info.name.endswith(
            "inputs_sql"
        ):
            statements = vars(importlib.import_module(module_info.name))
            module = importlib.import_module(module_info.name.removesuffix("_sql"))
            for name, query in vars(module).items():
                defined_in_module = (
                    getattr(query, "__module__", None) == module.__name__
                )
                if (
                    defined_in_module
                    and not name.startswith("_")
                    and name.upper() in statements
                ):
                    yield query, statements[name.upper()]


SQL_BY_QUERY = dict(iter_queries_with_sql())

pytestmark = pytest.mark.parametrize("query", SQL_BY_QUERY)


def submit_all_queries(spark, data_dir):
    """Return a future per query. Queries run concurrently because they mostly wait on small data."""
    with ThreadPoolExecutor(4) as pool:
        return {
            query: pool.submit(lambda q: q(spark, data_dir).toArrow(), query)
            for query in SQL_BY_QUERY
        }


@pytest.fixture(scope="module")
def sample_results(spark):
    return submit_all_queries(spark, get_data_dir("sf0.001"))


@pytest.fixture(scope="module")
def odd_results(spark, odd_dir):
    with tuned(spark, CLUSTER_LIKE_CONF):
        return submit_all_queries(spark, odd_dir)


@pytest.fixture(scope="module")
def unusable_results(spark, unusable_dir):
    return submit_all_queries(spark, unusable_dir)


def assert_query_matches_sql(results, query, data_dir):
    actual = results[query].result()
    expected = connect_duckdb(data_dir).sql(SQL_BY_QUERY[query]).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def test_matches_sql_on_sample_tables(sample_results, query):
    assert_query_matches_sql(sample_results, query, get_data_dir("sf0.001"))


def test_matches_sql_on_edge_cases_across_partitions(odd_results, odd_dir, query):
    assert_query_matches_sql(odd_results, query, odd_dir)


def test_handles_input_with_no_valid_rows(unusable_results, unusable_dir, query):
    if query is prepare_in_batches:
        with pytest.raises(ValueError, match="No sale has both a date and a card"):
            unusable_results[query].result()
    else:
        assert_query_matches_sql(unusable_results, query, unusable_dir)
