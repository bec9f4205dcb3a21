"""Tests that every query expressible in SQL returns the same rows as its reference SQL in DuckDB."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import LARGE_DATA_SETTINGS, assert_same_rows, run_sql
from wakeline.queries.catalog import QUERIES
from wakeline.session import session_settings


def get_reference_sql(query_name):
    module_name = f"{QUERIES[query_name].__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), query_name.upper(), None
    )


REFERENCE_SQL = {name: sql for name in QUERIES if (sql := get_reference_sql(name))}


@pytest.fixture(scope="class")
def results(request, spark, data_dir):
    """Run the class's selected queries concurrently, since one query on small tables leaves most cores idle."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    with session_settings(spark, request.cls.settings), ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), QUERIES[name]
            )
            for name in query_names
        }
        pool.shutdown(cancel_futures=True)


class TestOnSampleTables:
    settings = {}

    @pytest.fixture(scope="class")
    @staticmethod
    def data_dir(data_root):
        return str(data_root / "sf0.01")

    @pytest.mark.parametrize("name", REFERENCE_SQL)
    def test_same_rows(self, results, data_dir, name):
        assert results[name].result().num_rows > 0
        assert_same_rows(results[name].result(), run_sql(REFERENCE_SQL[name], data_dir))


class TestOnAwkwardTablesCutIntoSlices(TestOnSampleTables):
    settings = LARGE_DATA_SETTINGS

    @pytest.fixture(scope="class")
    @staticmethod
    def data_dir(awkward_dir):
        return awkward_dir


class TestOnEmptyTables:
    settings = {}
    rows_without_input = {
        "sigma_clipped_limits": 3,
        "approx_tail_quantiles": 12,
        "profile_poll_files": 4,
        "evaluate_detector": 3,
    }

    @pytest.fixture(scope="class")
    @staticmethod
    def data_dir(empty_dir):
        return empty_dir

    @pytest.mark.parametrize("name", QUERIES)
    def test_same_rows(self, results, data_dir, name):
        if name in REFERENCE_SQL:
            assert_same_rows(
                results[name].result(), run_sql(REFERENCE_SQL[name], data_dir)
            )
        else:
            assert results[name].result().num_rows == self.rows_without_input.get(
                name, 0
            )
