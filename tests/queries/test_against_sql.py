"""Test that every built-in query with a reference SQL statement returns the same rows as that SQL."""

import importlib
import pkgutil

import pytest

from nightloom import queries
from nightloom.operators.quality import LoadRefused
from nightloom.queries import scans
from tests.support.compare import assert_matches_sql


def _discover_queries_with_sql():
    for module_info in pkgutil.iter_modules(queries.__path__):
        module = importlib.import_module(f"{queries.__name__}.{module_info.name}")
        for name, query in vars(module).items():
            sql = getattr(module, f"{name.upper()}_SQL", None)
            if sql and query is not scans.require_rows:
                yield pytest.param(query, sql, id=name)


@pytest.mark.parametrize(("query", "sql"), list(_discover_queries_with_sql()))
def test_query_matches_reference_sql(query, sql, spark, data_folders):
    assert_matches_sql(query, sql, spark, data_folders)


def test_require_rows_rejects_only_empty_extracts(spark, data_folders):
    *non_empty_folders, empty_folder = data_folders
    assert_matches_sql(
        scans.require_rows, scans.REQUIRE_ROWS_SQL, spark, non_empty_folders
    )
    with pytest.raises(LoadRefused):
        scans.require_rows(spark, str(empty_folder))
