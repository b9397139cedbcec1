"""Compare each query with its SQL equivalent, where one exists, on sample data and edge cases."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from starload.cli import discover_queries
from tests.support import assert_matches_sql, get_sample_folder


def _iter_sql_equivalents():
    for name, query in discover_queries().items():
        sql_module = query.__module__.replace(".queries", ".sql")
        if find_spec(sql_module) and (
            sql := getattr(import_module(sql_module), name.upper(), None)
        ):
            yield pytest.param(query, sql, id=name)


parametrize_sql_equivalents = pytest.mark.parametrize(
    ("query", "sql"), list(_iter_sql_equivalents())
)


@parametrize_sql_equivalents
def test_matches_sql_on_sample_data(spark, query, sql):
    folder = get_sample_folder("sf0.001")
    assert_matches_sql(query(spark, folder), folder, sql)


@parametrize_sql_equivalents
def test_matches_sql_on_edge_cases(spark, awkward, many_partitions, query, sql):
    assert_matches_sql(query(spark, awkward), awkward, sql)
