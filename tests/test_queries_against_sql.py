"""Check that every query expressible in SQL returns exactly the same result as its reference SQL."""

import pytest

from tests.support.results import assert_matches_sql
from tests.support.rows import LARGE_SCALE_CONF, settings
from tillwatch.catalogue import discover_queries, list_queries_with_sql, load_query_sql

pytestmark = pytest.mark.parametrize("name", list_queries_with_sql())


def test_matches_sql_on_sample_dataset(spark, sample_book, name):
    assert_matches_sql(
        discover_queries()[name](spark, sample_book), sample_book, load_query_sql(name)
    )


def test_matches_sql_on_dense_dataset_with_large_scale_conf(spark, crowded_book, name):
    with settings(spark, LARGE_SCALE_CONF):
        assert_matches_sql(
            discover_queries()[name](spark, crowded_book),
            crowded_book,
            load_query_sql(name),
        )


def test_matches_sql_on_empty_dataset(spark, empty_book, name):
    assert_matches_sql(
        discover_queries()[name](spark, empty_book), empty_book, load_query_sql(name)
    )
