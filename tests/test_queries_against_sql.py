"""Test every query that can be expressed in SQL against its DuckDB reference query."""

import re

import pytest

from tallybook.queries import loading, sql
from tallybook.queries.snapshot import table
from tests.support import multiset, run_sql, values


@pytest.fixture(params=["small_data", "odd_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_loaded_items_match_reference_sql_and_have_new_unique_ids(spark, odd_data):
    _, expected = run_sql(odd_data, "loaded_items")
    items_df = loading.notice_item_load(spark, odd_data)
    assert multiset(items_df.drop("item_id").collect()) == multiset(expected)

    ids = values(items_df, "item_id") + values(
        table(spark, odd_data, "notice_items"), "item_id"
    )
    assert None not in ids
    assert len(set(ids)) == len(ids)
