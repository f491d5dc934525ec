"""Each query that has a SQL statement must return the statement's rows."""

import os

import pytest

from rentflow import oracle
from rentflow.plans import tables
from tests.conftest import data_dir
from tests.helpers import assert_same_rows, duck_for, duck_rows, spark_rows

QUERIES = [n for n in oracle.names() if hasattr(tables, n)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql(spark, name, folder):
    root = os.path.join(data_dir(), folder)
    expected = duck_rows(duck_for(root), oracle.standalone_sql(name))
    df = getattr(tables, name)(spark, root)
    assert_same_rows(spark_rows(df), expected)
