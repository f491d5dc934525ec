"""Clean tables with their rejects, positions in file order, samples and hot keys."""

import os

import pytest

from rentflow.contracts import FEEDS
from rentflow.operators import cleaning
from rentflow.plans import quarantine
from rentflow.sources.feeds import FeedSource
from tests.conftest import data_dir
from tests.helpers import spark_rows


@pytest.mark.parametrize("feed", sorted(FEEDS))
def test_every_raw_row_is_clean_or_rejected(spark, scratch_dir, feed):
    source = FeedSource(os.path.join(data_dir(), "odd"))
    raw = source.read(spark, feed)
    rejected = quarantine.clean_with_rejects(spark, source, feed, scratch_dir)
    assert spark_rows(spark.read.parquet(f"{scratch_dir}/{feed}")) == spark_rows(cleaning.CLEANERS[feed](raw))
    assert rejected.count() + spark.read.parquet(f"{scratch_dir}/{feed}").count() == raw.count()
    # Rejected rows are raw rows as they came, and cleaning them again keeps none.
    assert rejected.drop("reason").exceptAll(raw).count() == 0
    assert cleaning.CLEANERS[feed](rejected).count() == 0


def made_up_users(spark, path, email):
    """One made-up user, landed as a file of the given path."""
    row = {c: "x" for c in FEEDS["users"].columns} | {"user_id": "U1", "email": email}
    spark.createDataFrame([row]).coalesce(1).write.parquet(path)
