"""Landing areas by day, and CSV files that many tasks share."""

import os

from rentflow.contracts import FEEDS
from rentflow.sources.feeds import FeedSource


def land(root, name, content):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as f:
        f.write(content)


def test_one_line_feeds_are_read_by_several_tasks(spark, scratch_dir):
    columns = FEEDS["locations"].columns
    rows = "".join(f'{i},"Branch, {i}",Main St,Reno,NV,02134,1,2\n' for i in range(20_000))
    land(scratch_dir, "locations/a.csv", ",".join(columns) + "\n" + rows)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        whole, shared = (FeedSource(scratch_dir, "csv", "", feeds).read(spark, "locations") for feeds in ((), ("locations",)))
        assert whole.rdd.getNumPartitions() == 1 < shared.rdd.getNumPartitions()
        assert shared.count() == 20_000 and shared.exceptAll(whole).isEmpty()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
