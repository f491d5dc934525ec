"""The range-partitioned scan must equal a whole-key window, also for a hot key."""

import random

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rentflow.operators.scans import global_row_number, keyed_scan


def _data(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        key = "hot" if i % 3 else f"k{i % 11}"
        rows.append((key, rnd.randint(0, 500), i, rnd.choice([None, rnd.randint(0, 9)])))
    return spark.createDataFrame(rows, "k string, t int, i int, v int")


def test_keyed_scan_equals_window(spark):
    df = _data(spark)
    got = keyed_scan(df, ["k"], ["t", "i"], sums={"s": F.coalesce("v", F.lit(0))},
                     prev_maxes={"m": "v"}, prevs={"p": "v", "pi": "i"}, num_partitions=8)
    w = Window.partitionBy("k").orderBy("t", "i")
    want = df.select(
        "k", "t", "i", "v",
        F.sum(F.coalesce("v", F.lit(0))).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("s"),
        F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("m"),
        F.lag("v").over(w).alias("p"),
        F.lag("i").over(w).alias("pi"),
        (F.row_number().over(w) == 1).alias("_first"),
    )
    cols = ["k", "t", "i", "v", "s", "m", "p", "pi", "_first"]
    assert sorted(map(tuple, got.select(*cols).collect()), key=str) == sorted(map(tuple, want.select(*cols).collect()), key=str)


def test_hot_key_spans_several_partitions(spark):
    df = _data(spark)
    ranged = df.repartitionByRange(8, "k", "t", "i").withColumn("pid", F.spark_partition_id())
    spread = ranged.where(F.col("k") == "hot").select("pid").distinct().count()
    assert spread >= 4


def test_global_row_number(spark):
    df = _data(spark)
    got = global_row_number(df, ["t", "i"], num_partitions=8).select("i", "row_number")
    want = df.select("i", F.row_number().over(Window.orderBy("t", "i")).alias("row_number"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
