"""Connected components of a link table in few rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from rentflow.llm.tables import stored
from rentflow.session import run_folder


def components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node: (node, component).

    ``links`` has comparable columns ``a`` and ``b``; direction and repeats
    don't matter. Alternating star steps (every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows) turn each
    component into a star around its smallest node in a logarithmic number of
    rounds. Each round is one job that writes its links to the shared
    checkpoint folder; nothing is gathered on the driver.
    """
    spark, folder = links.sparkSession, run_folder(links.sparkSession, "components")
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before, step = None, 0
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("_a"), F.least("a", "m").alias("m"))
        large = both.join(least, F.col("a") == F.col("_a")).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")) \
            .unionByName(least.where("m < _a").select(F.col("_a").alias("a"), F.col("m").alias("b"))).where("a <> b").distinct()
        lower = large.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "_a")
        small = large.join(lower, F.col("a") == F.col("_a")) \
            .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l")) \
            .select("l.a", "l.b").where("a <> b").distinct()
        seen, path = Observation(), f"{folder}/round={step}"
        small.observe(seen, F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")) \
            .write.parquet(path)
        links, step, now = spark.read.schema(small.schema).parquet(path), step + 1, (seen.get["n"], seen.get["h"])
        if now == before or not now[0]:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")) \
        .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
