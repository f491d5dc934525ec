"""Removing lines that spread over many sites.

A HyperLogLog sketch per line hash estimates on how many distinct sites the
line stands; sketches merge by aggregation, so a line found everywhere costs
one small row per task. Lines whose estimate is near the threshold get an
exact distinct count before anything is removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentflow.llm.tables import stored

#: Sketches of 2^12 registers have a standard error of 1.6%; three of them bound the lines to count exactly.
SKETCH_BITS = 12
NEAR = 0.05


def line_hash(line: Column) -> Column:
    """Hash of a line without surrounding white space; null for blank lines."""
    bare = F.btrim(line, F.lit(" \t\r\f\v"))
    return F.when(bare != "", F.xxhash64(bare))


def spread_lines(docs: DataFrame, min_sites: int, text: str = "text", site: str = "source") -> DataFrame:
    """Hashes of the lines that stand on ``min_sites`` distinct sites or more: line, sites. Null sites don't count."""
    lines = docs.where(docs[site].isNotNull()) \
        .select(docs[site].alias("site"), F.explode(F.split(docs[text], "\n")).alias("line")) \
        .select(line_hash(F.col("line")).alias("line"), "site").where(F.col("line").isNotNull())
    sketched = lines.groupBy("line").agg(F.hll_sketch_agg("site", F.lit(SKETCH_BITS)).alias("sketch")) \
        .select("line", F.hll_sketch_estimate("sketch").alias("sites")).where(F.col("sites") >= min_sites * (1 - NEAR))
    found = stored(sketched, "line-spread")
    near = found.where(F.col("sites") <= min_sites * (1 + NEAR)).select(F.col("line").alias("_line"))
    exact = lines.join(near, F.col("line") == F.col("_line")).groupBy("line").agg(F.count_distinct("site").alias("sites")) \
        .where(F.col("sites") >= min_sites)
    return found.where(F.col("sites") > min_sites * (1 + NEAR)).unionByName(exact)


def remove_spread_lines(docs: DataFrame, min_sites: int = 10, id_column: str = "doc_id", text: str = "text",
                        site: str = "source") -> DataFrame:
    """Each document without its cross-site lines: id, text, n_lines, n_removed; one row per input row.

    Blank lines are never counted or removed by themselves. Null texts stay
    null with no lines; a text of nothing but spread lines becomes empty.
    Lines to remove are gathered per distinct text, so copies share them.
    """
    spread = stored(spread_lines(docs, min_sites, text, site).select(F.col("line").alias("_line")), "spread-lines")
    key = F.struct(F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b"))
    rows = docs.select(docs[id_column].alias("id"), docs[text].alias("text")).withColumn("key", key)
    drops = rows.select("key", F.explode(F.split("text", "\n")).alias("line")) \
        .select("key", line_hash(F.col("line")).alias("line")) \
        .join(spread, F.col("line") == F.col("_line")).groupBy("key").agg(F.collect_set("line").alias("drop"))
    split = F.split("text", "\n")
    gone = F.coalesce("drop", F.array().cast("array<bigint>"))
    kept = F.filter(split, lambda x: ~F.coalesce(F.array_contains(gone, line_hash(x)), F.lit(False)))
    full = F.coalesce(F.size(F.filter(split, lambda x: line_hash(x).isNotNull())), F.lit(0))
    return rows.join(drops, "key", "left").select(
        F.col("id").alias(id_column), F.when(F.col("drop").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.when(F.col("text").isNull(), 0).otherwise(full).alias("n_lines"),
        F.when(F.col("drop").isNull(), 0).otherwise(F.size(split) - F.size(kept)).alias("n_removed"))
