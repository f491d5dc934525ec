"""Mixing sources to target weights by Sainte-Lague apportionment of equal-token blocks.

Sources are weighted parties that compete for blocks of equally many words:
blocks go to the highest quotients target / (2k - 1). Each source's blocks are
apportioned again to its shards, which gives every shard an integer quota.
Within a shard, documents stand in seeded random order on a line of words
that is cut into blocks; the quota takes the first blocks, going round again
when it exceeds the shard. All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rentflow.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of white-space separated words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def apportion(parties: DataFrame, group: list[str], party: str, votes: str, seats: str) -> DataFrame:
    """Sainte-Lague seats for each party: the group's ``seats`` highest quotients votes / (2k - 1) win.

    The winning divisor lies between total / (seats + n/2) and total /
    (seats - n/2) for n parties, so each party's seats are known but for a few
    candidates, and only those (about 2n rows in all) are ranked. Ties go to
    the smaller ``party``. Groups without votes get no seats. Adds ``blocks``.
    """
    within = Window.partitionBy(*group)
    half = F.count(F.lit(1)).over(within) / F.lit(2.0)
    share = F.coalesce(F.try_divide(F.col(votes), F.sum(votes).over(within)), F.lit(0.0))
    sure = F.greatest(F.lit(0), F.floor(share * (F.col(seats) - half) + 0.5 - 1e-6)).cast("long")
    most = F.greatest(F.lit(0), F.floor(share * (F.col(seats) + half) + 0.5 + 1e-6)).cast("long")
    known = parties.withColumns({"_sure": sure, "_most": F.greatest(sure, most), "_n": F.count(F.lit(1)).over(within)})
    tried = known.withColumn("_left", F.col(seats) - F.sum("_sure").over(within)) \
        .withColumn("_k", F.explode(F.sequence("_sure", "_most")))
    given = F.col("_k") == F.col("_sure")
    order = within.orderBy(given.desc(), (F.col(votes) / (2 * F.col("_k") - 1)).desc(), F.col(party).asc_nulls_last())
    won = tried.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= F.col("_n") + F.col("_left"))
    return won.groupBy(*parties.columns).agg(F.max("_k").alias("blocks"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Target words for each source of (source, source_size).

    ``weights`` repeat over the sources in code-point order, null last. They
    split ``share`` times all words; a target stops at ``most`` times its
    source, and the excess is split again by weight among the others. Sources
    fill up in order of capacity per weight, so one running sum finds the
    level at which the rest share.
    """
    everything = Window.partitionBy()
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    full = Window.orderBy(F.col("_room") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = full.rowsBetween(Window.unboundedPreceding, -1)
    level = F.try_divide(
        F.lit(share) * F.sum("source_size").over(everything) - F.coalesce(F.sum("_room").over(before), F.lit(0.0)),
        F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0)))
    leveled = sizes.withColumn("_weight", F.element_at(cycle, (place % len(weights) + 1).cast("int"))) \
        .withColumn("_room", F.lit(float(most)) * F.col("source_size")) \
        .withColumn("_level", level)
    shared = F.max(F.when(F.col("_room") > F.col("_level") * F.col("_weight"), F.col("_level"))).over(everything)
    return leveled.withColumn("_shared", shared) \
        .withColumn("target", F.least("_room", F.coalesce(F.col("_shared") * F.col("_weight"), F.col("_room")))) \
        .select("source", "source_size", "target")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                id_column: str = "doc_id", text: str = "text", source: str = "source", block_words: int = 2,
                shard_words: int = 1_000_000, seed: int = 0) -> DataFrame:
    """How many words of each document a mix of all sources takes.

    Returns one row per input row: ``row`` (the input row as a struct, so that
    its column names cannot clash), size, source, source_size, target and
    taken. ``taken`` counts repeats: a document taken whole twice counts twice
    its size, and at most one document of a shard is cut at each end of its
    quota. A source's takings differ from its target by half a block per
    shard at most. Null texts and texts without words have size 0 and are
    never taken; a null source is a source of its own. Shards hold about
    ``shard_words`` words, so a source holding a third of all rows is split.
    The order within a shard depends on the seed, id and text only, so reruns
    agree.
    """
    rows = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs[source].alias("source"),
        word_count(docs[text]).alias("size"), F.xxhash64(F.lit(seed), docs[id_column], docs[text]).alias("_order"))
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    blocks = F.round(F.sum("target").over(Window.partitionBy()) / block_words).cast("long")
    sources = stored(
        apportion(targets.withColumn("_all", blocks), [], "source", "target", "_all")
        .withColumn("_shards", F.ceil(F.col("source_size") / shard_words) + 1).drop("_all"), "mix-sources")
    placed = rows.join(sources.select(F.col("source").alias("_source"), "source_size", "target", "_shards"),
                       F.col("source").eqNullSafe(F.col("_source"))) \
        .withColumn("_shard", F.pmod(F.col("_order"), F.col("_shards")))
    sizes = placed.groupBy("_source", "_shard").agg(F.sum("size").cast("double").alias("_words"))
    seats = sizes.join(sources.select("source", "blocks"), F.col("_source").eqNullSafe(F.col("source"))) \
        .withColumnRenamed("blocks", "_seats").drop("source")
    quotas = stored(
        apportion(seats, ["_source"], "_shard", "_words", "_seats").select(
            F.col("_source").alias("_of"), F.col("_shard").alias("_at"), F.col("_words").cast("long").alias("_words"),
            F.least(F.col("blocks") * block_words, (F.lit(most) * F.col("_words")).cast("long")).alias("_quota")),
        "mix-quotas")
    line = Window.partitionBy("_source", "_shard").orderBy("_order")
    begins = F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    rounds = F.coalesce(F.floor(F.try_divide(F.col("_quota"), F.col("_words"))), F.lit(0))
    rest = F.col("_quota") - rounds * F.col("_words")
    return placed.withColumn("_begins", begins) \
        .join(quotas, F.col("_source").eqNullSafe(F.col("_of")) & (F.col("_shard") == F.col("_at"))) \
        .select("row", "size", "source", "source_size", "target",
                (rounds * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("_begins"))))
                .cast("long").alias("taken"))
