import numpy as np
from pyspark.sql import functions as F

from rentflow.llm import ngram_join
from rentflow.llm.ngram_join import folded, near_copies, parity_sketch, similar_sets
from rentflow.llm.tables import likely_in


def made_up(rng, n):
    return [f"w{x}" for x in rng.integers(0, 30000, n)]


def test_empty_table(spark):
    assert near_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_folded_sketches_never_differ_more_than_their_sets():
    rng = np.random.default_rng(3)
    large = rng.integers(0, 2**63, 3000).astype(np.uint64)
    small = large[:600]
    a, b = (np.frombuffer(parity_sketch(x), np.uint64)[None] for x in (large, small))
    assert a.shape[1] > b.shape[1] and np.bitwise_count(folded(a, 64 * b.shape[1]) ^ b).sum() <= 2400


def test_common_elements_are_counted_over_slices(monkeypatch):
    monkeypatch.setattr(ngram_join, "TABLE_CELLS", 7)
    sets = [np.arange(a, b, dtype=np.uint64) for a, b in ((0, 100), (5, 100), (30, 130), (30, 131), (500, 501))]
    assert list(zip(*(x.tolist() for x in similar_sets(sets, 0.9)))) == [(0, 1), (2, 3)]


def test_filter_before_a_join_keeps_every_wanted_row_and_few_others(spark):
    rows = spark.range(20000).withColumn("key", F.concat(F.lit("k"), "id"))
    got = {r.id for r in likely_in(rows, "key", rows.where("id % 50 = 0").select(F.col("key").alias("of")), "of").collect()}
    assert set(range(0, 20000, 50)) <= got and len(got) < 420
    assert likely_in(rows, "key", rows.limit(0), "key").count() == 0
