from collections import Counter

import numpy as np

import corpus_pipeline
from rentflow.llm.mixing import mix_sources

COLUMNS = "doc_id long, text string, lang string, source string"


def sentences(rng, words, n):
    """Made-up prose from a few words."""
    return " ".join(rng.choice(words, n))


def test_mix_keeps_small_sources_and_those_of_one_long_text(spark):
    rows = [(i, "word " * 50, "en", "big") for i in range(400)] + [(900, "word " * 8000, "en", "long"), (901, "a b c", "en", "tiny"), (902, "d", "en", None)]
    docs = spark.createDataFrame(rows, COLUMNS)
    taken = {r.source: r.taken for r in mix_sources(docs).groupBy("source").sum("taken").toDF("source", "taken").collect()}
    assert taken["tiny"] == 6 and taken[None] == 2
    mixed = Counter(r.source for r in corpus_pipeline.mix_to_weights(spark, docs, "").collect())
    assert mixed["long"] >= 1 and mixed["tiny"] == 2 and mixed[None] == 2


def test_each_stage_removes_what_it_should_and_nothing_else(spark, scratch_dir):
    rng = np.random.default_rng(0)
    speech = {"en": ["the", "house", "with", "thing", "wash", "why", "shown", "through"], "de": ["und", "zwölf", "schön", "ich", "zurück", "über", "nicht", "größe"]}
    rows = [(i, sentences(rng, speech[lang], 60), lang, f"site{i % 3}") for i, lang in enumerate(["en", "de"] * 60)]
    item = " ".join(f"item{x}" for x in rng.integers(0, 999, 40))
    leak = sentences(rng, speech["en"], 30) + " " + item
    rows += [(500, rows[4][1], "en", "site1"), (501, rows[4][1], "en", "site2"), (502, leak, "en", "site1"), (503, "12345 678", "en", "site1"), (504, None, "en", "site1")]
    docs = spark.createDataFrame(rows, COLUMNS)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    gone = {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, scratch_dir)
        assert kept.columns == docs.columns
        ids = lambda df: {r.doc_id for r in df.select("doc_id").collect()}
        gone[name], docs = ids(docs) - ids(kept), kept
    assert {503, 504} <= gone["language"] and len(gone["language"]) <= 4
    assert gone["near copies"] == {500, 501} and gone["benchmark leaks"] == {502}
    mixed = corpus_pipeline.mix_to_weights(spark, docs, scratch_dir)
    files = corpus_pipeline.write_token_files(spark, mixed, scratch_dir).collect()
    assert mixed.columns == docs.columns and len(files) == mixed.count() and all(r.n_tokens > 60 for r in files)
