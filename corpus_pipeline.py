"""From raw documents to token files: each stage works on all that the one before it kept.

Stages take (spark, docs, root) and return a DataFrame with the columns of
``docs``; the last returns the index of the token files it wrote. Between
stages, documents are written to the shared checkpoint folder and read again.
Documents are told apart by doc_id: rows that share one stay or go together,
and rows without one stay, unless the mix leaves them out.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.llm.decontamination import find_leaks
from rentflow.llm.language import UNDETERMINED, identify_languages
from rentflow.llm.mixing import mix_sources
from rentflow.llm.ngram_join import near_copies
from rentflow.llm.tables import in_small_batches, stored
from rentflow.llm.token_files import read_tokens, write_tokens
from rentflow.session import run_folder

#: Mean language probability under which a text counts as of no single language.
LEAST_LANGUAGE_SCORE = 0.5


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Documents whose id isn't among the rejected ones."""
    return docs.join(stored(rejected.select("doc_id").distinct(), "rejected"), "doc_id", "left_anti").select(*docs.columns)


def keep_known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without letters and those in no single known language."""
    in_small_batches(spark)
    found = identify_languages(docs, docs)
    return _without(docs, found.where((F.col("lang_pred") == UNDETERMINED) | (F.col("score") < LEAST_LANGUAGE_SCORE)))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group linked by 80% of their five-word shingles."""
    in_small_batches(spark)
    found = near_copies(docs, shingle=5, similarity=0.8)
    return _without(docs, found.where(F.col("doc_id") != F.col("component_id")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark item or a paraphrase of one."""
    in_small_batches(spark)
    return _without(docs, find_leaks(docs, spark.read.parquet(f"{root}/benchmark.parquet")))


def mix_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights.

    Documents stay whole, so each is taken as often as comes nearest to its share.
    Where that would leave nothing of a source, its most wanted document stays.
    """
    times = F.round(F.col("taken") / F.col("size")).cast("int")
    mixed = stored(mix_sources(docs).where(F.col("taken") > 0).select("row", "source", "taken", times.alias("times")), "mixed")
    lost = stored(mixed.groupBy(F.col("source").alias("of")).agg(F.max("times").alias("most"), F.max("taken").alias("wanted"))
                  .where(F.col("most") == 0), "lost-sources")
    kept = mixed.join(lost, F.col("source").eqNullSafe(F.col("of")) & (F.col("taken") == F.col("wanted")), "left") \
        .withColumn("times", F.when(F.col("most").isNotNull(), 1).otherwise(F.col("times")))
    return kept.select("row", F.explode(F.array_repeat(F.lit(0), F.col("times")))).select("row.*")


def write_token_files(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Write the mix as token files, and return each document's place, length and checksum in them."""
    in_small_batches(spark)
    path = run_folder(spark, "corpus-tokens")
    write_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), path, end_id=2)
    return read_tokens(spark, path)


STAGES = [
    ("language", keep_known_language),
    ("near copies", keep_one_of_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
    ("token files", write_token_files),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table of ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
