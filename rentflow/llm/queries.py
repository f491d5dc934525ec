"""Each operator applied to its whole table: one (spark, root) function per query.

``root`` is a folder of Parquet tables. Tokenizer files come from the folder
named by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.llm import (
    byte_pairs, language, lines, mixing, neighbours, ngram_join, quality,
    ranked_search, token_counts, token_files, toxicity, vector_codes,
)
from rentflow.llm.tables import in_small_batches
from rentflow.session import run_folder


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words that a 5:2:1 mix of 150% of the corpus takes from each document."""
    mixed = mixing.mix_sources(_table(spark, root, "documents"), weights=(5, 2, 1), share=1.5, most=2.0)
    return mixed.select("row.doc_id", "size", "source_size", "target", "taken")


def token_counts_cached(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of each document, flagging those over a context of 2,048, with a digest cache of its own."""
    return token_counts.count_tokens(_table(spark, root, "documents"), _tokenizer(), run_folder(spark, "token-counts"))


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Position, length and checksum of each document in token files written from the corpus and read back."""
    path = run_folder(spark, "token-files")
    token_files.write_tokens(_table(spark, root, "documents"), _tokenizer(), path, end_id=2)
    return token_files.read_tokens(spark, path)


def _fold(column: str, parts: int, at: int) -> Column:
    """Rows held out of training: those whose id's checksum has this remainder."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % parts == at, F.lit(False))


def language_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Language of each document, learned from two thirds of the labelled ones."""
    docs = _table(spark, root, "documents")
    held_out = _fold("doc_id", 3, 1)
    return language.identify_languages(docs, docs.where(~held_out)).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_grades(spark: SparkSession, root: str) -> DataFrame:
    """Expected quality grade of each document, learned from four fifths of the rated ones."""
    docs = _table(spark, root, "documents")
    held_out = _fold("doc_id", 5, 0)
    rated = _table(spark, root, "labels").groupBy("doc_id").agg(F.max("quality").alias("grade"))
    graded = quality.grade_documents(docs, docs.where(~held_out).select("doc_id", "text").join(rated, "doc_id"), wanted=1)
    return graded.withColumn("held_out", held_out)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Calibrated toxicity of each document, learned from three quarters of the labelled ones."""
    docs = _table(spark, root, "documents")
    held_out = _fold("doc_id", 4, 2)
    marks = _table(spark, root, "labels").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    scored = toxicity.score_toxicity(docs, docs.where(~held_out).select("doc_id", "text").join(marks, "doc_id"))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def documents_without_spread_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each document without the lines that stand in ten sources or more."""
    return lines.remove_spread_lines(_table(spark, root, "documents"), min_sites=10)


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Documents linked by sharing 85% of their four-word shingles, with the smallest id each can reach."""
    in_small_batches(spark)
    return ngram_join.near_copies(_table(spark, root, "documents"), shingle=4, similarity=0.85) \
        .select("doc_id", "n_shingles", "component_id")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings found for every one whose id is divisible by 20."""
    return neighbours.nearest(_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def compressed_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Each embedding as eight codebook indexes, with its error and that of its label."""
    return vector_codes.compress(_table(spark, root, "embeddings"))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item's terms best."""
    index = ranked_search.index_terms(_table(spark, root, "documents"))
    return ranked_search.search(index, _table(spark, root, "benchmark"), k=10)


def byte_pair_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Number of tokens of each document, with checksums of its ids and of the text decoded from them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    decoded = byte_pairs.decode(byte_pairs.encode(_table(spark, root, "documents"), tokenizer), tokenizer)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
                          F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
