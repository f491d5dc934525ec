"""Token counts with a digest cache: only texts never counted before are encoded."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentflow.llm.textbatch import slices
from rentflow.llm.tokenizing import encoder

CACHE = "tokenizer string, digest binary, n_tokens long"


def tokenizer_version(path: str) -> str:
    """Digest of the tokenizer file; counts made with another version are never reused."""
    with open(path, "rb") as f:
        return hashlib.md5(f.read()).hexdigest()


def content_digest(text: Column) -> Column:
    """128-bit digest of a text, null counting as empty. No other normalising keeps counts exact."""
    return F.unhex(F.md5(F.coalesce(text, F.lit("")).cast("binary")))


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, limit: int = 2048,
                 id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokens of each whole text: id, n_bytes, n_tokens, over_limit; one row per input row.

    ``cache`` is a folder holding (tokenizer version, content digest, count)
    rows; it is created when absent. Copies are reduced to one text per digest
    before anything is encoded, counts already stored are joined, and the
    missing ones are encoded once and appended. Null and empty texts have no
    tokens. Repeated ids keep a row each.
    """
    spark, version = docs.sparkSession, tokenizer_version(tokenizer)
    spark.createDataFrame([], CACHE).write.mode("append").parquet(cache)
    known = spark.read.schema(CACHE).parquet(cache).where(F.col("tokenizer") == version)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = encoder(tokenizer)
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays(
                    [part.column("digest"), pa.array(made.lengths(part.column("text")))], ["digest", "n_tokens"])

    distinct = docs.select(content_digest(docs[text]).alias("digest"), docs[text].alias("text")).dropDuplicates(["digest"])
    missing = distinct.join(known, "digest", "left_anti").mapInArrow(count, "digest binary, n_tokens long")
    missing.select(F.lit(version).alias("tokenizer"), "digest", "n_tokens").write.mode("append").parquet(cache)

    counts = spark.read.schema(CACHE).parquet(cache).where(F.col("tokenizer") == version) \
        .groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    rows = docs.select(docs[id_column], content_digest(docs[text]).alias("digest"),
                       F.coalesce(F.octet_length(docs[text]), F.lit(0)).cast("long").alias("n_bytes"))
    return rows.join(counts, "digest").select(id_column, "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
