"""Binary token files: frequency-ranked ids in byte-aligned variable-length coding.

Ids are replaced by their rank of frequency in the corpus, so common ones fit
one byte. A block holds its values' lengths (1 to 4 bytes, two bits each) in
control bytes and the values' own bytes in a separate stream, so decoding is a
table lookup over control bytes and one masked copy, without a loop over ids.

A token folder holds two Parquet tables: ``ranks`` (rank, id) and ``blocks``,
one row per run of documents, in ascending document order. Spark writes and
commits them, so they may lie in any store that Spark reaches.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rentflow.llm.textbatch import slices
from rentflow.llm.tokenizing import encoder

BLOCKS = "part int, begins long, ids array<long>, lengths array<long>, control binary, data binary"
#: Byte lengths of the four values that each control byte describes.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """(control bytes, data bytes) of unsigned 32-bit values."""
    values = np.ascontiguousarray(values, "<u4")
    code = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    held = values.view(np.uint8).reshape(-1, 4)[np.arange(4) <= code[:, None]]
    four = np.zeros(-(-len(code) // 4) * 4, np.uint8)
    four[:len(code)] = code
    return (four.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8).tobytes(), held.tobytes()


def unpack(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` values of ``pack``."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:n]
    out = np.zeros((n, 4), np.uint8)
    out[np.arange(4) < lengths[:, None]] = np.frombuffer(data, np.uint8)
    return out.view("<u4").ravel()


def ids_by_frequency(docs: DataFrame, tokenizer: str, end_id: int, text: str = "text") -> np.ndarray:
    """All ids of the vocabulary, most frequent in ``docs`` first; ties by smaller id. Bounded by the vocabulary."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = encoder(tokenizer)
        total = np.zeros(max(made.size, end_id + 1), np.int64)
        for batch in batches:
            total[end_id] += batch.num_rows
            for part in slices(batch):
                seen = made.frequencies(part.column(0))
                total[:len(seen)] += seen
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    counted = docs.select(docs[text].alias("text")).mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    found = {r["id"]: r["n"] for r in counted.collect()}
    size = max(encoder(tokenizer).size, end_id + 1)
    return np.array(sorted(range(size), key=lambda i: (-found.get(i, 0), i)), np.uint32)


def write_tokens(docs: DataFrame, tokenizer: str, path: str, end_id: int,
                 id_column: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text, append ``end_id`` to each, and write the ids to a new token folder.

    Documents are written in ascending order of id (null first, equal ids by
    a digest of their text). Null and empty texts hold the end id only. The
    order comes from range partitioning, so no task holds more than its range.
    """
    by_rank = ids_by_frequency(docs, tokenizer, end_id, text)
    rank = np.zeros(len(by_rank), np.uint32)
    rank[by_rank] = np.arange(len(by_rank), dtype=np.uint32)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made, begins, part = encoder(tokenizer), 0, TaskContext.get().partitionId()
        for batch in batches:
            for piece in slices(batch):
                ids, n = made.encode(piece.column("text"))
                ends = np.cumsum(n)
                control, data = pack(rank[np.insert(ids, ends, end_id)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part], pa.int32()), pa.array([begins]), pa.array([piece.column("id").to_pylist()], pa.list_(pa.int64())),
                     pa.array([n + 1], pa.list_(pa.int64())), pa.array([control]), pa.array([data])],
                    ["part", "begins", "ids", "lengths", "control", "data"])
                begins += int(n.sum()) + len(n)

    ordered = docs.select(docs[id_column].cast("long").alias("id"), docs[text].alias("text"), F.xxhash64(docs[text]).alias("tie")) \
        .repartitionByRange("id", "tie").sortWithinPartitions("id", "tie")
    ordered.select("id", "text").mapInArrow(encode, BLOCKS).write.parquet(f"{path}/blocks")
    spark = docs.sparkSession
    spark.createDataFrame(list(enumerate(by_rank.tolist())), "rank int, id long").coalesce(1).write.parquet(f"{path}/ranks")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token folder: doc_id, start (ids of all documents before it), n_tokens, ids_crc32.

    ``ids_crc32`` is the unsigned crc32 of the document's decoded ids as
    little-endian unsigned 32-bit integers. Starts add up the sizes of the
    parts before a document's own, one row per part.
    """
    by_rank = np.array([r["id"] for r in spark.read.parquet(f"{path}/ranks").orderBy("rank").collect()], "<u4")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, begins, docs, lengths, control, data = (c[row] for c in batch.columns)
                n = np.array(lengths.as_py(), np.int64)
                ends = np.cumsum(n)
                ids = by_rank[unpack(control.as_buffer(), data.as_buffer(), int(n.sum()))]
                sums = [zlib.crc32(ids[a:b]) for a, b in zip((ends - n).tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.as_py()] * len(n), pa.int32()), docs.values, pa.array(begins.as_py() + ends - n),
                     pa.array(n), pa.array(sums, pa.int64())], ["part", "doc_id", "begins", "n_tokens", "ids_crc32"])

    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    sizes = blocks.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    decoded = blocks.mapInArrow(decode, "part int, doc_id long, begins long, n_tokens long, ids_crc32 long")
    return decoded.join(before, "part").select(
        "doc_id", (F.col("begins") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
