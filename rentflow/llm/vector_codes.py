"""Vectors compressed to one codebook index per part, in integers throughout.

Each vector is cut into equal parts, and each part is replaced by the index of
its nearest codebook entry. Entries are searched in the Walsh-Hadamard domain:
the transform of a difference holds the same sum of squares, times the part's
length, but most of it in the first coefficients. Adding squares up in order of
sequency therefore rules out most entries after a few of them. Integers make
every step exact, so codes don't depend on how rows are split over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentflow.llm.tables import stored

#: Steps per unit into which components are divided.
SCALE = 4096
PARTS, ENTRIES, ROUNDS = 8, 16, 6


def sequency_transform(length: int) -> np.ndarray:
    """Square matrix of the Walsh-Hadamard transform for ``length`` padded to a power of two, by rising sign changes."""
    made = np.ones((1, 1), np.int64)
    while len(made) < length:
        made = np.block([[made, made], [made, -made]])
    return made[np.argsort((made[:, 1:] != made[:, :-1]).sum(axis=1))]


def largest_component(part: int) -> float:
    """Size that components must stay under, so that sums of squares over a part of this length fit 64 bits."""
    padded = len(sequency_transform(part))
    return isqrt((1 << 63) // (4 * padded ** 3 * PARTS)) / SCALE


def nearest_entries(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each point, the first among equals, and the sum of squared differences.

    Both are transformed, one row each, in order of sequency. The entry that
    leads after the first coefficients gives each point an upper bound, and
    entries whose partial sum exceeds it drop out.
    """
    at, length = 2, points.shape[1]
    sums = ((points[:, None, :at] - entries[None, :, :at]) ** 2).sum(axis=2)
    bound = ((points - entries[sums.argmin(axis=1)]) ** 2).sum(axis=1)
    row, entry = np.nonzero(sums <= bound[:, None])
    sums = sums[row, entry]
    while at < length:
        sums = sums + ((points[row, at:2 * at] - entries[entry, at:2 * at]) ** 2).sum(axis=1)
        at *= 2
        near = sums <= bound[row]
        row, entry, sums = row[near], entry[near], sums[near]
    best = np.lexsort((entry, sums, row))
    best = best[np.searchsorted(row, np.arange(len(points)))]
    return entry[best], sums[best]


def usual_length(vectors: DataFrame) -> int:
    """Most common number of components, the smaller of equally common ones; 0 without vectors."""
    counts = vectors.where(F.size("vector") > 0).groupBy(F.size("vector").alias("length")).count()
    first = counts.orderBy(F.desc("count"), "length").first()
    return first["length"] if first else 0


def _sound(vector: Column, length: int) -> Column:
    most = largest_component(-(-length // PARTS))
    return (F.size(vector) == length) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < most))


def _whole_parts(column: pa.Array, length: int) -> np.ndarray:
    """Integer components by row, part and place in the part; zeros fill up the last part."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), length)
    out = np.zeros((len(column), PARTS * -(-length // PARTS)), np.int64)
    out[:, :length] = np.floor(values * SCALE)
    return out.reshape(len(column), PARTS, -1)


def _assigned(parts: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(codes, squared distances), by row and part."""
    made = sequency_transform(parts.shape[2])[:, :parts.shape[2]]
    found = [nearest_entries(parts[:, p] @ made.T, books[p] @ made.T) for p in range(PARTS)]
    return np.stack([c for c, _ in found], axis=1), np.stack([s for _, s in found], axis=1) // len(made)


def refined(vectors: DataFrame, length: int, books: np.ndarray) -> np.ndarray:
    """Codebooks after one round: each entry moves to the mean of the parts assigned to it, rounded down.

    Tasks add up their own parts, so what is shuffled and gathered is as large
    as the codebooks, whatever the number of vectors.
    """
    shape = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(shape, np.int64), np.zeros(shape[:2], np.int64)
        for batch in batches:
            if batch.num_rows:
                parts = _whole_parts(batch.column(0), length)
                codes, _ = _assigned(parts, books)
                for p in range(PARTS):
                    np.add.at(sums[p], codes[:, p], parts[:, p])
                    counts[p] += np.bincount(codes[:, p], minlength=shape[1])
        used = np.flatnonzero(np.repeat(counts, shape[2]))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums.ravel()[used]), pa.array(np.repeat(counts, shape[2])[used])], ["at", "total", "n"])

    exact = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("total", "n")]
    moved = books.copy()
    for r in vectors.select("vector").mapInArrow(add, "at long, total long, n long").groupBy("at").agg(*exact).collect():
        moved.flat[r["at"]] = int(r["total"]) // int(r["n"])
    return moved


def compress(df: DataFrame, id_column: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Codes of all vectors: id, code, error, label_error, codebooks_sha256.

    Codebooks start as the parts of the ENTRIES rows with the smallest ids and
    are refined ROUNDS times. ``code`` has two hexadecimal digits a part,
    ``error`` the squared distance between the vector and its code in steps of
    1 / SCALE, ``label_error`` its sum over rows of the same label, and
    ``codebooks_sha256`` tells codes of different codebooks apart.

    No part in it, and no row in the result, have vectors that are null, hold a
    null or non-finite component or one beyond ``largest_component``, or have
    another length than most. Repeated rows and ids keep a row each; rows
    without an id or label count like others. Without vectors the result is empty. ``df``
    is read once a round.
    """
    rows = df.select(df[id_column].alias("id"), df[vector].alias("vector"), df[label].alias("label"))
    length = usual_length(rows)
    sound = rows.where(_sound(F.col("vector"), length)) if length else rows.where(F.lit(False))
    seeds = sound.orderBy(F.asc_nulls_last("id"), "vector").limit(ENTRIES).select("vector").toArrow()
    digest, books = None, None
    if len(seeds):
        books = _whole_parts(seeds["vector"].combine_chunks(), length).transpose(1, 0, 2)
        for _ in range(ROUNDS):
            books = refined(sound, length, books)
        digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                codes, errors = _assigned(_whole_parts(batch["vector"], length), books)
                digits = codes.astype(np.uint8).tobytes().hex()
                named = [digits[i:i + 2 * PARTS] for i in range(0, len(digits), 2 * PARTS)]
                yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], pa.array(named), pa.array(errors.sum(axis=1))], ["id", "label", "code", "error"])

    kinds = [f"{c} {rows.schema[c].dataType.simpleString()}" for c in ("id", "label")]
    coded = stored(sound.mapInArrow(encode, f"{', '.join(kinds)}, code string, error long"), "vector-codes")
    sums = stored(coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    return coded.join(sums, F.col("label").eqNullSafe(F.col("_label"))).select(
        F.col("id").alias(id_column), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
