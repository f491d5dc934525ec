"""Quality grades by ordinal regression on hashed text.

A cumulative-link model gives each text one score, the mean of shared weights
over its hashed byte trigrams, and places ordered thresholds on that score:
P(grade > k) = sigmoid(score - threshold k). The expected grade ranks texts,
and the tail probability P(grade >= wanted) selects them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentflow.llm.language import sample_rows
from rentflow.llm.textbatch import slices, text_bytes

BUCKETS = 1 << 15


class Grader(NamedTuple):
    """Weight of each trigram bucket, ordered thresholds, and the grades they separate."""

    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray


def trigrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bucket of the trigram that begins at each byte, offsets of the texts); the last two of a text are padded."""
    data, offsets = text_bytes(column)
    wide = np.zeros(len(data) + 2, np.uint32)
    wide[:-2] = data
    ends = np.zeros(len(data) + 2, bool)
    ends[offsets] = True
    second = np.where(ends[1:-1], 0, wide[1:-1])
    third = np.where(ends[1:-1] | ends[2:], 0, wide[2:])
    mixed = (wide[:-2] | second << 8 | third << 16) * np.uint32(2654435761)
    return mixed >> np.uint32(32 - BUCKETS.bit_length() + 1), offsets


def text_scores(weights: np.ndarray, column: pa.Array) -> np.ndarray:
    """Mean weight of each text's trigrams; 0 for null and empty texts."""
    buckets, offsets = trigrams(column)
    running = np.concatenate([[0.0], np.cumsum(weights[buckets], dtype=np.float64)])
    return (running[offsets[1:]] - running[offsets[:-1]]) / np.maximum(np.diff(offsets), 1)


def tails(score: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """P(grade > k) for each text and threshold."""
    return 1 / (1 + np.exp(-np.clip(score[:, None] - thresholds, -40, 40)))


def trigram_shares(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, bucket, share of the text's trigrams) for each bucket that a text uses, in order of texts."""
    buckets, offsets = trigrams(column)
    owner = np.repeat(np.arange(len(column)), np.diff(offsets))
    pairs, times = np.unique(owner * BUCKETS + buckets, return_counts=True)
    owner = pairs // BUCKETS
    return owner, pairs % BUCKETS, times / np.maximum(np.diff(offsets), 1)[owner]


def describe_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram shares of each text, whose size the number of buckets bounds however long the text is."""
    for batch in batches:
        for part in slices(batch):
            owner, buckets, share = trigram_shares(part.column("text"))
            at = np.searchsorted(owner, np.arange(part.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("grade"), pa.ListArray.from_arrays(at, buckets.astype(np.int32)),
                 pa.ListArray.from_arrays(at, share.astype(np.float64))], ["grade", "buckets", "shares"])


def fit_grader(owner: np.ndarray, buckets: np.ndarray, share: np.ndarray, grades: list[int],
               steps: int = 300, penalty: float = 1e-6) -> Grader:
    """Fit weights and thresholds to the trigram shares of graded texts by maximum likelihood with Adam.

    The first threshold and the logarithms of the gaps above it are free, which
    keeps the thresholds in order.
    """
    levels, y = np.unique(grades, return_inverse=True)
    k = len(levels) - 1
    above = np.array([(y > i).mean() for i in range(k)]).clip(1e-3, 1 - 1e-3)
    start = -np.log(above / (1 - above))
    held = [np.zeros(BUCKETS), start[:1].copy(), np.log(np.maximum(np.diff(start), 1e-3))]
    rates = [1.0, 0.05, 0.05]
    first, second = [np.zeros_like(p) for p in held], [np.zeros_like(p) for p in held]
    for step in range(1, steps + 1):
        weights, thresholds = held[0], np.cumsum(np.concatenate([held[1], np.exp(held[2])]))
        score = np.bincount(owner, weights[buckets] * share, len(y))
        tail = np.hstack([np.ones((len(y), 1)), tails(score, thresholds), np.zeros((len(y), 1))])
        slope = tail * (1 - tail)
        rows = np.arange(len(y))
        chance = np.maximum(tail[rows, y] - tail[rows, y + 1], 1e-9)
        by_score = -(slope[rows, y] - slope[rows, y + 1]) / chance / len(y)
        by_threshold = np.zeros((len(y), k + 2))
        by_threshold[rows, y] += slope[rows, y] / chance
        by_threshold[rows, y + 1] -= slope[rows, y + 1] / chance
        g = by_threshold[:, 1:-1].sum(axis=0) / len(y)
        grads = [np.bincount(buckets, by_score[owner] * share, BUCKETS) + penalty * weights, g.sum(keepdims=True),
                 np.exp(held[2]) * np.cumsum(g[::-1])[::-1][1:]]
        for p, grad, m, v, rate in zip(held, grads, first, second, rates):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad * grad - v)
            p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return Grader(held[0], np.cumsum(np.concatenate([held[1], np.exp(held[2])])), levels)


def grade_documents(docs: DataFrame, rated: DataFrame, wanted: int, keep_from: float = 0.5, sample: int = 4000,
                    id_column: str = "doc_id", text: str = "text", grade: str = "grade") -> DataFrame:
    """Expected grade of every whole text: id, expected_grade, tail (P(grade >= wanted)), keep.

    The model is fitted to at most ``sample`` rows of ``rated`` (text and
    integer ``grade``; rows without a grade are passed over) and then scores
    every row of ``docs``. Null and empty texts have the score of no evidence
    and are never kept. With fewer than two distinct grades there is nothing
    to tell apart: every text gets the one grade, or null without any.
    """
    known = rated.where(rated[grade].isNotNull() & (F.length(rated[text]) > 0))
    learned = sample_rows(known, sample, id_column, rated[text].alias("text"), rated[grade].cast("int").alias("grade")) \
        .mapInArrow(describe_texts, "grade int, buckets array<int>, shares array<double>").toArrow().combine_chunks()
    grades = learned["grade"].to_pylist()
    levels = sorted(set(grades))
    filled = F.coalesce(F.length(docs[text]) > 0, F.lit(False))
    if len(levels) < 2:
        only = F.lit(float(levels[0]) if levels else None).cast("double")
        tail = F.lit(float(levels[0] >= wanted) if levels else None).cast("double")
        return docs.select(docs[id_column], only.alias("expected_grade"), tail.alias("tail"),
                           (filled & (F.coalesce(tail, F.lit(0.0)) >= keep_from)).alias("keep"))
    owner = np.repeat(np.arange(len(grades)), pc.list_value_length(learned["buckets"]).to_numpy())
    grader = fit_grader(owner, *(pc.list_flatten(learned[c]).to_numpy() for c in ("buckets", "shares")), grades)
    steps, wanted_at = np.diff(grader.grades), int(np.searchsorted(grader.grades, wanted))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                above = tails(text_scores(grader.weights, part.column("text")), grader.thresholds)
                padded = np.hstack([np.ones((len(above), 1)), above, np.zeros((len(above), 1))])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(grader.grades[0] + above @ steps), pa.array(padded[:, wanted_at]),
                     part.column("filled")], ["id", "expected_grade", "tail", "filled"])

    kind = docs.schema[id_column].dataType.simpleString()
    scored = docs.select(docs[id_column].alias("id"), docs[text].alias("text"), filled.alias("filled")) \
        .mapInArrow(score, f"id {kind}, expected_grade double, tail double, filled boolean")
    return scored.select(F.col("id").alias(id_column), "expected_grade", "tail",
                         (F.col("filled") & (F.col("tail") >= keep_from)).alias("keep"))
