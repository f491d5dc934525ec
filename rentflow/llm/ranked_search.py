"""Ranked lexical search of documents for the terms of many items at once.

``index_terms`` stores each document's distinct terms. ``search`` gives every
task a share of the documents and all items. There, an item's terms are taken
one at a time, the rarest first. Each adds to the score of the documents that
hold it. As soon as the terms left can't lift a new document to the k-th best
score so far, no further document gets a score of its own; those that have one
are still updated by every term, so scores are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import ceil, floor, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rentflow.llm.tables import stored
from rentflow.llm.textbatch import Words, slices, text_bytes, words

#: (item, term) pairs that are searched together, which bounds what a task is sent.
BLOCK_TERMS = 1 << 20
#: Score shares of one document's occurrences stay under this for a weight of 1.
FULL_SHARE = 1_000_000
#: Groups in which each item's best documents are picked first.
SHARES = 64
_APART = np.array([b if b > 127 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)


class Items(NamedTuple):
    """Items' terms with weights, rarest first: those of item i lie from ``first[i]`` to ``first[i + 1]``."""

    ids: pa.Array
    first: np.ndarray
    term: np.ndarray
    weight: np.ndarray
    vocabulary: np.ndarray


def terms(column: pa.Array) -> Words:
    """Runs of letters, digits and all characters beyond ASCII, with A-Z folded."""
    data, offsets = text_bytes(column)
    return words(pa.LargeStringArray.from_buffers(len(column), pa.py_buffer(offsets), pa.py_buffer(_APART[data])))


def count_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each text's number of terms, and the bounds, hashes and occurrences of its distinct terms."""
    found = terms(column)
    lengths = np.diff(found.first)
    text = np.repeat(np.arange(len(column)), lengths)
    order = np.lexsort((found.hashes, text))
    text, hashes = text[order], found.hashes[order]
    new = np.ones(len(order), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    at = np.flatnonzero(new)
    bounds = np.searchsorted(text[at], np.arange(len(column) + 1))
    return lengths, bounds, hashes[at].view(np.int64), np.diff(at, append=len(order))


def index_terms(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Stored index for ``search``: (id, n, terms, times), a row for each document with a term.

    ``n`` counts a document's terms with repeats; ``terms`` are 64-bit hashes.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                n, bounds, hashes, times = count_terms(part["text"])
                ends = pa.array(bounds, pa.int32())
                made = [part["id"], pa.array(n), pa.ListArray.from_arrays(ends, pa.array(hashes)), pa.ListArray.from_arrays(ends, pa.array(times, pa.int32()))]
                yield pa.RecordBatch.from_arrays(made, ["id", "n", "terms", "times"]).filter(pa.array(n > 0))

    kind = docs.schema[id_column].dataType.simpleString()
    found = docs.select(docs[id_column].alias("id"), docs[text].alias("text")).mapInArrow(describe, f"id {kind}, n long, terms array<long>, times array<int>")
    return stored(found, "term-index")


def _flat(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, term, times) of all entries of a batch of the index."""
    rows = np.repeat(np.arange(batch.num_rows), batch["terms"].value_lengths().to_numpy())
    return rows, batch["terms"].flatten().to_numpy(), batch["times"].flatten().to_numpy()


def _places(vocabulary: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Position of each term in the sorted vocabulary, -1 where absent."""
    at = np.minimum(np.searchsorted(vocabulary, found), len(vocabulary) - 1)
    return np.where(vocabulary[at] == found, at, -1)


def document_frequencies(index: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """Number of documents that hold each term of a sorted vocabulary."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            at = _places(vocabulary, batch["terms"].flatten().to_numpy())
            held += np.bincount(at[at >= 0], minlength=len(held))
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(held[some])], ["at", "df"])

    found = index.select("terms").mapInArrow(count, "at long, df long").groupBy("at").agg(F.sum("df").alias("df")).toArrow()
    df = np.zeros(len(vocabulary), np.int64)
    df[found["at"].to_numpy()] = found["df"].to_numpy()
    return df


def length_norms(n: np.ndarray, documents: int, total: int) -> np.ndarray:
    """How much each document's length damps its scores: 100 at mean length."""
    sizes, at = np.unique(n, return_inverse=True)
    return np.array([25 + 75 * size * documents // total for size in sizes.tolist()], np.int64)[at]


def best_rows(items: Items, i: int, lists: tuple[np.ndarray, ...], size: int, floor_score: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows that may be among the ``k`` best for item ``i``, with exact scores.

    ``lists`` holds the inverted lists: where each term's begins and ends, their rows, the shares these
    rows get for a weight of 1, and each term's largest share.
    """
    begin, end, rows, shares, most = lists
    own = slice(items.first[i], items.first[i + 1])
    term, weight = items.term[own], items.weight[own]
    left = np.cumsum((weight * most[term])[::-1])[::-1]
    scores, alive = np.zeros(size, np.int64), None
    for t, w, bound in zip(term.tolist(), weight.tolist(), left.tolist()):
        a, b = begin[t], end[t]
        if alive is None:
            least = max(floor_score, int(np.partition(scores, size - k)[size - k])) if size >= k else floor_score
            if bound < least:
                alive = np.flatnonzero(scores)
        if alive is None:
            scores[rows[a:b]] += w * shares[a:b]
        elif b > a and len(alive):
            at = a + np.minimum(np.searchsorted(rows[a:b], alive), b - a - 1)
            held = rows[at] == alive
            scores[alive[held]] += w * shares[at[held]]
    found = np.flatnonzero(scores >= max(1, floor_score))
    return found, scores[found]


def _weighted(found: pa.Table, index: DataFrame, documents: int) -> Items:
    """Items from (number, id, term, times) rows, their terms ordered by document frequency."""
    vocabulary, term = np.unique(found["term"].to_numpy(), return_inverse=True)
    df = document_frequencies(index, vocabulary)
    rarity = np.array([floor(1000 * log((2 * documents + 2) / (2 * d + 1))) for d in df.tolist()], np.int64)
    ids, item = found["id"].combine_chunks(), found["number"].to_numpy()
    order = np.lexsort((term, df[term], item))
    item, starts = np.unique(item[order], return_index=True)
    return Items(ids.take(pa.array(order[starts])), np.append(starts, len(order)), term[order], (rarity[term] * found["times"].to_numpy())[order], vocabulary)


def _scored(index: DataFrame, items: Items, documents: int, total: int, k: int) -> DataFrame:
    """(item, id, score): each task's ``k`` best documents for each item."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        best = [(none, none)] * len(items.ids)
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, norm = batch["id"].to_numpy(), length_norms(batch["n"].to_numpy(), documents, total)
            row, term, times = _flat(batch)
            term = _places(items.vocabulary, term)
            held = np.flatnonzero(term >= 0)
            held = held[np.argsort(term[held], kind="stable")]
            row, term, times = row[held], term[held], times[held].astype(np.int64)
            shares = 1000 * FULL_SHARE * times // (1000 * times + 8 * norm[row])
            begin, end = (np.searchsorted(term, np.arange(len(items.vocabulary)), side=s) for s in ("left", "right"))
            most, some = np.zeros(len(begin), np.int64), np.flatnonzero(end > begin)
            if len(some):
                most[some] = np.maximum.reduceat(shares, begin[some])
            for i, (scores, names) in enumerate(best):
                rows, new = best_rows(items, i, (begin, end, row, shares, most), batch.num_rows, int(scores[-1]) if len(scores) == k else 0, k)
                if len(rows):
                    scores, names = np.concatenate([scores, new]), np.concatenate([names, ids[rows]])
                    order = np.lexsort((names, -scores))[:k]
                    best[i] = scores[order], names[order]
        counts = [len(s) for s, _ in best]
        item = items.ids.take(pa.array(np.repeat(np.arange(len(best)), counts)))
        yield pa.RecordBatch.from_arrays([item, pa.array(np.concatenate([n for _, n in best])), pa.array(np.concatenate([s for s, _ in best]))], ["item", "id", "score"])

    kind = {pa.int32(): "int", pa.int64(): "long", pa.string(): "string", pa.large_string(): "string"}[items.ids.type]
    return index.where(F.col("id").isNotNull()).select(F.col("id").cast("long"), "n", "terms", "times").mapInArrow(score, f"item {kind}, id long, score long")


def search(index: DataFrame, items: DataFrame, k: int = 10, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """The ``k`` highest-scoring documents of ``index`` for each item: item, rank, doc_id, score.

    A term counts more the fewer documents hold it, and less with each repeat
    and in longer documents; scores are integers, and equal ones go to the
    smaller id. Documents that share no weighty term with an item, or have no id, are
    left out, so an item may get fewer than ``k`` rows, or none. Item rows that share an
    id are one item with the terms of all their different texts. Ids must be integers or, for items, text.
    Items are searched in blocks of BLOCK_TERMS terms, for each of which the index is read twice.
    """
    documents, total = index.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    merged = items.groupBy(items[item_id].alias("id")).agg(F.concat_ws(" ", F.sort_array(F.collect_set(items[text]))).alias("text"))
    asked = index_terms(merged, "id").withColumn("number", F.xxhash64("id"))
    blocks = max(1, ceil((asked.agg(F.sum(F.size("terms"))).first()[0] or 0) / BLOCK_TERMS))
    found = []
    for block in range(blocks):
        part = asked.where(F.pmod("number", F.lit(blocks)) == block).select("number", "id", F.explode(F.arrays_zip("terms", "times")).alias("t"))
        pairs = part.select("number", "id", F.col("t.terms").alias("term"), F.col("t.times").cast("long").alias("times")).toArrow()
        if len(pairs) and documents:
            found.append(_scored(index, _weighted(pairs, index, documents), documents, total, k))
    kind = items.schema[item_id].dataType.simpleString()
    none = items.sparkSession.createDataFrame([], f"item {kind}, id long, score long")
    met = reduce(DataFrame.union, found, none)
    order = [F.desc("score"), "id"]
    first = Window.partitionBy("item", F.pmod(F.xxhash64("id"), F.lit(SHARES))).orderBy(*order)
    last = Window.partitionBy("item").orderBy(*order)
    return met.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k) \
        .withColumn("rank", F.row_number().over(last)).where(F.col("rank") <= k) \
        .select(F.col("item").alias(item_id), "rank", F.col("id").alias("doc_id"), "score")
