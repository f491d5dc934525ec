"""Language identification with a small byte convolutional network.

Filters of several widths slide over the UTF-8 bytes of fixed-length windows;
each filter's largest response in a window feeds a softmax over the languages
seen in training. A filter over one-hot bytes is a sum of table rows, so the
network needs numpy only. Every window of a text is scored, and the text takes
the language with the largest mean probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentflow.llm.textbatch import slices, text_bytes

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 12
UNDETERMINED = "und"


class Network(NamedTuple):
    """Filter tables (one array of width x byte x filter per width), output weights and bias, and language names."""

    tables: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray
    languages: list[str]


def windows(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(windows x bytes, text of each window, bytes used in each window); the last window of a text ends in zeros."""
    data, offsets = text_bytes(column)
    counts = -(-np.diff(offsets) // WINDOW)
    text = np.repeat(np.arange(len(column)), counts)
    begins = offsets[:-1][text] + (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)) * WINDOW
    used = np.minimum(WINDOW, offsets[1:][text] - begins)
    out = np.zeros((len(text), WINDOW), np.uint8)
    out[np.arange(WINDOW) < used[:, None]] = data
    return out, text, used


def responses(tables: list[np.ndarray], seen: np.ndarray) -> Iterator[np.ndarray]:
    """For each filter width, the responses at every position: windows x positions x filters."""
    for table in tables:
        places = seen.shape[1] - len(table) + 1
        total = table[0][seen[:, :places]]
        for k in range(1, len(table)):
            total += table[k][seen[:, k:k + places]]
        yield total


def probabilities(network: Network, seen: np.ndarray) -> np.ndarray:
    """Language probabilities of each window."""
    pooled = np.concatenate([np.maximum(r.max(axis=1), 0) for r in responses(network.tables, seen)], axis=1)
    return _softmax(pooled @ network.weights + network.bias)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def fit_network(texts: list[str], labels: list[str], steps: int = 500, batch: int = 64, seed: int = 0) -> Network:
    """Train on windows of labelled texts with Adam; a filter's gradient goes to the bytes of its largest response."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    seen, text, used = windows(pa.array(texts, pa.string()))
    seen, text = seen[used >= min(16, used.max())], text[used >= min(16, used.max())]
    target = np.array([languages.index(x) for x in labels])[text]
    # Languages are drawn equally often, so that a rare one is learned as well.
    chance = 1.0 / np.bincount(target, minlength=len(languages))[target]
    chance /= chance.sum()
    held = [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    held += [rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32),
             np.zeros(len(languages), np.float32)]
    first, second = [np.zeros_like(p) for p in held], [np.zeros_like(p) for p in held]
    for step in range(1, steps + 1):
        pick = rng.choice(len(seen), batch, p=chance)
        x, y = seen[pick], target[pick]
        found = list(responses(held[:-2], x))
        at = [r.argmax(axis=1) for r in found]
        top = np.concatenate([r.max(axis=1) for r in found], axis=1)
        error = _softmax(np.maximum(top, 0) @ held[-2] + held[-1])
        error[np.arange(batch), y] -= 1
        error /= batch
        back = (error @ held[-2].T) * (top > 0)
        grads = []
        for i, table in enumerate(held[:-2]):
            grad, part = np.zeros_like(table), back[:, i * FILTERS:(i + 1) * FILTERS]
            for k in range(len(table)):
                np.add.at(grad[k], (x[np.arange(batch)[:, None], at[i] + k], np.arange(FILTERS)), part)
            grads.append(grad)
        grads += [np.maximum(top, 0).T @ error, error.sum(axis=0)]
        for p, g, m, v in zip(held, grads, first, second):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return Network(held[:-2], held[-2], held[-1], languages)


def sample_rows(df: DataFrame, rows: int, key: str, *columns: Column) -> DataFrame:
    """At most ``rows`` rows, drawn by a hash of the ``key`` column so that reruns draw the same ones.

    Tasks pass on only rows that are drawn, so what is gathered does not
    grow with the table.
    """
    total = df.count()
    place = F.pmod(F.xxhash64(df[key]), F.lit(1 << 30)) / float(1 << 30)
    drawn = df.where(F.coalesce(place, F.lit(0.0)) < 0.9 * rows / total) if total > rows else df
    return drawn.select(*columns).limit(rows)


def spread_parts(text: Column, parts: int, size: int) -> Column:
    """A text of up to ``parts * size`` characters whole, a longer one as that many parts spread evenly from its first character to its last."""
    step = (F.length(text) - size) / max(1, parts - 1)
    taken = [F.substring(text, (step * i).cast("int") + 1, F.lit(size)) for i in range(parts)]
    return F.when(F.length(text) <= parts * size, text).otherwise(F.concat_ws(" ", *taken))


def identify_languages(docs: DataFrame, labelled: DataFrame, sample: int = 4000, parts: int = 8, part: int = 128, id_column: str = "doc_id",
                       text: str = "text", language: str = "lang") -> DataFrame:
    """Language of every whole text: id, lang_pred, score (mean probability); one row per input row.

    The network learns from at most ``sample`` rows of ``labelled``, reading
    ``parts`` parts of ``part`` characters spread over each whole text, and only from their text
    and ``language`` column (rows without either are passed over). Texts that
    are null or hold no letter give ``und`` with score 0, and so does every
    text when nothing is labelled.
    """
    body = labelled[text]
    known = labelled.where(labelled[language].isNotNull() & body.rlike(r"\p{L}"))
    rows = sample_rows(known, sample, id_column, spread_parts(body, parts, part).alias("text"), labelled[language].alias("language")).collect()
    rows = [r for r in rows if r["text"]]
    if not rows:
        return docs.select(docs[id_column], F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    network = fit_network([r["text"] for r in rows], [r["language"] for r in rows])
    names = pa.array([*network.languages, UNDETERMINED])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=1 << 18):
                total = np.zeros((part.num_rows, len(network.languages)))
                seen, owner, used = windows(part.column("text"))
                for k in range(0, len(seen), 1024):
                    weighted = probabilities(network, seen[k:k + 1024]) * used[k:k + 1024, None]
                    np.add.at(total, owner[k:k + 1024], weighted)
                sizes = np.bincount(owner, used, part.num_rows)
                best, letters = total.argmax(axis=1), part.column("letters").to_numpy(zero_copy_only=False)
                score = np.where(letters, total.max(axis=1) / np.maximum(sizes, 1), 0.0).clip(0, 1)
                named = names.take(pa.array(np.where(letters, best, len(network.languages))))
                yield pa.RecordBatch.from_arrays([part.column(0), named, pa.array(score)], ["id", "lang_pred", "score"])

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(docs[id_column].alias("id"), docs[text].alias("text"),
                       F.coalesce(docs[text].rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    return rows.mapInArrow(predict, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_column)
