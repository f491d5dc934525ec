"""Toxicity scores from gradient-boosted trees over a few dense features.

The features are densities of insulting words (a short list, and a lexicon of
words and stems learned from labelled texts), how often such words stand near
a second-person pronoun, and rates of capitals, punctuation and obfuscated
spellings. The trees' output is calibrated by isotonic regression.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rentflow.llm.language import sample_rows
from rentflow.llm.tables import stored
from rentflow.llm.textbatch import Words, slices, text_bytes, words
from rentflow.llm.tokenizing import WordTable

#: Common insults in English, German, French and Spanish.
INSULTS = """
idiot idiots idiotic moron morons stupid dumb fool loser losers trash garbage pathetic worthless disgusting clown scum
jerk bastard bitch asshole shit crap fuck fucking retard ugly
dumm dummkopf trottel versager abschaum arschloch schwachkopf ekelhaft wertlos
imbécile stupide crétin connard ordure minable débile salaud merde
idiota estúpido imbécil tonto basura asqueroso patético payaso escoria cabrón mierda
"""
#: Second-person pronouns of the same languages.
PRONOUNS = """
you your yours yourself u ur du dich dir dein deine ihr euch euer tu te toi ton ta tes vous votre vos
tú ti usted ustedes vosotros
"""
STEMS = (4, 5, 7)
NEARBY = 5
FEATURES = ["insults", "learned_most", "learned_sum", "learned_strong", "addressed", "capitals", "marks", "shouts",
            "obfuscated", "length"]
_LETTER = np.zeros(256, bool)
_LETTER[97:123] = _LETTER[65:91] = _LETTER[128:] = True
_CAPITAL = np.zeros(256, bool)
_CAPITAL[65:91] = True
_MARK = np.isin(np.arange(256), [b for b in range(33, 127) if not chr(b).isalnum()])
_DISGUISE = np.isin(np.arange(256), list(b"0123456789@$*#!+"))


class Lexicon(NamedTuple):
    """Log-odds weights of word and stem hashes."""

    hashes: np.ndarray
    weights: np.ndarray


def terms(found: Words) -> list[np.ndarray]:
    """For each word stripped of outer marks, the hash of the whole word and of its stems (0 where it is no longer than the stem)."""
    n = len(found.data)
    if not len(found.starts):
        return [found.hashes] * (1 + len(STEMS))
    letter, at = _LETTER[found.data], np.arange(n)
    last = np.maximum.accumulate(np.where(letter, at, -1))
    first = np.minimum.accumulate(np.where(letter, at, n)[::-1])[::-1]
    a = np.minimum(first[found.starts], found.ends)
    b = np.maximum(last[found.ends - 1] + 1, a)
    out = [np.where(b > a, found.spans(a, b), 0).astype(np.uint64)]
    return out + [np.where(b - a > k, found.spans(a, np.minimum(a + k, n)) + np.uint64(k), 0).astype(np.uint64) for k in STEMS]


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each text and term that it holds, with the text's fold and label."""
    for batch in batches:
        for part in slices(batch):
            found = words(part.column("text"))
            toxic, fold = part.column("label").to_numpy(), part.column("fold").to_numpy()
            doc = np.repeat(np.arange(part.num_rows), np.diff(found.first)).astype(np.uint64)
            for named in terms(found):
                # One row per term and text, then which Spark counts per term and fold.
                held = np.unique(np.stack([named, doc], axis=1).view([("term", np.uint64), ("doc", np.uint64)]).ravel())
                text = held["doc"].astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(held["term"].astype(np.int64)), pa.array(fold[text]), pa.array(toxic[text])], ["term", "fold", "label"])


def fit_lexicon(counts: DataFrame, labels: DataFrame, without: int | None, least: float = 1.3, prior: float = 10.0,
                size: int = 20_000) -> Lexicon:
    """Terms found mostly in toxic texts, weighted by log odds that a prior draws to the base rate.

    ``counts`` holds texts (n) and toxic texts (bad) per term and fold. Texts
    of the fold ``without`` don't count. At most ``size`` terms are kept.
    """
    others = F.lit(True) if without is None else F.col("fold") != without
    base = labels.where(others).agg(F.avg("label")).first()[0]
    base = min(max(base or 0.0, 1e-3), 1 - 1e-3)
    weight = F.log((F.col("bad") + prior * base) / (F.col("n") - F.col("bad") + prior * (1 - base))) - float(np.log(base / (1 - base)))
    kept = counts.where(others).groupBy("term").agg(F.sum("bad").alias("bad"), F.sum("n").alias("n")) \
        .select("term", "bad", weight.alias("weight")).where((F.col("weight") >= least) & (F.col("bad") >= 3) & (F.col("term") != 0)) \
        .orderBy(F.desc("weight"), "term").limit(size).toArrow()
    return Lexicon(kept["term"].to_numpy().view(np.uint64), kept["weight"].to_numpy())


class Featurizer:
    """Dense features of texts under one lexicon."""

    def __init__(self, lexicon: Lexicon):
        self.learned, self.weights = WordTable(16), np.append(lexicon.weights, 0.0)
        if len(lexicon.hashes):
            self.learned.add(lexicon.hashes, np.arange(len(lexicon.hashes)))
        self.lists = []
        for text in (INSULTS, PRONOUNS):
            table, hashes = WordTable(12), np.unique(terms(words(pa.array([text])))[0])
            table.add(hashes, np.arange(len(hashes)))
            self.lists.append(table)

    def features(self, column: pa.Array) -> np.ndarray:
        """Texts x FEATURES; all zero for null and empty texts."""
        raw, offsets = text_bytes(column)
        found = words(column)
        named = terms(found)
        n = np.diff(found.first)
        count = np.maximum(n, 1)

        def total(values: np.ndarray, first: np.ndarray) -> np.ndarray:
            running = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
            return running[first[1:]] - running[first[:-1]]

        insult, pronoun = (table.find(named[0]) >= 0 for table in self.lists)
        weight = np.max([self.weights[self.learned.find(part)] for part in named], axis=0) if len(named[0]) else np.zeros(0)
        most = np.zeros(len(n))
        if len(weight):
            most[n > 0] = np.maximum.reduceat(weight, found.first[:-1][n > 0])
        spoken = np.concatenate([[0], np.cumsum(pronoun)])
        at = np.arange(len(pronoun))
        near = spoken[np.minimum(at + NEARBY + 1, len(pronoun))] - spoken[np.maximum(at - NEARBY, 0)] > 0
        size = np.maximum(np.diff(offsets), 1)
        letter, hidden = _LETTER[raw], np.zeros(len(raw), bool)
        hidden[1:-1] = letter[:-2] & _DISGUISE[raw[1:-1]] & letter[2:]
        return np.stack([
            total(insult, found.first) / np.sqrt(count), most, total(weight, found.first) / np.sqrt(count),
            total(weight > 2, found.first), total(near & (insult | (weight > 2)), found.first) / np.sqrt(count),
            total(_CAPITAL[raw], offsets) / size, total(_MARK[raw], offsets) / size, total(raw == 33, offsets) / size,
            total(hidden, offsets) / count, np.log1p(n)], axis=1)


def score_toxicity(docs: DataFrame, labelled: DataFrame, threshold: float = 0.3, sample: int = 6000, folds: int = 3,
                   id_column: str = "doc_id", text: str = "text", label: str = "toxic") -> DataFrame:
    """Calibrated toxicity of every whole text: id, score (0 to 1), predicted (1 from ``threshold`` on).

    Lexicon, trees and calibration learn from at most ``sample`` rows of
    ``labelled`` (text and a 0/1 ``label``; rows without a label are passed
    over). The features the trees learn from come from lexicons fitted
    without the row's own fold. Null and empty texts are scored by their
    features, all zero. Labels of one kind or none give that constant, or 0.
    One row per input row.
    """
    known = labelled.where(labelled[label].isNotNull() & labelled[text].isNotNull())
    drawn = sample_rows(known, sample, id_column, labelled[text].alias("text"), labelled[label].cast("int").alias("label"))
    rows = stored(drawn.withColumn("row", F.monotonically_increasing_id()), "toxicity-sample")
    # Rows are dealt out within each label, so that every fold and the calibration rows hold both.
    nth = F.row_number().over(Window.partitionBy("label").orderBy(F.xxhash64("row"), "row"))
    labels = stored(rows.select("row", "label").withColumn("nth", nth)
                    .select("row", "label", (F.col("nth") % folds).alias("fold"), (F.col("nth") % 10 >= 7).alias("calibrates")), "toxicity-folds")
    held = [r["label"] for r in labels.select("label").distinct().collect()]
    if len(held) < 2:
        only = float(held[0]) if held else 0.0
        return docs.select(docs[id_column], F.lit(only).alias("score"), F.lit(int(only >= threshold)).alias("predicted"))
    dealt = rows.drop("label").join(F.broadcast(labels), "row")
    counts = stored(dealt.select("text", "label", "fold").mapInArrow(count_terms, "term long, fold int, label int")
                    .groupBy("term", "fold").agg(F.sum("label").alias("bad"), F.count("label").alias("n")), "toxicity-terms")
    partial = [fit_lexicon(counts, labels, without=k) for k in range(folds)]
    lexicon = fit_lexicon(counts, labels, without=None)

    def describe_dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = [Featurizer(x) for x in partial]
        for batch in batches:
            for part in slices(batch):
                for k in range(folds):
                    own = part.filter(pc.equal(part.column("fold"), k))
                    if own.num_rows:
                        yield pa.RecordBatch.from_arrays(
                            [*map(pa.array, made[k].features(own.column("text")).T), own.column("label"), own.column("calibrates")],
                            [*FEATURES, "label", "calibrates"])

    numbers = ", ".join(f"{f} double" for f in FEATURES)
    learned = stored(dealt.select("text", F.col("label").cast("double").alias("label"), "fold", "calibrates")
                     .mapInArrow(describe_dealt, f"{numbers}, label double, calibrates boolean").coalesce(2), "toxicity-features")
    gather = VectorAssembler(inputCols=FEATURES, outputCol="features")
    trees = GBTClassifier(maxIter=25, maxDepth=3, stepSize=0.2, minInstancesPerNode=5, seed=1) \
        .fit(gather.transform(learned.where("not calibrates")))
    chance = vector_to_array("probability")[1]
    tried = trees.transform(gather.transform(learned.where("calibrates"))).select("label", chance.alias("chance"))
    curve = IsotonicRegression(featuresCol="chance", labelCol="label", predictionCol="level").fit(tried)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = Featurizer(lexicon)
        for batch in batches:
            for part in slices(batch):
                columns = made.features(part.column("text")).T
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, columns)], ["id", *FEATURES])

    kind = docs.schema[id_column].dataType.simpleString()
    described = docs.select(docs[id_column].alias("id"), docs[text].alias("text")) \
        .mapInArrow(describe, f"id {kind}, {numbers}")
    scored = trees.transform(gather.transform(described)).select("id", chance.alias("chance"))
    # The trees' own output decides the order within a step of the calibration curve.
    score = (F.col("level") * 0.998 + F.col("chance") * 0.002).alias("score")
    return curve.transform(scored).select(F.col("id").alias(id_column), score) \
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))
