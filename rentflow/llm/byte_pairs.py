"""Byte-pair encoding and decoding of whole texts, by a transducer of the corpus's frequent words.

Texts are cut into words as the tokenizer file asks. Their most frequent words,
counted over all documents, are compiled into a transducer that Spark hands to
every executor as a file. Tasks map it into memory and read most ids from it;
words it doesn't hold are merged pair by pair.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
import uuid
from collections import Counter
from collections.abc import Iterator
from functools import cached_property, lru_cache
from heapq import heapify, heappop, heappush
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentflow.llm.tables import stored
from rentflow.llm.textbatch import slices, text_bytes, words
from rentflow.llm.tokenizing import _byte_letters
from rentflow.llm.word_transducer import Lexicon, compile_lexicon

#: Most words of the transducer, and their longest length in bytes: together they bound its size.
LEXICON_WORDS = 1 << 16
LEXICON_BYTES = 64
#: Different words that one task counts before it passes its counts on.
COUNTED_WORDS = 1 << 18
#: Texts that are decoded at a time.
DECODED_ROWS = 256
OTHER, LETTER, NUMBER, SPACE, UNKNOWN = range(5)
#: Tokenizer settings that this module follows.
SETTINGS = {"normalizer": None, "pre_tokenizer": {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}}
#: Options that change how words are merged or where special tokens are found; none may be set.
MODEL_OPTIONS = ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "byte_fallback", "ignore_merges")
TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """Kind of every code point; UNKNOWN for those that Python's Unicode version doesn't assign."""
    major = {"L": LETTER, "N": NUMBER}
    kinds = np.array([major.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    kinds[[c for c in range(0x110000) if unicodedata.category(chr(c)) == "Cn"]] = UNKNOWN
    kinds[[c for c in range(0x3001) if chr(c).isspace() and not 0x1C <= c <= 0x1F]] = SPACE
    return kinds


def word_starts(codes: np.ndarray, kinds: np.ndarray, edge: np.ndarray) -> np.ndarray:
    """Flags the characters that begin a word: runs of letters, numbers, other marks or white space.

    A plain space belongs to the word after it, and 's, 't, 'm, 'd, 're, 've
    and 'll are words of their own. ``edge`` flags the characters, and the end, that no word
    crosses.
    """
    n = len(codes)
    new = edge[:n].copy()
    new[1:] |= kinds[1:] != kinds[:-1]
    last = np.flatnonzero((kinds[:-1] == SPACE) & (kinds[1:] != SPACE) & ~edge[1:n])
    new[last] = True
    new[last[codes[last] == 32] + 1] = False
    quote = np.flatnonzero((codes[:-1] == 39) & new[:-1] & ~edge[1:n])
    one = quote[np.isin(codes[quote + 1], [ord(c) for c in "stmd"])]
    two = quote[(quote + 2 < n)]
    two = two[~edge[two + 2]]
    pair = codes[two + 1].astype(np.int64) << 32 | codes[two + 2]
    two = two[np.isin(pair, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")])]
    for found, length in ((one, 2), (two, 3)):
        new[found + 1] = False
        new[(found + length)[found + length < n]] = True
    return new


class BytePairs:
    """Encodes and decodes batches of texts as the tokenizers library does for a byte-level BPE file.

    Special tokens inside texts become their own ids; none are added.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            made = json.load(f)
        special = {t["content"]: t["id"] for t in made["added_tokens"]}
        options = [made["model"].get(k) for k in MODEL_OPTIONS] + [t[k] for t in made["added_tokens"] for k in TOKEN_OPTIONS]
        if made["model"]["type"] != "BPE" or any(options) or any(made[k] != v for k, v in SETTINGS.items()):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self.path, vocabulary = path, made["model"]["vocab"]
        self.letters = np.array([vocabulary[c] for _, c in sorted(_byte_letters().items())])
        pairs = (m if isinstance(m, list) else m.split(" ") for m in made["model"]["merges"])
        self.merges = {(vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b]) for rank, (a, b) in enumerate(pairs)}
        ranked = np.array([(a << 32 | b, rank, joined) for (a, b), (rank, joined) in self.merges.items()] or [(-1, 0, 0)], np.int64)
        self.joined = ranked[:, 2]
        self.pairs, self.ranks, _ = ranked[np.argsort(ranked[:, 0])].T.copy()
        self.special = {text.encode(): i for text, i in special.items()}
        self.marks = re.compile(b"|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or b"(?!)")
        byte_of = {c: b for b, c in _byte_letters().items()}
        shown = {i: bytes(map(byte_of.__getitem__, t)) for t, i in vocabulary.items()} | {i: t for t, i in self.special.items()}
        tokens = [shown.get(i, b"") for i in range(max(shown) + 1)]
        self.token_ends = np.cumsum([0, *map(len, tokens)])
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def lexicon(self, frequent: list[bytes]) -> np.ndarray:
        """Transducer of the special tokens and some distinct words, for ``encode``."""
        frequent = [w for w in frequent if w not in self.special]
        ends = np.cumsum([0, *map(len, frequent)])
        ids, bounds = self.merge_all(np.frombuffer(b"".join(frequent), np.uint8), ends[:-1], ends[1:])
        return compile_lexicon([*((w, [i]) for w, i in self.special.items()), *zip(frequent, np.split(ids, bounds[1:-1]))])

    def merge_all(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of ordinary words given as byte ranges, and where each word's begin and end.

        Short words are merged together, each by one pair a step; a step's cost for
        words that have no pair left ends there. Long ones are merged one by one.
        """
        word = np.flatnonzero(ends - starts <= LEXICON_BYTES)
        sizes = (ends - starts)[word]
        first = np.cumsum(sizes) - sizes
        ids = self.letters[data[np.arange(sizes.sum()) + np.repeat(starts[word] - first, sizes)]]
        word, done = np.repeat(word, sizes), []
        none = len(self.pairs)
        rank = self._rank(ids, np.arange(len(ids)), word)
        while len(ids):
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            least = np.minimum.reduceat(rank * len(ids) + np.arange(len(ids)), first)
            over = least >= none * len(ids)
            at = least[~over] % len(ids)
            ended = np.repeat(over, np.diff(first, append=len(ids)))
            done.append((word[ended], ids[ended]))
            ids[at] = self.joined[rank[at]]
            keep = ~ended
            keep[at + 1] = False
            place = np.cumsum(keep) - 1
            ids, word, rank, at = ids[keep], word[keep], rank[keep], place[at]
            touched = np.unique(np.concatenate([at, at[at > 0] - 1]))
            rank[touched] = self._rank(ids, touched, word)
        raw = data.tobytes()
        for w in np.flatnonzero(ends - starts > LEXICON_BYTES).tolist():
            merged = self.merge(raw[starts[w]:ends[w]])
            done.append((np.full(len(merged), w), np.array(merged)))
        if not done:
            return ids, np.zeros(len(starts) + 1, np.int64)
        word, ids = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        return ids[order], np.searchsorted(word[order], np.arange(len(starts) + 1))

    def _rank(self, ids: np.ndarray, at: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Place in the merge list of the pairs that begin at ``at``; the list's length where there is none."""
        after = np.minimum(at + 1, len(ids) - 1)
        pair = ids[at] << 32 | ids[after]
        found = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[found] == pair) & (word[at] == word[after]) & (at < after), self.ranks[found], len(self.pairs))

    def merge(self, word: bytes) -> list[int]:
        """Ids of one ordinary word: the pair that comes first in the merge list is joined first, the leftmost among equals."""
        ids: list[int | None] = self.letters[list(word)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        waiting = [(*self.merges[pair], i, pair) for i, pair in enumerate(zip(ids, ids[1:])) if pair in self.merges]
        heapify(waiting)
        while waiting:
            _, joined, i, pair = heappop(waiting)
            j = after[i]
            if j == len(ids) or (ids[i], ids[j]) != pair:
                continue
            ids[i], ids[j], after[i] = joined, None, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(ids) and (ids[a], ids[b]) in self.merges:
                    heappush(waiting, (*self.merges[ids[a], ids[b]], a, (ids[a], ids[b])))
        return [i for i in ids if i is not None]

    @cached_property
    def library(self):
        """The library's own splitter for the same file."""
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self.path).pre_tokenizer

    def split(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(starts, ends, each text's first word) of all words, as places in the texts' bytes."""
        data, offsets = text_bytes(column)
        if not len(data):
            return offsets[:0], offsets[:0], np.zeros(len(offsets), np.int64)
        raw, edges, whole = data.tobytes(), [offsets], []
        if self.marks.search(raw):
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                whole += [(a + m.start(), a + m.end()) for m in self.marks.finditer(raw[a:b])]
            edges += [np.array(whole, np.int64).ravel()]
        if raw.isascii():
            codes, at = data.astype(np.uint32), np.arange(len(data) + 1)
        else:
            codes = np.frombuffer(raw.decode().encode("utf-32-le"), np.uint32)
            at = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        edge = np.zeros(len(codes) + 1, bool)
        edge[np.searchsorted(at, np.concatenate(edges))] = True
        kinds = character_kinds()[codes]
        new = word_starts(codes, kinds, edge)
        if (kinds == UNKNOWN).any():
            # The library knows another Unicode version, so it says where words with these characters begin.
            bounds = np.flatnonzero(edge)
            for part in np.unique(np.searchsorted(bounds, np.flatnonzero(kinds == UNKNOWN), side="right")):
                a, b = bounds[part - 1], bounds[part]
                new[a:b] = False
                new[a + np.array([start for _, (start, _) in self.library.pre_tokenize_str(codes[a:b].tobytes().decode("utf-32-le"))])] = True
        for a, b in whole:
            new[np.searchsorted(at, a) + 1:np.searchsorted(at, b)] = False
        starts = at[np.flatnonzero(new)]
        return starts, np.append(starts[1:], len(data)), np.searchsorted(starts, offsets)

    def distinct(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(bytes, starts, ends) of the texts' distinct words, then which of them stands where, and each text's first word."""
        starts, ends, first = self.split(column)
        found = words(column, lower=False)
        _, one, which = np.unique(found.spans(starts, ends), return_index=True, return_inverse=True)
        return found.data, starts[one], ends[one], which, first

    def encode(self, column: pa.Array, lexicon: Lexicon) -> pa.ListArray:
        """Ids of each text; null counts as empty."""
        data, starts, ends, which, first = self.distinct(column)
        place = lexicon.find(data, starts, ends)
        new = np.flatnonzero(place < 0)
        merged, bounds = self.merge_all(data, starts[new], ends[new])
        # One pool: the lexicon's ids, then those of the words that it doesn't hold.
        pool = np.concatenate([lexicon.ids, merged]).astype(np.int32)
        place[new] = len(lexicon.ends) - 1 + np.arange(len(new))
        flat, sizes = _gather(pool, np.concatenate([lexicon.ends, bounds[1:] + len(lexicon.ids)]), place[which])
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes))[first], pa.int32()), pa.array(flat))

    def decode(self, column: pa.ListArray) -> pa.Array:
        """Text of each list of ids; bytes that form no character become U+FFFD, null counts as no ids."""
        sizes = column.value_lengths().fill_null(0).to_numpy()
        flat, lengths = _gather(self.token_bytes, self.token_ends, column.flatten().to_numpy())
        ends, raw = np.append(0, np.cumsum(lengths))[np.append(0, np.cumsum(sizes))].tolist(), flat.tobytes()
        return pa.array([raw[a:b].decode("utf-8", "replace") for a, b in zip(ends[:-1], ends[1:])], pa.string())


def _gather(pool: np.ndarray, ends: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pieces ``which`` of a pool that ``ends`` divides, one after the other, and their lengths."""
    sizes = np.diff(ends)[which]
    behind = np.cumsum(sizes)
    return pool[np.arange(behind[-1] if len(behind) else 0) + np.repeat(ends[:-1][which] - behind + sizes, sizes)], sizes


@lru_cache(maxsize=2)
def byte_pairs(path: str) -> BytePairs:
    """This worker's tables for a tokenizer file, kept between tasks."""
    return BytePairs(path)


@lru_cache(maxsize=2)
def _mapped(name: str) -> Lexicon:
    return Lexicon.open(SparkFiles.get(name))


def frequent_words(docs: DataFrame, tokenizer: str, text: str = "text", most: int = LEXICON_WORDS) -> list[bytes]:
    """At most ``most`` frequent words of all texts, none longer than LEXICON_BYTES."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made, counts = byte_pairs(tokenizer), Counter()

        def told() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

        for batch in batches:
            for part in slices(batch):
                data, starts, ends, which, _ = made.distinct(part.column(0))
                raw, times = data.tobytes(), np.bincount(which, minlength=len(starts))
                short = (ends - starts <= LEXICON_BYTES) & (starts < ends)
                for a, b, n in zip(starts[short].tolist(), ends[short].tolist(), times[short].tolist()):
                    counts[raw[a:b]] += n
                if len(counts) > COUNTED_WORDS:
                    yield told()
                    counts.clear()
        yield told()

    counted = docs.select(docs[text].alias("text")).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = stored(counted.where("n > 1").withColumn("level", F.floor(8 * F.log2("n"))), "word-counts")
    # Whole levels of frequency are taken while they fit, so no task or driver ever sorts all words.
    levels = counts.groupBy("level").count().orderBy(F.desc("level")).collect()
    taken = sum(total <= most for total in accumulate(r["count"] for r in levels))
    least = levels[taken - 1]["level"] if taken else float("inf")
    return [bytes(r["word"]) for r in counts.where(F.col("level") >= least).select("word").collect()]


def share_lexicon(docs: DataFrame, tokenizer: str, text: str = "text") -> str:
    """Compile the frequent words of ``docs`` and hand the file to all executors; returns its name."""
    name = f"lexicon-{uuid.uuid4().hex}.npy"
    path = os.path.join(SparkFiles.getRootDirectory(), name)
    np.save(path, byte_pairs(tokenizer).lexicon(frequent_words(docs, tokenizer, text)))
    docs.sparkSession.sparkContext.addFile(path)
    return name


def encode(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of each whole text: (id, ids), one row per input row.

    ``tokenizer`` is the path of a byte-level BPE file. Null and empty texts
    have no ids; repeated rows and ids keep a row each. ``docs`` is read twice, first to count its words.
    """
    name, kind = share_lexicon(docs, tokenizer, text), docs.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made, lexicon = byte_pairs(tokenizer), _mapped(name)
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays([part["id"], made.encode(part["text"], lexicon)], ["id", "ids"])

    return docs.select(docs[id_column].alias("id"), docs[text].alias("text")) \
        .mapInArrow(run, f"id {kind}, ids array<int>").withColumnRenamed("id", id_column)


def decode(encoded: DataFrame, tokenizer: str, id_column: str = "doc_id", ids: str = "ids") -> DataFrame:
    """(id, ids, text) of each row of ids, special tokens shown as their text; null ids give an empty text."""
    kind = encoded.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = byte_pairs(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, DECODED_ROWS):
                part = batch.slice(at, DECODED_ROWS)
                yield pa.RecordBatch.from_arrays([part["id"], part["ids"], made.decode(part["ids"])], ["id", "ids", "text"])

    return encoded.select(encoded[id_column].alias("id"), encoded[ids].alias("ids")) \
        .mapInArrow(run, f"id {kind}, ids array<int>, text string").withColumnRenamed("id", id_column)
