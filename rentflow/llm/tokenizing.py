"""Token ids of whole texts from a tokenizer file, with a memory of words already encoded.

Some tokenizers drop white space and never join characters across it. Their
ids for a text are the ids of its words in order, and the words of a corpus
repeat, so each worker keeps the ids of words it has met and asks the
library only for new ones. Any other tokenizer encodes whole texts.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa

from rentflow.llm.textbatch import Words, words

#: Normalising and splitting steps under which words can be encoded one by one.
WORDWISE = {
    "normalizer": {"type": "Sequence", "normalizers": [
        {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]},
    "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}, "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]},
}
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
KEPT_WORDS = 1_500_000


def _byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies use for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordTable:
    """Open-addressing table from 64-bit word hashes to positions, looked up for whole arrays at once."""

    def __init__(self, bits: int = 21):
        self.held = 0
        self.mask = np.uint64((1 << bits) - 1)
        self.keys = np.zeros(1 << bits, np.uint64)
        self.values = np.zeros(1 << bits, np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Position of each hash, -1 where absent; 0 is never held."""
        out = np.full(len(hashes), -1, np.int64)
        left, at = np.arange(len(hashes)), hashes & self.mask
        while len(left):
            held = self.keys[at]
            hit = (held == hashes[left]) & (held != 0)
            out[left[hit]] = self.values[at[hit]]
            on = ~hit & (held != 0)
            left, at = left[on], (at[on] + np.uint64(1)) & self.mask
        return out

    def add(self, hashes: np.ndarray, values: np.ndarray) -> None:
        """Insert distinct, absent hashes; the table doubles before it is more than three quarters full."""
        self.held += len(hashes)
        if self.held > len(self.keys) * 3 // 4:
            kept = self.keys != 0
            hashes = np.concatenate([self.keys[kept], hashes])
            values = np.concatenate([self.values[kept], values])
            self.__init__(int(2 * self.held).bit_length())
            self.held = len(hashes)
        at = hashes & self.mask
        while len(hashes):
            free = self.keys[at] == 0
            self.keys[at[free]] = hashes[free]
            won = self.keys[at] == hashes
            self.values[at[won]] = values[won]
            hashes, values, at = hashes[~won], values[~won], (at[~won] + np.uint64(1)) & self.mask


class TextEncoder:
    """Encodes batches of texts as the tokenizers or sentencepiece library does, without added special tokens."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.pieces, self.wordwise = None, False
        if path.endswith(".model"):
            import sentencepiece

            self.pieces = sentencepiece.SentencePieceProcessor(model_file=path)
            self.size = self.pieces.get_piece_size()
            return
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.size = self.tokenizer.get_vocab_size()
        with open(path, encoding="utf-8") as f:
            made = json.load(f)
        self.wordwise = all(made[k] == v for k, v in WORDWISE.items())
        self.letters = _byte_letters()
        self._forget()

    def _forget(self) -> None:
        self.table, self.n, self.used = WordTable(), 0, 0
        self.tails: dict[str, list[int]] = {}
        self.pool = np.zeros(1 << 20, np.uint32)
        self.at = np.zeros(1 << 18, np.int64)
        self.count = np.zeros(1 << 18, np.int64)

    def _plain(self, text: str) -> list[int]:
        """Ids of a lower-case piece that the tokenizer doesn't split."""
        shown = text if text.isascii() else "".join(map(self.letters.__getitem__, text.encode()))
        return [t.id for t in self.tokenizer.model.tokenize(shown)]

    def _word(self, text: str) -> list[int] | None:
        """Ids of letters followed by punctuation; None for words of any other form."""
        head = text.rstrip(MARKS)
        low = head.lower()
        if not head.isalpha() or not head.isascii() and ("Σ" in head or len(low) != len(head) or not _composed(head)):
            return None
        if len(head) == len(text):
            return self._plain(low)
        tail = text[len(head):]
        if tail not in self.tails:
            self.tails[tail] = self._plain(tail)
        return self._plain(low) + self.tails[tail]

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        ids = [self._word(t) for t in texts]
        rest = [i for i, x in enumerate(ids) if x is None]
        for i, e in zip(rest, self.tokenizer.encode_batch([texts[i] for i in rest], add_special_tokens=False)):
            ids[i] = e.ids
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        total, n = int(lengths.sum()), self.n
        if self.used + total > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros(max(total, len(self.pool)), np.uint32)])
        if n + len(ids) > len(self.at):
            more = np.zeros(max(len(ids), len(self.at)), np.int64)
            self.at, self.count = np.concatenate([self.at, more]), np.concatenate([self.count, more])
        self.pool[self.used:self.used + total] = np.fromiter(chain.from_iterable(ids), np.uint32, total)
        self.at[n:n + len(ids)] = self.used + np.cumsum(lengths) - lengths
        self.count[n:n + len(ids)] = lengths
        self.used += total
        self.n += len(ids)
        self.table.add(hashes, np.arange(n, self.n))

    def _slots(self, found: Words) -> np.ndarray:
        """Position of each word's ids in the memory, after encoding the words not met before."""
        if self.n > KEPT_WORDS:
            self._forget()
        slot = self.table.find(found.hashes)
        new = np.flatnonzero(slot < 0)
        if len(new):
            hashes, where = np.unique(found.hashes[new], return_index=True)
            raw, part = found.data.tobytes(), new[where]
            spans = zip(found.starts[part].tolist(), found.ends[part].tolist())
            self._learn(hashes, [raw[a:b].decode("utf-8", "replace") for a, b in spans])
            slot[new] = self.table.find(found.hashes[new])
        return slot

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(all ids in order, number of ids of each text); null counts as empty."""
        if not self.wordwise:
            ids = self._whole(column)
            lengths = np.fromiter(map(len, ids), np.int64, len(ids))
            return np.fromiter(chain.from_iterable(ids), np.uint32, int(lengths.sum())), lengths
        found = words(column, lower=False)
        slot = self._slots(found)
        lengths = self.count[slot]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        steps = np.arange(ends[-1]) + np.repeat(self.at[slot] - ends[:-1], lengths)
        return self.pool[steps], ends[found.first[1:]] - ends[found.first[:-1]]

    def lengths(self, column: pa.Array) -> np.ndarray:
        """Number of ids of each text; null counts as empty."""
        if not self.wordwise:
            return np.fromiter(map(len, self._whole(column)), np.int64, len(column))
        found = words(column, lower=False)
        slot = self._slots(found)
        ends = np.concatenate([[0], np.cumsum(self.count[slot])])
        return ends[found.first[1:]] - ends[found.first[:-1]]

    def frequencies(self, column: pa.Array) -> np.ndarray:
        """How often each id occurs in the texts together."""
        if not self.wordwise:
            return np.bincount(self.encode(column)[0], minlength=self.size)
        slot = self._slots(words(column, lower=False))
        times = np.bincount(slot, minlength=self.n)
        lengths = self.count[:self.n]
        return np.bincount(self.pool[:self.used], np.repeat(times, lengths), self.size).astype(np.int64)

    def _whole(self, column: pa.Array) -> list[list[int]]:
        texts = column.fill_null("").to_pylist()
        if self.pieces:
            return self.pieces.encode(texts, num_threads=1)
        return [e.ids for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]


def _composed(text: str) -> bool:
    import unicodedata

    return unicodedata.is_normalized("NFC", text)


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """This worker's encoder for a tokenizer file, kept between tasks."""
    return TextEncoder(path)
