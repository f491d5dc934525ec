import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rentflow.llm.byte_pairs import BytePairs, decode, encode
from rentflow.llm.word_transducer import Lexicon, _shared_states, compile_lexicon

#: Characters that decide where words are cut, some of them unassigned or beyond 16 bits.
CHARACTERS = [*"abstdmrevl'' \n\t  .,!12é  ́\x1c\x85中٣²🙂", "՘", "\U000323b0", "<|endoftext|>", "'re", "'ll", "<|endof"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_texts(n):
    drawn = random.Random(3)
    return [None, "", " ", "  ", "x" * 3000, "don't 'stop  'd"] + ["".join(drawn.choices(CHARACTERS, k=drawn.randint(1, 40))) for _ in range(n)]


def test_ids_and_texts_equal_the_library(path):
    made, library, texts = BytePairs(path), Tokenizer.from_file(path), odd_texts(4000)
    lexicon = Lexicon(made.lexicon([b" a", b"'s", b"a", b"at"]))
    ids = made.encode(pa.array(texts), lexicon)
    expected = [e.ids for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert ids.to_pylist() == expected
    cut = [x[1:] if i % 2 else x for i, x in enumerate(expected)]  # begins inside a character now and then
    assert made.decode(pa.array(cut, pa.list_(pa.int32()))).to_pylist() == library.decode_batch(cut, skip_special_tokens=False)


def test_transducer_shares_endings_and_finds_its_words_only():
    words = sorted({f"{a}{b}{c}".encode() for a in ("", "re", "un") for b in ("do", "load", "wind") for c in ("", "ing", "s")})
    assert len(_shared_states(words)) < sum(map(len, words)) / 4
    held = Lexicon(compile_lexicon((w, [i, i + 1][:i % 3]) for i, w in enumerate(words)))
    asked = [*words, b"", b"un", b"dos", b"doss", b"x"]
    ends = np.cumsum([0, *map(len, asked)])
    places = held.find(np.frombuffer(b"".join(asked), np.uint8), ends[:-1], ends[1:]).tolist()
    assert places == [words.index(w) if w in words else -1 for w in asked]
    assert [held.ids_of(i) for i in range(len(words))] == [[i, i + 1][:i % 3] for i in range(len(words))]
    assert Lexicon(compile_lexicon([])).find(np.zeros(1, np.uint8), np.zeros(1, int), np.ones(1, int)).tolist() == [-1]


def test_round_trip_over_spark(spark, path):
    texts = odd_texts(200)
    docs = spark.createDataFrame([(i // 2, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(3)
    got = sorted((r.doc_id, r.text, r.ids) for r in decode(encode(docs, path), path).collect())
    library = Tokenizer.from_file(path)
    assert got == sorted((i // 2, t or "", library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts))
    none = docs.where("doc_id < 0")
    assert decode(encode(none, path), path).collect() == []
