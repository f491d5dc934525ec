import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rentflow.llm.token_counts import count_tokens
from rentflow.llm.token_files import pack, read_tokens, unpack, write_tokens
from rentflow.llm.tokenizing import encoder

FOLDER = os.environ["TOKENIZER_DIR"]
WORDS = os.path.join(FOLDER, "word_bpe_49k.json")
ODD = ["don't it's 'Sx ’s", "a\x1c!b\x85c\xa0d", "<|endoftext|>x <|EndOfText|>", "ΑΣ ΣΑΣ.", "éa. É!! İx", "", "  \n\t ",
       "ab12cd 3.5,6", "été.", "̸< a", "Ǆ ŉ ﬁ ﬃ.", None, "a_b,c", "x" * 5000 + ".", "日本語。テスト", "zero​width"]


def library_ids(path, texts):
    if path.endswith(".model"):
        return encoder(path).pieces.encode([t or "" for t in texts])
    return [e.ids for e in encoder(path).tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def split_ids(path, texts):
    ids, n = encoder(path).encode(pa.array(texts, pa.string()))
    return [x.tolist() for x in np.split(ids, np.cumsum(n)[:-1])]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_ids_of_odd_texts_are_the_librarys(name):
    path = os.path.join(FOLDER, name)
    assert split_ids(path, ODD) == library_ids(path, ODD)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from("aAé'sÉßΣ .,!?\n\t1½_-<|>İ語́​\x1c"), max_size=30), min_size=1, max_size=4))
def test_word_by_word_ids_are_the_librarys(texts):
    assert split_ids(WORDS, texts) == library_ids(WORDS, texts)


@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300)))
def test_packed_values_come_back(values):
    values = np.array(values, np.uint32)
    control, data = pack(values)
    assert unpack(control, data, len(values)).tolist() == values.tolist()


def test_counts_are_exact_and_a_second_run_only_adds_new_texts(spark, scratch_dir):
    texts = [*ODD, "same text", "same text"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    cache = f"{scratch_dir}/cache"
    for _ in range(2):
        got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(docs, WORDS, cache, limit=20).collect()}
        want = [len(x) for x in library_ids(WORDS, texts)]
        assert got == {i: (len((t or "").encode()), n, n > 20) for i, (t, n) in enumerate(zip(texts, want))}
        assert spark.read.parquet(cache).count() == len({t or "" for t in texts})
    more = docs.unionByName(spark.createDataFrame([(99, "one more", 1)], docs.schema))
    assert count_tokens(more, WORDS, cache).count() == len(texts) + 1
    assert spark.read.parquet(cache).count() == len({t or "" for t in texts}) + 1


def test_files_hold_every_document_in_order(spark, scratch_dir):
    texts = [*ODD, "same text", "same text"]
    docs = spark.createDataFrame([(3 * i % 17 + i // 17 * 17, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, start string")
    write_tokens(docs, WORDS, f"{scratch_dir}/tokens", end_id=2)
    got = [tuple(r) for r in read_tokens(spark, f"{scratch_dir}/tokens").orderBy("start").collect()]
    want, start = [], 0
    for doc_id, text, _ in sorted(docs.collect()):
        ids = np.array([*library_ids(WORDS, [text])[0], 2], "<u4")
        want.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert got == want


def test_empty_tables_give_empty_results(spark, scratch_dir):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert count_tokens(docs, WORDS, f"{scratch_dir}/cache").count() == 0
    write_tokens(docs, WORDS, f"{scratch_dir}/tokens", end_id=2)
    assert read_tokens(spark, f"{scratch_dir}/tokens").count() == 0
