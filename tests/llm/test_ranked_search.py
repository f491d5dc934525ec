import re
from collections import Counter
from math import floor, log

import numpy as np

from rentflow.llm import ranked_search
from rentflow.llm.ranked_search import index_terms, search


def brute_force(docs, items, k=10):
    """Every document scored for every item, in Python integers."""
    fold = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(fold))
    held = {i: Counter(terms(t)) for i, t in docs if terms(t)}
    n, total = len(held), sum(c.total() for c in held.values())
    df = Counter(t for c in held.values() for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in held.items():
            m = 25 + 75 * c.total() * n // total
            scores.append((-sum(floor(1000 * log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text)), i))
        out += [(item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k]) if s < 0]
    return sorted(out)


def made_up(rng, n):
    """Texts of made-up words whose frequencies differ widely."""
    return " ".join(f"W{int(x)}é" if x % 3 else f"w{int(x)}" for x in rng.zipf(1.3, n) % 3000)


def found(spark, docs, items):
    docs = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, terms string").repartition(4)
    return sorted(tuple(r) for r in search(index_terms(docs), spark.createDataFrame(items, "item_id long, text string")).collect())


def test_ranks_and_scores_equal_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(0)
    docs = [(i, made_up(rng, int(rng.integers(1, 300)))) for i in range(500)]
    docs += [(600 + i, docs[7][1]) for i in range(15)] + [(700, None), (701, ""), (702, "... \x7f"), (703, made_up(rng, 30000))]
    items = [(i, made_up(rng, 25)) for i in range(30)] + [(40, docs[7][1]), (41, None), (42, "unheard-of"), (43, "w1 w1 W1 w1")]
    expected = brute_force(docs, items)
    assert found(spark, docs, items) == expected
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", 100)
    assert found(spark, docs, items) == expected


def test_empty_tables_and_rows_without_an_id(spark):
    assert found(spark, [], [(1, "a")]) == [] and found(spark, [(1, "a b")], []) == []
    docs = [(1, "a b"), (None, "a c"), (3, "d e"), (4, "f")]
    assert [r[:3] for r in found(spark, docs, [(1, "a"), (1, "d"), (2, "f")])] == [(1, 1, 3), (1, 2, 1), (2, 1, 4)]


def test_no_new_scores_once_the_rest_cannot_reach_the_best():
    begin, end = np.array([0, 1]), np.array([1, 4])
    rows, shares = np.array([2, 0, 1, 2]), np.array([900, 10, 10, 10])
    items = ranked_search.Items(None, np.array([0, 2]), np.array([0, 1]), np.array([5, 1]), None)
    got, scores = ranked_search.best_rows(items, 0, (begin, end, rows, shares, np.array([900, 10])), 3, 0, 1)
    assert got.tolist() == [2] and scores.tolist() == [4510]
