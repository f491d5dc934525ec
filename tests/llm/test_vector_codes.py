import hashlib
from math import floor

import numpy as np

from rentflow.llm.vector_codes import compress, nearest_entries, sequency_transform


def brute_force(rows):
    """Codes by plain search over all entries, in Python integers."""
    kept = [(i, [floor(4096 * x) for x in v], g) for i, v, g in rows if v and all(x is not None and abs(x) < float("inf") for x in v)]
    d = len(kept[0][1]) // 8
    cut = lambda v, p: v[p * d:(p + 1) * d]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    books = [[cut(v, p) for _, v, _ in sorted(kept)[:16]] for p in range(8)]
    near = lambda v, p: min(range(len(books[p])), key=lambda k: (far(cut(v, p), books[p][k]), k))
    for _ in range(6):
        owned = [[near(v, p) for _, v, _ in kept] for p in range(8)]
        for p in range(8):
            for k in range(len(books[p])):
                mine = [cut(v, p) for (_, v, _), o in zip(kept, owned[p]) if o == k]
                if mine:
                    books[p][k] = [sum(x) // len(mine) for x in zip(*mine)]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    codes = [(i, [near(v, p) for p in range(8)], v, g) for i, v, g in kept]
    errors = [sum(far(cut(v, p), books[p][c[p]]) for p in range(8)) for _, c, v, _ in codes]
    total = {g: sum(e for (*_, h), e in zip(codes, errors) if h == g) for *_, g in codes}
    return sorted((i, "".join(f"{k:02x}" for k in c), e, total[g], digest) for (i, c, _, g), e in zip(codes, errors))


def coded(spark, rows):
    df = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<float>, label int, code string")
    return sorted(tuple(r) for r in compress(df.repartition(3)).collect())


def test_codes_equal_a_search_over_all_entries(spark):
    rng = np.random.default_rng(0)
    for dims in (8, 24, 64):
        values = np.round(rng.normal(0, 0.2, (150, dims)), 2).astype(np.float32).tolist()
        rows = [(i, v, [None, 1, 2][i % 3]) for i, v in enumerate(values)]
        rows += [(i + 500, values[0], 1) for i in range(60)]  # copies
        odd = [(-1, None, 1), (-2, [None] + values[0][1:], 1), (-3, [float("nan")] + values[0][1:], 1), (-4, [float("-inf")] + values[0][1:], 2)]
        assert coded(spark, rows + odd) == brute_force(rows)


def test_few_equal_or_no_vectors(spark):
    rows = [(i, [1.0] * 16, None) for i in range(5)]
    assert coded(spark, rows) == brute_force(rows)
    assert coded(spark, []) == [] and coded(spark, [(1, None, 1), (2, [], 1)]) == []


def test_vectors_of_another_length_take_no_part_and_short_parts_are_filled_up(spark):
    rows = [(i, [i / 8.0] * 10, 0) for i in range(6)]
    assert [(i, e) for i, _, e, *_ in coded(spark, [*rows, (9, [1.0] * 4, 0)])] == [(i, 0) for i in range(6)]


def test_early_elimination_keeps_the_first_of_equally_near_entries():
    rng = np.random.default_rng(1)
    made = sequency_transform(16)
    assert (np.diff((made[:, 1:] != made[:, :-1]).sum(axis=1)) == 1).all()
    points, entries = rng.integers(-3, 4, (400, 16)), rng.integers(-3, 4, (16, 16))
    entries[9] = entries[2]
    full = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
    found, sums = nearest_entries(points @ made.T, entries @ made.T)
    assert (found == full.argmin(axis=1)).all() and (sums == 16 * full.min(axis=1)).all()
