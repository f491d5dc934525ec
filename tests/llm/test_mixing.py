import pytest

from rentflow.llm.mixing import apportion, mix_sources, source_targets


def seats_one_by_one(votes, seats):
    won = dict.fromkeys(votes, 0)
    for _ in range(seats):
        best = min((p for p in votes if votes[p] > 0), key=lambda p: (-votes[p] / (2 * won[p] + 1), p))
        won[best] += 1
    return won


@pytest.mark.parametrize("seats", [1, 2, 7, 40, 333])
def test_apportion_matches_awarding_seats_one_by_one(spark, seats):
    votes = {"a": 523.0, "b": 131.0, "c": 131.0, "d": 7.0, "e": 0.0, "f": 3.5, "g": 60.0}
    rows = spark.createDataFrame([("x", p, v, seats) for p, v in votes.items()], "g string, p string, v double, s long")
    got = {r.p: r.blocks for r in apportion(rows, ["g"], "p", "v", "s").collect()}
    want = seats_one_by_one(votes, seats)
    assert {p: got.get(p, 0) for p in votes} == want


def test_targets_stop_at_capacity_and_share_the_excess(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 1000), (None, 0)], "source string, source_size long")
    got = {r.source: r.target for r in source_targets(sizes, (5, 2, 1), 1.5, 2.0).collect()}
    # 3150 words to share: a stops at 200, then b at 2000 by weight 2:1, and c has the rest.
    assert got == pytest.approx({"a": 200, "b": 2950 * 2 / 3, "c": 2950 / 3, None: 0})


def test_mix_takes_near_the_targets_and_repeats_itself(spark):
    rows = [(i, "w " * (i % 50), ["a", "b", "c", None][i % 4], "kept") for i in range(400)]
    rows += [(None, None, "a", None), (1, "", "b", ""), (7, "word " * 3000, "c", "long"), (8, "x y", "a", ""), (8, "x y", "a", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, taken string")
    got = mix_sources(docs, shard_words=2000).select("row.doc_id", "source", "size", "source_size", "target", "taken").collect()
    again = mix_sources(docs.repartition(5), shard_words=2000).select("row.doc_id", "source", "size", "source_size", "target", "taken").collect()
    assert sorted(map(str, got)) == sorted(map(str, again))
    assert len(got) == len(rows)
    for source in {r.source for r in got}:
        own = [r for r in got if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 8 * (own[0].source_size // 2000 + 2)
        assert all(0 <= r.taken <= 2 * r.size for r in own)


def test_mix_of_an_empty_table_is_empty(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
