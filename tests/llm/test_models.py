import numpy as np
import pyarrow as pa

from rentflow.llm.language import identify_languages
from rentflow.llm.quality import fit_grader, grade_documents, tails, text_scores, trigram_shares

# Made-up words: each invented language or grade draws from syllables of its own.
SYLLABLES = {"xa": ["ka", "ro", "mi"], "xb": ["çe", "lü", "ñor"], "xc": ["sht", "vr", "zg"]}


def invent(rng, kind, n):
    return " ".join("".join(rng.choice(SYLLABLES[kind], 3)) for _ in range(n))


def test_languages_of_held_out_texts(spark):
    rng = np.random.default_rng(3)
    rows = [(i, invent(rng, kind, 5 + i % 60), kind, 1.5) for i, kind in enumerate(list(SYLLABLES) * 80)]
    schema = "doc_id long, text string, lang string, score double"
    odd = [(1000, None, "xa", 0.0), (1001, "", "xb", 0.0), (1002, "123 !? \n", None, 0.0), (1003, invent(rng, "xb", 30_000), None, 0.0),
           (3, rows[3][1], "xa", 0.0), (None, rows[1][1], None, 0.0)]
    docs = spark.createDataFrame(rows + odd, schema)
    got = identify_languages(docs, spark.createDataFrame(rows[:120], schema), sample=100).collect()
    assert len(got) == len(rows) + len(odd)
    by_id = {r.doc_id: r for r in got}
    assert np.mean([by_id[r[0]].lang_pred == r[2] for r in rows[120:]]) > 0.97
    assert [by_id[i].lang_pred for i in (1000, 1001, 1002, 1003)] == ["und", "und", "und", "xb"]
    assert all(0 <= r.score <= 1 for r in got)
    nothing = identify_languages(docs, docs.where("false"))
    assert {r.lang_pred for r in nothing.collect()} == {"und"}


def test_grades_are_ordered_and_tails_calibrated_on_held_out_texts():
    rng = np.random.default_rng(5)

    def text(level):
        return " ".join(invent(rng, "xa" if rng.random() < 0.2 + 0.2 * level else "xc", 1) for _ in range(80))

    grades = [i % 4 for i in range(600)]
    texts = [text(g) for g in grades]
    grader = fit_grader(*trigram_shares(pa.array(texts[:400])), grades[:400])
    assert (np.diff(grader.thresholds) > 0).all()
    tail = tails(text_scores(grader.weights, pa.array(texts[400:])), grader.thresholds)
    expected = tail.sum(axis=1)
    assert np.corrcoef(expected, grades[400:])[0, 1] > 0.9
    for k in range(3):
        assert abs(tail[:, k].mean() - np.mean(np.array(grades[400:]) > k)) < 0.1


def test_every_document_gets_a_grade(spark):
    rng = np.random.default_rng(6)
    rows = [(i, invent(rng, ["xa", "xc"][i % 2], 30), i % 2 * 3, "x") for i in range(60)]
    odd = [(100, None, None, None), (101, "", 3, None), (None, rows[1][1], None, None), (1, rows[1][1] * 500, 3, None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, grade int, tail string")
    got = grade_documents(docs, docs, wanted=3).collect()
    assert len(got) == len(rows) + len(odd)
    assert all(r.keep == (r.doc_id % 2 == 1) for r in got if r.doc_id is not None and r.doc_id < 60)
    assert not any(r.keep for r in got if r.doc_id in (100, 101))
    same = grade_documents(docs, docs.where("grade = 3"), wanted=3).where("doc_id < 60")
    assert {(r.expected_grade, r.keep) for r in same.collect()} == {(3.0, True)}
    assert grade_documents(docs.where("false"), docs.where("false"), wanted=1).count() == 0
