"""Streams over files that wait together, and merges of their batches."""

from rentflow.contracts import RENTALS
from rentflow.operators import cleaning, intervals, metrics

TEXT = ", ".join(f"{c} string" for c in RENTALS.columns)


def _raw(spark, *rows):
    """Raw rentals made up for the test: (rental, user, vehicle, start hour, end hour, amount)."""
    return spark.createDataFrame(
        [(r, u, v, f"2024-03-07 {a:02}:00:00", f"2024-03-07 {b:02}:00:00", "L1", "L2", amount) for r, u, v, a, b, amount in rows], TEXT)


def _many(spark):
    return _raw(spark, *[(f"R{i % 9}", f"U{i % 3}", f"V{i % 4}", i % 9, 10 + i % 9, "12.5") for i in range(18)], ("R99", "U0", "V0", 5, 4, "1"))


def _rows(df):
    return sorted(map(str, df.collect()))


def test_cleaning_parses_each_time_once(spark, capsys):
    cleaning.clean_rentals(_many(spark)).explain()
    assert capsys.readouterr().out.count("gettimestamp(") == 2


def test_only_ids_with_several_versions_are_swept_again(spark, monkeypatch):
    swept, counts = [], intervals._overlap_counts
    monkeypatch.setattr(intervals, "_overlap_counts", lambda tuples, *a: swept.append(tuples.count()) or counts(tuples, *a))
    raw = _raw(spark, ("R1", "U1", "V1", 1, 4, "5"), ("R1", "U1", "V1", 2, 5, "5"), ("R2", "U1", "V2", 3, 6, "5"), ("R3", "U1", "V2", 6, 7, "5"))
    found = intervals.overlapping_user_rentals(cleaning.clean_rentals(raw))
    assert sorted((r.rental_id, r.overlapping) for r in found.collect()) == [("R1", 1), ("R1", 1), ("R2", 2)]
    assert swept == [4, 2]
