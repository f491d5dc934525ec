"""Revenue by day against a loop over the days of each rental."""

import datetime as dt
from collections import defaultdict

from rentflow.operators import cleaning
from rentflow.operators.intervals import accrued_daily_revenue
from tests.test_metrics import RENTALS


def test_days_of_long_short_and_midnight_rentals(spark):
    spans = [("2024-12-30 22:00:00", "2025-01-04 06:30:00", "100.10"), ("2025-01-01 00:00:00", "2025-01-02 00:00:00", "24"),
             ("2025-01-01 23:59:59", "2025-01-02 00:00:01", "2"), ("2025-01-09 10:00:00", "2025-01-09 10:01:00", "1e20"),
             ("2025-02-01 10:00:00", "2025-02-20 09:00:00", "0"), ("2025-02-03 10:00:00", "2025-02-04 10:00:00", "7")]
    rows = [(f"R{i}", "U", "V", start, end, "1", "1", amount) for i, (start, end, amount) in enumerate(spans + spans[:1])]
    want = defaultdict(lambda: [0, 0, 0.0])
    for *_, start, end, _, _, amount in rows:
        start, end = dt.datetime.fromisoformat(start), dt.datetime.fromisoformat(end)
        day = dt.datetime.combine(start.date(), dt.time())
        while day < end:
            seconds = int((min(end, day + dt.timedelta(1)) - max(start, day)).total_seconds())
            seen = want[day.date()]
            seen[0], seen[1], seen[2] = seen[0] + 1, seen[1] + seconds, seen[2] + float(amount) * seconds / (end - start).total_seconds()
            day += dt.timedelta(1)
    got = {r.day: r for r in accrued_daily_revenue(cleaning.clean_rentals(spark.createDataFrame(rows, RENTALS))).collect()}
    assert set(got) == set(want)
    for day, (n, seconds, revenue) in want.items():
        assert (got[day].open_rentals, got[day].rented_seconds) == (n, seconds)
        assert abs(got[day].accrued_revenue - revenue) <= 1e-9 * max(1, revenue)


def test_an_absurd_amount_hides_only_its_own_days(spark):
    rows = [("R1", "U", "V", "2025-01-01 12:00:00", "2025-01-04 12:00:00", "1", "1", "1e300"),
            ("R2", "U", "V", "2025-01-03 12:00:00", "2025-01-05 12:00:00", "1", "1", "48")]
    got = {r.day.day: r.accrued_revenue for r in accrued_daily_revenue(cleaning.clean_rentals(spark.createDataFrame(rows, RENTALS))).collect()}
    assert got == {1: None, 2: None, 3: None, 4: None, 5: 12.0}
