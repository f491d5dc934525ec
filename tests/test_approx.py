"""Approximate queries stay inside their stated error bounds; the sample is reproducible."""

import math
import os

import pytest

from rentflow import oracle
from rentflow.plans import tables
from tests.conftest import data_dir
from tests.helpers import duck_for

FOLDERS = ["sf0.01", "odd"]


def _clean(folder):
    con = duck_for(os.path.join(data_dir(), folder))
    con.execute(f"CREATE TEMP TABLE clean_rentals AS {oracle.standalone_sql('clean_rentals')}")
    return con


@pytest.mark.parametrize("folder", FOLDERS)
def test_daily_distinct_users_within_5_percent(spark, folder):
    exact = dict(_clean(folder).execute(
        "SELECT rental_date, count(DISTINCT user_id) FROM clean_rentals GROUP BY 1").fetchall())
    got = tables.approx_daily_distinct_users(spark, os.path.join(data_dir(), folder)).collect()
    assert len(got) == len(exact)
    for r in got:
        assert abs(r["estimated_users"] - exact[r["rental_date"]]) <= 0.05 * exact[r["rental_date"]]


@pytest.mark.parametrize("folder", FOLDERS)
def test_unique_vehicles_within_5_percent(spark, folder):
    root = os.path.join(data_dir(), folder)
    exact = {tuple(r[:4]): r["unique_vehicles"] for r in tables.location_metrics(spark, root).collect()}
    got = tables.approx_unique_vehicles_by_location(spark, root).collect()
    assert len(got) == len(exact)
    for r in got:
        e = exact[tuple(r[:4])]
        assert abs(r["approx_unique_vehicles"] - e) <= 0.05 * e


@pytest.mark.parametrize("folder", FOLDERS)
def test_quantile_rank_error(spark, folder):
    rows = _clean(folder).execute(
        "SELECT pickup_location, list(total_amount ORDER BY total_amount) FROM clean_rentals "
        "WHERE pickup_location IS NOT NULL GROUP BY 1").fetchall()
    amounts = dict(rows)
    got = tables.approx_amount_quantiles_by_location(spark, os.path.join(data_dir(), folder)).collect()
    assert len(got) == len(amounts)
    for r in got:
        values = amounts[r["pickup_location"]]
        n = len(values)
        assert r["rentals"] == n
        assert r["p50"] <= r["p90"] <= r["p99"]
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, "a returned quantile must be an amount that occurs"
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_vehicles_bounds(spark, folder):
    con = _clean(folder)
    total = con.execute("SELECT count(*) FROM clean_rentals").fetchall()[0][0]
    share = {v: n / total for v, n in con.execute(
        "SELECT vehicle_id, count(*) FROM clean_rentals GROUP BY 1").fetchall()}
    got = {r["vehicle_id"]: r["estimated_share"]
           for r in tables.approx_heavy_vehicles(spark, os.path.join(data_dir(), folder)).collect()}
    for v, s in share.items():
        if s >= 0.001:
            assert v in got
        if s < 0.0005:
            assert v not in got
    for v, est in got.items():
        assert abs(est - share[v]) <= 0.0005


@pytest.mark.parametrize("folder", FOLDERS)
def test_sample_size_and_repeatability(spark, folder):
    root = os.path.join(data_dir(), folder)
    n = tables.clean_rentals(spark, root).count()
    first = tables.sampled_rentals(spark, root).collect()
    again = tables.sampled_rentals(spark, root).collect()
    assert sorted(map(tuple, first), key=str) == sorted(map(tuple, again), key=str)
    assert abs(len(first) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 5
