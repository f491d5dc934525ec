"""Graph queries against plain-Python brute force on the same clean rows."""

import os

import numpy as np
import pytest

from rentflow import oracle
from rentflow.plans import tables
from tests.conftest import data_dir
from tests.helpers import duck_for


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_shared_contact_groups_match_union_find(spark, folder):
    con = duck_for(os.path.join(data_dir(), folder))
    users = con.execute(f"SELECT user_id, email, driver_license_number FROM ({oracle.standalone_sql('clean_users')})").fetchall()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for uid, email, lic in users:
        find(("u", uid))
        if email and "@" in email:
            union(("u", uid), ("e", email.lower()))
        if lic:
            union(("u", uid), ("l", lic))
    groups = {}
    for uid, _, _ in users:
        groups.setdefault(find(("u", uid)), set()).add(uid)
    expected = {}
    for members in groups.values():
        if len(members) >= 2:
            for m in members:
                expected[m] = (min(members), len(members))
    got = {r["user_id"]: (r["group_id"], r["group_size"])
           for r in tables.shared_contact_user_groups(spark, os.path.join(data_dir(), folder)).collect()}
    assert got == expected


def test_location_rank_matches_power_iteration(spark):
    folder = os.path.join(data_dir(), "sf0.01")
    con = duck_for(folder)
    trips = con.execute(
        f"SELECT pickup_location, dropoff_location, count(*) FROM ({oracle.standalone_sql('clean_rentals')}) "
        "WHERE pickup_location IS NOT NULL AND dropoff_location IS NOT NULL GROUP BY 1, 2").fetchall()
    nodes = sorted({a for a, _, _ in trips} | {b for _, b, _ in trips})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, c in trips:
        w[idx[a], idx[b]] += c
    out = w.sum(axis=1)
    rank = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = rank[out == 0].sum()
        flow = (rank[out > 0] / out[out > 0]) @ w[out > 0]
        new = 0.15 / n + 0.85 * (flow + dangling / n)
        if np.abs(new - rank).max() < 1e-14:
            rank = new
            break
        rank = new
    got = {r["location"]: r["rank"] for r in tables.location_flow_rank(spark, folder).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for v in nodes:
        assert abs(got[v] - rank[idx[v]]) < 1e-7
