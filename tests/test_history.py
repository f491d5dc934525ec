"""Vehicle version history against a brute-force pass over the raw rows in table order."""

import os

import pyarrow.parquet as pq
import pytest

from rentflow import oracle
from rentflow.contracts import VEHICLES
from rentflow.plans import tables
from tests.conftest import data_dir
from tests.helpers import duck_for


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_version_history(spark, folder):
    root = os.path.join(data_dir(), folder)
    raw = pq.read_table(os.path.join(root, "vehicles.parquet")).to_pylist()
    con = duck_for(root)
    con.execute("CREATE TEMP TABLE raw_pos AS SELECT *, row_number() OVER () - 1 AS pos FROM vehicles")
    assert con.execute("SELECT count(*) FROM raw_pos").fetchall()[0][0] == len(raw)
    sql = oracle.standalone_sql("clean_vehicles").replace("FROM vehicles", "FROM raw_pos")
    sql = sql.replace("SELECT CAST(TRY_CAST(trim(active", "SELECT pos, CAST(TRY_CAST(trim(active", 1)
    rows = con.execute(sql).fetchall()
    cols = ["pos", *VEHICLES.columns]
    first = {}
    for r in rows:
        d = dict(zip(cols, r))
        key = tuple(d[c] for c in VEHICLES.columns)
        first[key] = min(first.get(key, d["pos"]), d["pos"])
    by_vehicle = {}
    for key, pos in first.items():
        by_vehicle.setdefault(key[VEHICLES.columns.index("vehicle_id")], []).append((key, pos))
    expected = set()
    ts_i = VEHICLES.columns.index("last_update_timestamp")
    for vid, versions in by_vehicle.items():
        versions.sort(key=lambda kp: (kp[0][ts_i] is not None, kp[0][ts_i] or 0, kp[1]))
        for i, (key, _) in enumerate(versions):
            nxt = versions[i + 1][0][ts_i] if i + 1 < len(versions) else None
            expected.add((*key, i + 1, key[ts_i], nxt, i + 1 == len(versions)))
    got = {tuple(r) for r in tables.vehicle_version_history(spark, root).collect()}
    assert got == expected
