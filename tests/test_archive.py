"""Archive requests that move tables, restored runs, and runs over CSV folders."""

import os

import pytest
from pyspark.sql import functions as F

from rentflow.__main__ import main
from rentflow.contracts import FEEDS
from rentflow.operators import publish
from rentflow.plans import archive, jobs
from rentflow.sources.feeds import FeedSource
from tests.conftest import data_dir
from tests.helpers import assert_same_rows, spark_rows

REQUESTS = "request_id bigint, run_id string, source_prefix string, destination_prefix string, t int"
FOLDERS = [f"kpi_output/{f}/" for f in publish.OUTPUT_PATHS.values()]


def one_by_one(rows):
    """Statuses from serving the requests in a plain loop."""
    out, gone, filled = {}, set(), set()
    overlap = lambda a, b: a.startswith(b) or b.startswith(a)
    for i, run, src, dst, _ in sorted(rows, key=lambda r: (r[4], r[0])):
        target = f"{dst}run_id={run}/"
        if not src or not dst:
            out[i] = "skipped"
        elif any(overlap(dst, f) for f in (src, *FOLDERS)):
            out[i] = "rejected"
        elif src not in FOLDERS or src in gone:
            out[i] = "absent"
        elif target in filled:
            out[i] = "occupied"
        else:
            out[i] = "moved"
            gone.add(src)
            filled.add(target)
    return out


def test_requests_copy_compare_and_remove_tables(spark):
    # Made-up requests that meet every outcome.
    users, days, cars = "kpi_output/users/", "kpi_output/transaction_metrics/daily/", "kpi_output/vehicles/"
    rows = [(9, "r1", users, "archive/all/", 1), (2, "r1", users, "archive/all/", 2), (3, "r1", days, "archive/all/", 3), (4, "r1", None, "archive/", 1),
            (5, "r1", cars, "", 1), (6, "r1", cars, "kpi_output/", 1), (7, "r1", "kpi_output/unknown/", "archive/x/", 1), (8, "r2", days, "archive/all/", 4),
            (10, "r2", cars, "archive/../../up/", 5), (11, "r2", cars, users + "old/", 5), (12, "r2", days, "archive/late/", 6)]
    requests = spark.createDataFrame(rows, REQUESTS).withColumn("requested_at", F.timestamp_seconds("t"))
    source = FeedSource(os.path.join(data_dir(), "sf0.001"))
    got = {r.request_id: (r.status, r.rows_copied) for r in archive.publish_and_archive(spark, source, requests).collect()}
    assert {i: s for i, (s, _) in got.items()} == one_by_one(rows)
    assert {s for s, _ in got.values()} == {"skipped", "rejected", "absent", "occupied", "moved"}
    assert all((n > 0) == (s == "moved") for s, n in got.values())


def test_outcomes_of_many_requests_equal_a_plain_loop(spark):
    found = spark.read.parquet(os.path.join(data_dir(), "odd", "archive_requests.parquet"))
    rows = [(r.request_id, r.run_id, r.source_prefix, r.destination_prefix, r.requested_at) for r in found.collect()]
    outcomes, moves = archive.request_outcomes(found, FOLDERS)
    assert {r.request_id: r.status for r in outcomes.collect()} == one_by_one(rows) and len(moves) <= 9


def half_of(spark, root, folder):
    for feed in FEEDS:
        spark.read.parquet(f"{root}/{feed}.parquet").sample(0.5, seed=1).write.parquet(f"{folder}/{feed}.parquet")
    return FeedSource(folder)


def test_restored_run_replaces_a_later_one(spark, scratch_dir, monkeypatch):
    root, out, kept = os.path.join(data_dir(), "sf0.001"), f"{scratch_dir}/out", f"{scratch_dir}/archive"
    jobs.nightly_refresh(spark, FeedSource(root), out, kept, "good")
    want = {t: spark_rows(spark.read.parquet(publish.output_path(out, t))) for t in publish.OUTPUT_PATHS}
    jobs.nightly_refresh(spark, half_of(spark, root, f"{scratch_dir}/half"), out, kept, "bad")
    bad = spark_rows(spark.read.parquet(publish.output_path(out, "users")))
    with pytest.raises(publish.ArchiveError):
        archive.restore_run(spark, out, kept, "unknown")
    assert spark_rows(spark.read.parquet(publish.output_path(out, "users"))) == bad
    copy, done = publish.copy_table, []

    def stops_midway(*args, **kwargs):
        if len(done) == 4:
            raise RuntimeError("stopped")
        done.append(args)
        return copy(*args, **kwargs)

    with monkeypatch.context() as patched:
        patched.setattr(publish, "copy_table", stops_midway)
        with pytest.raises(RuntimeError):
            archive.restore_run(spark, out, kept, "good")
    counts = dict(archive.restore_run(spark, out, kept, "good").collect())
    for table, rows in want.items():
        assert counts[table] == len(rows)
        assert_same_rows(spark_rows(spark.table(table)), rows)
        assert_same_rows(spark_rows(spark.read.parquet(archive.archived_path(kept, table, "good"))), rows)
    assert_same_rows(spark_rows(spark.read.parquet(archive.archived_path(kept, "users", "bad"))), bad)


def landed(spark, root, folder, feeds=tuple(FEEDS)):
    """The feeds as CSV folders, each with a second file whose columns stand in reverse."""
    for feed in feeds:
        rows = spark.read.parquet(f"{root}/{feed}.parquet").select(*FEEDS[feed].columns)
        for part, names in zip(rows.randomSplit([1.0, 1.0], seed=1), (rows.columns, rows.columns[::-1])):
            part.select(*names).write.mode("append").options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False) \
                .csv(f"{folder}/{feed}")
    return folder


def test_csv_run_from_the_command_line_equals_the_parquet_run(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr("rentflow.__main__.build_session", lambda name: spark)
    root = os.path.join(data_dir(), "sf0.001")
    folder = landed(spark, root, f"{scratch_dir}/landing")
    out, plain = f"{scratch_dir}/out", f"{scratch_dir}/plain"
    assert main(["nightly", "--input", folder, "--output", out, "--archive", f"{scratch_dir}/archive", "--run-id", "r1"]) == 0
    jobs.refresh_fleet(spark, FeedSource(root), plain)
    jobs.refresh_customers(spark, FeedSource(root), plain)
    for table in publish.OUTPUT_PATHS:
        assert_same_rows(*(spark_rows(spark.read.parquet(publish.output_path(o, table))) for o in (out, plain)))


def test_findings_stop_a_run_before_any_write(spark, scratch_dir, monkeypatch, capsys):
    monkeypatch.setattr("rentflow.__main__.build_session", lambda name: spark)
    root, out = os.path.join(data_dir(), "sf0.001"), f"{scratch_dir}/out"
    folder = landed(spark, root, f"{scratch_dir}/landing", ("users", "vehicles"))
    os.makedirs(f"{folder}/locations")
    for name, text in {"users/bad.csv": "user_id,notes\n1,2\n", "vehicles/empty.csv": ""}.items():
        with open(f"{folder}/{name}", "w") as f:
            f.write(text)
    assert main(["fleet", "--input", folder, "--output", out]) == 2 and not os.path.exists(out)
    said = capsys.readouterr().err
    for part in ("unexpected: notes", "missing: email", "empty_file", "locations absent_table", "rental_transactions absent_table"):
        assert part in said
    for feed in FEEDS:
        spark.read.parquet(f"{root}/{feed}.parquet").withColumn("extra", F.lit(1)).write.parquet(f"{scratch_dir}/extra/{feed}.parquet")
    with pytest.raises(jobs.HeaderAuditError, match="unexpected: extra"):
        jobs.nightly_refresh(spark, FeedSource(f"{scratch_dir}/extra"), out, f"{scratch_dir}/archive", "r")
    assert not os.path.exists(out)


def test_repeated_header_names_count_once(spark, scratch_dir):
    names = FEEDS["locations"].columns
    os.makedirs(f"{scratch_dir}/locations")
    with open(f"{scratch_dir}/locations/a.csv", "w") as f:  # a made-up row
        f.write(",".join((*names, "city")) + "\n" + ",".join((*(f"v{i}" for i in range(len(names))), "again")) + "\n")
    row = FeedSource(scratch_dir, fmt="csv", suffix="").read(spark, "locations").first()
    assert row["city"] == f"v{names.index('city')}" and len(row) == len(names)
