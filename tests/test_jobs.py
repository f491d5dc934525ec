"""Header audit, the two jobs, the nightly run, publishing, archiving and partitioned writes."""

import csv
import os

import pytest
from pyspark.sql import functions as F

from rentflow.contracts import FEEDS
from rentflow.operators import publish
from rentflow.plans import jobs, tables
from rentflow.sources.feeds import FeedColumnsError, FeedSource
from rentflow.sources import sinks
from tests.conftest import data_dir
from tests.helpers import assert_same_rows, spark_rows


def _expected_findings(rows):
    """Brute-force audit of (table_name, file_name, header_line, n_bytes) rows with Python's csv module."""
    out, seen = set(), set()
    for r in rows:
        seen.add(r.table_name)
        if r.header_line is None or r.n_bytes == 0:
            out.add((r.table_name, r.file_name, None, "empty_file"))
            continue
        line = r.header_line.removeprefix("\ufeff").rstrip("\r")
        names = set(next(csv.reader([line])))
        contract = set(FEEDS[r.table_name].columns) if r.table_name in FEEDS else set()
        out |= {(r.table_name, r.file_name, c, "missing") for c in contract - names}
        out |= {(r.table_name, r.file_name, c, "unexpected") for c in names - contract}
    out |= {(t, None, None, "absent_table") for t in FEEDS if t not in seen}
    return out


def _feeds_root(spark, scratch_dir, drop=None):
    """Copy of the sf0.001 feeds, optionally with one column removed from one feed."""
    src = os.path.join(data_dir(), "sf0.001")
    root = os.path.join(scratch_dir, "feeds")
    for feed in FEEDS:
        df = spark.read.parquet(os.path.join(src, f"{feed}.parquet"))
        if drop and drop[0] == feed:
            df = df.drop(drop[1])
        df.write.parquet(os.path.join(root, f"{feed}.parquet"))
    return root


def test_fleet_and_customer_jobs_publish_query_rows(spark, scratch_dir):
    root = os.path.join(data_dir(), "sf0.001")
    out = os.path.join(scratch_dir, "out")
    for _ in range(2):
        fleet = dict(jobs.refresh_fleet(spark, FeedSource(root), out).collect())
        customers = dict(jobs.refresh_customers(spark, FeedSource(root), out).collect())
    assert set(fleet) == set(jobs.FLEET_TABLES)
    assert set(customers) == set(jobs.CUSTOMER_TABLES)
    expected = {
        "vehicles": tables.clean_vehicles, "locations": tables.clean_locations, "rentals": tables.clean_rentals,
        "location_metrics": tables.location_metrics, "vehicle_metrics": tables.vehicle_metrics,
        "users": tables.clean_users, "daily_metrics": tables.daily_metrics,
        "overall_metrics": tables.overall_metrics, "user_metrics": tables.user_metrics,
    }
    counts = {**fleet, **customers}
    for name, query in expected.items():
        published = spark.read.parquet(publish.output_path(out, name))
        want = spark_rows(query(spark, root))
        assert counts[name] == len(want)
        assert_same_rows(spark_rows(published), want)


def test_job_with_missing_column_fails_before_any_write(spark, scratch_dir):
    root = _feeds_root(spark, scratch_dir, drop=("rental_transactions", "total_amount"))
    out = os.path.join(scratch_dir, "out")
    with pytest.raises(FeedColumnsError):
        jobs.refresh_fleet(spark, FeedSource(root), out)
    with pytest.raises(FeedColumnsError):
        jobs.refresh_customers(spark, FeedSource(root), out)
    assert not os.path.exists(out)


def test_nightly_run_registers_queries_and_archives(spark, scratch_dir):
    root = os.path.join(data_dir(), "sf0.001")
    out, archive = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "archive")
    counts = dict(jobs.nightly_refresh(spark, FeedSource(root), out, archive, "r1").collect())
    assert set(counts) == set(publish.OUTPUT_PATHS)
    for name in publish.OUTPUT_PATHS:
        assert spark.table(name).count() == counts[name]
        copy = spark.read.parquet(f"{publish.output_path(archive, name)}/run_id=r1/")
        assert_same_rows(spark_rows(copy), spark_rows(spark.read.parquet(publish.output_path(out, name))))
    saved = spark.read.option("header", "true").csv(os.path.join(out, "queries", "run_id=r1"))
    assert saved.count() == counts["daily_metrics"]
    with pytest.raises(publish.ArchiveError):
        jobs.nightly_refresh(spark, FeedSource(root), out, archive, "r1")


def test_queries_leave_tables_of_the_same_name_alone(spark, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    spark.range(3).write.parquet(publish.output_path(out, "users"))
    spark.range(7).write.saveAsTable("default.users", path=os.path.join(scratch_dir, "own"))
    assert publish.query_published(spark, out, "SELECT * FROM users", tables=("users",)).count() == 3
    assert spark.table("default.users").count() == 7
    spark.catalog.dropTempView("users")


def test_query_sees_latest_overwrite(spark, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    path = publish.output_path(out, "daily_metrics")
    spark.range(3).withColumnRenamed("id", "x").write.parquet(path)
    assert publish.query_published(spark, out, "SELECT * FROM daily_metrics", tables=("daily_metrics",)).count() == 3
    spark.range(5).withColumnRenamed("id", "x").write.mode("overwrite").parquet(path)
    assert publish.query_published(spark, out, "SELECT * FROM daily_metrics", tables=("daily_metrics",)).count() == 5


def test_archive_copy_refuses_a_target_with_data(spark, scratch_dir):
    src, dst = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "dst")
    spark.range(10).write.parquet(src)
    assert publish.copy_table(spark, src, dst) == 10
    with pytest.raises(publish.ArchiveError):
        publish.copy_table(spark, src, dst)
    assert spark.read.parquet(src).count() == 10


def test_archive_decisions_on_odd_requests(spark):
    # Made-up requests: empty and overlapping prefixes, and a request sent twice.
    rows = [
        (1, "r", "out/a/", "arch/a/", 1), (2, "r", "out/a/", "arch/a/", 2), (3, "r", None, "arch/b/", 3),
        (4, "r", "out/c/", "", 4), (5, "r", "out/d/", "out/d/x/", 5), (6, "r", "out/e/", "out/e/", 6),
        (7, "s", "out/a/", "arch/a/", 1),
    ]
    req = spark.createDataFrame(rows, "request_id bigint, run_id string, source_prefix string, "
                                      "destination_prefix string, t int") \
        .withColumn("requested_at", F.timestamp_seconds("t"))
    got = {r.request_id: (r.status, r.target_prefix) for r in publish.archive_decisions(req).collect()}
    assert got == {
        1: ("archived", "arch/a/run_id=r/"), 2: ("repeat", "arch/a/run_id=r/"), 3: ("skipped", None),
        4: ("skipped", None), 5: ("rejected", None), 6: ("rejected", None), 7: ("archived", "arch/a/run_id=s/"),
    }


def test_published_consistency_passes_and_catches_a_broken_table(spark, scratch_dir):
    root = os.path.join(data_dir(), "sf0.001")
    out = os.path.join(scratch_dir, "out")
    jobs.refresh_customers(spark, FeedSource(root), out).collect()
    rentals = tables.clean_rentals(spark, root)
    assert all(r.passed for r in jobs.published_consistency(spark, out, rentals).collect())
    daily = publish.output_path(out, "daily_metrics")
    first_day = spark.read.parquet(daily).select(F.min("rental_date")).first()[0]
    spark.read.parquet(daily).where(F.col("rental_date") != first_day).write.parquet(daily + "_broken")
    out_broken = os.path.join(scratch_dir, "broken")
    spark.read.parquet(daily + "_broken").write.parquet(publish.output_path(out_broken, "daily_metrics"))
    spark.read.parquet(publish.output_path(out, "overall_metrics")).write.parquet(
        publish.output_path(out_broken, "overall_metrics"))
    result = dict(jobs.published_consistency(spark, out_broken, rentals).collect())
    assert result["daily_count"] is False and result["overall_single_row"] is True


def test_partitioned_rentals_replace_only_rewritten_dates(spark, scratch_dir):
    root = os.path.join(data_dir(), "odd")
    path = os.path.join(scratch_dir, "rentals")
    clean = tables.clean_rentals(spark, root)
    sinks.write_partitioned_by_date(clean, path)
    back = sinks.read_partitioned_by_date(spark, path).select(*clean.columns)
    assert_same_rows(spark_rows(back), spark_rows(clean))
    day = clean.select(F.min("rental_date")).first()[0]
    changed = clean.where(F.col("rental_date") == day).withColumn("total_amount", F.lit(1.0))
    sinks.write_partitioned_by_date(changed, path)
    back = sinks.read_partitioned_by_date(spark, path).select(*clean.columns)
    want = clean.where(F.col("rental_date") != day).unionByName(changed)
    assert_same_rows(spark_rows(back), spark_rows(want))
    counts = {r.rental_date: r.row_count for r in sinks.rows_per_date(spark, path).collect()}
    assert counts == {r.rental_date: r["count"] for r in clean.groupBy("rental_date").count().collect()}


def test_customer_job_reads_staged_columns_again_not_whole_rows(spark, scratch_dir, monkeypatch):
    seen = []
    plain = jobs.metrics.user_metrics
    monkeypatch.setattr(jobs.metrics, "user_metrics", lambda rentals, users: seen.append(rentals) or plain(rentals, users))
    jobs.refresh_customers(spark, FeedSource(os.path.join(data_dir(), "odd")), scratch_dir)
    assert set(seen[0].columns) == {"user_id", "total_amount", "rental_duration_hours", "rental_date"}
    assert seen[0].inputFiles() and not any("rental_transactions" in f for f in seen[0].inputFiles())


def test_archived_copy_reads_its_source_once(spark, scratch_dir, monkeypatch):
    source, target, read = f"{scratch_dir}/source", f"{scratch_dir}/target", []
    spark.range(5).write.parquet(source)
    plain = type(spark.read).parquet
    monkeypatch.setattr(type(spark.read), "parquet", lambda self, *paths, **more: read.extend(paths) or plain(self, *paths, **more))
    assert publish.copy_table(spark, source, target) == 5
    assert read.count(source) == 1


def test_nightly_run_over_csv_cleans_rentals_once_and_looks_up_headers_once(spark, scratch_dir, monkeypatch):
    source, cleaned, looked_up = FeedSource(os.path.join(data_dir(), "odd")), [], []
    for feed in FEEDS:
        source.read(spark, feed).write.option("header", "true").option("escape", '"').csv(f"{scratch_dir}/landing/{feed}")
    clean, text = jobs.cleaning.clean_rentals, type(spark.read).text
    monkeypatch.setattr(jobs.cleaning, "clean_rentals", lambda raw: cleaned.append(raw) or clean(raw))
    monkeypatch.setattr(type(spark.read), "text", lambda self, *paths, **more: looked_up.append(paths) or text(self, *paths, **more))
    counts = jobs.nightly_refresh(spark, FeedSource(f"{scratch_dir}/landing", "csv", ""), f"{scratch_dir}/out", f"{scratch_dir}/archive", "r1")
    assert len(cleaned) == 1 and len(looked_up) == len(FEEDS)
    assert dict(counts.collect())["rentals"] == clean(source.read(spark, "rental_transactions")).count()


@pytest.mark.parametrize("amounts", [["2.345", "10.005", "10.004", None, "", "-3"], [None]])
def test_overall_extremes_come_from_the_daily_table(spark, scratch_dir, monkeypatch, amounts):
    seen, plain = [], jobs.metrics.overall_metrics
    monkeypatch.setattr(jobs.metrics, "overall_metrics", lambda rows, *columns: seen.append(rows) or plain(rows, *columns))
    for feed, contract in FEEDS.items():
        rows = [{c: "1" for c in contract.columns} for _ in amounts]
        if feed == "rental_transactions":
            rows = [row | {"total_amount": a, "rental_start_time": f"2024-01-0{i % 2 + 1} 10:00:00", "rental_end_time": "2024-01-03 10:00:00"}
                    for i, (row, a) in enumerate(zip(rows, amounts))]
        spark.createDataFrame([tuple(row[c] for c in contract.columns) for row in rows], ", ".join(f"{c} string" for c in contract.columns)) \
            .write.parquet(f"{scratch_dir}/{feed}.parquet")
    source, out = FeedSource(scratch_dir), f"{scratch_dir}/out"
    jobs.refresh_customers(spark, source, out)
    assert seen[0].inputFiles() and all("/transaction_metrics/daily/" in f for f in seen[0].inputFiles())
    want = plain(jobs.cleaning.clean_rentals(source.read(spark, "rental_transactions")))
    assert spark.read.parquet(publish.output_path(out, "overall_metrics")).collect() == want.collect()
