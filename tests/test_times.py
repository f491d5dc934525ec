"""Results that must not depend on the session's time zone, and tables that must not keep old rows."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from rentflow.functions.parsing import parse_timestamp
from rentflow.operators.intervals import vehicle_utilization
from rentflow.sources import sinks

RAW = ("rental_id string, user_id string, vehicle_id string, rental_start_time string, rental_end_time string, "
       "pickup_location string, dropoff_location string, total_amount string")


def test_utilization_is_the_same_across_clock_changes(spark):
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            rentals = spark.sql("SELECT 'R1' rental_id, 'V1' vehicle_id, TIMESTAMP '2025-03-08 12:00:00' rental_start_time, "
                                "TIMESTAMP '2025-03-09 12:00:00' rental_end_time")
            row = vehicle_utilization(rentals).first()
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert (row.rented_seconds, row.period_seconds, row.utilization) == (86400, 86400, 1.0)


def test_rewriting_a_whole_table_drops_dates_that_are_gone(spark, scratch_dir):
    path = f"{scratch_dir}/by_date"
    rows = spark.createDataFrame([(1, date(2025, 1, 1)), (2, date(2025, 1, 2))], "n int, rental_date date")
    sinks.write_partitioned_by_date(rows, path, whole=True)
    sinks.write_partitioned_by_date(rows.where("n = 2"), path, whole=True)
    assert [r.n for r in sinks.read_partitioned_by_date(spark, path).collect()] == [2]


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin"])
def test_plain_times_are_cast_only_where_the_pattern_agrees(spark, zone):
    texts = ["2024-02-29 10:00:00", "2023-02-29 10:00:00", "2024-03-31 02:30:00", "2024-10-27 02:30:00", "2024-01-01 24:00:00", "0001-01-01 00:00:00",
             "2024-01-01 10:00:00\n", "2024-01-01 10:00:0 ", "2024-1-01 10:00:00", "2024-01-01T10:00:00", "", None]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        pattern = "yyyy-MM-dd HH:mm:ss"
        rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
            "t", F.unix_micros(parse_timestamp("t", pattern)).alias("got"), F.unix_micros(F.try_to_timestamp("t", F.lit(pattern))).alias("want")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [r.got for r in rows] == [r.want for r in rows] and sum(r.got is not None for r in rows) == 4
