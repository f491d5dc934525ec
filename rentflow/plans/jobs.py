"""The two nightly jobs and the whole nightly run.

``refresh_fleet`` cleans vehicles, locations and rentals and publishes them
with the location and vehicle KPI tables; ``refresh_customers`` cleans users
and rentals and publishes users with the daily, overall and user KPI tables.
Both check every feed's columns by name before their first write, replace
earlier outputs, and return one (table_name, row_count) row per table.

The raw rentals are parsed once per job: the fleet job computes its KPIs
from the rentals table it just wrote, and the customer job stages what it needs
of its clean rentals as a Parquet table in the shared checkpoint folder.

``nightly_refresh`` audits the feeds' columns, runs both jobs (the customer job
on the clean rentals that the fleet job published), registers the nine outputs,
saves the nightly daily-metrics query beside the run and archives the outputs
under the run id. Every stage overwrites what
it produces, so running it again after a stop at any stage (``resume``)
ends with the same tables, query result and archive as one clean run.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.contracts import FEEDS
from rentflow.operators import cleaning, metrics, publish
from rentflow.operators.headers import audit_headers, landed_headers
from rentflow.sources.feeds import FeedSource
from rentflow.sources.sinks import read_table, stored, write_counted

FLEET_TABLES = ("vehicles", "locations", "rentals", "location_metrics", "vehicle_metrics")
CUSTOMER_TABLES = ("users", "daily_metrics", "overall_metrics", "user_metrics")
# Columns of clean rentals that the customer job's KPIs are made of.
CUSTOMER_RENTALS = ("user_id", "total_amount", "rental_duration_hours", "rental_date")
NIGHTLY_SQL = "SELECT * FROM daily_metrics"


class HeaderAuditError(RuntimeError):
    """Landed files do not match their feed contracts; nothing was written."""


def _counts(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def refresh_fleet(spark: SparkSession, source: FeedSource, output: str) -> DataFrame:
    """Publish clean vehicles, locations and rentals plus location and vehicle KPIs."""
    raw_vehicles = source.read(spark, "vehicles")
    raw_locations = source.read(spark, "locations")
    raw_rentals = source.read(spark, "rental_transactions")

    def path(table: str) -> str:
        return publish.output_path(output, table)

    counts = [
        ("vehicles", write_counted(cleaning.clean_vehicles(raw_vehicles), path("vehicles"))),
        ("locations", write_counted(cleaning.clean_locations(raw_locations), path("locations"))),
        ("rentals", write_counted(cleaning.clean_rentals(raw_rentals), path("rentals"))),
    ]
    rentals = read_table(spark, path("rentals"))
    locations = read_table(spark, path("locations"))
    vehicles = read_table(spark, path("vehicles"))
    counts.append(("location_metrics", write_counted(
        metrics.location_metrics(rentals, locations), path("location_metrics"))))
    counts.append(("vehicle_metrics", write_counted(
        metrics.vehicle_metrics(rentals, vehicles), path("vehicle_metrics"))))
    return _counts(spark, counts)


def refresh_customers(spark: SparkSession, source: FeedSource, output: str, rentals: DataFrame | None = None) -> DataFrame:
    """Publish clean users plus daily, overall and user KPIs; clean rentals are not published.

    ``rentals`` are the clean rentals of the same feeds, where a table already holds them.
    """
    raw_users = source.read(spark, "users")
    raw_rentals = source.read(spark, "rental_transactions")

    def path(table: str) -> str:
        return publish.output_path(output, table)

    counts = [("users", write_counted(cleaning.clean_users(raw_users), path("users")))]
    if rentals is None:
        rentals = stored(cleaning.clean_rentals(raw_rentals).select(*CUSTOMER_RENTALS), "customer-rentals")
    users = read_table(spark, path("users"))
    counts.append(("daily_metrics", write_counted(metrics.daily_metrics(rentals), path("daily_metrics"))))
    daily = read_table(spark, path("daily_metrics"))
    counts.append(("overall_metrics", write_counted(
        metrics.overall_metrics(daily, "max_transaction", "min_transaction"), path("overall_metrics"))))
    counts.append(("user_metrics", write_counted(metrics.user_metrics(rentals, users), path("user_metrics"))))
    return _counts(spark, counts)


def with_headers(spark: SparkSession, source: FeedSource) -> FeedSource:
    """The source with the header line of each of its CSV files, so that they are looked up once for a whole run."""
    if source.fmt != "csv":
        return source
    landed = landed_headers(spark, {f: source.path(f) for f in FEEDS})
    return replace(source, headers=spark.createDataFrame(landed.collect(), landed.schema))


def feed_findings(spark: SparkSession, source: FeedSource) -> list[tuple[str, str | None, str | None, str]]:
    """Every way in which the feeds break their contracts: (table_name, file_name, column_name, problem).

    CSV feeds are judged by the header of each file, others by their columns.
    """
    if source.fmt == "csv":
        known = source if source.headers is not None else with_headers(spark, source)
        return [tuple(r) for r in audit_headers(known.headers).collect()]
    found: list[tuple[str, str | None, str | None, str]] = []
    for feed, contract in FEEDS.items():
        path = source.path(feed)
        try:
            names = spark.read.format(source.fmt).load(path).columns
        except AnalysisException as e:
            if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            found.append((feed, None, None, "absent_table"))
            continue
        found += [(feed, path, c, "missing") for c in contract.columns if c not in names]
        found += [(feed, path, c, "unexpected") for c in names if c not in contract.columns]
    return found


def check_feed_headers(spark: SparkSession, source: FeedSource) -> None:
    """Raise ``HeaderAuditError`` with every finding when a feed breaks its contract."""
    if findings := feed_findings(spark, source):
        raise HeaderAuditError("; ".join(" ".join(filter(None, (table, file, f"{problem}:", column)))
                                         for table, file, column, problem in findings))


def nightly_refresh(spark: SparkSession, source: FeedSource, output: str, archive: str,
                    run_id: str, resume: bool = False) -> DataFrame:
    """The whole nightly run; returns (table_name, row_count) for the nine outputs.

    The daily query result is saved as CSV under ``<output>/queries/<run_id>``.
    With ``resume`` the run's own archive copies from a stopped attempt are
    replaced instead of refused.
    """
    source = with_headers(spark, source)
    check_feed_headers(spark, source)
    fleet = refresh_fleet(spark, source, output).collect()
    customers = refresh_customers(spark, source, output, read_table(spark, publish.output_path(output, "rentals"))).collect()
    publish.query_published(spark, output, NIGHTLY_SQL,
                            save_to=f"{output.rstrip('/')}/queries/run_id={run_id}")
    publish.archive_outputs(spark, output, archive, run_id, replace=resume).collect()
    return _counts(spark, [(r["table_name"], r["row_count"]) for r in fleet + customers])


def published_consistency(spark: SparkSession, output: str, rentals: DataFrame) -> DataFrame:
    """Four checks of a run's daily and overall tables against each other and the clean rentals.

    daily_count: daily transactions add up to the clean rental rows;
    daily_revenue: daily revenue adds up to clean revenue within a cent per day;
    overall_extremes: overall max/min equal the extremes of the daily rows;
    overall_single_row: overall_metrics has exactly one row, tagged 'overall'.
    """
    daily = read_table(spark, publish.output_path(output, "daily_metrics"))
    overall = read_table(spark, publish.output_path(output, "overall_metrics"))
    d = daily.agg(
        F.sum("total_transactions").alias("n"),
        F.sum(F.col("total_revenue").cast("decimal(38,2)")).alias("revenue"),
        F.count(F.lit(1)).alias("days"),
        F.max("max_transaction").alias("mx"),
        F.min("min_transaction").alias("mn"),
    )
    r = rentals.agg(F.count(F.lit(1)).alias("rn"),
                    F.round(F.sum(F.col("total_amount").cast("decimal(38,6)")), 2).alias("rrev"))
    o = overall.agg(
        F.count(F.lit(1)).alias("on"),
        F.max("overall_max_transaction").alias("omx"),
        F.min("overall_min_transaction").alias("omn"),
        F.min(F.col("metric_type") == "overall").alias("otag"),
    )
    d, r, o = d.first(), r.first(), o.first()
    revenue_gap = abs((d["revenue"] or 0) - (r["rrev"] or 0))
    checks = [
        ("daily_count", (d["n"] or 0) == r["rn"]),
        ("daily_revenue", float(revenue_gap) <= 0.01 * d["days"] + 0.005),
        ("overall_extremes", o["omx"] == d["mx"] and o["omn"] == d["mn"]),
        ("overall_single_row", o["on"] == 1 and bool(o["otag"])),
    ]
    return spark.createDataFrame(checks, "check string, passed boolean")
