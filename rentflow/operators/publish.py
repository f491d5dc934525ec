"""Publishing the nine output tables for SQL, and archiving them per run.

Outputs live under one root, one Parquet folder per table. They are exposed
as temporary views of this session, made anew before every query so an
overwritten folder is never read through a stale file listing. Tables of the
same names in the caller's catalog are neither changed nor dropped.

Archiving copies a published folder to ``<destination>run_id=<run>/`` and
checks the copy row for row (count and an order-free checksum) before it is
reported as archived. Sources are never written or removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rentflow.sources.sinks import path_has_data, write_table

# Folder of each published table under the output root.
OUTPUT_PATHS = {
    "vehicles": "vehicles",
    "locations": "locations",
    "rentals": "rentals",
    "location_metrics": "location_metrics",
    "vehicle_metrics": "vehicle_metrics",
    "users": "users",
    "daily_metrics": "transaction_metrics/daily",
    "overall_metrics": "transaction_metrics/overall",
    "user_metrics": "user_metrics",
}


def output_path(output: str, table: str) -> str:
    return f"{output.rstrip('/')}/{OUTPUT_PATHS[table]}"


def register_outputs(spark: SparkSession, output: str, tables=tuple(OUTPUT_PATHS)) -> list[str]:
    """Expose each output folder as a temporary view of its name; returns the names."""
    for name in tables:
        spark.read.parquet(output_path(output, name)).createOrReplaceTempView(name)
    return list(tables)


def query_published(spark: SparkSession, output: str, sql: str, save_to: str | None = None,
                    tables=tuple(OUTPUT_PATHS)) -> DataFrame:
    """Run ``sql`` over the registered outputs, seeing their latest files.

    With ``save_to`` the result is also written there as CSV with a header.
    """
    register_outputs(spark, output, tables)
    result = spark.sql(sql)
    if save_to:
        result.write.mode("overwrite").option("header", "true").csv(save_to)
    return result


def query_apart(spark: SparkSession, output: str, sql: str) -> DataFrame:
    """Run ``sql`` over the outputs in a session of its own, so that views of the same names in the caller's session stay.

    The new session takes over the caller's SQL settings.
    """
    own = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            own.conf.set(name, value)
    return query_published(own, output, sql)


# --- archiving -------------------------------------------------------------------

def archive_decisions(requests: DataFrame) -> DataFrame:
    """Status and target of each archive request.

    ``skipped``: a prefix is null or empty; ``rejected``: one prefix equals or
    starts with the other; ``repeat``: an earlier request (by requested_at,
    then request_id) of the same run has the same source and destination;
    otherwise ``archived``. The target is the destination followed by
    ``run_id=<run>/`` for archived and repeated requests.

    The earliest request per (run, source, destination) comes from an
    aggregation, which combines map-side, so a request resent many times
    never gathers in one task.
    """
    src, dst = F.col("source_prefix"), F.col("destination_prefix")
    keys = ["run_id", "source_prefix", "destination_prefix"]
    first = requests.groupBy(*keys).agg(
        F.min(F.struct("requested_at", "request_id")).alias("_first"))
    ranked = requests.join(first, keys, "left")
    status = (
        F.when(src.isNull() | dst.isNull() | (src == "") | (dst == ""), "skipped")
        .when(src.startswith(dst) | dst.startswith(src), "rejected")
        .when(F.struct("requested_at", "request_id") != F.col("_first"), "repeat")
        .otherwise("archived")
    )
    return ranked.select("request_id", "run_id", status.alias("status"), dst.alias("_dst")).select(
        "request_id", "run_id",
        F.when(F.col("status").isin("archived", "repeat"),
               F.concat("_dst", F.lit("run_id="), "run_id", F.lit("/"))).alias("target_prefix"),
        "status",
    )


class ArchiveError(RuntimeError):
    """An archive target already holds data, or a copy differs from its source."""


def _fingerprint(df: DataFrame) -> list[Column]:
    """Aggregates: row count and order-free checksum of a table's rows, as sums of both halves of their hashes."""
    row = F.xxhash64(*df.columns)
    return [F.count(F.lit(1)).alias("n"), F.sum(F.shiftright(row, 32)).alias("high"), F.sum(row.bitwiseAND((1 << 32) - 1)).alias("low")]


def copy_table(spark: SparkSession, source: str, target: str, replace: bool = False) -> int:
    """Copy the Parquet table at ``source`` to ``target`` and verify the copy; returns its rows.

    The source's count and checksum are observed while it is copied, so it is read once.
    A target that already holds data is an error unless ``replace`` is set
    (used to finish a run's own archive after a stop).
    """
    if not replace and path_has_data(spark, target):
        raise ArchiveError(f"archive target {target} already holds data")
    rows, seen = spark.read.parquet(source), Observation()
    write_table(rows.observe(seen, *_fingerprint(rows)), target)
    copy = spark.read.parquet(target)
    if seen.get != copy.agg(*_fingerprint(copy)).first().asDict():
        raise ArchiveError(f"archived copy at {target} differs from {source}")
    return seen.get["n"]


def archive_outputs(spark: SparkSession, output: str, archive: str, run_id: str,
                    tables=tuple(OUTPUT_PATHS), replace: bool = False) -> DataFrame:
    """Archive each output table under ``<archive>/<table>/run_id=<run_id>/``.

    Returns (table_name, target_prefix, row_count, status). Only the run's
    own table list is decided on the driver; every copy is a Spark job.
    """
    requests = spark.createDataFrame(
        [(i, name, run_id, output_path(output, name) + "/", output_path(archive, name) + "/")
         for i, name in enumerate(tables)],
        "request_id bigint, table_name string, run_id string, source_prefix string, destination_prefix string",
    ).withColumn("requested_at", F.current_timestamp())
    decided = archive_decisions(requests).join(requests.select("request_id", "table_name"), "request_id")
    out = []
    for d in sorted(decided.collect(), key=lambda r: r["request_id"]):
        rows = None
        if d["status"] == "archived":
            rows = copy_table(spark, output_path(output, d["table_name"]), d["target_prefix"], replace)
        out.append((d["table_name"], d["target_prefix"], rows, d["status"]))
    return spark.createDataFrame(out, "table_name string, target_prefix string, row_count bigint, status string")
