"""Moving published tables into the archive on request, and restoring an archived run.

Requests are served in order of time, and what one does decides what later ones
find: a table that was moved is gone, and a target that was filled stays
taken. Each published table can move only once, so however many requests there
are, a few small Spark jobs find the ones that move something.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.operators import publish
from rentflow.plans import jobs
from rentflow.session import run_folder
from rentflow.sources.feeds import FeedSource

#: Folder of the published tables that requests name in their prefixes.
PUBLISHED = "kpi_output"


class Move(NamedTuple):
    """A request that moves a table, with its place in the order of requests."""

    order: tuple
    request_id: int
    source: str
    target: str


def _any(conditions: list[Column]) -> Column:
    return reduce(Column.__or__, conditions, F.lit(False))


def request_outcomes(requests: DataFrame, folders: list[str]) -> tuple[DataFrame, list[Move]]:
    """(request_id, run_id, status) of each request, and the moves to make, in order.

    ``skipped``: a prefix is null or empty; ``rejected``: the destination and the
    source, or the destination and one of ``folders``, are equal or one begins with
    the other; ``absent``: the source is none of ``folders`` or an earlier request moved it;
    ``occupied``: an earlier request filled the same target; otherwise ``moved``.
    """
    src, dst = F.col("source_prefix"), F.col("destination_prefix")
    overlaps = [dst.startswith(p) | p.startswith(dst) for p in (src, *map(F.lit, folders))]
    known = requests.select(
        "request_id", "run_id", "source_prefix", F.struct("requested_at", "request_id").alias("order"),
        F.concat(dst, F.lit("run_id="), F.coalesce("run_id", F.lit("")), F.lit("/")).alias("target"),
        F.when(src.isNull() | dst.isNull() | (src == "") | (dst == ""), "skipped").when(_any(overlaps), "rejected")
        .when(~src.isin(folders), "absent").alias("status"))

    def earlier(move: Move) -> Column:
        at, request = move.order
        return (F.col("order.requested_at") > F.lit(at)) | (F.col("order.requested_at") == F.lit(at)) & (F.col("request_id") > request)

    moves: list[Move] = []
    while True:
        free = known.where(F.col("status").isNull() & ~F.col("source_prefix").isin([m.source for m in moves])
                           & ~F.col("target").isin([m.target for m in moves]))
        if moves:
            free = free.where(earlier(moves[-1]))
        first = free.agg(F.min_by(F.struct("order", "request_id", "source_prefix", "target"), "order").alias("r")).first()["r"]
        if first is None:
            break
        moves.append(Move(tuple(first["order"]), first["request_id"], first["source_prefix"], first["target"]))
    status = F.coalesce("status", F.when(F.col("request_id").isin([m.request_id for m in moves]), "moved")
                        .when(_any([(F.col("source_prefix") == m.source) & earlier(m) for m in moves]), "absent").otherwise("occupied"))
    return known.select("request_id", "run_id", status.alias("status")), moves


def _inside(root: str, prefix: str) -> str:
    """A requested prefix as a folder under ``root``; steps upwards are taken as names."""
    return "/".join([root, *(p.replace(".", "%2E") if p in (".", "..") else p for p in prefix.split("/") if p)])


def publish_and_archive(spark: SparkSession, source: FeedSource, requests: DataFrame) -> DataFrame:
    """Publish the nine tables, then serve archive requests on them: (request_id, run_id, status, rows_copied).

    Tables are published in a new folder of this run, under ``PUBLISHED``, and
    prefixes of requests are taken relative to it. A moved table is copied, the
    copy is compared with it row for row, and only then is the published folder,
    which this run made itself, removed.
    """
    run = run_folder(spark, "archive-requests")
    output = f"{run}/{PUBLISHED}"
    made = {f"{PUBLISHED}/{folder}/": publish.output_path(output, table) for table, folder in publish.OUTPUT_PATHS.items()}
    jobs.refresh_fleet(spark, source, output)
    jobs.refresh_customers(spark, source, output)
    outcomes, moves = request_outcomes(requests, list(made))
    copied = []
    for move in moves:
        copied.append((move.request_id, publish.copy_table(spark, made[move.source], _inside(run, move.target))))
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(made[move.source])
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    rows = spark.createDataFrame(copied, "_id bigint, rows_copied bigint")
    return outcomes.join(F.broadcast(rows), F.col("request_id") == F.col("_id"), "left") \
        .select("request_id", "run_id", "status", F.coalesce("rows_copied", F.lit(0)).cast("bigint").alias("rows_copied"))


def archived_path(archive: str, table: str, run_id: str) -> str:
    """Folder in which a nightly run archived a table."""
    return f"{publish.output_path(archive, table)}/run_id={run_id}/"


def restore_run(spark: SparkSession, output: str, archive: str, run_id: str) -> DataFrame:
    """Put the published tables back to those of an archived run; returns (table_name, row_count).

    An unknown run, or one whose archive lacks a table, raises ``ArchiveError``
    before anything changes. Every table is replaced by the archived rows and
    compared with them; the archive is only read, so a restore that stopped midway
    ends the same when it runs again. The restored tables are registered by name.
    """
    lost = []
    for table in publish.OUTPUT_PATHS:
        try:
            spark.read.parquet(archived_path(archive, table, run_id))
        except AnalysisException:
            lost.append(table)
    if lost:
        raise publish.ArchiveError(f"run {run_id} has no archived {', '.join(lost)}; nothing was restored")
    counts = [(table, publish.copy_table(spark, archived_path(archive, table, run_id), publish.output_path(output, table), replace=True))
              for table in publish.OUTPUT_PATHS]
    publish.register_outputs(spark, output)
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
