"""Published-table writers and readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from rentflow.session import run_folder


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                dynamic_partitions: bool = False) -> None:
    """Replace the Parquet table at ``path`` with the rows of ``df``.

    With ``dynamic_partitions`` only the partitions present in ``df`` are
    replaced and the others keep their files.
    """
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.save(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new table in the shared checkpoint folder and read back."""
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_has_data(spark: SparkSession, path: str) -> bool:
    """True when a Parquet table with at least one row is stored at ``path``."""
    try:
        return spark.read.parquet(path).limit(1).count() > 0
    except AnalysisException:
        return False


def write_counted(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Replace the Parquet table at ``path`` and return the number of rows written.

    The count is observed while the write runs, so the input is scanned once.
    """
    obs = Observation()
    write_table(df.observe(obs, F.count(F.lit(1)).alias("rows")), path, partition_by)
    return int(obs.get["rows"])


def write_partitioned_by_date(df: DataFrame, path: str, date_col: str = "rental_date", whole: bool = False) -> None:
    """Write ``df`` partitioned by ``date_col``, replacing only the dates it holds, or the ``whole`` table.

    Raw rentals arrive in start order, so each task holds a narrow range of
    dates and writes few files; no shuffle is added before the write.
    """
    write_table(df.sortWithinPartitions(date_col), path, partition_by=[date_col], dynamic_partitions=not whole)


def read_partitioned_by_date(spark: SparkSession, path: str, date_col: str = "rental_date") -> DataFrame:
    """The table at ``path`` with its date partition column typed as a date."""
    return spark.read.parquet(path).withColumn(date_col, F.col(date_col).cast("date"))


def rows_per_date(spark: SparkSession, path: str, date_col: str = "rental_date") -> DataFrame:
    """(date, row_count) per partition of a date-partitioned table."""
    return read_partitioned_by_date(spark, path, date_col).groupBy(date_col).agg(
        F.count(F.lit(1)).alias("row_count"))
