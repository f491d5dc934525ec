"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.session import run_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a Parquet table of its own in the shared checkpoint folder and read it back.

    This cuts the lineage in storage that outlives any executor, and gives
    the planner the table's true size, so joins with small tables broadcast
    on their own and large ones do not.
    """
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Have the session send at most ``rows`` rows at a time to Python workers, which bounds the memory that long texts take there."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)


#: Bits of the filter that ``likely_in`` sends to every task: 8 MB, however much is looked for.
FILTER_BITS = 1 << 26
_BUCKET_BITS = 1 << 15


def likely_in(df: DataFrame, key: str, wanted: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` may be in a column of ``wanted``: all that are, and few others.

    Put before a join that needs few rows of a wide table, so that the others
    are not shuffled. The filter has a fixed size; the more keys are wanted, the more others pass.
    """
    def place(name: str) -> Column:
        return F.pmod(F.xxhash64(F.col(name)), F.lit(FILTER_BITS))

    def bucket(at: Column) -> Column:
        return F.floor(at / _BUCKET_BITS)

    held = wanted.where(F.col(column).isNotNull()).select(place(column).alias("_at")).groupBy(bucket(F.col("_at")).alias("_bucket")) \
        .agg(F.bitmap_construct_agg(F.col("_at") % _BUCKET_BITS).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(F.col("_at") % _BUCKET_BITS / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    bit = F.get(F.array(*[F.lit(1 << i) for i in range(8)]), (F.col("_at") % 8).cast("int"))
    placed = df.withColumn("_at", place(key)).withColumn("_of", bucket(F.col("_at")))
    return placed.join(F.broadcast(held), F.col("_of") == F.col("_bucket")).where(byte.bitwiseAND(bit) > 0).select(*df.columns)
