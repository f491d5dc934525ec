"""Version history and keyed merges of cleaned feed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rentflow.contracts import VEHICLES
from rentflow.sources.feeds import POSITION



def vehicle_version_history(clean_with_position: DataFrame) -> DataFrame:
    """Distinct cleaned vehicle rows per vehicle_id as versions with validity intervals.

    Versions are ordered by last_update_timestamp (null first), then by the
    first position of the row in the table.
    """
    cols = list(VEHICLES.columns)
    versions = clean_with_position.groupBy(*cols).agg(F.min(POSITION).alias("_first"))
    w = Window.partitionBy("vehicle_id").orderBy(F.col("last_update_timestamp").asc_nulls_first(), "_first")
    return versions.select(
        *cols,
        F.row_number().over(w).alias("version"),
        F.col("last_update_timestamp").alias("valid_from"),
        F.lead("last_update_timestamp").over(w).alias("valid_to"),
        (F.lead("_first").over(w).isNull()).alias("is_current"),
    )


def latest_by_key(batch: DataFrame, key: str, position: str = POSITION) -> DataFrame:
    """The last row by position of each key within one batch."""
    w = Window.partitionBy(key).orderBy(F.col(position).desc())
    return batch.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def merge_by_key(published: DataFrame | None, batch: DataFrame, key: str) -> DataFrame:
    """Rows of ``published`` whose key the batch lacks, plus the batch's latest row per key.

    A batch row replaces the stored row of its key; merging the same batch
    again yields the same rows.
    """
    latest = latest_by_key(batch, key)
    if published is None:
        return latest
    kept = published.join(latest.select(key), key, "left_anti")
    return kept.unionByName(latest)
