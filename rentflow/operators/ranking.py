"""Top-k selection without gathering whole groups.

``top_k_per_group`` filters ``row_number() <= k``; Spark turns that into a
partial window group limit before the shuffle, so each map task forwards at
most k rows per group and a hot group never moves all its rows. ``top_k``
uses a global ``orderBy().limit(k)``, which keeps k rows per partition and
merges them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (a total order), rank as int."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows of ``order`` (a total order) with their 1-based rank."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
