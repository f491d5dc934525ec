"""Cleaning that loses no row: the clean table of a feed, and beside it the rows that cleaning dropped.

Upstream teams mend their exports from the rejected rows, which keep every
raw value and name the first rule that they break.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentflow.operators import cleaning
from rentflow.sources import sinks
from rentflow.sources.feeds import FeedSource


class RowsLostError(RuntimeError):
    """Clean and rejected rows together are not the raw rows."""


def rejects_path(output: str, feed: str) -> str:
    return f"{output.rstrip('/')}/{feed}_rejects"


def clean_with_rejects(spark: SparkSession, source: FeedSource, feed: str, output: str) -> DataFrame:
    """Write ``<output>/<feed>`` and ``<output>/<feed>_rejects``, and return the rejected rows.

    Both tables are replaced. Every raw row stands in exactly one of them,
    repeats included; a feed that changes between the two writes is an error.
    """
    raw = source.read(spark, feed)
    kept = sinks.write_counted(cleaning.CLEANERS[feed](raw), f"{output.rstrip('/')}/{feed}")
    dropped = sinks.write_counted(cleaning.rejects(raw, feed), rejects_path(output, feed))
    if kept + dropped != (rows := raw.count()):
        raise RowsLostError(f"{feed}: {rows} raw rows, but {kept} clean and {dropped} rejected")
    return sinks.read_table(spark, rejects_path(output, feed))
