"""Reading raw feeds and writing published tables."""

from rentflow.sources.feeds import (
    POSITION,
    with_position,
    FeedColumnsError,
    FeedSource,
    missing_columns,
    read_csv_by_header,
    read_feed,
)
from rentflow.sources.sinks import path_has_data, read_table, write_counted, write_table

__all__ = [
    "FeedColumnsError", "FeedSource", "missing_columns", "read_csv_by_header", "read_feed",
    "path_has_data", "read_table", "write_counted", "write_table",
]
