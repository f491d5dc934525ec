"""Column-level building blocks: strict parsers and exact measures."""

from rentflow.functions.parsing import (
    parse_amount,
    parse_date,
    parse_flag,
    parse_timestamp,
    trim_spaces,
)
from rentflow.functions.measures import (
    duration_hours,
    duration_seconds,
    exact_sum,
    half_up_mean,
    month_start,
    round2,
)

__all__ = [
    "parse_amount", "parse_date", "parse_flag", "parse_timestamp", "trim_spaces",
    "duration_hours", "duration_seconds", "exact_sum", "half_up_mean",
    "month_start", "round2",
]
