"""Strict parsers for text feed values.

All parsers are built-in Spark expressions (no Python UDFs), so they stay
inside whole-stage code generation. Each returns null for text it does not
accept instead of raising, which keeps one bad row from failing a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal or exponent number with optional sign and surrounding white
# space. Spark's own cast would also take "NaN", "Infinity", hex floats and a
# trailing "d"/"f"; the pattern rejects those.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
ISO_TIME = "yyyy-MM-dd HH:mm:ss"
ISO_TIME_SHAPE = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: Column | str) -> Column:
    """Text -> double when it is a plain number, else null (may be infinite on overflow)."""
    c = _col(c)
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def parse_amount(c: Column | str) -> Column:
    """Text -> finite double, else null. Negative values are kept; callers filter them."""
    n = parse_number(c)
    return F.when(F.abs(n) < F.lit(float("inf")), n)


def parse_flag(c: Column | str) -> Column:
    """Text -> int 0 or 1 when the text is a number equal to 0 or 1, else null."""
    n = parse_number(c)
    return F.when(n.isin(0.0, 1.0), n.cast("int"))


def parse_date(c: Column | str, pattern: str) -> Column:
    """Text -> date when it matches the pattern exactly and is a real date, else null."""
    return F.try_to_date(_col(c), pattern)


def parse_timestamp(c: Column | str, pattern: str) -> Column:
    """Text -> timestamp (session time zone) on an exact pattern match, else null.

    A cast reads plain ISO times several times faster than a pattern does. It also takes other
    forms, so only text of exactly that shape is cast.
    """
    c = _col(c)
    by_pattern = F.try_to_timestamp(c, F.lit(pattern))
    if pattern != ISO_TIME:
        return by_pattern
    return F.when(c.rlike(ISO_TIME_SHAPE), c.try_cast("timestamp")).otherwise(by_pattern)


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 only; tabs and no-break spaces stay."""
    return F.trim(_col(c))


# A comma followed by an even number of double quotes up to the end of the
# line lies outside any quoted field.
_COMMA_OUTSIDE_QUOTES = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def header_names(line: Column | str) -> Column:
    """Names of one CSV header line.

    One leading byte-order mark and trailing carriage returns are dropped; the
    line is split on commas outside double quotes and each quoted field is
    unquoted, a doubled quote standing for one.
    """
    cleaned = F.regexp_replace(F.regexp_replace(line, "^\ufeff", ""), "\r+$", "")
    fields = F.split(cleaned, _COMMA_OUTSIDE_QUOTES)
    return F.transform(fields, lambda f: F.when(
        f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
        F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')),
    ).otherwise(f))
