"""Exact measures and half-up rounding.

Money and hours are summed exactly, never as doubles: a double sum depends
on the order rows meet, so a rounded total could change with partitioning.
Each double counts as its ``MONEY`` value (its shortest decimal form, which is
exact for cent values); sums are rounded half-up. Feeds may hold absurd
amounts such as 1e20, which add up exactly too; a total with an amount of
``LARGEST`` or more is null, so that one bad row can't stop a run.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal type used for exact sums: 32 integer digits, 6 fraction digits.
MONEY = "decimal(38,6)"
# Amounts of this size have no exact total.
LARGEST = 1e28
# Smaller amounts can add up as integers.
PLAIN = 1e9
# Units of a MONEY value's last digit in 1, and bits of the low part of such integers.
_UNITS = 1e6
_LOW_BITS = 20
# Units per cent in a MONEY value expressed as an integer of its last digit.
_UNITS_PER_CENT = 10_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_sum(c: Column | str) -> Column:
    """Aggregate: exact decimal sum of a double column; null when it holds ``LARGEST`` or more.

    Making a decimal of every value takes most of the time of a KPI table. Values
    under ``PLAIN`` that are whole in the last digit of ``MONEY`` add up as integers
    instead, in a high and a low part, neither of which can overflow.
    """
    c = _col(c)
    units = F.rint(c * _UNITS)
    # At this size a product is off by less than 1/4, so the nearest whole number is the decimal's own.
    plain = (F.abs(c) < PLAIN) & (F.abs(c * _UNITS - units) <= 0.25)
    whole = F.when(plain, units.try_cast("bigint"))
    high, low = F.sum(F.shiftright(whole, _LOW_BITS)), F.sum(whole.bitwiseAND((1 << _LOW_BITS) - 1))
    added = (high.cast("decimal(20,0)") * (1 << _LOW_BITS) + low.cast("decimal(20,0)")) * F.lit(Decimal("0.000001"))
    none = F.lit(0).cast(MONEY)
    others = F.when(F.count_if(~plain) > 0, F.try_sum(F.when(~plain, c.try_cast(MONEY)))).otherwise(none)
    return F.when(F.max(F.abs(c)) < LARGEST, F.try_add(F.coalesce(added.cast(MONEY), none), others))


def round2(c: Column | str) -> Column:
    """Half-up rounding to 2 places, returned as double (decimal in, exact)."""
    return F.round(_col(c), 2).cast("double")


def half_up_mean(sum_col: str, count_col: str) -> Column:
    """Mean of an exact MONEY sum over a count, rounded half-up to 2 places, exactly.

    Integer arithmetic avoids the double rounding a decimal division at finite
    scale can cause: cents = sign(U) * ((2|U| + k n) div (2 k n)), where U is the
    sum in units of 1e-6 and k the units per cent. Null when the count is 0.
    From 1e24 on a double can't show cents, so there the mean is a plain quotient.
    """
    units = f"CAST(`{sum_col}` * 1000000 AS DECIMAL(38,0))"
    above, below = f"(2 * abs({units}) + {_UNITS_PER_CENT} * `{count_col}`)", f"(2 * {_UNITS_PER_CENT} * `{count_col}`)"
    # Without its remainder the quotient is whole, so no division rounds.
    expr = (
        f"CASE WHEN `{count_col}` = 0 OR `{sum_col}` IS NULL THEN NULL "
        f"WHEN abs(`{sum_col}`) >= 1e24BD THEN CAST(`{sum_col}` AS DOUBLE) / `{count_col}` ELSE "
        f"CAST(sign({units}) * CAST(({above} - {above} % {below}) / {below} AS DECIMAL(38,0)) AS DOUBLE) / 100 END"
    )
    return F.expr(expr)


def duration_seconds(start: Column | str, end: Column | str) -> Column:
    """Whole seconds of wall-clock time from start to end, so clock changes of the session's time zone don't count."""
    return F.timestamp_diff("SECOND", _col(start).cast("timestamp_ntz"), _col(end).cast("timestamp_ntz"))


def duration_hours(seconds: Column | str) -> Column:
    """Seconds / 3600 rounded half-up to 2 places, computed in integers.

    (seconds + 18) div 36 is the half-up hundredth of an hour for
    non-negative seconds, with no binary-fraction error at ties like 3618 s.
    """
    s = _col(seconds)
    return (F.floor((s + 18) / 36)).cast("double") / 100


def month_start(d: Column | str) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(_col(d), "month")
