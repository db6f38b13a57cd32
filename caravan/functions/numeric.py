"""Numeric expressions: NaN handling, rounding and percent change."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null; other values, null included, pass through."""
    return F.nanvl(col_(c), F.lit(None).cast("double"))


def is_missing(c: Column | str) -> Column:
    """True for null or NaN."""
    c = col_(c)
    return c.isNull() | F.isnan(c)


def round_half_away(c: Column | str, digits: int) -> Column:
    """Round to ``digits`` decimals with halves away from zero, as printed decimals read.

    Spark's ``round`` rounds the shortest decimal text of the double half-up, so 1.005 gives
    1.01 and -2.5 gives -3. Adding 0.0 turns a rounded -0.0 into 0.0.
    """
    return F.round(col_(c), digits) + F.lit(0.0)


def exact_mean(c: Column | str, digits: int, scale: int = 6) -> Column:
    """Mean of a measured value, rounded to ``digits`` with halves away from zero.

    Readings are summed as decimals, so a mean that is exactly on a half (25.25) rounds the
    same way whatever the order of summation; a double sum could land on 25.2499999.
    ``scale`` is the number of decimals that are summed. Nulls are skipped; all nulls give null.
    """
    as_decimal = col_(c).cast(f"decimal({scale + 18},{scale})")
    return F.round(F.avg(as_decimal), digits).cast("double") + F.lit(0.0)


def whole_number(c: Column | str) -> Column:
    """A double count (such as a volume) as a 64-bit integer: NaN becomes null, a fraction
    rounds half to even, a value out of range becomes null."""
    return F.rint(nan_to_null(c)).try_cast("long")


def percent_change(current: Column | str, previous: Column | str) -> Column:
    """(current - previous) / previous * 100, null when previous is zero instead of an error."""
    cur, prev = col_(current), col_(previous)
    return F.try_divide(cur - prev, prev) * F.lit(100.0)


def millions(c: Column | str, digits: int = 1) -> Column:
    """A whole-number total in millions, rounded exactly: the division happens in decimals."""
    return F.round(col_(c).cast("decimal(38,0)") / F.lit(1_000_000).cast("decimal(38,0)"),
                   digits).cast("double") + F.lit(0.0)
