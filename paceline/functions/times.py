"""Parsing of race clock times and exact rounding of their means.

All helpers return native Column expressions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import Column
from pyspark.sql import functions as F

# h:mm:ss with one or more hour digits; minutes and seconds two digits below 60.
# \z (not $) so that a trailing newline does not match.
HMS_PATTERN = r"^[0-9]+:[0-5][0-9]:[0-5][0-9]\z"

# m:ss or h:mm:ss, each later part two digits below 60, optional fraction of seconds.
CHIP_PATTERN = r"^[0-9]+(:[0-5][0-9]){1,2}(\.[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duration_seconds(c) -> Column:
    """Seconds in an ``h:mm:ss`` text, NULL for anything else.

    ``2:07:57`` and ``02:07:57`` both give 7677 and hours may exceed 23;
    ``-``, ``''``, ``7:57``, ``1:61:00`` and NULL give NULL without error.
    """
    c = _col(c)
    parts = F.split(c, ":")
    secs = (
        F.get(parts, 0).try_cast("long") * 3600
        + F.get(parts, 1).cast("long") * 60
        + F.get(parts, 2).cast("long")
    )
    return F.when(c.rlike(HMS_PATTERN), secs)


def chip_seconds(c) -> Column:
    """Seconds in an ``m:ss`` or ``h:mm:ss`` chip time with an optional fraction."""
    c = _col(c)
    parts = F.split(c, ":")
    n = F.size(parts)
    last = F.get(parts, n - 1).try_cast("double")
    first = F.get(parts, 0).try_cast("double")
    middle = F.get(parts, 1).try_cast("double")
    secs = F.when(n == 3, first * 3600 + middle * 60 + last).otherwise(first * 60 + last)
    return F.when(c.rlike(CHIP_PATTERN), secs)


def bucket_index(c, width: int, dtype: str = "int") -> Column:
    """Quotient ``c div width`` truncated toward zero: age 39 -> 3, place 99 -> 0.

    Uses the remainder so the result is exact integer arithmetic.
    """
    c = _col(c)
    return ((c - c % F.lit(width)) / F.lit(width)).cast(dtype)


def _exact_div(num: Column, den: Column) -> Column:
    """Floor division of non-negative longs, exact as long as the quotient fits in 2^53."""
    return F.round((num - F.pmod(num, den)) / den).cast("long")


def mean_rounded(seconds, divisor: int = 1) -> Column:
    """Aggregate: mean of non-NULL ``seconds / divisor`` rounded half up to 2 places.

    Computed from the integer sum S and count N as
    ``(200*S + divisor*N) div (2*divisor*N)`` hundredths, so no binary
    floating point rounding can move a value across a half. NULL when N = 0.
    Returns ``decimal(10,2)``.
    """
    s = F.sum(_col(seconds))
    n = F.count(_col(seconds))
    g = gcd(200, divisor)
    num = s * (200 // g) + n * (divisor // g)
    den = n * (2 * divisor // g)
    hundredths = _exact_div(num, den)
    return F.when(n > 0, (hundredths.cast("decimal(20,0)") / F.lit(100).cast("decimal(3,0)")).cast("decimal(10,2)"))
