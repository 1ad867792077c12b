"""Ratios and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double; null when the denominator is zero or null."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator * 100``; null on a zero denominator."""
    return safe_ratio(numerator, denominator) * F.lit(100)


def round_half_even(c: Column | str, places: int = 2) -> Column:
    """Scales by ``10**places``, rounds half to even on the scaled double and scales back.

    This is how NumPy rounds: 1.015 becomes 1.01 and 0.575 becomes 0.57,
    because their doubles lie just below the half.  Spark's ``round`` and
    ``bround`` round the decimal value instead and give 1.02 and 0.58.
    """
    scale = float(10**places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)
