"""Exact money sums.

A sum of doubles depends on the order of its terms, so results would change
with partitioning.  Money is summed as a decimal with a fixed scale, which is
exact and order-free, and turned back into a double at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_SCALE = 6


def money_type(scale: int = MONEY_SCALE) -> str:
    return f"decimal({22 + scale},{scale})"


def money_sum(c: Column | str, scale: int = MONEY_SCALE) -> Column:
    """Exact sum of the non-null amounts as a decimal; null when every amount is null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(c.cast(money_type(scale)))


def money_to_double(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("double")
