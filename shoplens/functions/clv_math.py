"""The customer lifetime value formula, term by term.

``clv = avg_order_value * purchase_frequency * lifespan_years * gross_margin``
with ``avg_order_value = revenue / orders`` and
``purchase_frequency = orders / active_years``.  The order count cancels, so
``clv = lifespan_years * gross_margin * revenue / active_years``.  The long form
is kept so that each published column is the one a reader expects.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LIFESPAN_YEARS = 3
GROSS_MARGIN = 0.6
DAYS_PER_YEAR = 365


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def active_years(days: Column | str) -> Column:
    """``days / 365``; a zero span counts as one day, a null span stays null."""
    d = _col(days)
    return F.when(d == 0, F.lit(1)).otherwise(d).cast("double") / F.lit(float(DAYS_PER_YEAR))


def avg_order_value(revenue: Column | str, orders: Column | str) -> Column:
    return F.try_divide(_col(revenue).cast("double"), _col(orders).cast("double"))


def purchase_frequency(orders: Column | str, years: Column | str) -> Column:
    """Orders per active year."""
    return F.try_divide(_col(orders).cast("double"), _col(years))


def lifetime_value(
    aov: Column | str,
    frequency: Column | str,
    lifespan_years: float = LIFESPAN_YEARS,
    gross_margin: float = GROSS_MARGIN,
) -> Column:
    """``aov * frequency * lifespan_years * gross_margin``, evaluated left to right."""
    return _col(aov) * _col(frequency) * F.lit(lifespan_years) * F.lit(gross_margin)
