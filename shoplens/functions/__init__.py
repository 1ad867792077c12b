"""Column functions: time parsing, money sums, CLV arithmetic, rounding and hashing.

All of them build native Spark expressions, so they run inside whole-stage
code generation with no Python on the executors.
"""

from shoplens.functions.clv_math import (
    active_years,
    avg_order_value,
    lifetime_value,
    purchase_frequency,
)
from shoplens.functions.numbers import percent, round_half_even, safe_ratio
from shoplens.functions.money import money_sum, money_to_double
from shoplens.functions.split import is_test_row
from shoplens.functions.times import active_days, parse_time, strict_time

__all__ = [
    "active_days",
    "active_years",
    "avg_order_value",
    "is_test_row",
    "lifetime_value",
    "money_sum",
    "money_to_double",
    "parse_time",
    "percent",
    "purchase_frequency",
    "round_half_even",
    "safe_ratio",
    "strict_time",
]
