"""Repeatable train/test assignment.

A row is a test row when the first eight hex digits of ``md5('<seed>:' || key)``,
read as an unsigned integer, modulo 100 fall below the test percentage.  The
choice depends only on the key, never on row order or partitioning, so every
model and every rerun sees the same split.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPLIT_SEED = 42
TEST_PERCENT = 30


def split_bucket(key: Column | str, seed: int = SPLIT_SEED) -> Column:
    """0..99 from the key's hash."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long"), F.lit(100))


def is_test_row(key: Column | str, seed: int = SPLIT_SEED, test_percent: int = TEST_PERCENT) -> Column:
    return split_bucket(key, seed) < F.lit(test_percent)
