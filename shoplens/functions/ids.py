"""Ids in the form in which they are shuffled."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def packed_id(c: Column | str) -> Column:
    """An id as binary, equal for equal ids only: 16 bytes for 32 lower-case hex digits, which compress badly as text.

    Any other id keeps its text behind a prefix that makes it longer than 16 bytes.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(r"\A[0-9a-f]{32}\z"), F.unhex(c)).otherwise(F.concat(F.lit("\0" * 17), c).cast("binary"))
