"""Time texts of the exports.

The source sends times as text.  A usable time is one that, with surrounding
spaces removed, reads ``yyyy-MM-dd HH:mm:ss``, ``yyyy-MM-ddTHH:mm:ss`` or
``yyyy-MM-dd`` (midnight) and names a real calendar time.  Anything else
(empty text, ``not-a-date``, 31 February, hour 24) is treated as missing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted shapes: a date, optionally followed by a 24-hour clock time.
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(c: Column | str) -> Column:
    """Text to ``timestamp_ntz``; text of another shape or an impossible date becomes null."""
    text = F.trim(_col(c))
    return F.when(text.rlike(TIME_PATTERN), text.try_cast("timestamp_ntz"))


def strict_time(c: Column | str) -> Column:
    """Text to ``timestamp_ntz`` where bad text is an error; null stays null."""
    return _col(c).cast("timestamp_ntz")


def active_days(first: Column | str, last: Column | str) -> Column:
    """Whole elapsed 24-hour periods from ``first`` to ``last``.

    From 1 March 23:00 to 3 March 01:00 is one day, not two: this counts
    elapsed time, not calendar dates.
    """
    return F.timestamp_diff("DAY", _col(first), _col(last))
