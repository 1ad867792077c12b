"""Frequent values in one bounded-memory pass, with Spark's own frequent-items sketch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_values(df: DataFrame, key: str, min_share: float = 0.01, k: int = 10_000, name: str = "count") -> DataFrame:
    """Values of ``key`` holding at least ``min_share`` of all rows, with estimated counts and shares.

    The sketch tracks at most ``k`` values.  Values are reported from three quarters
    of ``min_share`` on, so none that holds ``min_share`` is missed.  Rows with a null
    key count towards the total but are never reported.
    """
    most = int(2 / min_share)
    sketched = df.agg(F.expr(f"approx_top_k(`{key}`, {most}, {max(k, most)})").alias("_top"), F.count(F.lit(1)).alias("_n"))
    found = sketched.select("_n", F.inline("_top"))
    share = F.col("count") / F.col("_n")
    return found.where(F.col("item").isNotNull() & (share >= 0.75 * min_share)).select(
        F.col("item").alias(key), F.col("count").alias(name), share.alias("share")
    )
