"""Value segments: Low, Medium and High CLV by quantile cuts.

A customer is ``Low CLV`` up to and including the first cut, ``Medium CLV`` up
to and including the second, and ``High CLV`` above it.  A value equal to a
cut takes the lower band, equal values always share a band, and a missing CLV
fails both tests and lands in ``High CLV``.  (Bucketizer and ntile are not
used: the first puts a value on a cut in the upper band, the second splits ties.)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.numbers import round_half_even
from shoplens.operators.clv import customer_rows
from shoplens.operators.quantiles import approx_quantile_cuts, quantile_row

SEGMENT_PROBS = (0.33, 0.66)
SEGMENT_LABELS = ("Low CLV", "Medium CLV", "High CLV")


def label_by_cuts(clv: DataFrame, cuts_row: DataFrame, labels: tuple[str, str, str] = SEGMENT_LABELS) -> DataFrame:
    """Adds ``clv_segment`` from a one-row frame with columns ``c1`` and ``c2``.

    The one-row frame is broadcast, so the label is a plain ``CASE`` per row.
    """
    low, mid, high = labels
    seg = (
        F.when(F.col("clv") <= F.col("c1"), F.lit(low))
        .when(F.col("clv") <= F.col("c2"), F.lit(mid))
        .otherwise(F.lit(high))
    )
    return clv.crossJoin(F.broadcast(cuts_row)).withColumn("clv_segment", seg).drop("c1", "c2")


def with_segment(clv: DataFrame, probs: tuple[float, float] = SEGMENT_PROBS, labels=SEGMENT_LABELS) -> DataFrame:
    """All columns of the CLV table with ``clv_segment``, cut at the exact interpolated quantiles."""
    return label_by_cuts(clv, quantile_row(clv, "clv", probs, ("c1", "c2")), labels)


def clv_segments(clv: DataFrame, probs: tuple[float, float] = SEGMENT_PROBS, labels=SEGMENT_LABELS) -> DataFrame:
    """customer_id, clv and clv_segment of :func:`with_segment`."""
    return with_segment(clv, probs, labels).select("customer_id", "clv", "clv_segment")


def clv_segments_approx(clv: DataFrame, probs: tuple[float, float] = SEGMENT_PROBS, labels=SEGMENT_LABELS) -> DataFrame:
    """Segments cut at one-pass approximate quantiles, for very large customer tables."""
    cuts = approx_quantile_cuts(clv, "clv", probs)
    row = cuts.agg(
        F.max(F.when(F.col("probability") == probs[0], F.col("cut"))).alias("c1"),
        F.max(F.when(F.col("probability") == probs[1], F.col("cut"))).alias("c2"),
    )
    return label_by_cuts(clv.select("customer_id", "clv"), row, labels)


def segment_counts(segmented: DataFrame) -> DataFrame:
    """Customers per segment label that occurs."""
    return segmented.groupBy("clv_segment").agg(F.count(F.lit(1)).alias("customer_count"))


def segment_summary(segmented: DataFrame, places: int = 2) -> DataFrame:
    """Per segment: mean order count, order value, active years and CLV (rounded half to even) and the CLV count."""
    agg = segmented.groupBy("clv_segment").agg(
        F.avg("order_count").alias("avg_order_count"),
        F.avg("avg_order_value").alias("avg_order_value"),
        F.avg("active_years").alias("avg_active_years"),
        F.avg("clv").alias("avg_clv"),
        F.count("clv").alias("customer_count"),
    )
    return agg.select(
        "clv_segment",
        *[round_half_even(c, places).alias(c) for c in ("avg_order_count", "avg_order_value", "avg_active_years", "avg_clv")],
        "customer_count",
    )


def clv_with_customers(segmented: DataFrame, customers: DataFrame) -> DataFrame:
    """Segmented CLV rows with the customer's attributes, as stored."""
    people = customer_rows(customers)
    return segmented.select("customer_id", "clv", "clv_segment").join(people, "customer_id").select(
        "customer_id",
        "clv",
        "clv_segment",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    )


def segment_state_counts(with_customers: DataFrame) -> DataFrame:
    """Customers per (segment, state) and the pair's share of its state; a null state is its own group.

    The share divides by a per-state total computed with a window partitioned by
    state over the already aggregated pairs.
    """
    pairs = with_customers.groupBy("clv_segment", "customer_state").agg(F.count(F.lit(1)).alias("customer_count"))
    state_total = F.sum("customer_count").over(Window.partitionBy("customer_state"))
    return pairs.select(
        "clv_segment", "customer_state", "customer_count", (F.col("customer_count") / state_total).alias("share_of_state")
    )
