"""Distribution statistics of CLV: histogram, kernel density and box plot.

These are the numbers behind the usual charts, computed over every customer.
Each is a handful of aggregations; the fixed-size grids (50 bins, 200 points)
are the only broadcast sides.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.quantiles import exact_quantiles
from shoplens.sources.checkpoints import materialize

BOX_PROBS = (0.25, 0.5, 0.75)
BROADCAST_GROUPS = 10_000


def _bin_start(b):
    return F.col("lo") + (b - F.lit(1)) * F.col("w")


def clv_histogram(clv: DataFrame, bins: int = 50, value: str = "clv") -> DataFrame:
    """Equal-width bins from min to max, closed on the left, the last closed on both sides.

    Every bin is returned, empty ones with a count of 0.  A constant column is
    widened by 0.5 each way.  No rows when there is no value.
    """
    spark = clv.sparkSession
    vals = clv.select(F.col(value).alias("x")).where(F.col("x").isNotNull())
    stats = vals.agg(F.min("x").alias("mn"), F.max("x").alias("mx"), F.count(F.lit(1)).alias("n"))
    rng = stats.where(F.col("n") > 0).select(
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    guess = F.least(F.greatest(F.floor((F.col("x") - F.col("lo")) / F.col("w")) + 1, F.lit(1)), F.lit(bins))
    # Floating division can land one bin off near an edge; check against the published edges.
    guessed = vals.crossJoin(F.broadcast(rng)).withColumn("g", guess.cast("int"))
    fixed = F.when((F.col("x") < _bin_start(F.col("g"))) & (F.col("g") > 1), F.col("g") - 1).when(
        (F.col("x") >= _bin_start(F.col("g") + 1)) & (F.col("g") < bins), F.col("g") + 1
    ).otherwise(F.col("g"))
    counts = guessed.select(fixed.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("customer_count"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(rng))
    return (
        grid.join(F.broadcast(counts), "bin", "left")
        .select(
            "bin",
            (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("bin_start"),
            (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_end"),
            F.coalesce("customer_count", F.lit(0)).cast("long").alias("customer_count"),
        )
    )


def clv_density(clv: DataFrame, grid_size: int = 200, value: str = "clv") -> DataFrame:
    """Gaussian kernel density on ``grid_size`` points from min to max, Scott's bandwidth.

    ``h = stddev_samp * n ** -0.2``; each point's density is the mean kernel
    value over all values.  The grid is a fixed-size broadcast side, the values
    stream past it and the per-point means are pre-aggregated in every task.
    """
    spark = clv.sparkSession
    vals = clv.select(F.col(value).alias("x")).where(F.col("x").isNotNull())
    stats = vals.agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("x").alias("sd"), F.min("x").alias("lo"), F.max("x").alias("hi")
    ).where((F.col("n") >= 2) & (F.col("sd") > 0))
    stats = stats.withColumn("h", F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    step = (F.col("hi") - F.col("lo")) / F.lit(float(grid_size - 1))
    grid = (
        spark.range(grid_size)
        .select(F.col("id").cast("int").alias("point_index"))
        .crossJoin(stats)
        .select(
            "point_index",
            "h",
            F.when(F.col("point_index") == grid_size - 1, F.col("hi")).otherwise(F.col("lo") + F.col("point_index") * step).alias("point"),
        )
    )
    norm = F.col("h") * F.lit(math.sqrt(2 * math.pi))
    kernel = F.exp(-F.pow((F.col("point") - F.col("x")) / F.col("h"), 2) / 2) / norm
    return (
        vals.crossJoin(F.broadcast(grid))
        .groupBy("point_index", "point")
        .agg(F.avg(kernel).alias("density"))
    )


def _box(vals: DataFrame, by: tuple[str, ...]) -> DataFrame:
    q = exact_quantiles(vals, "x", BOX_PROBS, by=by)
    wide = q.groupBy(*by).agg(
        F.max("n").alias("customer_count"),
        *[F.max(F.when(F.col("probability") == p, F.col("cut"))).alias(nm) for p, nm in zip(BOX_PROBS, ("q1", "median", "q3"))],
    )
    wide = wide.withColumn("_iqr", F.col("q3") - F.col("q1")).withColumns(
        {"_lf": F.col("q1") - 1.5 * F.col("_iqr"), "_hf": F.col("q3") + 1.5 * F.col("_iqr")}
    )
    # One row per group: written once, counted, and broadcast when that count is small,
    # so a hot group is never gathered into one task by a sort-merge join.
    wide = materialize(wide)
    side = F.broadcast(wide) if wide.count() <= BROADCAST_GROUPS else wide
    joined = vals.join(side, list(by)) if by else vals.crossJoin(side)
    return joined.groupBy(*by, "customer_count", "q1", "median", "q3").agg(
        F.min(F.when(F.col("x") >= F.col("_lf"), F.col("x"))).alias("lower_whisker"),
        F.max(F.when(F.col("x") <= F.col("_hf"), F.col("x"))).alias("upper_whisker"),
        F.count_if((F.col("x") < F.col("_lf")) | (F.col("x") > F.col("_hf"))).alias("outlier_count"),
    )


def clv_box_stats(clv: DataFrame, value: str = "clv") -> DataFrame:
    """Quartiles, whisker ends (furthest values within 1.5 IQR of the box) and outlier count; one row."""
    spark = clv.sparkSession
    vals = clv.select(F.col(value).alias("x")).where(F.col("x").isNotNull())
    box = _box(vals, ())
    one = spark.range(1).select(F.lit(1).alias("_one"))
    return one.join(box.withColumn("_one", F.lit(1)), "_one", "left").select(
        "q1", "median", "q3", "lower_whisker", "upper_whisker", F.coalesce("outlier_count", F.lit(0)).alias("outlier_count")
    )


def clv_outliers(clv: DataFrame, value: str = "clv") -> DataFrame:
    """Customers beyond the box-plot fences, with the side they fall on."""
    vals = clv.select(F.col(value).alias("x")).where(F.col("x").isNotNull())
    q = exact_quantiles(vals, "x", (0.25, 0.75))
    fences = q.agg(
        F.max(F.when(F.col("probability") == 0.25, F.col("cut"))).alias("q1"),
        F.max(F.when(F.col("probability") == 0.75, F.col("cut"))).alias("q3"),
    ).select(
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lf"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hf"),
    )
    side = F.when(F.col(value) < F.col("_lf"), F.lit("low")).when(F.col(value) > F.col("_hf"), F.lit("high"))
    return (
        clv.select("customer_id", value)
        .crossJoin(F.broadcast(fences))
        .withColumn("side", side)
        .where(F.col("side").isNotNull())
        .select("customer_id", F.col(value).alias("clv"), "side")
    )


def segment_box_stats(segmented: DataFrame) -> DataFrame:
    """Box-plot statistics of CLV within each segment that has a value."""
    vals = segmented.select("clv_segment", F.col("clv").alias("x")).where(F.col("x").isNotNull())
    return _box(vals, ("clv_segment",)).select(
        "clv_segment", "customer_count", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outlier_count"
    )
