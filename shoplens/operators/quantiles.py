"""Exact and approximate quantiles that scale with the number of values.

Spark's exact ``percentile`` merges every distinct value of a group in one
task.  CLV is nearly unique per customer, so on a large customer table that
task would hold the whole column.  :func:`exact_quantiles` instead narrows a
bracket ``[lo, hi]`` around the two order statistics each cut needs:

1. one pass counts the values and finds the range of every group;
2. while a bracket still holds more than ``max_slice`` values, one pass
   sketches a fixed grid of 1,000 approximate quantiles of the values inside
   it (constant percentages, so one aggregation serves every group and cut),
   and a second pass counts the values below and inside the narrower bracket
   the sketch suggests; the narrower bracket is kept only if it provably still
   holds both wanted ranks.  Each round shrinks a bracket about 400-fold;
3. a last pass groups the values inside each bracket by value (ties collapse
   map-side) and walks their running counts to the two order statistics.

Only per-(group, cut) summaries reach the driver, and no task ever holds more
than ``max_slice`` distinct values of one bracket.  The interpolated value at
position ``(n - 1) * p`` (counted from 0) is ``lo + (hi - lo) * (pos - floor(pos))``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from shoplens.sources.checkpoints import materialize

DEFAULT_ACCURACY = 10_000
MAX_SLICE = 100_000
GRID = 1000
_GRID_PROBS = [i / GRID for i in range(GRID + 1)]
# Bracket tables with at most this many (group, probability) rows are broadcast.
_BROADCAST_ROWS = 10_000


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: tuple[float, ...],
    by: tuple[str, ...] = (),
    accuracy: int = DEFAULT_ACCURACY,
    max_slice: int = MAX_SLICE,
) -> DataFrame:
    """Linearly interpolated quantiles of the non-null ``value`` per group.

    Returns one row per group and probability: ``*by, probability, n, cut``.
    Groups without a non-null value have no row.  Meant for few groups (the
    segments, the RFM measures): the brackets, a few numbers per group and
    probability, are kept on the driver between passes; the values never are.
    """
    spark: SparkSession = df.sparkSession
    by = tuple(by)
    vals = df.select(*by, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    group_fields = [df.schema[c] for c in by]
    summary = vals.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_min"), F.max("_v").alias("_max"))
    targets = []
    for row in summary.collect():
        n = row["_n"]
        for p in probs:
            pos = (n - 1) * p
            k = math.floor(pos)
            targets.append(
                {
                    "group": tuple(row[c] for c in by),
                    "p": float(p),
                    "n": int(n),
                    "k": int(k),
                    "frac": float(pos - k),
                    "lo": float(row["_min"]),
                    "hi": float(row["_max"]),
                    "below": 0,
                    "inside": int(n),
                    "stuck": False,
                    "margin": 2.0 / accuracy + 1.0 / GRID,
                }
            )
    schema = StructType(
        group_fields
        + [
            StructField("probability", DoubleType()),
            StructField("_lo", DoubleType()),
            StructField("_hi", DoubleType()),
        ]
    )

    def bracket_frame(ts):
        rows = [(*t["group"], t["p"], t["lo"], t["hi"]) for t in ts]
        return spark.createDataFrame(rows, schema)

    def attach(frame, count):
        side = F.broadcast(frame) if count <= _BROADCAST_ROWS else frame
        return vals.join(side, list(by)) if by else vals.crossJoin(side)

    def key(t):
        return (t["group"], t["p"])

    while True:
        active = [t for t in targets if t["inside"] > max_slice and not t["stuck"]]
        if not active:
            break
        inside = attach(bracket_frame(active), len(active)).where((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
        sketches = {
            (tuple(r[c] for c in by), r["probability"]): r["_q"]
            for r in inside.groupBy(*by, "probability").agg(F.percentile_approx("_v", _GRID_PROBS, accuracy).alias("_q")).collect()
        }
        proposals = []
        for t in active:
            grid = sketches[key(t)]
            rel_lo = (t["k"] - t["below"]) / t["inside"] - t["margin"]
            rel_hi = (t["k"] + 1 - t["below"]) / t["inside"] + t["margin"]
            lo = grid[max(0, math.floor(rel_lo * GRID))]
            hi = grid[min(GRID, math.ceil(rel_hi * GRID))]
            proposals.append({**t, "lo": float(lo), "hi": float(hi)})
        counts = {
            (tuple(r[c] for c in by), r["probability"]): (r["_below"], r["_upto"])
            for r in attach(bracket_frame(proposals), len(proposals))
            .groupBy(*by, "probability")
            .agg(F.count_if(F.col("_v") < F.col("_lo")).alias("_below"), F.count_if(F.col("_v") <= F.col("_hi")).alias("_upto"))
            .collect()
        }
        by_key = {key(t): t for t in targets}
        for prop in proposals:
            below, upto = counts[key(prop)]
            old = by_key[key(prop)]
            valid = below <= prop["k"] and upto >= min(prop["k"] + 2, prop["n"])
            if not valid:  # the sketch was further off than stated: look wider
                old["margin"] *= 4
                old["stuck"] = old["margin"] > 1
            elif upto - below < old["inside"]:
                old.update(lo=prop["lo"], hi=prop["hi"], below=int(below), inside=int(upto - below))
            else:  # what is left are ties, which the last pass groups
                old["stuck"] = True
    if not targets:
        return spark.createDataFrame([], StructType(group_fields + [StructField("probability", DoubleType()), StructField("n", LongType()), StructField("cut", DoubleType())]))
    final_schema = StructType(
        schema.fields
        + [
            StructField("n", LongType()),
            StructField("_k", LongType()),
            StructField("_frac", DoubleType()),
            StructField("_below", LongType()),
        ]
    )
    final = spark.createDataFrame(
        [(*t["group"], t["p"], t["lo"], t["hi"], t["n"], t["k"], t["frac"], t["below"]) for t in targets], final_schema
    )
    sliced = (
        attach(final, len(targets))
        .where((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
        .groupBy(*by, "probability", "_k", "_frac", "n", "_below", "_v")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    w = Window.partitionBy(*by, "probability").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = sliced.withColumn("_cum", F.col("_below") + F.sum("_c").over(w))
    picks = running.groupBy(*by, "probability", "_k", "_frac", "n").agg(
        F.min(F.when(F.col("_cum") >= F.col("_k") + 1, F.col("_v"))).alias("_lo_v"),
        F.min(F.when(F.col("_cum") >= F.col("_k") + 2, F.col("_v"))).alias("_hi_v"),
    )
    cut = F.when((F.col("_frac") == 0) | F.col("_hi_v").isNull(), F.col("_lo_v")).otherwise(
        F.col("_lo_v") + (F.col("_hi_v") - F.col("_lo_v")) * F.col("_frac")
    )
    return picks.select(*by, "probability", "n", cut.alias("cut"))


def quantile_cuts(df: DataFrame, value: str, probs: tuple[float, ...]) -> DataFrame:
    """One row per probability with its exact cut; the cut is null when there is no value."""
    spark = df.sparkSession
    q = exact_quantiles(df, value, probs)
    wanted = spark.createDataFrame([(float(p),) for p in probs], "probability double")
    return F.broadcast(wanted).join(q, "probability", "left").select("probability", "cut")


def quantile_row(df: DataFrame, value: str, probs: tuple[float, ...], names: tuple[str, ...]) -> DataFrame:
    """The cuts of ``probs`` as one row with columns ``names`` (nulls when there is no value)."""
    cuts = quantile_cuts(df, value, probs)
    return cuts.agg(*[F.max(F.when(F.col("probability") == float(p), F.col("cut"))).alias(nm) for p, nm in zip(probs, names)])


def approx_quantile_cuts(df: DataFrame, value: str, probs: tuple[float, ...], accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Approximate cuts from one sketch: values that occur in the data, with rank error at most ``n / accuracy``.

    Where the sketch is exact, as for few values, a cut has the rank nearest to ``n * p``.
    """
    spark = df.sparkSession
    values = materialize(df.select(F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull()))
    n = max(values.count(), 1)
    # The sketch rounds ranks up, so it is asked half a rank lower.
    asked = [max(0.0, float(p) - 0.5 / n) for p in probs]
    approx = values.agg(F.percentile_approx("_v", asked, accuracy).alias("_q"))
    wanted = spark.createDataFrame([(i, float(p)) for i, p in enumerate(probs)], "_i int, probability double")
    return wanted.crossJoin(approx).select("probability", F.element_at("_q", F.col("_i") + 1).alias("cut"))
