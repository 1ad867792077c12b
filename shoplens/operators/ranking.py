"""Numbering the rows of a large result in a global order without one task holding it all.

A window with an ``ORDER BY`` and no ``PARTITION BY`` moves every row into a
single task.  :func:`ordered_positions` instead range-partitions and sorts the
rows across tasks, counts rows per sorted partition (one small row per
partition), turns those counts into offsets and numbers each row as its
partition's offset plus its place inside the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.sources.checkpoints import materialize


def ordered_positions(df: DataFrame, order_by: list[Column], name: str = "rank") -> DataFrame:
    """Adds ``name`` = 1-based position in ``order_by`` (which must break every tie)."""
    spark = df.sparkSession
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    sorted_df = (
        df.repartitionByRange(parts, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
    )
    sorted_df = materialize(sorted_df)
    counts = sorted_df.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"))
    offsets = counts.select(
        "_part",
        "_first",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    numbered = sorted_df.join(F.broadcast(offsets), "_part")
    pos = F.coalesce("_offset", F.lit(0)) + (F.col("_seq") - F.col("_first")) + 1
    return numbered.select(*df.columns, pos.cast("long").alias(name))
