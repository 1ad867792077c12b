"""Products bought together: pairs within orders and how much more often than chance they occur."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Products of one order that are paired in one task at once; larger orders are split into blocks.
BLOCK = 1_000
#: Tasks among which the lines of one very large order are spread while its size is looked up.
SPREAD = 64


def product_pairs(items: DataFrame, block: int = BLOCK) -> DataFrame:
    """One row per order and pair of its products: order_id, product_a, product_b, the first below the second.

    An order with more than ``block`` products is cut into blocks, and each pair of
    blocks is paired by itself, so no task pairs more than ``block`` by ``block``
    products of one order.
    """
    lines = items.select("order_id", "product_id").distinct()
    sizes = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > block)
    every = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))
    large = sizes.select("order_id", F.ceil(F.col("_n") / block).cast("int").alias("_blocks"), every.alias("_part"))
    dealt = lines.withColumn("_part", F.pmod(F.hash("product_id"), F.lit(SPREAD))).join(large, ["order_id", "_part"], "left")
    blocks = F.coalesce("_blocks", F.lit(1))
    own = F.pmod(F.xxhash64("product_id"), blocks).cast("int")
    other = F.explode(F.sequence(F.lit(0), blocks - 1))
    first = dealt.select("order_id", F.col("product_id").alias("product_a"), own.alias("_a"), other.alias("_b"))
    second = dealt.select("order_id", F.col("product_id").alias("product_b"), own.alias("_b"), other.alias("_a"))
    pairs = first.join(second, ["order_id", "_a", "_b"]).where(F.col("product_a") < F.col("product_b"))
    return pairs.select("order_id", "product_a", "product_b")


def products_bought_together(items: DataFrame, block: int = BLOCK) -> DataFrame:
    """Per pair of products that share an order: orders with both, with either, and the lift over independent buying.

    Repeated lines and several lines of one product count once per order.
    """
    together = product_pairs(items, block).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    bought = items.select("order_id", "product_id").distinct().groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    total = items.select("order_id").distinct().agg(F.count(F.lit(1)).cast("double").alias("_all"))
    counted = (
        together.join(bought.select(F.col("product_id").alias("product_a"), F.col("_n").alias("orders_a")), "product_a")
        .join(bought.select(F.col("product_id").alias("product_b"), F.col("_n").alias("orders_b")), "product_b")
        .crossJoin(F.broadcast(total))
    )
    lift = F.col("orders_together") * F.col("_all") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return counted.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
