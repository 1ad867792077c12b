"""The sales totals behind a dashboard, with every subtotal."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.ids import packed_id
from shoplens.functions.money import money_sum
from shoplens.operators.clv import customer_rows
from shoplens.operators.orders import item_lines, order_heads

UNKNOWN = "unknown"
IDS = {"order_id", "customer_id", "customer_unique_id", "product_id"}
#: Three orders of the columns; each of the eight subsets is the beginning of one of them.
SORTS = [("month", "customer_state", "category"), ("customer_state", "category", "month"), ("category", "month", "customer_state")]
SUBSETS = [*(SORTS[0][:n] for n in range(4)), *(s[:n] for s in SORTS[1:] for n in (1, 2))]


def first_in_cells(key: str) -> Column:
    """A number whose bit k says whether a row is the first of its key's rows that are equal in the columns of subset k.

    Summed over a cell of the cube, these marks count its distinct keys, though rows
    are shuffled by the key once and not once for every subset.
    """
    marks = []
    for columns in SORTS:
        # Single columns, as structs of them would be made before the shuffle and travel with it; they are never null.
        around = Window.partitionBy(key).orderBy(*columns)
        before = {c: F.lag(c).over(around) for c in columns}
        for subset in (s for s in SUBSETS if s == columns[: len(s)] and (s or columns == SORTS[0])):
            changed = [before[c] != F.col(c) for c in subset]
            marks.append(functools.reduce(Column.__or__, changed, before[columns[0]].isNull()))
    bits = [F.when(mark, 1 << k).otherwise(0) for k, mark in enumerate(marks)]
    return F.when(F.col(key).isNotNull(), functools.reduce(Column.__add__, bits))


def dashboard_cube(orders: DataFrame, items: DataFrame, customers: DataFrame, products: DataFrame, category_names: DataFrame) -> DataFrame:
    """Revenue, item lines, orders and persons per purchase month, customer state and category, and per subset of the three.

    A column that a row sums over is null; missing values are ``unknown``.  Item lines are
    summed per order and category before they are spread over the eight subsets.
    Every row passes several shuffles, mostly as ids, so these are packed first.
    """
    orders, items, customers, products = (
        table.withColumns({c: packed_id(c) for c in table.columns if c in IDS}) for table in (orders, items, customers, products)
    )
    names = products.join(category_names, "product_category_name", "left")
    names = names.select("product_id", F.coalesce("product_category_name_english", "product_category_name").alias("category"))
    sold = item_lines(items, "product_id", "price").join(names, "product_id", "left")
    sold = sold.groupBy("order_id", F.coalesce("category", F.lit(UNKNOWN)).alias("category")).agg(
        money_sum("price").alias("_revenue"), F.count(F.lit(1)).alias("_items")
    )
    people = customer_rows(customers).select(
        "customer_id", "customer_unique_id", F.coalesce("customer_state", F.lit(UNKNOWN)).alias("customer_state")
    )
    dated = order_heads(orders).where(F.col("purchase_ts").isNotNull())
    month = F.trunc(F.to_date("purchase_ts"), "month").alias("month")
    lines = dated.join(people, "customer_id").select("order_id", "customer_unique_id", "customer_state", month).join(sold, "order_id")
    lines = lines.withColumn("_order", first_in_cells("order_id"))
    # Few rows are left of a person with very many orders before persons are brought together.
    bought = lines.groupBy("customer_unique_id", *SORTS[0], "_order").agg(
        F.sum("_revenue").alias("_revenue"), F.sum("_items").alias("_items"), F.count(F.lit(1)).alias("_rows")
    )
    bought = bought.withColumn("_person", first_in_cells("customer_unique_id"))
    cells = [
        F.struct(
            *[(F.col(c) if c in subset else F.lit(None)).alias(c) for c in SORTS[0]],
            F.when(F.getbit("_order", F.lit(k)) == 1, F.col("_rows")).alias("_orders"),
            F.when(F.getbit("_person", F.lit(k)) == 1, 1).alias("_persons"),
        )
        for k, subset in enumerate(SUBSETS)
    ]
    return bought.select("_revenue", "_items", F.inline(F.array(*cells))).groupBy(*SORTS[0]).agg(
        F.coalesce(F.sum("_revenue"), F.lit(0)).cast("double").alias("revenue"),
        F.sum("_items").alias("items"),
        F.coalesce(F.sum("_orders"), F.lit(0)).alias("orders"),
        F.coalesce(F.sum("_persons"), F.lit(0)).alias("persons"),
    )
