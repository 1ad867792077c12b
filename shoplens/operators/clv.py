"""Customer lifetime value tables and the reports read straight off them.

Two definitions are kept because they answer different questions:

* :func:`clv_all_orders` counts every order of a known customer, whatever its
  status; revenue comes from the item lines of those orders.
* :func:`clv_delivered` counts only delivered orders that have item lines.

Both aggregate item lines to orders first, attach orders to customers with a
semi join and then group once by customer, so the semi join and the final
aggregation share one partitioning on the customer key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.clv_math import (
    GROSS_MARGIN,
    LIFESPAN_YEARS,
    active_years,
    avg_order_value,
    lifetime_value,
    purchase_frequency,
)
from shoplens.functions.times import active_days
from shoplens.operators.orders import known_customers, order_heads, order_totals

CLV_COLUMNS = [
    "customer_id",
    "total_revenue",
    "order_count",
    "avg_order_value",
    "active_years",
    "purchase_frequency_per_year",
    "clv",
]
NUMERIC_CLV_COLUMNS = CLV_COLUMNS[1:]


def customer_partials(order_rows: DataFrame, key: str = "customer_id") -> DataFrame:
    """Per ``key``: revenue (decimal), order count, first and last purchase time, and whether any order has items.

    ``order_rows`` has one row per order with ``purchase_ts``, ``revenue``
    (decimal, null when the order has no items) and ``has_items``.  Every
    aggregate is decomposable, so each task pre-aggregates its rows and a
    customer holding a third of all orders still sends one row per task.
    """
    return order_rows.groupBy(key).agg(
        F.sum("revenue").alias("_revenue"),
        F.count(F.lit(1)).alias("order_count"),
        F.min("purchase_ts").alias("_first"),
        F.max("purchase_ts").alias("_last"),
        F.max("has_items").alias("_has_items"),
    )


def finish_metrics(
    partials: DataFrame,
    key: str,
    extra: tuple[str, ...] = (),
    lifespan_years: float = LIFESPAN_YEARS,
    gross_margin: float = GROSS_MARGIN,
) -> DataFrame:
    """Turns per-key partials into the CLV columns; keys without an order that has items are left out."""
    total = F.coalesce(F.col("_revenue"), F.lit(0)).cast("double")
    aov = avg_order_value(total, "order_count")
    years = active_years(active_days("_first", "_last"))
    freq = purchase_frequency("order_count", years)
    return partials.where("_has_items").select(
        key,
        *extra,
        total.alias("total_revenue"),
        "order_count",
        aov.alias("avg_order_value"),
        years.alias("active_years"),
        freq.alias("purchase_frequency_per_year"),
        lifetime_value(aov, freq, lifespan_years, gross_margin).alias("clv"),
    )


def _orders_with_totals(orders: DataFrame, items: DataFrame, how: str) -> DataFrame:
    totals = order_totals(items).select("order_id", "revenue")
    return order_heads(orders).join(totals, "order_id", how).withColumn("has_items", F.col("revenue").isNotNull())


def clv_all_orders(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    lifespan_years: float = LIFESPAN_YEARS,
    gross_margin: float = GROSS_MARGIN,
) -> DataFrame:
    """CLV per known customer over orders of any status.

    ``order_count`` counts every order, with or without items; the active span
    runs over every order's purchase time.  Customers need at least one order
    with an item line.  Orders are reduced to one row per customer before the
    semi join with the customer table, so the join never sees a hot customer's
    orders one by one.
    """
    partials = customer_partials(_orders_with_totals(orders, items, "left"))
    return finish_metrics(known_customers(partials, customers), "customer_id", (), lifespan_years, gross_margin)


def clv_delivered(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    lifespan_years: float = LIFESPAN_YEARS,
    gross_margin: float = GROSS_MARGIN,
) -> DataFrame:
    """CLV per known customer over delivered orders that have item lines only."""
    delivered = order_heads(orders).where("delivered")
    totals = order_totals(items).select("order_id", "revenue")
    rows = delivered.join(totals, "order_id").withColumn("has_items", F.lit(True))
    partials = customer_partials(rows)
    return finish_metrics(known_customers(partials, customers), "customer_id", (), lifespan_years, gross_margin)


def customer_rows(customers: DataFrame) -> DataFrame:
    """One row per customer_id (rows of one customer_id are copies of each other)."""
    return customers.dropDuplicates(["customer_id"])


def person_partials(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """:func:`customer_partials` per person (``customer_unique_id``), merging every customer id the person holds.

    Orders are first reduced to per-customer partials; those are mapped to
    persons and combined, so the customer-to-person join runs on one row per
    customer.
    """
    people = customer_rows(customers).select("customer_id", "customer_unique_id")
    per_customer = customer_partials(_orders_with_totals(orders, items, "left")).join(people, "customer_id")
    return per_customer.groupBy("customer_unique_id").agg(
        F.sum("_revenue").alias("_revenue"),
        F.sum("order_count").alias("order_count"),
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
        F.max("_has_items").alias("_has_items"),
        F.count(F.lit(1)).alias("customer_ids"),
    )


def clv_by_person(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    lifespan_years: float = LIFESPAN_YEARS,
    gross_margin: float = GROSS_MARGIN,
) -> DataFrame:
    """CLV per person, over the orders of every customer id the person holds."""
    per_person = person_partials(orders, items, customers)
    metrics = finish_metrics(per_person, "customer_unique_id", ("customer_ids",), lifespan_years, gross_margin)
    return metrics.select("customer_unique_id", "customer_ids", *NUMERIC_CLV_COLUMNS)


def average_clv(clv: DataFrame) -> DataFrame:
    """Mean of the non-null CLV values and how many there are (one row)."""
    return clv.agg(F.avg("clv").alias("avg_clv"), F.count("clv").alias("customer_count"))


def top_customers(clv: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest CLV values, nulls last, ties by customer_id; ranked from 1.

    Planned as a top-k (``TakeOrderedAndProject``): no full sort of the table.
    """
    order = [F.col("clv").desc_nulls_last(), F.col("customer_id").asc()]
    head = clv.select("customer_id", "clv").orderBy(*order).limit(k)
    return head.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "customer_id", "clv")


def clv_by_state(clv: DataFrame, customers: DataFrame, by: str = "customer_state") -> DataFrame:
    """Mean CLV per state as written, null states left out, ranked highest first.

    The per-state result is small (one row per state), so the final ranking
    window runs over that small result only.
    """
    states = customer_rows(customers).select("customer_id", by).where(F.col(by).isNotNull())
    per_state = (
        clv.select("customer_id", "clv")
        .join(states, "customer_id")
        .groupBy(by)
        .agg(F.avg("clv").alias("avg_clv"), F.count(F.lit(1)).alias("customer_count"))
    )
    rank = F.row_number().over(Window.orderBy(F.col("avg_clv").desc_nulls_last(), F.col(by).asc()))
    return per_state.select(by, "avg_clv", "customer_count", rank.cast("int").alias("rank"))
