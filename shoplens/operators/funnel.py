"""The customer-to-order-to-delivery funnel.

Counts come from the unjoined tables.  Distinct counts are written as a group
by the key followed by a count, so each key is pre-aggregated map-side and a
hot key never reaches one task whole; the two one-row results are joined.
The first rate is orders per customer, so it can exceed 100%.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.numbers import percent
from shoplens.operators.clv import customer_rows
from shoplens.operators.orders import is_delivered
from shoplens.sources.checkpoints import materialize

FUNNEL_COLUMNS = ["total_customers", "total_orders", "delivered_orders", "order_rate", "delivery_rate"]


def order_flags(orders: DataFrame) -> DataFrame:
    """One row per order_id with ``delivered``: any of its rows has the status ``delivered`` exactly."""
    return orders.groupBy("order_id").agg(F.max(is_delivered()).alias("delivered"))


def funnel_counts(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Exact distinct counts of customers, orders and delivered orders (one row)."""
    cust = customers.select("customer_id").distinct().agg(F.count(F.lit(1)).alias("total_customers"))
    ords = order_flags(orders).agg(
        F.count(F.lit(1)).alias("total_orders"), F.count_if("delivered").alias("delivered_orders")
    )
    return F.broadcast(cust).crossJoin(ords)


def conversion_rates(counts: DataFrame) -> DataFrame:
    """Adds ``order_rate`` (orders per customer) and ``delivery_rate`` (delivered per order), in percent."""
    return counts.select(
        "total_customers",
        "total_orders",
        "delivered_orders",
        percent("total_orders", "total_customers").alias("order_rate"),
        percent("delivered_orders", "total_orders").alias("delivery_rate"),
    )


def order_funnel(orders: DataFrame, customers: DataFrame) -> DataFrame:
    return conversion_rates(funnel_counts(orders, customers))


def order_funnel_approx(orders: DataFrame, customers: DataFrame, lg_k: int = 15) -> DataFrame:
    """The funnel with HyperLogLog distinct counts: one pass per table, no shuffle of keys.

    ``2**lg_k`` registers give a standard error of 0.6% at most, so a 2% miss is
    over three standard errors away.
    """

    def distinct(column: Column) -> Column:
        return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k)), F.lit(0))

    cust = customers.agg(distinct(F.col("customer_id")).alias("total_customers"))
    ords = orders.agg(
        distinct(F.col("order_id")).alias("total_orders"),
        distinct(F.when(is_delivered(), F.col("order_id"))).alias("delivered_orders"),
    )
    return conversion_rates(F.broadcast(cust).crossJoin(ords))


def order_funnel_by_state(orders: DataFrame, customers: DataFrame, by: str = "customer_state") -> DataFrame:
    """The funnel per customer state as written; null states and unknown customers are left out."""
    # Written out first, so that Spark can split a customer with very many orders in the join.
    states = materialize(customer_rows(customers).select("customer_id", by).where(F.col(by).isNotNull()))
    cust = states.groupBy(by).agg(F.count(F.lit(1)).alias("customers"))
    flags = order_flags(orders)
    pairs = orders.select("order_id", "customer_id").distinct().join(flags, "order_id")
    per_state_orders = (
        pairs.join(states, "customer_id")
        .groupBy(by, "order_id")
        .agg(F.max("delivered").alias("delivered"))
        .groupBy(by)
        .agg(F.count(F.lit(1)).alias("orders"), F.count_if("delivered").alias("delivered"))
    )
    joined = cust.join(per_state_orders, by, "left").select(
        by,
        "customers",
        F.coalesce("orders", F.lit(0)).alias("orders"),
        F.coalesce("delivered", F.lit(0)).alias("delivered"),
    )
    return joined.select(
        by,
        "customers",
        "orders",
        "delivered",
        percent("orders", "customers").alias("order_rate"),
        percent("delivered", "orders").alias("delivery_rate"),
    )
