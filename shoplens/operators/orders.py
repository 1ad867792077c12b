"""Order-level building blocks: order heads, item totals and item-level joins.

An *order* is a distinct ``(order_id, customer_id)`` pair of the orders export.
Its purchase time is the earliest usable purchase text among its rows, and it
counts as delivered when any of its rows has the status ``delivered`` exactly.
Item lines are identified by ``(order_id, order_item_id)``; repeated lines with
the same identity are copies of one line and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.money import money_sum
from shoplens.functions.times import active_days, parse_time
from shoplens.functions.clv_math import active_years

DELIVERED = "delivered"
ORDER_COLUMNS = [
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
]
ITEM_COLUMNS = ["order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value"]
CUSTOMER_COLUMNS = ["customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"]


def is_delivered(status: str = "order_status"):
    """Case- and space-sensitive status test; a null status is not delivered."""
    return F.coalesce(F.col(status) == F.lit(DELIVERED), F.lit(False))


def order_heads(orders: DataFrame) -> DataFrame:
    """One row per distinct ``(order_id, customer_id)`` with its purchase time and delivered flag.

    Columns: order_id, customer_id, purchase_ts (earliest usable purchase time,
    null if none) and delivered.  Exact repeats and status updates of the same
    order collapse here, pre-aggregated in every task before the shuffle, so
    even an order id repeated on a third of all rows never reaches one task
    whole.
    """
    return (
        orders.select(
            "order_id",
            "customer_id",
            parse_time("order_purchase_timestamp").alias("purchase_ts"),
            is_delivered().alias("delivered"),
        )
        .groupBy("order_id", "customer_id")
        .agg(F.min("purchase_ts").alias("purchase_ts"), F.max("delivered").alias("delivered"))
    )


def known_customers(orders_like: DataFrame, customers: DataFrame) -> DataFrame:
    """Keeps rows whose customer_id appears in ``customers`` (a semi join, so repeats never multiply).

    The customer ids are de-duplicated first; that aggregation already
    partitions them by customer_id, which the semi join then reuses.
    """
    return orders_like.join(customers.select("customer_id").distinct(), "customer_id", "left_semi")


def item_lines(items: DataFrame, *columns: str) -> DataFrame:
    """Distinct item lines, one per ``(order_id, order_item_id)``, with the requested columns."""
    wanted = ["order_id", "order_item_id", *[c for c in columns if c not in ("order_id", "order_item_id")]]
    return items.select(*wanted).dropDuplicates(["order_id", "order_item_id"])


def order_totals(items: DataFrame) -> DataFrame:
    """Per order_id: exact ``revenue`` (decimal, 0 when every price is null) and ``item_count``.

    Freight is not revenue.  The first aggregation removes repeated lines and the
    second sums per order; both pre-aggregate before their shuffle, so a hot
    order or seller never lands whole in one task.
    """
    return (
        item_lines(items, "price")
        .groupBy("order_id")
        .agg(
            F.coalesce(money_sum("price"), F.lit(0).cast("decimal(28,6)")).alias("revenue"),
            F.count(F.lit(1)).alias("item_count"),
        )
    )


def order_revenue(items: DataFrame) -> DataFrame:
    """Total item price of each order that has items: order_id, order_revenue, item_count."""
    t = order_totals(items)
    return t.select("order_id", F.col("revenue").cast("double").alias("order_revenue"), "item_count")


def orders_with_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Each distinct ``(order_id, customer_id)`` that has item lines, with its item total."""
    pairs = orders.select("order_id", "customer_id").distinct()
    return pairs.join(order_totals(items), "order_id").select(
        "order_id", "customer_id", F.col("revenue").cast("double").alias("order_revenue")
    )


def customer_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Item revenue and number of orders with items per customer, any status."""
    pairs = orders.select("order_id", "customer_id").distinct()
    return (
        pairs.join(order_totals(items), "order_id")
        .groupBy("customer_id")
        .agg(money_sum("revenue").cast("double").alias("total_revenue"), F.count(F.lit(1)).alias("orders_with_items"))
    )


def order_count_per_customer(orders: DataFrame) -> DataFrame:
    """Distinct orders per customer_id, any status, with or without items."""
    return (
        orders.select("customer_id", "order_id")
        .distinct()
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("order_count"))
    )


def purchase_span(orders: DataFrame) -> DataFrame:
    """First and last usable purchase time per customer_id, whole days between, and active years."""
    spans = (
        orders.select("customer_id", parse_time("order_purchase_timestamp").alias("ts"))
        .groupBy("customer_id")
        .agg(F.min("ts").alias("first_purchase"), F.max("ts").alias("last_purchase"))
    )
    days = active_days("first_purchase", "last_purchase")
    return spans.select(
        "customer_id", "first_purchase", "last_purchase", days.alias("active_days"), active_years(days).alias("active_years")
    )


def delivered_orders(orders: DataFrame) -> DataFrame:
    """Rows whose status is exactly ``delivered``; repeats kept, values unchanged."""
    return orders.where(F.col("order_status") == F.lit(DELIVERED))


def valid_status_orders(orders: DataFrame, statuses: tuple[str, ...] = ("delivered", "shipped")) -> DataFrame:
    """Rows whose status is exactly one of ``statuses``; a null status is dropped."""
    return orders.where(F.col("order_status").isin(*statuses))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once; nulls compare equal."""
    return df.dropDuplicates()


def order_lines(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Inner join of orders, items and customers: one 18-column row per matching combination."""
    joined = orders.join(items, "order_id").join(customers, "customer_id")
    return joined.select(*ORDER_COLUMNS, *ITEM_COLUMNS, *CUSTOMER_COLUMNS)


def delivered_order_lines(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """:func:`order_lines` of delivered rows; the status filter runs before the joins."""
    return order_lines(delivered_orders(orders), items, customers)


def delivered_order_count(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct delivered orders that have items, per known customer.

    Same answer as counting distinct order ids in :func:`delivered_order_lines`,
    but with semi joins, so no item-level rows are built.
    """
    pairs = delivered_orders(orders).select("order_id", "customer_id").distinct()
    with_items = pairs.join(items.select("order_id").distinct(), "order_id", "left_semi")
    counts = with_items.groupBy("customer_id").agg(F.count(F.lit(1)).alias("order_count"))
    return known_customers(counts, customers)


PREVIEW_ORDER = [
    "order_id",
    "order_item_id",
    "product_id",
    "seller_id",
    "price",
    "freight_value",
    "shipping_limit_date",
    "customer_id",
]


def preview_lines(lines: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a stated order (ascending, nulls first), numbered from 1.

    A top-k, planned as ``TakeOrderedAndProject``: each task keeps only its own
    first ``n`` rows, and only those are numbered.
    """
    keys = [F.col(c).asc_nulls_first() for c in (order_by or PREVIEW_ORDER)]
    head = lines.orderBy(*keys).limit(n)
    return head.select(
        F.row_number().over(Window.orderBy(*keys)).cast("int").alias("position"),
        "order_id",
        "order_item_id",
        "customer_id",
        "price",
        "freight_value",
    )
