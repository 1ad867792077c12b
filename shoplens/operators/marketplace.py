"""Marketplace reports beyond CLV: time series, categories, sellers, payments, reviews, delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.money import money_sum
from shoplens.functions.times import active_days, parse_time
from shoplens.operators.clv import customer_rows
from shoplens.operators.orders import is_delivered, order_totals
from shoplens.operators.ranking import ordered_positions


def order_days(orders: DataFrame) -> DataFrame:
    """Per order_id: earliest usable purchase time and the delivered flag; undated orders dropped."""
    return (
        orders.select("order_id", parse_time("order_purchase_timestamp").alias("ts"), is_delivered().alias("delivered"))
        .groupBy("order_id")
        .agg(F.min("ts").alias("ts"), F.max("delivered").alias("delivered"))
        .where(F.col("ts").isNotNull())
    )


def monthly_orders_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders, delivered orders and item revenue per purchase month (first day of the month)."""
    per_order = order_days(orders).join(order_totals(items).select("order_id", "revenue"), "order_id", "left")
    return (
        per_order.groupBy(F.trunc(F.to_date("ts"), "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if("delivered").alias("delivered"),
            F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("revenue"),
        )
    )


def daily_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders, item lines and item revenue per purchase day."""
    per_order = order_days(orders).join(order_totals(items), "order_id", "left")
    return per_order.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("item_count"), F.lit(0)).alias("items"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("revenue"),
    )


def category_revenue(items: DataFrame, products: DataFrame, category_names: DataFrame) -> DataFrame:
    """Revenue, freight, item lines and orders per product category, in English where translated.

    Lines are summed per (product, order) before the product lookup and per
    (category, order) after it, so the distinct order count is a plain count
    and a hot product or category is pre-aggregated in every task.
    """
    cats = products.select("product_id", "product_category_name").join(category_names, "product_category_name", "left")
    cats = cats.select("product_id", F.coalesce("product_category_name_english", "product_category_name").alias("category"))
    lines = items.dropDuplicates().groupBy("product_id", "order_id").agg(
        money_sum("price").alias("_rev"), money_sum("freight_value").alias("_fr"), F.count(F.lit(1)).alias("_n")
    )
    per_order = (
        lines.join(cats, "product_id")
        .groupBy("category", "order_id")
        .agg(F.sum("_rev").alias("_rev"), F.sum("_fr").alias("_fr"), F.sum("_n").alias("_n"))
    )
    per_cat = per_order.groupBy("category").agg(
        F.coalesce(F.sum("_rev"), F.lit(0)).cast("double").alias("revenue"),
        F.coalesce(F.sum("_fr"), F.lit(0)).cast("double").alias("freight"),
        F.sum("_n").alias("items"),
        F.count(F.lit(1)).alias("orders"),
    )
    rank = F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col("category").asc_nulls_last()))
    return per_cat.select("category", "revenue", "freight", "items", "orders", rank.cast("int").alias("rank"))


def seller_revenue_ranking(items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Revenue, item lines, orders and revenue share per seller, ranked by revenue.

    Aggregated per (seller, order) first so a seller holding a large share of
    lines is pre-aggregated in every task; the ranking is a distributed sort.
    """
    per_order = items.dropDuplicates().groupBy("seller_id", "order_id").agg(
        money_sum("price").alias("_rev"), F.count(F.lit(1)).alias("_n")
    )
    per_seller = per_order.groupBy("seller_id").agg(
        F.coalesce(F.sum("_rev"), F.lit(0)).alias("_rev"), F.sum("_n").alias("items"), F.count(F.lit(1)).alias("orders")
    )
    total = per_seller.agg(F.sum("_rev").alias("_total"))
    states = sellers.select("seller_id", "seller_state")
    ranked = per_seller.crossJoin(F.broadcast(total)).join(states, "seller_id", "left").select(
        "seller_id",
        "seller_state",
        F.col("_rev").cast("double").alias("revenue"),
        "items",
        "orders",
        F.try_divide(F.col("_rev").cast("double"), F.col("_total").cast("double")).alias("share"),
    )
    placed = ordered_positions(ranked, [F.col("revenue").desc(), F.col("seller_id").asc()], "rank")
    return placed.withColumn("rank", F.col("rank").cast("int"))


def payment_reconciliation(items: DataFrame, payments: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Per order: payments against item prices plus freight, with a status.

    Both sides are reduced to one row per order before a full outer join.
    Money is compared exactly as decimals.
    """
    paid = payments.dropDuplicates().groupBy("order_id").agg(
        F.coalesce(money_sum("payment_value"), F.lit(0)).alias("_paid"), F.count(F.lit(1)).alias("payments")
    )
    billed = items.dropDuplicates().groupBy("order_id").agg(
        (F.coalesce(money_sum("price"), F.lit(0)) + F.coalesce(money_sum("freight_value"), F.lit(0))).alias("_billed"),
        F.count(F.lit(1)).alias("_lines"),
    )
    joined = paid.join(billed, "order_id", "full")
    p = F.coalesce("_paid", F.lit(0))
    b = F.coalesce("_billed", F.lit(0))
    diff = p - b
    status = (
        F.when(F.col("_lines").isNull(), F.lit("no_items"))
        .when(F.col("payments").isNull(), F.lit("no_payment"))
        .when(F.abs(diff) <= F.lit(tolerance).cast("decimal(10,6)"), F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return joined.select(
        "order_id",
        p.cast("double").alias("paid"),
        b.cast("double").alias("billed"),
        diff.cast("double").alias("difference"),
        F.coalesce("payments", F.lit(0)).alias("payments"),
        status.alias("status"),
    )


def payment_type_summary(payments: DataFrame) -> DataFrame:
    """Per payment type: payment rows, orders, total value, mean installments and share of all value.

    Payments are identified by ``(order_id, payment_sequential)``; repeats are
    copies and count once.  Orders are counted after a per-(type, order)
    aggregation, so a dominant type is pre-aggregated in every task.
    """
    lines = payments.dropDuplicates(["order_id", "payment_sequential"])
    per_order = lines.groupBy("payment_type", "order_id").agg(
        F.count(F.lit(1)).alias("_n"), money_sum("payment_value").alias("_v"), F.sum("payment_installments").alias("_i")
    )
    per_type = per_order.groupBy("payment_type").agg(
        F.sum("_n").alias("payments"),
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("_v"), F.lit(0)).alias("_value"),
        F.sum("_i").alias("_inst"),
    )
    total = per_type.agg(F.sum("_value").alias("_total"))
    return per_type.crossJoin(F.broadcast(total)).select(
        "payment_type",
        "payments",
        "orders",
        F.col("_value").cast("double").alias("total_value"),
        (F.col("_inst") / F.col("payments")).alias("avg_installments"),
        F.try_divide(F.col("_value").cast("double"), F.col("_total").cast("double")).alias("value_share"),
    )


def review_score_by_segment(orders: DataFrame, reviews: DataFrame, segmented: DataFrame) -> DataFrame:
    """Review count, mean score and share of scores 1-2 per CLV segment.

    Reviews are summed per customer before the segment lookup, so a customer
    with very many reviews is one row by then.
    """
    pairs = orders.select("order_id", "customer_id").distinct()
    scored = reviews.where(F.col("review_score").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("review_score").alias("_sum"),
        F.count_if(F.col("review_score") <= 2).alias("_low"),
    )
    per_customer = scored.join(pairs, "order_id").groupBy("customer_id").agg(
        F.sum("_n").alias("_n"), F.sum("_sum").alias("_sum"), F.sum("_low").alias("_low")
    )
    rows = per_customer.join(segmented.select("customer_id", "clv_segment"), "customer_id")
    return rows.groupBy("clv_segment").agg(
        F.sum("_n").alias("reviews"),
        (F.sum("_sum") / F.sum("_n")).alias("avg_score"),
        (F.sum("_low") / F.sum("_n")).alias("low_share"),
    )


def delivery_delay_by_state(orders: DataFrame, customers: DataFrame, by: str = "customer_state") -> DataFrame:
    """Whole days delivered after the estimate (negative when early) and the late share, per state."""
    delivered = orders.where(F.col("order_status") == "delivered").dropDuplicates()
    timed = delivered.select(
        "customer_id",
        parse_time("order_delivered_customer_date").alias("_d"),
        parse_time("order_estimated_delivery_date").alias("_e"),
    ).where(F.col("_d").isNotNull() & F.col("_e").isNotNull())
    states = customer_rows(customers).select("customer_id", by).where(F.col(by).isNotNull())
    per_customer = timed.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(active_days("_e", "_d")).alias("_days"),
        F.count_if(F.col("_d") > F.col("_e")).alias("_late"),
    )
    rows = per_customer.join(states, "customer_id")
    return rows.groupBy(by).agg(
        F.sum("_n").alias("orders"),
        (F.sum("_days") / F.sum("_n")).alias("avg_delay_days"),
        (F.sum("_late") / F.sum("_n")).alias("late_share"),
    )


def distinct_items(items: DataFrame) -> DataFrame:
    """Each distinct item row once; lines differing in any column are all kept."""
    return items.dropDuplicates()
