"""Jobs over orders, items and customers that do not need the CLV table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import (
    audits,
    baskets,
    cleaning,
    cohorts,
    dashboard,
    funnel,
    marketplace,
    orders as order_ops,
    rfm,
    service,
    stages,
)
from shoplens.operators.heavy_hitters import frequent_values
from shoplens.plans.inputs import Exports

EXPORT_TABLES = [
    "shop_orders", "order_items", "customers", "order_payments", "order_reviews", "products", "sellers", "category_names",
]


def order_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_ops.order_revenue(Exports(spark, data_dir).items)


def orders_with_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    ex = Exports(spark, data_dir)
    return order_ops.orders_with_revenue(ex.orders, ex.items)


def customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    ex = Exports(spark, data_dir)
    return order_ops.customer_revenue(ex.orders, ex.items)


def order_count_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_ops.order_count_per_customer(Exports(spark, data_dir).orders)


def delivered_order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    ex = Exports(spark, data_dir)
    return order_ops.delivered_order_count(ex.orders, ex.items, ex.customers)


def purchase_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_ops.purchase_span(Exports(spark, data_dir).orders)


def delivered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_ops.delivered_orders(Exports(spark, data_dir).orders)


def valid_status_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_ops.valid_status_orders(Exports(spark, data_dir).orders)


def distinct_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return marketplace.distinct_items(Exports(spark, data_dir).items)


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    ex = Exports(spark, data_dir)
    return order_ops.order_lines(ex.orders, ex.items, ex.customers)


def delivered_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    ex = Exports(spark, data_dir)
    return order_ops.delivered_order_lines(ex.orders, ex.items, ex.customers)


def preview_delivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_ops.preview_lines(delivered_order_lines(spark, data_dir), 5)


def order_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    ex = Exports(spark, data_dir)
    return funnel.order_funnel(ex.orders, ex.customers)


def funnel_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    ex = Exports(spark, data_dir)
    return funnel.order_funnel_approx(ex.orders, ex.customers)


def order_funnel_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    ex = Exports(spark, data_dir)
    return funnel.order_funnel_by_state(ex.orders, ex.customers)


def monthly_orders_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    ex = Exports(spark, data_dir)
    return marketplace.monthly_orders_revenue(ex.orders, ex.items)


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, item lines and item revenue per purchase day (the batch view of the daily revenue stream)."""
    ex = Exports(spark, data_dir)
    return marketplace.daily_revenue(ex.orders, ex.items)


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    ex = Exports(spark, data_dir)
    return marketplace.category_revenue(ex.items, ex["products"], ex["category_names"])


def seller_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    ex = Exports(spark, data_dir)
    return marketplace.seller_revenue_ranking(ex.items, ex["sellers"])


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    ex = Exports(spark, data_dir)
    return marketplace.payment_reconciliation(ex.items, ex["order_payments"])


def delivery_delay_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    ex = Exports(spark, data_dir)
    return marketplace.delivery_delay_by_state(ex.orders, ex.customers)


def top_sellers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sellers holding at least 1% of item lines, from one bounded-memory pass."""
    return frequent_values(Exports(spark, data_dir).items, "seller_id", min_share=0.01, name="items")


def orders_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.orders_typed(Exports(spark, data_dir).orders)


def order_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.null_counts(orders_typed(spark, data_dir))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns and column names of the three raw exports, as the files declare them."""
    names = ("shop_orders", "order_items", "customers")
    return cleaning.table_profile({n: spark.read.parquet(f"{data_dir.rstrip('/')}/{n}.parquet") for n in names})


def payment_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return marketplace.payment_type_summary(Exports(spark, data_dir)["order_payments"])


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    ex = Exports(spark, data_dir)
    return rfm.customer_rfm(ex.orders, ex.items, ex.customers)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    ex = Exports(spark, data_dir)
    return rfm.cohort_retention(ex.orders, ex.items, ex.customers)


def cohort_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    ex = Exports(spark, data_dir)
    return cohorts.cohort_lifetime_value(ex.orders, ex.items, ex.customers)


def order_stage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages.order_stage_funnel(Exports(spark, data_dir).orders)


def order_status_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages.order_status_by_day(Exports(spark, data_dir)["order_feed"])


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.products_bought_together(Exports(spark, data_dir).items)


def dangling_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    ex = Exports(spark, data_dir)
    return audits.dangling_keys({name: ex[name] for name in EXPORT_TABLES})


def numeric_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures of every numeric column of the eight exports, with the types that the files declare."""
    return audits.numeric_column_profile({n: spark.read.parquet(f"{data_dir.rstrip('/')}/{n}.parquet") for n in EXPORT_TABLES})


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    ex = Exports(spark, data_dir)
    return cohorts.segment_migration(ex.orders, ex.items, ex.customers)


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    ex = Exports(spark, data_dir)
    return dashboard.dashboard_cube(ex.orders, ex.items, ex.customers, ex["products"], ex["category_names"])


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    ex = Exports(spark, data_dir)
    return service.seller_scorecard(ex.items, ex.orders, ex["order_reviews"])


def complaint_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return service.complaint_words(Exports(spark, data_dir)["order_reviews"])
