"""Streaming jobs run over the exports of one folder, each with a new state folder.

The exports are read as streams (every file present is one arrival); the
jobs' checkpoints and fact folders live in the state folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.sources.locations import run_folder
from shoplens.streaming import jobs
from shoplens.streaming.feeds import stream_export, with_arrival


def _feeds(spark: SparkSession, data_dir: str, *names: str) -> jobs.Feeds:
    streams = {n: stream_export(spark, data_dir, n) for n in names}
    return jobs.Feeds(streams.get("shop_orders"), streams.get("order_items"), streams.get("customers"))


def order_funnel_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds = _feeds(spark, data_dir, "shop_orders", "customers")
    return jobs.order_funnel_stream(spark, feeds, run_folder(spark, "order_funnel_stream"))


def daily_revenue_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds = _feeds(spark, data_dir, "shop_orders", "order_items")
    return jobs.daily_revenue_stream(spark, feeds, run_folder(spark, "daily_revenue_stream"))


def clv_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds = _feeds(spark, data_dir, "shop_orders", "order_items", "customers")
    return jobs.clv_stream(spark, feeds, run_folder(spark, "clv_stream"))


def order_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.order_dedup_stream(spark, stream_export(spark, data_dir, "shop_orders"), run_folder(spark, "order_dedup_stream"))


def order_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.order_status_upsert(spark, stream_export(spark, data_dir, "shop_orders"), run_folder(spark, "order_status_upsert"))


def late_order_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = with_arrival(stream_export(spark, data_dir, "shop_orders"))
    return jobs.late_order_quarantine(spark, orders, run_folder(spark, "late_order_quarantine"))


def order_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.order_status_stream(spark, stream_export(spark, data_dir, "order_feed"), run_folder(spark, "order_status_stream"))
