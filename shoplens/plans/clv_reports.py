"""Jobs over the CLV tables: each takes a session and an export folder and returns a DataFrame.

The CLV table is written to the checkpoint folder once per job whenever it is
read more than once (quantile passes, joins back), so its joins run once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import clv as clv_ops
from shoplens.operators import correlation, distributions, marketplace, quantiles, segments
from shoplens.plans.inputs import Exports
from shoplens.sources.checkpoints import materialize
from shoplens.sources.files import csv_export
from shoplens.sources.locations import run_folder


def all_orders_clv_table(spark: SparkSession, data_dir: str, keep: bool = True) -> DataFrame:
    ex = Exports(spark, data_dir)
    df = clv_ops.clv_all_orders(ex.orders, ex.items, ex.customers)
    return materialize(df) if keep else df


def clv_all_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """CLV over orders of any status, written as a CSV export (no segment column)."""
    clv = all_orders_clv_table(spark, data_dir)
    csv_export(clv, run_folder(spark, "clv_all_orders"))
    return clv


def average_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    return clv_ops.average_clv(all_orders_clv_table(spark, data_dir, keep=False))


def top_customers_by_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    return clv_ops.top_customers(all_orders_clv_table(spark, data_dir, keep=False), 5)


def clv_by_person(spark: SparkSession, data_dir: str) -> DataFrame:
    ex = Exports(spark, data_dir)
    return clv_ops.clv_by_person(ex.orders, ex.items, ex.customers)


def clv_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    ex = Exports(spark, data_dir)
    return clv_ops.clv_by_state(all_orders_clv_table(spark, data_dir, keep=False), ex.customers)


def clv_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.clv_segments(all_orders_clv_table(spark, data_dir))


def clv_segments_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.clv_segments_approx(all_orders_clv_table(spark, data_dir))


def clv_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return quantiles.quantile_cuts(all_orders_clv_table(spark, data_dir), "clv", segments.SEGMENT_PROBS)


def clv_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return quantiles.approx_quantile_cuts(all_orders_clv_table(spark, data_dir, keep=False), "clv", segments.SEGMENT_PROBS)


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.segment_counts(clv_segments(spark, data_dir))


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    clv = all_orders_clv_table(spark, data_dir)
    return segments.segment_summary(segments.with_segment(clv))


def clv_with_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    ex = Exports(spark, data_dir)
    return segments.clv_with_customers(clv_segments(spark, data_dir), ex.customers)


def segment_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.segment_state_counts(clv_with_customers(spark, data_dir))


def clv_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.clv_histogram(all_orders_clv_table(spark, data_dir), 50)


def clv_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.clv_density(all_orders_clv_table(spark, data_dir), 200)


def clv_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.clv_box_stats(all_orders_clv_table(spark, data_dir))


def clv_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.clv_outliers(all_orders_clv_table(spark, data_dir))


def segment_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.segment_box_stats(materialize(clv_segments(spark, data_dir)))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    clv = all_orders_clv_table(spark, data_dir, keep=False)
    return correlation.correlation_matrix(clv, clv_ops.NUMERIC_CLV_COLUMNS)


def clv_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    clv = all_orders_clv_table(spark, data_dir, keep=False)
    return correlation.correlation_ranking(clv, "clv", clv_ops.NUMERIC_CLV_COLUMNS)


def review_score_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    ex = Exports(spark, data_dir)
    return marketplace.review_score_by_segment(ex.orders, ex["order_reviews"], clv_segments(spark, data_dir))
