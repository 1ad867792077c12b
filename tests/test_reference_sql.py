"""Each job against its reference SQL run by DuckDB over the same Parquet exports."""

import math
import os

import duckdb
import pytest

from shoplens.plans import clv_reports, order_reports, storage_jobs, stream_jobs
from shoplens.plans import reference_sql as ref

TABLES = ["shop_orders", "order_items", "customers", "order_payments", "order_reviews", "products", "sellers", "category_names", "order_feed"]

CASES = {
    "clv_all_orders": (clv_reports.clv_all_orders, ref.CLV_ALL_ORDERS_SQL),
    "average_clv": (clv_reports.average_clv, ref.AVERAGE_CLV_SQL),
    "top_customers_by_clv": (clv_reports.top_customers_by_clv, ref.TOP_CUSTOMERS_BY_CLV_SQL),
    "clv_segments": (clv_reports.clv_segments, ref.CLV_SEGMENTS_SQL),
    "clv_quantiles": (clv_reports.clv_quantiles, ref.CLV_QUANTILES_SQL),
    "segment_counts": (clv_reports.segment_counts, ref.SEGMENT_COUNTS_SQL),
    "segment_summary": (clv_reports.segment_summary, ref.SEGMENT_SUMMARY_SQL),
    "clv_with_customers": (clv_reports.clv_with_customers, ref.CLV_WITH_CUSTOMERS_SQL),
    "segment_state_counts": (clv_reports.segment_state_counts, ref.SEGMENT_STATE_COUNTS_SQL),
    "clv_by_person": (clv_reports.clv_by_person, ref.CLV_BY_PERSON_SQL),
    "clv_by_state": (clv_reports.clv_by_state, ref.CLV_BY_STATE_SQL),
    "clv_histogram": (clv_reports.clv_histogram, ref.CLV_HISTOGRAM_SQL),
    "clv_density": (clv_reports.clv_density, ref.CLV_DENSITY_SQL),
    "clv_box_stats": (clv_reports.clv_box_stats, ref.CLV_BOX_STATS_SQL),
    "clv_outliers": (clv_reports.clv_outliers, ref.CLV_OUTLIERS_SQL),
    "segment_box_stats": (clv_reports.segment_box_stats, ref.SEGMENT_BOX_STATS_SQL),
    "correlation_matrix": (clv_reports.correlation_matrix, ref.CORRELATION_MATRIX_SQL),
    "clv_drivers": (clv_reports.clv_drivers, ref.CLV_DRIVERS_SQL),
    "review_score_by_segment": (clv_reports.review_score_by_segment, ref.REVIEW_SCORE_BY_SEGMENT_SQL),
    "clv_delivered": (storage_jobs.clv_delivered, ref.CLV_DELIVERED_SQL),
    "clv_delivered_by_state": (storage_jobs.clv_delivered_by_state, ref.CLV_DELIVERED_BY_STATE_SQL),
    "delivered_clv_segments": (storage_jobs.delivered_clv_segments, ref.DELIVERED_CLV_SEGMENTS_SQL),
    "clean_tables": (storage_jobs.clean_tables, ref.CLEAN_TABLES_SQL),
    "order_validation": (storage_jobs.order_validation, ref.ORDER_VALIDATION_SQL),
    "order_revenue": (order_reports.order_revenue, ref.ORDER_REVENUE_SQL),
    "orders_with_revenue": (order_reports.orders_with_revenue, ref.ORDERS_WITH_REVENUE_SQL),
    "customer_revenue": (order_reports.customer_revenue, ref.CUSTOMER_REVENUE_SQL),
    "order_count_per_customer": (order_reports.order_count_per_customer, ref.ORDER_COUNT_PER_CUSTOMER_SQL),
    "delivered_order_count": (order_reports.delivered_order_count, ref.DELIVERED_ORDER_COUNT_SQL),
    "purchase_span": (order_reports.purchase_span, ref.PURCHASE_SPAN_SQL),
    "delivered_orders": (order_reports.delivered_orders, ref.DELIVERED_ORDERS_SQL),
    "valid_status_orders": (order_reports.valid_status_orders, ref.VALID_STATUS_ORDERS_SQL),
    "distinct_order_items": (order_reports.distinct_order_items, ref.DISTINCT_ORDER_ITEMS_SQL),
    "order_lines": (order_reports.order_lines, ref.ORDER_LINES_SQL),
    "delivered_order_lines": (order_reports.delivered_order_lines, ref.DELIVERED_ORDER_LINES_SQL),
    "preview_delivered_lines": (order_reports.preview_delivered_lines, ref.PREVIEW_DELIVERED_LINES_SQL),
    "order_funnel": (order_reports.order_funnel, ref.ORDER_FUNNEL_SQL),
    "order_funnel_by_state": (order_reports.order_funnel_by_state, ref.ORDER_FUNNEL_BY_STATE_SQL),
    "monthly_orders_revenue": (order_reports.monthly_orders_revenue, ref.MONTHLY_ORDERS_REVENUE_SQL),
    "daily_revenue": (order_reports.daily_revenue, ref.DAILY_REVENUE_SQL),
    "payment_type_summary": (order_reports.payment_type_summary, ref.PAYMENT_TYPE_SUMMARY_SQL),
    "customer_rfm": (order_reports.customer_rfm, ref.CUSTOMER_RFM_SQL),
    "cohort_retention": (order_reports.cohort_retention, ref.COHORT_RETENTION_SQL),
    "category_revenue": (order_reports.category_revenue, ref.CATEGORY_REVENUE_SQL),
    "seller_revenue_ranking": (order_reports.seller_revenue_ranking, ref.SELLER_REVENUE_RANKING_SQL),
    "payment_reconciliation": (order_reports.payment_reconciliation, ref.PAYMENT_RECONCILIATION_SQL),
    "delivery_delay_by_state": (order_reports.delivery_delay_by_state, ref.DELIVERY_DELAY_BY_STATE_SQL),
    "orders_typed": (order_reports.orders_typed, ref.ORDERS_TYPED_SQL),
    "order_null_counts": (order_reports.order_null_counts, ref.ORDER_NULL_COUNTS_SQL),
    "table_profile": (order_reports.table_profile, ref.TABLE_PROFILE_SQL),
    "cohort_lifetime_value": (order_reports.cohort_lifetime_value, ref.COHORT_LIFETIME_VALUE_SQL),
    "order_stage_funnel": (order_reports.order_stage_funnel, ref.ORDER_STAGE_FUNNEL_SQL),
    "order_status_by_day": (order_reports.order_status_by_day, ref.ORDER_STATUS_BY_DAY_SQL),
    "products_bought_together": (order_reports.products_bought_together, ref.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "dangling_keys": (order_reports.dangling_keys, ref.DANGLING_KEYS_SQL),
    "numeric_column_profile": (order_reports.numeric_column_profile, ref.NUMERIC_COLUMN_PROFILE_SQL),
    "strict_order_load": (storage_jobs.strict_order_load, ref.STRICT_ORDER_LOAD_SQL),
    "segment_migration": (order_reports.segment_migration, ref.SEGMENT_MIGRATION_SQL),
    "dashboard_cube": (order_reports.dashboard_cube, ref.DASHBOARD_CUBE_SQL),
    "seller_scorecard": (order_reports.seller_scorecard, ref.SELLER_SCORECARD_SQL),
    "complaint_words": (order_reports.complaint_words, ref.COMPLAINT_WORDS_SQL),
    "order_funnel_stream": (stream_jobs.order_funnel_stream, ref.ORDER_FUNNEL_SQL),
    "daily_revenue_stream": (stream_jobs.daily_revenue_stream, ref.DAILY_REVENUE_SQL),
    "clv_stream": (stream_jobs.clv_stream, ref.CLV_ALL_ORDERS_SQL),
    "order_dedup_stream": (stream_jobs.order_dedup_stream, ref.ORDER_DEDUP_SQL),
}


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    """Sort key that is stable under last-digit float differences."""
    return tuple(
        (x is None, str(type(x)), float(f"{x:.6g}") if isinstance(x, float) else (x if x is not None else 0)) for x in row
    )


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return a == pytest.approx(b, rel=1e-9, abs=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def _folders(data_root):
    out = [os.path.join(data_root, "sf0.001")]
    odd = os.path.join(data_root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.fixture(scope="module")
def duck(data_root):
    cons = {}
    for folder in _folders(data_root):
        con = duckdb.connect()
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
        cons[folder] = con
    return cons


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, duck, name):
    job, sql = CASES[name]
    for folder, con in duck.items():
        df = job(spark, folder)
        got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)
        rel = con.sql(sql)
        exp = sorted((tuple(_norm(x) for x in r) for r in rel.fetchall()), key=_key)
        assert list(df.columns) == list(rel.columns)
        assert len(got) == len(exp), folder
        bad = [(g, e) for g, e in zip(got, exp) if not _same(g, e)]
        assert not bad, (folder, bad[:3])
