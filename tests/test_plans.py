"""Physical-plan properties of the batch jobs: native expressions only, no unbounded cross products."""

import pytest

from shoplens.operators.dashboard import first_in_cells
from shoplens.plans import clv_reports, order_reports

JOBS = {
    **{n: getattr(clv_reports, n) for n in (
        "average_clv", "top_customers_by_clv", "clv_segments", "clv_quantiles", "segment_summary", "clv_by_person",
        "clv_by_state", "clv_histogram", "clv_density", "clv_box_stats", "clv_outliers", "segment_box_stats",
        "correlation_matrix", "clv_drivers", "review_score_by_segment", "segment_state_counts",
    )},
    **{n: getattr(order_reports, n) for n in (
        "order_revenue", "orders_with_revenue", "customer_revenue", "order_count_per_customer", "delivered_order_count",
        "purchase_span", "order_lines", "preview_delivered_lines", "order_funnel", "order_funnel_by_state",
        "monthly_orders_revenue", "daily_revenue", "category_revenue", "seller_revenue_ranking",
        "payment_reconciliation", "delivery_delay_by_state", "orders_typed", "order_null_counts", "customer_rfm",
        "cohort_retention", "payment_type_summary",
    )},
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_batch_job_plan_is_native(spark, sf001, name):
    plan = _plan(JOBS[name](spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan
    assert "CartesianProduct" not in plan


def test_heavy_hitters_use_a_built_in_sketch(spark, sf001):
    plan = _plan(order_reports.top_sellers_approx(spark, sf001))
    assert "Python" not in plan and "MapIn" not in plan


def test_scans_read_only_needed_columns(spark, sf001):
    df = order_reports.order_revenue(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "product_id" not in plan and "seller_id" not in plan and "shipping_limit_date" not in plan


def test_counting_distinct_keys_of_a_cube_shuffles_no_copies_of_its_columns(spark):
    rows = spark.createDataFrame([("a", "2018-01", "SP", "toys")], "id string, month string, customer_state string, category string")
    plan = _plan(rows.withColumn("first", first_in_cells("id")))
    assert plan.count("Exchange") == 1 and "struct(" not in plan


def test_dashboard_shuffles_packed_ids(spark, sf001):
    assert "unhex(customer_unique_id" in _plan(order_reports.dashboard_cube(spark, sf001))
