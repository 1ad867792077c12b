"""Approximate jobs against their exact versions, and scoring jobs against the fitted models."""

import pytest
from pyspark.sql import functions as F

from shoplens.plans import clv_reports, model_jobs, order_reports


@pytest.fixture(scope="module")
def sf01(data_root):
    return f"{data_root}/sf0.01"


def test_approx_funnel_is_within_two_percent(spark, sf01):
    exact = order_reports.order_funnel(spark, sf01).first()
    approx = order_reports.funnel_counts_approx(spark, sf01).first()
    for c in ("total_customers", "total_orders", "delivered_orders"):
        assert abs(approx[c] - exact[c]) <= 0.02 * exact[c]
    assert approx.order_rate == pytest.approx(approx.total_orders / approx.total_customers * 100)
    assert approx.delivery_rate == pytest.approx(approx.delivered_orders / approx.total_orders * 100)


def test_approx_segments_differ_only_between_exact_and_approx_cuts(spark, sf01):
    exact = {r.probability: r.cut for r in clv_reports.clv_quantiles(spark, sf01).collect()}
    approx = {r.probability: r.cut for r in clv_reports.clv_quantiles_approx(spark, sf01).collect()}
    a = clv_reports.clv_segments(spark, sf01).select("customer_id", "clv", F.col("clv_segment").alias("e"))
    b = clv_reports.clv_segments_approx(spark, sf01).select("customer_id", F.col("clv_segment").alias("a"))
    differing = a.join(b, "customer_id").where(F.col("e") != F.col("a")).collect()
    for r in differing:
        near = [
            min(exact[p], approx[p]) <= r.clv <= max(exact[p], approx[p]) for p in (0.33, 0.66)
        ]
        assert any(near)
    assert a.count() == b.count()


def test_segment_scoring_agrees_with_segments(spark, sf01):
    scored = model_jobs.segment_scoring(spark, sf01)
    agree = scored.agg(F.avg((F.col("clv_segment") == F.col("predicted_segment")).cast("double"))).first()[0]
    assert agree >= 0.85
    assert {r.predicted_segment for r in scored.select("predicted_segment").distinct().collect()} <= {
        "Low CLV", "Medium CLV", "High CLV"
    }


def test_model_scoring_reproduces_the_regression_predictions(spark, sf01):
    scored = model_jobs.clv_model_scoring(spark, sf01).select("customer_id", F.col("predicted_clv").alias("s"))
    tested = model_jobs.clv_regression(spark, sf01)
    joined = tested.join(scored, "customer_id")
    assert joined.count() == tested.count()
    assert joined.where(F.abs(F.col("predicted_clv") - F.col("s")) > 1e-6 * F.abs(F.col("s")) + 1e-6).count() == 0
