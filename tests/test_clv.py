import pytest
from pyspark.sql import functions as F

from shoplens.operators import clv as clv_ops
from shoplens.operators import distributions, funnel, orders as order_ops, segments

from tests.fixtures import edge_tables


@pytest.fixture(scope="module")
def edge(spark):
    return edge_tables(spark)


def _by_id(df, key="customer_id"):
    return {r[key]: r.asDict() for r in df.collect()}


def test_all_orders_clv_on_edge_cases(edge):
    clv = _by_id(clv_ops.clv_all_orders(edge["orders"], edge["items"], edge["customers"]))
    # c5 has no items, c6 no orders, c9 is unknown; repeated rows and lines count once.
    assert set(clv) == {"c1", "c2", "c3", "c4", "c7"}
    expected = {"c1": (300.0, 3, 365), "c2": (60.0, 2, 1), "c3": (80.0, 2, 72), "c4": (10.0, 1, 1), "c7": (0.0, 1, 1)}
    for cid, (revenue, orders, days) in expected.items():
        row = clv[cid]
        assert row["total_revenue"] == revenue
        assert row["order_count"] == orders
        assert row["active_years"] == days / 365
        assert row["clv"] == pytest.approx(1.8 * revenue / (days / 365))


def test_delivered_clv_on_edge_cases(edge):
    clv = _by_id(clv_ops.clv_delivered(edge["orders"], edge["items"], edge["customers"]))
    assert set(clv) == {"c1", "c2", "c3", "c4", "c7"}
    assert clv["c2"]["total_revenue"] == 20.0 and clv["c2"]["order_count"] == 1
    assert clv["c3"]["clv"] == pytest.approx(80 * 1.8 * 365)
    assert clv["c1"]["order_count"] == 2


def test_funnel_counts_distinct_keys_and_exact_status(edge):
    row = funnel.order_funnel(edge["orders"], edge["customers"]).first()
    assert (row.total_customers, row.total_orders, row.delivered_orders) == (7, 11, 7)
    assert row.order_rate == pytest.approx(11 / 7 * 100)
    assert row.delivery_rate == pytest.approx(7 / 11 * 100)


def test_funnel_rates_are_null_on_empty_tables(spark, edge):
    empty = funnel.order_funnel(edge["orders"].limit(0), edge["customers"].limit(0)).first()
    assert empty.total_orders == 0 and empty.order_rate is None and empty.delivery_rate is None


def test_segments_put_cut_values_in_the_lower_band_and_null_in_high(spark):
    clv = spark.createDataFrame([("a", 5.0), ("b", 5.0), ("c", 5.0), ("d", 5.0), ("e", None)], "customer_id string, clv double")
    seg = _by_id(segments.clv_segments(clv))
    assert [seg[k]["clv_segment"] for k in "abcde"] == ["Low CLV"] * 4 + ["High CLV"]


def test_histogram_keeps_empty_bins_and_counts_every_value(spark):
    clv = spark.createDataFrame([(str(i), float(v)) for i, v in enumerate([0, 0, 1, 10, 10, 10, 50])], "customer_id string, clv double")
    hist = distributions.clv_histogram(clv, bins=5).orderBy("bin").collect()
    assert [r.customer_count for r in hist] == [3, 3, 0, 0, 1]
    assert hist[0].bin_start == 0.0 and hist[-1].bin_end == 50.0


def test_box_stats_match_numpy_definitions(spark):
    import numpy as np

    values = [0.0, 540.0, 720.0, 6570.0, 39420.0]
    clv = spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], "customer_id string, clv double")
    box = distributions.clv_box_stats(clv).first()
    q1, med, q3 = np.quantile(values, [0.25, 0.5, 0.75])
    assert (box.q1, box.median, box.q3) == (q1, med, q3)
    assert box.lower_whisker == 0.0 and box.upper_whisker == 6570.0 and box.outlier_count == 1
    out = distributions.clv_outliers(clv).collect()
    assert [(r.clv, r.side) for r in out] == [(39420.0, "high")]


def test_preview_numbers_rows_in_the_stated_order(edge):
    lines = order_ops.order_lines(edge["orders"], edge["items"], edge["customers"])
    prev = order_ops.preview_lines(lines, 3).collect()
    assert [r.position for r in prev] == [1, 2, 3]
    assert [r.order_id for r in prev] == ["o1", "o1", "o1"]


def test_clv_plan_has_no_python_and_prunes_columns(sf001, spark):
    from shoplens.plans.inputs import Exports

    ex = Exports(spark, sf001)
    plan = clv_ops.clv_all_orders(ex.orders, ex.items, ex.customers)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "freight_value" not in plan and "product_id" not in plan
