"""Customer clusters and revenue forecasts: their laws, and their quality against plain versions."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.operators import baskets, clusters, forecast
from shoplens.operators.clv import clv_by_person, person_partials
from shoplens.operators.rfm import person_orders
from shoplens.plans import model_jobs
from shoplens.plans.inputs import Exports
from tests.fixtures import edge_tables


@pytest.fixture(scope="module")
def exports(spark, data_root):
    return Exports(spark, os.path.join(data_root, "sf0.01"))


def k_means(x, k, rng):
    """The sum of squared distances that one random start ends with."""
    centres = x[rng.choice(len(x), k, replace=False)]
    for _ in range(60):
        near = ((x[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        centres = np.array([x[near == c].mean(axis=0) if (near == c).any() else centres[c] for c in range(k)])
    return ((x[:, None] - centres) ** 2).sum(axis=2).min(axis=1).sum()


def test_clusters_are_as_tight_as_the_best_of_many_starts(spark, exports):
    people = clusters.person_features(person_partials(exports.orders, exports.items, exports.customers))
    found = clusters.assign_clusters(people, clusters.fit_clusters(people)).toPandas()
    x, cluster = found[clusters.FEATURES].to_numpy(), found["cluster"].to_numpy()
    assert len(found) == clv_by_person(exports.orders, exports.items, exports.customers).where("active_years is not null").count()
    assert np.allclose(x.mean(axis=0), 0, atol=1e-9) and np.allclose(x.std(axis=0), 1)
    assert set(cluster) == {1, 2, 3, 4} and found["recency_days"].min() == 0
    revenue = found.groupby("cluster")["total_revenue"].mean()
    assert revenue.is_monotonic_decreasing
    means = np.array([x[cluster == c].mean(axis=0) for c in range(1, 5)])
    distance = ((x[:, None] - means) ** 2).sum(axis=2)
    own = distance[np.arange(len(x)), cluster - 1]
    assert (own > distance.min(axis=1) + 1e-12).mean() <= 0.01
    rng = np.random.default_rng(1)
    assert own.sum() <= 1.25 * min(k_means(x, 4, rng) for _ in range(20))
    assert found.groupby(clusters.FEATURES)["cluster"].nunique().max() == 1


def test_clusters_of_few_people(spark):
    t = edge_tables(spark)
    partials = person_partials(t["orders"], t["items"], t["customers"])
    for rows in (partials.where("customer_unique_id = 'u2'"), partials, partials.limit(0)):
        people = clusters.person_features(rows)
        model = clusters.fit_clusters(people)
        assert (model is None) == people.isEmpty()
        if model:
            found = clusters.assign_clusters(people, model).collect()
            assert len(found) == people.count() and {r["cluster"] for r in found} == set(range(1, len({r["cluster"] for r in found}) + 1))


def test_forecast_ranks_those_who_spend_most(spark, data_root):
    found = model_jobs.future_revenue_forecast(spark, os.path.join(data_root, "sf0.01")).toPandas()
    assert len(found) > 1_000 and found["predicted_revenue"].min() >= 0 and not found.isna().any().any()
    best = found.sort_values(["predicted_revenue", "customer_unique_id"], ascending=[False, True])[: len(found) // 10]
    assert best["actual_revenue"].sum() >= 0.45 * found["actual_revenue"].sum()


def test_forecast_never_sees_later_orders(spark, exports):
    bought = person_orders(exports.orders, exports.items, exports.customers)
    latest = bought.agg(F.max("purchase_ts")).first()[0]
    cutoff = latest - forecast.HORIZON
    changed = bought.withColumn("revenue", F.when(F.col("purchase_ts") > F.lit(str(cutoff)).cast("timestamp_ntz"), 99_999).otherwise(F.col("revenue")))
    both = []
    for rows in (bought, changed):
        scored = forecast.forecast(forecast.fit_forecast(rows, cutoff), forecast.purchase_history(rows, cutoff))
        both.append(scored.orderBy("customer_unique_id").toPandas()["predicted_revenue"].to_numpy())
    assert np.allclose(*both, rtol=1e-9)


def test_forecast_without_earlier_orders(spark):
    bought = spark.createDataFrame([("u", "o", "2018-01-01 00:00:00", 5.0)], "customer_unique_id string, order_id string, t string, revenue double")
    bought = bought.select("customer_unique_id", "order_id", F.col("t").cast("timestamp_ntz").alias("purchase_ts"), "revenue")
    at = bought.first()["purchase_ts"]
    assert forecast.fit_forecast(bought, at) is None
    assert [r["predicted_revenue"] for r in forecast.forecast(None, forecast.purchase_history(bought, at)).collect()] == [5.0]


def test_large_baskets_give_the_same_pairs_in_blocks(spark):
    # Made-up orders: one of 90 products, some small ones, one product alone and one line repeated.
    lines = [("big", f"p{i:03}") for i in range(90)] + [("a", "p001"), ("a", "p002"), ("a", "p002"), ("b", "p001"), ("b", "x"), ("c", "x")]
    items = spark.createDataFrame(lines, "order_id string, product_id string")
    whole = sorted(baskets.products_bought_together(items).collect())
    assert whole == sorted(baskets.products_bought_together(items, block=7).collect())
    assert len(whole) == 90 * 89 // 2 + 1
    pair = next(r for r in whole if (r["product_a"], r["product_b"]) == ("p001", "p002"))
    assert tuple(pair)[2:] == (2, 3, 2, pytest.approx(2 * 4 / (3 * 2)))
