"""The large-input code paths, checked against brute force on small data the test builds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.operators.heavy_hitters import frequent_values
from shoplens.operators.quantiles import approx_quantile_cuts, exact_quantiles
from shoplens.operators.ranking import ordered_positions


def _values(seed=7, n=20000):
    rng = np.random.default_rng(seed)
    v = np.round(rng.lognormal(3, 2, n), 2)
    v[: n // 3] = 1.5  # a third of all rows share one value
    v[-5:] = np.nan
    return v


@pytest.mark.parametrize("accuracy,max_slice", [(50, 10), (10_000, 10), (10_000, 100_000)])
def test_exact_quantiles_match_numpy_with_heavy_ties(spark, accuracy, max_slice):
    v = _values()
    df = spark.createDataFrame([(float(x) if not np.isnan(x) else None,) for x in v], "x double").repartition(6)
    probs = (0.01, 0.25, 0.33, 0.5, 0.66, 0.99, 1.0)
    got = {r.probability: r.cut for r in exact_quantiles(df, "x", probs, accuracy=accuracy, max_slice=max_slice).collect()}
    clean = v[~np.isnan(v)]
    for p in probs:
        assert got[p] == pytest.approx(np.quantile(clean, p), rel=1e-12, abs=1e-12)


def test_grouped_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    rows = [(f"g{int(g)}", float(x)) for g, x in zip(rng.integers(0, 4, 5000), rng.normal(0, 1, 5000))]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {
        (r.g, r.probability): r.cut
        for r in exact_quantiles(df, "x", (0.25, 0.75), by=("g",), accuracy=100, max_slice=20).collect()
    }
    for g in {r[0] for r in rows}:
        xs = np.array([x for k, x in rows if k == g])
        for p in (0.25, 0.75):
            assert got[(g, p)] == pytest.approx(np.quantile(xs, p), rel=1e-12)


def test_approx_quantiles_are_observed_values_close_in_rank(spark):
    v = _values()
    clean = np.sort(v[~np.isnan(v)])
    df = spark.createDataFrame([(float(x),) for x in clean], "x double")
    for r in approx_quantile_cuts(df, "x", (0.33, 0.66)).collect():
        assert r.cut in set(clean.tolist())
        lo, hi = np.searchsorted(clean, r.cut, "left") + 1, np.searchsorted(clean, r.cut, "right")
        target = r.probability * len(clean)
        assert lo - 0.001 * len(clean) <= target <= hi + 0.001 * len(clean)


def test_ordered_positions_equal_a_global_row_number(spark):
    rng = np.random.default_rng(5)
    rows = [(f"k{i:05d}", float(x)) for i, x in enumerate(np.round(rng.normal(0, 10, 3000)))]
    df = spark.createDataFrame(rows, "k string, v double")
    ranked = {r.k: r.rank for r in ordered_positions(df, [F.col("v").desc(), F.col("k").asc()]).collect()}
    expected = {k: i + 1 for i, (k, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert ranked == expected


def test_frequent_values_find_every_heavy_key_within_bounds(spark):
    # Made-up seller ids: one holding 30% of rows, two mid-sized, many small, some null.
    rng = np.random.default_rng(11)
    keys = ["hot"] * 3000 + ["warm"] * 300 + ["w2"] * 150 + [f"s{i}" for i in rng.integers(0, 5000, 6550)] + [None] * 20
    rng.shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "seller_id string").repartition(5)
    n = len(keys)
    got = {r.seller_id: r.items for r in frequent_values(df, "seller_id", min_share=0.01, k=300, name="items").collect()}
    truth = {k: keys.count(k) for k in set(keys) if k is not None}
    for k, c in truth.items():
        if c >= 0.01 * n:
            assert k in got
        if c < 0.005 * n:
            assert k not in got
    for k, est in got.items():
        assert abs(est - truth[k]) <= n / 301


@pytest.mark.parametrize("n", [1, 2, 3, 792, 1000])
def test_approximate_cuts_of_few_values_have_the_nearest_rank(spark, n):
    df = spark.range(1, n + 1).select(F.col("id").cast("double").alias("x"))
    for r in approx_quantile_cuts(df, "x", (0.33, 0.66)).collect():
        assert abs(r["cut"] - r["probability"] * n) <= max(0.5, 1 - r["probability"] * n) + 1e-9
