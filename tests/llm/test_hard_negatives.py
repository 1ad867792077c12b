"""Hard negatives against a version that sorts all rows for every anchor."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import hard_negatives, queries

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def plain(rows):
    """Anchor, positive, rank, negative and scores by the definition, with Python's whole numbers."""
    good = {}
    for i, v, label, _ in rows:
        if v and label is not None and all(x is not None and math.isfinite(x) for x in v) and len(v) == 11:
            values = [math.floor(256 * float(np.float32(x))) for x in v]
            good[i] = ((label + 1) % 10 if i % 7 == 0 else label, values)
    out = []
    for a in sorted(i for i in good if i % 100 == 0):
        label, own = good[a]
        scored = sorted((-sum(x * y for x, y in zip(own, v)), i, lab) for i, (lab, v) in good.items() if i != a)
        for p, i, _ in [s for s in scored if s[2] == label][:5]:
            hard = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:5]
            out += [(a, i, rank, n, -p, -s) for rank, (s, n, _) in enumerate(hard, 1)]
    return sorted(out)


def made_up(seed=5):
    rng = random.Random(seed)
    rows = []
    for i in range(-200, 900):
        centre = rng.randrange(12)
        v = [math.sin(centre * k) + rng.choice((0, 0, 0.25, -0.5)) for k in range(11)]
        rows.append((i, v, rng.choice((centre % 10, 3)), "x"))
    rows += [(1000, None, 1, "x"), (1001, [], 1, "x"), (1002, [1.0] * 10 + [None], 1, "x"), (1003, [math.nan] * 11, 2, None)]
    return rows + [(1100, [math.inf] + [0.0] * 10, 2, None), (1200, [0.5] * 11, None, None), (1300, [0.0] * 11, 4, None), (1400, [1.0], 1, "x")]


@pytest.mark.parametrize("block", [8_192, 70])
def test_hard_negatives_equal_a_full_sort(spark, tmp_path, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "ROWS", block)
    monkeypatch.setattr(hard_negatives, "ANCHORS", max(3, block // 16))
    rows = made_up()
    repeated = rows + rows[:30]
    spark.createDataFrame(repeated, SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    found = queries.embedding_hard_negatives(spark, str(tmp_path))
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    expected = plain(rows)
    assert len(expected) > 100 and sorted(map(tuple, found.collect())) == expected


def test_scores_are_exact_inner_products():
    rng = np.random.default_rng(3)
    for largest in (1, 200, hard_negatives.LARGEST):
        a, b = rng.integers(-largest, largest + 1, (70, 16)), rng.integers(-largest, largest + 1, (1_500, 16))
        digits = int(largest).bit_length() + 1
        packed = hard_negatives.pack(b, digits)
        assert (hard_negatives.unpack(packed) == b).all()
        assert (hard_negatives.score(a, packed) == b @ a.T).all()


def test_nothing_to_mine(spark):
    empty = spark.createDataFrame([], SCHEMA)
    one = spark.createDataFrame([(0, [1.0, 2.0], 1, "x")], SCHEMA)
    for df in (empty, one):
        assert hard_negatives.mine_hard_negatives(df, F.col("vec_id") % 100 == 0).collect() == []
