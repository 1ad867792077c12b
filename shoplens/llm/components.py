"""Connected components of a graph held in a table of edges.

Large-star and small-star steps alternate: each node first hands its larger
neighbours, then its smaller ones, to the smallest node it knows, until every node
points straight at its component's smallest.  Between the steps every task ties the
edges that it holds together on its own, which shortens long chains.  Each step is
one aggregation and one join, written to the checkpoint folder, so nothing is
collected and a lost executor costs no more than re-reading files.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.sources.checkpoints import materialize


#: Edges that a task ties together at a time.
TOGETHER = 1 << 20


def tie(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Joins the components of each a[i] and b[i]; every node points to its component's first."""
    while len(a):
        x, y = parent[a], parent[b]
        a, b = a[x != y], b[x != y]
        x, y = x[x != y], y[x != y]
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(up := parent[parent], parent):
            parent = up
    return parent


def _tied(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    a, b = (np.concatenate([p.column(k).to_numpy() for p in parts]) for k in (0, 1))
    ids, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    parent = tie(np.arange(len(ids)), place[: len(a)], place[len(a) :])
    some = np.flatnonzero(parent != np.arange(len(ids)))
    return pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(ids[parent[some]])], ["a", "b"])


def _shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges (a, b) with a > b that tie the same nodes together, each to the smallest known here."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= TOGETHER:
            yield _tied(held)
            held = []
    if held:
        yield _tied(held)


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """One step over edges (a, b) with a > b."""
    if large:
        both = edges.union(edges.select("b", "a")).toDF("u", "v")
    else:
        both = edges.toDF("u", "v")
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    joined = both.join(least, "u")
    kept = joined.where(F.col("v") > F.col("u")) if large else joined.where(F.col("v") != F.col("m"))
    pairs = kept.select(F.col("v").alias("a"), F.col("m").alias("b"))
    if not large:
        pairs = pairs.union(least.toDF("a", "b"))
    return pairs.where("a != b").distinct()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node with an edge to another; the component is its smallest node.

    ``edges`` holds two columns of long; loops, repeats and nulls are ignored.
    """
    x, y = F.col(a).cast("long"), F.col(b).cast("long")
    pairs = edges.where(x != y).select(x.alias("a"), y.alias("b"))
    now = materialize(pairs.mapInArrow(_shorten, "a long, b long").distinct())
    seen = None
    while True:
        # Stars whose centre is the smallest node stay as they are under both steps.
        now = materialize(_star(_star(now, large=True), large=False).mapInArrow(_shorten, "a long, b long"))
        sign = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if sign == seen:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select("b", "b").distinct()
            )
        seen = sign
