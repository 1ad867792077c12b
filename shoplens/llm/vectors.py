"""Linking near-equal embeddings with product quantisation.

Unit vectors go to the list of their nearest coarse centre.  What remains after the
centre is taken off is cut into subspaces, and each part is stored as the number of
its nearest codeword.  A query computes its distances to all codewords once per list,
so its distance to a stored vector is a sum of table look-ups; as each vector's
quantisation error is stored too, the sums give a bound that no linked vector fails.
What passes is compared by exact cosine in double precision.

A query probes every list whose border with its own list is nearer than ``margin``
standard deviations of where a linked vector can lie; the recall test measures what
this misses.  Centres and codewords are fitted on a bounded sample; every vector is
stored and every vector is a query.

Vectors that are null, zero, of another length than most, or hold a null or a
non-finite number are linked with nothing.  Equal vectors are stored once with their
number.  Rows with a null id are left out of links and come back as they are.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components, tie
from shoplens.sources.checkpoints import materialize

#: Vectors that the centres and codewords are fitted on, and the size aimed at for a list.
SAMPLE, LIST_SIZE = 20_000, 256
CODES, PARTS = 256, 8
#: Stored vectors and queries that meet in one task; larger lists are split into blocks.
STORED_BLOCK, QUERY_BLOCK = 4_096, 16_384


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    half = (centres**2).sum(axis=1) / 2
    return np.concatenate([(x[k : k + 4096] @ centres.T - half).argmax(axis=1) for k in range(0, len(x), 4096)])


def _k_means(x: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 8) -> np.ndarray:
    centres = x[rng.choice(len(x), min(k, len(x)), replace=False)]
    for _ in range(rounds):
        near = _nearest(x, centres)
        n = np.bincount(near, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, near, x)
        centres = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], centres)
    return centres


@dataclass
class Quantiser:
    centres: np.ndarray
    books: list[np.ndarray]
    cuts: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, lists: int, seed: int = 5) -> Quantiser:
        rng = np.random.default_rng(seed)
        centres = _k_means(x, lists, rng)
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
        rest = x - centres[(x @ centres.T).argmax(axis=1)]
        cuts = np.linspace(0, x.shape[1], min(PARTS, x.shape[1]) + 1).astype(int)
        return cls(centres, [_k_means(rest[:, a:b], CODES, rng) for a, b in zip(cuts, cuts[1:])], cuts)

    def store(self, x: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of vectors in the lists ``own``, and how far each vector is from what its codes say."""
        rest = x - self.centres[own]
        codes, error = [], np.zeros(len(x))
        for book, a, b in zip(self.books, self.cuts, self.cuts[1:]):
            codes.append(_nearest(rest[:, a:b], book))
            error += ((rest[:, a:b] - book[codes[-1]]) ** 2).sum(axis=1)
        return np.stack(codes, axis=1).astype(np.uint8), np.sqrt(error)

    def probes(self, x: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (row, list) of the lists whose border is within ``reach``; a vector's own list is among them."""
        dots = x @ self.centres.T
        own = dots.argmax(axis=1)
        apart = np.linalg.norm(self.centres[own][:, None] - self.centres[None], axis=2)
        return np.nonzero(dots[np.arange(len(x)), own][:, None] - dots <= reach * apart + 1e-12)


def _rows(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """List column of equal lengths as unit rows in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _search(queries: pa.Table, stored: pa.Table, quantiser: Quantiser, cosine: float) -> pa.Table:
    """For each query the number of vectors it is linked with here, and an edge that ties it to its component."""
    nothing = pa.table({"id": pa.array([], pa.int64()), "n": pa.array([], pa.int64()), "to": pa.array([], pa.int64())})
    if not len(queries) or not len(stored):
        return nothing
    q, y = _rows(queries["vector"]), _rows(stored["vector"])
    qid, yid = queries["id"].to_numpy(), stored["id"].to_numpy()
    weight = stored["copies"].to_numpy()
    where = stored["list"][0].as_py()
    codes, error = quantiser.store(y, np.full(len(y), where))
    most = (math.sqrt(2 - 2 * cosine) + error + 1e-9) ** 2
    ids = np.unique(np.concatenate([qid, yid]))
    qat, yat = np.searchsorted(ids, qid), np.searchsorted(ids, yid)
    parent, linked = np.arange(len(ids)), np.zeros(len(ids), np.int64)
    step = max(1, (1 << 20) // len(y))
    for at in range(0, len(q), step):
        rest = q[at : at + step] - quantiser.centres[where]
        distance = np.zeros((len(rest), len(y)), np.float32)
        for m, (book, a, b) in enumerate(zip(quantiser.books, quantiser.cuts, quantiser.cuts[1:])):
            part = rest[:, a:b]
            table = (part**2).sum(axis=1)[:, None] - 2 * part @ book.T + (book**2).sum(axis=1)
            distance += table.astype(np.float32)[:, codes[:, m]]
        i, j = np.nonzero(distance <= most + 1e-4)
        for k in range(0, len(i), 1 << 17):
            a, b = i[k : k + (1 << 17)] + at, j[k : k + (1 << 17)]
            good = (np.einsum("ij,ij->i", q[a], y[b]) >= cosine) & (qid[a] != yid[b])
            a, b = a[good], b[good]
            np.add.at(linked, qat[a], weight[b])
            parent = tie(parent, qat[a], yat[b])
    some = np.flatnonzero((linked > 0) | (parent != np.arange(len(ids))))
    return pa.table({"id": pa.array(ids[some]), "n": pa.array(linked[some]), "to": pa.array(ids[parent[some]])})


def link_vectors(
    df: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = 0.95, margin: float = 4.0
) -> DataFrame:
    """One row per vector: key, ``n_links`` (others linked with it) and ``component_id`` (smallest key within reach)."""
    column = F.col(vector)
    whole = F.forall(column, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    usable = F.coalesce(whole & F.exists(column, lambda v: v != 0), F.lit(False)) & F.col(key).isNotNull()
    rows = df.select(F.col(key).cast("long").alias("id"), F.when(usable, column).alias("vector"))
    size = rows.where("vector is not null").groupBy(F.size("vector").alias("d")).count().orderBy(F.desc("count"), "d").first()
    if size is None:
        return rows.select(F.col("id").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    dimensions = size["d"]
    ready = rows.where(F.size("vector") == dimensions)
    classes = materialize(ready.groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")))

    sample = classes.orderBy(F.xxhash64("id")).limit(SAMPLE).select("vector").toArrow()
    lists = max(1, min(size["count"] // LIST_SIZE, SAMPLE // 8))
    quantiser = Quantiser.fit(_rows(sample["vector"]), lists)
    span = math.sqrt(2 - 2 * cosine)
    reach = min(span, margin * span / math.sqrt(dimensions))

    def probes(batches):
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                x = _rows(part.column(2))
                row, to = quantiser.probes(x, reach)
                own = (x @ quantiser.centres.T).argmax(axis=1)
                taken = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [*taken.columns, pa.array(to.astype(np.int32)), pa.array(own[row] == to)], ["id", "copies", "vector", "list", "own"]
                )

    kind = f"id long, copies long, vector {dict(ready.dtypes)['vector']}, list int, own boolean"
    probing = classes.select("id", "copies", "vector").mapInArrow(probes, kind)
    # One small row for each list: how many blocks its vectors and its queries need.
    counts = probing.groupBy("list").agg(F.count_if("own").alias("stored"), F.count(F.lit(1)).alias("asked")).collect()
    blocks = {r["list"]: (-(-r["stored"] // STORED_BLOCK) or 1, -(-r["asked"] // QUERY_BLOCK)) for r in counts}
    n = [F.array(*[F.lit(blocks.get(k, (1, 1))[side]) for k in range(len(quantiser.centres))])[F.col("list")] for side in (0, 1)]
    mark = [F.pmod(F.xxhash64("id", F.lit(side)), n[side]).cast("int") for side in (0, 1)]
    each = [F.explode(F.sequence(F.lit(0), n[side] - 1)) for side in (0, 1)]
    stored = probing.where("own").select("id", "copies", "vector", "list", mark[0].alias("s"), each[1].alias("a"))
    asked = probing.select("id", "vector", "list", each[0].alias("s"), mark[1].alias("a"))
    groups = ["list", "s", "a"]
    found = materialize(
        asked.groupBy(*groups)
        .cogroup(stored.groupBy(*groups))
        .applyInArrow(lambda left, right: _search(left, right, quantiser, cosine), "id long, n long, to long")
    )
    linked = found.groupBy("id").agg(F.sum("n").alias("n"))
    tied = connected_components(found, "id", "to")
    result = (
        classes.join(linked, "id", "left")
        .join(tied, F.col("id") == F.col("node"), "left")
        .select(
            F.col("vector").alias("_vector"),
            (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    return rows.join(result, F.col("vector") == F.col("_vector"), "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )
