"""Mining hard negatives: rows of other labels that score close to an anchor's own positives.

Components become integers, and a score is the exact integer inner product of two
rows.  Every row is indexed as packed bits: for each group of eight components and
each binary digit, one byte says which of the eight have that digit.  An anchor has a
table of the sums of all 256 subsets of each group, so a score is a sum of table
look-ups, shifted by the digit they stand for.

An anchor's positives are the rows of its label with the highest scores.  A negative
of a positive is a row of another label whose score is at least ``least`` percent of
the positive's score and not above it.  Higher scores come first, ties by smaller id.

Anchors and rows meet in blocks, each block of anchors with each block of rows once
for the positives and once for the negatives, so no task depends on how many rows
share a label.  A block returns the few best rows of each anchor only.

Rows take no part if their id, label or vector is null, if a component is null or not
finite or beyond ``LARGEST``, or if their vector is not as long as most are.  Rows that
share an id count once, as the one with the smallest label.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.sources.checkpoints import materialize

#: Scaled components up to this size keep all scores within 64 bits, for up to 4,096 components.
LARGEST = 1 << 25
#: Rows and anchors that meet in one task, and how many of each are scored at once.
ROWS, ANCHORS = 8_192, 8_192
ROWS_AT_ONCE, ANCHORS_AT_ONCE = 1_024, 64


def pack(values: np.ndarray, digits: int) -> np.ndarray:
    """Bytes of whole rows of integers (two's complement of ``digits`` digits): one for each digit and group of eight."""
    n, width = values.shape
    padded = np.zeros((n, -(-width // 8) * 8), np.int64)
    padded[:, :width] = values
    bits = (padded[:, None, :] >> np.arange(digits)[:, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little")


def unpack(packed: np.ndarray) -> np.ndarray:
    """The integers that :func:`pack` was given, with zeros up to a whole group."""
    digits = packed.shape[1]
    weights = 1 << np.arange(digits, dtype=np.int64)
    weights[-1] *= -1
    return np.einsum("ndk,d->nk", np.unpackbits(packed, axis=2, bitorder="little").astype(np.int64), weights)


def subset_sums(values: np.ndarray) -> np.ndarray:
    """For each group of eight components, the sums of all its subsets, by subset and row: (groups, 256, rows)."""
    groups = values.T.reshape(-1, 8, len(values))
    sums = np.zeros((len(groups), 256, len(values)), values.dtype)
    for k in range(8):
        sums[:, 1 << k : 2 << k] = sums[:, : 1 << k] + groups[:, k, None]
    return sums


def score(anchors: np.ndarray, packed: np.ndarray) -> np.ndarray:
    """Inner products of integer anchors with packed rows: (rows, anchors)."""
    digits, groups = packed.shape[1:]
    most = int(np.abs(anchors).max(initial=0)) << (digits - 1)
    kind = np.int32 if most * groups * 8 < 1 << 31 else np.int64
    tables = subset_sums(anchors.astype(kind))
    out = np.empty((len(packed), len(anchors)), kind)
    for at in range(0, len(packed), ROWS_AT_ONCE):
        part = packed[at : at + ROWS_AT_ONCE].astype(np.intp)
        total, found = np.zeros((len(part), len(anchors)), kind), np.empty((len(part), len(anchors)), kind)
        for digit in range(digits - 1, -1, -1):
            total <<= 1
            for g in range(groups):
                np.take(tables[g], part[:, digit, g], axis=0, out=found, mode="clip")
                # The highest digit of two's complement counts negatively.
                total = np.subtract(total, found, total) if digit == digits - 1 else np.add(total, found, total)
        out[at : at + ROWS_AT_ONCE] = total
    return out


def _first(scores: np.ndarray, places: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` places of the highest scores; of equal scores the first places."""
    own = scores[places]
    if len(own) > k:
        places, own = places[(near := own >= np.partition(own, -k)[-k])], own[near]
    return places[np.argsort(-own.astype(np.int64), kind="stable")[:k]]


def _block(table: pa.Table, digits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids in ascending order with their labels and packed components."""
    table = table.sort_by("id")
    packed = np.frombuffer(b"".join(table["packed"].to_pylist()), np.uint8)
    return table["id"].to_numpy(), table["label"].to_numpy(), packed.reshape(len(table), digits, -1)


def _best_positives(anchors: pa.Table, rows: pa.Table, digits: int, k: int) -> pa.Table:
    found = [[], [], []]
    if len(anchors) and len(rows):
        ids, labels, packed = _block(anchors, digits)
        other, other_labels, other_packed = _block(rows, digits)
        for label in np.intersect1d(labels, other_labels):
            same = np.flatnonzero(other_labels == label)
            own = np.flatnonzero(labels == label)
            for at in range(0, len(own), ANCHORS_AT_ONCE):
                part = own[at : at + ANCHORS_AT_ONCE]
                scores = score(unpack(packed[part]), other_packed[same])
                for column, anchor in enumerate(ids[part]):
                    best = _first(scores[:, column], np.flatnonzero(other[same] != anchor), k)
                    found[0] += [anchor] * len(best)
                    found[1] += other[same][best].tolist()
                    found[2] += scores[best, column].tolist()
    return pa.table({name: pa.array(v, pa.int64()) for name, v in zip(["anchor", "id", "score"], found)})


def _best_negatives(anchors: pa.Table, rows: pa.Table, digits: int, k: int, least: int) -> pa.Table:
    found = [[], [], [], [], []]
    if len(anchors) and len(rows):
        anchors = anchors.sort_by("id")
        ids, labels, packed = _block(anchors, digits)
        positives = anchors["positives"].to_pylist()
        other, other_labels, other_packed = _block(rows, digits)
        for at in range(0, len(ids), ANCHORS_AT_ONCE):
            scores = score(unpack(packed[at : at + ANCHORS_AT_ONCE]), other_packed)
            for column in range(scores.shape[1]):
                own, different = scores[:, column], other_labels != labels[at + column]
                for p in positives[at + column]:
                    # 100 * negative >= least * positive, with whole numbers
                    lowest = -(-least * p["score"] // 100)
                    best = _first(own, np.flatnonzero(different & (own >= lowest) & (own <= p["score"])), k)
                    for name, v in enumerate((ids[at + column], p["id"], p["score"])):
                        found[name] += [v] * len(best)
                    found[3] += other[best].tolist()
                    found[4] += own[best].tolist()
    names = ["anchor", "positive", "positive_score", "id", "score"]
    return pa.table({name: pa.array(v, pa.int64()) for name, v in zip(names, found)})


def _in_blocks(anchors: DataFrame, rows: DataFrame, sizes: tuple[int, int], work: Callable, schema: str) -> DataFrame:
    """Applies ``work`` to every block of anchors with every block of rows."""
    blocks = [max(1, -(-n // most)) for n, most in zip(sizes, (ANCHORS, ROWS))]

    def dealt(df: DataFrame, own: int) -> DataFrame:
        mark = F.pmod(F.xxhash64("id"), F.lit(blocks[own])).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.lit(blocks[1 - own] - 1)))
        return df.select("*", mark.alias(f"_{own}"), every.alias(f"_{1 - own}")).groupBy("_0", "_1")

    return dealt(anchors, 0).cogroup(dealt(rows, 1)).applyInArrow(work, schema)


def _ranked(found: DataFrame, by: list[str], k: int) -> DataFrame:
    """The ``k`` best rows of each group, ranked from 1."""
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def mine_hard_negatives(
    df: DataFrame,
    is_anchor: Column,
    key: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
    positives: int = 5,
    negatives: int = 5,
    least: int = 80,
    scale: int = 256,
) -> DataFrame:
    """Up to ``negatives`` rows for each anchor and positive: anchor_id, positive_id, rank, negative_id and both scores."""
    scaled = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    whole = F.forall(F.col(vector), lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) <= LARGEST))
    usable = whole & (F.size(vector) > 0) & F.col(key).isNotNull() & F.col(label).isNotNull()
    rows = df.where(usable).select(
        F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), scaled.alias("values"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    largest = F.greatest(F.array_max("values"), -1 - F.array_min("values"))
    lengths = rows.groupBy(F.size("values").alias("length")).agg(F.count(F.lit(1)).alias("n"), F.max(largest).alias("largest"))
    most = lengths.orderBy(F.desc("n"), "length").first()
    length, digits = (most["length"], int(most["largest"]).bit_length() + 1) if most else (1, 1)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("values").flatten().to_numpy().astype(np.int64).reshape(-1, length)
            together = [row.tobytes() for row in pack(values, digits)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), batch.column("is_anchor"), pa.array(together, pa.binary())],
                ["id", "label", "is_anchor", "packed"],
            )

    index = rows.where(F.size("values") == length).mapInArrow(packed, "id long, label long, is_anchor boolean, packed binary")
    index = materialize(index.groupBy("id").agg(F.min(F.struct("label", "packed", "is_anchor")).alias("r")).select("id", "r.*"))
    asked, stored = index.where("is_anchor").drop("is_anchor"), index.drop("is_anchor")
    sizes = asked.count(), stored.count()

    near = _in_blocks(
        asked, stored, sizes, lambda a, b: _best_positives(a, b, digits, positives), "anchor long, id long, score long"
    )
    best = _ranked(near, ["anchor"], positives).groupBy(F.col("anchor").alias("id"))
    asked = materialize(asked.join(best.agg(F.collect_list(F.struct("id", "score")).alias("positives")), "id"))
    hard = _in_blocks(
        asked,
        stored,
        sizes,
        lambda a, b: _best_negatives(a, b, digits, negatives, least),
        "anchor long, positive long, positive_score long, id long, score long",
    )
    return _ranked(hard, ["anchor", "positive"], negatives).select(
        F.col("anchor").alias("anchor_id"),
        F.col("positive").alias("positive_id"),
        F.col("rank").cast("int").alias("rank"),
        F.col("id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
