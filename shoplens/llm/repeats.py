"""Removing long strings that occur more than once in a collection of documents.

Texts are UTF-8 bytes, and every byte covered by a string of ``length`` bytes that
also starts anywhere else is removed.  The work is split so that equal strings meet
in one task although no task sees the whole collection:

1. Each start of a string belongs to an anchor, the 64-byte piece inside the string
   that hashes lowest.  Equal strings have equal anchors at equal places.
   Neighbouring starts share their anchor and the stretch of text around it.
2. Stretches are counted.  All starts of a stretch that occurs twice are repeated.
   A stretch whose anchor occurs nowhere else has no repeated start.
3. For anchors with several different stretches, the stretches are lined up at the
   anchor and built up column by column from the right: each round puts one symbol in
   front of every stretch, which updates their sorted order (the collection's
   Burrows-Wheeler transform) and the common prefixes of neighbours.  A start whose
   common prefix with a neighbour reaches ``length`` is repeated.
4. An anchor with very many different stretches is split first, by longer pieces of
   text around it, so no task has to line up all of them.

Tables between the steps are files in the shared checkpoint folder, read in order.
Null and empty texts, and those shorter than ``length``, keep everything.  Rows with
the same key and text count as copies of one another.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.words import mix, powers, utf8
from shoplens.sources.checkpoints import materialize
from shoplens.sources.locations import run_folder

LENGTH, ANCHOR = 400, 64
#: Starts looked at together, and stretches that one task lines up.
PIECE, STRETCHES = 1 << 19, 20_000
#: Different stretches that may share an anchor, or a longer core, before they are split.
CROWDED = 5_000
#: Documents with crowded anchors whose keys are sent to all tasks; with more of them, all texts are shuffled once more.
HOLDERS = 1 << 20
ANCHORS = "array<struct<anchor:long,stretch:long,at:int,first:int,last:int>>"
PLACE_BITS = 22


def _least_from(keys: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` successive keys."""
    n = len(keys) - width + 1
    padded = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(keys)] = keys
    blocks = padded.reshape(-1, width)
    up = np.minimum.accumulate(blocks, axis=1).ravel()
    down = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(down[:n], up[width - 1 : width - 1 + n])


def anchored_stretches(data: np.ndarray, offsets: np.ndarray, length: int, anchor: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For texts laid end to end: text number, anchor hash, stretch hash, place of the anchor, first and last start."""
    up, down = powers(PIECE + length)
    place = np.uint64((1 << PLACE_BITS) - 1)
    for at in range(0, len(data) - length + 1, PIECE):
        part = data[at : at + PIECE + length - 1]
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * up[: len(part)], out=total[1:])
        n = len(part) - anchor + 1
        hashes = mix((total[anchor:] - total[:n]) * down[:n])
        least = _least_from((hashes & ~place) | np.arange(n, dtype=np.uint64), length - anchor + 1)
        chosen = (least & place).astype(np.int64)
        starts = np.arange(len(chosen))
        inside = offsets[(offsets > at) & (offsets < at + len(chosen))] - at
        text = np.cumsum(np.bincount(inside, minlength=len(chosen))) + np.searchsorted(offsets, at, "right") - 1
        whole = starts + at + length <= offsets[text + 1]
        begins = np.ones(len(chosen), bool)
        begins[1:] = (chosen[1:] != chosen[:-1]) | (text[1:] != text[:-1]) | ~whole[:-1]
        first = np.flatnonzero(begins & whole)
        ends = np.ones(len(chosen), bool)
        ends[:-1] = begins[1:] | ~whole[1:]
        last = np.flatnonzero(ends & whole)
        a = chosen[first]
        stretch = mix((total[last + length] - total[first]) * down[first] + mix((a - first).astype(np.uint64)))
        shift = at - offsets[text[first]]
        yield text[first], hashes[a], stretch, a + shift, first + shift, last + shift


def _anchors(length: int, anchor: int):
    def find(column: pa.Array) -> pa.Array:
        data, offsets = utf8(column)
        found = [*zip(*anchored_stretches(data, offsets, length, anchor))] or [[np.zeros(0, np.int64)]] * 6
        text, *columns = map(np.concatenate, found)
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()]
        values = [pa.array(c.view(np.int64) if c.dtype == np.uint64 else c).cast(k) for c, k in zip(columns, kinds)]
        spans = pa.StructArray.from_arrays(values, ["anchor", "stretch", "at", "first", "last"])
        return pa.ListArray.from_arrays(np.searchsorted(text, np.arange(len(column) + 1)).astype(np.int32), spans)

    return F.arrow_udf(find, ANCHORS)


def repeated_starts(stretches: list[bytes], before: np.ndarray, owned: np.ndarray, length: int) -> list[np.ndarray]:
    """For each stretch the starts, counted from its own, that some other stretch repeats.

    ``before`` is the number of bytes in front of the anchor, ``owned`` how many starts
    belong to the stretch.  Stretches are built from their last symbol to their first.
    """
    m, front = len(stretches), int(before.max())
    sizes = np.array([len(s) for s in stretches])
    width = front + int((sizes - before).max())
    columns = np.zeros((width, m), np.uint16)  # 0: the stretch has not begun; else the byte plus 1
    row = np.repeat(front - before - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())
    columns[row, np.repeat(np.arange(m), sizes)] = np.frombuffer(b"".join(stretches), np.uint8).astype(np.uint16) + 1
    order, common = np.arange(m), np.zeros(m + 1, np.int32)
    repeated = np.zeros((front + 1, m), bool)
    for x in range(width - 1, -1, -1):
        symbols = columns[x, order]
        to = np.argsort(symbols, kind="stable")
        # Neighbours that get the same symbol share one more than the least common prefix between them.
        between = np.minimum.reduceat(common, to + 1)
        symbols, order = symbols[to], order[to]
        common = np.zeros(m + 1, np.int32)
        same = (symbols[1:] == symbols[:-1]) & (symbols[1:] > 0)
        common[1:m] = np.where(same, between[:-1] + 1, 0)
        if x <= front:
            long = common >= length
            repeated[x, order[long[:-1] | long[1:]]] = True
    return [np.flatnonzero(repeated[front - b : front - b + n, k]) for k, (b, n) in enumerate(zip(before, owned))]


def _runs(group: pa.Table, length: int) -> pa.Table:
    before = group["at"].to_numpy() - group["first"].to_numpy()
    owned = group["last"].to_numpy() - group["first"].to_numpy() + 1
    starts = repeated_starts(group["bytes"].to_pylist(), before, owned, length)
    row, first, last = [], [], []
    for k, found in enumerate(starts):
        if len(found):
            cuts = np.flatnonzero(np.diff(found) > 1)
            first.append(found[np.append(0, cuts + 1)])
            last.append(found[np.append(cuts, len(found) - 1)])
            row.append(np.full(len(cuts) + 1, k))
    if not row:
        return group.slice(0, 0).select(["id", "text_hash", "first", "last"])
    row, own = np.concatenate(row), group["first"].to_numpy()
    return pa.table(
        {
            "id": group["id"].take(row),
            "text_hash": group["text_hash"].take(row),
            "first": pa.array((own[row] + np.concatenate(first)).astype(np.int32)),
            "last": pa.array((own[row] + np.concatenate(last)).astype(np.int32)),
        }
    )


def _cut(length: int):
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        removed, runs, kept = [], [], []
        for text, starts in zip(texts, spans):
            text, starts = text.as_py(), starts.as_py()
            at, gone, n, parts = 0, 0, 0, []
            for first, last in sorted((s["first"], s["last"]) for s in starts or ()):
                if first > at or not n:
                    parts.append(text[at:first])
                    n, at = n + 1, first
                gone += max(0, last + length - at)
                at = max(at, last + length)
            removed.append(gone)
            runs.append(n)
            kept.append(b"".join([*parts, text[at:]]) if n else None)
        columns = [pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())]
        return pa.StructArray.from_arrays(columns, ["n_removed", "n_spans", "kept"])

    return F.arrow_udf(cut, "struct<n_removed:long,n_spans:long,kept:binary>")


def split_crowded(pieces: DataFrame, length: int, anchor: int) -> tuple[DataFrame, DataFrame]:
    """Splits stretches until at most ``CROWDED`` different ones share a core: those to line up, and spans found repeated.

    The starts of a stretch are halved by their distance to the anchor.  All strings
    of one half cover a longer core around the anchor, and equal strings have equal
    cores, so only stretches that share one need to meet.  Cores grow up to the whole
    string, where those that share one are equal; equal pieces are repeated as a whole
    and go on as one.
    """
    at, first, near, far = (F.col(c) for c in ("at", "first", "near", "far"))
    pieces = pieces.withColumns({"near": F.lit(0), "far": F.lit(length - anchor)})
    compared, repeated = [], []
    while not compared or not pieces.isEmpty():
        middle = F.floor((near + far) / 2).cast("int")
        halves = F.array(F.struct(near.alias("near"), middle.alias("far")), F.struct((middle + 1).alias("near"), far.alias("far")))
        halved = pieces.withColumn("half", F.explode(halves)).drop("near", "far").select("*", "half.*")
        halved = halved.withColumns({"own": F.greatest(first, at - far), "last": F.least("last", at - near)}).where("own <= last")
        core = F.substring("bytes", at - near - first + 1, length - far + near)
        cut = materialize(
            halved.select(
                "id", "text_hash", "at", F.col("own").alias("first"), "last", "near", "far", (at - F.col("own")).alias("before"),
                F.xxhash64("near", "far", core).alias("core"),
                F.substring("bytes", F.col("own") - first + 1, F.col("last") - F.col("own") + length).alias("bytes"),
            )
        )
        one = F.struct("id", "text_hash", "at", "first", "last", "near", "far")
        kinds = materialize(cut.groupBy("core", "before", "bytes").agg(F.count(F.lit(1)).alias("n"), F.min(one).alias("one")))
        twice = kinds.where("n > 1").select("core", "before", "bytes")
        repeated.append(cut.join(twice, ["core", "before", "bytes"]).select("id", "text_hash", "first", "last"))
        sizes = materialize(kinds.groupBy("core").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1"))
        crowded = F.broadcast(sizes.where(F.col("kinds") > CROWDED).select("core"))
        different = kinds.select("core", "bytes", "one.*")
        few = different.join(crowded, "core", "left_anti").join(sizes, "core", "left_semi")
        compared.append(few.select("core", "id", "text_hash", "at", "first", "last", "bytes"))
        pieces = different.join(crowded, "core", "left_semi").drop("core")
    return materialize(functools.reduce(DataFrame.union, compared)), functools.reduce(DataFrame.union, repeated)


def remove_repeats(
    docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH, anchor: int = ANCHOR
) -> DataFrame:
    """One row per document: key, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept`` (binary)."""
    spark = docs.sparkSession
    texts = docs.select(F.col(key).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    texts = texts.select("id", F.xxhash64("text").alias("text_hash"), "text")
    folder = run_folder(spark, "repeats")
    found = texts.select("id", "text_hash", F.explode(_anchors(length, anchor)(F.col("text"))).alias("s"))
    found.select("id", "text_hash", "s.*").write.parquet(folder)
    anchors = spark.read.parquet(folder)

    one = F.struct("id", "text_hash", "at", "first", "last")
    stretches = anchors.groupBy("anchor", "stretch").agg(F.count(F.lit(1)).alias("n"), F.min(one).alias("one"))
    # Copies are counted by now, so an anchor has one row for each different stretch around it.
    around = Window.partitionBy("anchor")
    counted = stretches.withColumns({"all": F.sum("n").over(around), "kinds": F.count(F.lit(1)).over(around)})
    shared = materialize(counted.where("all > 1").select("anchor", "stretch", "n", "kinds", "one.*"))
    mixed = shared.where("kinds > 1")

    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    size = F.col("last") - F.col("first") + length

    def with_bytes(rows: DataFrame, own: DataFrame) -> DataFrame:
        return rows.withColumnsRenamed({"id": "_id", "text_hash": "_hash"}).join(own, same).select(
            F.xxhash64("anchor").alias("core"), "id", "text_hash", "at", "first", "last",
            F.substring(F.col("text").cast("binary"), F.col("first") + 1, size).alias("bytes"),
        )

    # The texts are dealt out in the same way here and below, so that Spark shuffles them once.
    lined = with_bytes(mixed.where(F.col("kinds") <= CROWDED), texts)
    crowded = mixed.where(F.col("kinds") > CROWDED)
    n, known = mixed.where(F.col("kinds") <= CROWDED).count(), []
    holders = crowded.select(F.col("id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    if held := holders.count():
        # Few documents hold crowded anchors as a rule; then only their texts are moved for them.
        own = texts.join(F.broadcast(holders), same, "left_semi") if held <= HOLDERS else texts
        split, *known = split_crowded(materialize(with_bytes(crowded, own).drop("core")), length, anchor)
        n, lined = n + split.count(), lined.union(split)
    lined = lined.withColumn("group", F.pmod("core", F.lit(max(1, -(-n // STRETCHES))))).drop("core")
    kind = f"id {dict(texts.dtypes)['id']}, text_hash long, first int, last int"
    across = lined.groupBy("group").applyInArrow(lambda group: _runs(group, length), kind)
    twice = shared.where("n > 1").select("anchor", "stretch")
    within = anchors.join(twice, ["anchor", "stretch"]).select("id", "text_hash", "first", "last")
    spans = functools.reduce(DataFrame.union, [across, within, *known]).groupBy(F.col("id").alias("_id"), F.col("text_hash").alias("_hash"))
    spans = spans.agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    body = F.col("text").cast("binary")
    cut = _cut(length)(F.when(F.col("spans").isNotNull(), body), F.col("spans"))
    return texts.join(spans, same, "left").withColumn("cut", cut).select(
        F.col("id").alias(key),
        F.octet_length("text").cast("long").alias("n_bytes"),
        "cut.n_removed",
        "cut.n_spans",
        F.coalesce("cut.kept", body).alias("kept"),
    )
