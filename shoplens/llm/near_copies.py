"""Finding near copies of documents with fast similarity sketches.

A document is its set of distinct five-word shingles.  The sketch has a fixed number
of places, filled in rounds: in each round a hash sends every shingle to one place
with a value that grows from round to round, and a place keeps its least value.
Rounds end once a document's places are all full; from a certain round on each round
fills one given place, so every place fills.  Sketches of similar sets agree in about
as many places as the sets do.

Documents with equal sets are joined first.  Of the others, those that agree in all
places of some band share a bucket, and only they are compared, on full sets.  First
each is compared with its buckets' first document, which ties together most of a
large group of copies in linear work.  In buckets that still hold several components,
everything outside the largest one is then compared with the rest of the bucket.
Links are pairs with ``100 * intersection >= percent * union``.

A text of fewer than five words is one shingle as a whole.  A document without words
or text is linked with nothing and is its own component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components
from shoplens.llm.words import NOT_SPACE, hashed_groups, mix
from shoplens.sources.checkpoints import materialize

SHINGLE = 5
PLACES = 320
#: Bands are as wide as they can be while a pair that is just similar enough is missed less often than this.
MISSED = 1 / 30_000
#: Members of a bucket that one task compares; larger buckets are split into pairs of blocks.
BLOCK = 1_500
SIGNATURE = "struct<n_shingles:long,set_a:long,set_b:long,bands:array<long>>"


def bands_for(percent: int) -> tuple[int, int]:
    """How many bands, and of how many places each, find pairs of ``percent`` similarity: 40 of 8 for 85, 45 of 7 for 80."""
    fits = [rows for rows in range(1, PLACES + 1) if (1 - (percent / 100) ** rows) ** (PLACES // rows) < MISSED]
    rows = max(fits, default=1)
    return PLACES // rows, rows


def shingle_sets(column: pa.Array) -> Iterator[list[np.ndarray]]:
    """The sorted distinct shingle hashes of each text, for one group of texts after another."""
    factors = mix(np.arange(1, SHINGLE + 1, dtype=np.uint64)) | np.uint64(1)
    for words, first in hashed_groups(column, NOT_SPACE):
        n = max(0, len(words) - SHINGLE + 1)
        rolled = mix(sum((words[k : k + n] * factors[k] for k in range(SHINGLE)), np.zeros(n, np.uint64)))
        sets = []
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= SHINGLE:
                own = np.sort(rolled[a : b - SHINGLE + 1])
                keep = np.ones(len(own), bool)
                np.not_equal(own[1:], own[:-1], out=keep[1:])
                sets.append(own[keep])
            elif b > a:
                short = words[a:b] * factors[: b - a]
                sets.append(mix(short.sum(dtype=np.uint64, keepdims=True) + np.uint64(b - a)))
            else:
                sets.append(np.zeros(0, np.uint64))
        yield sets


def sketch(sets: list[np.ndarray]) -> np.ndarray:
    """One row of places for each set; sets must not be empty."""
    out = np.full(len(sets) * PLACES, np.iinfo(np.uint64).max, np.uint64)
    sizes = np.array([len(s) for s in sets])
    elements, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    places, low = np.uint64(PLACES), np.uint64(0xFFFFFFFFFFFF)
    for r in range(2 * PLACES):
        h = mix(elements + np.uint64((r + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
        place = ((h >> np.uint64(32)) * places >> np.uint64(32)).astype(np.int64) if r < PLACES else r - PLACES
        np.minimum.at(out, owner * PLACES + place, (mix(h) & low) | np.uint64(r << 48))
        if r % 4 == 3 or r < 4:
            open_sets = (out.reshape(-1, PLACES) == np.iinfo(np.uint64).max).any(axis=1)
            if not open_sets.any():
                break
            keep = open_sets[owner]
            elements, owner = elements[keep], owner[keep]
    return out.reshape(-1, PLACES)


def _signatures(percent: int):
    n_bands, width = bands_for(percent)

    def sign(column: pa.Array) -> pa.Array:
        sizes, marks, bands = [], [], []
        for sets in shingle_sets(column):
            sizes.append(np.array([len(s) for s in sets], np.int64))
            filled = [s for s in sets if len(s)]
            own = np.zeros((len(sets), 2), np.uint64)
            keys = np.zeros((len(sets), n_bands), np.uint64)
            if filled:
                where = np.flatnonzero(sizes[-1])
                own[where, 0] = [s.sum(dtype=np.uint64) for s in filled]
                own[where, 1] = [(s * s).sum(dtype=np.uint64) ^ np.bitwise_xor.reduce(s) for s in filled]
                banded = sketch(filled)[:, : n_bands * width].reshape(len(filled), n_bands, width)
                key = np.broadcast_to(np.arange(n_bands, dtype=np.uint64), (len(filled), n_bands))
                for k in range(width):
                    key = mix(key * np.uint64(31) + banded[:, :, k])
                keys[where] = key
            marks.append(own)
            bands.append(keys)
        n = np.concatenate([*sizes, np.zeros(0, np.int64)])
        mark = np.concatenate([*marks, np.zeros((0, 2), np.uint64)]).view(np.int64)
        key = np.concatenate([*bands, np.zeros((0, n_bands), np.uint64)]).view(np.int64)
        lists = pa.ListArray.from_arrays(np.arange(0, len(n) * n_bands + 1, n_bands, dtype=np.int32), pa.array(key.ravel()))
        parts = [pa.array(n), pa.array(np.ascontiguousarray(mark[:, 0])), pa.array(np.ascontiguousarray(mark[:, 1])), lists]
        return pa.StructArray.from_arrays(parts, ["n_shingles", "set_a", "set_b", "bands"])

    return F.arrow_udf(sign, SIGNATURE)


def link_sets(sets: list[np.ndarray], percent: int, left: int | None = None, known: np.ndarray | None = None) -> np.ndarray:
    """For each set the first one it is linked with, directly or through others.

    Every pair is compared unless it is in one component already; ``known`` numbers
    the components at the start.  With ``left``, only pairs of one of the first
    ``left`` sets and one of the rest are compared.
    """
    n = len(sets)
    label, sizes = np.arange(n), np.array([len(s) for s in sets])
    if known is not None:
        _, first, number = np.unique(known, return_index=True, return_inverse=True)
        label = first[number]
    start = np.concatenate([[0], np.cumsum(sizes)])
    flat = np.concatenate(sets)
    for i in range(n - 1 if left is None else left):
        others = np.arange(i + 1 if left is None else left, n)
        small, big = np.minimum(sizes[others], sizes[i]), np.maximum(sizes[others], sizes[i])
        others = others[(label[others] != label[i]) & (100 * small >= percent * big)]
        if not len(others):
            continue
        at = np.repeat(start[others] - np.concatenate([[0], np.cumsum(sizes[others])[:-1]]), sizes[others])
        elements = flat[at + np.arange(len(at))]
        found = np.searchsorted(sets[i], elements)
        shared = sets[i][np.minimum(found, sizes[i] - 1)] == elements
        both = np.add.reduceat(shared, np.concatenate([[0], np.cumsum(sizes[others])[:-1]]), dtype=np.int64)
        linked = others[100 * both >= percent * (sizes[others] + sizes[i] - both)]
        if len(linked):
            merged = np.unique(np.append(label[linked], label[i]))
            label[np.isin(label, merged)] = merged[0]
            if left is None and (label == label[0]).all():
                break
    return label


def _verified(group: pa.Table, percent: int) -> pa.Table:
    """Edges (a, b) that tie together the linked members of one pair of blocks, or of a block with itself."""
    a, b = group["block_a"][0].as_py(), group["block_b"][0].as_py()
    order = np.argsort(np.where(group["block"].to_numpy() == a, 0, 1), kind="stable")
    sets = [s for part in shingle_sets(group["text"].combine_chunks()) for s in part]
    ids, known = group["rep"].to_numpy()[order], group["component"].to_numpy()[order]
    left = None if a == b else int((group["block"].to_numpy() == a).sum())
    label = link_sets([sets[k] for k in order], percent, left, known)
    tied = np.flatnonzero(label != np.arange(len(label)))
    return pa.table({"a": pa.array(ids[tied], pa.int64()), "b": pa.array(ids[label[tied]], pa.int64())})


def _compared(placed: DataFrame, texts: DataFrame, pairs: Column, percent: int) -> DataFrame:
    """Edges between linked members; ``placed`` has rep, bucket, component and block, ``pairs`` the block pairs of a row."""
    each = placed.withColumn("_pair", F.explode(pairs)).select("rep", "bucket", "component", "block", "_pair.*")
    groups = each.join(texts, "rep").groupBy("bucket", "block_a", "block_b")
    # Written first, so that a task runs one Python worker at a time.
    return materialize(groups.applyInArrow(lambda group: _verified(group, percent), "a long, b long"))


def _block_pair(a: Column, b: Column) -> Column:
    return F.struct(F.least(a, b).cast("int").alias("block_a"), F.greatest(a, b).cast("int").alias("block_b"))


def _links_with_first(members: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Compares each member with the first one of its buckets, which is block 0 and meets every other block."""
    pairs = members.select("first", "rep").distinct()
    stars = pairs.join(pairs.groupBy("first").agg(F.count(F.lit(1)).alias("n")), "first")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    is_first = F.col("rep") == F.col("first")
    block = F.when(is_first, 0).otherwise(1 + F.pmod(F.xxhash64("rep"), blocks)).cast("int")
    placed = stars.select("rep", F.col("first").alias("bucket"), F.col("rep").alias("component"), block.alias("block"), blocks.alias("blocks"))
    met = F.when(F.col("block") == 0, F.sequence(F.lit(1), F.col("blocks"))).otherwise(F.array("block"))
    return _compared(placed, texts, F.transform(met, lambda k: _block_pair(F.lit(0), k)), percent)


def _links_between_components(members: DataFrame, texts: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Compares members of different components in a bucket.

    All but the largest component come first among the blocks, and only pairs with
    at least one of these blocks are compared, so a bucket that is one large
    component and a few others costs no more than the few against all.
    """
    known = members.join(components, F.col("rep") == F.col("node"), "left").select(
        F.col("band").alias("bucket"), "rep", F.coalesce("component", "rep").alias("component")
    )
    parts = known.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"))
    largest = F.max(F.struct("n", "component"))
    # In a bucket of two, the only pair has been compared.
    open_buckets = parts.groupBy("bucket").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("parts"), largest.alias("most"))
    open_buckets = open_buckets.where("n > 2 and parts > 1").select("bucket", "n", "most")
    whole = F.col("n") <= BLOCK
    few = F.when(whole, 1).otherwise(F.ceil((F.col("n") - F.col("most.n")) / BLOCK)).cast("int")
    many = F.when(whole, 0).otherwise(F.ceil(F.col("most.n") / BLOCK)).cast("int")
    dealt = F.xxhash64("rep")
    outside = whole | (F.col("component") != F.col("most.component"))
    block = F.when(outside, F.pmod(dealt, F.col("few"))).otherwise(F.col("few") + F.pmod(dealt, F.greatest("many", F.lit(1))))
    sized = known.join(open_buckets.withColumns({"few": few, "many": many}), "bucket")
    placed = sized.select("rep", "bucket", "component", block.cast("int").alias("block"), "few", "many")
    met = F.sequence(F.lit(0), F.col("few") + F.when(F.col("block") < F.col("few"), F.col("many")).otherwise(0) - 1)
    return _compared(placed, texts, F.transform(met, lambda k: _block_pair(k, F.col("block"))), percent)


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 85) -> DataFrame:
    """One row per document: key, ``n_shingles`` and ``component_id``, the smallest key it is linked with.

    ``key`` is an integer that names one document.  Rows with a null key come back
    with a null component.
    """
    signature = _signatures(percent)
    signed = materialize(docs.select(F.col(key).cast("long").alias("id"), signature(F.col(text)).alias("s")).select("id", "s.*"))
    same = ["n_shingles", "set_a", "set_b"]
    filled = signed.where("n_shingles > 0 and id is not null")
    sets = materialize(filled.groupBy(*same).agg(F.min(F.struct("id", "bands")).alias("first")).select(*same, "first.*"))

    banded = sets.select(F.col("id").alias("rep"), F.explode("bands").alias("band"))
    hashed = [F.bit_xor(F.xxhash64("rep", F.lit(k))).alias(f"x{k}") for k in (0, 1)]
    shared = banded.groupBy("band").agg(F.min("rep").alias("first"), F.count(F.lit(1)).alias("n"), *hashed).where("n > 1")
    # Buckets with the same members are one.
    buckets = shared.groupBy("first", "n", "x0", "x1").agg(F.min("band").alias("band")).select("band", "first")
    members = materialize(banded.join(buckets, "band"))
    texts = docs.select(F.col(key).cast("long").alias("rep"), F.col(text).alias("text"))
    texts = materialize(texts.join(members.select("rep").distinct(), "rep"))
    near_first = _links_with_first(members, texts, percent)
    between = _links_between_components(members, texts, connected_components(near_first), percent)
    found = connected_components(near_first.union(between))
    whole = sets.join(found, F.col("id") == F.col("node"), "left").select(
        *[F.col(c).alias(f"_{c}") for c in same], F.coalesce("component", "id").alias("_component")
    )
    alike = F.lit(True)
    for c in same:
        alike &= F.col(c) == F.col(f"_{c}")
    return signed.join(whole, alike, "left").select(
        F.col("id").alias(key), "n_shingles", F.coalesce("_component", "id").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 85) -> DataFrame:
    """``docs`` with one document of each component, that of the smallest key; rows with a null key stay."""
    dropped = near_copies(docs, key, text, percent).where(F.col(key) != F.col("component_id")).select(F.col(key).alias("_dropped"))
    return docs.join(dropped, F.col(key) == F.col("_dropped"), "left_anti")
