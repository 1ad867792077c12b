"""Finding benchmark passages in documents with suffix arrays.

Each task sorts the word suffixes of its documents, shard by shard, by their first
ten words.  Every suffix of every benchmark item is then looked up in each shard by
binary search: the suffixes that share its first ten words lie side by side.
Matches that continue one another are joined, which gives the longest verbatim
matches with their places; documents with any match can be removed.

Words are runs of ASCII letters and digits and of everything beyond ASCII, in ASCII
lower case, compared by 64-bit hashes.  An item with fewer than ten words is
matched whole.  Null and empty texts and items without words match nothing; items
with a null id still mark words but are not listed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.words import ALPHANUMERIC, hashed_groups, utf8, word_hashes
from shoplens.sources.checkpoints import materialize

WINDOW = 10
#: Benchmark text that travels to the tasks at once; a larger benchmark is searched for in several blocks.
BLOCK_BYTES = 8 << 20
MATCH = "array<struct<start:int,n:int,item:string>>"


def _join(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([*parts, np.zeros(0, np.int64)]).astype(np.int64)


@dataclass
class Passages:
    """Every window of some benchmark items: where it starts in ``words``, its length and its item."""

    words: np.ndarray
    at: np.ndarray
    n: np.ndarray
    item: np.ndarray
    names: list[str | None]

    @classmethod
    def of(cls, rows: list[tuple[str | None, str]]) -> Passages:
        data, offsets = utf8(pa.array([t for _, t in rows], pa.large_string()))
        words, first = word_hashes(data, offsets, ALPHANUMERIC)
        at, n, item = [], [], []
        for k, (a, b) in enumerate(zip(first, first[1:])):
            starts = np.arange(a, max(a + (b > a), b - WINDOW + 1))
            at.append(starts)
            n.append(np.full(len(starts), min(WINDOW, b - a)))
            item.append(np.full(len(starts), k))
        return cls(words, _join(at), _join(n), _join(item), [name for name, _ in rows])


def _keys(words: np.ndarray, at: np.ndarray | None = None) -> list[np.ndarray]:
    """The suffixes' first ten words as three numbers, 16 bits of hash for each word."""
    short = np.concatenate([words >> np.uint64(48), np.zeros(WINDOW, np.uint64)])
    n = len(words)
    pick = (lambda k: short[k : k + n]) if at is None else (lambda k: short[at + k])
    groups = ((0, 1, 2, 3), (4, 5, 6, 7), (8, 9))
    return [sum(pick(k) << np.uint64(48 - 16 * i) for i, k in enumerate(g)) for g in groups]


def suffix_array(words: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Places of all suffixes ordered by their keys, and the keys in that order."""
    keys = _keys(words)
    order = np.argsort(keys[0])
    first = keys[0][order]
    same = np.zeros(len(order) + 1, bool)
    same[1:-1] = first[1:] == first[:-1]
    tied = np.flatnonzero(same[1:] | same[:-1])
    among = order[tied]
    order[tied] = among[np.lexsort((keys[2][among], keys[1][among], keys[0][among]))]
    return order, [first, keys[1][order], keys[2][order]]


def find_passages(words: np.ndarray, ends: np.ndarray, passages: Passages) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``words`` where windows occur and the windows' numbers; ``ends``: of each word's text."""
    none = np.zeros(0, np.int64)
    if not len(words) or not len(passages.at):
        return none, none
    order, keys = suffix_array(words)
    wanted = _keys(passages.words, passages.at)
    fewer = np.clip(4 - passages.n, 0, 4).astype(np.uint64) * np.uint64(16)
    spare = (np.uint64(1) << fewer) - np.uint64(1)  # what may follow a passage of under four words
    low = np.searchsorted(keys[0], wanted[0] & ~spare, "left")
    high = np.searchsorted(keys[0], wanted[0] | spare, "right")
    places, windows = [], []
    for w in np.flatnonzero(high > low):
        a, b, n = low[w], high[w], passages.n[w]
        for level in (1, 2):
            if n < 4 * level + (4 if level == 1 else 2):
                break  # the rest is compared word by word
            a, b = a + np.searchsorted(keys[level][a:b], wanted[level][w], "left"), a + np.searchsorted(keys[level][a:b], wanted[level][w], "right")
        if b > a:
            places.append(order[a:b])
            windows.append(np.full(b - a, w))
    if not places:
        return none, none
    place, window = np.concatenate(places), np.concatenate(windows)
    good = place + passages.n[window] <= ends[place]
    place, window = place[good], window[good]
    for k in range(WINDOW):
        more = passages.n[window] > k
        same = words[np.where(more, place + k, 0)] == passages.words[np.where(more, passages.at[window] + k, 0)]
        place, window = place[~more | same], window[~more | same]
    return place, window


def longest_matches(place: np.ndarray, window: np.ndarray, passages: Passages) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Joins windows that continue one another: first word, number of words and item of each match."""
    item, shift = passages.item[window], passages.at[window] - place
    order = np.lexsort((place, shift, item))
    place, item, shift, n = place[order], item[order], shift[order], passages.n[window][order]
    new = np.ones(len(place), bool)
    new[1:] = (item[1:] != item[:-1]) | (shift[1:] != shift[:-1]) | (place[1:] != place[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first, len(place))[1:] - 1
    return place[first], place[last] + n[last] - place[first], item[first]


def _matches(passages: Passages):
    def search(column: pa.Array) -> pa.Array:
        starts, sizes, items, counts, totals = [], [], [], [], []
        for words, first in hashed_groups(column, ALPHANUMERIC):
            place, window = find_passages(words, np.repeat(first[1:], np.diff(first)), passages)
            start, n, item = longest_matches(place, window, passages)
            text = np.searchsorted(first, start, "right") - 1
            order = np.argsort(text, kind="stable")
            starts.append((start - first[text])[order])
            sizes.append(n[order])
            items.append(item[order])
            counts.append(np.bincount(text, minlength=len(first) - 1))
            totals.append(np.diff(first))
        names = pa.array(passages.names or [None], pa.string()).take(pa.array(_join(items).astype(np.int64)))
        spans = pa.StructArray.from_arrays(
            [pa.array(_join(starts).astype(np.int32)), pa.array(_join(sizes).astype(np.int32)), names], ["start", "n", "item"]
        )
        lists = pa.ListArray.from_arrays(np.cumsum([0, *_join(counts)]).astype(np.int32), spans)
        return pa.StructArray.from_arrays([pa.array(_join(totals).astype(np.int64)), lists], ["n_words", "matches"])

    return F.arrow_udf(search, f"struct<n_words:long,matches:{MATCH}>")


def words_inside(matches: Column) -> Column:
    """How many words lie inside at least one match."""
    start = F.struct(F.lit(0).alias("to"), F.lit(0).cast("long").alias("n"))

    def step(held: Column, m: Column) -> Column:
        end = m["start"] + m["n"]
        new = F.greatest(end - F.greatest(held["to"], m["start"]), F.lit(0))
        return F.struct(F.greatest(held["to"], end).alias("to"), (held["n"] + new).alias("n"))

    return F.aggregate(F.array_sort(matches), start, step)["n"]


def _passages(items: DataFrame) -> Passages:
    return Passages.of([tuple(r) for r in items.collect()])


def _match_in_blocks(docs: DataFrame, items: DataFrame, blocks: int, text: str) -> DataFrame:
    """Adds ``n_words`` and ``matches``; matches are written for each block under a hash of the text that holds them."""
    texts = docs.select(F.sha2(F.col(text), 256).alias("_text_hash"), F.col(text).alias("t"))
    block_of = F.pmod(F.xxhash64("t", "i"), F.lit(blocks))
    parts = []
    for block in range(blocks):
        search = _matches(_passages(items.where(block_of == block)))
        held = texts.select("_text_hash", search(F.col("t")).alias("f")).where(F.size("f.matches") > 0)
        parts.append(materialize(held.select("_text_hash", "f.matches").dropDuplicates(["_text_hash"])))
    found = reduce(DataFrame.union, parts).groupBy("_text_hash").agg(F.flatten(F.collect_list("matches")).alias("matches"))
    counted = docs.withColumns({"_text_hash": F.sha2(F.col(text), 256), "n_words": _matches(Passages.of([]))(F.col(text))["n_words"]})
    none = F.array().cast(MATCH)
    return counted.join(found, "_text_hash", "left").withColumn("matches", F.coalesce("matches", none)).drop("_text_hash")


def match_benchmark(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Adds ``n_words``, ``n_hit``, ``items`` (distinct matched ids as strings, sorted) and ``matches`` to every row.

    ``matches`` holds (start, n, item): the first word, counted from 0, the number
    of words and the item of each longest match.  A benchmark of more than
    ``BLOCK_BYTES`` is searched for in blocks, one after another: the driver and each
    task hold one block at a time, and what a block finds is written before the next.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("i"), F.col(item_text).alias("t")).where("t is not null")
    size = items.agg(F.sum(F.octet_length("t") + 64)).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    if blocks == 1:
        matched = docs.withColumn("_found", _matches(_passages(items))(F.col(text)))
        matched = matched.withColumns({"n_words": F.col("_found.n_words"), "matches": F.col("_found.matches")}).drop("_found")
    else:
        matched = _match_in_blocks(docs, items, blocks, text)
    return matched.withColumns(
        {"n_hit": words_inside(F.col("matches")), "items": F.array_sort(F.array_distinct(F.array_compact(F.col("matches.item"))))}
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without those that contain a benchmark window; their columns stay as they are."""
    held = docs.select(F.struct(*[F.col(c) for c in docs.columns]).alias("_row"), F.col(text).alias("_text"))
    clean = match_benchmark(held, benchmark, "_text").where(F.col("n_hit") == 0)
    return clean.select("_row.*")
