"""Comparing two tokenizers by aligning their tokens on the bytes of every text.

One tokenizer is a byte-level vocabulary in a ``tokenizers`` JSON file, the other a
``sentencepiece`` model.  Both encode a space and the text; the byte offsets at which
tokens of both end cut them into groups, and all tokens of a group are linked with
each other.  How many documents hold a pair of linked ids says which token of one
vocabulary stands for which of the other.

Documents are shuffled by their full text, and every distinct text is encoded and
aligned once; pair counts are weighted by the number of its copies, and what was
measured is joined back to all documents.  Texts that are null or empty, or that a
tokenizer doesn't give back byte by byte, have no tokens and hold no pairs.
"""

from __future__ import annotations

import functools
import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.bpe import BYTE_LETTERS, read_vocabulary
from shoplens.sources.locations import run_folder

#: The split pattern of byte-level vocabularies.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The fast encoder's pattern search runs out of stack in very long white space; such texts take the other one.
LONG_SPACE = regex.compile(r"\s{1000}")
#: Bytes of text aligned at once, links written out one by one at once, and links of a group that is counted instead.
TOGETHER, EXPANDED, CROWDED = 1 << 20, 1 << 21, 1 << 12
#: Pairs whose counts are sent to all tasks, and parts of all documents that one text may hold before it is split.
FREQUENT, SHARES = 1 << 19, 1_000

MEASURES = ["n_a", "n_b", "n_groups", "n_links"]
ALIGNED = (
    "row long, digest binary, copies long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "pairs array<long>, times array<long>"
)


@dataclass(frozen=True)
class Tokenizers:
    """The definitions of both tokenizers, as they travel to the tasks."""

    byte_level: str
    pieces: bytes


def read_tokenizers(spark: SparkSession, byte_level: str, pieces: str) -> Tokenizers:
    """Reads a byte-level ``tokenizers`` JSON file and a ``sentencepiece`` model from any storage that Spark reads."""
    model = spark.read.format("binaryFile").load(pieces).select("content").first()[0]
    return Tokenizers(read_vocabulary(spark, byte_level), bytes(model))


class Aligner:
    """Both tokenizers with the bytes of every token."""

    def __init__(self, definitions: Tokenizers):
        data = json.loads(definitions.byte_level)
        special = {t["content"] for t in data["added_tokens"]}
        letters = {c: b for b, c in enumerate(BYTE_LETTERS)}
        ranks = {bytes(letters[c] for c in t): i for t, i in data["model"]["vocab"].items() if t not in special}
        self.fast = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.other = tokenizers.Tokenizer.from_str(definitions.byte_level)
        self.other.encode_special_tokens = True
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=definitions.pieces)
        own = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            own[i] = token
        self.bytes = [pa.array(own, pa.binary()), pa.array(map(self._piece, range(self.pieces.get_piece_size())), pa.binary())]
        self.sizes = [np.array([len(t.as_py()) for t in table], np.int64) for table in self.bytes]
        most = max(map(len, self.bytes))
        # Every id as text with each of the signs that can follow it.
        self.written = pa.array([f"{i}{sign}" for i in range(most) for sign in ",|;"], pa.string())

    def _piece(self, i: int) -> bytes:
        piece = self.pieces.id_to_piece(i)
        if self.pieces.is_byte(i):
            return bytes([int(piece[3:5], 16)])
        return piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> list[list[list[int]]]:
        """Ids of a space and each text by the byte-level vocabulary, and by the pieces, which add the space themselves."""
        spaced = [" " + t for t in texts]
        first = [
            self.other.encode(t, add_special_tokens=False).ids if LONG_SPACE.search(t) else self.fast.encode_ordinary(t)
            for t in spaced
        ]
        return [first, self.pieces.encode(texts, num_threads=1)]

    def _given_back(self, side: int, ids: list[list[int]], texts: list[bytes]) -> list[bool]:
        """Whether the joined bytes of each text's tokens are a space and the text."""
        flat = pa.array(np.concatenate([np.array(i, np.int64) for i in ids]))
        joined = self.bytes[side].take(flat)
        data = b"".join(joined.to_pylist()) if joined.offset else bytes(joined.buffers()[2] or b"")
        ends = np.cumsum([0, *self.sizes[side][flat.to_numpy()]])[np.cumsum([0, *map(len, ids)])].tolist()
        return [data[a:b] == b" " + t for a, b, t in zip(ends, ends[1:], texts)]

    def align(self, texts: list[str]) -> dict[str, list | np.ndarray | pa.Array]:
        """Measures of each text, its distinct linked pairs (first id * size of the second vocabulary + second id) and their links."""
        n = len(texts)
        ids = self.encode(texts)
        raw = [t.encode() for t in texts]
        good = [all(both) for both in zip(*(self._given_back(side, ids[side], raw) for side in (0, 1)))]
        a, b = ([np.array(i if ok else [], np.int64) for i, ok in zip(own, good)] for own in ids)
        count_a, count_b = np.array([*map(len, a)]), np.array([*map(len, b)])
        a, b = np.concatenate(a), np.concatenate(b)
        # Both sides cover the same bytes, so offsets over all texts at once are the same for both.
        end_a, end_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        shared = np.intersect1d(end_a, end_b, assume_unique=True)
        group_a, group_b = np.searchsorted(shared, end_a), np.searchsorted(shared, end_b)
        in_a, in_b = np.bincount(group_a, minlength=len(shared)), np.bincount(group_b, minlength=len(shared))
        text = np.repeat(np.arange(n), count_a)[np.cumsum(in_a) - in_a] if len(shared) else np.zeros(0, np.int64)
        links = np.cumsum([0, *(in_a * in_b)])
        bounds = np.searchsorted(text, np.arange(n + 1))
        key, times = self._pairs(a, b, in_a, in_b, text)
        span = len(self.bytes[0]) * len(self.bytes[1])
        offsets = np.searchsorted(key, np.arange(n + 1) * span).astype(np.int32)
        return {
            "n_a": count_a,
            "n_b": count_b,
            "n_groups": np.diff(bounds),
            "n_links": np.diff(links[bounds]),
            "groups_sha256": self._digests(a, b, group_a, group_b, in_a, in_b, count_a + count_b),
            "pairs": pa.ListArray.from_arrays(offsets, key % span),
            "times": pa.ListArray.from_arrays(offsets, times),
        }

    def _digests(self, a, b, group_a, group_b, in_a, in_b, tokens) -> list[str]:
        """SHA-256 of each text's groups, written like ``a1,a2|b1;a3|b2,b3``; empty for texts without tokens."""
        last_a = np.diff(group_a, append=-1) != 0
        last_b = np.diff(group_b, append=-1) != 0
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + (np.cumsum(in_b) - in_b)[group_a]] = 3 * a + last_a
        order[np.arange(len(b)) + np.cumsum(in_a)[group_b]] = 3 * b + 2 * last_b
        written = self.written.take(pa.array(order))
        ends = np.frombuffer(written.buffers()[1], np.int32)[np.cumsum([0, *tokens])].tolist()
        data = memoryview(written.buffers()[2] or b"")
        return [hashlib.sha256(data[s : e - 1]).hexdigest() if e > s else "" for s, e in zip(ends, ends[1:])]

    def _pairs(self, a, b, in_a, in_b, text) -> tuple[np.ndarray, np.ndarray]:
        """Distinct (text, pair) keys in order and how many links each has."""
        width, span = len(self.bytes[1]), len(self.bytes[0]) * len(self.bytes[1])
        start_a, start_b, links = np.cumsum(in_a) - in_a, np.cumsum(in_b) - in_b, in_a * in_b
        keys, times = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for g in np.flatnonzero(links > CROWDED):
            x, nx = np.unique(a[start_a[g] : start_a[g] + in_a[g]], return_counts=True)
            y, ny = np.unique(b[start_b[g] : start_b[g] + in_b[g]], return_counts=True)
            keys.append((text[g] * span + x[:, None] * width + y).ravel())
            times.append((nx[:, None] * ny).ravel())
        few = np.flatnonzero(links <= CROWDED)
        cuts = np.searchsorted(np.cumsum(links[few]), np.arange(0, links[few].sum() + EXPANDED, EXPANDED), "right")
        for lo, hi in zip(cuts, cuts[1:]):
            part = few[lo:hi]
            n = links[part]
            k = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            g = np.repeat(part, n)
            found = text[g] * span + a[start_a[g] + k // in_b[g]] * width + b[start_b[g] + k % in_b[g]]
            found, count = np.unique(found, return_counts=True)
            keys.append(found)
            times.append(count)
        if len(keys) == 2:
            return keys[1], times[1]
        key, place = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.zeros(len(key), np.int64)
        np.add.at(total, place, np.concatenate(times))
        return key, total


@functools.lru_cache(maxsize=1)
def aligner(definitions: Tokenizers) -> Aligner:
    return Aligner(definitions)


def align_distinct_texts(texts: DataFrame, definitions: Tokenizers) -> DataFrame:
    """Measures, digest and linked pairs of each row of ``texts`` (row, text, copies), whose texts are distinct and not empty."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False).astype(np.int64))
            at = 0
            while at < len(batch):
                before = sizes[at - 1] if at else 0
                to = max(at + 1, int(np.searchsorted(sizes, before + TOGETHER, "right")))
                part = batch.slice(at, to - at)
                own = part.column("text").to_pylist()
                found = aligner(definitions).align(own)
                digests = pa.array([hashlib.sha256(t.encode()).digest() for t in own], pa.binary())
                columns = [pa.array(v) if not isinstance(v, pa.Array) else v for v in found.values()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), digests, part.column("copies"), *columns], ["row", "digest", "copies", *found]
                )
                at = to

    return texts.mapInArrow(measured, ALIGNED)


def pair_counts(aligned: DataFrame, width: int) -> DataFrame:
    """Documents that hold each pair, and whether no other pair of its first id is held by more."""
    counts = aligned.select("copies", F.explode("pairs").alias("pair")).groupBy("pair").agg(F.sum("copies").alias("documents"))
    most = F.max("documents").over(Window.partitionBy(F.floor(F.col("pair") / width)))
    return counts.withColumn("best", F.col("documents") == most)


def _scores(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Per row of ``aligned``: links whose pair is the best of its first id, and the sum of all links' counts."""
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("l")).select(
        "row", F.col("l.pairs").alias("pair"), F.col("l.times").alias("times")
    )

    def summed(known: DataFrame) -> DataFrame:
        return known.groupBy("row").agg(
            F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
            F.sum(F.col("times") * F.col("documents")).alias("count_sum"),
        )

    distinct, held = counts.agg(F.count(F.lit(1)), F.sum("documents")).first()
    if distinct <= FREQUENT:
        return summed(links.join(F.broadcast(counts), "pair"))
    # At most FREQUENT pairs can hold more than that part of all; the others are rare enough to be shuffled by pair.
    frequent = F.col("documents") > held // FREQUENT
    common, rare = F.broadcast(counts.where(frequent)), counts.where(~frequent)
    parts = summed(links.join(common, "pair")).union(summed(links.join(common, "pair", "left_anti").join(rare, "pair")))
    return parts.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def align_documents(docs: DataFrame, definitions: Tokenizers, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``, ``count_sum``, ``groups_sha256``.

    The counts are of tokens by either tokenizer, groups, links, links whose pair is
    held by the most documents of all pairs of its first id, and the sum over links of
    the documents that hold their pair.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "token_alignment")
    texts = docs.select(F.col(text).alias("text")).where("text != ''").groupBy("text").agg(F.count(F.lit(1)).alias("copies"))
    rows = texts.withColumn("row", F.monotonically_increasing_id())
    align_distinct_texts(rows, definitions).write.parquet(f"{folder}/texts")
    aligned = spark.read.parquet(f"{folder}/texts")
    pair_counts(aligned, aligner(definitions).pieces.get_piece_size()).write.parquet(f"{folder}/pairs")
    scores = _scores(aligned, spark.read.parquet(f"{folder}/pairs"))

    # A text that holds more than one part in SHARES of all documents is joined in several pieces.
    total = aligned.agg(F.sum("copies")).first()[0] or 0
    pieces = F.ceil(F.col("copies") * SHARES / F.lit(max(total, 1))).cast("int")
    hot = aligned.where(F.col("copies") * SHARES > total).select("digest", pieces.alias("pieces"))
    measured = aligned.join(scores, "row", "left").select(
        "digest", F.explode(F.sequence(F.lit(0), pieces - 1)).alias("piece"), *MEASURES, "n_best", "count_sum", "groups_sha256"
    )
    digest = F.when(F.col(text) != "", F.unhex(F.sha2(text, 256))).alias("digest")
    placed = docs.select(F.col(key), digest).join(F.broadcast(hot), "digest", "left")
    placed = placed.withColumn("piece", F.pmod(F.xxhash64(key), F.coalesce("pieces", F.lit(1))).cast("int"))
    return placed.join(measured, ["digest", "piece"], "left").select(
        key,
        *[F.coalesce(c, F.lit(0)).alias(c) for c in [*MEASURES, "n_best", "count_sum"]],
        F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"),
    )
