"""Identifying languages with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A group of three characters is
bound into one vector by shifting the letters' vectors by their place and
multiplying them; a text is the sum of its groups, and a language is the sum of
its texts.  A text gets the language whose vector, after the mean over all
languages is taken off, has the highest cosine with it.

Vectors derive from a seed and the code point alone, so every task makes the same
ones.  Characters that are no letters act as spaces.  A null text or one without
letters is ``und`` with score 0; of equal languages the first by name wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 1024
SEED = 20_011
#: Texts are read in pieces, so a long one needs no more memory than a short one.
PIECE, CHUNK = 200_000, 250_000
#: Numbers in the table of texts by character groups that is worked on at once.
CELLS = 1 << 21
#: Character groups whose vectors are held at once.
BOUND = 2_048
UNKNOWN = "und"
#: Random letters and languages without a profile score about 0.05, and seldom over 0.11, at any length.  Labelled
#: documents score 0.13 and more once they have so many letters; shorter ones can score as low as junk.
LEAST_SCORE, ENOUGH_LETTERS = 0.12, 150
MAX_LANGUAGES = 8_192

_letters: np.ndarray | None = None


def _is_letter() -> np.ndarray:
    global _letters
    if _letters is None:
        _letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    return _letters


def _letter_vectors(codes: np.ndarray) -> np.ndarray:
    """One row of +1 and -1 for each code point; 32 is the space."""
    x = codes.astype(np.uint64)[:, None] * np.uint64(DIMENSIONS) + np.arange(DIMENSIONS, dtype=np.uint64) + np.uint64(SEED)
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return np.where((x >> np.uint64(40)) & np.uint64(1), 1, -1).astype(np.float32)


def _pieces(texts: list[str | None]) -> Iterator[list[tuple[int, str]]]:
    """Chunks of (row, piece); a piece has one more character on each side of those it stands for."""
    chunk, size = [], 0
    for row, text in enumerate(texts):
        padded = f" {text.lower()} " if text else ""
        for at in range(0, max(0, len(padded) - 2), PIECE):
            chunk.append((row, padded[at : at + PIECE + 2]))
            size += len(chunk[-1][1])
            if size >= CHUNK:
                yield chunk
                chunk, size = [], 0
    if chunk:
        yield chunk


def text_vectors(texts: list[str | None], groups: np.ndarray | None = None) -> np.ndarray:
    """The summed vector of each text, or of each group where ``groups`` numbers the texts' groups."""
    groups = np.arange(len(texts)) if groups is None else groups
    out = np.zeros((int(groups.max(initial=-1)) + 1, DIMENSIONS))
    for chunk in _pieces(texts):
        codes = np.frombuffer("".join(p for _, p in chunk).encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = np.where(_is_letter()[codes], codes, 32)
        used = np.zeros(0x110000, bool)
        used[codes] = True
        alphabet = np.flatnonzero(used)
        place = np.zeros(0x110000, np.int32)
        place[alphabet] = np.arange(len(alphabet))
        dense, n = place[codes].astype(np.int64), len(alphabet)
        lengths = np.array([len(p) for _, p in chunk])
        ends = np.cumsum(lengths)
        middle = codes[1:-1] != 32
        for edge in (ends - lengths, ends - 1):
            inner = edge[(edge > 0) & (edge < len(codes) - 1)]
            middle[inner - 1] = False
        keys = ((dense[:-2] * n + dense[1:-1]) * n + dense[2:])[middle]
        if not len(keys):
            continue
        if n**3 <= 1 << 20:
            there = np.bincount(keys, minlength=n**3) > 0
            distinct = np.flatnonzero(there)
            column = (np.cumsum(there) - 1)[keys]
        else:
            distinct, column = np.unique(keys, return_inverse=True)
        rows, local = np.unique(groups[[r for r, _ in chunk]], return_inverse=True)
        row = np.repeat(local, lengths)[1:-1][middle]
        letters = _letter_vectors(alphabet)
        first, second = np.roll(letters, 2, axis=1), np.roll(letters, 1, axis=1)
        width = min(BOUND, max(256, CELLS // len(rows)))
        for at in range(0, len(distinct), width):  # texts in large alphabets have very many groups
            part = distinct[at : at + width]
            own = slice(None) if len(part) == len(distinct) else (column >= at) & (column < at + len(part))
            counts = np.bincount(row[own] * len(part) + column[own] - at, minlength=len(rows) * len(part))
            bound = first[part // (n * n)] * second[part // n % n] * letters[part % n]
            out[rows] += counts.reshape(len(rows), -1).astype(np.float32) @ bound
    return out


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """Sums the vectors of all texts of each non-null language; needs a distributed pass over ``docs``."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for part in (batch.slice(at, 1_000) for batch in batches for at in range(0, len(batch), 1_000)):
            names, group = np.unique(np.array(part.column(1).to_pylist(), object), return_inverse=True)
            for name, vector in zip(names, text_vectors(part.column(0).to_pylist(), group)):
                sums[name] = sums.get(name, 0) + np.rint(vector).astype(np.int64)
        for name, vector in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * DIMENSIONS), pa.array(np.arange(DIMENSIONS, dtype=np.int32)), pa.array(vector)],
                ["lang", "place", "value"],
            )

    known = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(text, lang)
    sums = known.mapInArrow(profile, "lang string, place int, value long").groupBy("lang", "place").agg(F.sum("value"))
    profiles: dict[str, np.ndarray] = {}
    for name, place, value in sums.limit(MAX_LANGUAGES * DIMENSIONS + 1).toLocalIterator():
        if len(profiles) > MAX_LANGUAGES:
            raise ValueError(f"more than {MAX_LANGUAGES} languages: is {lang!r} the language column?")
        profiles.setdefault(name, np.zeros(DIMENSIONS))[place] = value
    return {k: profiles[k] for k in sorted(profiles) if profiles[k].any()}


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """Adds ``lang_pred`` and ``score`` (the cosine, 0 to 1) to every row; other columns pass through."""
    names = [*profiles] or [UNKNOWN]
    unit = np.array([v / np.linalg.norm(v) for v in profiles.values()]) if profiles else np.zeros((1, DIMENSIONS))
    mean = unit.mean(axis=0) if len(names) > 1 else np.zeros(DIMENSIONS)
    towards = unit - mean
    towards /= np.maximum(np.linalg.norm(towards, axis=1, keepdims=True), 1e-12)

    def predict(column: pa.Array) -> pa.Array:
        best, score = [], []
        for at in range(0, len(column), 1_000):
            vectors = text_vectors(column.slice(at, 1_000).to_pylist()).astype(np.float64)
            norms = np.linalg.norm(vectors, axis=1)
            vectors = vectors / np.maximum(norms, 1e-12)[:, None] - mean
            cosine = vectors @ towards.T / np.maximum(np.linalg.norm(vectors, axis=1), 1e-12)[:, None]
            top = cosine.argmax(axis=1)
            best += [names[k] if n else UNKNOWN for k, n in zip(top, norms)]
            score.append(np.where(norms > 0, np.clip(cosine[np.arange(len(top)), top], 0, 1), 0))
        return pa.StructArray.from_arrays(
            [pa.array(best, pa.string()), pa.array(np.concatenate(score or [np.zeros(0)]))], ["lang", "score"]
        )

    found = docs.withColumn("_found", F.arrow_udf(predict, "lang string, score double")(F.col(text)))
    return found.withColumns({"lang_pred": F.col("_found.lang"), "score": F.col("_found.score")}).drop("_found")


def in_known_language(docs: DataFrame, profiles: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """``docs`` without texts that have no letters and without long ones that resemble no language of ``profiles``.

    Texts too short to tell stay, and without profiles every text with letters does.
    """
    if not profiles:
        return docs.where(F.col(text).rlike(r"\p{L}"))
    letters = F.length(F.regexp_replace(text, r"\P{L}+", ""))
    found = identify_languages(docs, profiles, text).where(F.col("lang_pred") != UNKNOWN)
    return found.where((F.col("score") >= LEAST_SCORE) | (letters < ENOUGH_LETTERS)).select(*docs.columns)
