"""Hashing the words of many texts at once with NumPy.

Texts arrive as the UTF-8 bytes of an Arrow column.  Both word rules used here
split at ASCII characters only, so words are runs of bytes, and every word gets the
64-bit value of a polynomial over its bytes, mixed so that all bits depend on it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes worked on at once; a text longer than that is hashed in pieces cut between words.
PIECE = 1 << 19
BASE = 0x9E3779B97F4A7C15
_powers: tuple[np.ndarray, np.ndarray] | None = None

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
#: Lower-case letters and digits of ASCII and everything beyond ASCII, for text in lower case.
ALPHANUMERIC = np.isin(np.arange(256), [*range(48, 58), *range(97, 123), *range(128, 256)])
#: Everything but ASCII white space.
NOT_SPACE = ~np.isin(np.arange(256), [32, *range(9, 14)])


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The base's powers and their inverses modulo 2**64, at least ``n`` of each."""
    global _powers
    if _powers is None or len(_powers[0]) < n:
        up, down = np.full(n, BASE, np.uint64), np.full(n, pow(BASE, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        _powers = np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)
    return _powers


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the offset where each text begins, with the last one's end; nulls are empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at.astype(np.int64) - at[0]


def _hash_words(data: np.ndarray, starts: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and hash of each word; ``starts`` are offsets at which a new text begins."""
    text = LOWER[data]
    word = is_word[text]
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    first[starts] = word[starts]
    before = starts[starts > 0] - 1
    last[before] = word[before]
    begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    up, down = powers(max(PIECE, len(data)))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((text.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=total[1:])
    return begin, mix((total[end] - total[begin]) * down[begin])


def word_hashes(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the number of words before each text (with the total last)."""
    found, places, at = [], [], 0
    while at < len(data):
        end = min(len(data), at + PIECE)
        if end < len(data):
            apart = np.flatnonzero(~is_word[LOWER[data[at:end]]])
            if len(apart):
                end = at + int(apart[-1]) + 1
            else:  # a word longer than a piece: go on to its end
                further = next((k for k in range(end, len(data), PIECE) if not is_word[LOWER[data[k : k + PIECE]]].all()), None)
                end = len(data) if further is None else further + int(np.flatnonzero(~is_word[LOWER[data[further : further + PIECE]]])[0]) + 1
        inside = offsets[(offsets >= at) & (offsets < end)] - at
        begin, hashes = _hash_words(data[at:end], inside, is_word)
        found.append(hashes)
        places.append(begin + at)
        at = end
    if not found:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(found), np.searchsorted(np.concatenate(places), offsets)


def hashed_groups(column: pa.Array, is_word: np.ndarray, size: int = 4 * PIECE) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """:func:`word_hashes` for one group of texts after another, each of about ``size`` bytes or one long text."""
    data, offsets = utf8(column)
    row = 0
    while row < len(column):
        to = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        own = offsets[row : to + 1]
        yield word_hashes(data[own[0] : own[-1]], own - own[0], is_word)
        row = to
