"""Byte-pair encoding and decoding with a segment tree over adjacent pair ranks.

A word starts as its bytes.  The leaves of a segment tree hold the merge ranks of
adjacent symbols, so the root always names the leftmost pair of the lowest rank;
merging it changes three leaves, each in logarithmic time, until no pair can merge.
A very long word therefore costs ``n log n``.

The vocabulary is a ``tokenizers`` JSON file of the kind that lower-cases text,
drops white space and marks the end of each word; it is read where the job starts
and travels to the tasks (a few megabytes).  A null text encodes to no tokens, and
no tokens decode to an empty text.
"""

from __future__ import annotations

import functools
import json
import string
import unicodedata
from collections.abc import Iterator
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex, normalizers, pre_tokenizers
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

NO_PAIR = 1 << 60
#: Words, and rarer pieces between spaces, after which a task forgets those that did not recur.
REMEMBERED = 200_000
#: Texts whose ids and decoded text a task holds at once.
TOGETHER = 500
#: Words merged in step, so that their trees stay in a processor's cache.
IN_STEP = 4096
SPACE = r"\t-\r\x85\p{Z}"
SPACE_BYTE, LETTER, SIGN, DIGIT, RARE = range(5)


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte: itself if printable, else one from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


BYTE_LETTERS = _byte_letters()


def _byte_kinds() -> np.ndarray:
    """What each byte of lower-cased text is.

    ``RARE`` bytes are those of other scripts, control characters, the apostrophe, whose
    words depend on what follows, and capitals, which only mark special tokens.
    """
    kinds = np.full(256, RARE, np.uint8)
    for kind, letters in (
        (SPACE_BYTE, b"\t\n\v\f\r "), (LETTER, string.ascii_lowercase.encode()), (DIGIT, string.digits.encode()),
        (SIGN, string.punctuation.replace("'", "").encode()),
    ):
        kinds[list(letters)] = kind
    return kinds


BYTE_KINDS = _byte_kinds()


def cut_words(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Cuts lower-cased UTF-8 text into runs of letters, runs of signs and single digits; pieces with rare bytes stay whole.

    Returns where each word starts, whether it is such a piece, the bytes without white space, and its start in those.
    """
    kinds = BYTE_KINDS[data]
    if len(rare := np.flatnonzero(kinds == RARE)):
        gaps = np.concatenate([[-1], np.flatnonzero(kinds == SPACE_BYTE), [len(data)]])
        piece = np.searchsorted(gaps, rare)
        piece = piece[np.diff(piece, prepend=-1) > 0]
        edges = np.zeros(len(data) + 1, np.int8)
        edges[gaps[piece - 1] + 1] += 1
        edges[gaps[piece]] -= 1
        kinds[np.cumsum(edges[:-1], dtype=np.int8) > 0] = RARE
    begins = kinds == DIGIT
    begins[:1] = True
    begins[1:] |= kinds[1:] != kinds[:-1]
    solid = kinds != SPACE_BYTE
    starts = np.flatnonzero(begins & solid)
    return starts, kinds[starts] == RARE, data[solid], np.flatnonzero(begins[solid])


@functools.lru_cache(maxsize=1)
def newer_letters() -> tuple[dict[int, str], dict[str, str]]:
    """How the ``tokenizers`` library treats letters and digits newer than Python's Unicode tables.

    Returns the lower case of those it has one for, and those that ``regex`` finds
    with ``\\p{L}`` and ``\\p{N}`` but the library does not.  Each library has the
    tables of another Unicode version, so this is asked of them, not written down.
    """
    unassigned = "".join(c for c in map(chr, range(0x110000)) if unicodedata.category(c) == "Cn")
    unknown = {}
    for kind in (r"\p{L}", r"\p{N}"):
        ours = "".join(regex.findall(f"{kind}+", unassigned))
        found = pre_tokenizers.Split(Regex(f"{kind}+"), "removed", invert=True).pre_tokenize_str(ours)
        if missing := set(ours).difference(*(part for part, _ in found)):
            unknown[kind] = "".join(sorted(missing))
    letters = "".join(regex.findall(r"\p{L}+", unassigned))
    lowered = normalizers.Lowercase().normalize_str(letters)
    return {ord(a): b for a, b in zip(letters, lowered) if a != b}, unknown


class Vocabulary:
    """Merges, ids and the split pattern of one vocabulary file."""

    def __init__(self, definition: str):
        data = json.loads(definition)
        model = data["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.end = model["end_of_word_suffix"] or ""
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks = {}
        for rank, (a, b) in enumerate(pairs):
            self.ranks[self.ids[a], self.ids[b]] = (rank, self.ids[a + b])
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        # Lower-cased text holds no capitals, so these pieces stand for nothing else.
        self.marks = {f"S{i}".encode(): np.int32(i).tobytes() for i in self.special.values()}
        strings = {i: t for t, i in (self.ids | self.special).items()}
        self.strings = pa.array([strings.get(i, "") for i in range(max(strings) + 1)])
        split = next(p["pattern"]["Regex"] for p in data["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        split = split.replace(r"\s", SPACE)
        self.words = regex.compile(split)
        self.lower, unknown = newer_letters()
        self.newer_upper, self.newer_signs = frozenset(map(chr, self.lower)), frozenset().union(*unknown.values())
        for kind, signs in unknown.items():
            split = split.replace(kind, f"[{kind}--[{signs}]]")
        self.words_with_signs = regex.compile(f"(?V1){split}")
        self.apart = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.pairs = _PairTable(self.ranks)
        self.merged_ids = np.array([merged for _, merged in self.ranks.values()])
        self.byte_ids = np.array([self.ids[c] for c in BYTE_LETTERS])
        self.last_byte_ids = np.array([self.ids[c + self.end] for c in BYTE_LETTERS])
        # All pairs of single bytes; the last row and column stand for no symbol, -1.
        n = int(max(self.byte_ids.max(), self.last_byte_ids.max())) + 2
        self.byte_ranks = self.pairs.ranks(*np.meshgrid(np.arange(n), np.arange(n), indexing="ij"))
        self.byte_ranks[-1], self.byte_ranks[:, -1] = NO_PAIR, NO_PAIR
        # Words recur with different signs around them, so both they and whole pieces with rare letters are remembered.
        self.merged, self.known = _Memory(), _Memory()

    def merge_word(self, word: str) -> list[int]:
        """The ids of one word that the split pattern gave."""
        letters = [BYTE_LETTERS[b] for b in word.encode("utf-8", "replace")]
        letters[-1] += self.end
        symbols = [self.ids[x] for x in letters]
        n, ranks = len(symbols), self.ranks
        size = 1 << max(0, n - 2).bit_length()
        # A leaf is rank * n + place, so the least leaf is the leftmost of the lowest rank.
        tree = [NO_PAIR] * (2 * size)
        merged = [0] * n
        for i in range(n - 1):
            if pair := ranks.get((symbols[i], symbols[i + 1])):
                tree[size + i], merged[i] = pair[0] * n + i, pair[1]
        for k in range(size - 1, 0, -1):
            tree[k] = min(tree[2 * k], tree[2 * k + 1])
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))

        def put(i: int, j: int) -> None:
            """Sets the leaf of the pair of symbols i and j; j = n: there is none."""
            pair = ranks.get((symbols[i], symbols[j])) if j < n else None
            value = NO_PAIR
            if pair:
                value, merged[i] = pair[0] * n + i, pair[1]
            k = size + i
            while k and tree[k] != value:
                tree[k] = value
                value = min(value, tree[k ^ 1])
                k >>= 1

        while n > 1 and tree[1] < NO_PAIR:
            i = tree[1] % n
            j = after[i]
            symbols[i], symbols[j] = merged[i], -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            if j < n - 1:
                put(j, n)
            put(i, after[i])
            if before[i] >= 0:
                put(before[i], i)
        return [s for s in symbols if s >= 0]

    def merge_words(self, words: list[str]) -> Iterator[tuple[str, tuple[int, ...]]]:
        """:meth:`merge_word` for many words: the trees of words of like size are worked in step."""
        for word, ids in self._merge_all([w.encode("utf-8", "replace") for w in words]):
            yield word.decode(), tuple(np.frombuffer(ids, np.int32).tolist())

    def _merge_all(self, words: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """The ids of each word as 32-bit numbers, which take less memory and are joined faster than lists."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        done = 0
        for leaves in (4, 8, 16, 32):
            group = np.flatnonzero((sizes > done) & (sizes <= leaves))
            done = leaves
            for part in np.split(group, range(IN_STEP, len(group), IN_STEP)) if len(group) else ():
                raw = [words[k] for k in part.tolist()]
                yield from zip(raw, self._merge_in_step(raw, sizes[part], leaves))
        for k in np.flatnonzero(sizes > done).tolist():
            yield words[k], np.array(self.merge_word(words[k].decode()), np.int32).tobytes()

    def _merge_in_step(self, raw: list[bytes], sizes: np.ndarray, leaves: int) -> list[bytes]:
        m, width = len(raw), leaves + 1
        begins = np.cumsum(sizes) - sizes
        row = np.repeat(np.arange(m), sizes)
        letters = np.frombuffer(b"".join(raw), np.uint8)
        # A place behind the last symbol holds -1, which pairs with nothing.
        symbols = np.full((m, width), -1, np.int64)
        symbols[row, np.arange(len(letters)) - begins[row]] = self.byte_ids[letters]
        symbols[np.arange(m), sizes - 1] = self.last_byte_ids[letters[begins + sizes - 1]]
        tree = np.full((m, 2 * leaves), NO_PAIR, np.int64)
        rank = self.byte_ranks[symbols[:, :-1], symbols[:, 1:]]
        tree[:, leaves:] = np.where(rank < NO_PAIR, rank * leaves + np.arange(leaves), NO_PAIR)
        level = leaves
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2
        after = np.minimum(np.tile(np.arange(1, width + 1), (m, 1)), leaves)
        before = np.tile(np.arange(-1, leaves), (m, 1))
        flat_tree, flat, flat_after, flat_before = tree.ravel(), symbols.ravel(), after.ravel(), before.ravel()
        live = np.flatnonzero(tree[:, 1] < NO_PAIR)
        while len(live):
            least, base, root = flat_tree[live * 2 * leaves + 1], live * width, live * 2 * leaves
            i = least % leaves
            j = flat_after[base + i]
            k = flat_after[base + j]
            h = flat_before[base + i]
            flat[base + i] = self.merged_ids[least // leaves]
            flat[base + j] = -1
            flat_after[base + i] = k
            flat_before[base + k] = i
            rank = self.pairs.ranks(flat[base + i], flat[base + k])
            leaf = [np.where(rank < NO_PAIR, rank * leaves + i, NO_PAIR)]
            front = np.maximum(h, 0)
            rank = self.pairs.ranks(np.where(h < 0, -1, flat[base + front]), flat[base + i])
            leaf.append(np.where(rank < NO_PAIR, rank * leaves + front, NO_PAIR))
            # The pair that began with the second symbol is gone; then come the merged symbol's two pairs.
            gone = j < leaves
            flat_tree[(root + leaves + j)[gone]] = NO_PAIR
            flat_tree[root + leaves + i] = leaf[0]
            flat_tree[(root + leaves + front)[h >= 0]] = leaf[1][h >= 0]
            for changed in (np.minimum(j, leaves - 1), i, front):
                node = (leaves + changed) >> 1
                while node[0]:
                    at = root + 2 * node
                    flat_tree[root + node] = np.minimum(flat_tree[at], flat_tree[at + 1])
                    node >>= 1
            live = live[flat_tree[root + 1] < NO_PAIR]
        kept = symbols >= 0
        ids, ends = symbols[kept].astype(np.int32).tobytes(), (4 * np.cumsum(kept.sum(axis=1))).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def _split(self, piece: str) -> list[bytes]:
        """The words that the split pattern finds."""
        if piece.isalpha():
            return [piece.encode()]
        words = self.words if self.newer_signs.isdisjoint(piece) else self.words_with_signs
        return [word.encode() for word in words.findall(piece)]

    def _lowered(self, text: str) -> str:
        """The text in lower case; special tokens in it become their marks."""
        if self.apart and len(parts := self.apart.split(text)) > 1:
            return " ".join(f"S{self.special[p]}" if p in self.special else self._lowered(p) for p in parts)
        if text.isascii():
            return text.lower()
        lowered = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        if not self.newer_upper.isdisjoint(lowered):
            lowered = lowered.translate(self.lower)
        return lowered

    def _ids_of(self, words: list[bytes], rare: list[bool]) -> list[bytes]:
        """The ids of different words; those that are ``rare`` are pieces still to be split."""
        new = {piece: self._split(piece.decode()) for piece in self.known.missing({*compress(words, rare)})}
        plain = {w for w, r in zip(words, rare) if not r}.union(*new.values())
        unmerged = self.merged.missing(plain)
        self.merged.found.update(self._merge_all([*unmerged]))
        merged, known = self.merged.found, self.known.found
        known.update((piece, self.marks.get(piece) or b"".join(merged[w] for w in own)) for piece, own in new.items())
        return [known[w] if r else merged[w] for w, r in zip(words, rare)]

    def encode_to_arrays(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and how many belong to the first 0, 1, 2 ... texts."""
        lowered = [self._lowered(text or "").encode("utf-8", "replace") for text in texts]
        starts, rare, solid, offsets = cut_words(np.frombuffer(b"\n".join(lowered), np.uint8))
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        buffers = [None, pa.py_buffer(np.append(offsets, len(solid))), pa.py_buffer(solid)]
        words = pa.Array.from_buffers(pa.large_binary(), len(offsets), buffers).dictionary_encode()
        place = words.indices.to_numpy()
        split = np.zeros(len(words.dictionary), bool)
        split[place[rare]] = True
        # Each different word is looked up once, however often the texts repeat it.
        own = self._ids_of(words.dictionary.to_numpy(zero_copy_only=False).tolist(), split.tolist())
        sizes = np.fromiter(map(len, own), np.int64, len(own)) // 4
        ids = pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), np.frombuffer(b"".join(own), np.int32))
        ends = np.cumsum([0, *(len(text) + 1 for text in lowered)])
        before = np.append(0, np.cumsum(sizes[place]))
        return ids.take(words.indices).flatten().to_numpy(), before[np.searchsorted(starts, ends)]

    def encode_all(self, texts: list[str | None]) -> list[list[int]]:
        """The ids of whole texts; strings of special tokens in them become those tokens."""
        ids, ends = self.encode_to_arrays(texts)
        return [ids[a:b].tolist() for a, b in pairwise(ends.tolist())]

    def encode(self, text: str | None) -> list[int]:
        return self.encode_all([text])[0]


class _Memory:
    """Ids found before.  When it is full, what recurs is kept and the rest forgotten, so common words are merged once."""

    def __init__(self):
        self.found: dict[bytes, bytes] = {}
        self.earlier: dict[bytes, bytes] = {}

    def missing(self, keys: set[bytes]) -> set[bytes]:
        """The keys without ids; those of all others are in ``found`` until the next call."""
        if len(self.found) > REMEMBERED:
            self.found, self.earlier = {}, self.found
        new = keys.difference(self.found)
        missing = new.difference(self.earlier)
        self.found.update((key, self.earlier[key]) for key in new - missing)
        return missing


class _PairTable:
    """Ranks of pairs of ids, looked up for whole arrays; pairs whose slot is taken go to a further table."""

    def __init__(self, ranks: dict[tuple[int, int], tuple[int, int]], bits: int = 18):
        self.shift, self.tables = np.uint64(64 - bits), []
        keys = np.array([a << 32 | b for a, b in ranks], np.int64)
        values = np.array([rank for rank, _ in ranks.values()], np.int64)
        while len(keys):
            slots = self._slots(keys, len(self.tables))
            _, first = np.unique(slots, return_index=True)
            held, found = np.full(1 << bits, -1, np.int64), np.full(1 << bits, NO_PAIR, np.int64)
            held[slots[first]], found[slots[first]] = keys[first], values[first]
            self.tables.append((held, found))
            keys, values = np.delete(keys, first), np.delete(values, first)

    def _slots(self, keys: np.ndarray, table: int) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15 + 2 * 0x1B873593 * table) >> self.shift).astype(np.int64)

    def ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The rank of each pair (a, b), NO_PAIR where there is none; -1 is no symbol."""
        keys = np.where((a < 0) | (b < 0), -2, a << 32 | b)
        out = np.full(keys.shape, NO_PAIR, np.int64)
        for k, (held, found) in enumerate(self.tables):
            slots = self._slots(keys, k)
            np.copyto(out, found[slots], where=held[slots] == keys)
        return out


@functools.lru_cache(maxsize=2)
def vocabulary(definition: str) -> Vocabulary:
    return Vocabulary(definition)


def read_vocabulary(spark: SparkSession, path: str) -> str:
    """The definition in the file at ``path``, on any storage that Spark reads."""
    return spark.read.text(path, wholetext=True).first()[0]


def _encoded(column: pa.Array, known: Vocabulary) -> pa.Array:
    parts = []
    for at in range(0, len(column), TOGETHER):
        ids, ends = known.encode_to_arrays(column.slice(at, TOGETHER).to_pylist())
        parts.append(pa.ListArray.from_arrays(ends.astype(np.int32), ids))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))


def _decoded(column: pa.Array, known: Vocabulary) -> pa.Array:
    texts = []
    for at in range(0, len(column), 500):
        part = column.slice(at, 500)
        lengths = pc.fill_null(pc.list_value_length(part), 0).to_numpy(zero_copy_only=False)
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        texts.append(pc.binary_join(pa.ListArray.from_arrays(offsets, known.strings.take(part.flatten())), " "))
    return pa.concat_arrays(texts) if texts else pa.array([], pa.string())


def encode(text: Column, definition: str) -> Column:
    """The token ids (array of int) of each text."""
    return F.arrow_udf(lambda column: _encoded(column, vocabulary(definition)), "array<int>")(text)


def decode(ids: Column, definition: str) -> Column:
    """The text that token ids stand for: the tokens' strings, special ones included, joined by spaces."""
    return F.arrow_udf(lambda column: _decoded(column, vocabulary(definition)), "string")(ids)


def encode_and_decode(text: Column, definition: str) -> Column:
    """Struct of ``ids`` and the text ``decoded`` from them, made by one Python worker instead of two."""

    def both(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            for at in range(0, len(column), TOGETHER):
                ids = _encoded(column.slice(at, TOGETHER), vocabulary(definition))
                yield pa.StructArray.from_arrays([ids, _decoded(ids, vocabulary(definition))], ["ids", "decoded"])

    return F.arrow_udf(both, "struct<ids:array<int>,decoded:string>")(text)
