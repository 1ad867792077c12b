"""Near copies, repeated strings, benchmark passages and vector links against brute force."""

import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import decontamination, near_copies, repeats, vectors
from shoplens.llm.components import connected_components


def components(ids, links):
    label = {i: i for i in ids}
    for _ in ids:
        before = dict(label)
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
        if label == before:
            break
    return label


def test_components_of_paths_cycles_and_loops(spark):
    edges = [(k + 1, k) for k in range(1, 60)] + [(100, 101), (101, 102), (102, 100), (200, 200), (300, None), (100, 101)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    expected = {k: 1 for k in range(1, 61)} | {100: 100, 101: 100, 102: 100}
    assert {r["node"]: r["component"] for r in found} == expected and len(found) == len(expected)


def shingles(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[k : k + 5]) for k in range(len(words) - 4)}


def texts_with_copies(seed=3):
    rng = random.Random(seed)
    texts = [None, "", " \t\n", "Two words", "two  WORDS", "two", "É é é É é", "é é é é é", "a b c d e", "a b c d e a b c d e"]
    for size in (30, 60, 120, 400):
        words = [f"w{rng.randrange(5000)}" for _ in range(size)]
        for changes in (0, 0, 1, 2, 3, 6, 20):
            other = list(words)
            for _ in range(changes):
                other[rng.randrange(size)] = f"x{rng.randrange(5000)}"
            texts.append(" ".join(other))
    return texts


@pytest.mark.parametrize("block", [near_copies.BLOCK, 4])
def test_near_copies_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_copies, "BLOCK", block)
    texts = texts_with_copies()
    rows = [(100 - i, t, 7) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id long")
    sets = {i: shingles(t) for i, t, _ in rows}
    links = [
        (a, b)
        for a, b in itertools.combinations(sets, 2)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    ]
    found = near_copies.near_copies(docs).collect()
    assert {r["doc_id"]: r["n_shingles"] for r in found} == {i: len(s) for i, s in sets.items()}
    expected = components(sets, links)
    assert {r["doc_id"]: r["component_id"] for r in found} == expected
    kept = near_copies.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(i for i, c in expected.items() if i == c)


@pytest.mark.parametrize("block", [near_copies.BLOCK, 8])
def test_buckets_of_several_components_are_compared_in_full(spark, monkeypatch, block):
    monkeypatch.setattr(near_copies, "BLOCK", block)
    base, other = [f"w{k}" for k in range(300)], [f"v{k}" for k in range(300)]
    copies = [" ".join([*base[:k], f"x{k}", *base[k + 1 :]]) for k in range(40)]
    strangers = [" ".join([*other[:k], f"x{k}", *other[k + 1 :]]) for k in range(6)] + ["one two three four five six"]
    ids = range(len(copies) + len(strangers))
    texts = spark.createDataFrame(list(zip(ids, copies + strangers)), "rep long, text string")
    # All share one bucket, whose first document has been compared with the others already.
    members = texts.select("rep", F.lit(7).alias("band"), F.lit(0).alias("first"))
    known = spark.createDataFrame([(k, 0) for k in range(30)], "node long, component long")
    edges = near_copies._links_between_components(members, texts, known, 85).collect()
    tied = components(ids, [(k, 0) for k in range(30)] + [(e["a"], e["b"]) for e in edges])
    assert tied == {k: 0 if k < 40 else min(k, 40) if k < 46 else k for k in ids}


def test_sketch_fills_every_place():
    filled = near_copies.sketch([np.array([7], np.uint64), np.arange(5_000, dtype=np.uint64)])
    assert filled.shape == (2, near_copies.PLACES) and (filled < np.iinfo(np.uint64).max).all()


def repeated(bodies, length):
    starts = {}
    for i, body in enumerate(bodies):
        for k in range(len(body) - length + 1):
            starts.setdefault(body[k : k + length], []).append((i, k))
    gone = [np.zeros(len(b), bool) for b in bodies]
    for places in starts.values():
        for i, k in places if len(places) > 1 else ():
            gone[i][k : k + length] = True
    return gone


def texts_with_repeats(seed):
    rng = random.Random(seed)
    draw = lambda n, letters="abcdé ": "".join(rng.choice(letters) for _ in range(n))
    shared = [draw(60) for _ in range(4)]
    texts = [None, "", "short", "a" * 90, draw(300, "ab"), shared[0], shared[0]]
    for _ in range(25):
        texts.append(draw(rng.randrange(40)) + rng.choice(shared)[rng.randrange(30) :] + draw(rng.randrange(80)))
    return texts + texts[-3:]


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize(
    "piece, crowded, holders",
    [(repeats.PIECE, repeats.CROWDED, 9), (64, repeats.CROWDED, 9), (repeats.PIECE, 2, repeats.HOLDERS), (repeats.PIECE, 2, 0)],
)
def test_repeats_equal_brute_force(spark, monkeypatch, seed, piece, crowded, holders):
    monkeypatch.setattr(repeats, "PIECE", piece)
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    monkeypatch.setattr(repeats, "HOLDERS", holders)
    texts, length = texts_with_repeats(seed), 20
    docs = spark.createDataFrame([(i, t, b"") for i, t in enumerate(texts)], "doc_id long, text string, kept binary")
    bodies = [(t or "").encode() for t in texts]
    found = {r["doc_id"]: r for r in repeats.remove_repeats(docs, length=length, anchor=5).collect()}
    assert len(found) == len(texts)
    for i, gone in enumerate(repeated(bodies, length)):
        runs = int(gone[:1].sum() + (np.diff(gone.astype(int)) == 1).sum())
        kept = bytes(b for b, g in zip(bodies[i], gone) if not g)
        row = found[i]
        assert (row["n_bytes"], row["n_removed"] or 0, row["n_spans"] or 0) == (len(bodies[i]), gone.sum(), runs), i
        assert bytes(row["kept"]) == kept


def test_a_line_shared_by_many_texts_is_split_among_tasks(spark, monkeypatch):
    monkeypatch.setattr(repeats, "CROWDED", 3)
    rng = random.Random(4)
    draw = lambda n: bytes(rng.randrange(97, 123) for _ in range(n))
    bodies = [draw(12) + b"a shared line" + draw(10) for _ in range(40)]
    bodies[7] = bodies[3][:26] + draw(9)  # repeats the strings that start at 0 to 6
    rows = [(k, k, 15, 0, 15, body) for k, body in enumerate(bodies)]
    pieces = spark.createDataFrame(rows, "id long, text_hash long, at int, first int, last int, bytes binary")
    compared, known = repeats.split_crowded(pieces, 20, 5)
    groups = {}
    for r in compared.collect():
        groups.setdefault(r["core"], []).append(r)
    assert groups and max(map(len, groups.values())) <= 3
    starts = {(r["id"], k) for r in known.collect() for k in range(r["first"], r["last"] + 1)}
    for group in groups.values():
        before, owned = (np.array([f(r) for r in group]) for f in (lambda r: r["at"] - r["first"], lambda r: r["last"] - r["first"] + 1))
        for r, found in zip(group, repeats.repeated_starts([bytes(r["bytes"]) for r in group], before, owned, 20)):
            starts |= {(r["id"], r["first"] + k) for k in found.tolist()}
    assert starts == {(k, start) for k in (3, 7) for start in range(7)}


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def test_benchmark_matches_equal_brute_force(spark, monkeypatch):
    rng = random.Random(5)
    draw = lambda n: [rng.choice(["a", "b", "É", "c9"]) for _ in range(n)]
    items = [(1, "short one"), (10, " ".join(draw(12))), (9, " ".join(draw(25))), (9, "solo"), (4, None), (5, "!?"), (None, "null id")]
    texts = [None, "", "...", "SHORT, one! short one", "a solo b", "ends with short", "one null", "a null-id b"]
    for _ in range(40):
        k = rng.randrange(15)
        part = words_of(items[rng.choice([1, 2])][1])[k : k + rng.randrange(8, 20)]
        texts.append(" ".join(draw(rng.randrange(9)) + part + draw(rng.randrange(9))))
    texts += texts[-3:]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, items string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = {}
    for i, t in enumerate(texts):
        words, hit, names = words_of(t), set(), set()
        for name, item in items:
            own = words_of(item)
            for w in [own[k : k + 10] for k in range(max(1, len(own) - 9))] if own else []:
                for at in range(len(words) - len(w) + 1):
                    if words[at : at + len(w)] == w:
                        hit.update(range(at, at + len(w)))
                        names |= {str(name)} if name is not None else set()
        expected[i] = (len(words), len(hit), sorted(names))
    for size in (decontamination.BLOCK_BYTES, 200):
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", size)
        found = decontamination.match_benchmark(docs, benchmark).collect()
        assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in found} == expected
    clean = decontamination.remove_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r["doc_id"] for r in clean.collect()} == {i for i, (_, hit, _) in expected.items() if not hit}
    nothing = benchmark.where("false")
    assert decontamination.remove_contaminated(docs, nothing).count() == len(texts)


def test_vector_links_against_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 24))
    x = np.repeat(centres, 25, axis=0) + rng.normal(size=(1000, 24)) * rng.choice([0.02, 0.15, 0.3, 1], size=(1000, 1))
    x[10], x[11] = x[12], 3 * x[12]
    odd = [None, [], [0.0] * 24, [float("nan")] + [1.0] * 23, [None] + [1.0] * 23, [float("inf")] * 24, [1.0, 2.0]]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x.astype(np.float32))] + [(2000 + i, v, 0) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n_links int")
    found = {r["vec_id"]: r for r in vectors.link_vectors(table).collect()}
    assert len(found) == len(rows)
    unit = x.astype(np.float32).astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    true, got = linked.sum(axis=1), np.array([found[i]["n_links"] for i in range(1000)])
    assert (got <= true).all() and got.sum() >= 0.98 * true.sum() > 0
    exact = components(range(1000), [(int(a), int(b)) for a, b in np.argwhere(linked) if a < b])
    assert np.mean([found[i]["component_id"] == exact[i] for i in range(1000)]) >= 0.98
    for i in range(len(odd)):
        assert (found[2000 + i]["n_links"], found[2000 + i]["component_id"]) == (0, 2000 + i)


@pytest.mark.parametrize(
    "job, columns",
    [
        (near_copies.near_copies, "doc_id long, text string"),
        (repeats.remove_repeats, "doc_id long, text string"),
        (vectors.link_vectors, "vec_id long, embedding array<float>"),
    ],
)
def test_empty_tables_give_empty_results(spark, job, columns):
    assert job(spark.createDataFrame([], columns)).count() == 0
