"""Queries over whole tables, digests included, against plain Python on the same documents."""

import hashlib
import itertools
import os
import re
from collections import Counter

import pytest

from shoplens.llm import queries


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def folder(spark, sf001, tmp_path_factory):
    """A small export's documents with odd rows added, and its benchmark with a short item."""
    out = str(tmp_path_factory.mktemp("tables"))
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    items = spark.read.parquet(os.path.join(sf001, "benchmark.parquet"))
    # Made up for the test, the secrets too.
    odd = [None, "", " \n", "É", "short item", "a Short  ITEM here", "xyz" * 500, "Api_Key = 'abcdef123' AKIA" + "Q" * 30, "0f" * 14]
    rows = [(10_000_000 + k, text) for k, text in enumerate(odd)]
    docs.unionByName(spark.createDataFrame(rows, "doc_id long, text string"), allowMissingColumns=True).write.parquet(f"{out}/documents.parquet")
    short = items.limit(1).select("item_id").schema
    extra = spark.createDataFrame([("short item",), (None,), ("",)], "text string").selectExpr(
        f"cast(9000000 + length(coalesce(text, '..')) as {short[0].dataType.simpleString()}) as item_id", "text"
    )
    items.select("item_id", "text").union(extra).write.parquet(f"{out}/benchmark.parquet")
    return out


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}


def results(query, spark, folder):
    rows = query(spark, folder).collect()
    found = {r["doc_id"]: r.asDict() for r in rows}
    assert len(found) == len(rows)
    return found


def test_benchmark_matches(spark, folder, texts):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    windows = {}
    for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        own = words(r.text)
        for k in range(max(len(own) - 9, min(len(own), 1))):
            windows.setdefault(tuple(own[k : k + 10]), set()).add(str(r.item_id))
    lengths = {len(w) for w in windows}
    expected = {}
    for i, text in texts.items():
        own, hit, items = words(text), set(), set()
        for n, k in itertools.product(lengths, range(len(own))):
            if k + n <= len(own) and (found := windows.get(tuple(own[k : k + n]))):
                hit.update(range(k, k + n))
                items |= found
        expected[i] = dict(doc_id=i, n_words=len(own), n_hit=len(hit), n_items=len(items), items_sha256=sha(",".join(sorted(items))), contaminated=bool(hit))
    assert sum(r["contaminated"] for r in expected.values()) > 2
    assert results(queries.benchmark_matches, spark, folder) == expected


def test_document_repeats(spark, folder, texts):
    bodies = {i: (t or "").encode() for i, t in texts.items()}
    starts = Counter(hash(b[k : k + 400]) for b in bodies.values() for k in range(len(b) - 399))
    expected = {}
    for i, b in bodies.items():
        gone = bytearray(len(b))
        for k in range(len(b) - 399):
            if starts[hash(b[k : k + 400])] > 1:
                gone[k : k + 400] = b"\1" * 400
        kept = bytes(x for x, g in zip(b, gone) if not g)
        expected[i] = (len(b), sum(gone), len(re.findall(b"\1+", bytes(gone))), sha(kept), kept.decode(errors="replace"))
    assert sum(r[1] > 0 for r in expected.values()) > 2
    columns = ["n_bytes", "n_removed", "n_spans", "kept_sha256", "text"]
    assert {i: tuple(r[c] for c in columns) for i, r in results(queries.document_repeats, spark, folder).items()} == expected


def test_document_secrets(spark, folder, texts):
    rules = {
        "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
        "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
        "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
    }
    found = results(queries.document_secrets, spark, folder)
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        spans = [(m.start(), k, kind, m.end()) for k, (kind, (rule, fits)) in enumerate(rules.items()) for m in re.finditer(rule, text or "") if fits(m)]
        listed = [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)]
        assert found[i]["base_sha256"] == sha(",".join(listed))
        assert [found[i][f"n_{kind}"] for kind in rules] == [sum(s[2] == kind for s in spans) for kind in rules]
        assert set(listed) <= set(found[i]["spans"].split(","))


def test_document_near_copies(spark, folder, texts):
    sets = {}
    for i, text in texts.items():
        own = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets[i] = {tuple(own[k : k + 5]) for k in range(max(len(own) - 4, min(len(own), 1)))}
    label = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both) and label[a] != label[b]:
            low, high = sorted((label[a], label[b]))
            label = {i: low if c == high else c for i, c in label.items()}
    expected = {i: dict(doc_id=i, n_shingles=len(s), component_id=label[i], kept=label[i] == i) for i, s in sets.items()}
    assert results(queries.document_near_copies, spark, folder) == expected


def test_document_tokens(spark, folder, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    expected = {}
    for i, text in texts.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected[i] = dict(doc_id=i, n_tokens=len(ids), ids_sha256=sha(" ".join(map(str, ids))), decoded_sha256=sha(decoded))
    assert results(queries.document_tokens, spark, folder) == expected
