"""Aligned tokens of two tokenizers against a plain version that walks the tokens one by one."""

import functools
import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
import tokenizers

from shoplens.llm import queries, token_alignment

# Made-up texts: repeated ones, none, white space only, letters beyond ASCII, special tokens' strings and signs of pieces.
TEXTS = [
    None, "", " ", "\n\n  \t", "The cat sat on the mat.", "The cat sat on the mat.", "the cat", "Überraschung, 1234 straße!",
    "<|endoftext|> </s> <0x41>", "▁ is not a space", "日本語のテキスト 😀😀", "nul\0inside", "a" * 3000, " " * 2500 + "x",
    "no  double  spaces " * 40, *["The cat sat on the mat."] * 4,
]


@functools.cache
def loaded():
    folder = os.environ["TOKENIZER_DIR"]
    byte_level = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    byte_level.encode_special_tokens = True
    return byte_level, sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))


def tokens(text):
    """Ids and bytes of both tokenizers' tokens, or nothing where they don't give the text back."""
    byte_level, pieces = loaded()
    whole = (" " + (text or "")).encode()
    letters = {c: b for b, c in enumerate(token_alignment.BYTE_LETTERS)}
    encoded = byte_level.encode(whole.decode(), add_special_tokens=False)
    a = [(i, bytes(letters[c] for c in t)) for i, t in zip(encoded.ids, encoded.tokens)]
    b = []
    for i in pieces.encode(text or ""):
        piece = pieces.id_to_piece(i)
        b.append((i, bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()))
    same = all(b"".join(t for _, t in side) == whole for side in (a, b))
    return (a, b) if text and same else ([], [])


def groups(a, b):
    ends = []
    for side in (a, b):
        at, own = 0, set()
        for _, t in side:
            at += len(t)
            own.add(at)
        ends.append(own)
    cut = [([], []) for _ in ends[0] & ends[1]]
    for k, side in enumerate((a, b)):
        at, g = 0, 0
        for i, t in side:
            cut[g][k].append(i)
            at += len(t)
            g += at in ends[0] & ends[1]
    return cut


def expected(texts):
    aligned = {t: groups(*tokens(t)) for t in set(texts)}
    linked = {t: Counter((x, y) for a, b in own for x in a for y in b) for t, own in aligned.items()}
    held = Counter(p for t in texts for p in linked[t])
    most = {}
    for (x, _), n in held.items():
        most[x] = max(most.get(x, 0), n)
    out = []
    for t in texts:
        own, links = aligned[t], linked[t]
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in own)
        out.append(
            (
                sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), links.total(),
                sum(n for p, n in links.items() if held[p] == most[p[0]]), sum(n * held[p] for p, n in links.items()),
                hashlib.sha256(written.encode()).hexdigest() if own else "",
            )
        )
    return out


@pytest.mark.parametrize("frequent", [token_alignment.FREQUENT, 8])
def test_alignment_equals_a_plain_version(spark, tmp_path, monkeypatch, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT", frequent)
    rows = [(i, t, i % 3) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, piece int").write.parquet(str(tmp_path / "documents.parquet"))
    found = sorted(queries.document_token_alignment(spark, str(tmp_path)).collect())
    assert [r["doc_id"] for r in found] == list(range(len(TEXTS)))
    columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert [tuple(r[c] for c in columns) for r in found] == expected(TEXTS)


def test_links_are_the_same_however_they_are_counted(spark, monkeypatch):
    files = [queries.tokenizer_file(name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligner = token_alignment.aligner(token_alignment.read_tokenizers(spark, *files))
    texts = [t for t in TEXTS if t]
    before = aligner.align(texts)
    monkeypatch.setattr(token_alignment, "EXPANDED", 5)
    monkeypatch.setattr(token_alignment, "CROWDED", 2)
    after = aligner.align(texts)
    assert before["pairs"] == after["pairs"] and before["times"] == after["times"]


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert queries.document_token_alignment(spark, str(tmp_path)).collect() == []
