"""Extracting a page's main text as the best-scoring run of its words and tags.

A page becomes a sequence of words and tags.  Words score positive and tags
negative, with one weight for words and one for each tag name, learned from
labelled pages: those that mark their article with an ``article`` or ``main``
element.  One linear scan finds the contiguous run with the highest sum, and its
text is the page's main text.  On a page that marks its articles itself, the scan
starts anew in each of them, and the main text is the best run of every article.  Elements that never hold article text (menus,
headers, footers, sidebars, forms, scripts, styles, adverts, notices, reader
comments) are cut out before the scan and count as one break.

A null or empty page, and one without words, gives an empty text.  Pages that are
cut off inside an element are read to their end.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Quotes count only behind an equals sign.  Nothing is read twice, and a tag cut off by the page's end runs up to there.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea)\b.*?(?:</\1\s*+>|\Z)|<[!?][^>]*+(?:>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)(?:>|\Z)",
    re.S | re.I,
)
#: Elements whose whole content is no article text.
ASIDE = {"head", "nav", "header", "footer", "aside", "form", "button", "select", "iframe", "menu", "dialog", "object"}
#: Words in a class, id or role that mark an element as no article text.
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|banner|sponsor\w*|promo\w*|comments?|replies|disqus|sidebar|side|widget|menu"
    r"|nav\w*|breadcrumbs?|footer|header|masthead|notice|cookies?|consent|popup|modal|newsletter|subscribe|share"
    r"|social|related|recommended|login|search|contentinfo|complementary|hidden)(?:$|[\s_-])",
    re.I,
)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Tags inside a sentence; text on both sides of them belongs together.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark"}
INLINE |= {"q", "s", "samp", "small", "span", "strong", "strike", "sub", "sup", "time", "tt", "u", "var", "wbr"}
MARKED = ("article", "main")
#: The weight of tags that no labelled page has.
UNSEEN = -0.5
#: Opening tags that end an open element whose closing tag was left out.
BLOCKS = "address article aside blockquote body center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
BLOCKS += " header hgroup hr main menu nav ol p pre search section table ul"
ENDS = {name: {"p", "head"} for name in BLOCKS.split()}
ENDS |= {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "option": {"option"}, "optgroup": {"option", "optgroup"}}
ENDS |= {"td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}}
ENDS |= {name: {"td", "th", "tr", "thead", "tbody", "tfoot"} for name in ("thead", "tbody", "tfoot")}
TABLE = {"table", "caption", "td", "th", "tr", "thead", "tbody", "tfoot"}
#: Elements that tags inside them do not end, nor what is open around them; those of a table do unless it is another table's.
CLOSED = {"table", "caption", "td", "th", "object", "button"}
LISTS = {"ul", "ol", "menu", "dl", "select", "article", "aside", "blockquote", "details", "fieldset", "figure", "footer", "form"}
LISTS |= {"header", "main", "nav", "section"}


def _is_aside(name: str, attributes: str) -> bool:
    if name in ASIDE:
        return True
    if not attributes or name in ("html", "body", *MARKED):
        return False
    return any(ASIDE_NAMES.search(next(filter(None, m.groups()), "")) for m in NAMED.finditer(attributes))


def _still_open(opened: list[str], counts: Counter, name: str, closes: bool) -> int:
    """How many of the elements in ``opened``, counted by name in ``counts``, HTML leaves open at a tag."""
    ended = {name} if closes else ENDS.get(name, ())
    left, sought = len(opened), sum(counts[e] for e in ended)
    if not sought:
        return left
    walls = {"table"} if name in TABLE and (closes or name != "table") else CLOSED
    if not closes and name in ("li", "dt", "dd", "option", "optgroup") or closes and name == "li":
        walls = walls | LISTS
    for k in range(len(opened) - 1, -1, -1):
        if opened[k] in ended:
            left, sought = k, sought - 1
            if closes or not sought:
                break
        elif opened[k] in walls or closes and name in INLINE and opened[k] not in INLINE:
            break
    return left


def page_tokens(page: str) -> Iterator[tuple[str, str]]:
    """The page in order, as ``(tag name, "")`` (closing tags as ``/name``) and ``("", text)``; asides become ``("aside", "")``.

    An aside ends at its closing tag or where HTML ends it without one: at a tag that
    cannot stand inside it, or at the end of an element around it.
    """
    at, skipping = 0, 0  # skipping: how many elements are open with the aside's own
    opened: list[str] = []
    counts: Counter = Counter()
    for m in TOKEN.finditer(page):
        if not skipping and m.start() > at:
            yield "", page[at : m.start()]
        at = m.end()
        if not m[3]:
            continue
        name, closes = m[3].lower(), bool(m[2])
        left = _still_open(opened, counts, name, closes)
        own = closes and left == skipping - 1 and opened[left] == name
        while len(opened) > left:
            counts[opened.pop()] -= 1
        if left < skipping:
            skipping = 0
            if own:
                continue
        holds = not closes and name not in VOID and not m[4].endswith("/")
        if holds:
            opened.append(name)
            counts[name] += 1
        if skipping:
            continue
        if holds and _is_aside(name, m[4]):
            skipping = len(opened)
            yield "aside", ""
        else:
            yield ("/" if closes else "") + name, ""
    if not skipping and at < len(page):
        yield "", page[at:]


def label_counts(page: str) -> Counter:
    """How often words (as "") and each tag stand inside and outside the marked article; empty if none is marked."""
    seen: Counter = Counter()
    inside, marked = 0, False
    for tag, text in page_tokens(page):
        if tag in MARKED:
            inside, marked = inside + 1, True
            seen[tag, False] += 1
        elif tag[1:] in MARKED:
            inside = max(0, inside - 1)
            seen[tag, False] += 1
        else:
            seen[tag, inside > 0] += 1 if tag else len(text.split())
    return seen if marked else Counter()


def tag_weights(seen: dict[str, list[int]]) -> dict[str, float]:
    """The weight of words (as "") and of each tag, from how often it stands outside and inside articles."""
    weights = {tag: min(-0.01, math.log((inside + 0.5) / (outside + 0.5))) for tag, (outside, inside) in seen.items() if tag}
    return weights | {"": 1.0}


def fit_weights(pages: DataFrame, html_column: str = "html", max_pages: int = 2_000) -> dict[str, float]:
    """Learns the weights from about ``max_pages`` labelled pages, chosen by a hash of their text and counted where they lie.

    A tag scores the logarithm of its odds of standing inside an article, at most
    -0.01, so every tag is negative; a word scores 1.  Tags never seen score ``UNSEEN``.
    """
    marked = pages.where(F.col(html_column).rlike("(?i)<(article|main)[ >]")).select(F.col(html_column).alias("page"))
    parts = 1 << 30
    share = min(1.0, max_pages / max(marked.count(), 1))
    sample = marked.where(F.pmod(F.xxhash64("page"), F.lit(parts)) < int(parts * share))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for page in batch.column(0):
                total.update(label_counts(page.as_py()))
        names = list(total)
        columns = [[t for t, _ in names], [i for _, i in names], [total[n] for n in names]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.bool_(), pa.int64()))], ["tag", "inside", "n"]
        )

    counted = sample.mapInArrow(count, "tag string, inside boolean, n long")
    seen: dict[str, list[int]] = {}
    # Tag names come from pages, so only the most frequent ones are fetched.
    rows = counted.groupBy("tag", "inside").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "tag").limit(1_000)
    for tag, inside, n in rows.collect():
        seen.setdefault(tag, [0, 0])[inside] += n
    return tag_weights(seen)


def best_runs(tokens: list[tuple[str, str]], weights: dict[str, float]) -> list[slice]:
    """The best-scoring run of each marked article, or of the whole page if it marks none."""
    mark = next((m for m in MARKED if any(tag == m for tag, _ in tokens)), None)
    found, depth = [], 0
    best = run = 0.0
    start, span = 0, None
    for k, (tag, text) in enumerate([*tokens, (f"/{mark}", "")]):
        if mark and tag in (mark, f"/{mark}"):
            after = depth + 1 if tag == mark else max(0, depth - 1)
            if not (depth and after):  # an article within another belongs to it
                if depth and span:
                    found.append(span)
                best, run, start, span = 0.0, 0.0, k + 1, None
            depth = after
            continue
        run += weights.get(tag, UNSEEN) if tag else weights[""] * len(text.split())
        if run <= 0:
            run, start = 0.0, k + 1
        elif run > best:
            best, span = run, slice(start, k + 1)
    return found if mark else [span] if span else []


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """The text of the best runs, blocks joined by one space and references decoded."""
    tokens = list(page_tokens(page or ""))
    blocks = []
    for run in best_runs(tokens, weights):
        block = []
        for tag, text in tokens[run]:
            if not tag:
                block.append(text)
            elif tag.lstrip("/") not in INLINE:
                blocks.append("".join(block))
                block = []
        blocks.append("".join(block))
    return " ".join(" ".join(html.unescape(b).split()) for b in blocks if b and not b.isspace()).strip()


def extract_main_text(pages: DataFrame, weights: dict[str, float], html_column: str = "html") -> DataFrame:
    """Adds ``main_text`` to every page; other columns pass through unread, except one already named so, which is replaced."""
    extract = F.arrow_udf(
        lambda column: pa.array([main_text(page.as_py(), weights) for page in column], pa.string()), "string"
    )
    return pages.withColumn("main_text", extract(F.col(html_column)))
