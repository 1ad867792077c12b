import time

import pytest

from shoplens.llm import html_text, urls

RULES = [urls.Rule("org", "/", True), urls.Rule("example.org", "/es/", False), urls.Rule("com", "/de/", False)]
#: url: host, path, rule, verdict (None: left to the trees)
CASES = {
    "https://Example.ORG/es/x?q=1#top": ("example.org", "/es/x", "example.org/es/", "block"),
    "https://sub.example.org/es/": ("sub.example.org", "/es/", "example.org/es/", "block"),
    "https://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
    "http://example.org?u=http://a.com/de/": ("example.org", "", None, None),
    "ftp://shop.com/de/1": ("shop.com", "/de/1", "com/de/", "block"),
    "https://shop.com/DE/1": ("shop.com", "/DE/1", None, None),
    "example.org/es/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def test_rules_decide_and_the_trees_judge_the_rest(spark):
    rows = [(i, url, "x", "y") for i, url in enumerate(CASES)]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, rule string")
    found = {r["page_id"]: r for r in urls.judge_urls(pages, RULES).collect()}
    assert len(found) == len(CASES)
    for i, (host, path, rule, verdict) in enumerate(CASES.values()):
        assert (found[i]["host"], found[i]["path"], found[i]["rule"]) == (host, path, rule)
        assert found[i]["verdict"] in ([verdict] if verdict else ["allow", "block"])


def test_trees_learn_what_sets_blocked_urls_apart(spark):
    # Made-up hosts: blocked ones carry long digit runs and many parameters.
    good = [(i, f"https://site{i % 7}.org/news/story-{chr(97 + i % 26)}", True) for i in range(200)]
    bad = [(i, f"https://site{i % 7}.net/{i * 7919:012d}/{i:09d}?a={i}&b={i}&c={i}", False) for i in range(200, 400)]
    rows = spark.createDataFrame(good + bad, "page_id long, url string, allow boolean")
    parts = rows.withColumns({"host": urls.host_of(rows["url"]), "path": urls.path_of(rows["url"])})
    ready = urls.lexical_features(parts, "url", "host", "path")
    model = urls.fit_url_classifier(ready.where("page_id % 4 != 0"))
    scored = model.blocked(ready.where("page_id % 4 = 0")).select("allow", "blocked_score").collect()
    assert sum((r["blocked_score"] < 0.5) == r["allow"] for r in scored) >= 0.95 * len(scored)


def test_no_pages_give_no_verdicts(spark):
    assert urls.judge_urls(spark.createDataFrame([], "page_id long, url string"), RULES).count() == 0


PAGE = """<!doctype html><html><head><title>Not this</title><style>p {{}}</style></head><body>
<header><h1>Site</h1></header><nav><a href="/">Home</a> <a href="/b">More</a></nav>
<div class="cookie-notice">We use cookies</div>
<{tag}><h1>A title</h1><p>One &amp; two,\n <b>bold</b>&nbsp;words 1 &lt; 2.</p><script>var x = "<p>no</p>";</script>
<div class="advert">Buy now</div><p>Last{n} caf&#233; paragraph of the article with some more words.</p></{tag}>
<div class="comments"><p>I disagree with this article, and at length, with very many words.</p></div>
<footer>Imprint</footer></body></html>"""


def page(n: int, tag: str = "article") -> str:
    return PAGE.format(tag=tag, n=n)


def text(n: int) -> str:
    return f"A title One & two, bold words 1 < 2. Last{n} café paragraph of the article with some more words."


def test_main_text_is_the_article(spark):
    bodies = [page(k) for k in range(20)] + [None, "", "   ", "<p></p>", "<p>Unclosed <b>text", "no tags &lt;here&gt;"]
    rows = [(i, body, "clash") for i, body in enumerate(bodies)]
    pages = spark.createDataFrame(rows, "page_id long, html string, main_text string")
    found = html_text.extract_main_text(pages, html_text.fit_weights(pages))
    got = {r["page_id"]: r["main_text"] for r in found.collect()}
    assert [got[k] for k in range(20)] == [text(k) for k in range(20)]
    assert [got[k] for k in range(20, 26)] == ["", "", "", "", "Unclosed text", "no tags <here>"]


@pytest.mark.parametrize(
    "body, words",
    [
        ('<article><p>A<p class="notice">N<p>B</p><p>C</p></article>D', "A B C D"),
        ('<ul><li>A<li class="ad">N<ul><li>N</li><li>N</ul>N<li>B</ul>C', "A B C"),
        ('<div>A<p class="ad">N <b>N</div>B', "A B"),
        ('<div>A<div class="ad">N<div>N</div></span>N</div>B</div>C', "A B C"),
        ('<span>A<div class="ad">N</span>N</div>B</span>', "A B"),
        ('<table><tr><td class="menu">N<table><tr><td>N</table>N<td>A<tr><td>B</table>C', "A B C"),
        ("<html><head><title>N</title><body>A", "A"),
        ('<div class="ad">N<p>N<div>N</div>N</div>A', "A"),
    ],
)
def test_asides_end_where_html_ends_them(body, words):
    assert " ".join(text.strip() for tag, text in html_text.page_tokens(body) if not tag) == words


def test_article_without_its_mark_is_found_by_its_words(spark):
    marked = spark.createDataFrame([(k, page(k)) for k in range(20)], "page_id long, html string")
    weights = html_text.fit_weights(marked)
    assert html_text.main_text(page(3, "div"), weights) == text(3)


@pytest.mark.parametrize("columns", ["page_id long, html string"])
def test_no_pages_give_no_texts(spark, columns):
    pages = spark.createDataFrame([], columns)
    assert html_text.extract_main_text(pages, html_text.fit_weights(pages)).count() == 0


WEIGHTS = {"": 1.0, "p": -0.01, "/p": -0.01, "article": -3.0, "/article": -3.0, "div": -2.0, "/div": -2.0}


@pytest.mark.parametrize(
    "body, words",
    [
        ("<p title=it's>One two</p><p>It's three</p><p>four</p>", "One two It's three four"),
        ("<p title = 'a > b'>One</p><p title=\"it's\">two</p>", "One two"),
        ("<article><p>One</p></article><div>and</div><article><p>two</p></article>", "One two"),
        ("<main>Skip<article>One<article>inner</article>two</article></main>", "One inner two"),
        ("<main><h1>A</h1><div><div><div>long text here</div></div></div></main>", "long text here"),
        ("<article>One</article><p a=\"b>two", "One"),
        ("1 < 2 &lt; 3", "1 < 2 < 3"),
    ],
)
def test_main_text_of_odd_markup(body, words):
    assert html_text.main_text(body, WEIGHTS) == words


@pytest.mark.parametrize("piece", ["<p title=it's>word ", "<p <p ", "<!", "<a b=\"", "<a b='c\" d=", "<div>", "<div><p>", "</p>word ", "<script>", "<p>word</p>"])
def test_time_grows_with_the_length_of_a_page(piece):
    page = piece * (2_000_000 // len(piece))
    begin = time.process_time()
    html_text.main_text(page, WEIGHTS)
    assert time.process_time() - begin < 20
