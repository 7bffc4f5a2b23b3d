"""Main text of web pages, on pages made up for the test."""

from __future__ import annotations

import random
from collections import Counter
from html.parser import HTMLParser

import pandas as pd
import pytest

from conftest import table_dirs
from mintaka.llm import jobs, site_style

ARTICLE = """<!DOCTYPE html><html><head><title>T</title><style>p > b {}</style><script>var t="</p>";</script></head>
<body class="has-sidebar"><div id="cookie-notice">We use cookies</div><header class="site-header"><h1>Site</h1></header>
<nav><ul><li><a href="/a">Menu</a></ul></nav><!-- a <p>comment</p> --><div class="ad">Buy</div>
<article class="post"><header><h1>The&nbsp;title &amp; more</h1></header>
<p>First <b>bold</b>
  line.<br>Next<p>Caf&eacute; &#x4e2d;<form><input><button>Send</button></form>
<aside>Aside</aside><table><tr><td>a<td>b<tr><td>c</table><div class="share-buttons">Share</div></article>
<div id="comments"><article class="comment"><p>Nice!</p></article></div>
<article class="comment">Me too</article><footer>&copy; 2020</footer></body></html>"""
EXPECTED = "The title & more\n\nFirst bold line. Next\n\nCafé 中\n\na b\n\nc"


def page(i: int, words: str) -> str:
    """A page without an article element, whose notice only repetition gives away."""
    return f'<html><body><div class="top">Best stories of the web</div><div class="text"><p>{words} {i}</p></div></body></html>'


def test_article_without_its_surroundings(spark):
    rows = [(1, "https://a.example/x", ARTICLE), (2, None, None), (3, "", ""), (4, "x", "plain words"), (5, "x", "<p>a &lt;b&gt; < c")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'x' as host", "1 as text")
    got = {r["page_id"]: r["text"] for r in site_style.main_text(pages).collect()}
    assert got == {1: EXPECTED, 2: "", 3: "", 4: "plain words", 5: "a <b> < c"}


def test_what_comes_back_on_every_page_of_a_host_goes(spark):
    rows = [(i, f"https://one.example/{i}", page(i, "Words of page")) for i in range(12)]
    rows += [(100 + i, f"https://few.example/{i}", page(i, "Words of page")) for i in range(2)]
    got = {r["page_id"]: r["text"] for r in site_style.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[i] == f"Words of page {i}" for i in range(12))
    assert all(got[100 + i] == f"Best stories of the web\n\nWords of page {i}" for i in range(2)), "two pages show no style"


def texts(spark, bodies: list[str]) -> list[str]:
    rows = [(i, "https://one.example/", f"<html><body>{x}</body></html>") for i, x in enumerate(bodies)]
    got = site_style.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r["text"] for r in sorted(got, key=lambda r: r["page_id"])]


@pytest.mark.parametrize("element", ["article", "main"])
def test_notices_inside_articles_go(spark, element):
    bodies = [f'<{element}><p>Story {i}</p><div class="x">Stay with us</div><p>Read on</p></{element}>' for i in range(12)]
    assert texts(spark, bodies) == [f"Story {i}" for i in range(12)]


@pytest.mark.parametrize("unique", [1, 6])
def test_notices_go_and_unique_texts_at_their_path_stay(spark, unique):
    stories = [[f"Story {i} part {k}" for k in range(unique)] for i in range(12)]
    bodies = ["".join(f"<p>{x}</p>" for x in ["Stay with us", *story, "Read on", "All rights"]) for story in stories]
    assert texts(spark, bodies) == ["\n\n".join(story) for story in stories]


def test_copies_of_an_article_are_no_notice(spark):
    assert texts(spark, ["<article><p>One</p><p>Two</p></article>"] * 12 + [f"<article>{i}</article>" for i in range(8)])[0] == "One\n\nTwo"


@pytest.mark.parametrize("html,text", [
    ('<div class="content has-sidebar"><article><p>Story</p></article><div class="sidebar">Links</div></div>', "Story"),
    ('<div class="content has-sidebar"><p>Story</p><div class="sidebar">Links</div></div>', "Story"),
    ('<div class="page-with-nav"><nav>Menu</nav><main><p>Story</p></main></div>', "Story"),
    ('<div class="content-sidebar-wrap"><div>Links</div><article><p>Story</p></article></div>', "Story"),
    ('<main><div class="content-sidebar-wrap"><article><p>Story</p></article></div></main>', "Story"),
    ('<form id="page"><div>Top</div><article><p>Story</p><form>Your name</form></article></form>', "Story"),
    ('<form id="page"><nav>Menu</nav><p>Story</p></form>', "Story"),
    ('<article>Story</article><div id="comments"><article>Nice!</article></div><aside><article>More</article></aside>', "Story"),
    ('<article>Story</article><div class="sidebar-right"><article>More</article></div>', "Story"),
])
def test_wrappers_around_an_article(html, text):
    blocks = site_style.text_blocks(f"<html><body>{html}</body></html>")
    assert [t for _, main, t in blocks if main or not any(b[1] for b in blocks)] == [text]


@pytest.mark.parametrize("pages", [60, 600])
def test_headings_on_some_articles_stay_on_hosts_of_any_size(spark, pages):
    bodies = [f"<article><p>Story {i}</p>{'<h2>References</h2>' * (i % 5 == 0)}<p>Stay with us</p></article>" for i in range(pages)]
    assert texts(spark, bodies) == [f"Story {i}" + "\n\nReferences" * (i % 5 == 0) for i in range(pages)]


@pytest.mark.parametrize("element", ["article", "section"])
def test_importance_against_a_plain_count(spark, element):
    """Random pages: a text goes if most other pages have it, outside of articles also by its path's mean."""
    draw = random.Random(7)
    pages = [
        [(tag, f"{tag} {k}") for tag in ("p", "h2", "li") for k in range(9) if draw.random() < k / 8] + [("p", f"Story {i}")]
        for i in range(40)
    ]
    on = Counter(node for page in pages for node in set(page))
    chance = {node: 1 - (c - 1) / 39 for node, c in on.items()}

    def stays(node: tuple[str, str]) -> bool:
        have = sum(any(tag == node[0] for tag, _ in page) for page in pages)
        here = [c for (tag, _), c in on.items() if tag == node[0]]
        of_path = sum(c * (1 - (c - 1) / (have - 1)) for c in here) / sum(here)
        return chance[node] >= 0.5 and (element == "article" or (chance[node] + of_path) / 2 >= 0.5)

    bodies = [f"<{element}>" + "".join(f"<{tag}>{text}</{tag}>" for tag, text in page) + f"</{element}>" for page in pages]
    assert texts(spark, bodies) == ["\n\n".join(x[1] for x in page if stays(x)) for page in pages]


@pytest.mark.parametrize("html,expected", [
    ("<p>one <a title=don't href=x>two</a></p><p>three</p><p>it's four</p>", ["one two", "three", "it's four"]),
    ('<p>a <a href="x>open</a> b</p><p>c <a href="y">d</a></p>', ["a open b", "c d"]),
    ('<p title="a > b">e</p><p class="a"id="b">f</p><p>g<a href="', ["e", "f", "g"]),
    ('<p>a</p><svg width="1"/><p>b</p><svg><text>c</text></svg>', ["a", "b"]),
])
def test_attributes_lose_no_text(html, expected):
    assert [text for _, _, text in site_style.text_blocks(html)] == expected


def test_very_long_pages_of_unclosed_elements(spark):
    html = "".join(f"<div>{i}" for i in range(100_000))
    assert texts(spark, [html]) == ["\n\n".join(map(str, range(100_000)))]


class PlainArticle(HTMLParser):
    """The words of a page's paragraphs and headings inside its article."""

    def __init__(self, html: str):
        super().__init__()
        self.inside, self.words = [], []
        self.feed(html)

    def handle_starttag(self, tag, attrs):
        if tag in ("article", "p", "h1", "h2", "h3"):
            self.inside.append(tag)

    def handle_endtag(self, tag):
        if tag in self.inside:
            while self.inside.pop() != tag:
                pass

    def handle_data(self, data):
        if "article" in self.inside and self.inside[-1] != "article":
            self.words += data.split()


@pytest.mark.parametrize("root", table_dirs(), ids=lambda p: p.rsplit("/", 1)[-1])
def test_every_page_has_its_row(spark, root):
    pages = pd.read_parquet(f"{root}/pages.parquet")
    got = jobs.page_texts(spark, root).toPandas()
    assert sorted(got["page_id"]) == sorted(pages["page_id"])
    assert (got["n_chars"] == got["text"].str.len()).all()
    assert (got["n_chars"] > 0).mean() > 0.9


def test_empty_table(spark):
    assert site_style.main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_article_words_against_a_plain_parser():
    for html in pd.read_parquet(f"{table_dirs()[0]}/pages.parquet")["html"].dropna():
        found = [text for _, main, text in site_style.text_blocks(html) if main]
        assert " ".join(found).split() == PlainArticle(html).words
