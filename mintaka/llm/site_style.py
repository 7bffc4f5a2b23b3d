"""Main text of web pages by a site style tree.

The pages of one host share their templates.  Their element trees are laid
over each other: a node of the site's tree is a path of elements with their
classes, and each text at a path is a content node below it.  What comes
back on page after page carries little information, measured by its
quadratic entropy over the host's pages; such content nodes are cut from
every page, also inside articles.  That measure rests on shares of pages, so
a page gives the same text on a small host and on a large one.  Elements and classes that say what they are (menus,
adverts, articles ...) are a further sign.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import blake2b
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mintaka.llm.durable import written

#: Nodes below this importance are cut; only hosts and paths with this many pages or more are judged.
MIN_IMPORTANCE = 0.5
MIN_PAGES = 5

#: Elements that end the text before them.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre search section summary table "
    "tbody tfoot thead tr ul".split()
)
#: Elements that never hold main text.
NOISE = frozenset("aside button datalist dialog footer form head header menu nav search select".split())
#: Elements that close by themselves when the next one like them begins.
LOOSE = frozenset("dd dt li p tr".split())
VOID = frozenset("hr".split())
MAIN = frozenset(("article", "main"))
ROLES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus"
    r"|footer|gdpr|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|popup|promo|related|replies"
    r"|reply|search|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?=$|[\s_-]|\d)"
    r"|(?:^|\s)(?:(?:main|page|site|top)[_-]?)?header(?=$|\s)",
    re.IGNORECASE,
)
#: Class names that say what an element has beside or in it, not what it is: has-sidebar, page-with-nav.
BESIDE = re.compile(r"(?<!\S)(?:\S+[_-])?(?:has|hide|no|show|with|without)[_-]\S+", re.IGNORECASE)
#: Longer names with a part of the layout in them may be that part or a wrapper around the page: content-sidebar-wrap.
LAYOUT = re.compile(
    r"(?<!\S)(?:\S+[_-])?(?:banner|footer|header|masthead|menu|nav|navbar|navigation|sidebar|toolbar)(?:[_-]\S+)?(?!\S)",
    re.IGNORECASE,
)
#: How sure it is that an element holds no main text; an article inside ends the doubtful kinds.
CLEAN, FORM, WRAPPER, SURE = range(4)
#: Articles that are not the page's own: a reader's comment, an advert, a link to another page.
OTHER_ARTICLES = re.compile(
    r"(?:^|\s)(?:(?:div-)?comment(?:-body|-\d+)?|reply|ads?|advert|promo|related|sponsored|teaser)(?=$|\s)", re.IGNORECASE
)
#: Attributes up to the tag's end.  Quotes count only where a value begins; one that is left open doesn't hide the end.
ATTRIBUTES = r"""(?> [^>=]+ | =\s*+ (?> "[^">]*" | "[^"]*"(?=[\s/>]) | '[^'>]*' | '[^']*'(?=[\s/>]) | [^\s>]* ) )*+"""
MARKUP = re.compile(
    rf"""
      <!--.*?(?:-->|\Z) | <svg\b[^>]*/>
    | <(script|style|noscript|template|textarea|svg|iframe|object|canvas|title)\b[^>]*>.*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][a-z0-9:-]*)({ATTRIBUTES})(?:>|\Z)
    | <[!?/][^>]*(?:>|\Z)
    """,
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)


def _noise(name: str, names: str, in_article: bool) -> int:
    """What an element's own name, classes, id and role say about it."""
    if name in NOISE and name != "form" and not (name == "header" and in_article):
        return SURE
    if names and name in MAIN:
        return SURE if OTHER_ARTICLES.search(names) else CLEAN
    if names and name not in ("html", "body") and ROLES.search(names := BESIDE.sub("", names)):
        compound = lambda m: "" if re.search("[_-]", m[0]) else m[0]
        return SURE if ROLES.search(LAYOUT.sub(compound, names)) else WRAPPER
    return FORM if name == "form" else CLEAN


def _below(path: int, step: str) -> int:
    """The number of the path that goes one element further; as long for deep trees as for flat ones."""
    return int.from_bytes(blake2b(f"{path}/{step}".encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def text_blocks(html: str | None, below: Callable[[int, str], int] = _below) -> list[tuple[int, bool, str]]:
    """(path, whether in an article, text) of every block that isn't noise by its element or class.

    An article inside a form or a layout wrapper counts; other text there is
    taken only if the page has no more.  Character references are decoded and
    white space becomes single spaces.  ``below`` may remember the numbers of paths.
    """
    blocks, doubtful, words = [], [], []
    # name, path, noise, whether in an article, whether that is surely the page's own
    stack: list[tuple[str, int, int, bool, bool]] = [("", 0, CLEAN, False, False)]
    opened: Counter[str] = Counter()

    def flush() -> None:
        text = " ".join(unescape("".join(words)).split())
        words.clear()
        _, path, noise, _, own = stack[-1]
        if text and noise != SURE:
            (doubtful if noise else blocks).append((path, own, text))

    at, html = 0, html or ""
    for m in MARKUP.finditer(html):
        if m.start() > at:
            words.append(html[at : m.start()])
        at = m.end()
        if not m[3]:
            continue
        name = m[3].lower()
        if name not in BLOCKS:
            if name in ("br", "td", "th"):
                words.append(" ")
            if name not in NOISE:
                continue
        flush()
        if opened[name] and (m[2] or name in LOOSE and stack[-1][0] == name):
            closed = None
            while closed != name:
                closed = stack.pop()[0]
                opened[closed] -= 1
        if not m[2] and name not in VOID:
            names = " ".join(a or b or c for _, a, b, c in NAMES.findall(m[4])) if "=" in m[4] else ""
            _, path, noise, article, own = stack[-1]
            found = _noise(name, names, article)
            if name in MAIN and found == CLEAN and noise != SURE:
                own = own or noise != WRAPPER or name == "main"
                article, noise = True, CLEAN
            noise = max(noise, found)
            step = name + "".join(f".{x}" for x in re.sub(r"\d+", "0", names).split())
            stack.append((name, below(path, step), noise, article, own))
            opened[name] += 1
    words.append(html[at:])
    flush()
    return blocks or doubtful


def _tree_rows(blocks: list[tuple[int, bool, str]]) -> list[dict]:
    """Blocks with whether each is the first at its path, and whether its text stood there before."""
    paths, nodes, out = set(), set(), []
    for path, main, text in blocks:
        out.append({"path": path, "main": main, "text": text, "first": path not in paths, "again": (path, text) in nodes})
        paths.add(path)
        nodes.add((path, text))
    return out


def _parsed(pages: DataFrame) -> DataFrame:
    """(page_id, url, host, blocks) of every page."""
    kept = pages.select("page_id", "url", "html")
    schema = (
        f"page_id {kept.schema['page_id'].dataType.simpleString()}, url string, "
        "blocks array<struct<path:bigint,main:boolean,text:string,first:boolean,again:boolean>>"
    )

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        below = lru_cache(maxsize=1 << 16)(_below)
        for batch in batches:
            blocks = [_tree_rows(text_blocks(x, below)) for x in batch["html"]]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "blocks": blocks})

    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))
    return kept.mapInPandas(parse, schema).select("page_id", "url", host.alias("host"), "blocks")


def _body(blocks: Column) -> Column:
    """The blocks of the page's article, or all if it has none."""
    main = F.filter(blocks, lambda b: b["main"])
    return F.when(F.size(main) > 0, main).otherwise(blocks)


def _node(block: Column) -> Column:
    return F.xxhash64(block["path"], block["text"])


def unimportant_nodes(parsed: DataFrame, min_importance: float = MIN_IMPORTANCE, min_pages: int = MIN_PAGES) -> DataFrame:
    """(host, cut): the content nodes of each host's tree that keep coming back.

    A content node is a text at a path.  Its importance is the chance that
    another page of the host lacks it: 0 for a text on every page, 1 for one
    on a single page.  A path's importance is its quadratic entropy, the mean
    of that chance over its texts and the pages that have the path.  Outside
    of articles a text also goes if the mean of its own and its path's
    importance is too low.  Pages with the same text count once, so copies of
    an article don't make it a notice.

    A text that goes is on a large share of the pages, so a host's list is
    about as long as a few of its pages, however many it has.
    """
    nodes = F.transform(
        F.filter("blocks", lambda b: ~b["again"]),
        lambda b: F.struct(F.xxhash64("host", b["path"]).alias("path"), b["main"].alias("main"), _node(b).alias("node"), b["first"].alias("first")),
    )
    pages = written(
        parsed.select("host", F.xxhash64(F.transform(_body(F.col("blocks")), lambda b: b["text"])).alias("body"), nodes.alias("nodes"))
        .groupBy("host", "body").agg(F.min("nodes").alias("nodes")),
        "site_style_tree",
    )
    hosts = pages.groupBy("host").agg(F.count(F.lit(1)).alias("host_pages")).where(F.col("host_pages") >= min_pages)
    texts = written(
        pages.select("host", F.explode("nodes").alias("n")).groupBy("host", "n.path", "n.node")
        .agg(F.count(F.lit(1)).alias("c"), F.count_if("n.first").alias("firsts"), F.max("n.main").alias("main"))
        .groupBy("host", "path", F.when(F.col("c") > 1, F.col("node")).alias("node"))
        .agg(F.sum("c").alias("c"), F.sum("firsts").alias("firsts"), F.max("main").alias("main")),
        "site_style_texts",
    )
    again = F.when(F.col("node").isNotNull(), F.col("c") * (F.col("c") - 1)).otherwise(0)
    paths = texts.groupBy("path").agg(F.sum("firsts").alias("m"), F.sum("c").alias("texts"), F.sum(again).alias("pairs"))
    own = 1 - (F.col("c") - 1) / (F.col("host_pages") - 1)
    of_path = F.when(F.col("m") >= min_pages, 1 - F.col("pairs") / (F.col("m") - 1) / F.col("texts")).otherwise(1.0)
    importance = F.when(F.col("main"), own).otherwise(F.least(own, (own + of_path) / 2))
    return (
        texts.where(F.col("node").isNotNull()).join(paths, "path").join(hosts, "host").where(importance < min_importance)
        .groupBy("host").agg(F.collect_set("node").alias("cut"))
    )


def main_text(pages: DataFrame, min_importance: float = MIN_IMPORTANCE, min_pages: int = MIN_PAGES) -> DataFrame:
    """(page_id, url, text) of every page: its article's blocks, an empty line between them.

    Pages with an article or main element give what lies in it, others all
    blocks; texts that keep coming back on the host are left out of both.
    Null and empty pages give an empty text; a null url is a host of its own;
    repeated rows each get their row.  Only page_id, url and html are read.
    """
    parsed = _parsed(pages)  # twice: reading pages again takes less disk than keeping all blocks
    cut = written(unimportant_nodes(parsed, min_importance, min_pages), "site_style")
    important = lambda b: ~F.coalesce(F.array_contains("cut", _node(b)), F.lit(False))
    return parsed.select("page_id", "url", "host", _body(F.col("blocks")).alias("blocks")).join(cut, "host", "left").select(
        "page_id", "url", F.array_join(F.transform(F.filter("blocks", important), lambda b: b["text"]), "\n\n").alias("text")
    )
