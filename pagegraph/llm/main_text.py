"""Extract the main text of web pages, with each host's pages agreeing on where it lies.

A page alone can mislead: a short article beside a long list of remarks looks like a
frame around them.  So every page scores its containers and votes for the path of the
best one, made of tags and classes; Spark counts the votes of each host, and the text is
then taken from the host's winning path, or from the page's own choice where it has none.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagegraph.session import write_table_once

#: Elements that a path is made of.
CONTAINERS = frozenset("div section article main table td th ul ol dl blockquote figure details center header".split())
#: Elements that end the block of text before them.
BLOCKS = CONTAINERS | frozenset(
    "html body head address aside caption dd dt fieldset figcaption footer form h1 h2 h3 h4 h5 h6 hgroup hr legend li menu nav p pre search summary tbody tfoot thead tr".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text nobody reads as text, and those beside the article.
UNSEEN = frozenset("head title script style noscript template iframe object svg math canvas audio video map datalist".split())
BESIDE = frozenset("nav aside footer form button select textarea fieldset menu dialog search".split())
#: Parts of class names, ids and roles of what stands beside an article.
BESIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement adsense sponsor sponsored promo promotion banner nav navbar navigation menu breadcrumb breadcrumbs "
    "sidebar aside complementary footer footnav contentinfo cookie cookies consent gdpr notice notices notification alert popup modal overlay newsletter subscribe "
    "subscription signup login social share sharing related recommended recommendations comment comments commentlist disqus respond replies "
    "widget widgets pagination pager toolbar search skip".split()
)
HEADER_NAMES = frozenset("header masthead topbar".split())
#: First parts of names that tell how a page is laid out, as in ``has-sidebar``.
LAYOUT_NAMES = frozenset("has with no without is".split())
#: Open elements that a start tag ends, and those beyond which it ends none.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "option": ({"option"}, {"select"}),
}
#: Share of a container's score from which one inside it is preferred.
NEARLY_ALL = 0.8

_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_CUT_SHORT = re.compile(r"<[A-Za-z/!][^<>]*\Z")
_HIDDEN = re.compile(r"display\s*:\s*none")
_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"
_SEEN, _BESIDE, _UNSEEN = range(3)


@lru_cache(maxsize=10_000)
def _stands_beside(tag: str, classes: str, others: str, in_article: bool) -> bool:
    """Whether an element's tag, classes, or id and role mark it as no part of an article."""
    if tag in BESIDE:
        return True
    if tag in ("html", "body", "main", "article") and "comment" not in classes:
        return False
    if tag == "header" and not in_article:
        return True
    for name in f"{classes} {others}".split():
        parts = [p.lower() for p in _NAME_PARTS.findall(name)]
        if parts and parts[0] not in LAYOUT_NAMES and (not BESIDE_NAMES.isdisjoint(parts) or parts[0] in HEADER_NAMES and not in_article):
            return True
    return False


@lru_cache(maxsize=10_000)
def _step(tag: str, classes: str, ident: str) -> str:
    """A container's part of a path: its tag, and its first class or else its id, digits as ``#``."""
    name = (classes.split() or ident.split() or [""])[0]
    return f"{tag}.{re.sub('[0-9]+', '#', name)}" if name else tag


class Page(HTMLParser):
    """A page's containers and blocks of text.

    ``steps`` names each container, ``parents`` holds the container around it, and ``blocks``
    the texts in page order, each with its container.  Container 0 is the page.  End tags may be missing or stray.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.steps, self.parents, self.scores, self.titled = [""], [-1], [0.0], [False]
        self.blocks: list[tuple[int, str]] = []
        self._stack = [("", 0, _SEEN, False, False)]  # tag, container, how seen, in a link, in an article
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._linked = 0
        self._title = ""
        self.feed(_CUT_SHORT.sub("", html))
        self.close()
        self._end_block()

    def _end_block(self, heading: bool = False) -> None:
        text = " ".join("".join(self._parts).split())
        if text:
            at = self._stack[-1][1]
            self.blocks.append((at, text))
            self.scores[at] += len(text) - 2 * self._linked
            title = " ".join(self._title.split())
            self.titled[at] |= bool(heading and title and (text.startswith(title) or title.startswith(text)))
        self._parts, self._linked = [], 0

    def _pop(self, tags: set[str]) -> None:
        """End open elements up to the innermost of ``tags``, of which one is open."""
        while self._stack[-1][0] not in tags:
            self._open[self._stack.pop()[0]] -= 1
        self._open[self._stack.pop()[0]] -= 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end_block()
            if self._open["p"]:
                self._pop({"p"})
            if self._open["head"] and tag != "head":
                self._pop({"head"})
        if tag in EMPTY:
            if tag == "br":
                self._parts.append(" ")
            return
        if tag in ENDS:
            ended, beyond = ENDS[tag]
            inner = next((t for t, *_ in reversed(self._stack) if t in ended or t in beyond), None)
            if inner in ended:
                self._pop(ended)
                if tag == "tr" and self._open["tr"] and inner != "tr":
                    self._pop({"tr"})
        _, at, seen, linked, in_article = self._stack[-1]
        names = {k: v or "" for k, v in attrs}
        classes, ident = names.get("class", ""), names.get("id", "")
        if tag in UNSEEN or "hidden" in names or "style" in names and _HIDDEN.search(names["style"]):
            seen = _UNSEEN
        elif seen == _SEEN and _stands_beside(tag, classes, f"{ident} {names.get('role', '')}", in_article):
            seen = _BESIDE
        if seen == _SEEN and tag in CONTAINERS:
            self.steps.append(_step(tag, classes, ident))
            self.parents.append(at)
            self.scores.append(0.0)
            self.titled.append(False)
            at = len(self.steps) - 1
        self._stack.append((tag, at, seen, linked or tag == "a", in_article or tag in ("article", "main")))
        self._open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_block(heading=tag == "h1")
        if self._open[tag]:
            self._pop({tag})

    def handle_data(self, data: str) -> None:
        tag, at, seen, linked, _ = self._stack[-1]
        if seen == _SEEN:
            self._parts.append(data)
            self._linked += len(data.strip()) if linked else 0
        elif seen == _BESIDE:
            self.scores[at] -= len(data.strip())
        elif tag == "title" and not self._open["svg"]:
            self._title += data

    def best(self) -> tuple[str, float]:
        """Path and score of the innermost container that holds nearly all of the running text.

        Text counts by its length; links, and what stands beside the article, count against
        it.  A container with the heading that the page's title repeats counts half more.
        """
        scores, titled, inside = list(self.scores), list(self.titled), [[] for _ in self.steps]
        for k in range(len(scores) - 1, 0, -1):
            up = self.parents[k]
            scores[up] += scores[k]
            titled[up] |= titled[k]
            inside[up].append(k)
        scores = [s * 1.5 if t and s > 0 else s for s, t in zip(scores, titled)]
        at, path = 0, []
        while inside[at] and not self.steps[at].startswith("article"):
            best = max(inside[at], key=lambda k: scores[k])
            if scores[best] <= 0 or scores[best] < NEARLY_ALL * scores[at]:
                break
            at = best
            path.append(self.steps[at])
        return ">".join(path), max(0.0, scores[at])

    def text_at(self, path: str) -> str:
        """Blocks inside the containers at ``path``, one a line."""
        steps = path.split(">") if path else []
        depth = [0] + [-1] * (len(self.steps) - 1)  # steps of the path that lead to a container; all for what is inside
        for k in range(1, len(depth)):
            up = depth[self.parents[k]]
            depth[k] = up if up == len(steps) else up + 1 if up >= 0 and steps[up] == self.steps[k] else -1
        return "\n".join(text for at, text in self.blocks if depth[at] == len(steps))


def main_text(html: str | None, path: str | None = None) -> str:
    """A page's main text, from ``path`` if the page has text there, else from its own best container."""
    page = Page(html or "")
    return (page.text_at(path) if path is not None else "") or page.text_at(page.best()[0])


def host_paths(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The path that most pages of a host vote for: ``host``, ``path``, ``votes``.

    A page's vote weighs the binary logarithm of its text's length, so a few long pages
    outvote no multitude.  Equal paths decide by their text.  Pages without a host in
    their URL, without ``html`` or without text don't vote.
    """
    rows = pages.select(F.lower(F.regexp_extract(url_col, _HOST, 1)).alias("host"), F.col(html_col).alias("html")).where("host != '' and html is not null")

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths, scores = zip(*(Page(html.as_py()).best() for html in batch.column("html"))) if len(batch) else ((), ())
            votes = pa.array([log2(1 + s) for s in scores], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(paths, pa.string()), votes], names=["host", "path", "votes"])

    counted = rows.mapInArrow(vote, "host string, path string, votes double").where("votes > 0").groupBy("host", "path").agg(F.round(F.sum("votes"), 3).alias("votes"))
    return counted.groupBy("host").agg(F.max(F.struct("votes", "path")).alias("won")).select("host", "won.path", "won.votes")


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``id_col``, ``url_col``, ``text`` and ``n_chars`` of every page.

    The text is the article without menus, headers, footers, sidebars, notices, adverts,
    forms, scripts and readers' comments: character references decoded, white space inside a
    block as one space, a line for each block.  Pages with a null or empty ``html``, or
    without such text, have an empty text.  Rows may repeat; columns other than those named
    are ignored.  The winning paths are a written table, so Spark sends them to every task
    only if they are few, and joins by host otherwise.
    """
    paths = write_table_once(host_paths(pages, url_col, html_col).select("host", "path"), "host-paths")
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), F.lower(F.regexp_extract(url_col, _HOST, 1)).alias("host"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html.as_py(), path.as_py()) for html, path in zip(batch.column("html"), batch.column("path"))], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), texts], names=["id", "url", "text"])

    found = rows.join(paths, "host", "left").select("id", "url", "html", "path").mapInArrow(extract, "id long, url string, text string")
    return found.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text", F.length("text").cast("long").alias("n_chars"))
