"""Main text of web pages: layouts, damaged markup, and the vote of a host's pages."""

from __future__ import annotations

import pytest
from pyspark.sql import Row

from pagegraph.llm.main_text import extract_main_text, host_paths, main_text

SAID = "The river rose again in spring, and the town moved its market up the hill."
MORE = "Nobody kept the old stalls; they were burnt, sold or carried off within a week."


@pytest.mark.parametrize(
    "html, expected",
    [
        (f"<body><nav><a href=/>Home</a></nav><article><h1>The river</h1><p>{SAID}<p>{MORE}</article><footer>&copy; us</footer>", f"The river\n{SAID}\n{MORE}"),
        (f"<title>The river - News</title><div class=top-menu><ul><li><a>Home</a><li><a>News</a></ul></div><div class='post p-12'><h1>The river</h1><div class=text><p>{SAID}</p><p>{MORE}</p></div></div><div id=comments><p>{SAID} I agree!</p></div>", f"The river\n{SAID}\n{MORE}"),
        (f"<div class=has-sidebar><div id=content><p>{SAID}</p><div class=ad-box>Buy boats now</div><p>{MORE}</p><form>Your name <input></form></div><aside>{MORE}</aside></div>", f"{SAID}\n{MORE}"),
        (f"<table><tr><td class=side><a>One</a> <a>Two</a><td class=main>{SAID}<br>{MORE}</table>", f"{SAID} {MORE}"),
        (f"<article><header><h1>Up &amp; down</h1></header><p>a&nbsp;b \n\t c&#33;</p><script>var t='</p>';</script><!-- {MORE} --><p hidden>{MORE}</p><section class=comments>{MORE}</section></article>", "Up & down\na b c!"),
        (f"</div></b><p>{SAID}</i><b><div><p>{MORE}", f"{SAID}\n{MORE}"),
        ("no markup at all", "no markup at all"),
        ("<nav>Home</nav>", ""),
        ("<p", "" ),
        ("", ""),
        (None, ""),
    ],
)
def test_layouts(html, expected):
    assert main_text(html) == expected


def test_deep_and_long_pages():
    assert main_text("<div>" * 20_000 + "deep" + "<b>x</i>" * 20_000) == "deep" + "x" * 20_000


def test_host_vote_corrects_a_page(spark):
    """On one page a stranger's long letter beside a short article looks like the article."""
    page = "<div class=c{0}><p>{1}</p></div><div class=x><p>{2}</p></div>".format
    pages = [Row(page_id=k, url=f"https://a.example/{k}", html=page(k, f"{SAID} {MORE} {k}", "Written in haste."), host="extra") for k in range(5)]
    pages.append(Row(page_id=9, url="https://A.example/9", html=page(9, "Short.", f"{SAID} {MORE} {SAID} {MORE}"), host="extra"))
    pages.append(Row(page_id=10, url="https://b.example/", html="<div class=x>Elsewhere, x is right.</div>", host="extra"))
    pages += [Row(page_id=11, url=None, html=None, host="extra"), Row(page_id=11, url=None, html=None, host="extra"), Row(page_id=12, url="no address", html="<p>Text</p>", host=None)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string, host string")
    assert {r.host: r.path for r in host_paths(frame).collect()} == {"a.example": "div.c#", "b.example": "div.x"}
    found = sorted((r.page_id, r.text, r.n_chars) for r in extract_main_text(frame).collect())
    texts = [f"{SAID} {MORE} {k}" for k in range(5)] + ["Short.", "Elsewhere, x is right.", "", "", "Text"]
    assert found == [(k, t, len(t)) for k, t in zip([0, 1, 2, 3, 4, 9, 10, 11, 11, 12], texts)]
    assert extract_main_text(frame.limit(0)).collect() == []
