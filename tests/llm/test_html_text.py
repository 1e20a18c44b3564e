"""Main text of made-up pages with known articles."""

from __future__ import annotations

import time

import pytest

from sourdough.llm.html_text import extract_text, main_text, trained_tree

HEAD = '<!DOCTYPE html><html><head><title>Shop</title><style>p{}</style></head><body class="has-sidebar">'
LONG = "Rye needs more water than wheat because its bran swells slowly and keeps on drinking while the dough rests overnight."
PAGES = {
    "semantic": (
        HEAD + '<header><h1>Site</h1></header><nav><ul><li><a href="/a">A</a></ul></nav><div class="ad">Buy now.</div>'
        '<script>var t="</p><article>no</article>";</script><article><h1>On rye</h1><p>Salt &amp; <b>wa</b>ter,\n&nbsp;flour.<br>Next<p>Short.'
        '<aside>Related</aside><form><label>Mail</label></form><p>End&#33;</article>'
        '<section id="comments"><article><p>Reader says hello to everyone here today.</p></article></section><footer>&copy; us</footer>',
        "On rye Salt & water, flour. Next Short. End!",
    ),
    "no article element": (
        HEAD + f'<ul><li><a href="x">One</a><li><a href="y">Two</a></ul><div><h2>Rye</h2><p>{LONG}</p><p>Yes.</p><p>{LONG}</p></div>'
        '<div class="cookie-notice"><p>We use cookies to make this site better for you and for all of us.</p></div>',
        f"Rye {LONG} Yes. {LONG}",
    ),
    "article in a layout wrapper": (
        HEAD + f'<nav>Menu</nav><div class="container has-sidebar"><div id="search-layout"><article class="post comments-open"><h1>Rye</h1><p>{LONG}</p></article></div>'
        '<div class="sidebar"><p>Newest posts of this week</p></div><section id="comments"><article><p>Reader says hello.</p></article></section></div>',
        f"Rye {LONG}",
    ),
    "main with a clutter name": (f'<div class="no-sidebar"><main class="search-layout"><p>{LONG}</p><div class="ad">Buy now.</div></main></div>', LONG),
    "wrapper inside main": (f'<main><p>Our blog</p><div class="has-sidebar"><article><p>{LONG}</p></article></div></main>', f"Our blog {LONG}"),
    "comments are the only articles": (f'<div><p>{LONG}</p><p>{LONG}</p></div><div class="comments"><article><p>Reader says hello.</p></article></div>', f"{LONG} {LONG}"),
    "article in a menu": (f'<div><p>{LONG}</p></div><nav class="menu"><article><p>{LONG} {LONG}</p></article></nav>', LONG),
    "links within and behind the article": (
        f'<article><p>{LONG}</p><p><a href="x">{LONG}</a></p><ul><li><a href="a">Rye</a><li><a href="b">Spelt</a></ul><p>{LONG}</p></article>'
        '<ul><li><a href="c">Home</a><li><a href="d">Shop</a></ul>',
        f"{LONG} {LONG} Rye Spelt {LONG}",
    ),
    "neighbours decide without an article": (
        f'<div><a href="a">Home</a></div><div><a href="b">Shop</a></div><p>{LONG}</p><p>So it is.</p><p>{LONG}</p><div><a href="c">Terms</a></div><div><a href="d">Mail</a></div>',
        f"{LONG} So it is. {LONG}",
    ),
    "cut off": ("<article><p>Whole text, then a cut tag.</p><p><a hre", "Whole text, then a cut tag."),
    "quotes": ("<main><p title='a > b' x=\"1\" y\">1 < 2 &lt; 3</p><!-- <p>no --></main>", "1 < 2 < 3"),
    "plain": ("", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_articles(name):
    html, wanted = PAGES[name]
    assert main_text(html, trained_tree()) == wanted


def test_unclosed_tags_take_time_in_proportion():
    page = "<div>" * 400_000 + "</p></b></i></ul>" * 160_000 + "end"  # 5 MB
    start = time.process_time()
    assert main_text(page, trained_tree()) == ""
    assert time.process_time() - start < 60


def test_table_of_pages(spark):
    rows = [(1, "u", PAGES["semantic"][0], "x"), (1, "u", PAGES["semantic"][0], "x"), (None, None, None, None), (2, "v", "<" * 50_000 + "<article>" * 3000 + "a", "y")]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert sorted((r.page_id or 0, r.text[-4:]) for r in found)[:3] == [(0, ""), (1, "End!"), (1, "End!")]
    assert len(found) == 4
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []
