"""Main text of small pages made up for the test."""

from __future__ import annotations

import pytest

from segmentkit.llm.html_text import Page, with_main_text

LONG = "A sentence that is long enough to count as prose in an article."
AROUND = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/x">Menu</a></li></ul></nav><!-- ad --><div class="ad">Buy this wonderful thing today, it is cheap.</div>
{}<footer>&copy; somebody and a long line of small print</footer></body></html>"""


@pytest.mark.parametrize("inside, want", [
    (f"<article><h1>Head &amp; tail</h1><p><b>{LONG}<br><p>Two\n  lines</p><p>Sh.</article>", f"Head & tail\n{LONG}\nTwo lines\nSh."),
    ("<article><h1>Only</h1><p><b>word<br></article>", "Only\nword"),
    (f"<div><section><h2>One</h2><p>{LONG}</p></section><section><p>{LONG}<p>{LONG}</section></div>", f"One\n{LONG}\n{LONG}\n{LONG}"),
    (f"<div><div id=post><p>{LONG}</p><p>{LONG}</p></div><div><a href=1>More</a> <a href=2>Most</a></div></div>", f"{LONG}\n{LONG}"),
    (f"<main><p>{LONG} 1 < 2</p><div class='user-comments'><p>{LONG}</p></div><form><p>{LONG}</form></main>", f"{LONG} 1 < 2"),
    ("", ""),
])
def test_article_without_its_surroundings(inside, want):
    assert Page(AROUND.format(inside)).main_text() == want


PARAGRAPHS = "".join(f"<p>{LONG} {LONG} {LONG}</p>" for _ in range(3))
PROSE = "\n".join([f"{LONG} {LONG} {LONG}"] * 3)
ITEMS = [f"{LONG} {i}" for i in range(20)]


@pytest.mark.parametrize("inside, want", [
    (f"<article><h1>Head</h1><section>{PARAGRAPHS}</section><section><p>{LONG}</p><p>{LONG}</p></section></article>", f"Head\n{PROSE}\n{LONG}\n{LONG}"),
    (f"<article><h1>Head</h1><p>{LONG}</p><p>{LONG}</p><ul><li>{'<li>'.join(ITEMS)}</ul></article>", "\n".join(["Head", LONG, LONG, *ITEMS])),
    (f"<article><h1>Head</h1><div>{PARAGRAPHS}</div></article>", f"Head\n{PROSE}"),
    (f"<article><header class='entry-header'><h1>Head</h1></header><div>{PARAGRAPHS}</div></article>", f"Head\n{PROSE}"),
    (f"<h1><a href=1>Head</a></h1><div>{PARAGRAPHS}</div><ul><li><a href=1>More</a><li><a href=2>Most</a></ul>", f"Head\n{PROSE}"),
])
def test_all_parts_of_an_article(inside, want):
    assert Page(AROUND.format(inside)).main_text() == want


@pytest.mark.parametrize("inside", [
    "<div><p class='notice'>Note</div><article><p>A</p><p>B</p></article>",
    "<ul><li class=share>Share</ul><article><p>A</p><p>B</p></article>",
    "<article><ul><li class=share>Share<li>A</ul><p>B</p></article>",
    "<div><span class=ad>Buy</div><article><p>A</p><p>B</p></article>",
    "<article><p><span class=ad>Buy <span>this</span> now</span>A <span class=ad>Buy<p>B</p></article>",
])
def test_left_out_element_without_end_tag(inside):
    assert Page(AROUND.format(inside)).main_text() == "A\nB"


@pytest.mark.parametrize("inside", [
    "<div class='content has-sidebar'><h1>Head</h1>{}<div class=sidebar><p>Side</p></div></div>",
    "<div id='post-with-comments'><h1>Head</h1>{}<ol id=comments><li class=comment><p>Well said</p></ol></div>",
    "<article><h1>Head</h1><section class='no-header'>{}</section></article>",
    "<div class='widget'><article><h1>Head</h1>{}</article><div class='related'><p>Other</p></div></div>",
    "<form action='/'><div class='promo-page'><h1>Head</h1>{}</div><div class=search>Find</div></form>",
])
def test_marked_element_around_the_article(inside):
    assert Page(AROUND.format(inside.format(PARAGRAPHS))).main_text() == f"Head\n{PROSE}"


BESIDE = "<div><a href=1>Home</a></div><div>Call us now.</div>{}<div>All prices include tax.</div>"
CARD = "<article><h3><a href=2>Other news</a></h3><p>Somebody did something.</p></article>"


@pytest.mark.parametrize("page, want", [
    (BESIDE.format(f"<div><h1>Head</h1>{PARAGRAPHS}<p>Short.</p></div>"), f"Head\n{PROSE}\nShort."),
    (BESIDE.format(f"<article><h1>Head</h1>{PARAGRAPHS}<p>Short.</p></article>"), f"Head\n{PROSE}\nShort."),
    (f"<main>{CARD}<article><h1>Head</h1>{PARAGRAPHS}</article>{CARD}{CARD}</main>", f"Head\n{PROSE}"),
    (f"<h1>Our site</h1><article><h1>Head</h1>{PARAGRAPHS}</article>", f"Head\n{PROSE}"),
    (f"<h1>Our site</h1><div><h1>Head</h1>{PARAGRAPHS}</div>", f"Head\n{PROSE}"),
    (f"<h1>Head</h1><article>{PARAGRAPHS}</article>", f"Head\n{PROSE}"),
    (f"<article>{PARAGRAPHS}<p class='notice-board'>Board</p><p id='social-history'>History</p><p class='share-buttons'>Share</p></article>",
     f"{PROSE}\nBoard\nHistory"),
])
def test_text_beside_the_article(page, want):
    assert Page(f"<html><body>{page}</body></html>").main_text() == want


def test_density_decides_which_article():
    other = "<article><h2>Other</h2><p>A few words.</p></article>"
    page = f"<body>{other}<article><h1>Head</h1>{PARAGRAPHS}</article>{other}</body>"
    assert Page(page).main_text() == f"Head\n{PROSE}"
    longer = " ".join([LONG] * 30)
    page = page.replace("A few words.", longer, 1)
    assert Page(page).main_text() == f"Other\n{longer}"


def test_odd_pages(spark):
    texts = [None, "", "plain text", "<p>a<p>b", "<script>x", "<!-- open", "<div " * 500, "<div>" * 3000 + "deep", "a" * 300_000, "<p title='>'>x</p>"]
    want = ["", "", "plain text", "a\nb", "", "", None, "deep", "a" * 300_000, "x"]
    pages = spark.createDataFrame([(i, None, t, 3) for i, t in enumerate(texts)], "page_id long, url string, html string, n_chars int")
    got = {r["page_id"]: r for r in with_main_text(pages).collect()}
    for i, text in enumerate(want):
        assert text is None or (got[i]["text"], got[i]["n_chars"]) == (text, len(text))
    assert with_main_text(pages.limit(0)).collect() == []
