"""Main texts of made-up web pages: whole layouts, broken markup, and accuracy on held-out pages."""

from __future__ import annotations

import pytest

from tidemark.llm.main_text import default_tagger, main_text, main_texts
from tidemark.llm.page_blocks import page_blocks
from tidemark.llm.page_samples import labelled_pages

STORY = ["Night buses return", "The city will run night buses again from March, the council said on Monday.", "Why?", "Demand has doubled since 2019; drivers & riders agree."]
INSIDE = f"<h1>{STORY[0]}</h1><p>{STORY[1]}</p><h2>{STORY[2]}</h2><p>Demand has <b>doubled</b>\n since 2019;<br>drivers &amp; riders agree.</p>"

LAYOUTS = {
    "semantic": """<html><head><title>t</title><style>p{{}}</style></head><body><header><a href=/>Daily</a></header><nav><ul><li><a href=/>Home</a>
        <li><a href=/>Sport</a></ul></nav><div class="cookie-banner">We use cookies to improve this site.</div><main><article>{}</article></main>
        <aside><h3>Most read</h3><p>A long story about something else entirely, which many people read.</p></aside><footer>&copy; Daily</footer></body></html>""",
    "named divs": """<body><div id="top-menu"><a href=/>Home</a> | <a href=/>Sport</a></div><div id="wrap"><div class="main-content">{}</div>
        <div class="right-sidebar"><p>Subscribe now, and get the first month for free.</p></div></div>
        <div id="comments"><p>I have been waiting for this for years, thank you so much.</p><p>Nobody will use them, as always.</p></div>
        <form action=/s><label>Your email</label><input name=e><button>Send</button></form></body>""",
    "parts within the article": """<article><div class="ad">Buy a car today, pay next year.</div>{}<script>var a = "</p>";</script>
        <section class="reader-comments"><h3>3 comments</h3><article class="comment"><p>The drivers deserve better pay than this.</p></article></section></article>""",
    "left open": "<nav><li><a href=/>Home</a><li><a href=/>More</a></nav><article>{}<footer>Contact the publisher &middot; Imprint",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_layouts(layout):
    assert main_text(LAYOUTS[layout].format(INSIDE), default_tagger()).split("\n") == STORY


def test_held_out_accuracy():
    tagger, right, blocks = default_tagger(), 0, 0
    for page in labelled_pages(300, seed=1):
        found = page_blocks(page, tagger.weights)
        right += sum(block.main == label for block, label in zip(found, tagger.labels(found), strict=True))
        blocks += len(found)
    assert right / blocks > 0.98


def test_blocks_of_broken_markup():
    page = "<p>one<p>two<li>a<li>b</ul></div>x &lt;y&gt; &#233;<table><tr><td>1<td>2</table><!-- no --><p hidden=<b>3"
    assert [block.text for block in page_blocks(page)][:7] == ["one", "two", "a", "b", "x <y> é", "1", "2"]
    deep = "<div>" * 20_000 + "word " * 200_000
    assert [len(block.text) for block in page_blocks(deep)] == [999_999]


def test_odd_rows(spark):
    rows = [(1, "u", None, "x"), (None, None, "", "x"), (2, "u", "A text without any markup, but with a sentence.", "x"), (2, "u", "<nav>menu</nav>", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = sorted(map(tuple, main_texts(pages).collect()), key=str)
    assert got == sorted([(1, "u", ""), (None, None, ""), (2, "u", rows[2][2]), (2, "u", "")], key=str)
    assert main_texts(pages.limit(0)).collect() == []
