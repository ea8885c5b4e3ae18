"""Main text of small pages made up for the tests."""

from __future__ import annotations

import pytest

from newsloom.llm.main_text import main_text, page_texts

LONG = "A long sentence, with commas, that says a good deal about the matter, and then some more of it."
PAGES = {
    f"""<html><head><title>T</title><script>var a="</p><p>no";</script></head><body><nav><a href=x>Menu</a></nav>
    <div class="ad">{LONG}</div><article><h1>Head&amp;line</h1><p><b>First<br>part <p>{LONG}</p><p>Be.</p>
    <div class="comments"><p>{LONG}</p></div></article><footer>{LONG}</footer></body>""":
        f"Head&line\n\nFirst part\n\n{LONG}\n\nBe.",
    f"""<body><div id=top class="site-header">Site</div><div class="cookie-notice">{LONG}</div><div id="content">
    <h2>About</h2><p>{LONG}</p><p>1 &lt; 2 and a < b</p></div><div class='sidebar'><p>{LONG}</p></div>
    <form><p>{LONG}</p></form></body>""": f"About\n\n{LONG}\n\n1 < 2 and a < b",
    f"<div><ul><li><a href='1'>{LONG}</a></li></ul></div><div><p>{LONG}</p><p>{LONG} It ends.</p></div>":
        f"{LONG}\n\n{LONG} It ends.",
    # Names that only contain a word for noise, and a whole article in something named like a widget.
    f"""<article class="post has-comments"><h2 id="related-work">Related</h2><section id="search-algorithms"><p>{LONG}</p>
    </section><div class="elementor-widget-container"><p>Be.</p></div><div class="share-buttons">Send</div></article>""":
        f"Related\n\n{LONG}\n\nBe.",
    f"""<div class="widget"><h1 id="notices">Notices</h1><p>{LONG}</p><p>{LONG}</p><div class="promo">Buy</div></div>
    <div class="post-comments"><p>{LONG * 9}</p></div><div class="widget">{LONG}</div>""": f"Notices\n\n{LONG}\n\n{LONG}",
    # Short parts of an article beside its main block.
    f"""<div><p>Lead.</p><ul><li><a href=1>Menu</a></li></ul><div>{f"<p>{LONG}</p>" * 6}</div><h3>More</h3><ul><li>One</li></ul>
    <blockquote>Said.</blockquote><div><p>Last.</p></div>The end.</div>""":
        "Lead.\n\n" + f"{LONG}\n\n" * 6 + "More\n\nOne\n\nSaid.\n\nLast.\n\nThe end.",
    # Rows and columns around the paragraphs, and a title above them all.
    f"""<div><h1>Title</h1><div class="row"><div class="col"><p>{LONG}</p><p>{LONG}</p></div></div>
    <div class="row"><div class="col"><p>{LONG} Second.</p></div></div></div>""": f"Title\n\n{LONG}\n\n{LONG}\n\n{LONG} Second.",
    # A stray quotation mark in a tag.
    """<article><p title='it's'>First paragraph.</p><p>It's here.</p><p data-x="a>b" y=">">End.</p></article>""":
        "First paragraph.\n\nIt's here.\n\nEnd.",
    "just text": "just text", "": "", None: "", "<p": "<p", "<script>x": "", "<b><i></b></i>": "", "</p></div>x": "x",
}


@pytest.mark.parametrize("html", PAGES)
def test_main_text(html):
    assert main_text(html) == PAGES[html]


def test_deep_and_long_pages():
    assert main_text("<div>" * 3000 + "deep" + "</div>" * 10) == "deep"
    assert main_text("<div>x" * 50000) == "\n\n".join("x" * 50000)
    assert main_text(f"<article>{'<p>é, x</p>' * 20000}</article>") == "\n\n".join(["é, x"] * 20000)


def test_pages(spark):
    pages = spark.createDataFrame([(1, "u", "<p>a  b</p>", 0), (None, None, None, 0), (1, "u", "<p>a  b</p>", 0)],
                                  "page_id long, url string, html string, text int")
    assert sorted(map(tuple, page_texts(pages).collect()), key=str) == [(1, "u", "a b", 3), (1, "u", "a b", 3), (None, None, "", 0)]
    assert page_texts(pages.limit(0)).count() == 0
