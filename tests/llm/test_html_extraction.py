"""Main text of pages: made-up pages with every kind of surrounding part, and pages without an article element."""

from __future__ import annotations

import html
import re
import time

import numpy as np

from tillpark.llm.decision_tree import predict
from tillpark.llm.html_extraction import LABELLED, block_tree, extract_pages, main_text, text_blocks

PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p > a {}</style></head><body>
<header class="site"><h1>Site name</h1></header><nav><ul><li><a href="/a>b">Home</a></li></ul></nav>
<div class='cookie-notice'>We use cookies. Really a long text about cookies that goes on and on for many words.</div>
<article><header><h1>Title &amp; more</h1></header><p><b>First<br>line <p>Second   one &lt;b&gt;
 here.</p><p>So.</p><aside>See also</aside><div class="ad">Buy now</div><p>Last &#233; <a href="x">link</a>!<script>var t = "</p>";</script>
<section id="comments"><h2>Comments</h2><p>Reader says hi</p></section><p>After</p></article>
<form><label>Mail</label><input></form><div id="sidebar"><p>Side text</p></div><!-- <p>hidden</p> --><footer>&copy; me</footer></body>"""


def test_article_page():
    assert main_text(PAGE) == "Title & more\nFirst line\nSecond one <b> here.\nSo.\nLast é link!\nAfter"


def test_page_without_article():
    prose = " ".join(["words of plain prose that fill the page"] * 8)
    page = f"<div><a href=1>One</a></div><div><a href=2>Two</a></div><h2>A heading</h2><p>{prose}</p><p>{prose}</p><div><a>Next</a></div><div><a>Prev</a></div>"
    assert main_text(page) == f"A heading\n{prose}\n{prose}"


def test_wrappers_named_after_their_neighbours():
    start, end = PAGE.index("<body>"), PAGE.index("</body>")
    inside, want = PAGE[start + 6 : end], main_text(PAGE)
    for opening, closing in (
        ('<body class="no-sidebar">', "</body>"), ('<body><div class="content-sidebar-wrap">', "</div></body>"),
        ('<html class="has-nav"><body><form id="page"><div id="sidebar-left"><div class="widget">', "</div></div></form></body>"),
    ):
        assert main_text(PAGE[:start] + opening + inside.replace("<form>", "<div role=form>").replace("</form>", "</div>") + closing) == want
    named = PAGE.replace("<article>", '<main class="with-sidebar"><div class="share"><article class="post comments-open">').replace("</article>", "</article></div></main>")
    assert main_text(named) == want
    # Comments and teasers are often articles as well.
    more = '</article><div id="comments"><article class="comment"><p>Reader says hi</p></article></div><div class="related"><article>Read on</article></div>'
    assert main_text(PAGE.replace("</article>", more)) == want


def test_unclosed_parts_do_not_take_the_page():
    for before in (PAGE.replace("</head>", ""), PAGE.replace("</head><body>", ""), PAGE.replace("<article>", "<article><button><svg/>")):
        assert main_text(before) == main_text(PAGE)
    assert main_text("<article><p>Read this<script>var x = 1; <p>not this") == "Read this"


def test_names_inside_an_article():
    for name in ("related-work", "share-prices", "form-factor", "social-history"):
        assert main_text(f'<article><p>One</p><div class="{name}"><p>Two</p></div></article>') == "One\nTwo"
    for name in ("related-posts", "share-buttons", "big ad", "comments"):
        assert main_text(f'<article><p>One</p><div class="{name}"><p>Two</p></div></article>') == "One"


def test_formulas_stay():
    formula = "<math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math>"
    assert main_text(f"<article><p>Let {formula} hold.</p></article>") == "Let x=2 hold."


def test_time_grows_with_length():
    for part in ("<p class='>x ", '<p title="a\'>x ', "<b a=\"", "<div class=ad>x</i>", "<button>x", "<![CDATA[x", "</section><div>", "<!-", "<a b='"):
        began = time.perf_counter()
        text_blocks(part * 50_000)
        assert time.perf_counter() - began < 5, part


def test_odd_pages():
    for page in (None, "", "<", "<<<>>>", "<p", "</p></div>", "<script>", "<!--", "<a href='", "&", "<div>" * 2000):
        assert isinstance(main_text(page), str)
    assert text_blocks("a < b")[0][0] == "a < b"


def test_tree_fits_its_table():
    table = np.array(LABELLED, float)
    assert ((predict(block_tree(), table[:, 1:]) >= 0.5) == table[:, 0]).all()


def test_stored_pages(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/sf0.001/pages.parquet")
    got = {r.page_id: r.text for r in extract_pages(pages).collect()}
    for r in pages.collect():
        article = r.html[r.html.index("<article>") + 9 : r.html.index("</article>")]
        parts = [" ".join(re.sub(r"<[^>]+>", " ", x).split()) for x in re.split(r"</?(?:p|h1)>", article)]
        want = "\n".join(x for x in parts if x)
        assert got[r.page_id] == html.unescape(want)


def test_rows_stay(spark):
    rows = [(1, "u", None, "x"), (1, "u", None, "x"), (None, None, PAGE, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    assert extract_pages(pages).count() == 3 and extract_pages(pages.limit(0)).collect() == []
