"""Main text of small hand-written pages."""

import time

from pyspark.sql import functions as F

from glint.llm.page_text import extract_texts, main_text

BODY = "A long enough first paragraph about rivers, which run from the hills down to the sea."


def test_marked_article():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{margin:0}}</style><script>var t="</p><article>";</script></head><body>
    <nav><ul><li><a href="/x">Menu</a></ul></nav><!-- <p>no</p> --><div class="ad">Buy now</div><header>Site</header>
    <article><header><h1>Title &amp; more</h1></header><p><b>{BODY}<br>Second   line.<p>Short.</p><div class="ad">Ad <div>inner</div> text</div>
    <ul><li>one &#233;<li>two <a href=#>link</a></ul><p>1 < 2 &lt;b&gt;</p><section class="comments"><article><p>Nice post</p></article></section></article>
    <aside>More</aside><footer>&copy; site</footer></body></html>"""
    assert main_text(page) == "\n\n".join(["Title & more", f"{BODY} Second line.", "Short.", "one é", "two link", "1 < 2 <b>"])


def test_page_without_marks():
    page = f"""<body><div id="top-menu"><a href=/>Home</a> <a href=/a>About</a></div><ul><li><a href=1>First link of many</a><li><a href=2>Second</a></ul>
    <div><h2>Head</h2><p>{BODY}</p><p>End.</p></div><div class='cookie-notice'>We use cookies</div><form><label>Mail</label></form><p class=footer>Contact</p>"""
    assert main_text(page) == "\n\n".join(["Head", BODY, "End."])


def test_removed_elements_do_not_end_the_text():
    advert, links = "<div class=ad>Buy now</div>", "<p><a href=1>More</a></p>" * 3
    page = f"""<body><h1>Head</h1>{advert}<p>By Jo</p><p>May</p><p>Hills</p><p>{BODY}</p><aside>Also</aside><form>Mail</form><p>End.</p>
    {links}<p>Imprint</p></body>"""
    assert main_text(page) == "\n\n".join(["Head", "By Jo", "May", "Hills", BODY, "End."])


def test_removed_elements_without_end_tag():
    def text(html):
        return main_text(f"<main><article>{html}</article><p>After</p></main>").split("\n\n")

    assert text("<p>One</p><p class=notice>Notice <b>x</b><p>Two</p><p>Three</p>") == ["One", "Two", "Three", "After"]
    assert text("<div><p class=notice>Notice</div>Two") == ["Two", "After"]
    assert text("<p class=ad>Ad<script>w('<div>x</div>')</script> more<h2>Two</h2>") == ["Two", "After"]
    assert text("<p class=ad>Ad</p>Two<p class=ad>Ad") == ["Two", "After"]
    assert text("<ul><li>One<li class=ad>Ad <div>x</div><p>y</p><ul><li>in<li>in</ul> z<li>Two</ul>Three") == ["One", "Two", "Three", "After"]
    assert text("<ul><li>One<li class=ad>Ad</ul>Two<ol><li class=ad>Ad<ol><li>in</li></ol></li><li>Three</li></ol>") == ["One", "Two", "Three", "After"]
    assert text("<table><tr><td class=ad>Ad<td>One<tr class=ad><td>Ad<td>Ad<tr><td>Two</table>") == ["One", "Two", "After"]


def test_names_that_only_mention_boilerplate_keep_the_text():
    for wrapper in ("has-sidebar", "no-sidebar", "with-comments", "sidebar", "content"):
        for own in ("comments-open", "post has-ads"):
            assert main_text(f'<body><div class="{wrapper}"><article class="{own}"><p>{BODY}</p></article></div></body>') == BODY
    assert main_text(f'<article><p>{BODY}</p><section id="related-work"><p>Work.</p></section><p title="a hidden gem">Gem.</p></article>') == f"{BODY}\n\nWork.\n\nGem."
    removed = '<p hidden>x</p><p style="display: none">x</p><div class="site-footer">x</div><div id=ad-slot-2>x</div><ul class="share_buttons"><li>x</ul>'
    assert main_text(f"<article><p>{BODY}</p>{removed}<p>End.</p></article>") == f"{BODY}\n\nEnd."


def test_time_grows_with_the_length_of_damaged_pages():
    for part in ("<a ", "<a '", '<a x="', "<!", "<p class=ad><", "<!--"):
        seconds = []
        for n in (20_000, 80_000):
            start = time.process_time()
            main_text(part * n + '"')
            seconds.append(time.process_time() - start)
        assert seconds[1] < 8 * seconds[0] + 0.5, part


def test_odd_pages(spark):
    rows = [(1, None), (2, ""), (3, "plain words"), (4, "<article>" + "<p>x y</p>" * 30_000), (5, "<script>never closed <p>a"), (5, "<p")]
    pages = spark.createDataFrame(rows, "page long, html string").withColumn("text", F.lit(0))
    got = extract_texts(pages)
    assert got.select("page.*").columns == pages.columns
    texts = [(r[0], r[1]) for r in got.select("page.page", got["text"]).orderBy("page").collect()]
    assert texts[:3] == [(1, ""), (2, ""), (3, "plain words")] and texts[3][1].count("x y") == 30_000
    assert extract_texts(pages.limit(0)).collect() == []
