import html
import re

from keytime.llm import html_text

CHROME = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p><article>x</article>";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href="/a">Menu %d</a></li></ul></nav><!-- <p>no</p> --><div class="ad top">Buy %d</div><div id="cookie-notice">We use</div>
%s<aside class=sidebar>Side</aside><div class="comments"><article><p>First! A rather long comment of a reader that has more text than the page.</p></article></div><form><p>Mail</p></form><footer>&copy; %d</footer></body></html>"""
ARTICLE = "<article><header><h1>Head %d</h1></header><p>One&nbsp;&amp; <b>tw</b>o\n  three %d<p>a &lt; b<br>%d</p><div class='share'>Share</div></article>"
PLAIN = "<div class=x><div class=body><h2>Head %d</h2><p>Some longer text that is the article %d</p><p>And more</p></div></div>"


def test_article_without_surroundings(spark, corpus):
    pages = [(i, f"http://a.example/{i}", CHROME % (i, i, ARTICLE % (i, i, i), i)) for i in range(25)]
    pages += [(100 + i, f"https://b.example/{i}", CHROME % (i, i, PLAIN % (i, i), i)) for i in range(3)]
    pages += [(200, None, CHROME % (1, 1, ARTICLE % (1, 1, 1), 1)), (201, "x", None), (202, "http://c.example", ""), (203, "http://c.example", "just < text"), (203, "http://c.example", "just < text"), (None, "", "<p>" * 3000 + "deep")]
    rows = html_text.page_texts(spark, corpus(pages=pages)).collect()
    got = {r.page_id: r.text for r in rows}
    assert len(rows) == len(pages) and all(r.n_chars == len(r.text) for r in rows)
    assert [got[i] for i in range(25)] == [f"Head {i}\nOne & two three {i}\na < b {i}" for i in range(25)]
    assert [got[100 + i] for i in range(3)] == [f"Head {i}\nSome longer text that is the article {i}\nAnd more" for i in range(3)]
    assert got[200] == got[1] and (got[201], got[202], got[203], got[None]) == ("", "", "just < text", "deep")
    assert html_text.page_texts(spark, corpus()).count() == 0


def texts_of(spark, corpus, pages):
    rows = html_text.page_texts(spark, corpus(pages=[(i, f"http://a.example/{i}", p) for i, p in enumerate(pages)])).collect()
    return [r.text for r in sorted(rows)]


def test_boxes_on_every_page_are_template(spark, corpus):
    """For few and many pages alike: a repeated box goes, a repeated paragraph of the article stays."""
    page = "<body><div class=top>Our site</div><article><div class=teaser>Read us every day</div><p>Abstract</p><p>Story %d goes on for a while</p></article></body>"
    for n in (2, 19, 20):
        assert texts_of(spark, corpus, [page % i for i in range(n)]) == [f"Abstract\nStory {i} goes on for a while" for i in range(n)]


def test_one_article_under_many_addresses(spark, corpus):
    page = "<body><div class=x><p>The same story</p><p>and its end</p></div></body>"
    for n in (1, 19, 20):
        assert texts_of(spark, corpus, [page] * n) == ["The same story\nand its end"] * n


def test_article_in_two_siblings(spark, corpus):
    page = "<body><div class=top>Our site</div><div class=w><div class=a><p>A long first part of story %d</p></div><div class=b><p>End %d</p></div></div><div class=low>Imprint</div></body>"
    assert texts_of(spark, corpus, [page % (i, i) for i in range(3)]) == [f"A long first part of story {i}\nEnd {i}" for i in range(3)]


def test_boxes_with_composed_names():
    """The texts are made up."""
    boxes = "".join(f'<div class="{c}"><p>Box</p></div>' for c in ("ad-box", "site-notice", "cookie-bar", "user_comments"))
    assert html_text.Page(f"<article><p>A story of some length, longer than all boxes</p>{boxes}<p>End</p></article>").main_text(set()) == "A story of some length, longer than all boxes\nEnd"


def test_generated_pages(spark, sf001):
    """These pages hold their article in one element, so that a plain pattern finds it."""
    pages = {r.page_id: r.html or "" for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    for r in html_text.page_texts(spark, sf001).collect():
        found = re.search("(?s)<article>(.*)</article>", pages[r.page_id])
        blocks = [" ".join(html.unescape(re.sub("</?b>", "", b)).split()) for b in re.split("</?(?:p|h1|br)>", found[1] if found else "")]
        assert r.text == "\n".join(filter(None, blocks))


def test_layout_names_do_not_hide_the_article():
    page = '<body class="no-sidebar %s"><div id="content" class="has-sidebar"><p>Story</p></div><div class="sidebar">Side</div></body>'
    assert [html_text.Page(page % c).main_text(set()) for c in ("", "sidebar")] == ["Story"] * 2


def test_other_columns_stay(spark):
    """Large ids next to nulls, and columns with names that the extraction uses."""
    big = 2**60 + 1
    rows = [(i, f"http://a.example/{i}", "<body><p>Story</p></body>", "mine", "own") for i in (big, None, 3)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, template string, host string")
    got = html_text.main_texts(pages).collect()
    assert {(r.page_id, r.template, r.host, r.text) for r in got} == {(i, "mine", "own", "Story") for i in (big, None, 3)}
