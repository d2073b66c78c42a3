"""Rendering of web pages; the pages are made up for the tests."""

import time

import pytest
from pyspark.sql import functions as F

from martflow.llm import html

PAGES = {
    "a<p>b<p>c<div>d</div>e": "a\n\nb\n\nc\n\nd\ne",
    "<head><title>T</title><style>.x{display:none}</style><body>a <b>b</b>\n c<i class='y x'>d</i>":
        "a b c",
    "<head><title>T</title><p>Hello": "Hello",
    "<html><head><meta charset=x><noscript><p>no</p></noscript> <title>T</title>\nHello <b>you</b>":
        "Hello you",
    "<html><head><link href=x><template>no</template><body>a<head>b</head>c": "abc",
    "<ul><li>one<li>two<ol start=3><li>in<li>side</ol></ul>after":
        "- one\n- two\n  3. in\n  4. side\n\nafter",
    "<table><tr><th>name<th>n<tr><td>long name<td>1<tr><td colspan=2>x<br>y</table>z":
        "name       n\nlong name  1\nx\ny\n\nz",
    "<table>Note<tr><td>x</table>": "Note\nx",
    "<table><caption>c</caption><tbody>see <b>this</b><tr><td>x</table>": "c\nsee this\nx",
    "<table><tr><td>x</td></tr>later <i>text</i>": "later text\nx",
    "<p hidden>no</p><p style='Display: none'>no</p><script>a<b>'</p>'</script>yes<!-- no -->": "yes",
    "<pre>a\n  b</pre>1 &lt; 2 &amp; &eacute;": "a\n  b\n\n1 < 2 & é",
    "a < b and <a title='x>y'>link</a>": "a < b and link", "": "", "<p>": "", "<table><td>": "",
    "<div>" * 5000 + "deep" + "</div>" * 5000: "deep", "<a b='": "<a b='", "text</p></table>more": "textmore",
    "<style>@media print{.content{display:none}}</style><div class=content>Screen text</div>": "Screen text",
    "<style>@media screen{.a{display:none}} .b{color:red} /* .c{display:none} */</style><i class=a>x</i>"
    "<i class='b c'>y</i>": "y",
    "<style>.a{display:none}.a{display:block}#b{display:none}</style><p class=a>x<p class=a id=b>y": "x",
    "<style>p{visibility:hidden}</style><p>no <b style='visibility:visible'>yes</b>": "yes",
    "<p>a<!-->b</p><p>c</p><!--->d<!-- e --!>f<!-- g": "ab\n\nc\n\ndf",
    "<p title=it's>Don't stop</p><p>next</p>": "Don't stop\n\nnext",
    "<table><tr><td rowspan=2>a<td>b<td>c<tr><td>d<td>e<tr><td>f<td>g<td>h</table>":
        "a  b  c\n   d  e\nf  g  h",
    "<a b='x>y": "y", "<!doctype html><?xml x?>a": "a",
}


@pytest.mark.parametrize("page", PAGES, ids=range(len(PAGES)))
def test_render(page):
    assert html.render(page) == PAGES[page]


def test_pages(spark, sf001):
    rows = html.page_texts(spark, sf001).collect()
    assert len(rows) == spark.read.parquet(f"{sf001}/pages.parquet").count()
    assert all(r["text"] and "<p" not in r["text"] and "track(" not in r["text"] for r in rows)
    assert html.render(None) is None


@pytest.mark.parametrize("part", ["<a ", "<a b='>'", "<!-- ", "<p>", "</p", "<style>a", "{", "<td>", "a ", "&", "<b x=\"",
                                  "<li><ul>", "<table>"])
def test_long_pages_take_linear_time(part):
    started = time.process_time()
    html.render(part * (1_000_000 // len(part)))
    assert time.process_time() - started < 30


def test_odd_rows(spark):
    rows = [(1, "u", "<p>a"), (1, "u", "<p>a"), (None, None, None)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit(1))
    got = sorted(map(tuple, html.extract_text(df).collect()), key=str)
    assert got == [(1, "u", "a"), (1, "u", "a"), (None, None, None)]
    assert html.extract_text(df.where("false")).count() == 0
