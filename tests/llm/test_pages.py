"""Page layout on small invented pages."""

from __future__ import annotations

import pytest

from feedlake.llm.pages import extract_text, visible_text

CASES = {
    "<title>no</title><h1>Head</h1><p>One <b>bo</b>ld\n word<p>Two<br>lines": "Head\n\nOne bold word\n\nTwo\nlines",
    "a<script>if (1 < 2) {}</script><style>p{}</style><!-- no <p> -->b": "ab",
    "<div>x<div hidden>no</div><span style='display: none'>no</span></div>y": "x\ny",
    "<ul><li>one<li>two <i>and</i><ol><li>deep</ol></ul>end": "- one\n- two and\n\n  1. deep\n\nend",
    "<table><tr><th>Name<th>N<tr><td>Long name<td>1</table>": "Name       N\nLong name  1",
    "<table><caption>C</caption><tbody><tr><td><table><tr><td>in</table><td>out</table>": "C\nin  out",
    "<pre>a  b\n  c</pre>": "a  b\n  c",
    "1 &lt; 2 &amp; 3 < 4 <3": "1 < 2 & 3 < 4 <3",
    "<a title='>'>link</a> <img alt=x> after <input hidden>": "link after",
    "<p title='the hidden cost'>a<p class=\"menu hidden md:block\">b<p data-x='display:none'>c<p aria-hidden=true>d": "a\n\nb\n\nc\n\nd",
    "<b class=x HIDDEN=''>no</b><b style=visibility:hidden>no</b><b style='color:red; DISPLAY : none !important'>no</b>yes": "yes",
    "<b style='display:none; display:block'>a</b><b style=\"background:url(x;display:none)\">b</b>": "ab",
    "": "",
    "<p": "<p",
}


@pytest.mark.parametrize("page", CASES)
def test_layout(page):
    assert visible_text(page) == CASES[page]


def test_deep_and_long_pages():
    assert visible_text("<div>" * 50_000 + "deep") == "deep"
    assert visible_text("<b>x</b> " * 100_000).split() == ["x"] * 100_000
    assert visible_text("<a b='" * 3000 + "> z") == "z"


def test_rows(spark):
    rows = [(1, "<p>a"), (2, None), (3, ""), (1, "<p>a")]
    pages = spark.createDataFrame([(*r, 5) for r in rows], "page_id long, html string, text int")
    assert sorted(map(tuple, extract_text(pages).select("page_id", "text").collect()), key=str) == [
        (1, "a"), (1, "a"), (2, None), (3, "")]
    assert extract_text(pages.limit(0)).collect() == []
