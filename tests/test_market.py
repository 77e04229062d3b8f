"""Market-data and news jobs against their SQL statements, plus hand-made cases."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sparkfolio.operators.text import clean_html_text, unescape_text


def test_unescape_once():
    assert unescape_text("a &amp;amp; b &copy; &#8216;x&#x2019; &bogus;") == "a &amp; b © ‘x’ &bogus;"
    assert unescape_text(None) is None


def test_clean_html_cases():
    assert clean_html_text('<p onclick="x">a<strong>b</strong><!--c--></p>') == "<p>ab</p>"
    assert clean_html_text('<a href="javascript:x" title="t">k</a>') == '<a title="t">k</a>'
    assert clean_html_text('<script>alert("</p>")</script>') == 'alert("&lt;/p&gt;")'
    assert clean_html_text("a < b & c") == "a &lt; b &amp; c"
    assert clean_html_text('<img src="https://x.org/a.png" onerror="y">') == '<img src="https://x.org/a.png">'


@pytest.mark.parametrize("text,clean", [
    ("<p>a<b>c</p></div>", "<p>a<b>c</b></p>"), ("<b><i>x</b>y</i>", "<b><i>x</i></b>y"), ("</p><ul><li>1<li>2", "<ul><li>1<li>2</li></li></ul>"),
    ("a<br></br><hr/><div/>", "a<br><hr><div></div>"), ("<p>1 < 2 <", "<p>1 &lt; 2 &lt;</p>")])
def test_tags_of_cleaned_html_match(text, clean):
    assert clean_html_text(text) == clean


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["<p>", "</p>", "<b>", "</b>", "<br>", "</br>", "<div/>", "<script>", "</script>", "<!--", "-->", "<a href='x&y'>", "</a>",
                                 "&amp;", "&lt;b&gt;", "&", "<", ">", "x", " ", '"', "</", "&#60;", "<i"]), max_size=12))
def test_cleaning_twice_changes_nothing(parts):
    once = clean_html_text("".join(parts))
    assert clean_html_text(once) == once
    open_tags = []
    for closing, tag in re.findall(r"<(/?)([a-z]+)[^>]*>", once):
        if closing:
            assert open_tags.pop() == tag
        elif tag not in ("br", "hr", "img"):
            open_tags.append(tag)
    assert not open_tags
