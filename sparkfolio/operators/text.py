"""Text operators that need Python's HTML tools, run as Arrow-batched pandas UDFs.

Both work row by row inside each partition with no shuffle; Spark ships column batches to the
Python workers through Arrow.
"""

from __future__ import annotations

import html
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfolio.session import ship_package

# Tags kept by the post cleaner; all others are removed and their text kept.
ALLOWED_TAGS = frozenset([
    "a", "abbr", "acronym", "address", "b", "br", "div", "dl", "dt", "em", "h1", "h2", "h3", "h4",
    "h5", "h6", "hr", "i", "img", "li", "ol", "p", "pre", "q", "s", "small", "strike", "span", "sub",
    "sup", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "tt", "u", "ul",
])
# Attributes kept per tag.
ALLOWED_ATTRIBUTES = {
    "a": frozenset(["href", "target", "title"]),
    "img": frozenset(["src", "alt", "width", "height"]),
}
# URL schemes allowed in link and image attributes; relative URLs are allowed too.
ALLOWED_SCHEMES = frozenset(["http", "https", "mailto"])
URL_ATTRIBUTES = frozenset(["href", "src"])
VOID_TAGS = frozenset(["br", "hr", "img"])


def _safe_url(value: str) -> bool:
    compact = "".join(ch for ch in html.unescape(value) if not ch.isspace() and ord(ch) >= 32).lower()
    if ":" not in compact.split("/", 1)[0].split("?", 1)[0].split("#", 1)[0]:
        return True
    return compact.split(":", 1)[0] in ALLOWED_SCHEMES


class _Cleaner(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=False)
        self.out: list[str] = []
        self.open: list[str] = []

    def _attrs(self, tag, attrs):
        allowed = ALLOWED_ATTRIBUTES.get(tag, frozenset())
        parts = []
        for name, value in attrs:
            if name not in allowed:
                continue
            value = "" if value is None else value
            if name in URL_ATTRIBUTES and not _safe_url(value):
                continue
            parts.append(f' {name}="{html.escape(value, quote=True)}"')
        return "".join(parts)

    def handle_starttag(self, tag, attrs):
        if tag in ALLOWED_TAGS:
            self.out.append(f"<{tag}{self._attrs(tag, attrs)}>")
            if tag not in VOID_TAGS:
                self.open.append(tag)

    def handle_startendtag(self, tag, attrs):
        if tag in ALLOWED_TAGS:
            self.out.append(f"<{tag}{self._attrs(tag, attrs)}>" if tag in VOID_TAGS
                            else f"<{tag}{self._attrs(tag, attrs)}></{tag}>")

    def handle_endtag(self, tag):
        if tag in self.open:
            while self.close_last() != tag:
                pass

    def close_last(self) -> str:
        """Close the element opened last and return its tag."""
        tag = self.open.pop()
        self.out.append(f"</{tag}>")
        return tag

    def handle_data(self, data):
        self.out.append(html.escape(data, quote=False))

    def handle_entityref(self, name):
        self.out.append(html.escape(html.unescape(f"&{name};"), quote=False))

    def handle_charref(self, name):
        self.out.append(html.escape(html.unescape(f"&#{name};"), quote=False))

    def handle_comment(self, data):
        pass

    def handle_decl(self, decl):
        pass

    def handle_pi(self, data):
        pass

    def unknown_decl(self, data):
        pass


def clean_html_text(text: str | None) -> str | None:
    """Keep allow-listed tags and attributes; drop comments, event attributes and unsafe URLs;
    escape stray markup characters. Text inside removed tags is kept as text.

    Tags match in the result: a closing tag also closes what was opened since, one without an opening tag
    goes, and what is still open at the end is closed. Cleaning the result again changes nothing."""
    if text is None:
        return None
    cleaner = _Cleaner()
    cleaner.feed(text)
    cleaner.close()
    if cleaner.rawdata:
        cleaner.out.append(html.escape(cleaner.rawdata, quote=False))
    while cleaner.open:
        cleaner.close_last()
    return "".join(cleaner.out)


def unescape_text(text: str | None) -> str | None:
    """Decode HTML character references once (named, decimal and hexadecimal)."""
    return None if text is None else html.unescape(text)


@F.pandas_udf(T.StringType())
def _clean_html_udf(s: pd.Series) -> pd.Series:
    return s.map(clean_html_text, na_action="ignore")


@F.pandas_udf(T.StringType())
def _unescape_udf(s: pd.Series) -> pd.Series:
    return s.map(unescape_text, na_action="ignore")


def clean_html(c) -> Column:
    """Column form of :func:`clean_html_text`."""
    ship_package(SparkSession.active())
    return _clean_html_udf(F.col(c) if isinstance(c, str) else c)


def unescape_html(c) -> Column:
    """Column form of :func:`unescape_text`."""
    ship_package(SparkSession.active())
    return _unescape_udf(F.col(c) if isinstance(c, str) else c)
