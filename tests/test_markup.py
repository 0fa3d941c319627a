"""Tests for body decoding and text extraction. The malformed bytes and markup are synthetic."""

import codecs
import time

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from nudgescan.functions.links import resolve_url
from nudgescan.functions.markup import (
    body_passages,
    decode_body,
    html_text,
    extract_hrefs,
)
from tests import by_hand
from tests.helpers import collect_tuples, make_text_df

FRAGMENTS = [
    "<p>",
    "</p>",
    "<br/>",
    "<B class=x>",
    "<a title='a > b' href=\"?x=1&y=2\">",
    "<!DOCTYPE html>",
    "<?xml version='1.0'?>",
    "<script>if (a<b) f('</p>')</script>",
    "<script/>",
    "<STYLE media=all>p>b{}</STYLE >",
    "<template>",
    "</template>",
    "<template/>",
    "<scripted>",
    "hurry",
    " ",
    "\n",
    "\xa0",
    "1<2",
    "< ",
    "& ",
    ">",
    "&amp;",
    "&lt;p&gt;",
    "&nbsp;",
    "&#x20AC;",
    "&#128;",
    "&copy ",
    "&notit;",
    "&nothing;",
    "é",
    "<!-- <i>c</i> -->",
    "<a href=/x/>",
    "<script src=x/>f()</script>",
    "<template id=t/>",
    "<style a='b'/>",
    "<script a=b />",
]


def extract_texts(spark, pages) -> dict:
    return dict(
        collect_tuples(
            make_text_df(spark, pages).select("text", html_text(F.col("text")))
        )
    )


def test_html_text_extracts_text_nodes(spark):
    expected = {
        "<p>Only <b>2</b> left</p>": "Only 2 left",
        "<p>hur<b>ry</b></p>": "hur ry",
        '<title>T</title><style>p{}</style><script>var t="</p>";</script><!-- c --><p>x</p>': "T x",
        "<p>a &amp; b&nbsp;</p>": "a & b",
        "<p>a\n  b</p>": "a\n  b",
        "<p>1<2 <é</p>": "1<2 <é",
        "<p><b>open<br><p>next": "open next",
        "<a it's>a</a><a x=it's>b</a><a x = '>'>c": "a b c",
        "a<template>b<template>c</template>d<!--</template>-->e</template>f": "a f",
        "a<template>never closed": "a",
        "a<script>never </scripts> closed": "a",
        "a<!-->b<!--->c<!-- x --!>d</>e</ f>g": "a b c d e g",
        "&amp;lt; &#0; &#xD800; &#1114112;": "&lt; \ufffd \ufffd \ufffd",
        "a&#31;b &#x0000041;": "a\x1fb A",
        "&#" + "9" * 5000 + ";": "\ufffd",
        "a<script src=x/>hurry()</script>b": "a b",
        "a<template id=x/>hurry</template>b<script src='x'/>c": "a b c",
        "<script>x</script>": "",
        "": "",
        None: None,
    }
    assert extract_texts(spark, expected) == expected


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=50, max_size=100
    )
)
def test_body_passages_match_stdlib_parser(spark, pages):
    result_df = make_text_df(spark, pages).select(
        "text", body_passages(F.encode("text", "utf-8"))
    )
    assert dict(collect_tuples(result_df)) == {
        page: by_hand.passages(page) for page in pages
    }


def test_unterminated_markup_parses_in_linear_time(spark):
    fragments = [
        "<a",
        "<a x='",
        "<!--",
        "<script>",
        "<template ",
        "<a = ",
        "</",
        "&#0",
        "<",
    ]
    pages = ["kept<br>" + fragment * 200_000 for fragment in fragments] + [
        "kept &#" + "0" * 500_000
    ]
    start = time.monotonic()
    assert all(text.startswith("kept") for text in extract_texts(spark, pages).values())
    assert time.monotonic() - start < 60


def test_decode_body_uses_first_valid_encoding(spark):
    def make_charset_case(
        charset: str, text: str, encoding: str, expected_encoding: str
    ) -> tuple[bytes, tuple]:
        page = f"<meta charset={charset}>{text}"
        return page.encode(encoding), (expected_encoding, page)

    charset_past_limit = " " * 2048 + "<meta charset=koi8-r>é"
    truncated_charset = "<meta charset=iso-8859-1".rjust(2048) + "5>é"
    charset_at_limit = "<meta charset=iso-8859-15".rjust(2048) + ">€"
    commented_charset = "<!-- <meta charset=latin1> --><meta charset=utf-8>é"
    expected = dict(
        [
            (b"", ("utf-8", "")),
            (codecs.BOM_UTF16_BE, ("utf-16be", "")),
            (codecs.BOM_UTF8 * 2, ("utf-8", "\ufeff")),
            (
                codecs.BOM_UTF8 + b"<meta charset=latin1>",
                ("utf-8", "<meta charset=latin1>"),
            ),
            (codecs.BOM_UTF16_LE + b"odd", ("utf-8", "odd")),
            (b"\x80\x81\r\n", ("windows-1252", "€\ufffd\r\n")),
            (b"<p>charset=koi8-r \xe9", ("windows-1252", "<p>charset=koi8-r é")),
            (charset_past_limit.encode(), ("utf-8", charset_past_limit)),
            (truncated_charset.encode(), ("utf-8", truncated_charset)),
            (charset_at_limit.encode("iso-8859-15"), ("iso-8859-15", charset_at_limit)),
            (commented_charset.encode(), ("utf-8", commented_charset)),
            make_charset_case("Shift_JIS", "ランプ", "shift_jis", "shift_jis"),
            make_charset_case("ISO-8859-1", "\x80", "latin-1", "iso-8859-1"),
            make_charset_case("utf-8", "é", "latin-1", "windows-1252"),
            make_charset_case(
                "unheard-of", "<meta charset='koi8-r'>лампа", "koi8-r", "koi8-r"
            ),
            make_charset_case("hex", "é", "utf-8", "utf-8"),
            make_charset_case("unicode_escape", r"\n", "utf-8", "utf-8"),
            make_charset_case("utf-7", "+2AA-", "utf-8", "utf-8"),
        ]
    )
    bodies_df = spark.createDataFrame([(body,) for body in expected], "content binary")
    actual = collect_tuples(bodies_df.select("content", decode_body(F.col("content"))))
    assert {body: tuple(decoded.values()) for body, decoded in actual} == expected


def test_resolve_url_matches_rfc_3986_examples():
    expected = {
        "g:h": "g:h",
        "./g": "http://a/b/c/g",
        "//g": "http://g",
        "?y": "http://a/b/c/d;p?y",
        "#s": "http://a/b/c/d;p?q",
        "g?y/../x#s": "http://a/b/c/g?y/../x",
        ".": "http://a/b/c/",
        "../..": "http://a/",
        "../../../g": "http://a/g",
        "/./g/.": "http://a/g/",
        "..g//h?": "http://a/b/c/..g//h?",
        "HTTP://A/b/../c": "HTTP://A/c",
    }
    assert {
        link: resolve_url("http://a/b/c/d;p?q", link) for link in expected
    } == expected
    assert resolve_url("http://a", "g") == "http://a/g"


def test_extract_hrefs_preserves_query_params_named_like_entities():
    assert list(extract_hrefs(b"<a href='?a&amp;b&copy=1&notes&#65;&copy'>")) == [
        "?a&b&copy=1&notesA©"
    ]
