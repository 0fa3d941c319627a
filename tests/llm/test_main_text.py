"""Test main text extraction on synthetic pages, including layouts not seen in training."""

import html
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from nudgescan.llm.main_text import (
    TokenWeights,
    max_sum_subarray,
    extract_main_text,
    fit_token_weights,
    label_by_markup,
    main_text,
)
from nudgescan.llm.queries import page_main_text
from nudgescan.sources.tables import PAGES
from tests.helpers import collect_tuples
from tests.llm.corpora import create_df, read_table_rows, with_conflicting_columns

ONE = "first part " * 30 + "ends."
TWO = "second part " * 20 + "too."
CHATTER = "reader says " * 25
ARTICLE = f"The title\n{ONE}\n{TWO}\nEnd."
BODY = f"<p>{ONE}</p><p>{TWO}</p><p>End.</p>"
LINKS = "<ul>" + "<li><a href=/x>some other story to read</a>" * 9 + "</ul>"
H1 = "<h1>The title</h1>"
H2 = "<h2>The title</h2>"
LAYOUTS = [
    f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><header><h1>The title</h1>"
    f"</header><p>{ONE}<aside>{LINKS}</aside><p>{TWO}<div class='ad-slot'>Buy</div><p>End."
    f"<footer>Share</footer><article>{CHATTER}</article></article></main><footer>Legal</footer>",
    f"<div id=cookieNotice><p>{CHATTER}</div><div class='page has-sidebar'><div class=post>"
    f"<div class=entry-header><h1>The title</h1></div>{BODY}</div>"
    f"<div id=comments>{f'<p>{CHATTER}</p>' * 9}</div></div>",
    f"<div>{LINKS}</div><div><h1>The title</h1><div class=x1>{BODY}</div></div>"
    f"<div>{f'<div><b>Name</b><p>{CHATTER}</p></div>' * 4}</div><div>All rights reserved</div>",
    f"<form><table><tr><td>{LINKS}<td><h1>The title</h1>{ONE}<br><br>{TWO}<br>End.<td>Ad</table>",
    f"<h1>The title</h1><div class=part><p>{ONE}</div><div class=part><p>{TWO}<p>End.</div>{LINKS}",
    f"<div><h2>The title</h2>{BODY}</div><div><article><p>Also worth a look</article></div>",
    f"<h1 class=site-title>Site</h1><article class='post tag-social'>{H2}{BODY}</article>",
    f"<form><nav>{LINKS}</nav><div>{H2}{BODY}</div><footer>Legal</footer></form>",
    f"<header><h1>Site</h1></header><div class='layout sidebar-right'><div>{H2}{BODY}</div>"
    f"<aside>{LINKS}</aside></div><footer>Legal</footer>",
    f"<div class=nav-open><nav>{LINKS}</nav><div role=main>{H2}{BODY}</div></div>",
    f"<div>{H1}{BODY}</div><section><h2>Comments</h2>{f'<article>{CHATTER}</article>' * 3}",
    f"<article>{H1}{BODY}<section><h2>3 Kommentare</h2><p>{CHATTER}</section></article>",
    f"<article>{H1}{BODY}{LINKS}</article>",
    f"<div>{LINKS}{H1}{BODY}{LINKS}</div>",
    f"<body><div><a href=/>Home</a> | <a href=/a>About</a></div>{H1}{BODY}<div><a href=/p>Privacy",
    f"<main>{H1}<section><p>{ONE}</section><section><p>{TWO}<p>End.</section></main>{LINKS}",
    f"{LINKS}<div>{H1}<div>{ONE}</div><div>{TWO}</div><div>End.</div></div><div>Legal</div>",
    f"<div>{H1}<div><p>{ONE}</div><div><p>{TWO}</div><div><p>End.</div></div><div>Legal</div>",
    f"<div>{LINKS}</div><a name=top><div>{H1}{BODY}</div><div>All rights reserved</div>",
    f"<article>{H1}<p>{ONE}<div aria-hidden=true>Buy now</div><p>{TWO}<p>End.</article>",
    f"<main>{H1}{BODY}</main><div>{f'<p>{CHATTER}' * 9}</div>",
    f"<article><div><h1><a href=/self>The title</a></h1></div>{BODY}</article>",
]


@pytest.fixture(scope="module")
def weights(spark, sample_dir):
    return fit_token_weights(label_by_markup(PAGES.load(spark, sample_dir)))


def test_generalizes_beyond_training_sample(spark, large_dir):
    pages_df = PAGES.load(spark, large_dir)
    labeled_df = label_by_markup(pages_df, max_pages=50)
    assert labeled_df.count() == 50
    result_df = extract_main_text(pages_df, fit_token_weights(labeled_df)).select(
        "html", "text"
    )
    for page, text in collect_tuples(result_df):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        lines = (" ".join(html.unescape(block).split()) for block in blocks)
        assert text == "\n".join(filter(None, lines))


def test_query_returns_one_row_per_page(spark, small_dir):
    rows = collect_tuples(page_main_text(spark, small_dir))
    assert sorted(row[:2] for row in rows) == sorted(
        read_table_rows(small_dir, "pages", "page_id", "url")
    )
    assert all(len(text) == n_chars > 0 for _, _, text, n_chars in rows)


@pytest.mark.parametrize("page", LAYOUTS, ids=range(len(LAYOUTS)))
def test_extracts_article_from_unseen_layouts(weights, page):
    assert main_text(page, weights) == main_text(page, TokenWeights()) == ARTICLE


def test_preserves_content_that_resembles_boilerplate(weights):
    toc = "<ul><li><a href=#a>Syntax</a><li><a href=#b>Comments</a></ul>"
    page = (
        f"<article>{H1}{toc}<p>{ONE}<h2>Comments</h2><p>{TWO}<p><a href=/s>Source</a>"
    )
    lines = ["The title", "Syntax", "Comments", ONE, "Comments", TWO, "Source"]
    assert (
        main_text(page, weights) == main_text(page, TokenWeights()) == "\n".join(lines)
    )


def test_only_tags_have_negative_scores(weights):
    assert all(
        (score < 0) == kind.startswith("<")
        for (_, kind), score in weights.scores.items()
    )


def test_training_labels_change_extracted_region(spark):
    page = "<article><h1>Title</h1><p>Body text</p><h6>Small print</h6></article>"
    labeled_df = create_df(
        spark, [(page, "Title\nBody text")] * 200, "html string, main_text string"
    )
    assert main_text(page, TokenWeights()) == "Title\nBody text\nSmall print"
    assert main_text(page, fit_token_weights(labeled_df)) == "Title\nBody text"


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_sum_subarray_matches_brute_force(scores):
    start, end = max_sum_subarray(scores)
    sums = [sum(scores[i:j]) for j in range(len(scores) + 1) for i in range(j + 1)]
    assert sum(scores[start:end]) == max(sums)


def test_edge_case_rows(spark, weights):
    expected = {
        None: "",
        "": "",
        "<nav><a>Only a menu</a></nav>": "",
        "plain \t text, 1 < 2": "plain text, 1 < 2",
        "<p>hur<b>ry</b> &amp;&#x41;&lt;p&gt;<!-- no --><script>x='</p>'</script>!": "hurry &A<p>!",
        "<p title='a > b'>cut short <a href='": "cut short",
        "</div></p>" + "<div>" * 50_000 + "deep": "deep",
        "<article>" + "<p>line" * 100_000: "\n".join(["line"] * 100_000),
    }
    pages = [(page,) for page in expected] * 2
    result_df = extract_main_text(
        with_conflicting_columns(create_df(spark, pages, "html string")), weights
    )
    assert Counter(collect_tuples(result_df.select("html", "text"))) == dict.fromkeys(
        expected.items(), 2
    )


def test_empty_table(spark):
    pages_df = create_df(spark, [], "html string")
    assert (
        extract_main_text(
            pages_df, fit_token_weights(label_by_markup(pages_df))
        ).collect()
        == []
    )
