"""Test main-text extraction on synthetic pages with known article text."""

from __future__ import annotations

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coverlake.llm import queries
from coverlake.llm.corpus import read_table
from coverlake.llm.html_outline import parse_outline
from coverlake.llm.site_templates import extract_main_text
from tests.llm.corpora import generate_text, with_clashing_columns
from tests.support import assert_same_rows, create_df

FRAGMENTS = "<p> </p> <div> </div> <li> <td> <nav> <article> </article> <script> <![x <!-- < & a"


def extract_page_text(spark, rows):
    pages_df = with_clashing_columns(
        create_df(spark, rows, "page_id long, url string, html string")
    )
    return extract_main_text(pages_df).select("page_id", "text")


def make_non_semantic_page(body):
    """Build a page with no semantic markup to distinguish boilerplate from content."""
    header = "<div class=x1><div>Welcome to our site</div><table><tr><td>Home<td>About</table></div>"
    return f"{header}<div><p>We use biscuits.</p><p>{body}</p></div><div>All rights reserved</div>"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<title>t</title><p>a&amp;b &#233;\n\t<i>c</i>d<br>e<p>f", "a&b é cd e f"),
        ("<script>var t='</p>x'</script><style>p{}</style><!-- c -->kept", "kept"),
        (
            "<nav>n</nav><div class='top-ad'>x</div><p>kept</p><form>f<input></form>",
            "kept",
        ),
        (
            "<p>out<article><header><h1>T</h1>by me</header>a<aside>s</aside>b</article>",
            "T a b",
        ),
        (
            "<article>a<div id=userComments>c</div><article>reply</article></article>",
            "a",
        ),
        (
            "<div class=has-sidebar><h1>T</h1>story<div class=sidebar>s</div></div>",
            "T story",
        ),
        (
            "<main>a<span hidden>x</span>b<div style='display: none'>y</div></main>z",
            "ab",
        ),
        (
            "<ul><li><a>Home</a><li><a>News</a></ul><p>See <a>this</a> story</p>",
            "See this story",
        ),
        ("<form id=page><article>no headline</article></form>", "no headline"),
        (
            "<h2 class=header>Code</h2><pre>x <i class=comment># y</i></pre>",
            "Code x # y",
        ),
        (f"a &#{'1' * 5000}; b", "a \ufffd b"),
        ("<p>cut off <a href='x", "cut off"),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=range(13),
)
def test_extracts_main_text_from_markup_alone(page, text):
    assert " ".join(filter(None, parse_outline(page).blocks)) == text


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS.split()) | st.text(max_size=3)).map("".join))
def test_parses_malformed_html_without_error(page):
    blocks, subtrees, _ = parse_outline(page)
    assert all(0 <= start < end <= len(blocks) for _, start, end, _ in subtrees)


def test_removes_template_subtrees_only_on_host_where_they_recur(spread_spark):
    rng = random.Random(1)
    bodies = [
        generate_text(rng, 30) + "<p>A common saying." * (i % 2) for i in range(12)
    ]
    rows = [
        (i, f"https://A.example:80/{i}", make_non_semantic_page(b))
        for i, b in enumerate(bodies)
    ]
    expected = [(i, body.replace("<p>", " ")) for i, body in enumerate(bodies)]
    rows = rows + rows[:1] * 200
    expected = expected + expected[:1] * 200
    rows.append((99, "http://b.example/", make_non_semantic_page("Alone")))
    full_page_text = (
        "Welcome to our site Home About We use biscuits. Alone All rights reserved"
    )
    expected.append((99, full_page_text))
    assert_same_rows(extract_page_text(spread_spark, rows), expected)


def test_removes_in_article_boilerplate_but_preserves_near_duplicate_articles(spark):
    rng = random.Random(2)
    shared_body, *unique_bodies = (generate_text(rng, 30) for _ in range(11))
    render_page = "<article><p>{}</p><p>{}</p></article>".format
    rows = [
        (i, "http://a.example/", render_page(body, "Follow us!"))
        for i, body in enumerate(unique_bodies)
    ]
    rows += [
        (i, "http://b.example/", render_page(shared_body, i)) for i in range(10, 20)
    ]
    expected = [
        *enumerate(unique_bodies),
        *((i, f"{shared_body} {i}") for i in range(10, 20)),
    ]
    assert_same_rows(extract_page_text(spark, rows), expected)


def test_extracts_text_from_edge_case_rows(spark):
    long_text = generate_text(random.Random(3), 20_000)
    rows = [(1, "http://a.example/", None), (2, None, "<p>no url"), (None, "junk", "")]
    rows += [(3, "http://a.example/", "<p>" + long_text.replace(" ", "<p>"))]
    assert_same_rows(
        extract_page_text(spark, rows),
        [(1, ""), (2, "no url"), (None, ""), (3, long_text)],
    )
    assert extract_page_text(spark, []).collect() == []


def test_page_texts_query_returns_article_text(spark, medium_folder):
    expected = []
    for page in read_table(spark, medium_folder, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page.page_id, page.url, text, len(text)))
    assert_same_rows(
        queries.page_texts(spark, medium_folder).drop("n_template_blocks"), expected
    )
