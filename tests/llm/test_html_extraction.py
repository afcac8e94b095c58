"""Tests for main-text extraction from HTML. All pages are synthetic."""

from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crashlens.llm.html_extraction import Extractor, extract_main_text, fit_extractor
from crashlens.llm.min_cut import label_by_min_cut
from tests.comparing import assert_same_rows
from tests.llm.corpus import generate_text, table

FIRST, SECOND, NOISE = (f"{generate_text(40, seed)}." for seed in range(3))
ARTICLE_HTML = f"<h1>The title</h1><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p>"
ARTICLE_TEXT = f"The title\n{FIRST}\nShort.\n{SECOND}"
MENU_HTML = "<ul><li><a href=/a>Home</a><li><a href=/b>All the news</a></ul>"

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><main><article>{ARTICLE_HTML}</article>"
    f"<section id=comments><article><p>{NOISE}</article></section></main>"
    f"<aside>{NOISE}</aside><footer>&copy; Site</footer>",
    "class names": f"<body class='has-sidebar'><div class=topMenu>{MENU_HTML}</div>"
    f"<div class='cookie-notice'>{NOISE}</div><div class=post>{ARTICLE_HTML}</div>"
    f"<div class=comment_list><p>{NOISE}<p>{NOISE}<p>{NOISE}</div>",
    "no markup": f"<div>{MENU_HTML}</div><div>Buy now</div><div>{ARTICLE_HTML}</div><div>© 2020 Site</div>",
    "only divs": f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML.replace('p>', 'div>')}</div><div>Buy now</div>",
    "a table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td><b>Weather</b><p>Sunny today</table>",
    "unmarked comments": f"<h1>Site</h1><main><article>{ARTICLE_HTML}<span class=ad>Buy</span></article>"
    f"<div><h3>Readers say</h3><p>{NOISE}<p>{NOISE}<p>{NOISE}</div></main>",
    "nested comments": f"<article>{ARTICLE_HTML}<section><article><p>{NOISE}</article>"
    f"<article><p>{NOISE}</article></section></article>",
    "an article in an article": f"<article><nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}</article></article>",
    "microdata": f"<article>{ARTICLE_HTML}<div itemprop=comment><p>{NOISE}</div></article>",
    "a header in a wrapper": f"<div id=main><header><h1>Site</h1><p>{NOISE}</header>"
    f"<article>{ARTICLE_HTML}</article></div>",
    "a teaser": f"<div id=story>{ARTICLE_HTML}</div><div><article><a href=/x>Read on</a></article></div>",
    "misleading names": f"<div id=main-header><h1>Site</h1></div><aside>{NOISE * 3}</aside>"
    f"<div class='post has-comments tag-social'>{ARTICLE_HTML}</div>",
    "one big form": f"<form><nav>{MENU_HTML}</nav><div>{ARTICLE_HTML}</div><footer>Site</footer></form>",
    "clutter in the article": f"<article><header><h1>The title</h1></header><p>{FIRST}</p>"
    f"<div class=ad>{NOISE}</div><p>Short.<button>Like</button></p><p hidden>{NOISE}</p>"
    f"<script>document.write('</p>x')</script><p>{SECOND}</p>{MENU_HTML}"
    f"<form><label>Your name</label><textarea>{NOISE}</textarea></form></article><p>{NOISE}</p>",
}


@pytest.fixture(scope="module")
def fitted(spark):
    pages = [
        (n, None, LAYOUTS["semantic"].replace(FIRST, generate_text(20 + n, n)))
        for n in range(60)
    ]
    return fit_extractor(table(spark, "pages", pages))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(fitted, layout):
    assert fitted != Extractor()
    for extractor in (Extractor(), fitted):
        assert extractor.main_text(LAYOUTS[layout]) == ARTICLE_TEXT


def test_handles_entities_whitespace_and_malformed_markup():
    html = (
        "<title>t</title><article><![x[ y ]]><h1> A &amp;\n\tB </h1><!-- c --><p><b>un<i>closed"
        "<br>&lt;b&gt; &#233;&#x1F6F5;<p>next</span> one</b></p>tail<ul><li>x<li>y</ul>"
    )
    assert (
        Extractor().main_text(html) == "A & B\nunclosed <b> é🛵\nnext one\ntail\nx\ny"
    )
    assert (
        Extractor().main_text(f"<article>a &#{'9' * 5000}; b")
        == "a \N{REPLACEMENT CHARACTER} b"
    )


def test_anchors_and_highlighted_code_are_not_boilerplate():
    html = (
        f"<article>{ARTICLE_HTML}<h2 id=side-effects>Side effects</h2>"
        "<pre>x = 1 <span class=comment># the longest part</span></pre></article>"
    )
    assert (
        Extractor().main_text(html)
        == f"{ARTICLE_TEXT}\nSide effects\nx = 1 # the longest part"
    )


def test_keeps_title_header_without_article_tag():
    html = f"<div id=content>{ARTICLE_HTML.replace('<h1>', '<header><h1>').replace('<p>', '</header><p>')}"
    assert Extractor().main_text(html) == ARTICLE_TEXT


def test_prefers_short_article_element_over_long_unmarked_text():
    html = f"<div>{ARTICLE_HTML}</div><article><h1>News</h1><p>Just in.</article>"
    assert Extractor().main_text(html) == "News\nJust in."


def test_smoothing_keeps_ambiguous_block_between_content_blocks():
    html = f"<div><p>{FIRST}<p>See <a href=/x>this</a> too<p>{SECOND}</div>"
    assert Extractor(smoothness=0).main_text(html) == f"{FIRST}\n{SECOND}"
    assert Extractor().main_text(html) == f"{FIRST}\nSee this too\n{SECOND}"


def test_handles_edge_case_pages(spark):
    long_page = "<main>" + "<div><b><p>word" * 20_000
    rows = [
        (1, None, None),
        (1, None, None),
        (None, "u", ""),
        (2, "u", MENU_HTML),
        (3, "u", long_page),
    ]
    pages_df = table(spark, "pages", rows).withColumns(
        {"text": F.lit(1), "n_chars": F.lit("x")}
    )
    texts = ["", "", "", "", "\n".join(["word"] * 20_000)]
    expected = [(*row[:2], text, len(text)) for row, text in zip(rows, texts)]
    assert_same_rows(extract_main_text(pages_df, fit_extractor(pages_df)), expected)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <li> <td> <tr> </div> <div> <svg> <a <![ &# x".split()
        )
    )
)
def test_parses_arbitrary_malformed_html(fragments):
    assert isinstance(Extractor().main_text("".join(fragments)), str)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 6)), max_size=14
    ),
)
def test_min_cut_finds_minimum_cost_labelling(scores, edges):
    def cost(labels):
        unary_cost = sum(
            abs(score) for score, label in zip(scores, labels) if label != (score > 0)
        )
        return unary_cost + sum(w for u, v, w in edges if labels[u] != labels[v]), sum(
            labels
        )

    assert cost(label_by_min_cut(scores, edges)) == min(
        map(cost, product([0, 1], repeat=7))
    )
