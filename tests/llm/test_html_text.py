"""Tests for main text extraction from synthetic HTML pages."""

import numpy as np
import pytest

from callboard.llm.html_text import (
    extract_content_blocks,
    main_text,
    gaussian_smooth,
    two_means_threshold,
)
from tests.llm.corpus import evaluate_on_texts, generate_prose

FIRST, SECOND, REMARK = (
    " ".join(generate_prose(seed, 70).split()) for seed in range(3)
)
LINKS_HTML = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8))
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}<p>Yes.</p><h2>Part two</h2><p>{SECOND}</p><ul><li>one<li>two</ul><p>End.</p>"
EXPECTED_BLOCKS = ["Title", FIRST, "Yes.", "Part two", SECOND, "one", "two", "End."]

LAYOUTS = {
    "semantic": f"""<header>{REMARK}</header><nav><ul>{LINKS_HTML}</ul></nav>
        <main><article>{ARTICLE_HTML}<footer>Filed under</footer></article>
        <aside>{REMARK}</aside><form><p>{REMARK}</p></form></main><footer>{REMARK}</footer>""",
    "named": f"""<div id="siteHeader">{REMARK}</div><div class="cookie-notice">{REMARK}</div>
        <div class="page has-sidebar"><div class="story">{ARTICLE_HTML}<div class="ad-slot">{REMARK}</div></div>
        <div id="comments"><p>{REMARK}</div></div>""",
    "unnamed": f"""<div><div><b>Daily</b> <i>Sheet</i></div><ul>{LINKS_HTML}</ul></div>
        <div><div>{ARTICLE_HTML}</div><div><b>Buy</b> <i>now</i></div></div>
        <div><ul>{LINKS_HTML}</ul><span>All rights</span> <span>reserved</span></div>""",
    "flat": f"<ul>{LINKS_HTML}</ul>{ARTICLE_HTML}<div><a href='/up'>Back to top</a></div>",
    "commented": f"<article>{ARTICLE_HTML}<section><article><p>{REMARK}</p></article></section></article>",
    "teasers": f"<main><article>{ARTICLE_HTML}</article>{'<article><h3>Also</h3><p>Read on.</p></article>' * 3}</main>",
    "hidden": f"""<title>Title</title><style>p {{}}</style><script>write("<p>{REMARK}</p>")</script><!-- {REMARK} -->
        <div hidden>{REMARK}</div><div>{ARTICLE_HTML}<p style="display: none">{REMARK}</p></div></span></div><![if x]>""",
    "table": f"""<table><tr><td><ul>{LINKS_HTML}</ul></td><td>{ARTICLE_HTML}</td></tr><tr><td><a href="/">Home</a></table>""",
    "one form": f"""<form id="page"><div><ul>{LINKS_HTML}</ul></div><div><article>{ARTICLE_HTML}</article></div></form>""",
    "one form without an article": f"""<form><ul>{LINKS_HTML}</ul><div>{ARTICLE_HTML}</div><footer>{REMARK}</footer></form>""",
    "misnamed wrapper": f"""<div class="content-sidebar-wrap"><div>{ARTICLE_HTML}</div>
        <div class="sidebar"><p>{REMARK}</p></div></div>""",
    "unnamed comments": f"<div>{ARTICLE_HTML}</div><div>{f'<div><b>A reader</b><p>{REMARK}</p></div>' * 4}</div>",
    "meaningless names": f"""<div class="q1"><p>{REMARK}</p></div><div class="q2"><div class="q3">{ARTICLE_HTML}</div>
        <div class="q4"><p>{REMARK}</p></div></div><div class="q5"><p>{REMARK}</p></div>""",
    "in parts": f"""<div class="part">{ARTICLE_HTML.replace('<h2>', '</div><div class="part"><h2>')}</div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_and_removes_boilerplate(layout):
    assert (
        extract_content_blocks(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}")
        == EXPECTED_BLOCKS
    )


def test_decodes_entities_and_preserves_words_across_inline_tags():
    page = "<p> Fish&nbsp;&amp;\n\tch<b>ip</b>s<br>&#8364;&#x35; &lt;p&gt; <a href='/'>here</a> </p>"
    assert extract_content_blocks(page) == ["Fish & chips €5 <p> here"]


def test_link_only_page_has_no_content():
    assert extract_content_blocks(f"<ul>{LINKS_HTML}</ul>") == []


def test_boilerplate_only_page_has_no_content():
    assert (
        extract_content_blocks(
            f"<header><h1>Daily Sheet</h1><p>News for all</p></header><footer>{REMARK}</footer>"
        )
        == []
    )


def test_smoothing_preserves_sum_and_threshold_separates_clusters():
    assert gaussian_smooth(np.eye(21)[10], 2.0).sum() == pytest.approx(1)
    assert 0.5 < two_means_threshold(np.array([0.1, 0.5, 0.2, 4.0, 5.0, 3.5])) < 3.5


def test_handles_edge_case_pages(spark):
    long_page = f"<p>{FIRST}</p>" * 5000
    nested_page = "<div>" * 20_000 + "bottom"
    texts = evaluate_on_texts(
        spark,
        [None, "", "<p", "<p></p>", "plain  text", long_page, nested_page],
        main_text("text"),
    )
    assert texts[:2] + texts[3:] == [
        "",
        "",
        "",
        "plain text",
        "\n\n".join([FIRST] * 5000),
        "bottom",
    ]
