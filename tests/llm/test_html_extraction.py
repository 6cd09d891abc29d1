"""Tests for main-text extraction on synthetic pages with various layouts, including malformed HTML."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duewatch.llm.html_extraction import (
    cluster_threshold,
    extract_main_text,
    extract_article_text,
    gaussian_smooth,
)
from tests.llm.corpora import (
    collect_and_check_passthrough,
    random_text,
    table,
    add_conflicting_columns,
)

ARTICLE_BLOCKS = [
    "Title",
    random_text(1),
    "Yes.",
    "Part two",
    random_text(2, 40),
    "first",
    "second",
    random_text(3),
    "End.",
]
HEADLINE_HTML = "<h1>Title</h1>"
FIRST_SECTION_HTML = "<p>{}</p><p>{}</p>".format(*ARTICLE_BLOCKS[1:3])
SECOND_SECTION_HTML = (
    "<h2>{}</h2><p>{}<ul><li>{}<li>{}</ul><blockquote>{}</blockquote><p>{}</p>".format(
        *ARTICLE_BLOCKS[3:]
    )
)
ARTICLE_HTML = HEADLINE_HTML + FIRST_SECTION_HTML + SECOND_SECTION_HTML
MENU_HTML = "<ul>" + "<li><a href='/'>Some other page</a></li>" * 8 + "</ul>"
NOTICE_HTML = f"<p>{random_text(4, 25)}</p>"
COMMENT_HTML = f"<div><a href='/u'>reader</a><p>{random_text(5, 90)}</p></div>"

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1>{MENU_HTML}</header><main><article>{ARTICLE_HTML}<footer>{NOTICE_HTML}"
    f"</footer></article><aside>{NOTICE_HTML}</aside></main><form>{NOTICE_HTML}</form>",
    "named": f"<div id=cookieBanner>{NOTICE_HTML}</div><div class='page has-sidebar'><div>{ARTICLE_HTML}</div>"
    f"<div class=sidebar>{NOTICE_HTML * 9}</div><div id=comments>{COMMENT_HTML * 9}</div></div>",
    "unnamed": f"<div>{MENU_HTML}</div><div>{NOTICE_HTML}</div><div><div>{ARTICLE_HTML}</div><div>{COMMENT_HTML * 4}"
    f"</div></div><div>{NOTICE_HTML}{MENU_HTML}</div>",
    "interrupted": f"<article><header>{HEADLINE_HTML}<p>by someone</p></header>{FIRST_SECTION_HTML}"
    f"<div class=ad-slot>{NOTICE_HTML}</div><div>{MENU_HTML}</div><p hidden>no</p>{SECOND_SECTION_HTML}"
    f"<article>{COMMENT_HTML}</article></article>",
    "sections": f"<div>{MENU_HTML}</div>{HEADLINE_HTML}<section>{FIRST_SECTION_HTML}</section><section>{SECOND_SECTION_HTML}</section>"
    f"<div>{NOTICE_HTML}</div>",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td>{NOTICE_HTML}<tr><td>{NOTICE_HTML}</table>",
    "wrapped": f"<form><nav>{MENU_HTML}</nav><div>{ARTICLE_HTML}</div><footer>{NOTICE_HTML}</footer></form>",
    "bare": f"<div>{MENU_HTML}</div>{ARTICLE_HTML}<div>All rights reserved</div>",
    "parts": f"<div>{NOTICE_HTML}</div><div>{HEADLINE_HTML}<div>{FIRST_SECTION_HTML}</div><div>{SECOND_SECTION_HTML}</div></div>",
    "teasers": f"<div>{ARTICLE_HTML}</div><div><article><p>Read this next</p></article></div>",
    "misnamed": f"<div class=content-sidebar-wrap><article>{ARTICLE_HTML}</article></div>"
    f"<div id=comments>{COMMENT_HTML * 9}</div>",
    "headed teaser": f"<aside><article><h1>Next</h1>{NOTICE_HTML * 3}</article></aside>"
    f"<article>{ARTICLE_HTML}</article>",
    "custom": f"<site-header>Welcome</site-header><div>{ARTICLE_HTML}<cookie-bar>{NOTICE_HTML}</cookie-bar>",
    "trimmings": f"<article>{ARTICLE_HTML}<span class=cookie-notice>We use cookies</span>"
    f"<div aria-hidden=true>{NOTICE_HTML}</div><p>{'<a href=/>Share</a> | ' * 3}</p></article>",
    "anchors": f"<article>{ARTICLE_HTML.replace('<h2>', '<h2 id=related-work>')}</article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    head = "<head><title>Site</title><style>p{}</style><script>write('<p>no</p>')</script></head>"
    assert (
        extract_article_text(
            f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout]}"
        ).split("\n")
        == ARTICLE_BLOCKS
    )


PARAGRAPHS = [random_text(1), random_text(2, 40), "Yes.", random_text(3)]


def render_paragraphs(template, paragraphs=PARAGRAPHS):
    return "".join(map(template.format, paragraphs))


BODY_HTML = render_paragraphs("<p>{}</p>")
THREAD_HTML = render_paragraphs(
    "<div class=x><b>Ana</b> wrote:<p>{}</p></div>",
    [random_text(n, 300) for n in range(8)],
)
LAYOUTS_WITHOUT_HEADLINE = {
    "main": f"<div class=layout-sidebar><main>{BODY_HTML}</main><aside>{NOTICE_HTML}</aside></div>",
    "form": f"<form><nav>{MENU_HTML}</nav><div>{BODY_HTML}</div><footer>{NOTICE_HTML}</footer></form>",
    "state": f"<article class='post comments-open'>{BODY_HTML}</article>",
    "thread": f"<div>{BODY_HTML}</div><div>{THREAD_HTML}</div>",
    "wrapped": f"<div>{render_paragraphs('<div><p>{}</p></div>')}</div>",
    "wrapped twice": f"<div>{render_paragraphs('<div class=row><div class=cell><p>{}</p></div></div>')}</div>",
    "lead": f"<main><div class=lead><p>{PARAGRAPHS[0]}</p></div>"
    f"<div class=body>{render_paragraphs('<p>{}</p>', PARAGRAPHS[1:])}</div></main>",
    "inline names": f"<div>{render_paragraphs('<p><span class=comment>{}</span></p>')}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS_WITHOUT_HEADLINE)
def test_extracts_article_without_headline(layout):
    page = f"<body><div>{MENU_HTML}</div>{LAYOUTS_WITHOUT_HEADLINE[layout]}<div>{NOTICE_HTML}</div>"
    assert extract_article_text(page).split("\n") == PARAGRAPHS


def test_handles_many_unclosed_tags():
    assert extract_article_text("<nav>word" * 30_000) == ""
    assert (
        extract_article_text("<blockquote>word" * 30_000).split("\n")
        == ["word"] * 30_000
    )


@pytest.mark.parametrize("text", ["", "Short."])
def test_short_or_empty_article_does_not_fall_back_to_boilerplate(text):
    assert (
        extract_article_text(
            f"<div>{NOTICE_HTML * 3}</div><article><p>{text}</p></article>{COMMENT_HTML}"
        )
        == text
    )


def test_decodes_entities_and_collapses_whitespace():
    page = "<article><p> a&amp;lt;\n\t<b>b</b><i>c</i>&nbsp;&#x1F600;<!-- no --> <a href=/>d</a>"
    assert (
        extract_article_text(f"{page}<br>e<p><b>f<p><![odd]>g")
        == "a&lt; bc 😀 d\ne\nf\ng"
    )


def test_smoothing_and_threshold_select_dense_region_including_short_line():
    smoothed = gaussian_smooth(
        np.array([0, 0, 1, 0, 0, 5, 5, 1, 5, 5, 0, 0.0]), sigma=1
    )
    assert np.flatnonzero(smoothed >= cluster_threshold(smoothed)).tolist() == [
        5,
        6,
        7,
        8,
        9,
    ]


TAGS = (
    "p div li td tr a b h1 article main nav header svg script title body html".split()
)
HTML_FRAGMENTS = [
    *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")),
    *(
        "<p role=main>",
        "<li role=main>",
        "<b class=ad>",
        "<div/>",
        "<br>",
        "<![",
        "<!--",
        "<",
    ),
    *("&#", "&#" + "9" * 5000, "word ", "several more words "),
]


@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=25).map("".join))
@settings(deadline=None, max_examples=1000)
def test_malformed_html_yields_normalized_nonempty_lines(html):
    text = extract_article_text(html)
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


def test_extract_main_text_handles_edge_case_pages(spark):
    many_paragraphs = [random_text(n, 20) for n in range(10_000)]
    htmls = [
        None,
        "",
        f"<nav>{MENU_HTML}</nav>",
        "plain é",
        "plain é",
        "<div>" * 5000 + "deep",
    ]
    htmls.append("<p>" + "<p>".join(many_paragraphs))
    pages = add_conflicting_columns(
        table(spark, "pages", [(None, None, html) for html in htmls])
    )
    rows = collect_and_check_passthrough(
        extract_main_text(pages.withColumn("text", pages.page_id))
    )
    expected_texts = [
        "",
        "",
        "",
        "plain é",
        "plain é",
        "deep",
        "\n".join(many_paragraphs),
    ]
    assert [(row.text, row.n_chars) for row in rows] == [
        (text, len(text)) for text in expected_texts
    ]
