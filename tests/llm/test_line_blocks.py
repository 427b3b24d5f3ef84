"""Tests for main-text extraction from HTML, using synthetic pages."""

import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapsewatch.llm import queries
from lapsewatch.llm.line_blocks import LineBlockExtractor, extract_main_text
from lapsewatch.llm.markup import strip_markup
from lapsewatch.runtime import create_literal_df
from tests.llm.support import (
    to_multiset,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)

ONE = generate_text(1, 60)
TWO = generate_text(2, 40)
OTHER = generate_text(3, 30)
ARTICLE_HTML = f"<h1>Headline</h1><p>{ONE}</p><p>So.</p><p>{TWO}</p>"
ARTICLE_TEXT = f"Headline {ONE} So. {TWO}"
MENU_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{i}">{generate_text(i, 4)}</a>' for i in range(30))
    + "</ul>"
)
COMMENTS_HTML = f"<p>{OTHER}</p>" * 3
NESTED_COMMENTS_HTML = f"<div><b>Reader</b><p>{OTHER}</p></div>" * 3


def main_text(html: str) -> str:
    return LineBlockExtractor().main_text(strip_markup(html).lines)


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}</article>"
        f"<aside>{OTHER}</aside><footer>{OTHER}",
        f'<div class="cookie-notice">{OTHER}</div><div id=post>{ARTICLE_HTML}'
        f'<div id="readerComments"><p>{OTHER * 9}</div><form>{OTHER}<input></form></div>',
        f"<div class=a>{MENU_HTML}</div><div class=b>{OTHER}</div><div class=c>{ARTICLE_HTML}</div>"
        f"<div class=d><div><p>{OTHER * 5}</p></div><div><p>{OTHER}</p></div></div><div>2017</div>",
        f"<div>We use cookies.</div><div>{ARTICLE_HTML}</div><div>All rights reserved.</div>",
        f"{MENU_HTML}{ARTICLE_HTML}{MENU_HTML}<p>All rights reserved.",
        f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td>{OTHER}<tr><td>All rights reserved.</table>",
        f"<body><div>We use cookies.</div>{ARTICLE_HTML}<div>All rights reserved.</div>",
        f'<div class="c3ad9f"><div>We use cookies.</div>{ARTICLE_HTML}<p class="AD2">{OTHER}</div>',
        f"<form><div>{OTHER}</div><main>{ARTICLE_HTML}</main><div>{OTHER}</div></form>",
        f'<body class="sidebar"><div class="has-sidebar">{ARTICLE_HTML}<p hidden>{OTHER}</div>',
        f"<div id=story>{ARTICLE_HTML}</div><div id=right>{OTHER}</div><div id=talk>{COMMENTS_HTML}</div>",
        f"<div>{ARTICLE_HTML}</div><div>{MENU_HTML}</div><div>{NESTED_COMMENTS_HTML}</div><div>{OTHER}</div>",
        f"<div><div>{ARTICLE_HTML}</div><div><h3>More</h3>{MENU_HTML}<p>{OTHER}</div></div>",
        f"<article>{ARTICLE_HTML}<section><h2>3 Comments</h2>{NESTED_COMMENTS_HTML}</section></article>",
        f"<main><article>{ARTICLE_HTML}</article><article>{COMMENTS_HTML}</article></main>",
        f"<div class=box>{ARTICLE_HTML}</div><div class=box><h3>Kommentare (3)</h3>{COMMENTS_HTML}</div>"
        f"<div class=box>&copy; 2017 {OTHER}</div>",
        f"<div>{ARTICLE_HTML}<ol class=commentlist><li>{COMMENTS_HTML}</ol></div>",
        f"<article>{ARTICLE_HTML}<p aria-label=Advertisement>{OTHER}<p itemprop=comment>{OTHER}</article>",
    ],
)
def test_removes_labeled_and_unlabeled_boilerplate(page):
    assert main_text(page) == ARTICLE_TEXT


@pytest.mark.parametrize(
    "page",
    [
        f"<article><header><h1>Headline</h1></header><p>{ONE}<div class=ad>{OTHER}</div>"
        f"<p>So.<script>var end = '</p></article>';</script><p>{TWO}<!-- <p>{OTHER} --></article>",
        f"<div><div class=t><h1>Headline</h1></div><div class=p>{ONE}</div><div class=p>So.</div>"
        f"<div class=p>{TWO}</div></div><div class=z>{OTHER}</div>",
        f"<article><h1>Headline</h1><section><p>{ONE}</section><section><h2>So.</h2></section>"
        f"<div><div><blockquote>{TWO}</blockquote></div></div></article><div>{OTHER}</div>",
        f"<div id=part1><h1>Headline</h1><p>{ONE}<p>So.</div><div id=part2><p>{TWO}</div>",
        f"<div><h1>Headline</h1><p>{ONE}</div><div><img></div><div><p>So.<p>{TWO}</div>",
        f"<article><h1>Headline</h1><p>{ONE}<div><h4>Advertisement</h4>{OTHER}</div><p>So.<p>{TWO}",
    ],
)
def test_extracts_full_article_split_across_elements(page):
    assert main_text(page) == ARTICLE_TEXT


@pytest.mark.parametrize(
    "page",
    [
        f'<article class="post comments-open">{ARTICLE_HTML}<div id=comments>{COMMENTS_HTML}</div></article>',
        f"<div class=content-sidebar-wrap><div>{ARTICLE_HTML}</div><div class=sidebar>{COMMENTS_HTML}</div>",
        f"<header><h1>Site</h1></header><form><div>{ARTICLE_HTML}</div></form><div>{OTHER}</div>",
    ],
)
def test_keeps_article_inside_boilerplate_like_wrapper(page):
    assert main_text(page) == ARTICLE_TEXT


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            f"<div><h1>A</h1><div>{ONE}</div><div>So.</div></div><div>Contact</div>",
            f"A {ONE} So.",
        ),
        (
            f"<div><h1>A</h1><p>{ONE}<div><img></div><p>So.</div><div>Contact</div>",
            f"A {ONE} So.",
        ),
        (
            f"<div><h1>A</h1><p>{ONE}<h2>Comments</h2><p>{TWO}</div>",
            f"A {ONE} Comments {TWO}",
        ),
        (
            f"<div class=modal><h1>Welcome</h1>{OTHER}</div><div><h2>A</h2>{ONE}</div>",
            f"A {ONE}",
        ),
    ],
    ids=[
        "short last box",
        "short after a picture",
        "section on comments",
        "headline in a notice",
    ],
)
def test_detects_article_boundaries(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>un<b>broken</b> a<br>b\n\t c &amp;lt; &#x1F642; 1 < 2",
            "unbroken a b c &lt; 🙂 1 < 2",
        ),
        ('<P title="a > b">See <a href=x>this</a> page.</P>', "See this page."),
        (f"<p>{ONE}<p><a href=x>Source</a><p>{TWO}", f"{ONE} Source {TWO}"),
        (f"<p>{ONE}<table><tr><td>1<td>2</table><ul><li>a<li>b</ul>", f"{ONE} 1 2 a b"),
        ("<title>Only a title</title><style>p {}</style>", ""),
        (MENU_HTML, ""),
        ("<p>cut <a href='x", "cut"),
        ("<p>a &#" + "9" * 5000 + ";", "a �"),
    ],
    ids=range(8),
)
def test_handles_entities_links_and_malformed_markup(page, text):
    assert main_text(page) == text


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/=\"' &;x", "<!--", "div", "p", "a href", "h1", "td", "nav"]
        )
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_edge_case_pages(spark):
    nested_html = "<div>" * 20_000 + f"<p>{ONE}</p>" * 3000
    rows = [
        (None, None, None),
        (1, "u", ""),
        (2, "u", ARTICLE_HTML),
        (2, "u", ARTICLE_HTML),
        (3, None, nested_html),
    ]
    pages = with_conflicting_columns(
        create_literal_df(spark, rows, "page_id long, url string, html string")
    )
    pages = pages.selectExpr("*", "1 AS text", "'many' AS n_chars")
    texts = ["", "", ARTICLE_TEXT, ARTICLE_TEXT, " ".join([ONE] * 3000)]
    expected = [(*row[:2], text, len(text)) for row, text in zip(rows, texts)]
    assert to_multiset(extract_main_text(pages)) == to_multiset(expected)
    assert extract_main_text(pages.filter("false")).isEmpty()


def test_page_texts_query_extracts_every_article(spark, data_dir):
    def extract_article_text(html: str) -> str:
        inner_html = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        return " ".join(unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = read_table_rows(data_dir, "pages", "page_id", "html")
    actual = queries.page_texts(spark, data_dir).select("page_id", "text")
    assert dict(actual.collect()) == {
        page_id: extract_article_text(html) for page_id, html in pages
    }
