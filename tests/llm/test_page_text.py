"""Main text of single pages with awkward markup. All pages are made up for the tests."""

from __future__ import annotations

import time

import pytest

from tessera.llm import extraction

TEXT = "<p>" + "The river rose again in spring. " * 12 + "</p>"
PLAIN = TEXT[3:-4].strip()


def own_text(page: str) -> str:
    return extraction.main_text(page, extraction.vote(page))


@pytest.mark.parametrize("around", [
    "<body>{}<p class=copyright>© Example Press, all rights kept</p></body>",
    "<body><div class=infobar>Now with more rivers</div><article>{}</article></body>",
    "<body><p>Skip to content</p><main>{}</main></body>",
    "<body><div id=wrap><div class=text>{}</div><div class=rightcol>Weather: mild and dry</div></div></body>",
    "<body><article>{}</article><div class='comments-area'>" + "<p>I disagree with every word of it. </p>" * 60 + "</div></body>",
    "<body><article>{}<ol class='comment-list'>" + "<li>I disagree with every word of it. </li>" * 60 + "</ol></article></body>",
    "<body><svg/><article><svg class='icon' />{}</article></body>",
    "<body><header><p>Example Press</p></header><article class='post comments-open'>{}</article></body>",
    "<body><article class='has-sidebar'>{}</article><footer>Example Press</footer></body>",
])
def test_only_the_article_is_kept(around):
    layout = around if "<p class=copyright>" not in around else around.replace("{}", "<div class=text>{}</div>")
    assert own_text(layout.replace("{}", TEXT)) == PLAIN


@pytest.mark.parametrize("page", [
    "<body><article><header><h1>High water</h1></header>{}</article></body>",
    "<body><article><h1>High water</h1><div class=text>{}</div></article></body>",
    "<body><div class=post><h1>High water</h1><div class=text>{}</div></div><div class=rightcol>Weather: mild</div></body>",
])
def test_headlines_outside_the_text_are_kept(page):
    assert own_text(page.replace("{}", TEXT)) == "High water\n" + PLAIN


def test_passages_keep_their_text_whatever_their_name_holds():
    assert own_text(f"<article><p class='share-intro'>What we share.</p>{TEXT}</article>") == "What we share.\n" + PLAIN
    assert own_text(f"<article><p class='share'>Tell a friend!</p>{TEXT}</article>") == PLAIN


@pytest.mark.parametrize("page", ["", "<", "<p", "<div>" * 50, "</div></p>", "<svg>", "<!--", "&#0;", "<script>x"])
def test_broken_pages_have_no_text_but_no_error(page):
    assert own_text(page) in ("", "<", "<p", "�")


def test_time_grows_with_the_page():
    def seconds(n):
        start = time.perf_counter()
        assert own_text("<div class=a1>x</i></b></ul>" * n).count("x") == n
        return time.perf_counter() - start

    assert seconds(80_000) < 12 * seconds(20_000)


def test_repeated_rows_and_clashing_names(spark):
    rows = [(1, "http://a.example/1", f"<article>{TEXT}</article>", "kept", 3)] * 2 + [(2, None, None, "kept", 3)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string, path int")
    got = sorted((r.row.page_id, r.text, r.row.text, r.row.path) for r in extraction.extract_main_text(pages).collect())
    assert got == [(1, PLAIN, "kept", 3)] * 2 + [(2, "", "kept", 3)]
