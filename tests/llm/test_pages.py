"""Main text of pages: held-out layouts, markup errors and odd rows."""

import random

import numpy as np
import pytest

from cyclesight.llm.page_layouts import example_page, labels
from cyclesight.llm.page_nodes import describe, parse_page
from cyclesight.llm.pages import decode, extract_pages, train_page_trees

PAGES = "page_id long, url string, html string"


@pytest.fixture(scope="module")
def trees(spark):
    return train_page_trees(spark)


def test_unseen_layouts(trees):
    rng = random.Random(99)
    right = total = 0
    for _ in range(200):
        source = example_page(rng)
        page = parse_page(source)
        kept = decode(trees.margin(describe(page)), np.array(page.parents))[1:]
        truth = np.array(labels(source), bool)
        right += (kept == truth).sum()
        total += len(truth)
    assert right / total > 0.98


def test_decoding_keeps_no_child_of_a_dropped_element():
    parents = np.array([0, 0, 1, 1, 0, 4])
    assert decode(np.array([1, -1, 3, -2, -3, 2]), parents).tolist() == [True, True, True, False, False, False]


def test_text_after_empty_drawings_and_custom_elements_stays():
    source = "<p>one <svg/>two <svg width='1' />three <svg-icon></svg-icon>four <svg><path d=''/>no</svg>five</p><title-bar>six</title-bar><p>seven"
    page = parse_page(source)
    assert page.text(np.ones(len(page.tags), bool)).split() == "one two three four five six seven".split()


def test_article_without_its_surroundings(spark):
    # Invented page with unclosed and misleading markup.
    source = (
        "<!DOCTYPE html><html><head><title>T &amp; x</title><style>p{}</style><script>var a='</p>';</script></head><body>"
        "<header><h1>Site name</h1></header><nav><ul><li><a href='/a'>Home</a><li><a href='/b'>News</a></ul></nav>"
        "<div class='cookie-notice'>We use cookies, do you agree?</div><!-- <p>hidden</p> -->"
        "<article><h1>Caf&eacute;\n  &amp; more</h1><p>First   part of a longer sentence, with <b>bold</b> words<br>and a break."
        "<p>Second &lt;b&gt; paragraph of the text, which also has some length.</p>"
        "<div class='ad'>Buy this now</div><ul><li>one thing on a list</li><li>another thing on it</li></ul>"
        "<section class='comments'><h3>Comments</h3><div class='comment'><p>I like this very much.</p></div></section></article>"
        "<aside class='sidebar'>Related things</aside><form><input name=q><button>Go</button></form>"
        "<footer>&copy; Site, all rights reserved.</footer></body></html>"
    )
    rows = [(1, "u", source), (2, None, None), (3, "u", ""), (4, "u", "<div><p"), (1, "u", source)]
    found = extract_pages(spark.createDataFrame(rows, PAGES).selectExpr("*", "'x' as text")).collect()
    expected = (
        "Café & more\n\nFirst part of a longer sentence, with bold words and a break.\n\n"
        "Second <b> paragraph of the text, which also has some length.\n\none thing on a list\n\nanother thing on it"
    )
    assert sorted((r.page_id, r.text, r.n_chars) for r in found if r.page_id < 4) == [
        (1, expected, len(expected)),
        (1, expected, len(expected)),
        (2, "", 0),
        (3, "", 0),
    ]
    assert extract_pages(spark.createDataFrame([], PAGES)).count() == 0


@pytest.mark.parametrize(
    "start, end",
    [
        *((f"<body class='{x}'>", "") for x in ("has-sidebar", "no-sidebar", "right-sidebar", "cookies-not-set", "page-with-comments")),
        ("<body><div class='content-sidebar-wrap'>", "</div>"),
        ("<body><form id='aspnetForm' action='/page'>", "</form>"),
    ],
)
def test_the_article_stays_whatever_holds_it(trees, start, end):
    # An invented page, laid out as blog themes and older web frameworks do.
    said = [f"Paragraph {i} of the article tells, in a few plain words, what happened on day {i}." for i in range(8)]
    source = (
        f"<html>{start}<nav><ul><li><a href='/'>Home</a></li><li><a href='/all'>All</a></li></ul></nav>"
        f"<article><h1>A plain title</h1>{''.join(f'<p>{x}</p>' for x in said)}</article>"
        f"<div class='sidebar'><p>Other things to read</p></div><footer>&copy; The site</footer>{end}</body></html>"
    )
    page = parse_page(source)
    kept = decode(trees.margin(describe(page)), np.array(page.parents))
    assert page.text(kept).split("\n\n") == ["A plain title", *said]
