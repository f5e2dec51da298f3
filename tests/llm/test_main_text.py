"""Tests for the min-cut solver and for article extraction across synthetic page layouts."""

import html
import random
import re
from itertools import product

import pytest

from tests.llm.support import create_df, generate_prose, with_conflicting_columns
from tests.support import read_table_rows, values
from triplake.llm.main_text import (
    PRIOR_WEIGHTS,
    fit_block_classifier,
    extract_main_text,
    page_main_texts,
)
from triplake.llm.min_cut import find_min_cut_source_side
from triplake.llm.tables import read_corpus

PAGE_SCHEMA = "page_id long, html string"
ONE = generate_prose(1, 60)
TWO = generate_prose(2, 50)
OTHER = generate_prose(3, 30)
ARTICLE_HTML = f"<h1>Title</h1><p>{ONE}</p><p>So.</p><ul><li>item</ul><p>{TWO}</p>"
EXPECTED_TEXT = f"Title\n{ONE}\nSo.\nitem\n{TWO}"
LINKS = "<ul>" + "<li><a href='/x'>Some section</a>" * 5 + "</ul>"

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{ARTICLE_HTML}</article>
        <section><h2>Readers</h2><p>{OTHER}</p></section></main><aside><p>{OTHER}</aside>
        <footer>{OTHER}</footer>""",
    "classes": f"""<body class="has-sidebar"><div id=top-bar class=menu>{OTHER}</div>
        <div class="cookieNotice"><p>{OTHER}</p></div><div class="post tag-social">{ARTICLE_HTML}</div>
        <div id="comments"><article><div class="content"><p>{ONE * 9}</p></div></article></div>""",
    "unmarked": f"""<div>{LINKS}</div><div><div>{ARTICLE_HTML}</div></div>
        <div><div>{OTHER}</div>{LINKS}</div>
        <div><p>&copy; Nobody. All rights reserved.</p></div>""",
    "unmarked comments": f"""<div><div>{ARTICLE_HTML}</div><div><p>{OTHER * 2}</p></div>
        <div>{f"<div><div>A reader</div><p>{TWO}</p></div>" * 6}</div></div>""",
    "sections": f"<div>{LINKS}</div><div><h1>Title</h1><div><p>{ONE}<p>So.</div>"
    f"<div><ul><li>item</ul><p>{TWO}</div></div>",
    "several articles": f"""<main><h1>Title</h1><article>{ARTICLE_HTML.partition("</h1>")[2]}</article>
        </main><div>{f"<article><p>{TWO}</p></article>" * 3}</div>""",
    "misnamed wrapper": f"""<div class="content-sidebar-wrap"><div id="main">
        {ARTICLE_HTML.replace("h1>", "h2>")}</div><div id="sidebar"><p>{OTHER}</div></div>""",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE_HTML}<tr><td>Imprint</table>",
    "wrapped in a form": f"<form><nav>{LINKS}</nav><div>{ARTICLE_HTML}</div><button>Send</button></form>",
    "interrupted": f"""<article><header><h1>Title</h1></header><p>{ONE}</p><div class="ad">{OTHER}
        </div><p>So.</p><aside>{OTHER}</aside><ul><li>item</ul><p hidden>{OTHER}</p><p>{TWO}</p>
        <span class="share">Share</span>{LINKS}<form><p>{OTHER}</p></form></article>""",
}

EDGE_CASE_PAGES = [
    (None, ""),
    ("", ""),
    (f"<nav>{LINKS}</nav><article></article><footer>{ONE}</footer>", ""),
    (ONE, ONE),
    (
        "<ARTICLE><P>a&amp;lt;b &#x41;&#66;&nbsp;\n c<b>d</b><br>e < f",
        "a&lt;b AB cd\ne < f",
    ),
    (
        "<article><p title='a>b'>x<!-- <p>no --><script>'</p>'</script>y</p></div></b><p>z",
        "xy\nz",
    ),
    (
        "<article><p>&#" + "9" * 5000 + ";<style>never closed",
        "\N{REPLACEMENT CHARACTER}",
    ),
    (
        "<article>" + "<div>" * 20_000 + "deep" + "</span>" * 20_000 + "<a " * 20_000,
        "deep",
    ),
    ("<article>" + "<p>Again." * 30_000, "\n".join(["Again."] * 30_000)),
]


def extract_texts(spark, pages, weights=PRIOR_WEIGHTS):
    pages_df = with_conflicting_columns(
        create_df(spark, list(enumerate(pages)), PAGE_SCHEMA)
    )
    return [
        text
        for _, text in values(pages_df, "page_id", extract_main_text("html", weights))
    ]


def test_min_cut_returns_smallest_optimal_source_side():
    rng = random.Random(0)
    for _ in range(200):
        terminals = [rng.randint(-9, 9) for _ in range(7)]
        edges = [(*rng.sample(range(7), 2), rng.randint(0, 6)) for _ in range(9)]

        def compute_cost(labels):
            cut = sum(capacity for u, v, capacity in edges if labels[u] != labels[v])
            return cut - sum(
                gain for gain, selected in zip(terminals, labels) if selected
            ), sum(labels)

        optimal_labels = min(product([False, True], repeat=7), key=compute_cost)
        assert tuple(find_min_cut_source_side(terminals, edges)) == optimal_labels


@pytest.mark.parametrize("trained", [False, True])
def test_extracts_article_from_every_layout(spark, small_data, trained):
    weights = fit_block_classifier(
        read_corpus(spark, small_data, "pages").filter(str(trained))
    )
    assert (weights != PRIOR_WEIGHTS) == trained
    texts = extract_texts(spark, LAYOUTS.values(), weights)
    assert dict(zip(LAYOUTS, texts)) == dict.fromkeys(LAYOUTS, EXPECTED_TEXT)


def test_ambiguous_block_is_classified_by_adjacent_blocks(spark):
    ambiguous_block = "<p><a href='/x'>Read the full report</a></p>"
    links = "<div><a href='/y'>y</a></div>"
    pages = [f"<div><p>{ONE}</p>{ambiguous_block}<p>{TWO}</p></div>"]
    pages.append(
        f"<div><p>{ONE}</p>{links * 2}{ambiguous_block}{links * 2}<p>{TWO}</p></div>"
    )
    assert extract_texts(spark, pages) == [
        f"{ONE}\nRead the full report\n{TWO}",
        f"{ONE}\n{TWO}",
    ]


def test_handles_edge_case_malformed_and_long_pages(spark):
    pages, expected_texts = zip(*EDGE_CASE_PAGES, *EDGE_CASE_PAGES[3:5])
    assert extract_texts(spark, pages) == list(expected_texts)
    assert fit_block_classifier(
        create_df(spark, [*enumerate(pages), (None, ARTICLE_HTML)], PAGE_SCHEMA)
    )


def test_page_main_texts_match_article_content(spark, medium_data):
    expected = []
    for row in read_table_rows(medium_data, "pages"):
        article = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((row["page_id"], row["url"], text, len(text)))
    actual_df = page_main_texts(spark, medium_data)
    assert values(actual_df, "page_id", "url", "text", "n_chars") == sorted(expected)


def test_empty_input(spark):
    assert extract_texts(spark, []) == []
