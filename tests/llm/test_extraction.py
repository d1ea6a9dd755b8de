import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import prose, read_stored_rows, with_conflicting_columns
from tests.support import make_df, collect_rows
from tillstream.llm.extraction import (
    TokenWeights,
    find_max_subarray,
    extract_main_text,
    fit_token_weights,
    label_by_markup,
)
from tillstream.llm.plans import page_texts

# All pages defined here are synthetic test data.
LINK_LIST_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Page {n}</a></li>' for n in range(6))
    + "</ul>"
)
FIRST, SECOND = prose(1, 40), prose(2, 30)


def extract_texts(spark, pages, weights=TokenWeights()):
    pages_df = with_conflicting_columns(
        make_df(spark, "html STRING, text STRING", zip(pages))
    )
    return [
        text for (text,) in collect_rows(extract_main_text(pages_df, weights), "text")
    ]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(-5, 5), max_size=20))
def test_max_subarray_matches_brute_force(scores):
    sums = [
        sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end + 1)
    ]
    assert sum(scores[find_max_subarray(scores)]) == max(sums)


def test_max_subarray_returns_first_on_tie():
    assert find_max_subarray([2, -9, 1, 1]) == slice(0, 1)


def test_removes_boilerplate_around_and_within_article(spark):
    body = (
        f"<h1>Big news</h1><p>{FIRST}<div class='ad-slot'>Buy now</div><form><p>Join us</p></form>"
        f"<p>{SECOND}</p><aside>{LINK_LIST_HTML}</aside><p hidden>Unseen</p><p>{FIRST}</p><p>End."
    )
    comments = (
        f'<div id="readerComments"><article><p>{prose(3, 500)}</p></article></div>'
    )
    layouts = [
        f"<header>Site</header><nav>{LINK_LIST_HTML}</nav><article>{body}</article>{comments}<footer>Us",
        f'<div class="page has-sidebar"><main>{body}{comments}</main><div>{prose(4, 50)}</div>',
        f'<form class="sidebar-layout"><div>{LINK_LIST_HTML}</div><article>{body}</article></form>',
        f"<div>{LINK_LIST_HTML}</div><div>{body}</div>{comments}<div><div>{LINK_LIST_HTML}</div>All rights</div>",
        f'<form><div class="left-sidebar"><div>{body}</div>{comments}</div></form>',
        f"<table><tr><td>{LINK_LIST_HTML}<td>{body}</table><div><article><a>Read next</a></article></div>",
    ]
    assert extract_texts(spark, layouts) == [
        f"Big news {FIRST} {SECOND} {FIRST} End."
    ] * len(layouts)


def test_uses_page_structure_when_semantic_markup_is_missing(spark):
    paragraphs = [prose(n, 45) for n in range(6)]
    halves = paragraphs[:3], paragraphs[3:]
    first, second = ("".join(f"<p>{p}</p>" for p in part) for part in halves)
    comment = (
        f"<div><div><a>Sam</a> <span>today</span></div><p>{prose(9, 30)}</p></div>"
    )
    before = (
        f"<div><div>{prose(7, 18)} <a>OK</a></div></div><div>{LINK_LIST_HTML}</div>"
    )
    after = f"<div><h3>Replies</h3>{comment * 5}</div><div><p>{prose(8, 15)}</p>{LINK_LIST_HTML}</div>"
    articles = [
        f"<div><h1>Big news of today</h1>{first}<div>{LINK_LIST_HTML}</div>{second}</div>",
        f"<div><h1>Big news of today</h1><div>{first}{second}</div></div>",
        f"<div><h1>Big news of today</h1><section>{first}</section><div>{second}</div></div>",
        f"<div><b>Big news of today</b><br>{'<br><br>'.join(paragraphs)}</div>",
    ]
    pages = [f"<body>{before}{article}{after}</body>" for article in articles]
    assert (
        extract_texts(spark, pages)
        == [" ".join(["Big news of today", *paragraphs])] * 4
    )


def test_keeps_headline_regardless_of_wrapper_element(spark):
    body = f"<p>{FIRST}</p><p>{SECOND}</p>"
    comments = (
        f'<div class="comments"><header><h1>Replies</h1></header>{prose(3, 90)}</div>'
    )
    layouts = [
        f"<article><header><h2>Big news of today</h2></header>{body}</article>",
        f"<article><div><header><h1>Big news of today</h1></header>{body}</div>{comments}",
        f'<div><div class="entry-header"><h1>Big news of today</h1></div><div>{body}</div></div>',
        f"<div><h2>Big news of today</h2><div>{body}</div></div>",
    ]
    pages = [
        f"<header><h1>Site</h1>{LINK_LIST_HTML}</header>{layout}" for layout in layouts
    ]
    assert extract_texts(spark, pages) == [f"Big news of today {FIRST} {SECOND}"] * len(
        pages
    )


def test_drops_unmarked_trailing_snippets_but_keeps_article_continuation(spark):
    article = f"<div><h1>Big news</h1><p>{FIRST}</p><p>{SECOND}</p></div>"
    comment = f"<div><p>Sam wrote:</p><p>{prose(3, 60)}</p></div>"
    snippets = [
        f"<div>{prose(4, 60)}</div>",
        f"<div><h3>Replies</h3>{comment * 5}</div>",
    ]
    continuation = f"<div><p>{FIRST}</p><p>{FIRST}</p></div>"
    text = f"Big news {FIRST} {SECOND}"
    pages = [f"<body>{article}{suffix}</body>" for suffix in (*snippets, continuation)]
    assert extract_texts(spark, pages) == [text, text, f"{text} {FIRST} {FIRST}"]


def test_keeps_lead_paragraph_and_short_final_section(spark):
    long_text = prose(3, 400)
    pages = [
        f"<div><h1>Big news</h1><p>{FIRST}</p><div><h2>More</h2><p>{long_text}</p></div></div>",
        f"<main><section><h1>Big news</h1><p>{long_text}</section><section><p>{FIRST}</section></main>",
    ]
    assert extract_texts(spark, pages) == [
        f"Big news {FIRST} More {long_text}",
        f"Big news {long_text} {FIRST}",
    ]


def test_detects_boilerplate_from_microdata_aria_labels_and_styles(spark):
    boilerplate_attrs = [
        'itemprop="comment"',
        'aria-label="Advertisement"',
        'style="Visibility: hidden"',
    ]
    content = f'<p>{FIRST} <a aria-label="the share price">rose</a></p>'
    pages = [
        f"<article>{content}<div {attr}>{SECOND}</div></article>"
        for attr in boilerplate_attrs
    ]
    assert extract_texts(spark, pages) == [f"{FIRST} rose"] * len(boilerplate_attrs)


def test_html_parsing_matches_browser_behavior(spark):
    page = """<title>Tab</title><SCRIPT>if (a<b) "</p>"</SCRIPT><article><header><h1>T</h1></header>
        <p title="a > b">W<b>or</b>d &amp;amp; &#233;&eacute;&#x1F600; 1 < 2<br>next<!-- <p>no -->
        <style>p{}</style><ul><li>one<li>two</ul><table><tr><td>a<td>b</table></i></article>"""
    assert extract_texts(spark, [page]) == ["T Word &amp; éé😀 1 < 2 next one two a b"]


def test_handles_edge_case_pages(spark):
    long_text = prose(5, 200_000)
    cases = {
        None: "",
        "": "",
        "<nav>only a menu</nav>": "",
        "no markup\n at all": "no markup at all",
        "<p>cut off <a href='x": "cut off",
        "<p>open script<script>var x": "open script",
        "<div>" * 20_000 + "deep": "deep",
        "<p>&#" + "9" * 5000 + ";": "\ufffd",
        f"<p>{long_text}</p>": long_text,
    }
    assert extract_texts(spark, [*cases, *cases]) == [*cases.values()] * 2


def test_learns_site_layout_from_labelled_pages(spark):
    def make_labelled_page(seed):
        cells = [prose(seed + n, 3) for n in range(8)]
        table = "".join(f"<tr><td>{cell}</td></tr>" for cell in cells)
        return f"<p>{prose(-seed, 30)}</p><hr><p>x</p><table>{table}</table>", " ".join(
            cells
        )

    labelled_df = make_df(
        spark,
        "html STRING, text STRING",
        [*map(make_labelled_page, range(40)), (None, "x")],
    )
    weights = fit_token_weights(labelled_df)
    unseen_page, text = make_labelled_page(100)
    assert (
        extract_texts(spark, [unseen_page], weights)
        == [text]
        != extract_texts(spark, [unseen_page])
    )
    assert all(
        (weights.of(*feature) > 0) == feature[1].startswith("#")
        for feature in weights.counts
    )


def test_empty_input_returns_default_weights_and_no_rows(spark):
    weights = fit_token_weights(label_by_markup(make_df(spark, "html STRING", [])))
    assert weights == TokenWeights() and extract_texts(spark, [], weights) == []


@pytest.fixture(scope="module")
def articles(data_dir):
    def extract_article_text(page):
        inner_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    return {
        page["page_id"]: extract_article_text(page)
        for page in read_stored_rows(data_dir, "pages")
    }


def test_extracts_exact_article_text_from_stored_pages(spark, data_dir, articles):
    actual = collect_rows(
        page_texts(spark, f"{data_dir}/sf0.01"), "page_id", "text", "n_chars"
    )
    assert sorted(actual) == sorted(
        (n, text, len(text)) for n, text in articles.items()
    )


def test_extracts_held_out_pages_without_semantic_markup(spark, data_dir, articles):
    pages_df = spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet")
    weights = fit_token_weights(label_by_markup(pages_df.filter("page_id % 2 = 0")))
    stripped_df = pages_df.filter("page_id % 2 = 1").selectExpr(
        "page_id",
        "regexp_replace(html, '<(/?)(article|nav|footer|div)[^>]*', '<$1div') AS html",
    )
    actual = collect_rows(extract_main_text(stripped_df, weights), "page_id", "text")
    word_count_error = sum(
        abs(len(text.split()) - len(articles[n].split())) for n, text in actual
    )
    assert word_count_error < 0.03 * sum(len(articles[n].split()) for n, _ in actual)
