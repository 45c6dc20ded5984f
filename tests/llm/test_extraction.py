import html
import re
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from calltally.llm import queries
from calltally.llm.extraction import (
    TokenWeights,
    find_max_subarray,
    extract_main_text,
    learn_token_weights,
    main_text,
)
from calltally.llm.html_tokens import LINK_WORDS, WORDS
from tests.llm.texts import (
    assert_colliding_columns_preserved,
    make_text,
    with_colliding_columns,
)
from tests.support import assert_rows_equal, create_df, collect_rows

# All pages below are synthetic.
BLOCKS = ["A headline", make_text(1, 60), make_text(2, 45), "The end."]
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(8))
    + "</ul>"
)
COMMENTS = "".join(
    f'<div><div><a href="/u">reader</a> <span>today</span></div><p>{make_text(n, 20)}</p><a href="#">Reply</a></div>'
    for n in range(5)
)


def article(inserted_html=""):
    return f"<h1>{BLOCKS[0]}</h1>\n<p>{BLOCKS[1]}</p>{inserted_html}<p>{BLOCKS[2]}<p>{BLOCKS[3]}"


LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU}</nav><main><article>{article()}</article>"
    f'<section id="comments"><article>{make_text(3, 900)}</article></section></main><footer>{make_text(4, 300)}</footer>',
    "named divisions": f'<div class="cookieNotice">{make_text(5, 80)}</div><div class="text">{article()}</div>'
    f'<div class="side-col sidebar"><p>{make_text(6, 200)}</p></div>',
    "nameless divisions": f"<div>{MENU}</div><div><div>{article()}</div></div><div>{COMMENTS}</div><div>(c) Site</div>",
    "table": f"<table><tr><td>{MENU}</td><td>{article()}</td></tr><tr><td>{MENU} All rights</td></tr></table>",
    "interrupted": f"<article>{article(f'<div class=ad>{make_text(7, 30)}</div><form>Join <input></form>')}</article>",
    "text beside the article": f"<article>{article()}</article><div><p>{make_text(8, 150)}</p></div>",
    "page-wide form": f'<form><div class="sidebar-layout">{MENU}<div>{article()}</div></div></form>',
    "links amid nameless text": "<div>"
    + article(f'<div class="related">{MENU}</div><p hidden>{make_text(9, 9)}</p>'),
    "labels about the text": f'<div class="post tag-social" title="a hidden cost">{article()}'.replace(
        "h1", "h2"
    ),
    "advert without end tag": f"<article>{article(f'<p class=ad><b>{make_text(7, 30)}')}</article>",
    "cells without end tags": f"<table><tr class=nav><td>Home<tr><td class=sidebar>{make_text(6, 90)}<td>{article()}",
    "labels about the layout": '<header><h1>Site</h1></header><div class="sidebar-right"><article class=comments-open>'
    f"{article().replace('h1', 'h2')}</article><aside>{make_text(6, 40)}</aside></div>",
    "teaser": f"<div>{article()}</div><div>{MENU}<article>Read this next</article></div>",
}


@pytest.fixture(scope="module")
def learned(spark, small_dir):
    return learn_token_weights(spark.read.parquet(f"{small_dir}/pages.parquet"))


@given(st.lists(st.integers(-5, 5)))
def test_max_subarray_matches_brute_force(scores):
    subarray_sums = [
        sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end + 1)
    ]
    assert sum(scores[i] for i in find_max_subarray(scores)) == max(subarray_sums)


def test_max_subarray_returns_first_on_tie():
    assert find_max_subarray([0, 2, -9, 2]) == range(1, 2)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(learned, layout):
    page = f'<!DOCTYPE html><html><head><title>Title</title></head><body class="has-nav">{LAYOUTS[layout]}</html>'
    assert (
        main_text(page, learned) == main_text(page, TokenWeights()) == "\n".join(BLOCKS)
    )


def test_unclosed_list_item_ends_at_next_sibling():
    items = "<li>first<li class=sponsored>Buy<ul><li>this<li>that</ul> now<li>last"
    assert (
        main_text(f"<article><ul>{items}</ul></article>", TokenWeights())
        == "first\nlast"
    )


def test_keeps_code_comments_and_drops_reader_comments():
    page = '<article><pre>x = 1 <span class="hljs-comment"># start</span></pre><span class="comments">3 replies</span>'
    assert main_text(page, TokenWeights()) == "x = 1 # start"


def test_handles_character_references_whitespace_and_inline_markup():
    page = (
        '<script>var end = "</p>";</script><style>p > a {}</style><article><!-- <p>hidden</p> -->'
        '<P title="a > b">  Fish\n&amp;\tchips&nbsp;&lt;b&gt; un<b>break</b>able, 1 < 2 <a href=/x/>caf&#233;</a> </P>'
        "<p> </p>one<br>two &amp;amp;</article><script>never closed <p>text"
    )
    assert (
        main_text(page, TokenWeights())
        == "Fish & chips <b> unbreakable, 1 < 2 café\none\ntwo &amp;"
    )


@pytest.mark.parametrize(
    "piece",
    [
        "<",
        "<a ",
        '<a b="',
        "<!--",
        "<script>",
        "<nav>",
        "<b>x</i>",
        "<p a=b ",
        "&#9",
        "<b><hr>",
        "<li><p><i>",
    ],
)
def test_malformed_markup_parses_in_linear_time(piece):
    start_time = time.process_time()
    main_text(piece * 50_000, TokenWeights())
    assert time.process_time() - start_time < 5


def test_oversized_character_reference_becomes_replacement_character():
    assert main_text("<p>a &#" + "9" * 5_000 + "; b", TokenWeights()) == "a \ufffd b"


def test_learned_weights_are_positive_only_for_word_tokens(learned):
    assert len(learned.counts) > 10
    assert all(
        (learned.of(kind) > 0) == (kind[1] in (WORDS, LINK_WORDS))
        for kind in learned.counts
    )


def test_learns_list_based_layout_from_labelled_pages(spark):
    def make_labelled_page(seed):
        lines = [
            make_text(seed, 20),
            *(make_text(100 * seed + n, 3) for n in range(12)),
        ]
        items = "".join(f"<dd>{line}</dd>" for line in lines)
        return (
            f"<div>{MENU}</div><div><dl>{items}</dl></div><div>All rights</div>",
            "\n".join(lines),
        )

    labelled_df = create_df(
        spark,
        [*map(make_labelled_page, range(1, 30)), (None, "x"), ("<p>x", None)],
        "html string, wanted string",
    )
    unseen_page, expected = make_labelled_page(99)
    assert main_text(unseen_page, TokenWeights()) != expected
    assert (
        main_text(
            unseen_page,
            learn_token_weights(labelled_df, label_column="wanted", max_pages=25),
        )
        == expected
    )


def test_extracts_sample_articles_with_and_without_semantic_tags(
    spark, medium_dir, learned
):
    expected, match_count = [], 0
    for page_id, url, page in collect_rows(
        spark.read.parquet(f"{medium_dir}/pages.parquet")
    ):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
        match_count += main_text(
            re.sub(r"<(/?)(article|nav|footer)>", r"<\1div>", page), learned
        ).count(text)
    assert_rows_equal(queries.main_texts(spark, medium_dir), expected)
    assert match_count >= 0.95 * len(expected)


def test_extraction_handles_edge_cases(spark):
    long_text = make_text(1, 100_000)
    cases = [(None, ""), ("", ""), (f"<nav>{MENU}</nav>", ""), (MENU, "")]
    cases += [("bare", "bare"), ("bare", "bare"), (f"<p>{long_text}", long_text)]
    pages_df = with_colliding_columns(
        create_df(
            spark, [(page, "own text") for page, _ in cases], "html string, text string"
        )
    )
    result_df = extract_main_text(pages_df, learn_token_weights(pages_df))
    assert_rows_equal(result_df.select("html", "text"), cases)
    assert_colliding_columns_preserved(result_df)
    assert extract_main_text(
        pages_df.limit(0), learn_token_weights(pages_df.limit(0))
    ).isEmpty()
