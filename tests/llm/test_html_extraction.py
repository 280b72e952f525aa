"""Tests for main text extraction. All pages, URLs and user comments are synthetic."""

import re
from html import unescape

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.building import make_dataframe
from tests.comparing import assert_rows, rows
from tests.llm.corpus import read_column_as_dict, generate_text, add_conflicting_columns
from tickloom.llm import html_tokens, queries
from tickloom.llm.html_extraction import (
    find_max_subarray,
    extract_main_text,
    fit_weights,
    label_by_markup,
)
from tickloom.schemas import STRING, nullable_fields

PAGE_SCHEMA = nullable_fields(html=STRING, main_text=STRING)

FIRST = generate_text(1, 40)
SECOND = generate_text(2, 30)
ASIDE = generate_text(3, 60)
MENU = (
    "<ul>"
    + "".join(
        f"<li><a href='/{word}'>{word}</a></li>" for word in ("Home", "News", "About")
    )
    + "</ul>"
)
BODY = f"<h1>Fish &amp; chips</h1><p>{FIRST}\n  <b>bo</b>ld <a href='/x'>link</a>.</p><p>{SECOND}<br>The end.</p>"
MAIN_TEXT = f"Fish & chips\n{FIRST} bold link.\n{SECOND}\nThe end."
HEAD = "<head><title>Site</title><style>p {}</style><script>if (a < b) write('</p><p>no');</script></head>"

LAYOUTS = [
    f"<html>{HEAD}<body><nav>{MENU}</nav><div>{ASIDE}</div><article>{BODY}</article><p>{ASIDE}</p></body></html>",
    f"{HEAD}<header>{ASIDE}</header><div id=story>{BODY}</div><div class='right sidebar'>{ASIDE}</div><footer>{ASIDE}",
    f"<body class=sidebar-left><div class=cookie-notice>{ASIDE}</div><main>{BODY}</main><form>{ASIDE}</form>",
    f"<article>{BODY}<section id=comments><article><p>{ASIDE}</p></article></section></article>",
    f"<article>{BODY.replace('</p>', f'</p><div class=ad><p>{ASIDE}</p></div><!-- <p>no</p> -->', 1)}</article>",
    f"<ARTICLE title='a > b'><header>{BODY.replace('</h1>', '</h1></header>')}<p hidden>{ASIDE}<aside>{ASIDE}",
    f"<div><div>{MENU}</div></div><div><div>{BODY}</div></div><div><div>{MENU}</div><div>Imprint</div></div>",
    f"<body><form id=page><nav>{MENU}</nav><div>{BODY}</div><footer>Imprint</footer></form>",
    f"<div class=content-sidebar-wrap><article class='post comments-open'>{BODY}</article><aside>Imprint</aside></div>",
    f"<nav>{MENU}<article>{BODY}</article>",
    f"<header><h1>Site</h1></header><div>{BODY}</div><div class=commentList>{3 * ASIDE}</div><p id=sideBar>{ASIDE}",
    f"<div><div>{BODY}</div></div><div>{MENU}</div><div><article><p>Read this next</p></article></div>",
]
EDGE_CASE_PAGES = {
    None: "",
    "": "",
    f"<nav>{MENU}</nav><script>never closed": "",
    "1 < 2 &lt;p&gt; &#65;&#x42;&nbsp;&unknown; <": "1 < 2 <p> AB &unknown; <",
    f"</div></p>kept &#{5000 * '9'};<a href=\"cut off": "kept \N{REPLACEMENT CHARACTER}",
    50_000 * "<div>" + "deep": "deep",
    "<article>" + 30_000 * "<p>word": "\n".join(30_000 * ["word"]),
}


@pytest.fixture(scope="module", params=["priors", "sample"])
def weights(request, spark, sample_dir):
    pages = queries.read_table(spark, sample_dir, "pages")
    return fit_weights(
        label_by_markup(pages if request.param == "sample" else pages.limit(0))
    )


def extract_article_text(html: str) -> str:
    blocks = re.split(
        "<[^>]*>", html.partition("<article>")[2].partition("</article>")[0]
    )
    return "\n".join(
        " ".join(unescape(block).split()) for block in blocks if block.strip()
    )


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    texts = {
        page_id: extract_article_text(html)
        for page_id, html in read_column_as_dict(sample_dir, "pages", "html").items()
    }
    expected = [(page_id, text, len(text)) for page_id, text in texts.items()]
    assert_rows(
        rows(queries.main_texts(spark, sample_dir), "page_id", "text", "n_chars"),
        expected,
    )


def test_training_on_short_articles_preserves_short_leading_and_trailing_blocks(spark):
    short_page = f"<article><div><h1>Title</h1><p>{FIRST}</p></div><div id=comments>{ASIDE}</div></article><p>{ASIDE}"
    fitted_weights = fit_weights(
        label_by_markup(make_dataframe(spark, PAGE_SCHEMA, 200 * [(short_page, None)]))
    )
    page = f"<article><h1>Title</h1><div><p>{FIRST}</p></div><div class=ad>{ASIDE}</div><p>End</p></article>"
    assert rows(
        extract_main_text(
            make_dataframe(spark, PAGE_SCHEMA, [(page, None)]), fitted_weights
        ),
        "text",
    ) == [(f"Title\n{FIRST}\nEnd",)]


def test_fitted_weights_extract_held_out_articles_without_semantic_markup(
    spark, sample_dir
):
    def strip_semantic_markup(html: str) -> str:
        return re.sub("<(/?)(article|nav|footer|div)[^>]*>", r"<\1div>", html)

    pages = list(read_column_as_dict(sample_dir, "pages", "html").values())
    fitted_weights = fit_weights(
        label_by_markup(
            make_dataframe(spark, PAGE_SCHEMA, [(html, None) for html in pages[::2]])
        )
    )
    held_out_df = make_dataframe(
        spark,
        PAGE_SCHEMA,
        [
            (strip_semantic_markup(html), extract_article_text(html))
            for html in pages[1::2]
        ],
    )
    assert (
        extract_main_text(held_out_df, fitted_weights)
        .filter("text = main_text")
        .count()
        >= 0.9 * held_out_df.count()
    )


def test_extracts_article_across_layouts(spark, weights):
    actual = extract_main_text(
        make_dataframe(spark, PAGE_SCHEMA, [(html, None) for html in LAYOUTS]), weights
    )
    assert rows(actual, "text") == len(LAYOUTS) * [(MAIN_TEXT,)]


def test_handles_edge_case_pages_duplicate_rows_and_conflicting_columns(spark, weights):
    pages = add_conflicting_columns(
        make_dataframe(spark, PAGE_SCHEMA, 2 * list(EDGE_CASE_PAGES.items())), "text"
    )
    assert rows(extract_main_text(pages, weights), "text") == 2 * list(
        zip(EDGE_CASE_PAGES.values())
    )
    assert extract_main_text(pages.limit(0), weights).isEmpty()


def test_words_score_positive_and_tags_negative(weights):
    assert all(
        (weight > 0) == kind.endswith("words") for (_, kind), weight in weights.items()
    )


def test_training_on_labelled_pages_corrects_priors_for_new_layout(spark):
    def make_labelled_page(seed: int) -> tuple[str, str]:
        lines = [generate_text(100 * seed + i, 3) for i in range(12)]
        return MENU + "".join(
            f"<div><div>{line}</div></div>" for line in lines
        ) + MENU, "\n".join(lines)

    fitted_weights = fit_weights(
        make_dataframe(spark, PAGE_SCHEMA, map(make_labelled_page, range(40)))
    )
    held_out_df = make_dataframe(spark, PAGE_SCHEMA, [make_labelled_page(99)])
    assert (
        fitted_weights[html_tokens.UNMARKED, html_tokens.LAYOUT]
        > fitted_weights[html_tokens.UNMARKED, html_tokens.LINK]
    )
    assert (
        extract_main_text(held_out_df, fit_weights(held_out_df.limit(0)))
        .filter("text = main_text")
        .isEmpty()
    )
    assert (
        extract_main_text(held_out_df, fitted_weights)
        .filter("text = main_text")
        .count()
        == 1
    )


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_max_subarray_matches_brute_force(scores):
    sums = [
        sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end + 1)
    ]
    assert sum(scores[find_max_subarray(scores)]) == max(sums)


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"' &#;x",
                "<p",
                "</p>",
                "<li>",
                "<nav>",
                "<!--",
                "<script>",
                "<article>",
            ]
        )
    )
)
def test_tokenize_page_handles_arbitrary_input(fragments):
    assert all(token.zone for token in html_tokens.tokenize_page("".join(fragments)))
