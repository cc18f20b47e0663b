"""Tests for main text extraction from HTML. All pages here are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from placefeed.llm.main_text import (
    find_max_subarray,
    extract_main_text,
    fit_weights,
    label_by_markup,
)
from placefeed.llm.page_tokens import WORD, Layout
from placefeed.llm.queries import page_texts, read_table
from tests.comparing import assert_rows
from tests.llm.corpus import (
    create_df,
    preserves_colliding_columns,
    prose,
    add_colliding_columns,
)

ONE = prose(40, 1)
TWO = prose(25, 2)
CHAT = prose(150, 3)
MENU_HTML = "<ul>" + '<li><a href="/x">Section name</a>' * 8 + "</ul>"
ARTICLE_HTML = f"<h1>Title</h1><p>{ONE}</p><p>{TWO}</p><p>End.</p>"
ARTICLE_TEXT = f"Title\n\n{ONE}\n\n{TWO}\n\nEnd."
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><main><article>{ARTICLE_HTML}</article>
        <section id=comments><article><p>{CHAT}</p></article></section></main><footer>{TWO}""",
    "named": f"""<body class="has-sidebar"><div id="header">Site</div><div class="cookie-notice">
        {TWO}</div><div class="post tag-ads">{ARTICLE_HTML}</div><div class="sidebar"><p>{CHAT}</div>""",
    "nameless": f"""<div class=a>{MENU_HTML}</div><div class=b>{ARTICLE_HTML}</div><div class=c><div class=d>
        <b>reader</b><p>{CHAT}</p></div></div><div class=e>All rights reserved</div>""",
    "site name as headline": f"""<div><div><h1>The site</h1></div>{MENU_HTML}<div>
        {ARTICLE_HTML.replace("h1", "h2")}</div><div class=e><p>All rights reserved</div></div>""",
    "line breaks": f"{MENU_HTML}<div><div>Title<br><br>{ONE}<br> <br>{TWO}<br/><br/>End.</div></div>",
    "links at the end": f"<div>{ARTICLE_HTML.replace('End', '<a href=/>End</a>')}{MENU_HTML}</div>",
    "flat": f"<body>{MENU_HTML}{ARTICLE_HTML}{MENU_HTML}</body>",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td>All rights reserved</table>",
    "wrapped in a form": f"<form><div class=menu>{MENU_HTML}</div><div>{ARTICLE_HTML}</div></form>",
    "unclosed menu": f"<nav>{MENU_HTML}<article>{ARTICLE_HTML}</article>",
    "teasers": f"<article><p>Teaser text</p></article><div>{ARTICLE_HTML}</div>",
    "interrupted": f"""<article><header><h1>Title</h1></header><p>{ONE}<aside>{MENU_HTML * 9}</aside>
        <p class="ad">{CHAT}<p>{TWO}<button>Share</button><form>Sign up</form><p hidden>x</p>
        <p>End.<div class="commentList"><p>{CHAT}</div></article>""",
}


def extract_texts(spark, weights, pages):
    pages_df = add_colliding_columns(
        create_df(spark, "html string, text int", [(page, 0) for page in pages])
    )
    rows = extract_main_text(pages_df, weights).collect()
    assert preserves_colliding_columns(rows)
    return [row.text for row in rows]


@pytest.fixture(scope="module")
def weights(spark, data_dir):
    return fit_weights(label_by_markup(read_table(spark, data_dir, "pages")))


def test_extracts_article_text_from_pages(spark, data_dir):
    expected = []
    for page in read_table(spark, data_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page.page_id, page.url, text, len(text)))
    assert_rows(page_texts(spark, data_dir), expected)


def test_words_score_positive_and_tags_negative(weights):
    assert all(
        weight and (weight > 0) == (kind == WORD)
        for (kind, *_), weight in weights.items()
    )


def test_generalizes_to_unseen_layouts(spark, weights):
    actual = dict(zip(LAYOUTS, extract_texts(spark, weights, LAYOUTS.values())))
    assert actual == dict.fromkeys(LAYOUTS, ARTICLE_TEXT)


def test_training_labels_determine_extracted_text(spark):
    page = f"<body><div>{ONE}</div><hr><hr><p>{TWO}</p></body>"
    for expected in (ONE, TWO):
        rows = [(page, expected), (None, None)] * 99
        labelled_df = create_df(spark, "html string, main_text string", rows)
        assert extract_texts(spark, fit_weights(labelled_df), [page]) == [expected]


def test_handles_edge_case_pages(spark, weights):
    cases = {
        None: "",
        "": "",
        "just  text": "just text",
        "<nav>menu</nav><article></article><footer>end</footer>": "",
        "<P>a&amp;b &lt;i&gt; &#x1F600;&nbsp;\n c<br>d<B>e</B> 1 < 2": "a&b <i> 😀 c de 1 < 2",
        '<p title="a > b">x<!-- <p>no --><script>"</p>"</script>y<style>p{': "xy",
        "<p>x &#" + "9" * 5000 + ";": "x \ufffd",
        f"<article><p>{ONE}<table>{'<tr><td><td>' * 9}1</table>": f"{ONE}\n\n1",
        "<div>" * 20_000 + "deep": "deep",
        "<article>" + f"<p>{ONE}" * 5000: "\n\n".join([ONE] * 5000),
    }
    assert extract_texts(spark, weights, [*cases, *cases]) == [*cases.values()] * 2


def test_empty_training_set_falls_back_to_prior_weights(spark):
    empty_df = create_df(spark, "html string", [])
    prior_weights = fit_weights(label_by_markup(empty_df))
    assert extract_main_text(empty_df, prior_weights).collect() == []
    assert (
        extract_texts(spark, prior_weights, [LAYOUTS["semantic"], LAYOUTS["nameless"]])
        == [ARTICLE_TEXT] * 2
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_max_subarray_matches_brute_force(scores):
    sums = [
        sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end + 1)
    ]
    assert sum(scores[find_max_subarray(scores)]) == max(sums)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(re.findall("<[^>]*>", "".join(LAYOUTS.values())) + [*'<>="x '])
    )
)
def test_parses_arbitrary_malformed_html(fragments):
    layout = Layout("".join(fragments))
    assert all(token.block < len(layout.blocks) for token in layout.tokens())
