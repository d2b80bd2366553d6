"""Tests for main-text extraction. All pages are synthetic."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tallybook.llm import queries
from tallybook.llm.dom import parse_pages
from tallybook.llm.main_text import extract_main_text, train_extractor
from tallybook.llm.starter_pages import generate_starter_pages
from tallybook.llm.tree_model import ForestFeatures, Forest, TreeModel
from tests.llm.corpus import generate_text, table
from tests.support import multiset, values

MENU_HTML = "<ul><li><a href=/>Home</a><li><a href=/a>World news</a><li><a href=/b>Sport</a></ul>"
FIRST = generate_text(1, 70)
SECOND = generate_text(2, 40)
ASIDE = generate_text(3, 30)
STORY_HTML = (
    f"<h1>Fish &amp; chips</h1><p>{FIRST}<p>No.</p><h2>More</h2><p>{SECOND}</p>"
)
STORY_TEXT = f"Fish & chips {FIRST} No. More {SECOND}"
LAYOUTS = [
    f"""<header><h1>The Site</h1>{MENU_HTML}</header><div class="cookie-notice">{ASIDE}</div>
    <main><article>{STORY_HTML}<div class="ad-slot">{ASIDE}</div><footer>{MENU_HTML}</footer></article>
    <section id="comments"><article><p>{generate_text(4, 400)}</p></article></section></main>
    <aside><p>{ASIDE}</p></aside><form><label>Your mail</label><input></form>
    <footer>(c)</footer>""",
    f"""<div id="top">{MENU_HTML}</div><div class="wrap"><div class="postBody">{STORY_HTML}</div>
    <div class="comment-list"><div><p>{ASIDE}</p></div><div><p>{generate_text(5, 200)}</p></div></div>
    <div id="sidebar"><h3>About</h3><p>{ASIDE}</p></div></div><div id="foot">{generate_text(6, 9)}</div>""",
    f"<div>{MENU_HTML}</div><div>{generate_text(7, 8)}</div><div>{STORY_HTML}</div><div>{MENU_HTML}{generate_text(8, 9)}</div>",
    f"<table><tr><td>{MENU_HTML}<td>{STORY_HTML}<tr><td colspan=2>{generate_text(9, 8)}</table>",
    f"<body class='has-sidebar'><nav>{MENU_HTML}</nav><main>{STORY_HTML}</main><footer>{ASIDE}</footer>",
    f"<title>Tab</title><nav>{MENU_HTML}</nav>{STORY_HTML}<footer>{ASIDE}</footer>",
]


def make_pages_df(spark, rows):
    return table(
        spark, {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}, rows
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(generate_starter_pages(spark))


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(6)
    parent = np.array([0, 0, 1, 1, 0, 5, 5])
    depth = np.array([0, 1, 2, 2, 1, 0, 1])
    features = rng.integers(5, size=(2, 7))
    edge_types = rng.integers(2, size=7)
    model = TreeModel(rng.normal(size=(5, 3)), rng.normal(size=(2, 3, 3)))

    expected = np.zeros((7, 3))
    for states in map(np.array, product(range(3), repeat=7)):
        edge_scores = model.edge_weights[edge_types, states[parent], states][depth > 0]
        expected[range(7), states] += np.exp(
            model.node_weights[features, states].sum() + edge_scores.sum()
        )
    actual, _ = model.marginals(
        ForestFeatures(Forest.of(parent, depth), features, edge_types)
    )
    assert actual == pytest.approx(expected / expected.sum(axis=1, keepdims=True))


def test_blocks_contain_only_visible_text():
    html = (
        """<script>var a = "</p><p>no";</script><!-- no -->
        <p>a<b>b</b>\n\t c<br>&lt;d&#62;&nbsp;e
        <span hidden>no</span>f<p>g</div><![odd]><select><option>no</select><li>h &#"""
        + "9" * 5000
    )
    assert [node.text for node in parse_pages([html]) if node.text] == [
        "ab c <d> e f",
        "g",
        "h \ufffd",
    ]


@pytest.mark.parametrize("unfinished", ["<a ", "<!--", "</x", "<a b='", "<?"])
def test_drops_long_unterminated_markup(unfinished):
    nodes = parse_pages([f"R&D{unfinished * 100_000}", "R&D"])
    assert [node.text for node in nodes if node.text] == ["R&D", "R&D"]


def test_extracts_main_text_from_handwritten_layouts(spark, model):
    extracted_df = extract_main_text(
        make_pages_df(spark, [(n, "u", html) for n, html in enumerate(LAYOUTS)]), model
    )
    assert values(extracted_df, "page_id", "text") == [
        (n, STORY_TEXT) for n in range(len(LAYOUTS))
    ]


def test_block_accuracy_on_held_out_pages(spark, model):
    held_out = values(generate_starter_pages(spark, pages=200, seed=1), "html")
    rows = [
        (n, None, html.replace("data-main", "data-x"))
        for n, html in enumerate(held_out)
    ]
    actual = values(
        extract_main_text(make_pages_df(spark, rows), model), "page_id", "blocks"
    )
    is_main = [node.is_labelled_main for node in parse_pages(held_out) if node.text]
    assert (
        np.mean(
            np.equal([b.main > 0.5 for _, blocks in actual for b in blocks], is_main)
        )
        > 0.98
    )


def test_query_returns_article_text_for_each_page(spark, medium_data):
    def get_article_text(html):
        article_html = html[html.index("<article>") : html.index("</article>")]
        return " ".join(node.text for node in parse_pages([article_html]) if node.text)

    pages = values(queries.table(spark, medium_data, "pages"))
    assert values(queries.page_main_text(spark, medium_data)) == [
        (page_id, url, get_article_text(html), len(get_article_text(html)))
        for page_id, url, html in pages
    ]


def test_handles_edge_case_rows(spark, model):
    cases = [
        (1, None, ""),
        (2, "", ""),
        (3, f"<nav>{MENU_HTML}<a hre", ""),
        *[(None, LAYOUTS[0], STORY_TEXT)] * 2,
        (4, f"<article>{f'<p>{FIRST}' * 3000}", " ".join([FIRST] * 3000)),
        (5, "<div>" * 3000 + f"<article>{STORY_HTML}", STORY_TEXT),
    ]
    extracted_df = extract_main_text(
        make_pages_df(spark, [(n, None, html) for n, html, _ in cases]), model
    )
    assert multiset(values(extracted_df, "page_id", "text")) == multiset(
        (n, text) for n, _, text in cases
    )
    assert extract_main_text(make_pages_df(spark, []), model).collect() == []
    with pytest.raises(ValueError, match="no labelled page"):
        train_extractor(make_pages_df(spark, [(1, None, None)]))
