"""Extract the main text of web pages with a graphical model over their DOM trees.

Each node has one of three states: *main* (article content), *side* (boilerplate) or *frame* (a
container of both). A node's markup and text score each state, and parent-child potentials link it
to its neighbours, so a one-word paragraph is kept with its article and a long comment is dropped
with its thread. A text block is kept if its marginal probability of being main text exceeds 0.5.

Each input row produces one output row, even if its id or URL is null or duplicated. Null or empty
HTML, or a page with no main text, produces an empty string. Pages are parsed in full regardless of
length, depth or malformed nesting, and an empty table returns an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.llm.dom import MAIN_HINT, ROOT, SIDE_HINT, TEXT, Node, parse_pages
from tallybook.llm.rows import struct_array, make_text_udf, clean_text
from tallybook.llm.tree_model import ForestFeatures, Forest, TreeModel

SIDE, MAIN, FRAME = range(3)

# Tag groups used as model features. Tags in one entry are equivalent; unlisted tags count as div.
_TAG_GROUPS = [
    "div section",
    ROOT,
    TEXT,
    "p pre blockquote figure figcaption",
    "h1",
    "h2 h3 h4 h5 h6",
    "ul ol dl li dt dd",
    "table thead tbody tfoot tr td th caption",
    "article",
    "main",
    "header",
    "form",
    "nav aside footer dialog menu",
]
_TAG_TO_GROUP = {
    tag: group for group, tags in enumerate(_TAG_GROUPS) for tag in tags.split()
}
_SLOTS, _SLOT_SIZE = 13, 128


def train_extractor(
    labelled_df: DataFrame,
    max_pages: int = 1000,
    max_page_chars: int = 200_000,
    steps: int = 80,
    regularisation: float = 0.3,
) -> TreeModel:
    """Train the model on ``html`` whose main-text elements are labelled ``data-main="yes"``.

    ``data-main="no"`` excludes a nested element. Training runs on the driver, using a sample of at
    most ``max_pages`` pages of at most ``max_page_chars`` characters each.
    """
    eligible_df = labelled_df.select("html").filter(
        F.length("html").between(1, max_page_chars)
    )
    pages = [
        row.html for row in eligible_df.orderBy(F.xxhash64("html")).take(max_pages)
    ]
    if not pages:
        raise ValueError("there is no labelled page to learn from")
    nodes = _nodes_to_arrays(parse_pages(pages))
    features = _extract_features(nodes)
    is_frame = (features.forest.subtree_sums(nodes.is_labelled_main) > 0) | (
        nodes.depth == 0
    )
    labels = np.select([nodes.is_labelled_main, is_frame], [MAIN, FRAME], SIDE)
    initial_model = TreeModel(np.zeros((_SLOTS * _SLOT_SIZE, 3)), np.zeros((2, 3, 3)))
    return initial_model.fitted(features, labels, steps, regularisation)


def extract_main_text(pages_df: DataFrame, model: TreeModel) -> DataFrame:
    """Extract the main text from each page's ``html``.

    Returns ``page_id``, ``url``, the main ``text``, and all ``blocks`` with their marginal
    probabilities. Character references are decoded, whitespace within a block is collapsed, and the
    main blocks are joined in page order with a single space.
    """

    def score_blocks(html: pa.Array) -> pa.Array:
        nodes = _nodes_to_arrays(parse_pages(html.to_pylist()))
        marginals, _ = model.marginals(_extract_features(nodes))
        leaves = np.flatnonzero(nodes.tag == _TAG_TO_GROUP[TEXT])
        blocks = struct_array(
            text=pa.array(nodes.text).take(leaves), main=marginals[leaves, MAIN]
        )
        offsets = np.append(
            np.searchsorted(leaves, np.flatnonzero(nodes.depth == 0)), len(leaves)
        )
        return pa.ListArray.from_arrays(offsets, blocks)

    blocks_udf = make_text_udf(
        "array<struct<text: string, main: double>>", lambda: score_blocks
    )
    main_texts = F.filter("blocks", lambda block: block["main"] > 0.5)["text"]
    return pages_df.select(
        "page_id", "url", blocks_udf(clean_text("html")).alias("blocks")
    ).select("page_id", "url", F.array_join(main_texts, " ").alias("text"), "blocks")


def _nodes_to_arrays(nodes: list[Node]) -> Node:
    """Convert nodes to one array per field, encoding each tag as its group index."""
    parent, depth, tags, hints, is_main, text, link_chars = zip(*nodes)
    groups = [_TAG_TO_GROUP.get(tag, 0) for tag in tags]
    return Node(
        *map(np.array, (parent, depth, groups, hints, is_main)),
        text,
        np.array(link_chars),
    )


def _extract_features(nodes: Node) -> ForestFeatures:
    forest = Forest.of(nodes.parent, nodes.depth)
    roots = np.flatnonzero(nodes.depth == 0)
    page_idx = np.cumsum(nodes.depth == 0) - 1
    is_text = nodes.tag == _TAG_TO_GROUP[TEXT]
    node_chars = np.array([len(text) for text in nodes.text])
    chars = forest.subtree_sums(node_chars)
    link_chars = forest.subtree_sums(nodes.link_chars)

    def is_tag(*tags: str) -> np.ndarray:
        return np.isin(nodes.tag, [_TAG_TO_GROUP[tag] for tag in tags])

    def encode_position(score: np.ndarray) -> np.ndarray:
        """Encode each node's position relative to the first top-scoring node of its page."""
        best = np.lexsort((-score, page_idx))[roots][page_idx]
        is_best = np.arange(len(page_idx)) == best
        conditions = [
            score[best] <= 0,
            is_best,
            forest.inherited(is_best),
            forest.subtree_sums(is_best) > 0,
            (nodes.parent == nodes.parent[best]) & (np.arange(len(page_idx)) < best),
            nodes.parent == nodes.parent[best],
            np.arange(len(page_idx)) < best,
        ]
        return np.select(conditions, range(len(conditions)), len(conditions))

    # Reference nodes: the elements with the most non-link text in paragraphs and in any blocks, the
    # headline, and the element marked up as the article. Marked boilerplate is down-weighted.
    weight = np.where(
        forest.inherited(is_tag("nav") | (nodes.hints == SIDE_HINT)), 0.001, 1
    )
    plain_chars = (node_chars - nodes.link_chars) * weight
    grandparent = nodes.parent[nodes.parent]
    container = np.where(
        is_tag("p", "h1", "h2")[nodes.parent], grandparent, nodes.parent
    )
    is_headline = is_tag("h1") & (weight == 1) & (chars > link_chars)
    markup_score = 4 * is_tag("article") + is_tag("main") + (nodes.hints == MAIN_HINT)
    has_headline = forest.subtree_sums(is_headline) > 0
    prose_pos = encode_position(np.bincount(container, plain_chars, len(page_idx)))
    blocks_pos = encode_position(np.bincount(grandparent, plain_chars, len(page_idx)))
    headline_pos = encode_position(
        np.bincount(nodes.parent, is_headline * chars, len(page_idx))
    )
    article_pos = encode_position(
        markup_score * (weight == 1) * (1 + has_headline) * np.log1p(chars)
    )

    link_density_bin = np.ceil(4 * link_chars / np.maximum(chars, 1)).astype(int)
    page_share_bin = (
        8 * (chars - link_chars) // np.maximum((chars - link_chars)[roots][page_idx], 1)
    )
    size_bin = np.minimum(np.log2(1 + chars).astype(int), 12)
    slots = [
        nodes.tag * 4 + nodes.hints,
        nodes.tag * 8 + prose_pos,
        nodes.tag * 8 + headline_pos,
        nodes.tag * 8 + article_pos,
        nodes.tag * 8 + blocks_pos,
        nodes.tag * 8 + np.minimum(forest.subtree_sums(is_text), 4),
        nodes.tag * 5 + link_density_bin,
        nodes.tag * 2 + has_headline,
        is_text * 64 + nodes.hints * 2 + has_headline,
        is_text * 64 + nodes.hints * 8 + prose_pos,
        is_text * 64 + headline_pos * 8 + prose_pos,
        is_text * 64 + page_share_bin,
        is_text * 64 + size_bin,
    ]
    features = np.array(slots) + _SLOT_SIZE * np.arange(_SLOTS)[:, None]
    return ForestFeatures(forest, features, is_text.astype(int))
