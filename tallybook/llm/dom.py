"""Parse HTML pages into element trees whose leaves are blocks of visible text."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

ROOT, TEXT = "#root", "#text"
# In labelled pages, this attribute ("yes" or "no") marks whether an element is main content.
LABEL_ATTRIBUTE = "data-main"
MAIN_HINT, SIDE_HINT = 1, 2

# Elements that don't start or end a text block.
_INLINE_TAGS = set(
    """a abbr b bdi bdo big body cite code data del dfn em font head html i ins kbd label mark nobr
    picture q ruby s samp small span strike strong sub sup time tt u var""".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content browsers don't render as body text.
_NON_CONTENT_TAGS = set(
    """audio button canvas iframe noscript script select style svg template textarea title
    video""".split()
)
# For elements with optional end tags: maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in a class, id or role that suggest main content, ads or other boilerplate.
_CONTENT_KEYWORDS = set("article body content entry main post prose story text".split())
_AD_KEYWORDS = set(
    "ad ads adv advert adverts advertisement promo sponsor sponsored".split()
)
_BOILERPLATE_KEYWORDS = _AD_KEYWORDS | set(
    """alert aside banner breadcrumb breadcrumbs byline comment comments complementary consent
    contentinfo cookie cookies copyright crumbs dialog discussion foot footer gdpr header legal
    login masthead menu modal nav navbar navigation newsletter notice pager pagination popup
    recommended related replies reply search share sharing side sidebar signup social subscribe
    tags toolbar topbar trending widget""".split()
)
_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Node(NamedTuple):
    parent: int
    depth: int
    tag: str
    hints: int  # bitmask of MAIN_HINT and SIDE_HINT
    is_labelled_main: bool
    text: str = ""
    link_chars: int = 0


def parse_pages(pages: list[str]) -> list[Node]:
    """Parse pages into one ordered node list. Each page starts with a root that is its own parent."""
    nodes: list[Node] = []
    for page in pages:
        builder = _TreeBuilder(nodes)
        # Truncate character references: valid ones have at most seven digits, and huge ones raise.
        builder.feed(re.sub("&#0*([0-9]{1,8})[0-9]*", r"&#\1", page))
        builder.close()
    return nodes


class _TreeBuilder(HTMLParser):
    """Appends one page to ``nodes``, tolerating unclosed and unmatched tags as browsers do."""

    def __init__(self, nodes: list[Node]) -> None:
        HTMLParser.__init__(self)
        self._nodes = nodes
        self._open = [
            (ROOT, len(nodes))
        ]  # stack of (tag, node index); the index is None if hidden
        self._open_tags = Counter()
        self._parts = []
        self._link_chars = 0
        self._link_depth = 0
        nodes.append(Node(len(nodes), 0, ROOT, 0, False))

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        attributes = {name: value or "" for name, value in attrs}
        is_hidden = tag in _NON_CONTENT_TAGS or "hidden" in attributes
        is_hidden = (
            is_hidden
            or "style" in attributes
            and _HIDDEN_STYLE_PATTERN.search(attributes["style"])
        )
        attr_values = [
            attributes[name] for name in ("class", "id", "role") if name in attributes
        ]
        keywords = {
            word.lower()
            for value in attr_values
            for word in _WORD_PATTERN.findall(value)
        }
        if tag == "a" and "href" in attributes:
            self._link_depth = len(self._open)
        if tag == "body" and attributes.get(LABEL_ATTRIBUTE) == "yes":
            root_index = self._open[0][1]
            self._nodes[root_index] = self._nodes[root_index]._replace(
                is_labelled_main=True
            )
        if (
            tag in ("html", "body")
            or tag in _INLINE_TAGS
            and not (is_hidden or keywords & _AD_KEYWORDS)
        ):
            return
        if tag not in _INLINE_TAGS and tag not in _NON_CONTENT_TAGS:
            while self._open[-1][0] == "p" or self._open[-1][
                0
            ] in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_innermost()

        parent_index, node_index = self._open[-1][1], None
        if parent_index is not None and not is_hidden:
            self._end_block()
            hints = MAIN_HINT * bool(keywords & _CONTENT_KEYWORDS) | SIDE_HINT * bool(
                keywords & _BOILERPLATE_KEYWORDS
            )
            label = attributes.get(LABEL_ATTRIBUTE)
            is_main = (
                label == "yes" if label else self._nodes[parent_index].is_labelled_main
            )
            node_index = len(self._nodes)
            self._nodes.append(Node(parent_index, len(self._open), tag, hints, is_main))
        self._open.append((tag, node_index))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        if self._open_tags[tag]:
            while self._close_innermost() != tag:
                pass
        elif tag in ("p", "br"):
            self.handle_data(" ")

    def handle_data(self, data: str) -> None:
        if self._open[-1][1] is not None:
            self._parts.append(data)
            if self._link_depth:
                self._link_chars += len(data.strip())

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        # Feed a final tag to flush buffered text. HTMLParser.close() would also try to recover an
        # unterminated tag or comment, which takes quadratic time; browsers just drop it.
        self.feed("<br>")
        while self._open:
            self._close_innermost()

    def _close_innermost(self) -> str:
        if self._open[-1][1] is not None:
            self._end_block()
        tag, _ = self._open.pop()
        self._open_tags[tag] -= 1
        if len(self._open) < self._link_depth:
            self._link_depth = 0
        return tag

    def _end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            parent_index = self._open[-1][1]
            is_main = self._nodes[parent_index].is_labelled_main
            link_chars = min(self._link_chars, len(text))
            self._nodes.append(
                Node(parent_index, len(self._open), TEXT, 0, is_main, text, link_chars)
            )
        self._parts, self._link_chars = [], 0
