"""Synthetic labelled pages for bootstrapping a model until you have your own training data.

Pages contain filler text in common site layouts, with semantic tags, descriptive class names, or
neither. The model uses structure and text length as features, so the actual words don't matter.
"""

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallybook.llm.dom import LABEL_ATTRIBUTE

# Maps each page section to its semantic tag and common CSS class names.
_PAGE_SECTIONS = {
    "header": ("header", "header site-header masthead topbar"),
    "menu": ("nav", "nav menu main-menu breadcrumbs pagination"),
    "notice": ("div", "notice cookie-banner consent alert"),
    "advert": ("div", "ad advert promo sponsored sponsored-content"),
    "sidebar": ("aside", "sidebar side widget"),
    "links": ("aside", "related share post-tags"),
    "form": ("form", "newsletter search login"),
    "comments": ("section", "comments replies post-comments"),
    "comment": ("article", "comment reply comment-body item"),
    "footer": ("footer", "footer site-footer legal entry-footer"),
    "column": ("main", "main content column"),
    "article": ("article", "article post entry story content"),
    "title": ("header", "title entry-header"),
    "body": ("section", "entry-content article-body text part"),
    "page": ("div", "page wrapper container with-sidebar"),
}


def generate_starter_pages(
    spark: SparkSession, pages: int = 800, seed: int = 0
) -> DataFrame:
    """Generate labelled ``html`` for :func:`tallybook.llm.main_text.train_extractor`."""
    rng = Random(seed)
    return spark.createDataFrame(
        pa.table({"html": [_PageGenerator(rng).page() for _ in range(pages)]})
    )


class _PageGenerator:
    """Generates one HTML page in a randomly chosen markup style."""

    def __init__(self, rng: Random) -> None:
        self._random = rng
        self._uses_tags = rng.random() < 0.4
        self._uses_names = rng.random() < 0.55
        plain_templates = ["<div>{}</div>", "{}<br><br>"] * (not self._uses_tags)
        self._paragraph = rng.choice(["<p>{}</p>"] * 5 + plain_templates).format

    def page(self) -> str:
        if self._random.random() < 0.06:
            return self._flat_page()
        article = self._article() if self._random.random() < 0.95 else ""
        column = (
            self._some("menu advert", 0.2)
            + article
            + self._some("links comments form", 0.35)
        )
        middle = [self._maybe_in("column", column), self._some("sidebar", 0.6)]
        self._random.shuffle(middle)
        top = (
            self._some("notice", 0.3)
            + self._some("header menu", 0.7)
            + self._some("advert", 0.4)
        )
        bottom = (
            self._some("advert", 0.2)
            + self._some("footer", 0.8)
            + self._some("notice", 0.2)
        )
        rows = [[top], middle, [bottom or self._words(1, 12)]]
        if not self._uses_tags and self._random.random() < 0.25:
            rows = [
                ["<table>"],
                *(["<tr>", *(f"<td>{cell}" for cell in row)] for row in rows),
            ]
        return f"<html><body>{self._maybe_in('page', ''.join(map(''.join, rows)))}</body></html>"

    def _flat_page(self) -> str:
        """Generate a page whose article has no wrapper element."""
        passages = "".join(self._passage() for _ in range(self._random.randint(1, 8)))
        parts = [self._some("menu", 0.7), f"<h1>{self._words(2, 12)}</h1>", passages]
        return (
            f'<body {LABEL_ATTRIBUTE}="yes">{"".join(parts)}{self._some("footer", 0.7)}'
        )

    def _article(self) -> str:
        rng = self._random
        title_tag = rng.choice(["h1"] * 6 + ["h2", ""])
        title = (
            title_tag
            and f'<{title_tag} {LABEL_ATTRIBUTE}="yes">{self._words(2, 12)}</{title_tag}>'
        )
        sections = [
            "".join(self._passage() for _ in range(rng.choice([1, 1, 2, 3, 5, 9])))
            for _ in range(rng.choice([1, 1, 1, 2, 3]))
        ]
        wrap_sections = rng.random() < 0.3
        body = "".join(
            self._part("body", text) if wrap_sections else text for text in sections
        )
        body += self._some("links footer comments", 0.1)
        if rng.random() < 0.1:
            return title + self._part("article", body, "yes")
        return self._part(
            "article", (title and self._maybe_in("title", title, 0.2)) + body, "yes"
        )

    def _passage(self) -> str:
        words = self._words
        item_range = range(self._random.randint(2, 4))
        extras = [
            f"<h2>{words(1, 8)}</h2>",
            f"<ul>{''.join(f'<li>{words(1, 20)}</li>' for _ in item_range)}</ul>",
            f"<table>{''.join(f'<tr><td>{words(1, 4)}<td>{words(1, 9)}' for _ in item_range)}</table>",
            f"<blockquote><p>{words(3, 60)}</p></blockquote>",
            f"<p>{words(1, 20)} {self._link()} {words(1, 20)}</p>",
            f"<div>{words(15, 150)}</div>",
            words(1, 100),
        ]
        extra = self._random.choice(extras) if self._random.random() < 0.4 else ""
        inline_sections = "advert notice links form" if self._uses_names else "links"
        inline_sections += " sidebar form" * self._uses_tags
        return (
            self._paragraph(words(1, 250)) + extra + self._some(inline_sections, 0.04)
        )

    def _side(self, section: str) -> str:
        words = self._words
        item_range = range(self._random.randint(1, 4))
        links = self._random.choice(
            [
                f"<ul>{''.join(f'<li>{self._link()}</li>' for _ in [0, *item_range])}</ul>",
                " | ".join(self._link() for _ in [0, *item_range]),
            ]
        )
        snippet = self._random.choice(["{}", "<p>{}</p>"]).format(words(3, 60))
        heading = self._random.choice(["", f"<h3>{words(1, 3)}</h3>"])
        if section == "comments":
            format_author = self._random.choice(
                ["<b>{}</b>", "<h4>{}</h4>", '<a href="/">{}</a>']
            ).format
            reply_link = self._random.choice(["", self._link()])
            comments = (
                format_author(words(1, 3)) + self._paragraph(words(3, 150)) + reply_link
                for _ in item_range
            )
            return heading + "".join(
                self._maybe_in("comment", text, 0.8) for text in comments
            )
        variants = {
            "header": [
                links,
                f"<h1>{self._link()}</h1>{links}",
                f"<h1>{words(1, 2)}</h1>",
                snippet,
            ],
            "menu": [links],
            "links": [heading + links],
            "sidebar": [
                heading + links,
                heading + snippet + links,
                f"<p>{words(10, 120)}</p>",
            ],
            "footer": [snippet, links + snippet],
            "form": [f"{heading}{snippet}<input><button>{words(1, 2)}</button>"],
        }
        return self._random.choice(
            variants.get(section, [snippet, snippet + self._link()])
        )

    def _some(self, sections: str, probability: float) -> str:
        sampled = [
            section
            for section in sections.split()
            if self._random.random() < probability
        ]
        return "".join(
            self._part(section, self._side(section), "no") for section in sampled
        )

    def _maybe_in(self, section: str, content: str, probability: float = 0.5) -> str:
        return (
            self._part(section, content)
            if self._random.random() < probability
            else content
        )

    def _part(self, section: str, content: str, label: str = "") -> str:
        tag, class_names = _PAGE_SECTIONS[section]
        tag = tag if self._uses_tags or section == "form" else "div"
        has_class = self._uses_names and (
            tag in ("div", "section") or self._random.random() < 0.4
        )
        attributes = f' class="{self._random.choice(class_names.split())}"' * has_class
        attributes += f' {LABEL_ATTRIBUTE}="{label}"' * bool(label)
        return f"<{tag}{attributes}>{content}</{tag}>"

    def _link(self) -> str:
        return f'<a href="/">{self._words(1, 6)}</a>'

    def _words(self, min_words: int, max_words: int) -> str:
        count = round(min_words * (max_words / min_words) ** self._random.random())
        return ("filler " * count)[: 7 * count - self._random.randint(1, 5)]
