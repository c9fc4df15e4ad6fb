"""Training examples, either hand-labelled or derived from an unlabelled crawl."""

from __future__ import annotations

from functools import partial
from html import escape
from itertools import batched
from random import Random
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyhouse.llm.documents import (
    SampleLimits,
    collect_labelled_sample,
    coalesce_empty,
)
from tallyhouse.llm.extraction.blocks import Page
from tallyhouse.llm.extraction.features import (
    CONTENT,
    REGION_TAGS,
    REGION_WORDS,
    extract_block_features,
)

_SAMPLE_LIMITS = SampleLimits(rows=200, characters=4_000_000)
_BOILERPLATE_REGIONS = [region for region in REGION_WORDS if region != CONTENT]


class Example(NamedTuple):
    html: str
    main_text: str


def given_examples(
    pages: DataFrame, sample_limits: SampleLimits = _SAMPLE_LIMITS
) -> list[Example]:
    """Collect rows with non-null `html` and `main_text` as examples, up to `sample_limits`."""
    labelled_df = pages.selectExpr("html AS text", "main_text", "0 AS label").dropna()
    sampled_rows = collect_labelled_sample(labelled_df, sample_limits).to_pylist()
    return [Example(row["text"], row["main_text"]) for row in sampled_rows]


def self_labelled_examples(
    pages: DataFrame,
    html_column: str = "html",
    sample_limits: SampleLimits = _SAMPLE_LIMITS,
    layouts: int = 600,
) -> list[Example]:
    """Derive training examples from unlabelled pages, sampled up to `sample_limits`.

    Pages with an `article` tag are labelled from that tag. To avoid overfitting to the tag or to
    the sampled sites' templates, the sampled words are also used to generate `layouts` synthetic
    pages, with and without semantic markup, whose main text is known by construction.
    """
    html_df = pages.select(
        coalesce_empty(html_column).alias("text"), lit(0).alias("label")
    )
    examples, words = [], []
    for html in collect_labelled_sample(html_df, sample_limits)["text"].to_pylist():
        page = Page(html)
        words += (word for block in page.blocks for word in block.text.split())
        if article := _extract_tagged_article(page):
            examples.append(Example(html, article))
    rng = Random(0)
    return examples + [
        _SyntheticPage(words or ["word"], rng).example() for _ in range(layouts)
    ]


def _extract_tagged_article(page: Page) -> str:
    lines = []
    for block, features in zip(page.blocks, extract_block_features(page)):
        allowed_regions = {CONTENT, "header"} if features.tag == "h1" else {CONTENT}
        if (
            "article" in features.ancestry.tags
            and features.ancestry.regions <= allowed_regions
        ):
            lines.append(block.text)
    return "\n".join(lines)


class _SyntheticPage:
    """A random page whose regions are marked by semantic tags, by class or id, or not at all."""

    def __init__(self, words: list[str], rng: Random) -> None:
        self._words = words
        self._random = rng
        self._lines = []
        self._marking = rng.choice(["tags", "tags", "names", "names", "none"])
        self._box = rng.choice(
            ["<div>{}</div>", "<div>{}</div>", "<table><tr><td>{}</table>"]
        )
        self._paragraph = rng.choice(
            ["<p>{}</p>", "<p>{}</p>", "<p>{}</p>", "<div>{}</div>"]
        )
        self._is_framed = self._marking != "none" and self._chance(0.4)

    def example(self) -> Example:
        article = self._article() if self._chance(0.95) else ""
        middle = self._asides(0.2, "sidebar", "advert", "menu") + article
        middle += self._asides(0.4, "sharing", "comments", "sidebar", "form", "advert")
        if self._is_framed:
            wrapper_tag = "main" if self._marking == "tags" else 'div id="main"'
            middle = f"<{wrapper_tag}>{middle}</{wrapper_tag.split()[0]}>"
        top = self._asides(0.6, "notice", "header", "menu", "advert")
        bottom = self._asides(0.6, "footer", "notice")
        if self._chance(0.3):
            bottom += self._paragraph.format(self._rights())
        return Example(f"<body>{top}{middle}{bottom}</body>", "\n".join(self._lines))

    def _article(self) -> str:
        title = f"<h1>{self._kept(2, 12)}</h1>" if self._chance(0.85) else ""
        is_title_outside = self._chance(0.15)
        if self._marking != "none" and not is_title_outside and self._chance(0.3):
            title = self._marked("header", title + self._paragraphs(0, 1, 6))
        parts = [
            self._article_part()
            for _ in range(self._random.choice([1, 1, 2, 3, 5, 8, 13]))
        ]
        is_unmarked = self._marking == "none" or self._chance(
            0.5 if self._is_framed else 0.1
        )
        if is_unmarked:
            parts.insert(
                0, "".join(self._paragraph.format(self._kept(30, 90)) for _ in range(2))
            )
        if title and not is_title_outside and self._chance(0.5):
            parts = [f"<div>{''.join(section)}</div>" for section in batched(parts, 2)]
        body = "".join(parts)
        if self._marking != "none" and self._chance(0.3):
            body = self._random.choice(
                ["<div>{}</div>", "<section>{}</section>"]
            ).format(body)
        wrap = self._box.format if is_unmarked else partial(self._marked, CONTENT)
        return title + wrap(body) if is_title_outside else wrap(title + body)

    def _article_part(self) -> str:
        item_range = range(self._random.randint(1, 4))
        match self._random.randrange(16):
            case 0:
                return "<h{0}>{1}</h{0}>".format(
                    self._random.randint(2, 4), self._kept(1, 8)
                )
            case 1:
                items = "".join(f"<li>{self._kept(1, 20)}</li>" for _ in item_range)
                return "<{0}>{1}</{0}>".format(self._random.choice(["ul", "ol"]), items)
            case 2:
                rows = (
                    f"<tr><th>{self._kept(1, 3)}<td>{self._kept(1, 9)}</tr>"
                    for _ in item_range
                )
                return f"<table>{''.join(rows)}</table>"
            case 3 | 4:
                tag = self._random.choice(
                    ["blockquote", "pre", "div", "figcaption", "dd"]
                )
                return f"<{tag}>{self._kept(1, 40)}</{tag}>"
            case 5:
                return f"<p>{'<br>'.join(self._kept(1, 20) for _ in item_range)}</p>"
            case 6 | 7 if self._marking != "none":
                return self._asides(
                    1, self._random.choice(_BOILERPLATE_REGIONS), may_be_unmarked=False
                )
            case 8:
                make_boilerplate = self._random.choice(
                    [self._links, self._cards, self._rights]
                )
                return f"<div>{make_boilerplate()}</div>"
        return self._paragraph.format(self._kept(1, self._random.choice([4, 30, 90])))

    def _asides(
        self, probability: float, *regions: str, may_be_unmarked: bool = True
    ) -> str:
        parts = []
        for region in (region for region in regions if self._chance(probability)):
            is_unmarked = self._marking == "none" or (
                may_be_unmarked and self._chance(0.25)
            )
            body = self._aside_body(region, is_unmarked)
            parts.append(
                self._box.format(body) if is_unmarked else self._marked(region, body)
            )
        return "".join(parts)

    def _aside_body(self, region: str, is_unmarked: bool) -> str:
        max_words = 20 if self._marking == "none" else self._random.choice([12, 80])
        item_range = range(self._random.randint(2, 6))
        link_list = self._links()
        heading = "<h{0}>{1}</h{0}>".format(
            self._random.randint(2, 4), self._text(1, 4)
        )
        if region == "menu":
            return self._random.choice(
                [link_list, " | ".join(self._link() for _ in item_range)]
            )
        if region == "header" and not is_unmarked and self._chance(0.3):
            return f"<h1>{self._text(1, 4)}</h1>"
        if region in ("comments", "sidebar") and self._chance(0.3):
            return heading + self._cards()
        if region == "comments":
            tag = self._random.choice(["div", "li", 'div class="content"', "article"])
            tag = "div" if is_unmarked else tag
            posts = (self._paragraphs(1, 2, max_words) for _ in item_range)
            return heading + "".join(
                f"<{tag}>{post}</{tag.split()[0]}>" for post in posts
            )
        paragraphs = self._paragraphs(1, 3, max_words)
        region_body = self._rights() if region == "footer" else heading + paragraphs
        return self._random.choice(
            [heading + link_list, paragraphs, self._text(2, max_words), region_body]
        )

    def _rights(self) -> str:
        return f"© {self._text(2, 10)}"

    def _link(self) -> str:
        return f'<a href="/">{self._text(1, 4)}</a>'

    def _links(self) -> str:
        items = (f"<li>{self._link()}</li>" for _ in range(self._random.randint(2, 6)))
        return f"<ul>{''.join(items)}</ul>"

    def _cards(self) -> str:
        """Generate cards resembling comments with author names, or teasers with headlines."""
        card_tag, label_tag = (
            self._random.choice(["div", semantic_tag])
            for semantic_tag in ("article", "h3")
        )
        return "".join(
            f"<{card_tag}><{label_tag}>{self._link()}</{label_tag}>{self._paragraphs(1, 2, 40)}</{card_tag}>"
            for _ in range(self._random.randint(2, 5))
        )

    def _marked(self, region: str, body: str) -> str:
        if self._marking == "none":
            return self._box.format(body)
        if self._marking == "tags" and region in REGION_TAGS:
            tags = REGION_TAGS[region]
            return "<{0}>{1}</{0}>".format(self._random.choice([tags[0], *tags]), body)
        tag = self._random.choice(["div", "div", "section"])
        class_name = REGION_WORDS[region][0]
        if "<" not in body:
            tag = self._random.choice(["div", "p"])
        return f'<{tag} class="{class_name}">{body}</{tag}>'

    def _kept(self, min_words: int, max_words: int) -> str:
        """Generate article text, occasionally with a link, and record it as main text."""
        words = self._run(min_words, max_words)
        self._lines.append(" ".join(words))
        words = list(map(escape, words))
        if self._chance(0.2):
            words[0] = f'<a href="/">{words[0]}'
            words[self._random.randrange(min(len(words), 8))] += "</a>"
        return " ".join(words)

    def _paragraphs(
        self, min_paragraphs: int, max_paragraphs: int, max_words: int
    ) -> str:
        count = self._random.randint(min_paragraphs, max_paragraphs)
        return "".join(f"<p>{self._text(2, max_words)}</p>" for _ in range(count))

    def _text(self, min_words: int, max_words: int) -> str:
        """Generate boilerplate text, prefixed with a marker so it doesn't match an article line."""
        return "·" + escape(" ".join(self._run(min_words, max_words)))

    def _run(self, min_words: int, max_words: int) -> list[str]:
        words = self._random.choices(
            self._words, k=self._random.randint(min_words, max_words)
        )
        if len(words) > 4 and self._chance(0.7):
            words[-1] += "."
        return words

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
