"""Feature extraction from a block's DOM ancestors, text and position in the page."""

from __future__ import annotations

import re
from collections import defaultdict
from functools import lru_cache
from typing import NamedTuple

from tallyhouse.llm.extraction.blocks import Element, Page
from tallyhouse.llm.extraction.outline import Outline

CONTENT = "content"
# Tags, and keywords in class, id and role attributes, that commonly identify each region.
REGION_TAGS = {
    CONTENT: ("article", "main"),
    "menu": ("nav", "menu"),
    "header": ("header",),
    "footer": ("footer", "address"),
    "sidebar": ("aside",),
    "notice": ("dialog",),
    "form": ("form", "fieldset", "button", "select", "label"),
}
REGION_WORDS = {
    CONTENT: "article content entry main post prose story".split(),
    "menu": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination".split(),
    "header": "banner brand byline header logo masthead meta topbar".split(),
    "footer": "colophon contentinfo copyright foot footer legal".split(),
    "sidebar": "aside complementary popular rail recommended related side sidebar widget".split(),
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice popup".split(),
    "form": "form login newsletter search signup subscribe".split(),
    "advert": (
        "ad adbox ads adsbygoogle adslot adunit advert advertisement advertising adverts promo "
        "sponsor sponsored"
    ).split(),
    "comments": (
        "comment commentlist comments discussion disqus replies reply respond responses"
    ).split(),
    "sharing": "follow share sharing social tags".split(),
}
_REGION_OF_TAG = {tag: region for region, tags in REGION_TAGS.items() for tag in tags}
_REGION_OF_WORD = {
    word: region for region, words in REGION_WORDS.items() for word in words
}
# Classes such as `has-sidebar`, `tag-cookies` or `comments-open` do not identify a region.
_IGNORED_NAME_RE = re.compile(
    r"(?<!\S)(?:(?:has|with|no|tag|category)[-_]|(?:ads|comments)[-_](?:open|closed|enabled))\S*"
)
_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_SHORTEST_PARAGRAPH, _TITLED_WEIGHT = 80, 3


class Ancestry(NamedTuple):
    """The tags and regions enclosing a block, and the innermost of these regions."""

    tags: frozenset[str] = frozenset()
    regions: frozenset[str] = frozenset()
    nearest: str = "none"

    @property
    def is_aside(self) -> bool:
        return len(self.regions) > (CONTENT in self.regions)

    @property
    def zone(self) -> str:
        if self.is_aside:
            return "aside"
        return "article" if "article" in self.tags else self.nearest


class BlockFeatures(NamedTuple):
    """A block's features, coarsely bucketed so that many blocks share the same values."""

    ancestry: Ancestry
    tag: str
    length_class: int
    linked_quarters: int
    in_link_list: bool
    ends_sentence: bool
    has_rights_mark: bool
    outside_content: bool
    in_main_container: bool
    under_its_title: bool
    follows_sibling: bool

    def features(self) -> list[str]:
        zone = self.ancestry.zone
        regions = sorted(self.ancestry.regions)
        return [
            *(f"ancestor={tag}" for tag in sorted(self.ancestry.tags)),
            *(f"region={region}" for region in regions),
            *(f"{name}={value}" for name, value in zip(self._fields[1:], self[1:])),
            f"nearest={self.ancestry.nearest}",
            f"zone={zone}",
            f"zone={zone} outside={self.outside_content} main={self.in_main_container}",
            f"zone={zone} outside={self.outside_content} titled={self.under_its_title}",
            f"zone={zone} main={self.in_main_container} titled={self.under_its_title}",
            f"zone={zone} linked={self.linked_quarters}",
            f"title={self.tag == 'h1' and regions} outside={self.outside_content}",
        ]


def extract_block_features(page: Page) -> list[BlockFeatures]:
    outline = Outline(page)
    ancestries = _infer_block_ancestries(page, outline)
    # An `article` tag is a stronger content signal than a `main` tag or a class name.
    content_scores = [
        (CONTENT in a.regions) + ("article" in a.tags) for a in ancestries
    ]
    max_content_score = max(
        (score for score, a in zip(content_scores, ancestries) if not a.is_aside),
        default=0,
    )
    parents = [
        block.element.block.parent or block.element.block for block in page.blocks
    ]
    main_container = _find_main_container(page, outline, ancestries)
    titled_container = outline.with_title(main_container)
    main_parts = main_container, *outline.continuations(main_container)
    main_indices = {i for part in main_parts for i in range(part.first, part.last)}

    return [
        BlockFeatures(
            ancestries[i],
            block.element.block.tag,
            min(len(block.text).bit_length(), 10),
            round(4 * block.linked_share),
            outline.is_link_list(parents[i]),
            block.text[-1] in ".!?。",
            "©" in block.text,
            content_scores[i] < max_content_score,
            i in main_indices,
            i in main_indices or titled_container.first <= i < titled_container.last,
            i > 0
            and parents[i] is parents[i - 1]
            and ancestries[i].regions == ancestries[i - 1].regions,
        )
        for i, block in enumerate(page.blocks)
    ]


def _find_main_container(
    page: Page, outline: Outline, ancestries: list[Ancestry]
) -> Element:
    """Find the element with the most direct non-link text, boosting paragraphs next to a title."""
    text_lengths = defaultdict(list)
    for block, ancestry in zip(page.blocks, ancestries):
        if not ancestry.is_aside:
            element = block.element.block
            container = (
                element
                if element.last - element.first > 1
                else element.parent or element
            )
            text_lengths[container].append(len(block.text) * (1 - block.linked_share))

    def score_container(container: Element) -> float:
        is_titled = outline.has_title(container) and not outline.holds_all(container)
        num_paragraphs = sum(
            length >= _SHORTEST_PARAGRAPH for length in text_lengths[container]
        )
        return sum(text_lengths[container]) * (
            _TITLED_WEIGHT if is_titled and num_paragraphs > 1 else 1
        )

    return max(text_lengths, key=score_container, default=Element("", None))


def _infer_block_ancestries(page: Page, outline: Outline) -> list[Ancestry]:
    """Infer each block's ancestry, treating cards as a region only if the page has an article.

    The remaining content counts as an article if it has a title and enough text or, without a
    title, more text than the largest card.
    """
    caption_regions = outline.captioned()
    if cards := outline.cards():
        ancestries = _build_ancestries(
            page, outline, dict.fromkeys(cards, "card") | caption_regions
        )
        content_blocks = [
            block
            for block, ancestry in zip(page.blocks, ancestries)
            if not ancestry.is_aside
        ]
        text_length = sum(
            len(block.text) * (1 - block.linked_share) for block in content_blocks
        )
        has_title = any(block.element.block.tag == "h1" for block in content_blocks)
        if text_length > (
            2 * _SHORTEST_PARAGRAPH if has_title else max(map(outline.size, cards))
        ):
            return ancestries
    return _build_ancestries(page, outline, caption_regions)


def _build_ancestries(
    page: Page, outline: Outline, inferred_regions: dict[Element, str]
) -> list[Ancestry]:
    """Build each block's ancestry from explicit markup and the given inferred regions."""
    article_ancestors = outline.around_article()
    ancestries = {None: Ancestry()}
    for element in page.elements:
        # An element with the title and most of the text is a page wrapper, regardless of its name.
        is_wrapper = outline.has_title(element) and outline.holds_most(element)
        # Names on the article and its ancestors describe the whole page, e.g. `layout-sidebar`.
        names = "" if element in article_ancestors else element.names
        parent_ancestry = ancestries[element.parent]
        ancestries[element] = _extend_ancestry(
            parent_ancestry,
            element.tag,
            names,
            inferred_regions.get(element),
            is_wrapper,
        )
    return [ancestries[block.element] for block in page.blocks]


@lru_cache(maxsize=2**14)
def _extend_ancestry(
    parent: Ancestry,
    tag: str,
    names: str,
    inferred_region: str | None,
    is_wrapper: bool,
) -> Ancestry:
    if tag in ("", "html", "head", "body"):
        return parent
    words = (word.lower() for word in _WORD_RE.findall(_IGNORED_NAME_RE.sub("", names)))
    regions = {
        inferred_region,
        _REGION_OF_TAG.get(tag),
        *map(_REGION_OF_WORD.get, words),
    } - {None}
    if is_wrapper:
        regions &= {CONTENT, "header"}
    nearest = min(regions - {CONTENT} or regions or {parent.nearest})
    return Ancestry(parent.tags | {tag}, parent.regions | regions, nearest)
