"""Page structure analysis: element sizes, and element roles inferred from DOM structure."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import accumulate

from tallyhouse.llm.extraction.blocks import Element, Page

_CONTAINER_TAGS = frozenset(("article", "div", "li", "section"))
_HEADING_TAGS = frozenset(f"h{level}" for level in range(1, 7))
_MAX_LABEL_LENGTH = 48
# Leading captions that identify a container's region. Capture groups are named after the region.
_CAPTION_RE = re.compile(
    r"(?P<comments>(?:\d+ |readers?'? |user )?(?:comments|replies)(?: \(\d+\))?):?"
    r"|(?P<advert>advertisement|sponsored(?: content| links)?):?",
    re.IGNORECASE,
)


class Outline:
    """Prefix sums over a page's blocks, used to measure any element in constant time."""

    def __init__(self, page: Page) -> None:
        self._blocks = blocks = page.blocks
        self._boxes = [
            e for e in page.elements if e.tag in _CONTAINER_TAGS and e.last > e.first
        ]
        self._titles = [
            0,
            *accumulate(block.element.block.tag == "h1" for block in blocks),
        ]
        self._text = [0, *accumulate(len(block.text) for block in blocks)]
        self._links = [0, *accumulate(block.linked_share > 0.75 for block in blocks)]

    def size(self, element: Element) -> int:
        return self._text[element.last] - self._text[element.first]

    def has_title(self, element: Element) -> bool:
        return self._titles[element.last] > self._titles[element.first]

    def holds_most(self, element: Element) -> bool:
        return 2 * self.size(element) > self._text[-1]

    def holds_all(self, element: Element) -> bool:
        return element.last - element.first == len(self._blocks)

    def is_link_list(self, element: Element) -> bool:
        num_links = self._links[element.last] - self._links[element.first]
        return num_links == element.last - element.first > 1

    def with_title(self, container: Element) -> Element:
        """Return the nearest element with a title, searching from `container` up its ancestors.

        Falls back to `container` if there is none, or if that element spans the whole page.
        """
        ancestor = container
        while ancestor and not self.holds_all(ancestor):
            if self.has_title(ancestor):
                return ancestor
            ancestor = ancestor.parent
        return container

    def continuations(self, container: Element) -> list[Element]:
        """Return later siblings with the same tag and names that continue the container's prose.

        The result is empty if the container has no parent or its parent spans the whole page.
        """
        if not container.parent or self.holds_all(container.parent):
            return []
        return [
            candidate
            for candidate in self._boxes
            if candidate.parent is container.parent
            and (candidate.tag, candidate.names) == (container.tag, container.names)
            and candidate.first >= container.last
            and self._is_prose(candidate)
        ]

    def around_article(self) -> set[Element]:
        """Return the largest `article` element with a title, along with all its ancestors."""
        titled_articles = (
            container
            for container in self._boxes
            if container.tag == "article" and self.has_title(container)
        )
        ancestors = set()
        element = max(titled_articles, key=self.size, default=None)
        while element:
            ancestors.add(element)
            element = element.parent
        return ancestors

    def captioned(self) -> dict[Element, str]:
        """Map each container that starts with its own caption, e.g. `3 Comments`, to its region."""
        regions = {}
        for container in self._boxes:
            first_block = self._blocks[container.first]
            is_direct_child = container in (
                first_block.element.block,
                first_block.element.block.parent,
            )
            if (
                is_direct_child
                and not self.has_title(container)
                and (caption := _CAPTION_RE.fullmatch(first_block.text))
            ):
                # An advert caption can also appear at the top of the article's own container.
                if (
                    caption.lastgroup == "comments"
                    or container.last - container.first <= 2
                ):
                    regions[container] = caption.lastgroup
        return regions

    def cards(self) -> list[Element]:
        """Return repeated sibling containers that resemble comments or teasers."""
        sibling_groups = defaultdict(list)
        for container in self._boxes:
            if not (
                self.has_title(container) or self.holds_most(container)
            ) and self._is_like_a_card(container):
                sibling_groups[container.parent, container.tag].append(container)
        return [
            container
            for siblings in sibling_groups.values()
            if len(siblings) > 1
            for container in siblings
        ]

    def _is_prose(self, container: Element) -> bool:
        """Check if the container starts with a child paragraph and has no link-dominated blocks."""
        first_element = self._blocks[container.first].element.block
        has_links = self._links[container.last] > self._links[container.first]
        return (
            first_element.tag == "p"
            and first_element.parent is container
            and not has_links
        )

    def _is_like_a_card(self, container: Element) -> bool:
        """Check if the container is an `article`, or starts with a link or a name-like label."""
        if container.tag == "article":
            return True
        first_block = self._blocks[container.first]
        tag = first_block.element.block.tag
        if container.last - container.first == 1:
            return False
        if tag in _HEADING_TAGS:
            return first_block.linked_share > 0.75 and container.tag != "section"
        is_label = (
            len(first_block.text) <= _MAX_LABEL_LENGTH
            and first_block.text[-1] not in ".!?"
        )
        return is_label and (
            first_block.linked_share > 0.25 or tag in ("div", "header", "footer")
        )
