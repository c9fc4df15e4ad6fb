"""Parse possibly malformed HTML into leaf blocks: the runs of text between block-level tags."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Tag categories from the HTML standard: block-level (line-breaking) and void (no content).
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br button caption center dd details dialog div dl dt "
    "fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main "
    "menu nav ol option p pre section select summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# The open blocks that each start tag implicitly closes. Every block tag closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "option": {"p", "option"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}
_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
# Matches an element with no readable text, a comment, a tag, or a declaration.
_MARKUP_RE = re.compile(
    rf"<(?:(script|style|title|textarea|noscript|template|iframe|svg)(?=[\s>]){_ATTRIBUTE_LIST_PATTERN}(?<!/)>"
    r".*?(?:</\1\s*>|\Z)"
    r"|!--(?:-?>|.*?(?:-->|\Z))"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTE_LIST_PATTERN})(?:>|\Z)"
    r"|[!?/][^>]*(?:>|\Z))",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning blocks [`first`, `last`). `names` holds its class, id, role, etc."""

    tag: str
    parent: Element | None
    first: int = 0
    last: int = 0
    names: str = ""
    is_hidden: bool = False
    is_linked: bool = False
    block: Element | None = None

    def describe(self, attributes: str) -> None:
        attrs = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_RE.findall(attributes)
        }
        names = [attrs.get(name, "") for name in ("class", "id", "role", "itemprop")]
        # Skip longer labels, which describe the content rather than name a page region.
        if len(label := attrs.get("aria-label", "").split()) <= 2:
            names += label
        self.names = " ".join(names).strip()
        self.is_hidden |= "hidden" in attrs or bool(
            _HIDDEN_STYLE_RE.search(attrs.get("style", ""))
        )
        self.is_linked |= self.tag == "a" and "href" in attrs


class Block(NamedTuple):
    """A leaf text block. `element` contains its longest text run and may be an inline element."""

    text: str
    linked_share: float
    element: Element


class Page:
    """A parsed page, with its visible `blocks` in document order and `elements` in pre-order."""

    def __init__(self, html: str) -> None:
        self._open = Element("", None)
        self._open.block = self._open
        self.elements = [self._open]
        self.blocks: list[Block] = []
        self._open_tags: Counter = Counter()
        self._runs: list[tuple[str, Element]] = []
        position = 0
        for markup in _MARKUP_RE.finditer(html):
            if markup.start() > position:
                self._read(html[position : markup.start()])
            position = markup.end()
            _, is_end_tag, tag, attributes = markup.groups()
            if is_end_tag:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._read(html[position:])
        self._flush()
        while self._open:
            self._close()

    def _read(self, text: str) -> None:
        if not self._open.is_hidden:
            self._runs.append((unescape(text), self._open))

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._flush()
            while self._open.block.tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self._end(self._open.block.tag)
        if tag in _VOID_TAGS:
            return
        parent = self._open
        element = Element(
            tag, parent, len(self.blocks), 0, "", parent.is_hidden, parent.is_linked
        )
        element.block = element if tag in _BLOCK_TAGS else parent.block
        if attributes:
            element.describe(attributes)
        self.elements.append(element)
        self._open_tags[tag] += 1
        self._open = element

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._flush()
            if self._open_tags[tag]:
                while self._close() != tag:
                    pass
        elif self._open_tags[tag]:
            # An inline end tag never closes a block, as in <b><p></b>.
            while self._open is not self._open.block and self._close() != tag:
                pass

    def _close(self) -> str:
        closed, self._open = self._open, self._open.parent
        closed.last = len(self.blocks)
        self._open_tags[closed.tag] -= 1
        return closed.tag

    def _flush(self) -> None:
        runs, self._runs = self._runs, []
        if len(runs) == 1:
            (text, element), link_density = runs[0], float(runs[0][1].is_linked)
        elif runs:
            text = "".join(run for run, _ in runs)
            _, element = max(runs, key=lambda run: len(run[0].strip()))
            link_chars = sum(len(run) for run, parent in runs if parent.is_linked)
            link_density = link_chars / max(len(" ".join(text.split())), link_chars, 1)
        if runs and (words := text.split()):
            self.blocks.append(Block(" ".join(words), link_density, element))
