"""Tokenize an HTML page into the start and end tags of its block elements and the text blocks between them.

Each token is a hash that includes its path from the root, so the same tag or text at another path is a distinct token.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

ROOT = 0

# Layout containers, and all elements that end a text block.
CONTAINERS = frozenset("article center div form main section table td tr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = CONTAINERS.union(
    HEADINGS,
    "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer header hgroup li menu "
    "nav ol p pre summary th ul".split(),
)
# Tags, ARIA roles and class name keywords that mark the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies reply share "
    "sidebar social sponsor sponsored subscribe".split()
)
# The open elements that each start tag implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_MAX_DEPTH = 256

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"
    r"|(iframe|noscript|script|style|textarea|title)(?=[\s>]).*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
# Truncate numeric references: eight digits exceed every code point, and Python rejects thousands of digits.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")


@dataclass(eq=False)
class Element:
    """A block element. Its start token is ``path`` and its end token is ``path + 1``.

    ``label`` is its tag plus its first class name. ``furniture`` flags boilerplate, such as menus and ads, and its
    descendants; ``doubt`` means the flag is only a name-based heuristic. ``chars`` counts non-boilerplate characters,
    including those of descendants, and ``prose`` counts the subset outside links.
    """

    path: int
    parent: Element | None
    tag: str
    label: str
    furniture: bool = False
    doubt: bool = False
    chars: int = 0
    prose: int = 0
    holds_article: bool = False
    unnamed_children: dict[str, int] = field(default_factory=dict)

    def lineage(self) -> Iterator[Element]:
        """Yield this element and its ancestors."""
        element = self
        while element:
            yield element
            element = element.parent


class Block(NamedTuple):
    """A block of ``text`` in an ``element``. ``prose`` is the number of characters outside links."""

    token: int
    element: Element
    text: str
    prose: int


class Page:
    """Parses any text as HTML into ``tokens``, ``elements`` and ``blocks``, each in page order."""

    def __init__(self, markup: str):
        self.elements = [Element(ROOT, None, "html", "html")]
        self.tokens, self.blocks = [ROOT], []
        self._open = [self.elements[0]]
        self._interrupted = {}
        self._pieces = []
        self._linked = 0
        self._in_link = False
        self._after_break = False

        parts = _MARKUP.split(_LONG_REFERENCE.sub(r"&#\1", markup))
        self._pieces.append(parts[0])
        for is_end, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5], strict=True
        ):
            if tag:
                self._read_tag(tag.lower(), bool(is_end), attributes)
            if text:
                self._pieces.append(text)
                self._linked += self._in_link and len(text.strip())
                self._after_break &= text.isspace()
        self._close_down_to(0)
        self._settle_furniture()

    def _read_tag(self, tag: str, is_end: bool, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if is_end and (tag in _BLOCK_TAGS or tag in _BOILERPLATE_TAGS):
            self._end(tag)
        elif tag in _BLOCK_TAGS:
            self._start(tag, attributes)
        elif tag in _BOILERPLATE_TAGS and not attributes.endswith("/"):
            # A button or icon does not end the surrounding text block, so save the buffer and resume it afterwards.
            saved_buffer, self._pieces, self._linked = (
                (self._pieces, self._linked),
                [],
                0,
            )
            self._start(tag, attributes)
            self._interrupted[self._open[-1]] = saved_buffer
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag == "hr" or tag == "br" and self._after_break:
            self._end_block()
        elif tag == "br":
            self._pieces.append(" ")
        self._after_break = tag == "br"

    def _start(self, tag: str, attributes: str) -> None:
        while (
            self._open[-1].tag == "p"
            and tag in _BLOCK_TAGS
            or self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self._close_down_to(len(self._open) - 1)
        # As in a browser, elements beyond the maximum depth become siblings.
        self._close_down_to(_MAX_DEPTH)
        parent = self._open[-1]
        name, is_declared_boilerplate, has_boilerplate_name = (
            _parse_attributes(attributes) if attributes else ("", False, False)
        )
        label = path_segment = f"{tag}.{name}" if name else tag
        if label in ("div", "table", "td"):
            # Unnamed containers are identified by their position among siblings.
            parent.unnamed_children[tag] = parent.unnamed_children.get(tag, 0) + 1
            path_segment = f"{tag}[{parent.unnamed_children[tag]}]"
        is_masthead = tag == "header" and not any(
            ancestor.tag in ("article", "main") for ancestor in self._open
        )
        is_boilerplate = (
            is_declared_boilerplate or is_masthead or tag in _BOILERPLATE_TAGS
        )
        maybe_boilerplate = not is_boilerplate and (
            has_boilerplate_name or tag == "form"
        )
        element = Element(
            _hash_token(f"<{path_segment}", parent.path),
            parent,
            tag,
            label,
            is_boilerplate or maybe_boilerplate,
            maybe_boilerplate,
        )
        self.elements.append(element)
        self.tokens.append(element.path)
        self._open.append(element)

    def _end(self, tag: str) -> None:
        self._in_link = False
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag == tag:
                self._close_down_to(depth)
                break

    def _close_down_to(self, depth: int) -> None:
        while len(self._open) > depth:
            self._end_block()
            element = self._open.pop()
            self.tokens.append(element.path + 1)
            self._pieces, self._linked = self._interrupted.pop(element, ([], 0))

    def _end_block(self) -> None:
        if self._pieces and (
            text := " ".join("".join(map(html.unescape, self._pieces)).split())
        ):
            element = self._open[-1]
            self.tokens.append(_hash_token(f">{text}", element.path))
            self.blocks.append(
                Block(self.tokens[-1], element, text, max(len(text) - self._linked, 0))
            )
        self._pieces, self._linked = [], 0

    def _settle_furniture(self) -> None:
        """Finalize boilerplate flags, clearing suspected elements that wrap the article and most of the page."""
        self._sum_text(self.blocks)
        for element in reversed(self.elements[1:]):
            element.holds_article |= element.tag in ("h1", "main")
            element.parent.holds_article |= element.holds_article
        for element in self.elements[1:]:
            wraps_article = (
                element.doubt
                and element.holds_article
                and 2 * element.prose > self.elements[0].prose
            )
            element.furniture = (
                element.parent.furniture or element.furniture and not wraps_article
            )
        self._sum_text([block for block in self.blocks if not block.element.furniture])

    def _sum_text(self, blocks: list[Block]) -> None:
        for element in self.elements:
            element.chars = element.prose = 0
        for block in blocks:
            block.element.chars += len(block.text)
            block.element.prose += block.prose
        for element in reversed(self.elements[1:]):
            element.parent.chars += element.chars
            element.parent.prose += element.prose


def _hash_token(content: str, path: int) -> int:
    """Hash ``content``, seeded with ``path``, to an even integer below 2^63."""
    return xxh3_64_intdigest(content.encode(), path) >> 2 << 1


def _parse_attributes(attributes: str) -> tuple[str, bool, bool]:
    """Return the first class or id (digits removed), whether boilerplate is declared and whether a name suggests it."""
    values = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes.lower())
    }
    names = [
        re.findall("[a-z]+", name)
        for name in f"{values.get('class', '')} {values.get('id', '')}".split()
    ]
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    has_boilerplate_name = any(
        words[:1] not in (["category"], ["has"], ["no"], ["tag"], ["with"])
        and not _BOILERPLATE_KEYWORDS.isdisjoint(words)
        for words in names
    )
    return (
        "-".join(names[0]) if names else "",
        is_hidden or values.get("role") in _BOILERPLATE_ROLES,
        has_boilerplate_name,
    )
