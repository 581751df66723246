"""Parsing an HTML page into text blocks and hashes of its element subtrees."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

import xxhash

# Tags grouped by their role in a page, as defined by the HTML standard.
_VOID_TAGS = {*"area base br col embed hr img input link meta source track wbr".split()}
_IGNORED_TAGS = {
    *"audio button canvas iframe label noscript object script select style".split(),
    *"svg template textarea title video".split(),
}
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_PROSE_TAGS = {
    *_HEADING_TAGS,
    *"p pre blockquote ul ol dl table figure figcaption caption summary".split(),
}
_ITEM_TAGS = {"li", "dt", "dd", "tr", "td", "th"}
_BOILERPLATE_TAGS = {"nav", "header", "footer", "aside", "form", "menu", "dialog"}
_CONTAINER_TAGS = {
    *_BOILERPLATE_TAGS,
    *"address article center details div fieldset main section".split(),
}
_INLINE_TAGS = {"a", "b", "em", "i", "ins", "small", "span", "strong"}
_BLOCK_TAGS = _PROSE_TAGS | _ITEM_TAGS | _CONTAINER_TAGS
# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_KEYWORDS = {
    *"ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment".split(),
    *"comments complementary consent contentinfo cookie cookies dialog footer header".split(),
    *"masthead menu modal nav navbar navigation newsletter notice pagination popup promo".split(),
    *"related replies share sidebar social sponsor sponsored subscribe widget".split(),
}
# Keywords that mark a "header" as part of the article, as in "entry-header".
_ARTICLE_KEYWORDS = {"article", "content", "entry", "post", "story"}
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_NUMERIC_ENTITY_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Subtree(NamedTuple):
    """An element spanning the text blocks from ``start`` to ``end`` (exclusive).

    The hash covers its block-level tag names and its text, but not attributes. ``is_prose`` is
    true if the element appears to be part of the page's main content.
    """

    hash: int
    start: int
    end: int
    is_prose: bool


class Outline(NamedTuple):
    """A page's text blocks in order (``None`` where excluded by markup) and its subtrees."""

    blocks: list[str | None]
    subtrees: list[Subtree]


def parse_outline(html: str) -> Outline:
    """Parse a page into an outline, handling unclosed and unmatched tags much as a browser does."""
    parser = _OutlineParser()
    # HTMLParser raises on unknown marked sections and overlong numeric character references.
    parser.feed(_NUMERIC_ENTITY_PATTERN.sub(r"&#\1", html.replace("<![", "<! [")))
    parser.close()
    blocks, elements = parser.blocks, parser.elements

    char_offsets = [0, *accumulate(block.own_chars for block in blocks)]
    boilerplate = [
        element for element in elements if element.is_furniture(char_offsets)
    ]
    content_mask = [
        not depth for depth in _compute_block_depths(boilerplate, len(blocks))
    ]
    char_offsets = [
        0,
        *accumulate(
            block.own_chars * keep for block, keep in zip(blocks, content_mask)
        ),
    ]
    article = _find_article(elements, char_offsets) or _Element("body", 0, len(blocks))

    texts: list[str | None] = [None] * len(blocks)
    chars_by_tag: Counter[str] = Counter()
    for block_idx in range(article.start, article.end):
        block = blocks[block_idx]
        if content_mask[block_idx] and not block.is_menu_entry(article.is_content):
            texts[block_idx] = block.text
            chars_by_tag[block.tag] += block.own_chars
    paragraph_tag = max(chars_by_tag, key=chars_by_tag.get, default="p")

    def is_prose(element: _Element) -> bool:
        size = element.size(char_offsets)
        if not size or element.end <= article.start or element.start >= article.end:
            return False
        is_paragraph = element.tag == paragraph_tag and element.end - element.start == 1
        return (
            element.tag in _PROSE_TAGS
            or is_paragraph
            or element.has_title
            or 2 * size > char_offsets[-1]
        )

    subtree_roots = (element for element in elements if element.tag not in _ITEM_TAGS)
    return Outline(
        texts, [Subtree(e.hash, e.start, e.end, is_prose(e)) for e in subtree_roots]
    )


class _Block(NamedTuple):
    text: str
    tag: str
    own_chars: int  # Number of characters outside links.

    def is_menu_entry(self, in_semantic_article: bool) -> bool:
        if in_semantic_article:
            return self.tag == "li" and not self.own_chars
        return self.tag not in _HEADING_TAGS and 2 * self.own_chars < len(self.text)


@dataclass(slots=True)
class _Element:
    tag: str
    start: int
    end: int = 0
    is_unread: bool = False
    is_content: bool = False
    looks_like_furniture: bool = False
    has_title: bool = False
    has_main: bool = False
    parts: list[str] = field(default_factory=list)
    hash: int = 0

    def size(self, char_offsets: list[int]) -> int:
        return char_offsets[self.end] - char_offsets[self.start]

    def is_furniture(self, char_offsets: list[int]) -> bool:
        """Check for boilerplate, exempting article wrappers such as a form or "with-sidebar" div."""
        wraps_article = (
            self.has_main
            or self.has_title
            and 2 * self.size(char_offsets) > char_offsets[-1]
        )
        return self.looks_like_furniture and not wraps_article


def _compute_block_depths(elements: list[_Element], n_blocks: int) -> list[int]:
    """Count how many of ``elements`` contain each block."""
    deltas = [0] * (n_blocks + 1)
    for element in elements:
        deltas[element.start] += 1
        deltas[element.end] -= 1
    return list(accumulate(deltas[:-1]))


def _find_article(elements: list[_Element], char_offsets: list[int]) -> _Element | None:
    """Find the main content element, preferring semantic markup.

    Falls back to the smallest container with a title and at least a third of the text.
    """
    titled = [
        e for e in elements if e.is_content and e.has_title and e.size(char_offsets)
    ]
    large = [
        e for e in elements if 3 * e.size(char_offsets) >= max(char_offsets[-1], 1)
    ]
    if candidates := titled or [element for element in large if element.is_content]:
        return max(
            candidates,
            key=lambda element: (element.tag == "article", element.size(char_offsets)),
        )
    fallbacks = (
        e
        for e in large
        if e.has_title and e.tag in ("div", "td") and e.end > e.start + 1
    )
    return min(fallbacks, key=lambda element: element.end - element.start, default=None)


class _OutlineParser(HTMLParser):
    """Collects text blocks and the block-level elements containing them, innermost first."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[_Block] = []
        self.elements: list[_Element] = []
        self._open = [_Element("body", 0)]
        self._open_tags: Counter[str] = Counter()
        self._text: list[str] = []
        self._own_chars = 0
        self._in_link = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._open[-1].is_unread and tag not in _BLOCK_TAGS:
            if tag not in _VOID_TAGS:
                self._push(_Element(tag, len(self.blocks), is_unread=True))
        elif tag in _BLOCK_TAGS:
            self._open_block(tag, dict(attrs))
        elif tag in ("br", "hr"):
            self._end_block()
        elif (
            tag in _IGNORED_TAGS
            or tag in _INLINE_TAGS
            and attrs
            and _is_unwanted_inline(dict(attrs))
        ):
            self._push(_Element(tag, len(self.blocks), is_unread=True))
        elif tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags.get(tag):
            while self._pop().tag != tag:
                pass
        elif tag == "a":
            self._in_link = False

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unread:
            self._text.append(data)
            self._own_chars += 0 if self._in_link else len(data.strip())

    def close(self) -> None:
        super().close()
        while len(self._open) > 1:
            self._pop()
        self._end_block()

    def _open_block(self, tag: str, attributes: dict) -> None:
        if (
            self._open[-1].tag == "p"
            or self._open[-1].tag in _HEADING_TAGS
            and tag in _PROSE_TAGS
        ):
            self._pop()
        if tag in _ITEM_TAGS and self._open[-1].tag == tag:
            self._pop()
        if self._open[-1].is_unread:
            return self._push(_Element(tag, len(self.blocks), is_unread=True))
        self._end_block()
        is_main = tag == "main" or attributes.get("role") == "main"
        element = _Element(tag, len(self.blocks), is_unread=_is_hidden(attributes))
        element.is_content, element.has_main = is_main or tag == "article", is_main
        if attributes or tag in _BOILERPLATE_TAGS:
            markers = _find_boilerplate_keywords(attributes) | (
                {tag} & _BOILERPLATE_TAGS
            )
            in_article = self._open_tags.get("article") or self._open_tags.get("main")
            element.looks_like_furniture = bool(
                markers - {"header"} if in_article else markers
            )
        # Following the HTML standard, treat a nested article as a comment on the outer article.
        element.looks_like_furniture |= tag == "article" and self._open_tags[tag] > 0
        self._push(element)

    def _push(self, element: _Element) -> None:
        self._open.append(element)
        self._open_tags[element.tag] += 1

    def _pop(self) -> _Element:
        if not self._open[-1].is_unread:
            self._end_block()
            self._in_link = False
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element.parts:
            element.end = len(self.blocks)
            content = "\n".join([element.tag, *element.parts]).encode()
            element.hash = xxhash.xxh64_intdigest(content) >> 1
            element.has_title |= element.tag == "h1"
            element.has_main |= element.is_content and element.has_title
            parent = self._open[-1]
            parent.parts.append(f"<{element.hash}>")
            parent.has_title |= element.has_title
            parent.has_main |= element.has_main
            self.elements.append(element)
        return element

    def _end_block(self) -> None:
        if self._text:
            if text := " ".join("".join(self._text).split()):
                self.blocks.append(_Block(text, self._open[-1].tag, self._own_chars))
                self._open[-1].parts.append(text)
            self._text, self._own_chars = [], 0


def _find_boilerplate_keywords(attributes: dict) -> set[str]:
    names = " ".join(filter(None, map(attributes.get, ("class", "id", "role"))))
    words = set(map(str.lower, _NAME_TOKEN_PATTERN.findall(names)))
    return _BOILERPLATE_KEYWORDS & (
        words - {"header"} if words & _ARTICLE_KEYWORDS else words
    )


def _is_hidden(attributes: dict) -> bool:
    style = attributes.get("style")
    return "hidden" in attributes or bool(style and _HIDDEN_STYLE_PATTERN.search(style))


def _is_unwanted_inline(attributes: dict) -> bool:
    """Return whether an inline element is hidden or boilerplate.

    "comment" and "header" are exempt because syntax highlighters use these classes for content.
    """
    return _is_hidden(attributes) or bool(
        _find_boilerplate_keywords(attributes) - {"comment", "header"}
    )
