"""Parse HTML into a sequence of tokens and text blocks, tolerating malformed markup.

A token represents a block element's start tag, its end tag, or a block of text. Its hash includes
the path of ancestor elements, so the same tag or text under different paths gets different tokens.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable
from functools import lru_cache, partial
from html import unescape
from typing import NamedTuple

from xxhash import xxh64_intdigest

# The two lowest bits of a token encode its kind.
START, END, TEXT = 0, 1, 2
KIND_BITS = 3

# HTML elements that are not rendered as text, line break elements, and block-level elements.
_HIDDEN_TAGS = "script style title textarea noscript template iframe svg".split()
_BREAK_TAGS = frozenset("br hr".split())
_BLOCK_TAGS = frozenset(
    "address article aside blockquote button caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p "
    "pre section select summary table tbody td tfoot th thead tr ul".split()
)
# Open elements that each start tag implicitly closes. Other block tags close only a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
    "button": set(),
    "select": set(),
}
# Tags and class, id or role keywords that identify boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies footer header masthead menu modal "
    "nav navbar navigation newsletter notice pagination popup promo related replies share sidebar "
    "social sponsor sponsored subscribe widget".split()
)
# Keywords indicating that a name describes a layout or topic rather than the element's purpose.
_MODIFIER_WORDS = frozenset("category has layout no tag with without".split())
_ARTICLE_WORDS = frozenset("article entry post story".split())

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_PATTERN = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"
    rf"|({'|'.join(_HIDDEN_TAGS)})(?![\w-]){_ATTRIBUTES_PATTERN}(?:(?<=/)>|.*?(?:</\1\s*>|\Z))"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?)",
    re.ASCII | re.IGNORECASE | re.DOTALL,
)
_CLASS_ID_ROLE_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+))"""
)
_WORD_PATTERN = re.compile("[a-z]+")
_ELEMENT_CACHE_SIZE = 20_000


class Element(NamedTuple):
    """An open block element, classified from its own markup and that of its ancestors."""

    tag: str
    token: int
    # Space-separated boilerplate markers, or "" if the element is not boilerplate.
    furniture: str
    # The most specific enclosing landmark: "article", "main", or "" if there is none.
    landmark: str


class Block(NamedTuple):
    """Text between block boundaries. ``place`` is the index of its token in the page."""

    place: int
    text: str
    link_chars: int
    element: Element

    @property
    def prose_chars(self) -> int:
        """The number of characters outside links, or 0 for a boilerplate block."""
        return 0 if self.element.furniture else max(0, len(self.text) - self.link_chars)


class Page:
    """A page parsed into ``tokens`` and ``blocks``. Every start token has a matching end token."""

    def __init__(
        self, html: str, child: Callable[[Element, str, str], Element]
    ) -> None:
        self._child = child
        self.tokens: list[int] = []
        self.blocks: list[Block] = []
        self._open = [Element("", 0, "", "")]
        self._open_tags: dict[str, int] = defaultdict(int)
        self._parts: list[str] = []
        self._link_chars = 0

        in_link = False
        leading_text, *rest = _MARKUP_PATTERN.split(
            html.removeprefix("\N{BYTE ORDER MARK}")
        )
        self._parts.append(unescape(leading_text))
        for slash, tag, attributes, text in zip(
            rest[1::5], rest[2::5], rest[3::5], rest[4::5]
        ):
            tag = tag and tag.lower()
            if tag in _BLOCK_TAGS:
                if self._parts:
                    self._end_block()
                if slash:
                    self._close(tag)
                    in_link = False
                else:
                    self._start(tag, attributes)
            elif tag in _BREAK_TAGS:
                self._end_block()
            elif tag == "a":
                in_link = not slash
            if text:
                self._parts.append(unescape(text))
                self._link_chars += len(self._parts[-1]) * in_link
        self._end_block()
        while len(self._open) > 1:
            self._pop()

    def _start(self, tag: str, attributes: str) -> None:
        while self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
            self._pop()
        element = self._child(self._open[-1], tag, attributes)
        self._open.append(element)
        self._open_tags[tag] += 1
        self.tokens.append(element.token)

    def _close(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass

    def _pop(self) -> str:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        self.tokens.append(element.token | END)
        return element.tag

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(
                Block(len(self.tokens), text, self._link_chars, self._open[-1])
            )
            self.tokens.append(_hash_token(self._open[-1], text, TEXT))
        self._parts, self._link_chars = [], 0


def make_page_parser() -> Callable[[str], Page]:
    """Return a page parser that caches elements shared across pages."""
    return partial(Page, child=lru_cache(_ELEMENT_CACHE_SIZE)(_child))


def _hash_token(parent: Element, content: str, kind: int) -> int:
    return xxh64_intdigest(content.encode(), parent.token) >> 3 << 2 | kind


def _child(parent: Element, tag: str, attributes: str) -> Element:
    """Build a child element. Digits in class, id and role often vary by page and are ignored."""
    names = (
        " ".join(
            map("".join, _CLASS_ID_ROLE_PATTERN.findall(attributes.lower()))
        ).split()
        if attributes
        else ()
    )
    words = [
        word
        for name_words in map(_WORD_PATTERN.findall, names)
        if _MODIFIER_WORDS.isdisjoint(name_words)
        for word in name_words
    ]
    markers = _BOILERPLATE_WORDS.intersection(words) | _BOILERPLATE_TAGS.intersection(
        [tag]
    )
    if parent.landmark == "article" or _ARTICLE_WORDS.intersection(words):
        # An article's own header contains its title, so it is not boilerplate.
        markers -= {"header"}
    inherited = parent.furniture
    landmark = parent.landmark
    if tag == "main":
        inherited = ""
        markers = frozenset()
        landmark = landmark or "main"
    elif tag == "article":
        # Some sites wrap the whole page in a form.
        inherited = "" if inherited == "form" else inherited
        landmark = "article"
    boilerplate = " ".join(sorted(markers)) or inherited
    return Element(
        tag, _hash_token(parent, " ".join([tag, *words]), START), boilerplate, landmark
    )
