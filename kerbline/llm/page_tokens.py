"""Tokenize HTML pages for template inference.

A token is a block element's start tag, its end tag, or a text block. A token's role is a hash of
the token and its path from the root, so an article paragraph and a footer paragraph get different
roles. Markup roles are even and text roles are odd. Malformed HTML is parsed leniently, in linear
time.
"""

import html
import re
from collections import Counter
from typing import NamedTuple

import xxhash

INLINE_TAGS = set(
    """a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q
    rp rt ruby s samp small source span strike strong sub sup time tt u var wbr""".split()
)
# Void and optional tags, which are treated only as word separators.
EMPTY_TAGS = set(
    "area base br col embed hr input link meta param track html head body".split()
)
# Open elements that each start tag implicitly closes. Any block element also closes a paragraph.
IMPLIED_END_TAGS = dict(
    li="li", dt="dt dd", dd="dt dd", td="td th", th="td th", tr="td th tr"
)
# Tag names and class, id or role keywords that indicate boilerplate.
BOILERPLATE_WORDS = set(
    """ad ads advert adverts advertisement advertising alert aside banner breadcrumb breadcrumbs
    button comment comments complementary consent contentinfo cookie cookies dialog footer masthead
    menu modal nav navbar navigation newsletter notice pagination popup promo related replies select
    share social sponsor sponsored subscribe svg""".split()
)
# Also boilerplate, but some sites wrap whole pages in these, so a nested article is still content.
WRAPPER_WORDS = {"form", "header", "sidebar", "widget"}
ARTICLE_NAMES = {"article", "main", "main-content"}
CONTENT_WORDS = set("article content entry main post story".split())
# Names such as `has-sidebar` describe the layout rather than the element itself.
_LAYOUT_NAME = re.compile(r"(?:^|[-_])(?:has|with|no|tag|category)[-_]")

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
    |(script|style|title|textarea|noscript|iframe|template)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    |(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?
    |[!?/][^>]*+>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_NAME_ATTRIBUTES = re.compile(
    r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)|'([^']*)|(\S*))""", re.I
)
_WORD = re.compile("[a-z]+")
_HIDDEN = re.compile(r"""\shidden(?:=|\s*$)|aria-hidden=.?true|display:\s*none""", re.I)


class Element(NamedTuple):
    """A block element. Other elements are referenced by index, where 0 (the root) means none.

    `article`, `furniture` and `wrapper` point to the nearest article, boilerplate and wrapper
    ancestor, including the element itself.
    """

    role: int = 0
    tag: str = ""
    parent: int = 0
    article: int = 0
    furniture: int = 0
    wrapper: int = 0
    is_content: bool = False

    def is_furniture(self, within: int = 0) -> bool:
        """Return whether markup below the ancestor `within` marks this element as boilerplate."""
        return max(self.furniture, self.wrapper) > within


class Block(NamedTuple):
    """A text block. `slot` is the role of its containing `element`."""

    role: int
    slot: int
    element: int
    text: str
    link_chars: int


class Page:
    """A parsed page: token `roles` in document order, `elements` (root first) and text `blocks`."""

    def __init__(self, source: str) -> None:
        self.roles: list[int] = []
        self.elements = [Element()]
        self.blocks: list[Block] = []
        self._open, self._open_tags = [0], Counter()
        self._pieces: list[str] = []
        self._in_link, self._link_chars = False, 0

        position = 0
        for match in _MARKUP.finditer(source):
            self._add_text(source[position : match.start()])
            position = match.end()
            if match[3]:
                self._add_tag(match[3].lower(), match[4], is_end=bool(match[2]))
        self._add_text(source[position:])
        self._end_block()
        while len(self._open) > 1:
            self._close()

    def _add_text(self, fragment: str) -> None:
        if fragment:
            self._pieces.append(_unescape(fragment))
            self._link_chars += len(fragment) * self._in_link

    def _add_tag(self, tag: str, attributes: str, is_end: bool) -> None:
        if tag == "a":
            self._in_link = not is_end and "href" in attributes.lower()
        elif tag in EMPTY_TAGS:
            self._pieces.append(" ")
        elif tag not in INLINE_TAGS:
            self._end_block()
            if not is_end:
                self._start(tag, attributes)
            if is_end or attributes.endswith(('"/', "'/", " /")) or attributes == "/":
                while self._open_tags[tag] and self._close() != tag:
                    continue

    def _start(self, tag: str, attributes: str) -> None:
        while self.elements[self._open[-1]].tag in (
            "p",
            *IMPLIED_END_TAGS.get(tag, "").split(),
        ):
            self._close()
        parent = self.elements[self._open[-1]]
        index = len(self.elements)
        names = (
            " ".join(map("".join, _NAME_ATTRIBUTES.findall(attributes))).lower().split()
        )
        # Skip names with digits, such as `post-17`, because they vary between pages.
        label = next((name for name in names if not re.search(r"\d", name)), "")
        role = _hash_role(f"{tag}.{label}", parent.role)
        article = index if tag == "article" else parent.article
        hints = _classify_element(
            index, tag, names, bool(_HIDDEN.search(attributes)), parent
        )
        self.elements.append(Element(role, tag, self._open[-1], article, *hints))
        self.roles.append(role)
        self._open.append(index)
        self._open_tags[tag] += 1

    def _close(self) -> str:
        element = self.elements[self._open.pop()]
        self.roles.append(element.role + 2)
        self._open_tags[element.tag] -= 1
        self._in_link = False
        return element.tag

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            slot = self.elements[self._open[-1]].role
            link_chars = min(self._link_chars, len(text))
            self.roles.append(_hash_role(text, slot) + 1)
            self.blocks.append(
                Block(self.roles[-1], slot, self._open[-1], text, link_chars)
            )
        self._pieces, self._link_chars = [], 0


def _classify_element(
    index: int, tag: str, names: list[str], is_hidden: bool, parent: Element
) -> tuple[int, int, bool]:
    """Return an element's nearest boilerplate and wrapper indices and its `is_content` flag."""
    semantic_names = " ".join(name for name in names if not _LAYOUT_NAME.search(name))
    words = {tag, *_WORD.findall(semantic_names)} - (
        {"header"} if parent.article else set()
    )
    outer_boilerplate = parent.furniture if tag != "main" else 0
    outer_wrapper = parent.wrapper if ARTICLE_NAMES.isdisjoint([tag, *names]) else 0
    return (
        (
            index
            if is_hidden or not words.isdisjoint(BOILERPLATE_WORDS)
            else outer_boilerplate
        ),
        index if not words.isdisjoint(WRAPPER_WORDS) else outer_wrapper,
        parent.is_content or not words.isdisjoint(CONTENT_WORDS),
    )


def _hash_role(label: str, parent_role: int) -> int:
    """Hash a label and its parent's role to a multiple of 4 that fits a signed 64-bit integer."""
    return xxhash.xxh3_64_intdigest(label.encode(), parent_role) >> 3 << 2


def _unescape(text: str) -> str:
    """Decode character references, truncating long numeric ones to avoid Python's digit limit."""
    if "&" not in text:
        return text
    return html.unescape(re.sub(r"&#(?=\d{9})0*(\d{1,8})\d*", r"&#\1", text))
