"""Parse an HTML page into text blocks and classify each by its enclosing markup."""

import re
from collections import Counter
from enum import IntEnum
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# HTML element categories: inline (no line break), void (no end tag), invisible (no rendered text)
# and boilerplate.
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr
    q rp rt ruby s samp small span strike strong sub sup time tt u var wbr""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object script select style svg
    template textarea title video""".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
# Start tags that implicitly close an open element whose end tag is optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in a class, id or role that indicate boilerplate, article content, or just a state.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising alertdialog banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies copyright dialog footer
    masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related
    search share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
_ARTICLE_WORDS = frozenset("article articlebody entry post story".split())
_STATE_WORDS = frozenset(
    "category closed enabled has is no open tag with without".split()
)
# Anything that starts like markup matches, up to the end of the page if unterminated, as in a
# browser. This keeps parsing time linear on any input, unlike Python's built-in HTML parser.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<raw>script|style|textarea|title)(?=[\s/>]).*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)
      (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
    | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
# Eight digits suffice to detect an out-of-range character reference; thousands would fail to decode.
_LONG_REFERENCE = re.compile(r"&#0*([0-9]{8})[0-9]*")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Zone(IntEnum):
    """A block's markup-based classification. Only `<main>` can have a lower zone than its parent."""

    UNMARKED = 0
    MAIN = 1
    ARTICLE = 2
    FURNITURE = 3
    UNSEEN = 4


class Block(NamedTuple):
    """A block's text, its zone, and whether it is mostly links.

    `tags` holds the start tags since the previous block, and `shared_depth` is the number of
    ancestor elements shared with that block.
    """

    text: str
    tags: str
    zone: Zone
    is_links: bool
    shared_depth: int


def parse_blocks(html: str) -> list[Block]:
    """Return the visible blocks in document order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    position = int(html.startswith("\N{BYTE ORDER MARK}"))
    for markup in _MARKUP.finditer(html):
        parser.add_text(html[position : markup.start()])
        position = markup.end()
        if markup["end"]:
            parser.end_element(markup["tag"].lower())
        elif markup["tag"]:
            parser.start_element(markup["tag"].lower(), markup["attributes"])
    parser.add_text(html[position:])
    parser.end_block()
    return parser.blocks


class _BlockParser:
    """Tracks a stack of open elements, tolerating missing and unmatched end tags as browsers do."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._open = [("", Zone.UNMARKED)]
        self._depths: Counter[str] = Counter()
        self._tags: list[str] = []
        self._parts: list[str] = []
        self._zone = Zone.UNMARKED
        self._linked = 0
        self._shared_depth = self._least_depth = 0

    def start_element(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.add_text(" ")
        elif tag not in _INLINE_TAGS and tag not in _INVISIBLE_TAGS:
            self.end_block()
            self._close_implied_by(tag)
        self._tags.append(f"<{tag}>")
        if tag not in _VOID_TAGS and (
            tag in _INLINE_TAGS or not attributes.endswith("/")
        ):
            self._open.append(
                (tag, _classify_element(tag, attributes, around=self._open[-1][1]))
            )
            self._depths[tag] += 1

    def end_element(self, tag: str) -> None:
        if tag not in _INLINE_TAGS and tag not in _INVISIBLE_TAGS:
            self.end_block()
        if self._depths[tag]:
            while self._pop() != tag:
                pass

    def add_text(self, data: str) -> None:
        zone = self._open[-1][1]
        if zone == Zone.UNSEEN or not data or (not self._parts and data.isspace()):
            return
        if zone < self._zone == Zone.FURNITURE:
            self.end_block()
        if not self._parts:
            self._zone, self._shared_depth = zone, self._least_depth
            self._least_depth = len(self._open)
        if zone < Zone.FURNITURE or self._zone == Zone.FURNITURE:
            self._parts.append(unescape(_LONG_REFERENCE.sub(r"&#\1", data)))
            self._linked += len(data.strip()) if self._depths["a"] else 0

    def end_block(self) -> None:
        if not self._parts:
            return
        if text := " ".join("".join(self._parts).split()):
            tags = " ".join(self._tags)
            is_mostly_links = 2 * self._linked > len(text)
            self.blocks.append(
                Block(text, tags, self._zone, is_mostly_links, self._shared_depth)
            )
        self._tags, self._parts, self._linked = [], [], 0

    def _close_implied_by(self, tag: str) -> None:
        while self._depths["p"] and self._open[-1][0] not in _INVISIBLE_TAGS:
            self._pop()
        while self._open[-1][0] in _IMPLIED_END_TAGS.get(tag, ()):
            self._pop()

    def _pop(self) -> str:
        tag, _ = self._open.pop()
        self._depths[tag] -= 1
        self._least_depth = min(self._least_depth, len(self._open))
        return tag


def _classify_element(tag: str, attributes: str, around: Zone) -> Zone:
    if tag in _INVISIBLE_TAGS or around == Zone.UNSEEN:
        return Zone.UNSEEN
    if tag in ("html", "body"):
        return around
    if tag == "main":
        return Zone.MAIN
    if tag in _BOILERPLATE_TAGS or (tag == "header" and around == Zone.UNMARKED):
        return Zone.FURNITURE
    zones = [around, Zone.ARTICLE] if tag == "article" else [around]
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name == "hidden" or (name == "style" and _HIDDEN_STYLE.search(value)):
            return Zone.UNSEEN
        if name in ("class", "id", "role", "itemprop"):
            zones += map(_classify_name, value.split())
    return max(zones)


@lru_cache(maxsize=4096)
def _classify_name(name: str) -> Zone:
    words = [word.lower() for word in _WORD.findall(name)]
    if not words or _STATE_WORDS.intersection(words):
        return Zone.UNMARKED
    if _BOILERPLATE_WORDS.intersection(words):
        return Zone.FURNITURE
    if words[0] in _ARTICLE_WORDS and words[1:] in (
        [],
        ["body"],
        ["content"],
        ["text"],
    ):
        return Zone.ARTICLE
    return Zone.MAIN if words in (["main"], ["main", "content"]) else Zone.UNMARKED
