"""A lenient HTML parser that extracts a page's token stream and its text blocks, annotated from the markup.

It runs in linear time on any input and never raises.
"""

from __future__ import annotations

import html
import re
import sys
import zlib
from collections import Counter
from dataclasses import dataclass

# Page zones inferred from the markup, ordered from boilerplate (page chrome) to article content.
CHROME, UNMARKED, MAIN, ARTICLE = range(4)

# Element categories, based on the HTML standard and ARIA landmarks.
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li option td th tr".split())
_PARAGRAPHS = frozenset(
    "blockquote dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form menu nav object select svg template".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
# Keywords in class names and ids that commonly indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related share sidebar social "
    "sponsor sponsored subscribe".split()
)

_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|iframe)(?![\w-]).*?(?:</\1[^>]*(?:>|\Z)|\Z)
      | (/?[a-z](?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
      | [!?/][^>]*(?:>|\Z)
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_TAG_NAME = re.compile(r"/?([^\s/]+)")
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Python rejects integer strings with thousands of digits, and eight digits already exceed the Unicode range.
_LONG_NUMERIC_ENTITY = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_CAMEL_CASE_BOUNDARY = re.compile("(?<=[a-z])(?=[A-Z])")
_SELF_CLOSING = re.compile(r"""(?:^[^\s/]+|["'\s])/\Z""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(eq=False, slots=True)
class Container:
    """An element that contains paragraphs. `end` is the token offset in the page at which it closes."""

    end: int = sys.maxsize


@dataclass(slots=True)
class Block:
    """A run of text between block-level tags. `slot` is a hash of the path of its enclosing elements."""

    text: str
    first_token: int
    tokens: int
    slot: int
    zone: int
    container: Container
    is_link: bool
    is_title: bool


@dataclass(frozen=True)
class _Tag:
    name: str
    token: str
    closes: bool
    is_empty: bool
    zone: int


class PageParser:
    """Parses HTML pages one at a time, caching parsed tags across pages."""

    def __init__(self) -> None:
        self._tags: dict[str, _Tag] = {}

    def read(self, page: str) -> tuple[str, list[Block]]:
        """Return the page's block-level tags and words joined by spaces, and its text blocks in document order."""
        page_state = _PageParseState()
        parts = _MARKUP.split(page.removeprefix("\ufeff"))
        for text, raw_tag in zip(parts[::3], [*parts[2::3], "br"]):
            if text:
                page_state.add_text(
                    html.unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", text))
                    if "&" in text
                    else text
                )
            if raw_tag:
                tag = self._tags.get(raw_tag) or self._tags.setdefault(
                    raw_tag, _parse_tag(raw_tag)
                )
                page_state.add_tag(tag)
        return " ".join(page_state.stream), page_state.blocks


class _PageParseState:
    def __init__(self) -> None:
        self.stream: list[str] = []
        self.blocks: list[Block] = []
        self._tokens = 0
        self._open = [("", 0, UNMARKED, Container())]
        self._depths: Counter[str] = Counter()
        self._texts: list[str] = []
        self._linked = 0
        self._zone = UNMARKED

    def add_text(self, text: str) -> None:
        zone = self._open[-1][2]
        if zone != self._zone:
            self._end_block()
            self._zone = zone
        self._texts.append(text)
        if self._depths["a"]:
            self._linked += len(text.strip())

    def add_tag(self, tag: _Tag) -> None:
        is_block = tag.name not in _INLINE
        if is_block:
            self._end_block()
            self.stream.append(tag.token)
            self._tokens += 1
        if tag.closes:
            self._close(tag.name)
        elif not tag.is_empty:
            if is_block:
                self._close("p")
            if tag.name == "a" or (
                tag.name == self._open[-1][0] and tag.name in _IMPLICITLY_CLOSED_TAGS
            ):
                self._close(tag.name)
            _, path_hash, zone, container = self._open[-1]
            if tag.zone == MAIN:
                zone = max(zone, MAIN)
            elif zone != CHROME and tag.zone != UNMARKED:
                zone = tag.zone
            elif tag.name == "header" and zone == UNMARKED:
                zone = CHROME
            if is_block:
                path_hash = zlib.crc32(tag.token.encode(), path_hash)
                container = container if tag.name in _PARAGRAPHS else Container()
            self._open.append((tag.name, path_hash, zone, container))
            self._depths[tag.name] += 1

    def _close(self, name: str) -> None:
        """Close the innermost open element with this name, and its descendants. No-op if none is open."""
        depth = self._depths[name]
        while depth and self._depths[name] == depth:
            closed_name, _, _, container = self._open.pop()
            self._depths[closed_name] -= 1
            if container is not self._open[-1][3]:
                container.end = self._tokens

    def _end_block(self) -> None:
        if self._texts and (words := "".join(self._texts).split()):
            text = " ".join(words)
            _, path_hash, _, container = self._open[-1]
            is_link = self._linked >= 0.7 * len(text)
            is_title = self._depths["h1"] > 0
            self.blocks.append(
                Block(
                    text,
                    self._tokens,
                    len(words),
                    path_hash,
                    self._zone,
                    container,
                    is_link,
                    is_title,
                )
            )
            self.stream.append(text)
            self._tokens += len(words)
        self._texts, self._linked = [], 0


def _parse_tag(raw_tag: str) -> _Tag:
    name_match = _TAG_NAME.match(raw_tag)
    name = name_match[1].lower()
    if raw_tag[0] == "/":
        return _Tag(name, f"</{name}>", True, False, UNMARKED)
    raw_attributes = _ATTRIBUTE.findall(raw_tag, name_match.end())
    attributes = {
        key.lower(): _CAMEL_CASE_BOUNDARY.sub("-", "".join(values)).lower()
        for key, *values in raw_attributes
    }
    labels = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    # Skip classes such as "has-sidebar" or "tag-social", which describe the content rather than name a page region.
    keywords = re.findall(
        "[a-z]+",
        " ".join(
            x for x in labels if not re.match("(has|with|no|tag|category)[-_]", x)
        ),
    )
    if "hidden" in attributes or _HIDDEN_STYLE.search(attributes.get("style", "")):
        zone = CHROME
    elif name in ("html", "body"):
        zone, keywords = UNMARKED, []
    elif name == "main" or attributes.get("role") == "main":
        zone = MAIN
    elif (
        name in _BOILERPLATE_TAGS
        or attributes.get("role") in _BOILERPLATE_ROLES
        or not _BOILERPLATE_NAMES.isdisjoint(keywords)
    ):
        zone = CHROME
    else:
        zone = (
            ARTICLE
            if name == "article" or attributes.get("itemprop") == "article-body"
            else UNMARKED
        )
    is_empty = name in _VOID or bool(_SELF_CLOSING.search(raw_tag))
    return _Tag(name, f"<{'.'.join([name, *keywords[:1]])}>", False, is_empty, zone)
