"""Parse HTML into text blocks and a pattern tree describing the page's block-level structure."""

import re
from collections import Counter
from functools import lru_cache
from heapq import nlargest
from html import unescape
from typing import NamedTuple
from zlib import crc32

from daysweep.llm.extraction.vocabulary import (
    BLOCK_TAGS,
    BOILERPLATE_TAGS,
    BOILERPLATE_WORDS,
    HEADING_TAGS,
    IMPLIED_END_TAGS,
    NON_CONTENT_TAGS,
    VOID_TAGS,
)
from daysweep.llm.extraction.wrappers import TEXT, Pattern, Slot, fold_repetitions

# Deeper elements still delimit and classify their text, but add no levels to the tree.
MAX_DEPTH = 48
# A page's fingerprint covers its headline and this many of its longest blocks. A single block
# could be template text.
_MIN_EVIDENCE_BLOCKS = 3

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        ({"|".join(NON_CONTENT_TAGS)})(?=[\s>]){_ATTRIBUTES}(?<!/)>.*?(?:</\1\s*>|\Z)
        |(/?[a-z][^\s/>]*+{_ATTRIBUTES})(?:>|\Z)
        |!--.*?(?:-->|\Z)
        |[!?][^>]*+(?:>|\Z)
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
# Python rejects integer strings with thousands of digits, and no code point is that large.
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,}")
_TAG_NAME = re.compile(r"/?([^\s/]+)")
_ATTRIBUTE = re.compile(r"""([\w-]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Matches generated names such as x3ad9 and state classes such as has-sidebar.
_UNINFORMATIVE_NAME = re.compile(
    r"\b[^\W_]*?\d[^\W\d_][^\W_]*|\b(?:has|no|with|without)[-_]\S+"
)
_NUMERIC_SUFFIX = re.compile(r"[-_]\d+$")
_DISPLAY_NONE = re.compile(r"display\s*:\s*none", re.IGNORECASE)


class Page(NamedTuple):
    """A page's text blocks in document order, and the pattern whose slots store their indices."""

    blocks: list[str]
    pattern: Pattern


class _Tag(NamedTuple):
    name: str
    closes: bool
    label: str
    is_furniture: bool
    is_block: bool
    leads_away: bool


def parse_page(html: str) -> Page:
    """Parse any string as HTML, ignoring unmatched end tags and closing open elements at the end."""
    parser = _PageParser()
    tokens = _MARKUP.split(_OVERSIZED_CHAR_REFERENCE.sub("&#65533", html))
    for text, markup in zip(tokens[0::3], tokens[2::3]):
        if text:
            parser.add_text(text)
        if markup:
            parser.add_tag(
                _parse_tag(markup) if len(markup) > 200 else _parse_tag_cached(markup)
            )
    parser.add_text(tokens[-1])
    return parser.finish()


def checksum(text: str) -> int:
    """Return the CRC-32 checksum that identifies a text block within a slot."""
    return crc32(text.encode())


def _parse_tag(markup: str) -> _Tag:
    match = _TAG_NAME.match(markup)
    name = match[1].lower()
    attributes = {
        key.lower(): "".join(value)
        for key, *value in _ATTRIBUTE.findall(markup, match.end())
    }
    # A heading's id is usually a slug of its text, so it does not indicate the element's role.
    keys = ("class", "role") if name in HEADING_TAGS else ("class", "id", "role")
    names = " ".join(attributes.get(key, "") for key in keys)
    words = map(str.lower, _NAME_WORD.findall(_UNINFORMATIVE_NAME.sub("", names)))
    is_boilerplate = name not in ("html", "body") and (
        name in BOILERPLATE_TAGS
        or not BOILERPLATE_WORDS.isdisjoint(words)
        or "hidden" in attributes
        or _DISPLAY_NONE.search(attributes.get("style", "")) is not None
    )
    label = ".".join(
        [name, *(_NUMERIC_SUFFIX.sub("", token) for token in names.split()[:1])]
    )
    is_block = (
        is_boilerplate or name in BLOCK_TAGS or "-" in name
    ) and name not in VOID_TAGS
    label += "!" * is_boilerplate
    links_off_page = not attributes.get("href", "#").startswith("#")
    return _Tag(name, markup[0] == "/", label, is_boilerplate, is_block, links_off_page)


_parse_tag_cached = lru_cache(maxsize=1 << 14)(_parse_tag)


class _PageParser:
    def __init__(self) -> None:
        self._blocks: list[str] = []
        self._plain_blocks: list[str] = []
        self._open = [Pattern("page", "page")]
        self._n_open: Counter[str] = Counter()
        self._n_furniture = 0
        self._n_deep_furniture = 0
        self._pieces: list[str] = []
        self._in_link = False
        self._n_linked = 0
        self._headline = ""
        # Shared by all slots. finish() appends the page fingerprint once parsing is complete.
        self._witnesses: list[int] = []

    def add_text(self, text: str) -> None:
        self._pieces.append(unescape(text))
        if self._in_link:
            self._n_linked += len(text.strip())

    def add_tag(self, tag: _Tag) -> None:
        if tag.closes and self._n_open[tag.name]:
            self._end_block()
            while self._close() != tag.name:
                continue
            self._in_link = False
        elif tag.is_block and not tag.closes:
            self._end_block()
            implied_end_tags = IMPLIED_END_TAGS.get(tag.name, ())
            while self._open[-1].tag in implied_end_tags or (
                self._open[-1].tag == "p" and tag.name in BLOCK_TAGS
            ):
                self._close()
                self._in_link = False
            self._n_furniture += tag.is_furniture
            self._n_deep_furniture += tag.is_furniture and len(self._open) > MAX_DEPTH
            self._open.append(Pattern(tag.name, tag.label, tag.is_furniture))
            self._n_open[tag.name] += 1
        elif tag.name == "a":
            is_heading_anchor = (
                self._open[-1].tag in HEADING_TAGS and not tag.leads_away
            )
            self._in_link = not (tag.closes or is_heading_anchor)
        elif tag.is_block or tag.name in ("br", "hr"):
            self._pieces.append(" ")

    def finish(self) -> Page:
        self._end_block()
        while len(self._open) > 1:
            self._close()
        # Duplicate articles share a fingerprint, so their text is not mistaken for template text.
        longest_blocks = nlargest(
            _MIN_EVIDENCE_BLOCKS, self._plain_blocks or self._blocks, key=len
        )
        self._witnesses.append(checksum(self._headline + "".join(longest_blocks)))
        root = self._open[0]
        root.parts = fold_repetitions(root.parts)
        return Page(self._blocks, root)

    def _end_block(self) -> None:
        if not self._pieces:
            return
        text = " ".join("".join(self._pieces).split())
        if text and not self._n_deep_furniture:
            n_chars = len(text)
            n_linked = min(self._n_linked, n_chars)
            literals = {checksum(text): n_chars}
            slot = Slot(
                1, n_chars, n_linked, literals, self._witnesses, [len(self._blocks)]
            )
            parent = self._open[min(len(self._open) - 1, MAX_DEPTH)]
            parent.parts.append(Pattern(TEXT, TEXT, slot=slot))
            self._blocks.append(text)
            if not self._n_furniture:
                self._plain_blocks.append(text)
            if self._open[-1].tag == "h1":
                self._headline = text
        self._pieces, self._n_linked = [], 0

    def _close(self) -> str:
        element = self._open.pop()
        self._n_open[element.tag] -= 1
        self._n_furniture -= element.is_furniture
        self._n_deep_furniture -= element.is_furniture and len(self._open) > MAX_DEPTH
        if element.parts:
            element.parts = fold_repetitions(element.parts)
            self._open[-1].parts.append(element)
        return element.tag
