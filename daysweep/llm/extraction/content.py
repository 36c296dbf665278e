"""Identify the wrapper slots that contain the main content, using per-host statistics.

A slot's weight is its average text length per page, excluding link text and constant text. The
article is located by descending the wrapper tree, guided by the headline and these weights.
"""

from collections.abc import Iterator
from dataclasses import dataclass

from daysweep.llm.extraction.markup import checksum, parse_page
from daysweep.llm.extraction.vocabulary import HEADING_TAGS, PROSE_TAGS, TABLE_TAGS
from daysweep.llm.extraction.wrappers import (
    MAX_SUPPORTING_PAGES,
    TEXT,
    Pattern,
    generalise,
)

# Weight multiplier for lists of similar records, such as comments or teasers.
_RECORD_WEIGHT = 0.1
# Fraction of an element's weight above which its direct prose, or the child containing its
# headline, is treated as the article.
_ARTICLE_SHARE = 0.25
_MAX_LINK_DENSITY = 0.6
_SIGNATURE_SHARE = 0.25
# Some sites wrap the whole page in a form. Detect this by the form's fraction of all text blocks.
_PAGE_FORM_SHARE = 0.8


@dataclass(slots=True)
class _Region:
    """A wrapper subtree present on the current page. Sizes are per page and exclude boilerplate."""

    pattern: Pattern
    parts: list["_Region"]
    weight: float = 0.0
    n_chars: float = 0.0
    n_linked: float = 0.0
    n_slots: int = 0
    n_blocks: int = 0
    n_witnesses: int = 0
    record_weight: float = 0.0
    headline_weight: float = 0.0
    has_main: bool = False
    is_furniture: bool = False

    @property
    def is_prose(self) -> bool:
        """Whether the region is prose or a run of containers used as paragraphs."""
        pattern = self.pattern
        is_run = (
            pattern.repeated and not self.record_weight and not self.headline_weight
        )
        return bool(pattern.slot) or pattern.tag in PROSE_TAGS or is_run

    @property
    def is_linked(self) -> bool:
        """Whether the region exceeds the maximum link density."""
        return self.n_linked > _MAX_LINK_DENSITY * self.n_chars

    @property
    def body_weight(self) -> float:
        """The region's weight, excluding the headline."""
        return self.weight - self.headline_weight


def extract_main_text(html: str, wrapper: Pattern | None = None) -> str:
    """Extract a page's article text, joining its blocks with spaces.

    The page does not have to be one of those used to infer the wrapper. Without a wrapper, only
    the page's own structure and statistics are used.
    """
    blocks, pattern = parse_page(html)
    page = _measure_region(
        generalise(wrapper, pattern) if wrapper else pattern, len(blocks)
    )
    if page is None:
        return ""
    page.parts = [child for child in page.parts if not _is_masthead(child, page)]
    article, headline_region = _locate(page)
    selected = list(_iter_content_blocks(article.parts, blocks, article, article))
    if selected and not article.headline_weight and headline_region.headline_weight:
        selected += sorted(
            i for i in _iter_headlines(headline_region) if i < min(selected)
        )[-1:]
        lead = [
            child
            for child in headline_region.parts
            if child.pattern.tag == "p" and headline_region is not page
        ]
        selected += _iter_content_blocks(lead, blocks, headline_region, article)
    return " ".join([blocks[i] for i in sorted(selected)])


def _measure_region(pattern: Pattern, n_blocks: int) -> _Region | None:
    if slot := pattern.slot:
        if not slot.blocks:
            return None
        n_chars = slot.n_chars / slot.n_pages
        n_linked = slot.n_linked / slot.n_pages
        n_constant = sum(slot.literals.values()) if len(slot.witnesses) > 1 else 0
        weight = max(0.0, n_chars - n_linked - n_constant)
        counts = 1, len(slot.blocks), len(slot.witnesses)
        return _Region(pattern, [], weight, n_chars, n_linked, *counts)

    children = [
        measured
        for child in pattern.parts
        if (measured := _measure_region(child, n_blocks))
    ]
    if not children:
        return None
    region = _Region(pattern, [child for child in children if not child.is_furniture])
    region.n_slots = sum(child.n_slots for child in children)
    region.n_blocks = sum(child.n_blocks for child in children)
    region.n_witnesses = max(child.n_witnesses for child in children)
    region.has_main = pattern.tag == "main"
    for child in region.parts:
        region.weight += child.weight
        region.n_chars += child.n_chars
        region.n_linked += child.n_linked
        region.record_weight += child.record_weight
        region.headline_weight += child.headline_weight
        region.has_main |= child.has_main
    if pattern.tag == "h1":
        region.headline_weight = region.weight
    region.has_main |= pattern.tag == "article" and region.headline_weight > 0
    if _is_record_list(region):
        region.weight = region.record_weight = region.weight * _RECORD_WEIGHT
    elif _is_titled_list(region):
        region.weight = max(region.record_weight, region.weight * _RECORD_WEIGHT)
    region.is_furniture = pattern.is_furniture and not _encloses_article(
        region, n_blocks
    )
    return region


def _encloses_article(region: _Region, n_blocks: int) -> bool:
    """Return whether the region contains the article, even if it is marked as boilerplate."""
    tag = region.pattern.tag
    is_page_form = tag == "form" and region.n_blocks > _PAGE_FORM_SHARE * n_blocks
    has_headline = region.headline_weight > 0 and tag not in (
        "aside",
        "dialog",
        "footer",
        "nav",
    )
    return has_headline or region.has_main or is_page_form


def _is_masthead(region: _Region, page: _Region) -> bool:
    """Return whether the headline is likely the site name, with no second page to show it varies."""
    is_minor = region.body_weight < _ARTICLE_SHARE * page.body_weight
    return (
        region.pattern.is_furniture
        and region.n_witnesses == 1
        and is_minor
        and not region.has_main
    )


def _is_record_list(region: _Region) -> bool:
    """Return whether the region repeats multi-field records, excluding article sections and tables."""
    pattern = region.pattern
    if not pattern.repeated or region.n_slots < 2 or region.headline_weight:
        return False
    if pattern.tag in TABLE_TAGS or pattern.tag in PROSE_TAGS - {"li"}:
        return False
    if pattern.parts[0].tag in ("h2", "h3") and pattern.tag != "article":
        return any(child.is_linked for child in region.parts[:1])
    return _has_byline(region) or any(
        _is_field(child, pattern) for child in pattern.parts
    )


def _is_titled_list(region: _Region) -> bool:
    """Return whether containers repeat under a constant heading, such as "Readers say"."""
    if len(region.parts) < 2 or region.headline_weight or region.has_main:
        return False
    heading, *items = region.parts
    is_constant = heading.pattern.tag in HEADING_TAGS - {"h1"} and not heading.weight
    are_containers = all(item.pattern.tag not in PROSE_TAGS | {TEXT} for item in items)
    return (
        is_constant
        and not heading.n_linked
        and are_containers
        and items[0].pattern.repeated
    )


def _has_byline(item: _Region) -> bool:
    """Return whether a short text node, such as a commenter's name, precedes the paragraphs."""
    tags = [child.pattern.tag for child in item.parts[:2]]
    return (
        tags == [TEXT, "p"] and item.parts[0].n_chars < _SIGNATURE_SHARE * item.n_chars
    )


def _is_field(node: Pattern, container: Pattern) -> bool:
    """Return whether the node may be a field, such as a name or date, not plain prose or a table."""
    if node.slot:
        return container.label != "li"
    if node.tag == "p":
        return node.label != "p"
    return node.tag in HEADING_TAGS or node.tag not in PROSE_TAGS | TABLE_TAGS


def _locate(page: _Region) -> tuple[_Region, _Region]:
    """Return the article region and the deepest region on its path that contains a headline."""
    region = headline_region = page
    while region.pattern.tag != "article" and (child := _select_content_child(region)):
        region = child
        headline_region = region if region.headline_weight else headline_region
    return region, headline_region


def _select_content_child(region: _Region) -> _Region | None:
    containers = [child for child in region.parts if not child.is_prose]
    containers.sort(key=lambda child: (not child.has_main, -child.body_weight))
    threshold = _ARTICLE_SHARE * region.body_weight
    for child in containers:
        is_candidate = child.pattern.tag == "article" or child.headline_weight
        if child.has_main or (is_candidate and child.body_weight > threshold):
            return child
    prose_weight = sum(child.body_weight for child in region.parts if child.is_prose)
    if (
        region.pattern.tag == "main"
        or prose_weight > threshold
        or not (containers and containers[0].weight)
    ):
        return None
    label = containers[0].pattern.label
    spans_siblings = label not in ("div", "td", "tr", "table") and any(
        child.pattern.label == label and child.weight for child in containers[1:]
    )
    return (
        None
        if spans_siblings or _is_headed_body(region, containers[0])
        else containers[0]
    )


def _is_headed_body(region: _Region, body: _Region) -> bool:
    """Return whether the region consists only of a subheading and its body text."""
    first, *rest = (child for child in region.parts if child.weight)
    has_heading = first.pattern.tag in ("h2", "h3") and len(rest) == 1
    return has_heading and not body.headline_weight and not _select_content_child(body)


def _iter_content_blocks(
    children: list[_Region], blocks: list[str], parent: _Region, article: _Region
) -> Iterator[int]:
    for child in children:
        slot = child.pattern.slot
        if not slot:
            if not _is_embedded_boilerplate(child, article):
                yield from _iter_content_blocks(child.parts, blocks, child, article)
        elif slot.literals and len(slot.witnesses) >= _min_template_support(
            parent, article
        ):
            yield from (
                i for i in slot.blocks if checksum(blocks[i]) not in slot.literals
            )
        else:
            yield from slot.blocks


def _is_embedded_boilerplate(region: _Region, article: _Region) -> bool:
    """Return whether a region inside the article is a list of links or records."""
    tag = region.pattern.tag
    if tag in TABLE_TAGS - {"table"} or tag in PROSE_TAGS - {"ol", "ul"}:
        return False
    is_mostly_records = (
        2 * region.record_weight > region.weight and article.body_weight > region.weight
    )
    return is_mostly_records or region.is_linked


def _min_template_support(element: _Region, article: _Region) -> float:
    """Return how many distinct pages must contain a text for it to count as template text."""
    if element.pattern.tag in TABLE_TAGS | {"h1"} or not article.body_weight:
        return float("inf")
    if element is article or element.pattern.label in PROSE_TAGS:
        return MAX_SUPPORTING_PAGES
    return 2


def _iter_headlines(region: _Region, in_headline: bool = False) -> Iterator[int]:
    if region.pattern.slot:
        yield from region.pattern.slot.blocks
    in_headline = in_headline or region.pattern.tag == "h1"
    for child in region.parts:
        if in_headline or child.headline_weight:
            yield from _iter_headlines(child, in_headline)
