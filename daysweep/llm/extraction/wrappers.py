"""Represent and merge wrappers: union-free regular expressions over tags and text.

Two expressions are aligned level by level. Text that differs becomes a slot. An unmatched element
becomes a repetition if it resembles its neighbour, and is marked optional otherwise.
"""

import heapq
import json
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from itertools import groupby

from daysweep.llm.extraction.vocabulary import PROSE_TAGS

TEXT = "#text"
MAX_SUPPORTING_PAGES = 8

# Treat this many consecutive similar containers as a list, even without a second page showing
# that their count varies.
_MIN_LIST_ITEMS = 6
# Lower threshold for containers that all have the same fields.
_MIN_RECORDS = 3
# Only a slot inferred from a single long page has more literals than this.
_MAX_LITERALS = 128


@dataclass(slots=True)
class Slot:
    """Statistics for a text position, aggregated over `n_pages` pages.

    `literals` maps checksum to length for text present on all those pages. `witnesses` is a bounded
    sample of their distinct fingerprints. `blocks` holds text block indices for the current page.
    """

    n_pages: int
    n_chars: int
    n_linked: int
    literals: dict[int, int]
    witnesses: list[int]
    blocks: list[int] = field(default_factory=list)

    @property
    def is_linked(self) -> bool:
        """Whether more than half of the slot's text is link text."""
        return 2 * self.n_linked > self.n_chars


@dataclass(slots=True)
class Pattern:
    """An element with children (`parts`), or a text slot. Adjacent repeated children form one group.

    The `label` is the tag plus its first class or its id. Only nodes with equal labels are aligned.
    """

    tag: str
    label: str
    is_furniture: bool = False
    parts: list["Pattern"] = field(default_factory=list)
    slot: Slot | None = None
    optional: bool = False
    repeated: bool = False


def generalise(left: Pattern, right: Pattern, *, siblings: bool = False) -> Pattern:
    """Merge two patterns with the same label into one that matches anything either matches.

    The inputs are not mutated. They represent different pages or, if `siblings` is true, two
    occurrences of a repeated element on the same pages.
    """
    slot, parts = None, []
    if left.slot:
        slot = _merge_slots(left.slot, right.slot, siblings)
    elif _labels_match(left.parts, right.parts):
        parts = [
            generalise(*pair, siblings=siblings)
            for pair in zip(left.parts, right.parts)
        ]
    else:
        parts = fold_repetitions(
            [
                (
                    generalise(left_part, right_part, siblings=siblings)
                    if left_part and right_part
                    else replace(left_part or right_part, optional=True)
                )
                for left_part, right_part in _align(
                    *_strip_generated_names(left.parts, right.parts)
                )
            ]
        )
    optional = left.optional or right.optional
    repeated = left.repeated or right.repeated
    return Pattern(
        left.tag, left.label, left.is_furniture, parts, slot, optional, repeated
    )


def fold_repetitions(parts: list[Pattern]) -> list[Pattern]:
    """Collapse each run of repeating nodes into a single repeated group."""
    if len({part.label for part in parts}) == len(parts):
        return parts
    return _fold_containers(_fold_prose(parts))


def prune_wrapper(wrapper: Pattern, max_nodes: int) -> Pattern:
    """Return a copy of the wrapper limited to `max_nodes`, dropping the least frequent nodes.

    Dropped nodes are added back when the wrapper is merged with a page that contains them.
    """
    root = replace(wrapper, parts=[])
    heap = [(0, (), wrapper, root)]
    retained = []
    while heap and len(retained) < max_nodes:
        _, path, original, parent = heapq.heappop(heap)
        copy = replace(original, parts=[]) if path else root
        retained.append((path, copy, parent))
        for index, part in enumerate(original.parts):
            heapq.heappush(heap, (-_count_pages(part), (*path, index), part, copy))
    for _, copy, parent in sorted(retained, key=lambda entry: entry[0])[1:]:
        parent.parts.append(copy)
    return root


def format_pattern(pattern: Pattern) -> str:
    """Format a pattern as a readable expression, such as `<ul>(<li>#text</li>)+</ul>`."""
    inner = ""
    for repeated, group in groupby(pattern.parts, lambda part: part.repeated):
        formatted = "".join(map(format_pattern, group))
        inner += f"({formatted})+" if repeated else formatted
    formatted = TEXT if pattern.slot else f"<{pattern.label}>{inner}</{pattern.tag}>"
    return f"({formatted})?" if pattern.optional else formatted


def to_json(wrapper: Pattern) -> str:
    """Serialize a wrapper to JSON for storage in a string column."""

    def encode_node(node: Pattern) -> list:
        slot_data = node.slot and [
            *(node.slot.n_pages, node.slot.n_chars, node.slot.n_linked),
            sorted(node.slot.literals.items())[:_MAX_LITERALS],
            node.slot.witnesses,
        ]
        parts = list(map(encode_node, node.parts))
        return [
            node.tag,
            node.label,
            node.is_furniture,
            parts,
            slot_data,
            node.optional,
            node.repeated,
        ]

    return json.dumps(encode_node(wrapper), separators=(",", ":"))


def from_json(written: str) -> Pattern:
    """Deserialize a wrapper produced by `to_json`."""

    def decode_node(fields: list) -> Pattern:
        tag, label, is_boilerplate, parts, slot_data, optional, repeated = fields
        slot = slot_data and Slot(*slot_data[:3], dict(slot_data[3]), slot_data[4])
        parts = list(map(decode_node, parts))
        return Pattern(tag, label, is_boilerplate, parts, slot, optional, repeated)

    return decode_node(json.loads(written))


def _merge_slots(left: Slot, right: Slot, siblings: bool) -> Slot:
    if not siblings:
        n_pages = left.n_pages + right.n_pages
        literals = {
            key: size for key, size in left.literals.items() if key in right.literals
        }
        supporting_pages = sorted({*left.witnesses, *right.witnesses})[
            :MAX_SUPPORTING_PAGES
        ]
    elif left.n_pages == right.n_pages:
        n_pages = left.n_pages
        literals = left.literals | right.literals
        supporting_pages = left.witnesses
    else:
        dominant = left if left.n_pages > right.n_pages else right
        n_pages = dominant.n_pages
        literals = dominant.literals
        supporting_pages = dominant.witnesses
    n_chars = left.n_chars + right.n_chars
    n_linked = left.n_linked + right.n_linked
    return Slot(
        n_pages,
        n_chars,
        n_linked,
        literals,
        supporting_pages,
        left.blocks + right.blocks,
    )


def _count_pages(pattern: Pattern) -> int:
    return (
        pattern.slot.n_pages
        if pattern.slot
        else max(map(_count_pages, pattern.parts), default=0)
    )


def _labels_match(left: list[Pattern], right: list[Pattern]) -> bool:
    labels = [part.label for part in left]
    return labels == [part.label for part in right] and len(set(labels)) == len(labels)


def _strip_generated_names(*sides: list[Pattern]) -> Sequence[list[Pattern]]:
    """Strip names containing digits if the sides share none, assuming they are generated per page."""
    left_labels, right_labels = (
        {part.label for part in parts if _has_numbered_name(part)} for parts in sides
    )
    return (
        list(map(_strip_numbered_names, sides))
        if left_labels.isdisjoint(right_labels)
        else sides
    )


def _has_numbered_name(part: Pattern) -> bool:
    return any(map(str.isdigit, part.label.partition(".")[2]))


def _strip_numbered_names(parts: list[Pattern]) -> list[Pattern]:
    def strip_name(part: Pattern) -> Pattern:
        label = part.tag + "!" * part.is_furniture
        return replace(part, label=label, parts=_strip_numbered_names(part.parts))

    return [strip_name(part) if _has_numbered_name(part) else part for part in parts]


def _get_alignment_features(pattern: Pattern) -> set:
    """Return the child labels, literals and link flags that distinguish same-label elements."""
    features: set = {part.label for part in pattern.parts}
    for part in pattern.parts:
        if part.slot:
            features.update(part.slot.literals, [part.slot.is_linked])
    return features


def _align(
    left: list[Pattern], right: list[Pattern]
) -> list[tuple[Pattern | None, Pattern | None]]:
    """Return the sequence alignment with the highest similarity, pairing unmatched nodes with None."""
    right_features = list(map(_get_alignment_features, right))
    scores = [[0.0] * (len(right) + 1)]
    for left_part in left:
        left_features = _get_alignment_features(left_part)
        prev_row = scores[-1]
        row = [0.0]
        for index, right_part in enumerate(right):
            score = max(row[-1], prev_row[index + 1])
            if left_part.label == right_part.label:
                jaccard = len(left_features & right_features[index]) / (
                    len(left_features | right_features[index]) or 1
                )
                if jaccard or left_part.label != "div":
                    score = max(score, prev_row[index] + 0.1 + jaccard)
            row.append(score)
        scores.append(row)

    pairs, i, j = [], len(left), len(right)
    while i or j:
        if j and scores[i][j] == scores[i][j - 1]:
            j -= 1
            pairs.append((None, right[j]))
        elif i and scores[i][j] == scores[i - 1][j]:
            i -= 1
            pairs.append((left[i], None))
        else:
            i, j = i - 1, j - 1
            pairs.append((left[i], right[j]))
    return pairs[::-1]


def _merge_repetitions(turns: list[Pattern]) -> Pattern:
    """Merge occurrences by divide and conquer, which stays near-linear for thousands of paragraphs."""
    if len(turns) == 1:
        return turns[0]
    mid = len(turns) // 2
    merged = generalise(
        _merge_repetitions(turns[:mid]), _merge_repetitions(turns[mid:]), siblings=True
    )
    merged.repeated = True
    merged.optional = all(occurrence.optional for occurrence in turns)
    return merged


def _is_prose(part: Pattern) -> bool:
    """Return whether the node is prose, or a section or named div containing only prose."""
    if part.tag in ("div", "section") and part.label != "div":
        return all(child.slot or child.tag in PROSE_TAGS for child in part.parts)
    return bool(part.slot) or part.tag in PROSE_TAGS


def _fold_prose(parts: list[Pattern]) -> list[Pattern]:
    """Group recurring prose nodes with the nodes between them: p h2 p ul p becomes (p h2? ul?)+."""
    non_prose_labels = {part.label for part in parts if not _is_prose(part)}
    last_index = {
        part.label: index
        for index, part in enumerate(parts)
        if part.label not in non_prose_labels
    }
    folded, start = [], 0
    while start < len(parts):
        occurrences: dict[str, list[Pattern]] = {}
        end = index = start
        while index <= end:
            occurrences.setdefault(parts[index].label, []).append(parts[index])
            end = max(end, last_index.get(parts[index].label, end))
            index += 1
        first, *rest = map(_merge_repetitions, occurrences.values())
        folded += [
            first,
            *(replace(part, optional=True, repeated=True) for part in rest),
        ]
        start = index
    return folded


def _structure_signature(part: Pattern) -> tuple:
    """Return a grouping key for candidate list items, including the first child for unnamed divs."""
    if part.label != "div" or not part.parts:
        return (part.label,)
    first = part.parts[0]
    return part.label, first.label, first.slot and first.slot.is_linked


def _fold_containers(parts: list[Pattern]) -> list[Pattern]:
    folded = []
    for _, group in groupby(parts, _structure_signature):
        occurrences = list(group)
        folded += (
            [_merge_repetitions(occurrences)] if _is_list(occurrences) else occurrences
        )
    return folded


def _is_list(turns: list[Pattern]) -> bool:
    if len(turns) >= _MIN_LIST_ITEMS or any(
        item.optional or item.repeated for item in turns
    ):
        return True
    fields = turns[0].parts
    has_fields = len(turns) >= _MIN_RECORDS and len(fields) > 1
    return has_fields and all(_labels_match(fields, item.parts) for item in turns)
