"""Cover trees of unit vectors, with dual-tree traversal to find all pairs above a cosine threshold.

Each level covers its parent's points with balls of half the radius. Their centres are data points
separated by more than that radius, and include the parent's centre (Beygelzimer, Kakade and
Langford, 2006). Chord distance is used because, unlike cosine, it satisfies the triangle inequality.
"""

from collections import defaultdict, deque
from collections.abc import Iterator, Sequence

import numpy as np

from daysweep.llm.support.arrays import run_slices

# Margin for distance bounds: rounding in the cosines causes chord errors of up to about 1e-8.
TOLERANCE = 1e-6

_CENTRE_BATCH_SIZE = 256
_PAIR_BATCH_SIZE = 1 << 18

NodePairs = tuple[np.ndarray, np.ndarray]


def chord_distance(cosines: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarities to Euclidean distances between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale finite, non-zero rows to unit length, avoiding overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


class CoverForest:
    """One cover tree per subset of points in `parts`; node i is the root for `parts[i]`.

    Nodes are numbered breadth-first. Node n holds the points `order[first[n]:first[n] + size[n]]`,
    all within `radius[n]` of the point `centre[n]`. A leaf holds one point.
    """

    def __init__(self, points: np.ndarray, parts: Sequence[np.ndarray]) -> None:
        self.points = points
        self.order = np.concatenate(parts)
        self.children: dict[int, np.ndarray] = {}
        nodes = []
        offsets = np.cumsum([0, *map(len, parts)])
        queue = deque((start, len(part), 2.0) for start, part in zip(offsets, parts))
        while queue:
            start, size, scale = queue.popleft()
            members = self.order[start : start + size]
            radius = (
                chord_distance((points[members] @ points[members[0]]).min())
                if size > 1
                else 0.0
            )
            nodes.append((members[0], radius, start, size))
            if size > 1:
                scale /= 2
                while scale >= max(radius, TOLERANCE):
                    scale /= 2
                child_slices = self._regroup(members, scale)
                self.children[len(nodes) - 1] = (
                    len(nodes) + len(queue) + np.arange(len(child_slices))
                )
                queue.extend(
                    (start + child.start, child.stop - child.start, scale)
                    for child in child_slices
                )
        self.centre, self.radius, self.first, self.size = map(np.array, zip(*nodes))

    def close_nodes(
        self, left_root: int, right_root: int, min_cosine: float
    ) -> Iterator[NodePairs]:
        """Yield node pairs whose point pairs all meet `min_cosine`, covering each such pair once.

        Points are paired across two trees, or within one if both roots are the same. Each node is
        expanded once, against all nodes for which the pair was neither pruned nor accepted.
        """
        pending: dict[int, list[np.ndarray]] = defaultdict(list)
        if left_root != right_root:
            yield from self._compare(
                np.array([left_root]), np.array([right_root]), min_cosine, pending
            )
        for node, children in self.children.items():
            if left_root == right_root:
                yield from self._compare(children, children, min_cosine, pending)
            if node in pending:
                candidates = np.concatenate(pending.pop(node))
                yield from self._compare(children, candidates, min_cosine, pending)

    def _regroup(self, members: np.ndarray, scale: float) -> list[slice]:
        """Sort members in place into balls of radius `scale`, centre first, and return the slices."""
        indices = np.arange(len(members))
        centres = (
            _build_greedy_net(self.points[members], scale)
            if scale >= TOLERANCE
            else indices
        )
        order = np.lexsort((centres != indices, centres))
        members[:] = members[order]
        return run_slices(centres[order])

    def _compare(
        self,
        row_nodes: np.ndarray,
        col_nodes: np.ndarray,
        min_cosine: float,
        pending: dict,
    ) -> Iterator[NodePairs]:
        max_distance = chord_distance(min_cosine)
        centres = self.points[self.centre[col_nodes]]
        batch_size = max(1, _PAIR_BATCH_SIZE // len(col_nodes))
        for start in range(0, len(row_nodes), batch_size):
            batch = row_nodes[start : start + batch_size]
            col_offset = start if row_nodes is col_nodes else 0
            cosines = self.points[self.centre[batch]] @ centres[col_offset:].T
            radius_sums = self.radius[batch, None] + self.radius[col_nodes[col_offset:]]
            is_candidate = (
                cosines >= 1 - (max_distance + radius_sums + TOLERANCE) ** 2 / 2
            )
            indices = np.nonzero(
                np.triu(is_candidate, 1) if row_nodes is col_nodes else is_candidate
            )
            left = batch[indices[0]]
            right = col_nodes[col_offset + indices[1]]
            cosines = cosines[indices]
            radius_sums = radius_sums[indices]

            is_leaf_pair = (self.size[left] == 1) & (self.size[right] == 1)
            is_match = np.where(
                is_leaf_pair,
                cosines >= min_cosine,
                chord_distance(cosines) + radius_sums + TOLERANCE <= max_distance,
            )
            if is_match.any():
                yield left[is_match], right[is_match]
            needs_expansion = ~is_match & ~is_leaf_pair
            self._postpone(left[needs_expansion], right[needs_expansion], pending)

    def _postpone(self, left: np.ndarray, right: np.ndarray, pending: dict) -> None:
        """Add each pair to `pending`, keyed by whichever of its nodes will be expanded first."""
        is_left_first = (self.size[left] > 1) & (
            (self.size[right] == 1) | (left < right)
        )
        to_expand = np.where(is_left_first, left, right)
        candidates = np.where(is_left_first, right, left)
        order = np.argsort(to_expand)
        to_expand = to_expand[order]
        candidates = candidates[order].astype(np.int32)
        for group in run_slices(to_expand):
            pending[to_expand[group.start]].append(candidates[group])


def _build_greedy_net(points: np.ndarray, radius: float) -> np.ndarray:
    """Assign each point to a centre within `radius`. Uncovered points become new centres."""
    min_cosine = 1 - radius**2 / 2
    assignments = np.full(len(points), -1)
    uncovered = np.arange(len(points))
    while len(uncovered):
        candidates = uncovered[:_CENTRE_BATCH_SIZE]
        covers = np.triu(points[candidates] @ points[candidates].T >= min_cosine, 1)
        is_centre = np.ones(len(candidates), bool)
        for i in np.flatnonzero(covers.any(1)):
            if is_centre[i]:
                is_centre &= ~covers[i]
        centres = candidates[is_centre]
        cosines = points[uncovered] @ points[centres].T
        is_covered = cosines.max(1) >= min_cosine
        assignments[uncovered[is_covered]] = centres[cosines[is_covered].argmax(1)]
        assignments[centres] = centres
        uncovered = uncovered[assignments[uncovered] < 0]
    return assignments
