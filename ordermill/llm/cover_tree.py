"""Cover trees of unit vectors, and a dual-tree traversal that finds all close pairs of points.

Each node covers its points within a radius that halves at every level. A node's centre is one of
its points and remains a centre at deeper levels, and siblings are more than their radius apart
(Izbicki and Shelton, "Faster cover trees"). Points are stored in depth-first order, so each node
is a contiguous range starting at its centre.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from ordermill.llm.ragged import concat_ranges

# Balls of radius 1 on the unit sphere always intersect, so a coarser level would prune nothing.
TOP_RADIUS = 0.5

# Maximum depth. After this many levels, every point becomes its own leaf.
LEVELS = 5

# Exceeds the rounding error of a distance, so borderline pairs are resolved only at the leaves.
TOLERANCE = 1e-6

NODE_BATCH_SIZE = 128


def chord_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def build_tree_layout(
    points: np.ndarray, top_radius: float = TOP_RADIUS
) -> tuple[np.ndarray, np.ndarray]:
    """Return the depth-first order and, in that order, each point's first level as a centre."""
    order = np.arange(len(points))
    first_levels = np.full(len(points), LEVELS, np.uint8)
    nodes = [(0, len(points))]
    for level in range(LEVELS):
        min_cosine = 1 - (top_radius / 2**level) ** 2 / 2
        for start, end in nodes:
            centres = _assign_centres(points[order[start:end]], min_cosine)
            sort_indices = np.argsort(centres, kind="stable")
            order[start:end] = order[start:end][sort_indices]
            centre_indices = start + np.flatnonzero(
                centres[sort_indices] == sort_indices
            )
            first_levels[centre_indices] = np.minimum(
                first_levels[centre_indices], level
            )
        bounds = [*np.flatnonzero(first_levels <= level), len(points)]
        nodes = [(start, end) for start, end in pairwise(bounds) if end - start > 1]
    return order, first_levels


def _assign_centres(points: np.ndarray, min_cosine: float) -> np.ndarray:
    """Return each point's centre index. A point not covered by an earlier centre becomes one."""
    centres = np.full(len(points), -1)
    while len(unassigned := np.flatnonzero(centres < 0)):
        batch = unassigned[:NODE_BATCH_SIZE]
        for index, in_radius in zip(
            batch, points[batch] @ points[unassigned].T >= min_cosine, strict=True
        ):
            if centres[index] < 0:
                covered = unassigned[in_radius]
                centres[covered[centres[covered] < 0]] = centres[index] = index
    return centres


class Level:
    """The nodes at one tree level, with their point ranges and actual covering radii."""

    def __init__(self, points: np.ndarray, is_centre: np.ndarray):
        self.starts = np.flatnonzero(is_centre)
        self.sizes = np.diff(self.starts, append=len(points))
        centre_cosines = np.vecdot(points, points[np.repeat(self.starts, self.sizes)])
        self.radii = chord_distance(np.minimum.reduceat(centre_cosines, self.starts))

    def points_of(self, nodes: np.ndarray) -> np.ndarray:
        return concat_ranges(self.starts[nodes], self.sizes[nodes])

    def below(self, parent_level: "Level", nodes: np.ndarray) -> np.ndarray:
        """Return the children of the given ``parent_level`` nodes, as indices into this level."""
        start = np.searchsorted(self.starts, parent_level.starts[nodes])
        end = np.searchsorted(
            self.starts, parent_level.starts[nodes] + parent_level.sizes[nodes]
        )
        return concat_ranges(start, end - start)


class CoverTree:
    """A cover tree built from points in ``build_tree_layout`` order and their first levels."""

    def __init__(self, points: np.ndarray, first_levels: np.ndarray):
        self.points = points
        self.levels = [
            Level(points, first_levels <= level) for level in range(LEVELS + 1)
        ]


def _sketch(points: np.ndarray, *extra_columns: np.ndarray) -> np.ndarray:
    """Reduce each point to its leading coordinates and the norm of the rest.

    Dot products of these sketches are upper bounds on the cosine similarities.
    """
    head, tail = np.hsplit(points, [max(points.shape[1] // 3, 16)])
    return np.column_stack(
        [head, np.sqrt(np.vecdot(tail, tail)), *extra_columns]
    ).astype(np.float32)


def _may_overlap(
    centres: np.ndarray, radii: np.ndarray, sketches: np.ndarray
) -> np.ndarray:
    """Return False for each ball that cannot intersect any sketched ball, allowing for rounding.

    Balls with radii r and s intersect if cosine(centres) + rs + s^2/2 >= 1 - r^2/2.
    """
    bounds = _sketch(centres, radii, np.ones(len(radii))) @ sketches.T
    rounding_error = 2 * (sketches.shape[1] + 2) * float(np.finfo(np.float32).eps)
    return bounds.max(axis=1) >= 1 - radii**2 / 2 - rounding_error


def find_close_groups(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield groups of (left, right) point indices in which every pair meets ``min_cosine``.

    Each matching pair appears in exactly one group. A node pair is pruned if its balls are too far
    apart, and accepted in full if even its farthest points must match. Only the remaining pairs
    are expanded to the next level.
    """
    max_distance = chord_distance(min_cosine)

    def traverse(
        depth: int, nodes: np.ndarray, candidates: np.ndarray
    ) -> Iterator[tuple]:
        left_level = left.levels[depth]
        right_level = right.levels[depth]
        centres = right.points[right_level.starts[candidates]]
        radii = right_level.radii[candidates]
        sketches = _sketch(centres, radii, radii**2 / 2)
        for start in range(0, len(nodes), NODE_BATCH_SIZE):
            batch = nodes[start : start + NODE_BATCH_SIZE]
            points = left.points[left_level.starts[batch]]
            may_match = _may_overlap(
                points, max_distance + left_level.radii[batch] + TOLERANCE, sketches
            )
            for node, cosines in zip(
                batch[may_match, None], points[may_match] @ centres.T, strict=True
            ):
                distances = chord_distance(cosines)
                radius_sums = left_level.radii[node] + radii + TOLERANCE
                accepted = (
                    cosines >= min_cosine
                    if depth == LEVELS
                    else distances + radius_sums <= max_distance
                )
                if accepted.any():
                    yield left_level.points_of(node), right_level.points_of(
                        candidates[accepted]
                    )
                unresolved = candidates[
                    ~accepted & (distances - radius_sums <= max_distance)
                ]
                if depth < LEVELS and len(unresolved):
                    left_children = left.levels[depth + 1].below(left_level, node)
                    right_children = right.levels[depth + 1].below(
                        right_level, unresolved
                    )
                    yield from traverse(depth + 1, left_children, right_children)

    return traverse(
        0, np.arange(len(left.levels[0].starts)), np.arange(len(right.levels[0].starts))
    )
