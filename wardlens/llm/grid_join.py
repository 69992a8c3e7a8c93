"""Task-local epsilon grid order join of two sorted sequences of unit vectors.

See Böhm et al., "Epsilon Grid Order: An Algorithm for the Similarity Join on Massive
High-Dimensional Data" (2001). An interval in grid order spans few cells, so its bounding box is
tight. Boxes more than epsilon apart, such as those separated by a full cell, contain no matching
pairs and can be pruned.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_LEAF_ROWS = 256


class Interval(NamedTuple):
    """A contiguous range of vectors in grid order, starting at rank `first`."""

    first: int
    units: np.ndarray
    coordinates: np.ndarray

    def ranks(self) -> slice:
        return slice(self.first, self.first + len(self.units))

    def halves(self) -> tuple["Interval", "Interval"]:
        middle = len(self.units) // 2
        return (
            Interval(self.first, self.units[:middle], self.coordinates[:middle]),
            Interval(
                self.first + middle, self.units[middle:], self.coordinates[middle:]
            ),
        )

    def squared_gap(self, other: "Interval") -> float:
        """Return a lower bound on the squared distance between vectors of the two intervals."""
        gap_above = self.coordinates.min(axis=0) - other.coordinates.max(axis=0)
        gap_below = other.coordinates.min(axis=0) - self.coordinates.max(axis=0)
        return float(np.square(np.maximum(gap_above, gap_below).clip(0)).sum())


def cosine_to_distance_threshold(min_cosine: float) -> float:
    """Convert a cosine similarity threshold to a Euclidean distance between unit vectors.

    Adds a small tolerance so that rounding errors do not drop matches.
    """
    return (2 - 2 * min_cosine) ** 0.5 + 1e-6


def links(
    left: Interval, right: Interval, min_cosine: float
) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Yield each pair with cosine similarity >= `min_cosine` exactly once.

    The intervals must be disjoint or identical (a self-join). Pairs are yielded in tiles, each
    consisting of two rank slices and a boolean matrix marking the matches.
    """
    if left.squared_gap(right) > cosine_to_distance_threshold(min_cosine) ** 2:
        return
    if max(len(left.units), len(right.units)) <= _LEAF_ROWS:
        is_match = left.units @ right.units.T >= min_cosine
        if left.first == right.first:
            is_match = np.triu(is_match, 1)
        if is_match.any():
            yield left.ranks(), right.ranks(), is_match
        return
    if left.first == right.first:
        low, high = left.halves()
        interval_pairs = [(low, low), (low, high), (high, high)]
    elif len(left.units) >= len(right.units):
        interval_pairs = [(half, right) for half in left.halves()]
    else:
        interval_pairs = [(left, half) for half in right.halves()]
    for sub_left, sub_right in interval_pairs:
        yield from links(sub_left, sub_right, min_cosine)
