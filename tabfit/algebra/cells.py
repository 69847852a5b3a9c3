"""A k-d tree (Bentley, 1975) that partitions space into cells with roughly equal numbers of sample points."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class CellTree:
    """Node `i` has bounds `low[i]` to `high[i]` and children `left[i]` and `left[i] + 1`. Leaves have `left[i]` 0."""

    low: np.ndarray
    high: np.ndarray
    left: np.ndarray

    @classmethod
    def of(cls, sample: np.ndarray, points_per_cell: int) -> CellTree:
        """Build a tree from distinct sample points, splitting until each cell has at most `points_per_cell`."""
        unbounded = np.full(sample.shape[1], np.inf)
        nodes = [(sample, -unbounded, unbounded)]
        left = []
        for node_id, (points, low, high) in enumerate(nodes):
            left.append(len(nodes) * (len(points) > points_per_cell))
            if left[-1]:
                axis, threshold = _find_best_split(points)
                left_mask = points[:, axis] < threshold
                axis_mask = np.arange(len(low)) == axis
                nodes.append(
                    (points[left_mask], low, np.where(axis_mask, threshold, high))
                )
                nodes.append(
                    (points[~left_mask], np.where(axis_mask, threshold, low), high)
                )
            nodes[node_id] = (None, low, high)
        _, low, high = zip(*nodes)
        return cls(np.array(low), np.array(high), np.array(left))

    def cells_of(self, points: np.ndarray) -> np.ndarray:
        """Return the id of the leaf cell containing each point."""
        nodes = np.zeros(len(points), int)
        while len(pending := np.flatnonzero(self.left[nodes])):
            left = self.left[nodes[pending]]
            nodes[pending] = left + (points[pending] >= self.high[left]).any(axis=1)
        return nodes

    def cells_near(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (point indices, cell ids) for all cells within each point's radius. NaN coordinates match any value."""
        indices = np.arange(len(points))
        nodes = np.zeros(len(points), int)
        matches = [np.zeros((2, 0), int)]
        while len(indices):
            offsets = points[indices] - np.clip(
                points[indices], self.low[nodes], self.high[nodes]
            )
            in_radius = np.sqrt(np.nansum(offsets**2, axis=1)) <= radii[indices]
            is_internal = self.left[nodes] > 0
            matches.append(np.stack([indices, nodes])[:, in_radius & ~is_internal])
            indices = indices[in_radius & is_internal].repeat(2)
            nodes = (self.left[nodes[in_radius & is_internal], None] + [0, 1]).ravel()
        return tuple(np.hstack(matches))


def _find_best_split(points: np.ndarray) -> tuple[int, float]:
    """Return the split axis and threshold, favouring high spread and balance. Both sides are non-empty."""
    second_smallest = np.where(points > points.min(axis=0), points, np.inf).min(axis=0)
    thresholds = np.maximum(np.median(points, axis=0), second_smallest)
    left_fraction = (points < thresholds).mean(axis=0)
    axis = np.argmax(
        (points.std(axis=0) + 1e-300) * left_fraction * (1 - left_fraction)
    )
    return axis, thresholds[axis]
