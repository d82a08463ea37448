"""Gradient-boosted trees for a yes-or-no label, stored as arrays so that a task applies them next to its parser.

Scoring inside the task that parsed a page keeps the page's nodes together for decoding, with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BINS = 32
_ROWS_PER_TREE = 6000
_FEATURE_FRACTION = 0.5
_L2 = 5.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees in heap order: node i sends a row above its threshold to 2i + 1, any other to 2i."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        trees: int = 100,
        depth: int = 5,
        rate: float = 0.25,
    ) -> BoostedTrees:
        """Newton boosting of the logistic loss on histograms. Each tree sees rows drawn by the size of their error."""
        random = np.random.default_rng(0)
        width = 1 << depth
        cuts = np.sort(rows, axis=0)[np.arange(1, _BINS + 1) * len(rows) // _BINS - 1].T
        bins = np.column_stack(
            [np.searchsorted(*pair).astype(np.uint8) for pair in zip(cuts, rows.T)]
        )
        model = cls(
            np.zeros((trees, width), np.int64),
            np.zeros((trees, width), np.float32),
            np.zeros((trees, width)),
        )
        margins = np.zeros(len(rows))
        for tree in range(trees):
            chances = 1 / (1 + np.exp(-margins))
            errors = chances - labels
            inclusion = np.clip(
                np.abs(errors) * _ROWS_PER_TREE / np.abs(errors).sum(), 0.01, 1
            )
            drawn = np.flatnonzero(random.random(len(rows)) < inclusion)
            slopes, curvatures = (
                values[drawn] / inclusion[drawn]
                for values in (errors, chances * (1 - chances))
            )
            offered = random.permutation(rows.shape[1])[
                : int(np.ceil(rows.shape[1] * _FEATURE_FRACTION))
            ]
            seen = bins[drawn][:, offered]
            nodes = np.zeros(len(drawn), np.int64)
            for level in (1 << level for level in range(depth)):
                chosen, cut = _find_best_splits(seen, nodes, level, slopes, curvatures)
                model.features[tree, level : 2 * level] = offered[chosen]
                model.thresholds[tree, level : 2 * level] = cuts[offered[chosen], cut]
                nodes = 2 * nodes + (
                    seen[np.arange(len(drawn)), chosen[nodes]] > cut[nodes]
                )
            slope = np.bincount(nodes, slopes, width)
            curvature = np.bincount(nodes, curvatures, width)
            model.leaves[tree] = -rate * slope / (curvature + _L2)
            margins += model._output(tree, rows)
        return model

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        return sum(self._output(tree, rows) for tree in range(len(self.leaves)))

    def _output(self, tree: int, rows: np.ndarray) -> np.ndarray:
        width = self.leaves.shape[1]
        starts = np.arange(len(rows)) * rows.shape[1]
        nodes = np.ones(len(rows), np.int64)
        for _ in range(width.bit_length() - 1):
            nodes = 2 * nodes + (
                rows.take(starts + self.features[tree][nodes])
                > self.thresholds[tree][nodes]
            )
        return self.leaves[tree][nodes - width]


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    level: int,
    slopes: np.ndarray,
    curvatures: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """For each of the `level` nodes, the feature and the last bin of its left side that lower the loss most."""
    features = bins.shape[1]
    cells = ((nodes[:, None] * features + np.arange(features)) * _BINS + bins).ravel()
    slope, curvature = (
        np.bincount(cells, np.repeat(values, features), level * features * _BINS)
        .reshape(level, -1, _BINS)
        .cumsum(2)
        for values in (slopes, curvatures)
    )
    right = (slope[..., -1:] - slope) ** 2 / (curvature[..., -1:] - curvature + _L2)
    return np.divmod(
        (slope**2 / (curvature + _L2) + right).reshape(level, -1).argmax(axis=1), _BINS
    )
