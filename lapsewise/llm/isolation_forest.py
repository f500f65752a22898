"""An isolation forest (Liu, Ting and Zhou, ICDM 2008) as three arrays of fixed size.

Random splits set an unusual point apart in few steps, and a typical one in many. Each tree needs
only a small subsample, so growing is cheap; the work lies in scoring, which runs inside tasks.
"""

from typing import NamedTuple

import numpy as np


class IsolationForest(NamedTuple):
    """Complete binary trees, one per row of each array, with node i's children at 2i and 2i + 1.

    A node that was not split sends everything left. ``path_lengths`` are those of the leaves, as
    multiples of the length to be expected.
    """

    features: np.ndarray
    thresholds: np.ndarray
    path_lengths: np.ndarray

    def score(self, points: np.ndarray) -> np.ndarray:
        """How anomalous each point is, between 0 and 1. Typical points stay below about 0.5."""
        trees = np.arange(len(self.features))
        leaves = self.features.shape[1]
        nodes = np.ones((len(points), len(trees)), np.intp)
        for _ in range(leaves.bit_length() - 1):
            values = np.take_along_axis(points, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + (values > self.thresholds[trees, nodes])
        return 2.0 ** -self.path_lengths[trees, nodes - leaves].mean(axis=1)


def fit_isolation_forest(
    points: np.ndarray,
    feature_weights: np.ndarray,
    trees: int,
    subsample: int,
    seed: int,
) -> IsolationForest:
    """Grow each tree on ``subsample`` of the points. With fewer than two, all scores are equal.

    A split draws its feature in proportion to the positive ``feature_weights``.
    """
    random = np.random.default_rng(seed)
    subsample = min(subsample, len(points))
    height = max(subsample - 1, 0).bit_length()
    shape = (trees, 1 << height)
    forest = IsolationForest(
        np.zeros(shape, np.intp), np.full(shape, np.inf), np.ones(shape)
    )
    for tree in range(trees if height else 0):
        pending = [(1, 0, random.choice(points, subsample, replace=False))]
        while pending:
            node, depth, held = pending.pop()
            varying = np.flatnonzero((held != held[:1]).any(axis=0))
            if depth == height or not len(varying):
                leaf = (node << (height - depth)) - (1 << height)
                length = depth + _expected_path_length(len(held))
                forest.path_lengths[tree, leaf] = length / _expected_path_length(
                    subsample
                )
                continue
            odds = feature_weights[varying] / feature_weights[varying].sum()
            feature = forest.features[tree, node] = random.choice(varying, p=odds)
            values = held[:, feature]
            cut = forest.thresholds[tree, node] = random.uniform(
                values.min(), values.max()
            )
            pending.append((2 * node, depth + 1, held[values <= cut]))
            pending.append((2 * node + 1, depth + 1, held[values > cut]))
    return forest


def _expected_path_length(points: int) -> float:
    """The mean number of random splits that isolate one of so many points."""
    return float(2 * np.sum(1 / np.arange(2, points + 1)))
