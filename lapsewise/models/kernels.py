"""NumPy kernels for tree traversal and SHAP attribution on one Arrow batch of customers.

``trees`` maps names to arrays with one entry per node (``feature``, ``threshold``, ``left``,
``right``, ``value``, ``cover``), and ``roots`` to the first node of each tree. ``left`` is -1 on a
leaf. ``inputs`` has one row per feature and one column per sample (customer).
"""

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

Trees = dict[str, np.ndarray]

# Samples with the same outcome on every split above a leaf group share one computation.
_LEAVES_PER_GROUP = 10
_SPLITS_PER_STEP = 8

# Below this many samples, the overhead of visiting a node separately outweighs its comparisons.
_SMALL_BATCH_ROWS = 500


class _LeafPath(NamedTuple):
    """A root-to-leaf path: the internal nodes visited and the child taken at each."""

    splits: tuple[int, ...]
    children: tuple[int, ...]


class LeafGroup(NamedTuple):
    """Adjacent leaves of one tree. The matrices have a row per leaf and a column per feature.

    A sample matches a leaf on a feature if ``low < value <= high``.
    ``share`` is the fraction of training weight that the feature's splits route towards the leaf.
    ``points`` and ``weights`` are the quadrature rule on [0, 1] that is exact for these leaves.
    """

    splits: list[int]
    features: list[int]
    values: np.ndarray
    low: np.ndarray
    high: np.ndarray
    share: np.ndarray
    points: np.ndarray
    weights: np.ndarray


def as_matrix(inputs: pa.ListArray) -> np.ndarray:
    """Convert a non-empty batch of equal-length arrays to a contiguous feature-major matrix."""
    return np.ascontiguousarray(inputs.flatten().to_numpy().reshape(len(inputs), -1).T)


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a feature-major matrix to an Arrow list array; the inverse of ``as_matrix``."""
    num_features, num_samples = matrix.shape
    offsets = np.arange(num_samples + 1, dtype=np.int32) * num_features
    return pa.ListArray.from_arrays(offsets, matrix.T.ravel())


def leaf_values(trees: Trees, inputs: np.ndarray) -> Iterator[np.ndarray]:
    """Yield one array per tree with the leaf value for each sample."""
    feature, threshold, left, right = (
        trees[k] for k in ("feature", "threshold", "left", "right")
    )
    all_samples = np.arange(inputs.shape[1])
    for root in trees["roots"]:
        predictions = np.empty(all_samples.size)
        stack, small_batches = [(root, all_samples)], {}
        while stack:
            node, samples = stack.pop()
            if left[node] < 0:
                predictions[samples] = trees["value"][node]
            elif samples.size < _SMALL_BATCH_ROWS:
                small_batches[node] = samples
            else:
                goes_left = inputs[feature[node]].take(samples) <= threshold[node]
                stack.append((left[node], samples.compress(goes_left)))
                stack.append((right[node], samples.compress(~goes_left)))
        if small_batches:
            samples = np.concatenate(list(small_batches.values()))
            nodes = np.repeat(
                list(small_batches), [batch.size for batch in small_batches.values()]
            )
            predictions[samples] = trees["value"].take(
                _traverse_to_leaves(trees, inputs, nodes, samples)
            )
        yield predictions


def leaf_groups(trees: Trees) -> Iterator[LeafGroup]:
    """Yield groups of adjacent leaves, skipping trees with no splits."""
    for root in trees["roots"][trees["left"][trees["roots"]] >= 0]:
        paths = list(_iter_leaf_paths(trees, root))
        for start in range(0, len(paths), _LEAVES_PER_GROUP):
            yield _build_leaf_group(trees, paths[start : start + _LEAVES_PER_GROUP])


def attributions(
    trees: Trees, groups: list[LeafGroup], inputs: np.ndarray
) -> np.ndarray:
    """Compute exact Shapley values of the summed trees, with the same shape as ``inputs``.

    Uses the value function of path-dependent TreeSHAP (Lundberg, Erion and Lee, arXiv:1802.03888).
    """
    result = np.zeros_like(inputs)
    for group in groups:
        representatives, inverse = _group_by_split_pattern(trees, group.splits, inputs)
        shap_values = _shapley_values(
            group, inputs[np.ix_(group.features, representatives)]
        )
        for feature, values in zip(group.features, shap_values):
            result[feature] += values.take(inverse)
    return result


def _traverse_to_leaves(
    trees: Trees, inputs: np.ndarray, nodes: np.ndarray, samples: np.ndarray
) -> np.ndarray:
    """Return each sample's leaf index, advancing all samples from ``nodes`` one level at a time."""
    feature, threshold, left, right = (
        trees[k] for k in ("feature", "threshold", "left", "right")
    )
    leaves = np.empty_like(nodes)
    active = np.arange(nodes.size)
    while active.size:
        goes_left = inputs[feature[nodes], samples[active]] <= threshold[nodes]
        leaves[active] = nodes = np.where(goes_left, left[nodes], right[nodes])
        is_internal = left[nodes] >= 0
        nodes = nodes[is_internal]
        active = active[is_internal]
    return leaves


def _iter_leaf_paths(trees: Trees, root: int) -> Iterator[_LeafPath]:
    stack = [(root, _LeafPath((), ()))]
    while stack:
        node, path = stack.pop()
        if trees["left"][node] < 0:
            yield path
            continue
        for child in (trees["right"][node], trees["left"][node]):
            stack.append(
                (child, _LeafPath((*path.splits, node), (*path.children, child)))
            )


def _build_leaf_group(trees: Trees, paths: list[_LeafPath]) -> LeafGroup:
    splits = sorted({node for path in paths for node in path.splits})
    features = sorted(set(trees["feature"][splits].tolist()))
    shape = (len(paths), len(features))
    low = np.full(shape, -np.inf)
    high = np.full(shape, np.inf)
    cover_ratio = np.ones(shape)
    for leaf, path in enumerate(paths):
        for node, child in zip(*path):
            idx = leaf, features.index(trees["feature"][node])
            cover_ratio[idx] *= trees["cover"][child] / trees["cover"][node]
            if child == trees["left"][node]:
                high[idx] = min(high[idx], trees["threshold"][node])
            else:
                low[idx] = max(low[idx], trees["threshold"][node])
    max_path_features = min(len(features), max(len(path.splits) for path in paths))
    points, weights = np.polynomial.legendre.leggauss((max_path_features + 1) // 2)
    values = trees["value"][[path.children[-1] for path in paths]]
    return LeafGroup(
        splits, features, values, low, high, cover_ratio, (points + 1) / 2, weights / 2
    )


def _group_by_split_pattern(
    trees: Trees, splits: list[int], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one representative sample per distinct split pattern, and the inverse indices."""
    all_samples = np.arange(inputs.shape[1])
    representatives = all_samples[:1]
    inverse = np.zeros_like(all_samples)
    for start in range(0, len(splits), _SPLITS_PER_STEP):
        chunk = splits[start : start + _SPLITS_PER_STEP]
        bitmask = np.zeros(all_samples.size, np.uint8)
        for node in chunk:
            bitmask += bitmask + (
                inputs[trees["feature"][node]] <= trees["threshold"][node]
            )

        # Factorize the patterns without sorting: each sample writes its index to its pattern's
        # slot, and the index left in a slot becomes that pattern's representative.
        patterns = (inverse << len(chunk)) + bitmask
        lookup = np.empty(representatives.size << len(chunk), np.intp)
        lookup[patterns] = all_samples
        representatives = np.flatnonzero(lookup.take(patterns) == all_samples)
        lookup[patterns.take(representatives)] = np.arange(representatives.size)
        inverse = lookup.take(patterns)
    return representatives, inverse


def _shapley_values(group: LeafGroup, inputs: np.ndarray) -> np.ndarray:
    """Compute Shapley values by integrating the game's multilinear extension (Owen, 1972).

    If each feature is known with probability t, the probability of reaching a leaf is the product
    over its features of ``cover_ratio + t * (matches - cover_ratio)``. A feature's value is the
    integral over t of that product's partial derivative for the feature. The integrand is a
    polynomial, so Gauss-Legendre quadrature is exact.
    """
    inputs = np.nan_to_num(inputs)
    matches = (
        (inputs > group.low[:, :, None]) & (inputs <= group.high[:, :, None])
    ).astype(float)
    cover_ratio = group.share[:, :, None]
    t = group.points
    p_mismatch = cover_ratio * (1 - t)
    p_match = cover_ratio * (1 - t) + t

    # In log space the product is a matrix multiplication. The axes are (leaf, point, sample).
    log_prob = (
        np.log(p_match / p_mismatch).mT @ matches
        + np.log(p_mismatch).sum(axis=1)[:, :, None]
    )
    weighted_values = (
        np.exp(log_prob) * np.outer(group.values, group.weights)[:, :, None]
    )

    # Relative to the product, the derivative is -1 / (1 - t) for any mismatched feature.
    baseline = (-1 / (1 - t)) @ weighted_values.sum(axis=0)
    match_correction = ((1 - cover_ratio) / p_match + 1 / (1 - t)) @ weighted_values
    return baseline + np.einsum("lfc,lfc->fc", matches, match_correction)


# Pickle this module by value with the task closure, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
