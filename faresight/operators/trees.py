"""NumPy kernels that a task runs on one tree's training sample or on one batch of rows.

Isolation trees follow Liu, Ting and Zhou (2008). Scoring uses the bitmasks of Lucchese et al.
(2015), and contributions are the path-dependent Shapley values of Lundberg et al. (2020),
precomputed per leaf as in Yang (2021).

This module is serialized to the executors by value, so it must not import from the package.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

_LEAVES_PER_MASK_BLOCK = 2048
_LEAVES_PER_TABLE_BLOCK = 256
_ROWS_PER_STEP = 1024


def fit_tree(sample: np.ndarray, rng: np.random.Generator) -> list[tuple]:
    """Fit one isolation tree and return its nodes in breadth-first order.

    Each node is (node_no, left_no, right_no, feature, threshold, n_rows, depth). Leaves use -1
    for both children and the feature.
    """
    max_depth = math.ceil(math.log2(len(sample)))
    nodes, queue = [], [(sample, 0)]
    for node_no, (rows, depth) in enumerate(queue):
        mins, maxs = rows.min(axis=0), rows.max(axis=0)
        splittable = np.flatnonzero(mins < maxs)
        if depth == max_depth or not splittable.size:
            nodes.append((node_no, -1, -1, -1, 0.0, len(rows), depth))
            continue
        feature = int(splittable[rng.integers(splittable.size)])
        low, high = mins[feature], maxs[feature]
        threshold = min(rng.uniform(low, high), math.nextafter(high, low))
        nodes.append(
            (node_no, len(queue), len(queue) + 1, feature, threshold, len(rows), depth)
        )
        goes_left = rows[:, feature] <= threshold
        queue += [(rows[goes_left], depth + 1), (rows[~goes_left], depth + 1)]
    return nodes


def expected_depth(n_rows: np.ndarray | int) -> np.ndarray:
    """Return the average number of further splits needed to isolate one of ``n_rows`` rows."""
    n = np.maximum(n_rows, 3).astype(float)
    estimate = 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n
    return np.where(np.greater(n_rows, 2), estimate, np.equal(n_rows, 2))


def leaf_boxes(nodes: dict[str, np.ndarray], n_features: int) -> dict[str, np.ndarray]:
    """Compute each leaf's bounding box. ``nodes`` must be sorted by tree and node number.

    A row is in the box if ``low < value <= high`` for every feature. ``share`` is, per feature,
    the product of the child-to-parent row ratios at that feature's splits on the path to the leaf.
    Each tree's leaves are ordered left to right, so adjacent leaves share most of their splits.
    """
    node_key = (nodes["tree_no"].astype(np.int64) << 32) + nodes["node_no"]
    shape = (len(node_key), n_features)
    low = np.full(shape, -np.inf)
    high = np.full(shape, np.inf)
    share = np.ones(shape)
    is_leaf = nodes["left_no"] < 0
    position = np.zeros(len(node_key))
    sides = (("left_no", high, np.minimum, -1), ("right_no", low, np.maximum, 1))
    for depth in range(int(nodes["node_depth"].max())):
        parent = np.flatnonzero(~is_leaf & (nodes["node_depth"] == depth))
        feature = nodes["feature"][parent]
        threshold = nodes["threshold"][parent]
        for side, bound, tighten, direction in sides:
            child = node_key.searchsorted(
                (node_key + nodes[side] - nodes["node_no"])[parent]
            )
            low[child], high[child], share[child] = (
                low[parent],
                high[parent],
                share[parent],
            )
            bound[child, feature] = tighten(bound[child, feature], threshold)
            share[child, feature] *= nodes["n_rows"][child] / nodes["n_rows"][parent]
            position[child] = position[parent] + direction * 0.5**depth
    length = nodes["node_depth"] + expected_depth(nodes["n_rows"])
    boxes = {
        "tree": nodes["tree_no"],
        "low": low,
        "high": high,
        "share": share,
        "length": length,
    }
    sort_idx = np.lexsort((position, nodes["tree_no"]))
    return {name: values[sort_idx[is_leaf[sort_idx]]] for name, values in boxes.items()}


class _FeatureIntervals:
    """Per-feature intervals defined by the bounds of the selected leaves."""

    def __init__(
        self, leaves: dict[str, np.ndarray], selected: slice | np.ndarray = slice(None)
    ):
        self._bounds = list(zip(leaves["low"][selected].T, leaves["high"][selected].T))
        self.ends = [
            np.unique(np.concatenate([*pair, [np.inf]])) for pair in self._bounds
        ]

    def locate(self, columns: np.ndarray | list[np.ndarray]) -> list[np.ndarray]:
        """Return the interval index of each value, per feature."""
        return [ends.searchsorted(values) for ends, values in zip(self.ends, columns)]

    def admits(self) -> list[np.ndarray]:
        """Return per-feature masks of the intervals (rows) inside each leaf's box (columns)."""
        return [
            (low < ends[:, None]) & (ends[:, None] <= high)
            for ends, (low, high) in zip(self.ends, self._bounds)
        ]


class PathLengths:
    """Computes each row's mean path length from feature columns.

    Every tree has one bit per leaf. Each feature's interval clears the bits of unreachable
    leaves, so exactly one bit per tree remains set. Trees are processed in blocks whose masks
    fit in the CPU cache.
    """

    def __init__(self, leaves: dict[str, np.ndarray]):
        tree = leaves["tree"]
        self._grid = _FeatureIntervals(leaves)
        self._n_trees = len(np.unique(tree))
        self._blocks = []
        bit = (np.arange(len(tree)) - tree.searchsorted(tree)) % 64
        block, slot = np.divmod(
            (np.cumsum(bit == 0) - 1) * 64 + bit, _LEAVES_PER_MASK_BLOCK
        )
        for in_block in block == np.unique(block)[:, None]:
            grid, slots = _FeatureIntervals(leaves, in_block), slot[in_block]
            # The 65th entry is a zero sentinel for words with no bits set.
            lengths = np.zeros((slots[-1] // 64 + 1, 65))
            lengths[np.divmod(slots, 64)] = leaves["length"][in_block]
            masks = [
                _pack_bits(in_box, slots, len(lengths)) for in_box in grid.admits()
            ]
            self._blocks.append((grid.locate(self._grid.ends), masks, lengths))

    def __call__(self, columns: np.ndarray) -> np.ndarray:
        intervals = self._grid.locate(np.nan_to_num(columns))
        total = np.zeros(len(columns[0]))
        for interval_maps, masks, lengths in self._blocks:
            offsets = np.arange(0, lengths.size, 65)
            for start in range(0, len(total), _ROWS_PER_STEP):
                rows = slice(start, start + _ROWS_PER_STEP)
                words = ~np.uint64(0)
                for mask, interval_map, interval in zip(
                    masks, interval_maps, intervals
                ):
                    words &= mask.take(interval_map.take(interval[rows]), axis=0)
                total[rows] += lengths.take(offsets + np.bitwise_count(words - 1)).sum(
                    axis=1
                )
        return total / self._n_trees


def _pack_bits(flags: np.ndarray, slots: np.ndarray, n_words: int) -> np.ndarray:
    unpacked = np.zeros((len(flags), n_words * 64), dtype=bool)
    unpacked[:, slots] = flags
    return np.packbits(unpacked, axis=1, bitorder="little").view("<u8")


class Contributions:
    """Computes each feature's Shapley contribution to each row's mean path length.

    A leaf's contribution depends only on which of its feature bounds the row satisfies, so it is
    precomputed for every such bit pattern. Most rows in a batch share the same patterns across
    adjacent leaves, so these are read as one 64-bit word and looked up once per distinct word.
    """

    def __init__(self, leaves: dict[str, np.ndarray]):
        self._grid = _FeatureIntervals(leaves)
        self._n_trees = len(np.unique(leaves["tree"]))
        self._blocks = []
        leaves = _pad_leaves(leaves)
        is_bounded = np.isfinite(leaves["low"]) | np.isfinite(leaves["high"])
        bits = (is_bounded << is_bounded.cumsum(axis=1)) >> 1
        n_patterns = bits.sum(axis=1) + 1
        bits = bits.astype(np.min_scalar_type(n_patterns.max() - 1))
        offsets = np.cumsum(n_patterns) - n_patterns
        self._table = _pattern_table(leaves, is_bounded, offsets)
        for start in range(0, len(is_bounded), _LEAVES_PER_TABLE_BLOCK):
            block = slice(start, start + _LEAVES_PER_TABLE_BLOCK)
            grid = _FeatureIntervals(leaves, block)
            masks = [in_box * bit for in_box, bit in zip(grid.admits(), bits[block].T)]
            self._blocks.append((grid.locate(self._grid.ends), masks, offsets[block]))

    def __call__(self, columns: np.ndarray) -> np.ndarray:
        intervals = self._grid.locate(np.nan_to_num(columns))
        total = np.zeros((len(columns[0]), len(columns)))
        for interval_maps, masks, offsets in self._blocks:
            patterns = 0
            for mask, interval_map, interval in zip(masks, interval_maps, intervals):
                patterns |= mask.take(interval_map.take(interval), axis=0)
            words = patterns.view(np.uint64).T.copy()
            for word, starts in zip(words, offsets.reshape(len(words), -1)):
                encoded = pa.array(word).dictionary_encode()
                unique = (
                    encoded.dictionary.to_numpy()
                    .view(patterns.dtype)
                    .reshape(-1, len(starts))
                )
                contributions = self._table.take((unique + starts).T, axis=0).sum(
                    axis=0
                )
                total += contributions.take(encoded.indices.to_numpy(), axis=0)
        return total / self._n_trees


def _pad_leaves(leaves: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Pad the leaves to a multiple of eight with leaves of length 0, which contribute nothing."""
    n_leaves = len(leaves["tree"])
    leaf_idx = np.minimum(np.arange(n_leaves + -n_leaves % 8), n_leaves - 1)
    padded = {name: values[leaf_idx] for name, values in leaves.items()}
    padded["length"][n_leaves:] = 0
    return padded


def _pattern_table(
    leaves: dict, is_bounded: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Build the contribution lookup table, one row per leaf and pattern of satisfied bounds."""
    n_bounded = is_bounded.sum(axis=1)
    table = np.zeros((int((1 << n_bounded).sum()), is_bounded.shape[1]))
    for k in np.unique(n_bounded[n_bounded > 0]):
        leaf_idx = np.flatnonzero(n_bounded == k)
        features = is_bounded[leaf_idx].nonzero()[1].reshape(-1, 1, k)
        share = leaves["share"][leaf_idx[:, None, None], features]
        patterns = np.arange(1 << k)[:, None]
        satisfied = (patterns >> np.arange(k)) & 1
        # A Shapley value is the integral of the feature's effect while all others go from unknown
        # to known. That is a polynomial of degree k - 1, which Gauss-Legendre integrates exactly.
        integral = 0.0
        for point, weight in zip(*np.polynomial.legendre.leggauss((k + 1) // 2)):
            pass_prob = share + (satisfied - share) * (point + 1) / 2
            integral = (
                integral
                + weight / 2 * pass_prob.prod(axis=2, keepdims=True) / pass_prob
            )
        values = leaves["length"][leaf_idx, None, None] * (satisfied - share) * integral
        table[offsets[leaf_idx, None, None] + patterns, features] = values
    return table
