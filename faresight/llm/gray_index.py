"""A hierarchical index for finding pairs of 64-bit codes within a small Hamming distance.

Implements the Hamming index of Tang et al. (2015). In Gray order, adjacent codes share a long run
of bits, even across prefix boundaries. Adjacent codes are merged pairwise, level by level, into
nodes that store their common bits as a mask and a pattern. A search traverses pairs of nodes. The
distance between their masked bits is a lower bound for their descendants, so once it exceeds the
threshold, that pair of subtrees is pruned.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from faresight.llm.batches import offsets_from_sizes, ranges

# The depth-first search processes this many node pairs at a time to bound memory use.
_PAIRS_PER_BATCH = 1 << 15


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each code in the reflected Gray code sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ codes >> shift
    return codes


class _Level(NamedTuple):
    mask: np.ndarray
    pattern: np.ndarray
    # Child indices into the level below. They are equal for a node with a single child.
    left: np.ndarray | None = None
    right: np.ndarray | None = None


class GrayIndex:
    """One tree per page of codes. ``codes`` holds the concatenated pages, each in Gray order."""

    def __init__(self, codes: np.ndarray, page_sizes: np.ndarray):
        page_idx = np.repeat(np.arange(len(page_sizes)), page_sizes)
        self.codes = codes[np.lexsort((gray_rank(codes), page_idx))]
        self._levels = [_Level(~np.zeros_like(self.codes), self.codes)]
        sizes = page_sizes
        while sizes.max(initial=0) > 1:
            bounds = offsets_from_sizes(sizes)
            sizes = (sizes + 1) // 2
            left = np.repeat(bounds[:-1], sizes) + 2 * ranges(
                np.zeros_like(sizes), sizes
            )
            right = np.minimum(left + 1, np.repeat(bounds[1:], sizes) - 1)
            mask, pattern = self._levels[-1][:2]
            common_mask = mask[left] & mask[right] & ~(pattern[left] ^ pattern[right])
            self._levels.append(
                _Level(common_mask, pattern[left] & common_mask, left, right)
            )

    def near_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of index pairs for codes in the same page within ``max_distance`` bits."""
        for height, parents in enumerate(self._levels[1:]):
            has_two_children = parents.left != parents.right
            stack = [
                (
                    height,
                    parents.left[has_two_children],
                    parents.right[has_two_children],
                )
            ]
            while stack:
                level_idx, a, b = stack.pop()
                if len(a) > _PAIRS_PER_BATCH:
                    stack.append(
                        (level_idx, a[_PAIRS_PER_BATCH:], b[_PAIRS_PER_BATCH:])
                    )
                    a, b = a[:_PAIRS_PER_BATCH], b[:_PAIRS_PER_BATCH]
                mask, pattern, left, right = self._levels[level_idx]
                diff_bits = (pattern[a] ^ pattern[b]) & mask[a] & mask[b]
                is_near = np.bitwise_count(diff_bits) <= max_distance
                a, b = a[is_near], b[is_near]
                if level_idx == 0:
                    yield a, b
                elif len(a):
                    a_children = np.concatenate([left[a], left[a], right[a], right[a]])
                    b_children = np.concatenate([left[b], right[b]] * 2)
                    a_has_right = left[a] != right[a]
                    b_has_right = left[b] != right[b]
                    pair_masks = [
                        np.ones_like(a_has_right),
                        b_has_right,
                        a_has_right,
                        a_has_right & b_has_right,
                    ]
                    is_valid = np.concatenate(pair_masks)
                    stack.append(
                        (level_idx - 1, a_children[is_valid], b_children[is_valid])
                    )

    def spanning_links(self, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
        """Merge near pairs with union-find and return (code, root) edges, at most one per code."""
        root = np.arange(len(self.codes))
        for a, b in self.near_pairs(max_distance):
            while (is_disjoint := root[a] != root[b]).any():
                a, b = root[a[is_disjoint]], root[b[is_disjoint]]
                np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
                while (root != root[root]).any():
                    root = root[root]
        has_parent = root != np.arange(len(root))
        return self.codes[has_parent], self.codes[root[has_parent]]
