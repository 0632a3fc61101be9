"""Split texts into short fragments so that identical byte windows go to the same partition.

Each window has an *anchor*, a substring selected by content alone (the mod-minimizer of
Groot Koerkamp and Pibiri, 2024), so identical windows have identical anchors. Consecutive windows
usually share an anchor, and the text covered by such a run of windows is a *fragment*.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from faresight.llm.batches import TextBatch, ranges

# The 64-bit golden ratio constant, the standard multiplier for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Items per chunk, small enough to keep temporary arrays in the CPU cache.
_STEP = 1 << 15


def max_windows(window_size: int) -> int:
    """Return the maximum windows per fragment, leaving the anchor a little over half a window."""
    return max(1, min(32, (window_size - 6) // 2))


class Fragments(NamedTuple):
    """The start offset, window count and partition key of each fragment."""

    start: np.ndarray
    n_windows: np.ndarray
    key: np.ndarray

    def take(self, selection: np.ndarray | slice) -> Fragments:
        return Fragments(*(column[selection] for column in self))


class Fragmenter:
    """Splits a batch of texts into fragments that never cross a text boundary."""

    def __init__(self, texts: TextBatch, window_size: int):
        self._texts = texts
        self._window = window_size
        self._reach = max_windows(window_size)
        self._padded = np.concatenate(
            [texts.data, np.zeros(2 * window_size + 8, np.uint8)]
        )

    def fragments(self) -> Fragments:
        """Return fragments that cover every window exactly once, keyed by anchor hash."""
        sizes = self._texts.sizes
        n_windows = np.maximum(sizes - self._window + 1, 0)
        run_lengths = np.column_stack([n_windows, sizes - n_windows]).ravel()
        is_window = np.repeat(np.tile([True, False], len(sizes)), run_lengths)
        anchor_offsets = self._distances_to_anchors()
        is_boundary = np.ones(len(is_window) + 1, bool)
        is_boundary[1:-1] = anchor_offsets[1:] + 1 != anchor_offsets[:-1]
        is_boundary[self._texts.bounds] = True
        starts = np.flatnonzero(is_window & is_boundary[:-1])
        # A fragment ends at the start of the next one, or after the last window of its text.
        text_stops = (self._texts.bounds[:-1] + n_windows)[n_windows > 0]
        stops = np.roll(starts, -1)
        stops[starts.searchsorted(text_stops) - 1] = text_stops
        keys = self._hashes(
            starts + anchor_offsets[starts], self._window - self._reach + 1
        )
        return Fragments(starts, stops - starts, keys)

    def single_windows(self, fragments: Fragments) -> Fragments:
        """Split fragments into one fragment per window, keyed by the hash of the whole window."""
        starts = ranges(fragments.start, fragments.n_windows)
        return Fragments(
            starts, np.ones_like(starts), self._hashes(starts, self._window)
        )

    def spell(self, fragments: Fragments) -> np.ndarray:
        """Serialize each fragment as one row: its window count, its bytes, then zero padding."""
        width = self._window + self._reach - 1
        in_fragment = (
            np.arange(width) < np.arange(self._reach + 1)[:, None] + self._window - 1
        )
        rows = np.empty((len(fragments.start), width + 1), np.uint8)
        rows[:, 0] = fragments.n_windows
        raw_bytes = sliding_window_view(self._padded, width)[fragments.start]
        np.multiply(
            raw_bytes, in_fragment.view(np.uint8)[fragments.n_windows], out=rows[:, 1:]
        )
        return rows

    def first_copies(self, fragments: Fragments) -> np.ndarray:
        """Return, for each fragment, the index of the first fragment with the same content.

        Repetitive text yields one fragment per byte, so deduplicate per chunk, then globally.
        """
        first_idx = np.arange(len(fragments.start))
        for offset in range(0, len(first_idx), _STEP):
            chunk = slice(offset, offset + _STEP)
            first_idx[chunk] = offset + first_occurrence_indices(
                self.spell(fragments.take(chunk))
            )
        candidates = np.flatnonzero(first_idx == np.arange(len(first_idx)))
        first_idx[candidates] = candidates[
            first_occurrence_indices(self.spell(fragments.take(candidates)))
        ]
        return first_idx[first_idx]

    def _distances_to_anchors(self) -> np.ndarray:
        """Return each window's anchor offset.

        This is the offset of its lowest-hashing 7-byte substring, modulo the number of possible
        anchor positions.
        """
        n_probes = 2 * self._reach
        positions = np.arange(_STEP + n_probes, dtype=np.uint32)
        u64_view = self._at_every_byte(np.dtype("<u8"))
        distances = np.empty(len(self._texts.data), np.uint8)
        for offset in range(0, len(distances), _STEP):
            size = min(_STEP, len(distances) - offset)
            probes = u64_view[offset : offset + size + n_probes - 1] * (
                _HASH_MULTIPLIER << 8
            )
            minima = probes.view("<u4")[1::2] & 0xFFFF0000 | positions[: len(probes)]
            n_covered = 1
            while n_covered < n_probes:
                step = min(n_covered, n_probes - n_covered)
                minima = np.minimum(minima[:-step], minima[step:])
                n_covered = n_covered + step
            distances[offset : offset + size] = (minima - positions[:size]).astype(
                np.uint8
            )
        return distances - (distances >= self._reach) * np.uint8(self._reach)

    def _hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Compute a polynomial hash of the 64-bit words at each start, then mix its bits."""
        n_words = -(-length // 8)
        factors = np.cumprod(np.full(n_words, _HASH_MULTIPLIER))
        # Shift the bytes beyond ``length`` out of the last product.
        factors[-1:] <<= 8 * (-length % 8)
        substrings = self._at_every_byte(np.dtype(f"V{8 * n_words}"))
        hashes = np.empty(len(starts), np.uint64)
        for offset in range(0, len(starts), _STEP):
            sums = (
                substrings[starts[offset : offset + _STEP]]
                .view("<u8")
                .reshape(-1, n_words)
                @ factors
            )
            sums = (sums ^ sums >> 32) * _HASH_MULTIPLIER
            hashes[offset : offset + _STEP] = sums ^ sums >> 32
        return hashes

    def _at_every_byte(self, dtype: np.dtype) -> np.ndarray:
        """Return a zero-copy view of overlapping ``dtype`` items, one at each byte offset."""
        return np.ndarray(
            len(self._padded) - dtype.itemsize + 1, dtype, self._padded, strides=(1,)
        )


def first_occurrence_indices(rows: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each row in a byte matrix."""
    buffers = [None, pa.py_buffer(np.ascontiguousarray(rows).ravel())]
    values = pa.Array.from_buffers(pa.binary(rows.shape[1]), len(rows), buffers)
    codes = values.dictionary_encode().indices.to_numpy()
    return np.unique(codes, return_index=True)[1][codes]
