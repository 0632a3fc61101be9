"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for unsigned 32-bit integers.

Level 0 stores the lowest bits of every value. A continuation bitmap flags the values that have more
bits, and the next level stores the next chunk of only those. A value's index in that level is the
number of set bits before its own, which a rank directory gives in constant time. This allows random
access without decoding neighbouring values.

The encoding is a sequence of little-endian 64-bit words:

    number of levels; per level its bit width and chunk count;
    per level its packed chunks and, except for the last, its bitmap and rank directory
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

WORD = np.dtype("<u8")

# Bitmap words per rank block. The rank directory stores the number of set bits before each block.
_WORDS_PER_RANK = 8


def encode(values: np.ndarray) -> np.ndarray:
    """Encode values as 64-bit words, using the chunk widths that minimize the encoded size."""
    widths = _optimal_bit_widths(values)
    header, sections = [len(widths)], []
    for level, width in enumerate(widths, start=1):
        header += [width, len(values)]
        sections.append(_pack_bits(values & ((1 << width) - 1), width))
        if level < len(widths):
            high_bits = values >> width
            bitmap = _pack_bits(high_bits > 0, 1)
            popcounts = np.bitwise_count(bitmap)
            sections += [
                bitmap,
                (np.cumsum(popcounts, dtype=WORD) - popcounts)[::_WORDS_PER_RANK],
            ]
            values = high_bits.compress(high_bits > 0)
    return np.concatenate([np.array(header, WORD), *sections])


class _Level(NamedTuple):
    """A level's bit width, chunk count and section offsets (in words)."""

    width: int
    size: int
    chunks: int
    bitmap: int
    ranks: int


class DirectCode:
    """Reader for the code that starts at ``words[start]``; ``words`` may be an array or a file."""

    def __init__(self, words, start: int = 0):
        self._words, self._levels = words, []
        offset = start + 1 + 2 * int(words[start : start + 1][0])
        for width, size in words[start + 1 : offset].reshape(-1, 2).tolist():
            n_groups = -(-size // 64)
            level = _Level(
                width,
                size,
                offset,
                offset + n_groups * width,
                offset + n_groups * (width + 1),
            )
            self._levels.append(level)
            offset = level.ranks + -(-n_groups // _WORDS_PER_RANK)

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at ``indices``, reading only a few words per value and level."""
        if (
            len(indices)
            and not 0 <= indices.min() <= indices.max() < self._levels[0].size
        ):
            raise IndexError("a place lies outside the code")
        values = np.zeros(len(indices), WORD)
        pending = np.arange(len(indices))
        shift = 0
        for level in self._levels:
            values[pending] |= self._bits(level.chunks, indices, level.width) << shift
            if level is not self._levels[-1]:
                has_more = self._bits(level.bitmap, indices, 1) == 1
                pending = pending[has_more]
                indices = self._rank(level, indices[has_more])
                shift += level.width
        return values.astype(np.uint32)

    def decode(self) -> np.ndarray:
        """Decode all values."""
        values = None
        for level in reversed(self._levels):
            chunks = _unpack_bits(
                self._words[level.chunks : level.bitmap], level.width
            )[: level.size]
            if values is not None:
                bitmap = self._words[level.bitmap : level.ranks].view(np.uint8)
                has_more = np.unpackbits(bitmap, bitorder="little").view(bool)
                chunks[np.flatnonzero(has_more)] |= values << level.width
            values = chunks
        return values

    def _bits(self, offset: int, indices: np.ndarray, width: int) -> np.ndarray:
        first_bit = indices * width
        last_bit = (indices + 1) * width - 1
        shift = (first_bit % 64).astype(WORD)
        low, high = self._words[offset + np.stack([first_bit, last_bit]) // 64]
        return (low >> shift | high << 1 << (63 - shift)) & ((1 << width) - 1)

    def _rank(self, level: _Level, indices: np.ndarray) -> np.ndarray:
        block = indices // (64 * _WORDS_PER_RANK)
        word_idx = block[:, None] * _WORDS_PER_RANK + np.arange(_WORDS_PER_RANK)
        n_bits = np.clip(indices[:, None] - 64 * word_idx, 0, 64)
        words = self._words[level.bitmap + np.minimum(word_idx, indices[:, None] // 64)]
        popcounts = np.where(
            n_bits > 0, np.bitwise_count(words << (-n_bits % 64).astype(WORD)), 0
        )
        return self._words[level.ranks + block].astype(np.int64) + popcounts.sum(
            axis=1, dtype=np.int64
        )


def _optimal_bit_widths(values: np.ndarray) -> list[int]:
    n_bits = max(int(values.max(initial=0)).bit_length(), 1)
    best = {n_bits: (0.0, [])}
    for low in reversed(range(n_bits)):
        n_chunks = np.count_nonzero(values >= 1 << low) if low else len(values)
        best[low] = min(
            (
                n_chunks * (high - low + (high < n_bits) * (1 + 1 / _WORDS_PER_RANK))
                + upper_cost,
                [high - low, *upper_widths],
            )
            for high, (upper_cost, upper_widths) in best.items()
        )
    return best[0][1]


def _pack_bits(chunks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack each group of 64 chunks into ``width`` words, vectorized across groups."""
    lanes = np.pad(chunks, (0, -len(chunks) % 64)).reshape(-1, 64).T
    words = np.zeros((width, lanes.shape[1]), WORD)
    for lane_idx, lane in enumerate(lanes.astype(np.min_scalar_type((1 << width) - 1))):
        word_idx, shift = divmod(lane_idx * width, 64)
        lane_u64 = lane.astype(WORD)
        words[word_idx] |= lane_u64 << shift
        if shift + width > 64:
            words[word_idx + 1] |= lane_u64 >> (64 - shift)
    return words.T.ravel()


def _unpack_bits(packed: np.ndarray, width: int) -> np.ndarray:
    words = packed.reshape(-1, width).T.copy()
    lanes = np.empty((64, words.shape[1]), np.uint32)
    for lane_idx, lane in enumerate(lanes):
        word_idx, shift = divmod(lane_idx * width, 64)
        bits = words[word_idx] >> shift
        if shift + width > 64:
            bits |= words[word_idx + 1] << (64 - shift)
        lane[:] = bits & ((1 << width) - 1)
    return lanes.T.ravel()
