"""Align two word sequences using the patience diff algorithm."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Hashable, Sequence
from itertools import pairwise

Pair = tuple[int, int]


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Return ``(text index, template index)`` pairs of matched words, ascending in both.

    Words that occur exactly once on each side are anchors, and their longest common subsequence
    is matched. The gaps between matches are aligned the same way, since even a word like "the"
    becomes unique in a small enough gap. A gap without anchors matches equal words at its ends.
    """
    matches: list[Pair] = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        text_gap, template_gap = gaps.pop()
        if not text_gap or not template_gap:
            continue
        text_index, template_index = _unique_word_positions(
            text, text_gap
        ), _unique_word_positions(template, template_gap)
        anchors = [
            (pos, template_index[word])
            for word, pos in text_index.items()
            if word in template_index
        ]
        endpoints = [(text_gap[0], template_gap[0]), (text_gap[-1], template_gap[-1])]
        # The leading gap is adjacent to a match only at its right end, so try that end first.
        endpoints = [
            (i, j)
            for i, j in endpoints[:: 1 if template_gap[0] else -1]
            if text[i] == template[j]
        ]
        if new_matches := longest_increasing_subsequence(anchors) or endpoints[:1]:
            matches += new_matches
            bounds = [
                (text_gap.start - 1, template_gap.start - 1),
                *new_matches,
                (text_gap.stop, template_gap.stop),
            ]
            gaps += [
                (range(i + 1, k), range(j + 1, m))
                for (i, j), (k, m) in pairwise(bounds)
            ]
    return sorted(matches)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return the longest subsequence with increasing second elements, using patience sorting."""
    pile_tops: list[int] = []
    piles: list[tuple] = []
    for pair in pairs:
        pile_idx = bisect_left(pile_tops, pair[1])
        pile_tops[pile_idx : pile_idx + 1] = [pair[1]]
        piles[pile_idx : pile_idx + 1] = [
            (pair, piles[pile_idx - 1] if pile_idx else None)
        ]
    subsequence = []
    node = piles[-1] if piles else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def _unique_word_positions(
    words: Sequence[Hashable], positions: range
) -> dict[Hashable, int]:
    seen: dict[Hashable, int] = {}
    for pos in positions:
        seen[words[pos]] = -1 if words[pos] in seen else pos
    return {word: pos for word, pos in seen.items() if pos >= 0}
