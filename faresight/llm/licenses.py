"""Detect licence notices in documents by aligning their tokens with templates.

Alignment (see ``patience``) tolerates substituted names, reflowed lines, comment markers and small
edits, and measures template coverage. A prefilter on token counts, which has no false negatives,
limits alignment to where enough of a template could match. The scan is one pass with no shuffle.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, get, lit

from faresight.errors import ConfigurationError
from faresight.llm.batches import TextBatch, map_texts
from faresight.llm.columns import unwrap_rows, wrap_rows
from faresight.llm.license_templates import TEMPLATES, LicenseTemplate
from faresight.llm.patience import align

_MATCH_SCHEMA = "struct<license: string, family: string, coverage: double, start: bigint, end: bigint>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
    max_stretch: float = 1.4,
) -> DataFrame:
    """Add ``matches``, best first, and the best match's ``license``, ``family`` and ``coverage``.

    A match must align at least ``min_coverage`` of a template's tokens, including all its
    keywords, within a span of at most ``max_stretch`` times the template's token count.
    Punctuation and ASCII case are ignored. ``start`` and ``end`` are UTF-8 byte offsets. Each
    licence is listed once. Among overlapping matches, the one with the most matched tokens minus
    mismatches is kept, with ties going to the earlier template.

    Texts are scanned in full, whatever their length. Rows with no match, including null or empty
    texts, get a null licence and coverage 0. Rows are scanned independently, so duplicates are
    preserved and empty input gives empty output. Other columns pass through unless an output
    column has the same name.
    """
    if not 0 < min_coverage <= 1 <= max_stretch:
        raise ConfigurationError(
            "min_coverage must be in (0, 1], and max_stretch at least 1"
        )
    scanner = _LicenseScanner(templates, min_coverage, max_stretch)
    best_match = get("matches", 0)
    return unwrap_rows(
        wrap_rows(
            docs, matches=map_texts(scanner.scan, f"array<{_MATCH_SCHEMA}>", "text")
        ),
        license=best_match.license,
        family=best_match.family,
        coverage=coalesce(best_match.coverage, lit(0.0)),
        matches=col("matches"),
    )


class _Match(NamedTuple):
    """A template match that sorts best first. ``first`` and ``last`` are token positions."""

    penalty: int
    template_no: int
    first: int
    last: int
    n_matched: int
    is_finished: bool


class _LicenseScanner:
    """Matches texts against templates encoded as token ids in a shared vocabulary."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        min_coverage: float,
        max_stretch: float,
    ):
        self._templates = tuple(templates)
        self._vocabulary = _tokenize(" ".join(t.text for t in templates)).numbered()[1]
        self._words = [self._numbers(_tokenize(t.text)).tolist() for t in templates]
        self._keys = [
            set(self._numbers(_tokenize(t.key_words)).tolist()) for t in templates
        ]
        if not templates or not all(
            w and k <= set(w) for w, k in zip(self._words, self._keys)
        ):
            raise ConfigurationError(
                "there must be templates, each with its key words in its text"
            )
        vocab_size = len(self._vocabulary)
        self._counts = np.column_stack(
            [np.bincount(w, minlength=vocab_size) for w in self._words]
        )
        self._needed = [
            math.ceil(min_coverage * len(token_ids) - 1e-9) for token_ids in self._words
        ]
        self._reach = [
            math.floor(max_stretch * len(token_ids)) for token_ids in self._words
        ]

    def scan(self, texts: TextBatch) -> pa.Array:
        tokens, starts = texts.ascii_lower().terms()
        token_ids = self._numbers(tokens)
        text_ids = texts.owners(starts)
        ends = starts + tokens.sizes
        vocab_positions = np.flatnonzero(token_ids >= 0)
        offsets = np.searchsorted(text_ids[vocab_positions], np.arange(len(texts) + 1))
        matches = []
        for text_id, template_idx in self._candidates(
            text_ids[vocab_positions], token_ids[vocab_positions], len(texts)
        ):
            positions = vocab_positions[offsets[text_id] : offsets[text_id + 1]]
            positions = positions[self._counts[token_ids[positions], template_idx] > 0]
            matches += self._matches(
                template_idx, positions.tolist(), token_ids[positions].tolist()
            )

        results: list[dict] = [{} for _ in range(len(texts))]
        is_covered = np.zeros(len(token_ids), bool)
        for _, template_idx, first, last, n_matched, _ in sorted(matches):
            if not is_covered[first : last + 1].any():
                is_covered[first : last + 1] = True
                name, family = self._templates[template_idx][:2]
                coverage = n_matched / len(self._words[template_idx])
                span = (
                    np.array([starts[first], ends[last]])
                    - texts.bounds[text_ids[first]]
                )
                results[text_ids[first]].setdefault(
                    name, (name, family, coverage, *span)
                )
        field_types = (pa.string(), pa.string(), pa.float64(), pa.int64(), pa.int64())
        fields = zip(("license", "family", "coverage", "start", "end"), field_types)
        return pa.array(
            [list(result.values()) for result in results], pa.list_(pa.struct(fields))
        )

    def _numbers(self, tokens: TextBatch) -> np.ndarray:
        return pc.index_in(tokens.to_arrow(), self._vocabulary).fill_null(-1).to_numpy()

    def _candidates(
        self, text_ids: np.ndarray, token_ids: np.ndarray, n_texts: int
    ) -> list:
        """Return the (text, template) index pairs that share enough tokens, ignoring order."""
        pairs, counts = np.unique(text_ids << 32 | token_ids, return_counts=True)
        n_common = np.zeros((n_texts, len(self._templates)), np.int64)
        clipped_counts = np.minimum(self._counts[pairs & 0xFFFFFFFF], counts[:, None])
        np.add.at(n_common, pairs >> 32, clipped_counts)
        return np.argwhere(n_common >= self._needed).tolist()

    def _matches(
        self, template_idx: int, positions: list[int], token_ids: list[int]
    ) -> list[_Match]:
        """Slide a window over a text and run alignment wherever it has enough template tokens."""
        missing_counts = Counter(self._words[template_idx])
        n_common = 0
        stop = 0
        matches, resume_at = [], 0
        for start, position in enumerate(positions):
            while (
                stop < len(positions)
                and positions[stop] < position + self._reach[template_idx]
            ):
                n_common += missing_counts[token_ids[stop]] > 0
                missing_counts[token_ids[stop]] -= 1
                stop += 1
            if n_common >= self._needed[template_idx] and position >= resume_at:
                if match := self._align(
                    template_idx, positions[start:stop], token_ids[start:stop]
                ):
                    matches.append(match)
                    # If the match stops before the template's end, a later window may cover more.
                    resume_at = match.last + 1 if match.is_finished else match.first
            missing_counts[token_ids[start]] += 1
            n_common -= missing_counts[token_ids[start]] > 0
        return matches

    def _align(
        self, template_idx: int, positions: list[int], token_ids: list[int]
    ) -> _Match | None:
        template = self._words[template_idx]
        pairs = align(token_ids, template)
        has_keywords = self._keys[template_idx] <= {template[idx] for _, idx in pairs}
        if len(pairs) < self._needed[template_idx] or not has_keywords:
            return None
        first = positions[pairs[0][0]]
        last = positions[pairs[-1][0]]
        n_mismatches = (len(template) - len(pairs)) + (last - first + 1 - len(pairs))
        is_finished = pairs[-1][1] == len(template) - 1
        return _Match(
            n_mismatches - len(pairs),
            template_idx,
            first,
            last,
            len(pairs),
            is_finished,
        )


def _tokenize(text: str) -> TextBatch:
    return TextBatch.of(pa.array([text])).ascii_lower().terms()[0]
