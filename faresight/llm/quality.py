"""Document quality filtering with two heuristic rules and boosted trees over text statistics.

The model is trained on a bounded sample of labelled documents. Its size is determined by the
settings, so it is serialized with the tasks and the corpus is scored in one pass without a shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from faresight.errors import ConfigurationError
from faresight.llm.batches import IS_SPACE, TextBatch, byte_lookup_table, map_texts
from faresight.llm.boosting import BoostedTrees, BoostingSettings, fit_trees
from faresight.llm.columns import unwrap_rows, wrap_rows
from faresight.llm.labelled import labelled_sample

# Byte masks for the character counts. UTF-8 continuation bytes do not start a character.
_COUNTED_BYTES = {
    "word_chars": ~IS_SPACE & (np.arange(256) >> 6 != 0b10),
    "n_symbols": byte_lookup_table("#*$%&|<>"),
    "n_capitals": byte_lookup_table(string.ascii_uppercase),
    "n_digits": byte_lookup_table(string.digits),
    "n_punctuation": byte_lookup_table(string.punctuation),
}
STATISTICS = (
    "n_words",
    *_COUNTED_BYTES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_top_word",
)

# Model features as (numerator, denominator) statistics. A None denominator gives the raw count.
FEATURES = {
    "n_words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "top_word_share": ("n_top_word", "n_words"),
}


@dataclass(frozen=True)
class QualitySettings:
    """Heuristic thresholds, training parameters and the minimum score to keep a document.

    ``max_examples`` caps the labelled sample. ``rising`` and ``falling`` are monotonic constraints:
    they list the features in which the score is non-decreasing and non-increasing, respectively.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_score: float = 0.5
    max_examples: int = 30_000
    rising: tuple[str, ...] = ("n_words",)
    falling: tuple[str, ...] = (
        "symbol_share",
        "dup_line_share",
        "repeat_share",
        "top_word_share",
    )
    boosting: BoostingSettings = BoostingSettings()
    seed: int = 42

    def __post_init__(self) -> None:
        if unknown := {*self.rising, *self.falling} - FEATURES.keys():
            raise ConfigurationError(f"unknown quality features: {sorted(unknown)}")


def fit_quality(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> BoostedTrees:
    """Fit boosted trees to predict ``labels.quality``. Without labels, every score is 0.5."""
    sample = labelled_sample(
        docs, labels, "quality", settings.max_examples, settings.seed
    )

    def extract_features(texts: TextBatch) -> pa.Array:
        return pa.array(_build_features(_compute_statistics(texts)).tolist())

    features = map_texts(extract_features, "array<double>", "text").alias("features")
    examples = sample.select("draw", "label", features).toArrow().sort_by("draw")
    feature_matrix = np.array(examples["features"].to_pylist()).reshape(
        -1, len(FEATURES)
    )
    constraints = [
        (name in settings.rising) - (name in settings.falling) for name in FEATURES
    ]
    return fit_trees(
        feature_matrix, examples["label"].to_numpy(), constraints, settings.boosting
    )


def judge_quality(
    docs: DataFrame, model: BoostedTrees, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Add the text ``STATISTICS``, ``quality_score``, ``base_failed`` and ``kept`` to each row.

    ``n_lines`` counts non-blank lines and ``n_dup_lines`` counts those that duplicate an earlier
    line. ``n_repeat_words`` counts the words covered by repeated word trigrams, and
    ``n_top_word`` counts the occurrences of the most frequent word.

    Null or empty text has zero counts and fails the heuristic rules. Text is never truncated.
    The ``min_score`` threshold is inclusive. Rows are scored independently, so duplicates are
    preserved and empty input yields empty output. Other columns pass through, including nulls,
    unless an output column has the same name.
    """

    def score_batch(texts: TextBatch) -> pa.Array:
        stats = _compute_statistics(texts)
        scores = model.probability(_build_features(stats))
        columns = [stats[name] for name in STATISTICS]
        return pa.StructArray.from_arrays(
            [*columns, scores], [*STATISTICS, "quality_score"]
        )

    schema = "".join(f"{name} bigint, " for name in STATISTICS) + "quality_score double"
    metrics = col("found")
    base_failed = (metrics.n_words < settings.min_words) | (
        100 * metrics.n_repeat_words > settings.max_repeat_percent * metrics.n_words
    )
    return unwrap_rows(
        wrap_rows(docs, found=map_texts(score_batch, schema, "text")),
        **{name: metrics[name] for name in (*STATISTICS, "quality_score")},
        base_failed=base_failed,
        kept=~base_failed & (metrics.quality_score >= settings.min_score),
    )


def _build_features(stats: Mapping[str, np.ndarray]) -> np.ndarray:
    ratios = (
        stats[num] / np.maximum(stats.get(denom, 1), 1)
        for num, denom in FEATURES.values()
    )
    return np.column_stack(list(ratios))


def _compute_statistics(texts: TextBatch) -> dict[str, np.ndarray]:
    bin_indices = np.repeat(np.arange(len(texts)) << 8, texts.sizes) + texts.data
    histograms = np.bincount(bin_indices, minlength=len(texts) << 8).reshape(-1, 256)
    words, word_starts = texts.words()
    return {
        "n_words": texts.count(word_starts),
        **{
            name: histograms[:, mask].sum(axis=1)
            for name, mask in _COUNTED_BYTES.items()
        },
        **_line_counts(texts, word_starts),
        **_repetition_counts(words, texts.owners(word_starts), len(texts)),
    }


def _line_counts(texts: TextBatch, word_starts: np.ndarray) -> dict[str, np.ndarray]:
    lines, line_starts = texts.split(texts.data != ord("\n"))
    has_word = (
        np.diff(np.searchsorted(word_starts, line_starts), append=len(word_starts)) > 0
    )
    text_idx = texts.owners(line_starts)[has_word]
    line_ids = lines.numbered()[0][has_word]
    n_lines = np.bincount(text_idx, minlength=len(texts))
    n_distinct = np.bincount(
        np.unique(text_idx << 32 | line_ids) >> 32, minlength=len(texts)
    )
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct}


def _repetition_counts(
    words: TextBatch, text_idx: np.ndarray, n_texts: int
) -> dict[str, np.ndarray]:
    word_ids, vocabulary = words.numbered()
    unigram_ids = _factorize(text_idx * len(vocabulary) + word_ids)
    bigram_ids = _factorize(unigram_ids[:-1] * len(vocabulary) + word_ids[1:])
    starts = np.flatnonzero(text_idx[:-2] == text_idx[2:])
    trigram_ids = _factorize(
        bigram_ids[starts] * len(vocabulary) + word_ids[starts + 2]
    )
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    repeat_mask = np.zeros(len(words), bool)
    repeat_mask[repeated_starts[:, None] + np.arange(3)] = True
    n_top_word = np.zeros(n_texts, np.int64)
    np.maximum.at(n_top_word, text_idx, np.bincount(unigram_ids)[unigram_ids])
    return {
        "n_repeat_words": np.bincount(text_idx[repeat_mask], minlength=n_texts),
        "n_top_word": n_top_word,
    }


def _factorize(keys: np.ndarray) -> np.ndarray:
    """Dictionary-encode ``keys`` as dense integer ids."""
    return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)
