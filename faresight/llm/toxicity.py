"""Score toxicity with logistic regression over hashed unigrams, bigrams and skip-grams.

The model is trained with FTRL-Proximal (McMahan et al., 2013). Per-feature learning rates let it
learn rare slurs as quickly as common words, and L1 regularization keeps nearly all weights at
exactly zero. The nonzero weights are broadcast, so scoring the corpus requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from xxhash import xxh3_64_intdigest

from faresight.errors import ConfigurationError
from faresight.llm.batches import TextBatch, offsets_from_sizes, map_texts
from faresight.llm.boosting import sigmoid
from faresight.llm.labelled import labelled_sample
from faresight.sources.scratch import checkpoint

# The 64-bit golden ratio constant commonly used for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Term counts are capped at this value so a feature index and its count pack into one integer.
_SATURATION = 32


@dataclass(frozen=True)
class ToxicitySettings:
    """Feature extraction settings and training hyperparameters.

    ``phrases`` lists the word offsets of each n-gram pattern: ``(0, 1)`` is a bigram and
    ``(0, 2)`` skips one word. Words and n-grams each get ``2 ** hash_bits`` buckets, which bounds
    the model size. Separate hash spaces keep the many n-grams of a long text from colliding with
    a toxic word. Each word is also counted truncated to ``stem_letters`` characters to group its
    inflections. Feature values are TF-IDF. ``max_examples`` limits the labelled sample size, and
    ``alpha``, ``beta``, ``l1`` and ``l2`` are defined as in the paper.
    """

    phrases: tuple[tuple[int, ...], ...] = ((0, 1), (0, 2), (0, 3))
    stem_letters: int = 4
    hash_bits: int = 23
    max_examples: int = 20_000
    epochs: int = 4
    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 5.0
    l2: float = 0.1
    seed: int = 42

    def __post_init__(self) -> None:
        if not 1 <= self.hash_bits <= 24 or self.epochs < 1:
            raise ConfigurationError(
                "hash_bits must be from 1 to 24, and epochs positive"
            )

    @property
    def bias_feature(self) -> int:
        """Index of the bias feature, which is present in every text and follows all others."""
        return 2 << self.hash_bits


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model: ``features`` in ascending order and their nonzero, IDF-scaled ``weights``."""

    features: np.ndarray
    weights: np.ndarray
    settings: ToxicitySettings


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train a model to predict ``labels.toxic`` from text alone. With no labels, scores are 0.5.

    Features are extracted in parallel. FTRL is sequential, so the bounded sample is streamed
    through a single task in an order determined only by the seed: one pass to count document
    frequencies, then one pass per epoch.
    """

    def featurize(texts: TextBatch) -> pa.Array:
        doc_idx, entries = _count_features(texts, settings)
        offsets = offsets_from_sizes(np.bincount(doc_idx, minlength=len(texts)))
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), entries.astype(np.int32)
        )

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner = Ftrl(settings)
        doc_freq = np.zeros(settings.bias_feature + 1, np.int32)

        def idf(features: np.ndarray) -> np.ndarray:
            scaled_freq = np.log1p(doc_freq[features]) / np.log(
                doc_freq[settings.bias_feature] + 2
            )
            return np.where(features == settings.bias_feature, 1.0, 1 - scaled_freq)

        for batch in batches:
            for epoch, label, entries in zip(
                batch["epoch"], batch["label"], batch["entries"]
            ):
                features, values = _unpack_entries(entries.values.to_numpy())
                if epoch.as_py() == 0:
                    doc_freq[features] += 1
                else:
                    learner.learn(features, values * idf(features), label.as_py())
        active = learner.active_features()
        yield pa.record_batch(
            {"feature": active, "weight": learner.weights(active) * idf(active)}
        )

    sample = labelled_sample(
        docs, labels, "toxic", settings.max_examples, settings.seed
    )
    encoded = sample.withColumn(
        "entries", map_texts(featurize, "array<int>", "text")
    ).drop("text")
    examples = checkpoint(encoded.repartition(1).sortWithinPartitions("draw"))
    passes = (
        examples.withColumn("epoch", lit(epoch)) for epoch in range(settings.epochs + 1)
    )
    training_df = reduce(DataFrame.union, passes).coalesce(1)
    weights = training_df.mapInArrow(train, "feature bigint, weight double").toArrow()
    return ToxicityModel(
        weights["feature"].to_numpy(), weights["weight"].to_numpy(), settings
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` column with the probability that each text, taken as a whole, is toxic.

    Null or empty text is scored using only the bias. Rows are scored independently: identical
    texts get the same score, duplicates are preserved and empty input produces empty output. Other
    columns pass through unchanged, including nulls. An existing ``toxicity`` column is replaced.
    """
    settings = model.settings
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.features, model.weights)
    )

    def score_batch(texts: TextBatch) -> pa.Array:
        active, weights = broadcast_model.value
        doc_idx, entries = _count_features(texts, settings, only=active)
        features, values = _unpack_entries(entries)
        contributions = weights[np.searchsorted(active, features)] * values
        return pa.array(sigmoid(np.bincount(doc_idx, contributions, len(texts))))

    return docs.withColumn("toxicity", map_texts(score_batch, "double", "text"))


class Ftrl:
    """FTRL-Proximal optimizer with per-feature sums of adjusted (z) and squared (n) gradients."""

    def __init__(self, settings: ToxicitySettings):
        self._settings = settings
        self._pull = np.zeros(settings.bias_feature + 1, np.float32)
        self._squares = np.zeros_like(self._pull)

    def active_features(self) -> np.ndarray:
        return np.flatnonzero(
            (self._pull > self._settings.l1) | (self._pull < -self._settings.l1)
        )

    def weights(self, features: np.ndarray) -> np.ndarray:
        settings, z = self._settings, self._pull[features]
        inverse_rate = (
            settings.beta + np.sqrt(self._squares[features])
        ) / settings.alpha
        return (np.clip(z, -settings.l1, settings.l1) - z) / (
            inverse_rate + settings.l2
        )

    def learn(self, features: np.ndarray, values: np.ndarray, label: int) -> None:
        """Apply one update from an example's distinct feature indices and their values."""
        weights = self.weights(features)
        gradient = (sigmoid((weights * values).sum()) - label) * values
        old_n = self._squares[features]
        new_n = old_n + gradient**2
        sigma = (np.sqrt(new_n) - np.sqrt(old_n)) / self._settings.alpha
        self._pull[features] += gradient - sigma * weights
        self._squares[features] = new_n


def _count_features(
    texts: TextBatch, settings: ToxicitySettings, only: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return document indices and packed (feature, count) entries for each text's features.

    If ``only`` is given, all other features are ignored.
    """
    terms, starts = texts.terms()
    doc_idx = texts.owners(starts)
    term_idx, vocabulary = terms.numbered()
    casefolded = [
        term.decode(errors="replace").casefold() for term in vocabulary.to_numpy(False)
    ]
    hashes = _hashes(casefolded)[term_idx]
    stems = _hashes(f"{term[: settings.stem_letters]}-" for term in casefolded)[
        term_idx
    ]

    def to_bucket(values: np.ndarray) -> np.ndarray:
        return (values >> (64 - settings.hash_bits)).astype(np.int64)

    doc_idx_arrays = [np.arange(len(texts)), doc_idx, doc_idx]
    features = [
        np.full(len(texts), settings.bias_feature),
        to_bucket(hashes),
        to_bucket(stems),
    ]
    for pattern_idx, offsets in enumerate(settings.phrases):
        first = np.flatnonzero(
            doc_idx[: max(len(doc_idx) - offsets[-1], 0)] == doc_idx[offsets[-1] :]
        )
        ngram_hash = np.full(len(first), pattern_idx, np.uint64)
        for offset in offsets:
            ngram_hash = (
                ngram_hash ^ ngram_hash >> 32 ^ hashes[first + offset]
            ) * _HASH_MULTIPLIER
        doc_idx_arrays.append(doc_idx[first])
        features.append(to_bucket(ngram_hash) + (1 << settings.hash_bits))
    doc_idx = np.concatenate(doc_idx_arrays)
    feature_idx = np.concatenate(features)
    if only is not None:
        is_selected = np.isin(feature_idx, only, kind="table")
        doc_idx = doc_idx[is_selected]
        feature_idx = feature_idx[is_selected]
    pairs, counts = np.unique(doc_idx << 32 | feature_idx, return_counts=True)
    return (
        pairs >> 32,
        (pairs & 0xFFFFFFFF) * _SATURATION + np.minimum(counts, _SATURATION) - 1,
    )


def _unpack_entries(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack entries into feature indices and log-scaled term frequencies."""
    features, repeats = np.divmod(entries, _SATURATION)
    return features, 1 + np.log1p(repeats)


def _hashes(terms: Iterable[str]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, map(str.encode, terms)), np.uint64)
