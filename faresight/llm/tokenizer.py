"""Tokenize text using a vocabulary file from the ``tokenizers`` library.

Throughout this package, a document's token ids are packed into one binary value as little-endian
uint32. Spark transfers this much faster than an array, and ``np.frombuffer`` can read it directly.
"""

from __future__ import annotations

import json
import os
import re
import string
from array import array
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame, SparkSession

from faresight.errors import ConfigurationError
from faresight.llm.batches import (
    TextBatch,
    byte_lookup_table,
    offsets_from_sizes,
    ranges,
)

TOKEN_ID = np.dtype("<u4")

_SLICE_BYTES = 4 << 20
# Per-worker token cache limits: entry count and word length in bytes (about 70 MB in total).
_MAX_REMEMBERED = 1_500_000
_LONGEST_REMEMBERED = 32
_WORDS_PER_CALL = 100

# Possible UTF-8 leading bytes of a control character or Unicode whitespace.
_MAY_BEGIN_SPACE = byte_lookup_table(bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]))
_ALPHANUMERIC = byte_lookup_table(string.ascii_letters + string.digits)
_STOPS = ".,!?;:"

# Normalizer and pre-tokenizer steps that are unaffected by splitting at "one| word" or "word|,".
# Only the listed settings matter. The last two steps also end a token at these boundaries.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NEUTRAL_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
)
_SPLITTING_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of vocabulary file ``name`` in ``directory`` (default: ``TOKENIZER_DIR``)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ConfigurationError(
            "name the folder of the vocabulary files or set TOKENIZER_DIR"
        )
    return os.path.join(directory, name)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select and cast the two columns required by :meth:`Tokenizer.encode`."""
    return docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")


class Tokenizer:
    """Tokenize documents with a broadcast vocabulary, appending ``end_id`` to each.

    Token ids match ``encode(text, add_special_tokens=False)`` without truncation or padding.
    When the tokenizer definition guarantees the same result, each distinct word is encoded once.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        definition = Path(path).read_text(encoding="utf-8")
        self._end_id = end_id
        self._by_word = _supports_word_splitting(json.loads(definition))
        # Workers reuse broadcast values across tasks, so this dict doubles as a per-worker cache.
        self._state = spark.sparkContext.broadcast({"definition": definition})

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, TextBatch]]:
        """Yield batches of ``doc_id`` values and token ids in input order. Runs inside a task.

        Null text is treated as empty and yields only the end id. Invalid UTF-8 decodes to U+FFFD.
        """
        for batch in batches:
            start = 0
            for texts in TextBatch.of(batch["text"]).slices(_SLICE_BYTES):
                yield batch["doc_id"][start : start + len(texts)], self._encode_texts(
                    texts
                )
                start += len(texts)

    def _encode_texts(self, texts: TextBatch) -> TextBatch:
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        if self._by_word:
            spaces = np.flatnonzero(texts.data[:-1] == ord(" "))
            is_boundary[spaces] = ~_MAY_BEGIN_SPACE[texts.data[spaces + 1]]
            punct = np.flatnonzero(
                np.any([texts.data == ord(char) for char in _STOPS], axis=0)
            )
            is_boundary[punct] = _ALPHANUMERIC[texts.data[punct - 1]]
        is_boundary[texts.bounds] = True
        split_offsets = np.flatnonzero(is_boundary)
        piece_indices, pieces = TextBatch(texts.data, split_offsets).numbered()
        encoded = TextBatch.of(self._encode_pieces(pieces))
        sizes = (encoded.sizes // TOKEN_ID.itemsize)[piece_indices]
        token_indices = ranges(
            (encoded.bounds // TOKEN_ID.itemsize)[piece_indices], sizes
        )
        bounds = offsets_from_sizes(sizes)[np.searchsorted(split_offsets, texts.bounds)]
        ids = np.insert(
            encoded.data.view(TOKEN_ID)[token_indices], bounds[1:], self._end_id
        )
        return TextBatch(
            ids.view(np.uint8), (bounds + np.arange(len(bounds))) * TOKEN_ID.itemsize
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Return token ids for distinct text pieces, using the per-worker cache where possible."""
        state = self._state.value
        cached_words, cached_ids = state.get("remembered", (pieces[:0], pieces[:0]))
        piece_indices = pc.index_in(cached_words, pieces)
        hits = piece_indices.drop_null().to_numpy()
        misses = np.setdiff1d(np.arange(len(pieces)), hits, assume_unique=True)
        new_words = pieces.take(misses)
        new_ids = self._call_library(new_words)
        if self._by_word and len(cached_words) < _MAX_REMEMBERED:
            is_cacheable = pc.less_equal(
                pc.binary_length(new_words), _LONGEST_REMEMBERED
            )
            state["remembered"] = (
                pa.concat_arrays([cached_words, new_words.filter(is_cacheable)]),
                pa.concat_arrays([cached_ids, new_ids.filter(is_cacheable)]),
            )
        token_ids = pa.concat_arrays(
            [cached_ids.filter(piece_indices.is_valid()), new_ids]
        )
        return token_ids.take(np.argsort(np.concatenate([hits, misses])))

    def _call_library(self, pieces: pa.Array) -> pa.Array:
        texts = [
            piece.decode(errors="replace")
            for piece in pieces.to_numpy(zero_copy_only=False)
        ]
        encode = self._library().encode_batch_fast
        ids = [
            array("I", result.ids).tobytes()
            for start in range(0, len(texts), _WORDS_PER_CALL)
            for result in encode(
                texts[start : start + _WORDS_PER_CALL], add_special_tokens=False
            )
        ]
        return pa.array(ids, pa.large_binary())

    def _library(self) -> tokenizers.Tokenizer:
        state = self._state.value
        if "library" not in state:
            # Avoid CPU oversubscription: Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            state["library"] = tokenizers.Tokenizer.from_str(state["definition"])
            state["library"].no_truncation()
            state["library"].no_padding()
        return state["library"]


def _supports_word_splitting(definition: dict) -> bool:
    """Return whether splitting text before each word's leading space preserves its token ids."""

    def get_steps(stage: str, key: str) -> list[dict]:
        return (
            definition[stage].get(key, [definition[stage]])
            if definition.get(stage)
            else []
        )

    def matches_any(step: dict, specs: tuple[dict, ...]) -> bool:
        return any(
            all(step.get(key) == value for key, value in spec.items()) for spec in specs
        )

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    other_steps = [*get_steps("normalizer", "normalizers"), *pre_tokenizers[1:]]
    return (
        any(matches_any(step, _SPLITTING_STEPS) for step in pre_tokenizers[:1])
        and all(matches_any(step, _NEUTRAL_STEPS) for step in other_steps)
        and not definition["model"].get("dropout")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or re.search(rf"[\s{_STOPS}]", token["content"])
            for token in definition.get("added_tokens", [])
        )
    )
