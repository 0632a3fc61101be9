"""Tests for tokenization, token ID storage and sequence packing."""

import json
import random
import zlib
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tokenizers

from faresight.errors import ConfigurationError
from faresight.llm import direct_codes, packing, queries
from faresight.llm.token_files import TokenFile, TokenStore
from faresight.llm.tokenizer import Tokenizer, vocabulary_path
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    collect_sorted_rows,
)

BY_WORD = "word_bpe_49k.json"
BY_BYTE = "byte_bpe_50k.json"


@cache
def library(path):
    return tokenizers.Tokenizer.from_file(path)


def reference_token_ids(vocabulary_name, text, eos_id):
    encoded = library(vocabulary_path(vocabulary_name)).encode(
        text or "", add_special_tokens=False
    )
    return np.array([*encoded.ids, eos_id], "<u4").tobytes()


def sample_texts(data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.mark.parametrize("name", [BY_WORD, BY_BYTE, "with_prefix"])
def test_token_ids_match_reference_tokenizer_for_any_whitespace(spark, tmp_path, name):
    if name == "with_prefix":
        tokenizer_config = json.loads(Path(vocabulary_path(BY_BYTE)).read_text())
        name = tmp_path / "vocabulary.json"
        tokenizer_config["normalizer"] = {"type": "Prepend", "prepend": "_"}
        name.write_text(json.dumps(tokenizer_config))
    whitespace = "   \n\t\r\x1c\x85\u00a0\u1680\u2003\u3000"
    fragments = [*whitespace, *"'.,:!1aΣİ漢—«\u0301\0", "s", "<|endoftext|>"]
    rng = random.Random(2)
    texts = [
        None,
        *("".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(4000)),
    ]
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    encoded = Tokenizer(spark, vocabulary_path(name), 7).encode(
        [batch[:2000], batch[2000:]]
    )
    actual = [
        ids for _, batch_ids in encoded for ids in batch_ids.to_arrow().to_pylist()
    ]
    assert actual == [reference_token_ids(name, text, 7) for text in texts]


def test_vocabulary_path_requires_tokenizer_dir(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ConfigurationError, match="TOKENIZER_DIR"):
        vocabulary_path(BY_WORD)


@pytest.mark.parametrize("size", [0, 1, 63, 64, 65, 512, 513, 20_000])
@pytest.mark.parametrize("shape", ["zeros", "skewed", "uniform"])
def test_direct_codes_round_trip_with_bulk_and_random_access(size, shape):
    rng = np.random.default_rng(size)
    values = {
        "zeros": np.zeros(size),
        "skewed": np.minimum(rng.zipf(1.2, size) - 1, 2**32 - 1),
        "uniform": rng.integers(0, 2**32, size),
    }[shape].astype(np.uint32)
    encoded = direct_codes.encode(values)
    code = direct_codes.DirectCode(encoded)
    positions = rng.permutation(size)
    assert np.array_equal(code.decode(), values)
    assert np.array_equal(code.take(positions), values[positions])
    with pytest.raises(IndexError):
        code.take(np.array([size]))
    if (shape, size) == ("skewed", 20_000):
        assert encoded[0] > 2 and encoded.nbytes < values.nbytes / 2.5


def test_token_store_round_trips_edge_cases_in_order_and_supports_random_access(
    spark, tmp_path
):
    store = TokenStore(spark, str(tmp_path / "a store"))
    tokenizer = Tokenizer(spark, vocabulary_path(BY_WORD), 2)
    store.write(documents(spark, EDGE_CASE_ROWS), tokenizer, tokens_per_file=100)
    # Simulate an orphan file left by a task that failed before reporting its output.
    (tmp_path / "a store" / "data" / "orphan.dac").write_bytes(b"half")

    stored = sorted(collect_sorted_rows(store.documents(), "start", "doc_id", "ids"))
    starts, doc_ids, ids = zip(*stored)
    expected = [
        (row[0], reference_token_ids(BY_WORD, row[1], 2)) for row in EDGE_CASE_ROWS
    ]
    assert sort_rows(zip(doc_ids, ids)) == sort_rows(expected)
    assert list(doc_ids) == sorted(
        doc_ids, key=lambda doc_id: (doc_id is not None, doc_id or 0)
    )
    assert list(starts) == list(
        accumulate((len(token_bytes) // 4 for token_bytes in ids[:-1]), initial=0)
    )

    all_token_ids = np.frombuffer(b"".join(ids), "<u4")
    positions_df = spark.range(-7, len(all_token_ids) + 20, 7).toDF("position")
    actual = dict(store.tokens_at(positions_df.union(positions_df)).collect())
    assert actual == dict(
        zip(range(0, len(all_token_ids), 7), all_token_ids[::7].tolist())
    )
    with pytest.raises(FileExistsError):
        store.write(documents(spark, []), tokenizer)


def test_single_token_lookup_reads_only_a_few_pages(spark, tmp_path):
    text = generate_text(1, 150_000)
    tokenizer = Tokenizer(spark, vocabulary_path(BY_BYTE), 2)
    TokenStore(spark, str(tmp_path)).write(documents(spark, [(1, text)]), tokenizer)
    (content,), read_sizes = [
        path.read_bytes() for path in tmp_path.glob("data/*.dac")
    ], []

    class CountingFile:
        def read_at(self, size, offset):
            read_sizes.append(size)
            return content[offset : offset + size]

    (token_id,) = TokenFile(CountingFile()).take(np.array([300_000]))
    assert (
        token_id == np.frombuffer(reference_token_ids(BY_BYTE, text, 2), "<u4")[300_000]
    )
    assert sum(read_sizes) < len(content) / 10


def test_sample_corpus_round_trips_through_token_store(spark, data_dir):
    ids = {
        key: reference_token_ids(BY_WORD, text, 2)
        for key, text in sample_texts(data_dir).items()
    }
    token_counts = [len(token_bytes) // 4 for token_bytes in ids.values()]
    expected = zip(
        ids,
        accumulate(token_counts, initial=0),
        token_counts,
        map(zlib.crc32, ids.values()),
    )
    assert sorted(queries.stored_token_ids(spark, data_dir).collect()) == list(expected)


@pytest.mark.parametrize("length", [37, 2048])
def test_packing_splits_concatenated_tokens_into_fixed_length_sequences(spark, length):
    tokenizer = queries.training_tokenizer(spark)
    segments_df = packing.cut_pieces(
        documents(spark, EDGE_CASE_ROWS), tokenizer, length
    )
    sequences = (
        packing.assemble_sequences(segments_df, length, pad_id=9)
        .toArrow()
        .sort_by("sequence_id")
    )
    ids = [reference_token_ids(BY_BYTE, row[1], 1) for row in EDGE_CASE_ROWS]
    token_stream = b"".join(ids)
    padding = (9).to_bytes(4, "little") * (-(len(token_stream) // 4) % length)
    assert b"".join(sequences["ids"].to_pylist()) == token_stream + padding
    assert sequences["sequence_id"].to_pylist() == list(range(len(sequences)))

    unpacked = []
    for sequence in sequences.to_pylist():
        for segment in sequence["boundaries"]:
            if segment["start"] == 0:
                unpacked.append([segment["doc_id"], segment["doc_tokens"], b""])
            assert segment["start"] == len(unpacked[-1][2]) // 4
            unpacked[-1][2] += sequence["ids"][4 * segment["offset"] :][
                : 4 * segment["length"]
            ]
    assert unpacked == [
        [row[0], len(token_bytes) // 4, token_bytes]
        for row, token_bytes in zip(EDGE_CASE_ROWS, ids)
    ]


@pytest.mark.parametrize("n_documents, sizes", [(8, [8]), (11, [8, 8]), (12, [8, 4])])
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    spark, n_documents, sizes
):
    docs_df = documents(spark, [(doc_id, None) for doc_id in range(n_documents)])
    sequences_df = packing.assemble_sequences(
        packing.cut_pieces(docs_df, queries.training_tokenizer(spark), 8), 8
    )
    assert [
        len(ids) // 4
        for _, ids in collect_sorted_rows(sequences_df, "sequence_id", "ids")
    ] == sizes


def test_sample_corpus_segments_cover_every_token_once(spark, data_dir):
    ids = {
        key: reference_token_ids(BY_BYTE, text, 1)
        for key, text in sample_texts(data_dir).items()
    }
    position, tokens_seen = 0, dict.fromkeys(ids, 0)
    for segment in (
        queries.packed_pieces(spark, data_dir)
        .orderBy("sequence_id", "offset")
        .collect()
    ):
        token_bytes = ids[segment.doc_id]
        assert (segment.sequence_id, segment.offset) == divmod(position, 2048)
        assert (segment.start, segment.doc_tokens) == (
            tokens_seen[segment.doc_id],
            len(token_bytes) // 4,
        )
        assert segment.ids_crc32 == zlib.crc32(
            token_bytes[4 * segment.start :][: 4 * segment.length]
        )
        assert 0 < segment.length <= 2048 - segment.offset
        position += segment.length
        tokens_seen[segment.doc_id] += segment.length
    assert tokens_seen == {
        key: len(token_bytes) // 4 for key, token_bytes in ids.items()
    }
