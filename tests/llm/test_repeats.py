import hashlib
import random
from itertools import groupby, pairwise
from os.path import commonprefix
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from faresight.llm import queries, repeats
from faresight.llm.batches import TextBatch
from faresight.llm.bwt import sort_suffixes
from faresight.llm.fragments import Fragmenter
from faresight.llm.shared_files import own_subfolder
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    collect_sorted_rows,
)


def reference_remove_repeats(rows, window):
    """Yield (doc_id, byte length, removed spans, kept bytes) per row by indexing every window."""
    texts = [(row[0], (row[1] or "").encode()) for row in rows]
    first_doc_by_window = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for offset in range(len(text) - window + 1):
            first_doc_by_window.setdefault(text[offset : offset + window], doc_id)
    for doc_id, text in texts:
        duplicate_mask = np.zeros(len(text), bool)
        for offset in range(len(text) - window + 1):
            if (
                doc_id is not None
                and first_doc_by_window[text[offset : offset + window]] < doc_id
            ):
                duplicate_mask[offset : offset + window] = True
        runs = (
            list(run)
            for is_duplicate, run in groupby(range(len(text)), duplicate_mask.item)
            if is_duplicate
        )
        spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        yield doc_id, len(text), spans, np.frombuffer(text, np.uint8)[
            ~duplicate_mask
        ].tobytes()


def assert_removal_matches_reference(spark, rows, window=50, **options):
    deduped_df = repeats.remove_repeats(documents(spark, rows), window, **options)
    actual = collect_sorted_rows(
        deduped_df, "doc_id", "n_bytes", "removed", "kept_bytes"
    )
    assert actual == sort_rows(reference_remove_repeats(rows, window))


@pytest.mark.parametrize(
    "n_symbols, n_strings, width", [(1, 5, 9), (3, 12, 9), (256, 8, 300)]
)
@pytest.mark.parametrize("chunk", [3, 100, 10_000])
def test_column_wise_suffix_sort_matches_naive_sort(
    tmp_path, n_symbols, n_strings, width, chunk
):
    rng = np.random.default_rng(chunk)
    strings = rng.integers(0, n_symbols, (n_strings, width)).astype(np.uint8)
    strings[:2] = np.arange(width) % n_symbols
    lengths = np.append([width, width], rng.integers(0, width + 1, n_strings - 2))
    with own_subfolder(str(tmp_path)) as folder:
        ranks, lcp = sort_suffixes(strings, lengths, folder, max(chunk, width // 3))
    suffixes = sorted(
        (strings[i, start:length].tobytes(), -length, i, start)
        for i, length in enumerate(lengths)
        for start in range(length + 1)
    )
    assert all(
        ranks[i, offset] == rank
        for rank, (text, _, i, offset) in enumerate(suffixes)
        if text
    )
    assert lcp.tolist() == [0] + [
        len(commonprefix([a[0], b[0]])) for a, b in pairwise(suffixes)
    ]
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("window", [1, 8, 13, 50, 90])
def test_each_window_is_in_one_fragment_and_equal_windows_share_a_key(window):
    passage = generate_text(1, 9000)
    batch = TextBatch.of(
        pa.array([passage, "", "ab" * 200, "xyz" + passage[1000:], "short"])
    )
    key_by_window, offsets = {}, []
    for start, n_windows, key in zip(*Fragmenter(batch, window).fragments()):
        for offset in range(start, start + n_windows):
            assert (
                key_by_window.setdefault(
                    batch.data[offset : offset + window].tobytes(), key
                )
                == key
            )
            offsets.append(offset)
    assert offsets == [
        offset for a, b in pairwise(batch.bounds) for offset in range(a, b - window + 1)
    ]


def test_edge_case_rows_match_reference(spark):
    assert_removal_matches_reference(
        spark,
        [*EDGE_CASE_ROWS, (10, "a" * 60), (11, generate_text(3, 30_000)[5000:9000])],
    )


def test_handles_length_threshold_document_boundaries_and_overlaps(spark):
    text_a, text_b = (
        generate_text(seed, 60).encode("ascii", "ignore").decode() for seed in (1, 2)
    )
    rows = [
        (1, text_a[:100]),
        (2, text_b[:100]),
        (3, f"<{text_a[:49]}>"),
        (4, f"[{text_a[:50]}]"),
        (5, text_a[70:100] + text_b[:30]),
        (6, text_a[200:260] * 2),
        (7, text_a[:60] + text_b[:60] + "#" + text_a[40:100]),
        (8, text_a[30:60] + text_b[:30]),
    ]
    assert_removal_matches_reference(spark, rows)
    assert [len(spans) for _, _, spans, _ in reference_remove_repeats(rows, 50)] == [
        0,
        0,
        0,
        1,
        0,
        0,
        2,
        1,
    ]


@pytest.mark.parametrize("window, block_bytes", [(12, 1 << 22), (18, 700), (50, 2000)])
def test_removes_frequent_passages_and_duplicates_for_any_block_size(
    spark, window, block_bytes
):
    rng = random.Random(window)
    passage = generate_text(7, 14)

    def generate_noise():
        return "".join(rng.choices("ab", k=rng.randrange(70)))

    texts = (
        passage * 2 if i % 3 == 0 else generate_noise() + passage + generate_noise()
        for i in range(120)
    )
    rows = [(rng.randrange(100), text) for text in texts]
    assert_removal_matches_reference(spark, rows, window, block_bytes=block_bytes)
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).rglob("task-*"))


def test_heavily_duplicated_row_does_not_skew_blocks(spark):
    rows = [
        (i, generate_text(i % 50, 30)) if i % 3 else (77, generate_text(2, 30))
        for i in range(300)
    ]
    blocks, _ = repeats._group_into_blocks(documents(spark, rows), block_bytes=4000)
    assert max(row["count"] for row in blocks.count().collect()) < 50
    assert_removal_matches_reference(spark, rows, block_bytes=4000)


def test_shared_anchors_require_passage_in_multiple_documents():
    search = repeats._DuplicateSpanSearch(
        50, False, n_shards=1, max_anchor_count=1000, shared_folder=""
    )

    def count_shared_anchors(*blocks):
        tables = (
            pa.table({"text": texts, "receiver": [0] * len(texts)}) for texts in blocks
        )
        messages = search.find_shared_anchors(
            pa.concat_tables(map(search.list_anchors, tables))
        )
        return len(repeats._unpack_messages(messages, repeats._SHARED_ANCHOR_DTYPE)[0])

    passage = generate_text(1, 40)
    unrelated_text = generate_text(2, 40)
    assert (
        count_shared_anchors([passage * 5, unrelated_text])
        == count_shared_anchors([passage * 5], [unrelated_text])
        == 0
    )
    assert count_shared_anchors([passage * 5, passage]) > 0
    assert count_shared_anchors([passage * 5], [passage]) > 0


def test_whole_characters_expands_spans_to_utf8_boundaries(spark):
    docs = documents(spark, [(1, "é" + "x" * 60 + "🚕"), (2, "aɩ" + "x" * 60 + "🚖b")])
    deduped_df = repeats.remove_repeats(docs, whole_characters=True).filter(
        "doc_id = 2"
    )
    assert collect_sorted_rows(deduped_df, "kept_bytes") == [(b"ab",)]


def test_sample_corpus_matches_reference_and_is_shuffled_once(spark, data_dir):
    rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in reference_remove_repeats(
            [list(row.values()) for row in rows], 50
        )
    ]
    report_df = queries.repeated_passages(spark, data_dir)
    assert sorted(report_df.collect()) == sorted(expected)
    plan = (
        report_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert (
        sum("ReusedExchange" in line and "text" in line for line in plan.splitlines())
        == 2
    )
