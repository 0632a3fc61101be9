from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import tokenizers

import corpus_pipeline
from faresight.llm.tokenizer import vocabulary_path
from faresight.sources.parquet import read_table
from faresight.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    collect_sorted_rows,
)

COLUMNS = ("doc_id", "text", "lang", "source")


def test_packed_sequences_reflect_every_stage(spark, tmp_path):
    passage = generate_text(99, 70)
    clean = {i: generate_text(i, 400) for i in range(30)}
    # Synthetic low-quality and duplicate documents.
    low_quality = {
        i: generate_text(i, 200).replace(" ", " | ") for i in range(30, 40)
    } | {40: "too short"}
    duplicates = {41: clean[0], 42: clean[1].replace(" ", "  ").replace("k", "K")}
    overlapping = {
        43: f"{generate_text(43, 200)}<{passage}",
        44: f"{generate_text(44, 200)}>{passage}",
    }
    texts = clean | low_quality | duplicates | overlapping
    # Mixing exhausts a small source, which guarantees that the last documents are sampled.
    rows = [(i, text, "en", "src0" if i < 30 else "src5") for i, text in texts.items()]
    docs = documents(spark, rows)
    pq.write_table(docs.toArrow(), tmp_path / "documents.parquet")
    labels_df = docs.filter("doc_id < 38").selectExpr(
        "doc_id", "int(doc_id < 30) AS quality"
    )
    pq.write_table(labels_df.toArrow(), tmp_path / "labels.parquet")

    unpacked_docs = []
    for sequence in (
        corpus_pipeline.run(spark, str(tmp_path)).orderBy("sequence_id").collect()
    ):
        token_ids = np.frombuffer(sequence.ids, "<u4").tolist()
        for chunk in sequence.boundaries:
            unpacked_docs += [] if chunk.start else [(chunk.doc_id, [])]
            unpacked_docs[-1][1].extend(token_ids[chunk.offset :][: chunk.length])
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        vocabulary_path("byte_bpe_50k.json")
    )
    expected = texts | {44: f"{generate_text(44, 200)}>"}
    assert all(
        reference_tokenizer.decode(token_ids[:-1]) == expected[doc_id]
        for doc_id, token_ids in unpacked_docs
    )
    doc_counts = Counter(doc_id for doc_id, _ in unpacked_docs)
    assert {i: n for i, n in doc_counts.items() if i >= 30} == {43: 2, 44: 2}
    assert 20 < len(doc_counts.keys() & clean.keys()) < 30


def test_quality_filter_preserves_schema_and_clean_documents(spark, data_dir):
    docs = read_table(spark, data_dir, "documents")
    filtered_df = materialize(corpus_pipeline.drop_low_quality(spark, docs, data_dir))
    assert filtered_df.dtypes == docs.dtypes and filtered_df.exceptAll(docs).isEmpty()
    long_docs = docs.filter("n_chars > 600").join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    dropped_counts = Counter(
        collect_sorted_rows(
            long_docs.join(filtered_df, "doc_id", "left_anti"), "quality"
        )
    )
    assert (
        dropped_counts[0,] == long_docs.filter("quality = 0").count()
        and dropped_counts[1,] <= 1
    )


@pytest.mark.parametrize(
    "stage, staying",
    [
        (corpus_pipeline.drop_low_quality, (0, 1, 2, 3, 9, 11, 12, 14, 15)),
        (corpus_pipeline.drop_near_copies, (0, 2, 4, 7, 8, 9, 10, 12, 14, 15)),
    ],
)
def test_filter_stages_handle_edge_cases(spark, data_dir, stage, staying):
    filtered_df = stage(spark, documents(spark, EDGE_CASE_ROWS), data_dir)
    assert collect_sorted_rows(filtered_df, *COLUMNS) == sort_rows(
        EDGE_CASE_ROWS[i] for i in staying
    )


def test_passage_deduplication_handles_edge_cases(spark, data_dir):
    deduped_df = corpus_pipeline.cut_repeated_passages(
        spark, documents(spark, EDGE_CASE_ROWS), data_dir
    )
    trimmed_row = (2**63 - 1, " " + generate_text(6, 60), "es", "src19")
    expected_df = documents(
        spark, [*EDGE_CASE_ROWS[:3], *EDGE_CASE_ROWS[4:-1], trimmed_row]
    )
    assert collect_sorted_rows(deduped_df, "*") == collect_sorted_rows(expected_df, "*")


def test_mixing_and_packing_handle_edge_cases(spark, data_dir):
    mixed_df = materialize(
        corpus_pipeline.mix_sources(spark, documents(spark, EDGE_CASE_ROWS), data_dir)
    )
    row_counts = Counter(collect_sorted_rows(mixed_df, *COLUMNS))
    assert row_counts and row_counts <= Counter(EDGE_CASE_ROWS * 2)
    sequences_df = corpus_pipeline.pack_sequences(spark, mixed_df, data_dir)
    first_chunks_df = sequences_df.selectExpr("inline(boundaries)").filter("start = 0")
    assert collect_sorted_rows(first_chunks_df, "doc_id") == collect_sorted_rows(
        mixed_df, "doc_id"
    )
