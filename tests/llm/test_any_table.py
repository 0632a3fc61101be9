"""Test that every operator and stage handles empty input and arbitrarily named extra columns."""

import ast
import re
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
import faresight.llm
from faresight.llm import (
    chat,
    licenses,
    mixing,
    packing,
    quality,
    repeats,
    simhash,
    sketches,
    toxicity,
)
from faresight.llm.queries import MIX_SETTINGS, training_tokenizer
from faresight.llm.token_files import TokenStore
from faresight.sources.parquet import read_table
from faresight.sources.scratch import materialize, scratch_path
from tests.llm.support import documents, generate_text, collect_sorted_rows


def judge_quality(spark, docs, data_dir):
    model = quality.fit_quality(docs, read_table(spark, data_dir, "labels"))
    return quality.judge_quality(docs, model)


def score_toxicity(spark, docs, data_dir):
    model = toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    return toxicity.score_toxicity(docs, model)


def store_tokens(spark, docs, _):
    store = TokenStore(spark, scratch_path(spark, "tokens"))
    store.write(docs, training_tokenizer(spark))
    return store.documents()


def format_chats(spark, docs, _):
    turn_columns = {
        "conv_id": col("doc_id"),
        "turn": col("n_chars"),
        "role": col("lang"),
    }
    return chat.format_chats(docs.withColumns(turn_columns))


STAGES = dict(corpus_pipeline.STAGES)
OPERATORS = STAGES | {
    "judge_quality": judge_quality,
    "remove_repeats": lambda spark, docs, _: repeats.remove_repeats(docs),
    "fingerprint_documents": lambda spark, docs, _: sketches.fingerprint_documents(
        docs
    ),
    "mix": lambda spark, docs, _: mixing.mix_documents(docs, MIX_SETTINGS),
    "store_tokens": store_tokens,
    "near_copy_groups": lambda spark, docs, _: simhash.near_copy_groups(docs),
    "format_chats": format_chats,
    "cut_pieces": lambda spark, docs, _: packing.cut_pieces(
        docs, training_tokenizer(spark)
    ),
    "score_toxicity": score_toxicity,
    "scan_licenses": lambda spark, docs, _: licenses.scan_licenses(docs),
}


def find_candidate_column_names():
    """Yield every string literal and keyword argument in the package that could name a column."""
    for path in Path(faresight.llm.__file__).parent.glob("*.py"):
        for node in ast.walk(ast.parse(path.read_text())):
            name = (
                node.arg
                if isinstance(node, ast.keyword)
                else getattr(node, "value", None)
            )
            if isinstance(name, str) and re.fullmatch("[a-z][a-z_]*", name):
                yield name


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        (i, generate_text(i % 4, 60) + " " + generate_text(9, 20)) for i in range(6)
    ]
    return materialize(documents(spark, rows).coalesce(1))


@pytest.fixture(scope="module")
def crowded_docs(docs):
    extra_columns = [
        name.upper() for name in set(find_candidate_column_names()) - set(docs.columns)
    ] + ["a.b `c`"]
    return materialize(
        docs.select("*", *(lit("extra").alias(name) for name in extra_columns))
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(spark, docs, data_dir, name):
    assert OPERATORS[name](spark, materialize(docs.limit(0)), data_dir).collect() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_row_of_untyped_nulls(spark, docs, data_dir, name):
    nulls_df = spark.range(1).select(
        *(lit(None).cast("int").alias(column) for column in docs.columns)
    )
    requires_words = name in ("quality_rules", "source_mixing", "mix")
    assert (
        len(OPERATORS[name](spark, materialize(nulls_df), data_dir).collect())
        == 1 - requires_words
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_are_unmodified_and_do_not_affect_results(
    spark, docs, crowded_docs, data_dir, name
):
    baseline_df, wide_df = (
        OPERATORS[name](spark, df, data_dir) for df in (docs, crowded_docs)
    )
    wide_df = materialize(wide_df)
    assert (
        collect_sorted_rows(wide_df, *baseline_df.columns)
        == collect_sorted_rows(baseline_df, *baseline_df.columns)
        != []
    )
    passthrough_rows = wide_df.drop(*baseline_df.columns).collect()
    assert {value for row in passthrough_rows for value in row} <= {"extra"}
    if name in STAGES and name != "packing":
        assert wide_df.dtypes == crowded_docs.dtypes
