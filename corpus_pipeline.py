"""Pipeline that turns raw documents into packed training sequences.

    python corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Each stage takes the Spark session, the full output of the previous stage, and the data directory.
All but the last preserve their input columns. Intermediate results are materialized as Parquet in
the shared directory, so losing an executor recomputes at most part of one stage.

Every stage processes texts without truncation, returns an empty DataFrame for empty input, and
accepts extra columns with any name. See each operator for null handling and tie-breaking.
"""

from __future__ import annotations

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, struct, when, xxhash64

from faresight.llm import mixing, packing, quality, repeats, simhash
from faresight.llm.columns import unwrap_rows, wrap_rows
from faresight.llm.queries import MIX_SETTINGS, training_tokenizer
from faresight.session import build_session
from faresight.sources.parquet import read_table
from faresight.sources.scratch import materialize, materialized


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows that pass the quality rules, including duplicates. Null and short texts are dropped."""
    model = quality.fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return unwrap_rows(
        quality.judge_quality(_isolate_columns(docs, "text"), model).filter("kept")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, near-duplicates and repeated rows, keeping the lowest id per group."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans found in an earlier document, on character boundaries, and update ``n_chars``.

    Rows whose entire text is removed are dropped. Rows with nothing to remove, including those
    with null or empty text or a null id, pass through unchanged.
    """
    row_without_text = struct("*").withField(
        "text", when(col("text").isNotNull(), lit(""))
    )
    wrapped_df = docs.select(row_without_text.alias("row"), "doc_id", "text")
    deduped_df = repeats.remove_repeats(wrapped_df, whole_characters=True)
    is_changed = size("removed") > 0
    deduped_text = col("kept_bytes").cast("string")
    row = col("row").withField("text", when(col("row.text").isNotNull(), deduped_text))
    row = row.withField(
        "n_chars", when(is_changed, length(deduped_text)).otherwise(row["n_chars"])
    )
    return unwrap_rows(
        deduped_df.filter(~is_changed | (deduped_text != "")).select(row.alias("row"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mix. A document appears once per epoch that selects it, so some repeat.

    A null language or source forms its own group, and duplicate rows are sampled together. The
    output order is randomized to spread out sources and repeats of a document during packing.
    """
    mixed_df = mixing.mix_documents(
        _isolate_columns(docs, "doc_id", "text", "lang", "source"), MIX_SETTINGS
    )
    return unwrap_rows(
        mixed_df.orderBy(
            xxhash64(lit(MIX_SETTINGS.seed), "epoch", "row.doc_id", "row.text")
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences of 2,048 token ids, recording each document's position.

    Null or empty text yields only the end token, and very long text spans several sequences.
    """
    return packing.assemble_sequences(
        packing.cut_pieces(docs, training_tokenizer(spark))
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return packed sequences for ``documents`` in ``sf_dir``; empty if all are filtered out."""
    docs = read_table(spark, sf_dir, "documents")
    *prep_stages, final_stage = (stage for _, stage in STAGES)
    with ExitStack() as stack:
        for stage in prep_stages:
            docs = stack.enter_context(materialized(stage(spark, docs, sf_dir)))
        return materialize(final_stage(spark, docs, sf_dir))


def _isolate_columns(docs: DataFrame, *columns: str) -> DataFrame:
    """Wrap rows in a struct and expose only ``columns``, so outputs cannot overwrite the others."""
    return wrap_rows(docs, **{name: col(name) for name in columns})


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the sequences")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)
