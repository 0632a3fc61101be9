"""Queries that run each corpus operator with production settings on a directory of tables.

| table | columns |
|---|---|
| ``documents`` | doc_id, text, lang, source, n_chars |
| ``labels`` | doc_id, quality (0 or 1), toxic (0 or 1), for a subset of the documents |
| ``conversations`` | conv_id, turn, role, text |
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lower, lpad, sha2, size

from faresight.functions.logic import holds
from faresight.llm import (
    chat,
    licenses,
    mixing,
    packing,
    quality,
    repeats,
    simhash,
    toxicity,
)
from faresight.llm.token_files import TokenStore
from faresight.llm.tokenizer import TOKEN_ID, Tokenizer, vocabulary_path
from faresight.sources.parquet import read_table
from faresight.sources.scratch import scratch_path

TOXICITY_THRESHOLD = 0.3

# Production training mix. Unlisted sources default to the forums domain.
MIX_SETTINGS = mixing.MixSettings(
    domains={
        "web": ("src0", "src1", "src2", "src3", "src4"),
        "books": ("src5", "src6", "src7", "src8", "src9"),
        "news": ("src10", "src11", "src12", "src13", "src14"),
    },
    other_domain="forums",
    domain_weights={"web": 0.35, "books": 0.3, "news": 0.2, "forums": 0.15},
    language_weights={"en": 2.0},
    source_weights={"src0": 3.0},
    corpus_share=0.8,
    max_epochs=2,
)


def training_tokenizer(spark: SparkSession, vocab_dir: str | None = None) -> Tokenizer:
    """Return the byte-level tokenizer used for sequence packing; the end-of-document id is 1."""
    return Tokenizer(spark, vocabulary_path("byte_bpe_50k.json", vocab_dir), end_id=1)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, its score and whether it passes the quality filter."""
    docs = _texts(spark, data_dir)
    model = quality.fit_quality(docs, read_table(spark, data_dir, "labels"))
    stat_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    scored_df = quality.judge_quality(docs, model)
    return scored_df.select(
        "doc_id", *stat_cols, "base_failed", "kept", "quality_score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate spans of 50+ bytes; return per-document counts and a hash of the rest."""
    return repeats.remove_repeats(_texts(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept_bytes")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training mix, with one row per sampled document and epoch."""
    return mixing.mix_documents(read_table(spark, data_dir, "documents"), MIX_SETTINGS)


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    vocab_dir: str | None = None,
) -> DataFrame:
    """Write all token ids to a token store, then read them back and summarize each document."""
    tokenizer = Tokenizer(
        spark, vocabulary_path("word_bpe_49k.json", vocab_dir), end_id=2
    )
    store = TokenStore(spark, output_dir or scratch_path(spark, "tokens"))
    store.write(_texts(spark, data_dir), tokenizer)
    return store.documents().select(
        "doc_id",
        "start",
        (length("ids") / TOKEN_ID.itemsize).cast("bigint").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum id in its near-duplicate group."""
    groups = simhash.near_copy_groups(_texts(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML with training spans, dropping duplicates and prefixes."""
    return chat.format_chats(read_table(spark, data_dir, "conversations"))


def packed_pieces(
    spark: SparkSession, data_dir: str, vocab_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed sequences and a checksum of its ids."""
    pieces = packing.cut_pieces(
        _texts(spark, data_dir), training_tokenizer(spark, vocab_dir)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a quarter of the labels for evaluation."""
    docs = _texts(spark, data_dir)
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return toxicity.score_toxicity(
        docs, toxicity.fit_toxicity(docs, train_labels)
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses that each document names or quotes, with their positions."""
    return licenses.scan_licenses(_texts(spark, data_dir)).drop("text")


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    return holds(crc32(col("doc_id").cast("string")) % 4 == 2)
