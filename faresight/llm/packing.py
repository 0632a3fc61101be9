"""Pack documents into training sequences by splitting concatenated token ids at a fixed length.

Only the last sequence can be partial. A document's global offset is the prefix sum of document
lengths, computed in two passes without shuffling tokens: the first tokenizes and computes offsets
within each partition, and the second adds the totals of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    expr,
    greatest,
    inline,
    least,
    lit,
    rpad,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from faresight.errors import ConfigurationError
from faresight.llm.columns import bind
from faresight.llm.prefix_sums import with_global_offsets
from faresight.llm.tokenizer import TOKEN_ID, Tokenizer, select_id_and_text

SEQUENCE_LENGTH = 2048
_BOUNDARY_FIELDS = ("offset", "length", "doc_id", "start", "doc_tokens")


def cut_pieces(
    docs: DataFrame, tokenizer: Tokenizer, seq_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize documents and split them at sequence boundaries, returning one row per piece.

    Each piece has its ``ids`` and their ``length``, its position in the sequence (zero-based
    ``sequence_id``, ``offset``) and its position in the document (``doc_id``, ``start``,
    ``doc_tokens``). Documents are packed in input order; sort or shuffle ``docs`` to control it.

    Null or empty text yields only the end-of-document id. Long documents span multiple sequences.
    Every row is packed, including duplicates and rows with a null id. Empty input yields empty
    output. Other columns are ignored.
    """
    if seq_length < 1:
        raise ConfigurationError("the sequence length must be positive")

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total_tokens = 0
        for doc_ids, ids in tokenizer.encode(batches):
            offsets = total_tokens + ids.bounds // TOKEN_ID.itemsize
            token_counts = ids.sizes // TOKEN_ID.itemsize
            columns = [
                doc_ids,
                offsets[:-1],
                token_counts,
                ids.to_arrow().cast(pa.binary()),
            ]
            yield pa.record_batch(columns, ["doc_id", "position", "doc_tokens", "ids"])
            total_tokens = offsets[-1]

    schema = "doc_id bigint, position bigint, doc_tokens bigint, ids binary"
    tokenized_df = select_id_and_text(docs).mapInArrow(tokenize, schema)
    offsets_df = with_global_offsets(tokenized_df, "position", col("doc_tokens"))
    doc_start = col("position")
    doc_end = col("position") + col("doc_tokens")

    def build_piece(ids: Column, sequence_id: Column) -> Column:
        piece_start = greatest(doc_start, sequence_id * seq_length)
        piece_length = least(doc_end, (sequence_id + 1) * seq_length) - piece_start
        return struct(
            sequence_id.alias("sequence_id"),
            (piece_start - sequence_id * seq_length).alias("offset"),
            piece_length.alias("length"),
            (piece_start - doc_start).alias("start"),
            substring(
                ids, _bytes(piece_start - doc_start) + 1, _bytes(piece_length)
            ).alias("ids"),
        )

    sequence_ids = expr(
        f"sequence(position div {seq_length}, (position + doc_tokens - 1) div {seq_length})"
    )
    pieces = bind(
        col("ids"),
        lambda ids: transform(sequence_ids, lambda seq_id: build_piece(ids, seq_id)),
    )
    return offsets_df.select("doc_id", "doc_tokens", inline(pieces))


def assemble_sequences(
    pieces: DataFrame, seq_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return ``ids``, ``n_tokens`` (before padding) and ``boundaries`` for each ``sequence_id``.

    ``boundaries`` has one record per piece, in order, for masking attention across documents.
    The last sequence is padded to ``seq_length`` unless its own length is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct(*_BOUNDARY_FIELDS, "ids")))
    grouped = pieces.repartition("sequence_id").groupBy("sequence_id")
    sequences = grouped.agg(
        sorted_pieces.alias("parts"), F.sum("length").alias("n_tokens")
    )
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        seq_length
    )
    padding = lit(pad_id.to_bytes(TOKEN_ID.itemsize, "little"))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        rpad(ids, _bytes(padded_length), padding).alias("ids"),
        transform("parts", lambda part: part.dropFields("ids")).alias("boundaries"),
    )


def _bytes(n_tokens: Column) -> Column:
    return (n_tokens * TOKEN_ID.itemsize).cast("int")
