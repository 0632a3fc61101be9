"""Deduplication of trip messages.

Meters send no unique key, so a trip is identified by its signature: the raw pickup time and the
total amount. Missing values compare equal, and the lowest ``message_no`` per signature is the
original. Every function here reduces duplicates within each task before shuffling, so a very
frequent signature does not cause skew.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from faresight.errors import ConfigurationError
from faresight.functions.numeric import normalize_negative_zero
from faresight.operators.feed import RECORD_FIELDS, normalize_nans

# The total comes first because Spark sorts fastest on keys that differ in their first bytes.
SIGNATURE = ("total_amount", "tpep_pickup_datetime")

_SIGNATURES_PER_SHARD = 2_000_000
_MIN_SHARDS = 16
_BATCHES_PER_STRETCH = 25


def signature() -> Column:
    """Return the message signature as a struct column. NaNs must already be normalized."""
    total, pickup = SIGNATURE
    return struct(normalize_negative_zero(col(total)).alias(total), pickup)


def _signature_hash(seed: int = 0) -> Column:
    return xxhash64(lit(seed), signature())


def first_arrivals(
    messages: DataFrame, order: Sequence[str] = ("message_no",)
) -> DataFrame:
    """Return the first message per signature, with the total occurrence count in ``copies``."""
    sort_key = struct(*order) if len(order) > 1 else order[0]
    first = min_by(struct(*messages.columns), sort_key).alias("first")
    grouped = normalize_nans(messages).groupBy(*SIGNATURE)
    return grouped.agg(first, count("*").alias("copies")).select("first.*", "copies")


def count_duplicates(messages: DataFrame) -> DataFrame:
    """Return a single-row summary of duplicate counts by category.

    A duplicate is ``redelivered`` with the same message number, ``resent`` unchanged with a new
    one, or ``differing``: a different record with the same signature, possibly a separate trip.
    """
    per_message = normalize_nans(messages).groupBy("message_no", *RECORD_FIELDS).count()
    per_record = per_message.groupBy(*RECORD_FIELDS).agg(
        F.sum("count").alias("rows"),
        count("*").alias("messages"),
        F.min("message_no").alias("first_no"),
    )
    per_signature = per_record.groupBy(*SIGNATURE).agg(
        F.sum("rows").alias("rows"),
        F.sum("messages").alias("messages"),
        min_by("messages", "first_no").alias("like_first"),
    )
    n_rows, n_distinct, n_matching_first = (
        coalesce(F.sum(name), lit(0)) for name in ("rows", "messages", "like_first")
    )
    return per_signature.agg(
        n_rows.alias("n_rows"),
        count("*").alias("signatures"),
        (n_rows - count("*")).alias("blocked"),
        (n_rows - n_distinct).alias("redelivered"),
        (n_matching_first - count("*")).alias("resent"),
        (n_distinct - n_matching_first).alias("differing"),
    )


def drop_local_duplicates(messages: DataFrame) -> DataFrame:
    """Deduplicate NaN-free messages within each chunk of Arrow batches, in constant memory."""
    keep_earliest = _earliest_per_signature()
    chunk_size = _BATCHES_PER_STRETCH

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, chunk_size)):
            yield from keep_earliest(pa.Table.from_batches(chunk)).to_batches(
                len(chunk[0]) or None
            )

    return messages.mapInArrow(deduplicate_batches, messages.schema)


def _earliest_per_signature() -> Callable[[pa.Table], pa.Table]:
    total, pickup = SIGNATURE

    def keep_earliest(table: pa.Table) -> pa.Table:
        table = table.sort_by("message_no")
        totals = pc.add(table[total], 0.0)
        keyed = pa.table(
            {pickup: table[pickup], total: totals, "row": np.arange(len(table))}
        )
        first_rows = keyed.group_by([pickup, total], use_threads=False).aggregate(
            [("row", "min")]
        )
        return table.take(first_rows["row_min"])

    return keep_earliest


@dataclass(frozen=True)
class BloomFilterSize:
    """Sizing parameters for a Bloom filter sharded by signature."""

    shards: int
    bits_per_shard: int
    hashes: int

    @classmethod
    def for_load(cls, expected_signatures: int, error_rate: float) -> BloomFilterSize:
        """Return the smallest size with false positive rate ``error_rate`` at the expected load."""
        if not 0 < error_rate < 1:
            raise ConfigurationError("error_rate must lie strictly between 0 and 1")
        shards = max(
            _MIN_SHARDS, math.ceil(expected_signatures / _SIGNATURES_PER_SHARD)
        )
        per_shard = max(expected_signatures / shards, 64)
        hashes = -math.log2(error_rate)
        return cls(
            shards, math.ceil(per_shard * hashes / math.log(2)), max(1, round(hashes))
        )


def deduplicate_with_bloom_filter(
    messages: DataFrame, size: BloomFilterSize
) -> DataFrame:
    """Drop all duplicates with a Bloom filter. False positives also drop a few originals.

    Each shard is processed in ``message_no`` order against its own bit array, so a task holds
    only one shard's bits and one batch of rows in memory.
    """
    n_bits = size.bits_per_shard
    n_hashes = size.hashes
    columns = messages.columns

    def filter_unseen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(n_bits // 8 + 1, dtype=np.uint8)
        for batch in batches:
            # A row counts as new if and only if it is the first to probe some unset bit.
            bit_idx, first_idx = np.unique(
                batch["probes"].flatten().to_numpy(), return_index=True
            )
            masks = (1 << (bit_idx % 8)).astype(np.uint8)
            is_unset = bits[bit_idx // 8] & masks == 0
            np.bitwise_or.at(bits, bit_idx // 8, masks)
            yield batch.select(columns).take(np.unique(first_idx[is_unset] // n_hashes))

    shard = pmod(_signature_hash(-1), lit(size.shards)).cast("int")
    probes = (pmod(_signature_hash(seed), lit(n_bits)) for seed in range(n_hashes))
    locally_deduplicated = drop_local_duplicates(normalize_nans(messages))
    return (
        locally_deduplicated.repartitionById(size.shards, shard)
        .sortWithinPartitions("message_no")
        .withColumn("probes", array(*probes))
        .mapInArrow(filter_unseen, locally_deduplicated.schema)
    )
