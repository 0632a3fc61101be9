"""Exact substring deduplication: remove spans that also occur in a document with a smaller id.

The corpus is shuffled once, into *blocks* of whole documents. Blocks then exchange small records
with *shards*, each of which sorts the suffixes of its partition of the corpus:

1. Blocks send their anchors (see ``fragments``) to the shards, which return those that occur in
   multiple documents. Windows with any other anchor cannot be duplicates and are safe to skip.
2. Blocks send each distinct fragment with a shared anchor once, with its minimum document id.
   A hot anchor would skew its shard, so its windows are distributed individually instead.
3. Each shard builds the BWT and LCP array of its fragments (see ``bwt``). Equal windows are then
   adjacent, and the shard reports which windows also occur in a document with a smaller id.
4. Blocks remove these windows from their documents.

Hashes are only used to route records. Windows are matched by comparing their bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from faresight.errors import ConfigurationError
from faresight.llm.batches import TextBatch, offsets_from_sizes
from faresight.llm.bwt import sort_suffixes
from faresight.llm.columns import or_empty, unwrap_rows
from faresight.llm.fragments import (
    Fragmenter,
    Fragments,
    first_occurrence_indices,
    max_windows,
)
from faresight.llm.prefix_sums import shuffle_partitions
from faresight.llm.shared_files import own_subfolder
from faresight.sources.scratch import materialize, session_folder

# All records sent from one block to one shard, or back, are packed into a single row.
_MESSAGE_SCHEMA = "receiver int, sender int, records binary"
# The count is negative if all occurrences in the block are in the same document.
_ANCHOR_DTYPE = np.dtype([("tag", "<u4"), ("count", "i1")])
_SHARED_ANCHOR_DTYPE = np.dtype([("tag", "<u4"), ("is_crowded", "?")])
_MATCH_DTYPE = np.dtype([("fragment_no", "<u4"), ("repeated_windows", "<u4")])
_RESULT_SCHEMA = "n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept_bytes binary"


def remove_repeats(
    docs: DataFrame,
    window: int = 50,
    whole_characters: bool = False,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Remove every ``window``-byte span that also occurs in a document with a smaller ``doc_id``.

    Returns every row with ``text`` replaced by ``n_bytes``, the maximal ``removed`` spans (end
    exclusive) and ``kept_bytes``. Texts are complete UTF-8 strings of any length, and matches are
    found in the original input. ``whole_characters`` expands spans so the output is valid UTF-8.
    ``block_bytes`` controls memory usage per task and does not affect the result.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other,
    so duplicate rows are preserved. Rows with a null id are excluded from matching. Empty input
    gives empty output. Other columns pass through, including nulls, unless their names collide
    with an output column.
    """
    if window < 1 or block_bytes < 1:
        raise ConfigurationError("window and block_bytes must be positive")
    rows = docs.select(
        struct("*").dropFields("text").alias("row"),
        col("doc_id").cast("bigint").alias("doc_id"),
        or_empty("text").cast("binary").alias("text"),
    )
    is_eligible = col("doc_id").isNotNull() & (length("text") >= window)
    blocks, n_blocks = _group_into_blocks(rows.filter(is_eligible), block_bytes)
    folder = session_folder(docs.sparkSession)
    search = _DuplicateSpanSearch(
        window, whole_characters, n_blocks, block_bytes // 256, folder
    )

    anchors = blocks.applyInArrow(
        lambda block: search.list_anchors(block), _MESSAGE_SCHEMA
    )
    shared_anchors = anchors.groupBy("receiver").applyInArrow(
        lambda messages: search.find_shared_anchors(messages), _MESSAGE_SCHEMA
    )
    fragments = blocks.cogroup(shared_anchors.groupBy("receiver")).applyInArrow(
        lambda block, messages: search.submit(block, messages), _MESSAGE_SCHEMA
    )
    matches = fragments.groupBy("receiver").applyInArrow(
        lambda messages: search.find_repeated_windows(messages), _MESSAGE_SCHEMA
    )
    responses = shared_anchors.withColumn("is_verdict", lit(False)).unionByName(
        matches.withColumn("is_verdict", lit(True))
    )
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    deduplicated = blocks.cogroup(responses.groupBy("receiver")).applyInArrow(
        lambda block, messages: search.cut_out(block, messages),
        StructType([rows.schema["row"], *result_schema]),
    )
    skipped = rows.filter(~is_eligible).select("row", length("text"), array(), "text")
    return unwrap_rows(
        deduplicated.union(skipped), **{name: col(name) for name in result_schema.names}
    )


def _group_into_blocks(rows: DataFrame, block_bytes: int) -> tuple[GroupedData, int]:
    """Group rows into blocks deterministically and return the groups and the block count.

    Rows are bucketed by a hash of id and text. If duplicates of one row would overflow a block,
    generated row ids are hashed instead and materialized so they stay stable on recomputation.
    """
    keyed = rows.withColumn("key", xxhash64("doc_id", "text"))
    size = length("text").cast("bigint")
    key_sizes = keyed.groupBy("key").agg(
        F.sum(size).alias("all"), F.max(size).alias("one")
    )
    n_bytes, max_duplicate_bytes = key_sizes.agg(
        F.sum("all"), F.max(col("all") - col("one"))
    ).first()
    if n_bytes and max_duplicate_bytes > block_bytes:
        keyed = materialize(
            rows.withColumn("key", xxhash64(monotonically_increasing_id()))
        )
    # Use smaller blocks for a small corpus to keep all tasks busy.
    n_bytes = n_bytes or 0
    n_tasks = shuffle_partitions(rows.sparkSession)
    n_blocks = 1 + max(n_bytes // block_bytes, min(n_tasks, n_bytes >> 16))
    bucketed = keyed.withColumn("receiver", pmod("key", lit(n_blocks)).cast("int"))
    return bucketed.drop("key").groupBy("receiver"), n_blocks


@dataclass(frozen=True)
class _DuplicateSpanSearch:
    """The per-block and per-shard stages of the search. All are independent of input row order."""

    window: int
    whole_characters: bool
    n_shards: int
    max_anchor_count: int
    shared_folder: str

    def list_anchors(self, docs: pa.Table) -> pa.Table:
        texts = TextBatch.of(docs["text"])
        fragments = Fragmenter(texts, self.window).fragments()
        all_addresses = self.address(fragments.key)
        addresses, counts = np.unique(all_addresses, return_counts=True)
        is_dup = _hash_isin(all_addresses, addresses[counts > 1])
        anchor_idx = addresses.searchsorted(all_addresses[is_dup])
        doc_idx = texts.owners(fragments.start[is_dup])
        sample_doc_idx = np.empty_like(counts)
        sign = np.full_like(counts, -1)
        sample_doc_idx[anchor_idx] = doc_idx
        sign[anchor_idx[doc_idx != sample_doc_idx[anchor_idx]]] = 1
        # Counts are stored as int8, so a larger count is sent as multiple records of 127.
        indices = np.repeat(np.arange(len(counts)), -(-counts // 127))
        records = _build_records(
            _ANCHOR_DTYPE, addresses[indices], (sign * np.minimum(counts, 127))[indices]
        )
        return _pack_messages(docs, addresses[indices] >> 32, records)

    def find_shared_anchors(self, messages: pa.Table) -> pa.Table:
        anchors, block_ids = _unpack_messages(messages, _ANCHOR_DTYPE)
        anchor_idx = pa.array(anchors["tag"]).dictionary_encode().indices.to_numpy()
        is_shared = (anchors["count"] > 0) | (np.bincount(anchor_idx)[anchor_idx] > 1)
        anchors = anchors[is_shared]
        block_ids = block_ids[is_shared]
        anchor_idx = anchor_idx[is_shared]
        total_counts = np.bincount(anchor_idx, np.abs(anchors["count"]))[anchor_idx]
        records = _build_records(
            _SHARED_ANCHOR_DTYPE, anchors["tag"], total_counts > self.max_anchor_count
        )
        return _pack_messages(messages, block_ids, records)

    def submit(self, docs: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        block = _Block(docs, shared_anchors, self)
        fragments = block.submitted
        columns = (
            block.cutter.spell(fragments),
            block.id_at(fragments.start),
            np.arange(len(fragments.start)),
        )
        return _pack_messages(
            docs,
            self.address(fragments.key) >> 32,
            _build_records(self._fragment, *columns),
        )

    def find_repeated_windows(self, messages: pa.Table) -> pa.Table:
        fragments, block_ids = _unpack_messages(messages, self._fragment)
        distinct_idx, inverse = np.unique(
            first_occurrence_indices(fragments["spelling"]), return_inverse=True
        )
        fragment_min_ids = _min_per_group(inverse, fragments["doc_id"])
        window_min_ids = self._earliest_ids(
            fragments["spelling"][distinct_idx], fragment_min_ids
        )
        match_bits = np.zeros(len(fragments), np.uint32)
        for bit, min_ids in enumerate(window_min_ids.T):
            match_bits |= (min_ids[inverse] < fragments["doc_id"]).astype(
                np.uint32
            ) << bit
        records = _build_records(_MATCH_DTYPE, fragments["fragment_no"], match_bits)
        return _pack_messages(
            messages, block_ids[match_bits > 0], records[match_bits > 0]
        )

    def _earliest_ids(
        self, encoded_fragments: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """For each window of each fragment, return the minimum id of any fragment containing it."""
        n_windows = encoded_fragments[:, 0].astype(np.intp)
        strings = encoded_fragments[:, 1:]
        with own_subfolder(self.shared_folder) as scratch_fs:
            ranks, lcp = sort_suffixes(strings, n_windows + self.window - 1, scratch_fs)
        is_window = np.arange(max_windows(self.window)) < n_windows[:, None]
        group_by_rank = np.cumsum(lcp < self.window, dtype=np.int32)
        group_ids = group_by_rank[ranks[:, : is_window.shape[1]][is_window]]
        min_ids = np.full(is_window.shape, np.iinfo(np.int64).max)
        min_ids[is_window] = _min_per_group(group_ids, np.repeat(doc_ids, n_windows))[
            group_ids
        ]
        return min_ids

    def cut_out(self, docs: pa.Table, responses: pa.Table) -> pa.Table:
        is_match = responses["is_verdict"].to_numpy()
        block = _Block(docs, responses.filter(~is_match), self)
        texts = block.texts
        is_removed = block.repeated_windows(
            _unpack_messages(responses.filter(is_match), _MATCH_DTYPE)[0]
        )
        n_covered = 1
        while n_covered < self.window:
            step = min(n_covered, self.window - n_covered)
            is_removed[step:] |= is_removed[:-step].copy()
            n_covered += step
        if self.whole_characters:
            _expand_to_char_boundaries(is_removed, texts)
        starts, ends = texts.runs(is_removed)
        doc_starts = texts.bounds[texts.owners(starts)]
        span_offsets = offsets_from_sizes(texts.count(starts))
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        retained = TextBatch(
            texts.data[~is_removed],
            texts.bounds - offsets_from_sizes(ends - starts)[span_offsets],
        )
        return pa.table(
            {
                "row": block.docs["row"],
                "n_bytes": texts.sizes,
                "removed": pa.ListArray.from_arrays(
                    span_offsets.astype(np.int32), spans
                ),
                "kept_bytes": retained.to_arrow().cast(docs["text"].type),
            }
        )

    def address(self, keys: np.ndarray) -> np.ndarray:
        """Pack each key's shard id (high 32 bits) and shard-local tag (low 32 bits) into an int64."""
        shard_ids = (keys >> 32) * self.n_shards >> 32
        return (shard_ids << 32 | keys & 0xFFFFFFFF).view(np.int64)

    @property
    def _fragment(self) -> np.dtype:
        width = self.window + max_windows(self.window)
        return np.dtype(
            [("spelling", "u1", (width,)), ("doc_id", "<i8"), ("fragment_no", "<u4")]
        )


class _Block:
    """The fragments a block sends to the shards. They are recomputed when the matches arrive."""

    def __init__(
        self, docs: pa.Table, shared_anchors: pa.Table, search: _DuplicateSpanSearch
    ):
        self.docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.texts = TextBatch.of(self.docs["text"])
        self.cutter = Fragmenter(self.texts, search.window)
        anchors, shard_ids = _unpack_messages(shared_anchors, _SHARED_ANCHOR_DTYPE)
        shared_addresses = shard_ids.astype(np.int64) << 32 | anchors["tag"]
        fragments = self.cutter.fragments()
        self._suspects = fragments.take(
            _hash_isin(search.address(fragments.key), shared_addresses)
        )
        self._first_copy = self.cutter.first_copies(self._suspects)
        distinct = self._suspects.take(
            self._first_copy == np.arange(len(self._first_copy))
        )
        is_hot = _hash_isin(
            search.address(distinct.key), shared_addresses[anchors["is_crowded"]]
        )
        hot_windows = self.cutter.single_windows(distinct.take(is_hot))
        self._spread, self._first_spread = hot_windows, self.cutter.first_copies(
            hot_windows
        )
        fragment_sets = (
            distinct.take(~is_hot),
            hot_windows.take(np.unique(self._first_spread)),
        )
        self.submitted = Fragments(*map(np.concatenate, zip(*fragment_sets)))

    def id_at(self, offsets: np.ndarray) -> np.ndarray:
        doc_idx = np.searchsorted(self.texts.bounds, offsets, "right") - 1
        return self.docs["doc_id"].to_numpy()[doc_idx]

    def repeated_windows(self, matches: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the byte offsets at which a duplicate window starts."""
        is_duplicate = np.zeros(len(self.texts.data), bool)
        starts = self.submitted.start[matches["fragment_no"]]
        for bit in range(self.submitted.n_windows.max(initial=0)):
            is_duplicate[starts[matches["repeated_windows"] >> bit & 1 == 1] + bit] = (
                True
            )
        self._hand_down(is_duplicate, self._spread, self._first_spread)
        self._hand_down(is_duplicate, self._suspects, self._first_copy)
        return is_duplicate

    def _hand_down(
        self, is_duplicate: np.ndarray, fragments: Fragments, first_idx: np.ndarray
    ) -> None:
        """Propagate duplicate flags from each fragment's first occurrence to its copies.

        If a copy has a larger document id than the first occurrence, all its windows are flagged.
        """
        is_copy = first_idx != np.arange(len(first_idx))
        first_start, (start, n_windows, _) = fragments.start[
            first_idx[is_copy]
        ], fragments.take(is_copy)
        has_larger_id = self.id_at(start) > self.id_at(first_start)
        for i in range(n_windows.max(initial=0)):
            in_range = n_windows > i
            is_duplicate[start[in_range] + i] = (
                has_larger_id[in_range] | is_duplicate[first_start[in_range] + i]
            )


def _expand_to_char_boundaries(is_removed: np.ndarray, texts: TextBatch) -> None:
    """Expand the removal mask in place to cover whole UTF-8 characters."""
    continuation_idx = np.setdiff1d(
        np.flatnonzero(texts.data >> 6 == 0b10), texts.bounds, True
    )
    for _ in range(3):
        marked_idx = continuation_idx[
            is_removed[continuation_idx] | is_removed[continuation_idx - 1]
        ]
        is_removed[marked_idx] = is_removed[marked_idx - 1] = True


def _hash_isin(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Hash-based equivalent of ``np.isin`` that avoids sorting the large ``values`` array."""
    return pc.is_in(pa.array(values), pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )


def _min_per_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    min_values = np.full(group_ids.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_values, group_ids, np.ascontiguousarray(values))
    return min_values


def _build_records(dtype: np.dtype, *columns: np.ndarray) -> np.ndarray:
    records = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns, strict=True):
        records[name] = column
    return records


def _pack_messages(
    group: pa.Table, receivers: np.ndarray, records: np.ndarray
) -> pa.Table:
    """Pack records into one message per receiver, sent by the block or shard that owns ``group``."""
    order = np.argsort(receivers, kind="stable")
    unique_receivers, counts = np.unique(receivers, return_counts=True)
    payloads = TextBatch(
        records.take(order).view(np.uint8),
        offsets_from_sizes(counts * records.itemsize),
    )
    return pa.table(
        {
            "receiver": unique_receivers.astype(np.int32),
            "sender": pa.repeat(group["receiver"][0], len(unique_receivers)),
            "records": payloads.to_arrow().cast(pa.binary()),
        }
    )


def _unpack_messages(
    messages: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize messages and return their records and the sender of each record."""
    payloads = TextBatch.of(messages["records"])
    senders = np.repeat(messages["sender"].to_numpy(), payloads.sizes // dtype.itemsize)
    return payloads.data.view(dtype), senders
