"""SimHash near-duplicate detection: group documents whose 64-bit fingerprints differ in a few bits.

Fingerprints are deduplicated first, so a group of exact duplicates costs no more than one document.
Distinct fingerprints are bucketed into pages of bounded size so that every near-duplicate pair
shares a page. Each page is searched with a Gray-order index (``gray_index``) and yields at most one
edge per fingerprint. The groups are the connected components of the resulting graph.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    isnull,
    lit,
    row_number,
    size,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from faresight.errors import ConfigurationError
from faresight.llm.batches import (
    TextBatch,
    offsets_from_sizes,
    map_texts,
    chunk_ranges,
    ranges,
)
from faresight.llm.columns import unwrap_rows, wrap_rows
from faresight.llm.components import connected_components
from faresight.llm.gray_index import GrayIndex
from faresight.operators.lookup import GroupLookup
from faresight.sources.scratch import checkpoint, checkpoint_with_metrics, materialize

_CODES_PER_INDEX = 1 << 16
# Number of additional bits used to split a node that exceeds the page size.
_SPLIT_BITS = 4
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


@dataclass(frozen=True)
class SimHashSettings:
    """Near-duplicate criteria. ``page_size`` limits work per task and does not affect the result."""

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42
    page_size: int = 16_384

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.page_size < 1
            or not 0 <= self.max_distance < 32
        ):
            raise ConfigurationError(
                "sizes must be positive and the distance from 0 to 31"
            )


def fingerprint(
    text: Column | str, settings: SimHashSettings = SimHashSettings()
) -> Column:
    """Compute a text's SimHash as a bigint: the bits set in over half of its XXH64 shingle hashes.

    ASCII letters are lowercased, and a shingle's words are joined by a space. Texts are never
    truncated. Text shorter than a shingle counts as one shingle; null or wordless text gives zero.
    """

    def compute_simhash(texts: TextBatch) -> pa.Array:
        words, starts = texts.ascii_lower().words()
        n_words = texts.count(starts)
        joined = np.insert(words.data, words.bounds[1:], ord(" ")).tobytes()
        offsets = words.bounds + np.arange(len(words) + 1)
        shingle_len = np.minimum(n_words, settings.shingle_words)
        n_shingles = np.where(n_words > 0, n_words - shingle_len + 1, 0)
        first_word = ranges(offsets_from_sizes(n_words)[:-1], n_shingles)
        spans = zip(
            offsets[first_word].tolist(),
            (offsets[first_word + shingle_len.repeat(n_shingles)] - 1).tolist(),
        )
        seed = settings.seed
        hashes = np.array(
            [xxh64_intdigest(joined[start:end], seed) for start, end in spans], "<u8"
        )
        bin_offsets = np.repeat(np.arange(len(texts)) << 8, n_shingles)
        bit_counts = [
            np.bincount(bin_offsets + byte, minlength=len(texts) << 8).reshape(-1, 256)
            @ _BITS_OF_BYTE
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
        bits = np.packbits(
            2 * np.hstack(bit_counts) > n_shingles[:, None], axis=1, bitorder="little"
        )
        return pa.array(bits.view("<i8").ravel())

    return map_texts(compute_simhash, "bigint", text)


def near_copy_groups(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id).

    Null and wordless texts have fingerprint zero and are grouped like any other. Duplicate rows are
    preserved, and sharing an id does not by itself connect two rows. Rows with null ids are grouped
    too, but ``component_id`` is null only if every id in the group is null. Empty input gives empty
    output. Other columns are ignored.
    """
    fingerprints = materialize(
        docs.select("doc_id", fingerprint("text", settings).alias("code"))
    )
    grouped = GroupLookup(
        _cluster_fingerprints(fingerprints, settings), ["code"], "size"
    ).attach(fingerprints)
    return grouped.select(
        "doc_id",
        col("code").alias("fingerprint"),
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`near_copy_groups`.

    The row with the smallest id is kept, nulls last. Ties are broken by fingerprint, then text.
    """
    rows = materialize(
        wrap_rows(docs, doc_id=col("doc_id"), code=fingerprint("text", settings))
    )
    codes_to_drop = _cluster_fingerprints(rows, settings).filter(
        col("code") != col("leading_code")
    )
    code_window = Window.partitionBy("code").orderBy(
        asc_nulls_last("doc_id"), "row.text"
    )
    deduplicated = rows.withColumn("copy_no", row_number().over(code_window)).filter(
        "copy_no = 1"
    )
    return unwrap_rows(deduplicated.join(codes_to_drop, "code", "left_anti"))


def _cluster_fingerprints(
    fingerprints: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Return ``size``, ``component_id`` and ``leading_code`` per ``code`` in a multi-row group."""
    codes, metrics = checkpoint_with_metrics(
        fingerprints.groupBy("code").agg(
            count("*").alias("size"), F.min("doc_id").alias("first_id")
        ),
        n_codes=count("*"),
    )
    labels = connected_components(
        near_duplicate_edges(codes.select("code"), metrics["n_codes"], settings)
    )
    labelled = codes.join(labels.withColumnRenamed("node", "code"), "code", "left")
    members = labelled.filter((col("size") > 1) | col("label").isNotNull())
    members = checkpoint(members.withColumn("label", coalesce("label", "code")))
    representative = F.min(struct(isnull("first_id"), "first_id", "code"))
    representatives = members.groupBy("label").agg(
        representative["first_id"].alias("component_id"),
        representative["code"].alias("leading_code"),
        count("*").alias("n_codes"),
    )
    grouped = GroupLookup(representatives, ["label"], "n_codes").attach(members)
    return grouped.select("code", "size", "component_id", "leading_code")


def near_duplicate_edges(
    codes: DataFrame, n_codes: int, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return edges ``(a, b)`` between near duplicates among the ``n_codes`` distinct codes.

    The edges form the same connected components as the full set of near-duplicate pairs.
    """

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["codes"].flatten().to_numpy().view(np.uint64)
            page_offsets = offsets_from_sizes(batch["codes"].value_lengths().to_numpy())
            for start, stop in chunk_ranges(page_offsets, _CODES_PER_INDEX):
                chunk_offsets = page_offsets[start : stop + 1]
                index = GrayIndex(
                    values[chunk_offsets[0] : chunk_offsets[-1]], np.diff(chunk_offsets)
                )
                endpoints = index.spanning_links(settings.max_distance)
                yield pa.record_batch(
                    [endpoint.view(np.int64) for endpoint in endpoints], ["a", "b"]
                )

    blocking_keys = [
        col("code").bitwiseAND(mask) for mask in _root_masks(n_codes, settings)
    ]
    roots = array(*(xxhash64(lit(i), key) for i, key in enumerate(blocking_keys)))
    pages = _build_pages(codes.select(explode(roots).alias("node"), "code"), settings)
    return pages.filter(size("codes") > 1).mapInArrow(find_edges, "a bigint, b bigint")


def _root_masks(n_codes: int, settings: SimHashSettings) -> list[int]:
    """Return bit masks such that near-duplicate codes are equal under at least one of them.

    Each masked value is a root node. Out of ``max_distance + n_matching`` bit blocks, near
    duplicates match on at least ``n_matching``. More blocks mean more masks but smaller roots, so
    larger corpora use more blocks. This does not affect which codes are connected.
    """
    for n_matching in (1, 2, 3):
        n_blocks = settings.max_distance + n_matching
        if 4 * n_codes <= settings.page_size << (64 * n_matching // n_blocks):
            break
    block_masks = [
        sum(1 << bit for bit in range(i, 64, n_blocks)) for i in range(n_blocks)
    ]
    masks = [sum(subset) for subset in combinations(block_masks, n_matching)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_pages(entries: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Build pages (``codes`` arrays) so that any near-duplicate pair within a ``node`` shares one.

    This forms the upper levels of the index. Nodes that exceed the page size are split recursively
    into Gray-order ranges. Each leaf becomes a page, as does each pair of leaves that cannot be
    pruned by the Hamming distance between their masked patterns.
    """
    leaf_entries, candidate_pairs = [], None
    while True:
        nodes = entries.groupBy("node").agg(
            count("*").alias("size"), _common_bits_mask().alias("mask")
        )
        oversized_nodes = GroupLookup(
            nodes.filter(col("size") > settings.page_size), ["node"], "size"
        )
        if not oversized_nodes.n_groups:
            break
        flagged = oversized_nodes.attach(entries)
        leaf_entries.append(flagged.filter("size IS NULL").select("node", "code"))
        # Codes with a common prefix are consecutive in Gray order.
        low_bits = f"greatest(length(bin(~mask)) - {_SPLIT_BITS}, 0)"
        child = xxhash64("node", expr(f"shiftrightunsigned(code, {low_bits})"))
        node_cols = col("node").alias("parent"), child.alias("node")
        split_entries = materialize(
            flagged.filter("size IS NOT NULL").select(*node_cols, "code")
        )
        candidate_pairs = checkpoint(
            _refine_candidate_pairs(
                candidate_pairs, split_entries, settings.max_distance
            )
        )
        entries = split_entries.drop("parent")

    all_entries = reduce(DataFrame.union, leaf_entries, entries).repartition("node")
    pages = all_entries.groupBy("node").agg(collect_list("code").alias("codes"))
    if candidate_pairs is None:
        return pages.select("codes")

    def filter_by_distance(codes_col: str, node_col: str) -> Column:
        mask = col(node_col).mask
        pattern = col(node_col).pattern
        return F.filter(
            codes_col,
            lambda code: _hamming_distance(code, pattern, mask)
            <= settings.max_distance,
        )

    for side in ("one", "other"):
        side_pages = pages.select("node", col("codes").alias(f"{side}_codes"))
        candidate_pairs = candidate_pairs.withColumn("node", col(side).node).join(
            side_pages, "node"
        )
    pair_codes = concat(
        filter_by_distance("one_codes", "other"),
        filter_by_distance("other_codes", "one"),
    )
    return pages.select("codes").union(candidate_pairs.select(pair_codes))


def _refine_candidate_pairs(
    prior_pairs: DataFrame | None, split_entries: DataFrame, max_distance: int
) -> DataFrame:
    """Return the node pairs that may contain near-duplicate codes after a round of splits."""
    summary = struct(
        "node", _common_bits_mask().alias("mask"), bit_and("code").alias("pattern")
    )
    children = split_entries.groupBy("parent", "node").agg(summary.alias("child"))
    children_by_parent = children.groupBy("parent").agg(
        collect_list("child").alias("children")
    )
    siblings = children_by_parent.select(explode("children").alias("one"), "children")
    pairs = siblings.select("one", explode("children").alias("other"))
    pairs = pairs.filter("one.node < other.node")
    if prior_pairs is not None:
        for side in ("one", "other"):
            with_parent = prior_pairs.withColumn("parent", col(side).node)
            child_or_self = explode(coalesce("children", array(side)))
            prior_pairs = with_parent.join(
                children_by_parent, "parent", "left"
            ).withColumn(side, child_or_self)
            prior_pairs = prior_pairs.select("one", "other")
        pairs = pairs.union(prior_pairs)
    left, right = col("one"), col("other")
    min_distance = _hamming_distance(
        left.pattern, right.pattern, left.mask.bitwiseAND(right.mask)
    )
    return pairs.filter(min_distance <= max_distance)


def _common_bits_mask() -> Column:
    """Aggregate a group's codes into a mask of the bits on which they all agree."""
    return bitwise_not(bit_and("code").bitwiseXOR(bit_or("code")))


def _hamming_distance(left: Column, right: Column, mask: Column) -> Column:
    return bit_count(left.bitwiseXOR(right).bitwiseAND(mask))
