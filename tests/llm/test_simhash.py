import random
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql.functions import rand

from faresight.llm import queries, simhash
from faresight.llm.components import connected_components
from faresight.llm.gray_index import GrayIndex, gray_rank
from faresight.llm.simhash import SimHashSettings
from faresight.sources.small import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    collect_sorted_rows,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 3, bool(words)))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in starts]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def near_pairs(codes, max_distance):
    codes = np.array(codes, np.uint64)
    is_near = np.bitwise_count(codes[:, None] ^ codes) <= max_distance
    return codes[np.argwhere(np.triu(is_near, 1))].tolist()


def components(edges):
    groups = {}
    for a, b in edges:
        if a != b and b not in groups.get(a, ()):
            merged = frozenset(groups.get(a, {a}) | groups.get(b, {b}))
            groups |= dict.fromkeys(merged, merged)
    return groups


def reference_groups(rows):
    fingerprints = [(row[0], reference_fingerprint(row[1])) for row in rows]
    groups = components(near_pairs(list({code for _, code in fingerprints}), 4))
    for doc_id, code in fingerprints:
        group = groups.get(code, {code})
        member_ids = [
            key for key, other in fingerprints if key is not None and other in group
        ]
        yield doc_id, code, min(member_ids, default=None)


def make_clustered_fingerprints(seed, size):
    """Generate clustered fingerprints by flipping a few bits of earlier ones.

    About a third are derived from the same center, forming one dense cluster.
    """
    rng = random.Random(seed)
    codes = [rng.getrandbits(64) for _ in range(size // 10)] + [0, 2**64 - 1]
    while len(codes) < size:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 7)))
        codes.append(flip_mask ^ (rng.choice(codes) if len(codes) % 3 else codes[0]))
    return np.unique(np.array(codes, np.uint64))


def test_adjacent_gray_codes_differ_by_one_bit():
    codes = np.arange(256, dtype=np.uint64) << 56
    ordered = codes[np.argsort(gray_rank(codes))]
    assert (np.bitwise_count(ordered[1:] ^ ordered[:-1]) == 1).all()


@pytest.mark.parametrize("max_distance", [0, 4, 30])
def test_gray_index_matches_brute_force_pairs_per_page(max_distance):
    codes = np.random.default_rng(0).permutation(make_clustered_fingerprints(1, 900))
    bounds = [0, 1, 3, 20, len(codes)]
    index = GrayIndex(codes, np.diff(bounds))
    actual = [
        sorted(pair)
        for left, right in index.near_pairs(max_distance)
        for pair in zip(index.codes[left].tolist(), index.codes[right].tolist())
    ]
    pages = (codes[a:b] for a, b in pairwise(bounds))
    expected = [
        sorted(pair) for page in pages for pair in near_pairs(page, max_distance)
    ]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize(
    "settings, claimed_size",
    [
        (SimHashSettings(), 500),
        (SimHashSettings(), 10**11),
        (SimHashSettings(page_size=40), 500),
        (SimHashSettings(1, 6), 500),
    ],
    ids=["usual", "as_for_a_huge_corpus", "crowded_nodes", "wider_distance"],
)
def test_near_duplicate_edges_match_brute_force_components(
    spark, settings, claimed_size
):
    codes = make_clustered_fingerprints(2, 500)
    codes_df = create_local_dataframe(
        spark, zip(codes.view(np.int64).tolist()), "code bigint"
    )
    edges = simhash.near_duplicate_edges(codes_df, claimed_size, settings).collect()
    actual = components((a % 2**64, b % 2**64) for a, b in edges)
    assert actual == components(near_pairs(codes, settings.max_distance))


def test_skewed_node_splits_into_bounded_pages_without_losing_pairs(spark):
    codes = np.unique(np.random.default_rng(3).integers(0, 1 << 12, 400))
    entries_df = create_local_dataframe(
        spark, ((7, code) for code in codes.tolist()), "node bigint, code bigint"
    )
    settings = SimHashSettings(max_distance=2, page_size=22)
    pages = [
        set(page) for (page,) in simhash._build_pages(entries_df, settings).collect()
    ]
    assert max(map(len, pages)) <= 2 * settings.page_size
    assert all(
        any(page >= set(pair) for page in pages) for pair in near_pairs(codes, 2)
    )


def test_connected_components_handles_path_star_and_self_loop(spark):
    edges = [
        *pairwise(range(60)),
        *((100, leaf) for leaf in range(101, 400)),
        (-1, -1),
        (1, 0),
    ]
    labels = dict(
        connected_components(
            create_local_dataframe(spark, edges, "a bigint, b bigint")
        ).collect()
    )
    members = {
        node: {other for other in labels if labels[other] == labels[node]}
        for node in labels
    }
    assert members == components(edges)


def test_groups_and_deduplicates_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (10, generate_text(3, 30_000).encode().upper().decode() + " more"),
    ]
    docs_df = documents(spark, rows)
    expected = list(reference_groups(rows))
    actual = collect_sorted_rows(
        simhash.near_copy_groups(docs_df), "doc_id", "fingerprint", "component_id"
    )
    assert sort_rows(
        (key, code % 2**64, group) for key, code, group in actual
    ) == sort_rows(expected)
    expected_deduplicated = [rows[i] for i in (0, 2, 4, 7, 8, 9, 10, 12, 14, 15)]
    deduplicated_df = simhash.drop_near_duplicates(docs_df.orderBy(rand(1)))
    assert collect_sorted_rows(
        deduplicated_df, "doc_id", "text", "lang", "source"
    ) == sort_rows(expected_deduplicated)


def test_sample_corpus_groups_match_reference(spark, larger_data_dir):
    records = pq.read_table(f"{larger_data_dir}/documents.parquet").to_pylist()
    groups = reference_groups([(row["doc_id"], row["text"]) for row in records])
    expected = sorted((doc_id, f"{code:016x}", group) for doc_id, code, group in groups)
    assert (
        sorted(queries.near_copy_groups(spark, larger_data_dir).collect()) == expected
    )
