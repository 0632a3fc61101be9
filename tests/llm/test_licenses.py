"""Tests for license detection. The notices are synthetic or deliberately modified."""

import random
import textwrap
from itertools import combinations, pairwise

import pyarrow.parquet as pq
import pytest

from faresight.errors import ConfigurationError
from faresight.llm import queries
from faresight.llm.license_templates import TEMPLATES, LicenseTemplate
from faresight.llm.licenses import scan_licenses
from faresight.llm.patience import align, longest_increasing_subsequence
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    collect_sorted_rows,
)
from tests.support import collect_by_key

MIT = " ".join(TEMPLATES[0].text.split())


def scan(spark, texts):
    scanned_df = scan_licenses(documents(spark, enumerate(texts)).coalesce(1))
    return [row for _, row in sorted(collect_by_key(scanned_df, "doc_id").items())]


def test_longest_increasing_subsequence_matches_brute_force():
    rng = random.Random(0)
    for size in [*range(9)] * 10:
        pairs = list(enumerate(rng.sample(range(size), size)))
        increasing = [
            list(subsequence)
            for length in range(size + 1)
            for subsequence in combinations(pairs, length)
            if all(a[1] < b[1] for a, b in pairwise(subsequence))
        ]
        actual = longest_increasing_subsequence(pairs)
        assert actual in increasing and len(actual) == len(increasing[-1])


def test_align_matches_equal_words_in_order_and_identical_sequences_fully():
    rng = random.Random(1)
    for _ in range(300):
        text, template = (
            rng.choices("abcdefgh", k=rng.randrange(15)) for _ in range(2)
        )
        pairs = align(text, template)
        assert all(text[i] == template[j] for i, j in pairs)
        assert all(a[0] < b[0] and a[1] < b[1] for a, b in pairwise(pairs))
        assert align(text, text) == [(i, i) for i in range(len(text))]


def test_align_matches_repeated_words_between_unique_anchors():
    text = "x the y cat z the w dog".split()
    template = "a the b cat c the d dog".split()
    assert align(text, template) == [(1, 1), (3, 3), (5, 5), (7, 7)]


def test_identifies_and_locates_every_template(spark):
    prefix = generate_text(1, 300) + " "
    rows = scan(
        spark,
        [f"{prefix}{template.text} {generate_text(2, 300)}" for template in TEMPLATES],
    )
    for template, row in zip(TEMPLATES, rows):
        (match,) = row["matches"]
        assert (row["license"], row["family"], row["coverage"]) == (*template[:2], 1.0)
        matched_text = row["text"].encode()[match["start"] : match["end"]].decode()
        assert matched_text == template.text.rstrip(".")


def test_detects_edited_reflowed_and_repeated_notices(spark):
    edited = (
        MIT.replace("any person", "ACME and its friends").replace(" merge,", "").upper()
    )
    commented = textwrap.indent(textwrap.fill(edited, 40), " * ")
    multi_license_text = f"All rights reserved. {generate_text(1, 20_000)} {MIT}"
    rows = scan(spark, [commented, f"{MIT} {MIT} {MIT}", multi_license_text])
    assert [row["license"] for row in rows] == ["MIT"] * 3
    assert 0.9 < rows[0]["coverage"] < 1 == rows[1]["coverage"]
    assert [match["license"] for match in rows[2]["matches"]] == [
        "MIT",
        "All-Rights-Reserved",
    ]


def test_word_overlap_alone_does_not_match(spark):
    words = MIT.split()
    texts = [
        " ".join(random.Random(2).sample(words, len(words))),
        " and so on ".join(words),
        " ".join(words[: len(words) * 2 // 3]),
        "GNU General Public License, version 1",
        "the " * 5000 + "all rights",
        "reserved",
    ]
    assert [row["matches"] for row in scan(spark, texts)] == [[]] * len(texts)


def test_edge_case_rows_have_no_license(spark):
    actual = collect_sorted_rows(
        scan_licenses(documents(spark, EDGE_CASE_ROWS)),
        "license",
        "coverage",
        "matches",
    )
    assert actual == [(None, 0.0, [])] * len(EDGE_CASE_ROWS)


def test_rejects_template_missing_its_keywords(spark):
    with pytest.raises(ConfigurationError, match="key words"):
        scan_licenses(
            documents(spark, []),
            [LicenseTemplate("X", "permissive", "absent", "some words")],
        )


def test_detects_notices_in_sample_corpus(spark, larger_data_dir):
    phrases = {
        "MIT": "MIT License",
        "Apache-2.0": "Apache License, Version 2.0",
        "GPL-3.0": "GNU General Public License, version 3",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "All-Rights-Reserved": "All rights reserved",
    }
    findings = collect_by_key(
        queries.license_findings(spark, larger_data_dir), "doc_id"
    )
    n_expected = n_detected = 0
    for doc in pq.read_table(f"{larger_data_dir}/documents.parquet").to_pylist():
        expected = {name for name, phrase in phrases.items() if phrase in doc["text"]}
        detected = {match["license"] for match in findings[doc["doc_id"]]["matches"]}
        assert expected <= detected
        n_expected = n_expected + len(expected)
        n_detected = n_detected + len(detected)
    assert 20 < n_expected and n_detected < 1.1 * n_expected
