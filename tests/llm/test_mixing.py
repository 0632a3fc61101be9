import random
from collections import Counter
from dataclasses import replace
from itertools import count, groupby, product

import pytest
from pyspark.sql.functions import array, col, lit, xxhash64

from faresight.errors import ConfigurationError
from faresight.llm import queries
from faresight.llm.mixing import MixSettings, leaf_budgets, mix_documents
from faresight.sources.parquet import read_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    collect_sorted_rows,
    uses_python_worker,
    split_words,
)

DOMAINS = {"web": ("a", "b"), "books": ("c",)}


def compute_budgets(spark, token_counts, settings):
    """Return the token budget of each leaf, given a {(lang, source): token count} mapping."""
    docs = documents(
        spark, [(n_tokens, "", *leaf) for leaf, n_tokens in token_counts.items()]
    )
    budgets_df = leaf_budgets(docs, settings, tokens=col("doc_id"))
    return {(row.lang, row.source): row.budget for row in budgets_df.collect()}


def reference_budgets(capacities, weights, budget):
    """Allocate the budget to top-level nodes by weighted water-filling, then recurse into each."""
    names = {path[0] for path in capacities}
    subtrees = {
        n: {p[1:]: size for p, size in capacities.items() if p[0] == n} for n in names
    }
    node_capacities, allocations = {
        name: sum(subtrees[name].values()) for name in names
    }, {}
    while active_weights := {
        name: weights[0].get(name, 1) for name in names - allocations.keys()
    }:
        level = (budget - sum(allocations.values())) / sum(active_weights.values())
        saturated = {
            name: node_capacities[name]
            for name in active_weights
            if node_capacities[name] <= level * active_weights[name]
        }
        allocations |= saturated or {
            name: level * weight for name, weight in active_weights.items()
        }
    if len(weights) == 1:
        return {(name,): allocation for name, allocation in allocations.items()}
    return {
        (name, *path): allocation
        for name in names
        for path, allocation in reference_budgets(
            subtrees[name], weights[1:], allocations[name]
        ).items()
    }


def test_shortfall_is_redistributed_to_siblings_before_other_branches(spark):
    settings = MixSettings(DOMAINS, total_tokens=800)
    token_counts = {
        ("en", "a"): 10,
        ("en", "b"): 999,
        ("de", "a"): 999,
        ("en", "c"): 999,
    }
    expected = {("en", "a"): 10, ("en", "b"): 190, ("de", "a"): 200, ("en", "c"): 400}
    assert compute_budgets(spark, token_counts, settings) == expected
    reduced_counts = token_counts | {("en", "b"): 40, ("de", "a"): 250}
    assert compute_budgets(spark, reduced_counts, settings) == reduced_counts | {
        ("en", "c"): 500
    }


def test_budgets_match_reference_and_sum_to_total(spark):
    rng = random.Random(3)
    token_counts = {
        leaf: rng.randrange(1, 10 ** rng.randint(1, 4))
        for leaf in product("xyz", "abcde")
    }
    total = sum(token_counts.values())
    weights = {"web": 0.2, "books": 3}, {"x": 2.5}, {"a": 4, "e": 0.1}
    actual = compute_budgets(
        spark, token_counts, MixSettings(DOMAINS, "other", *weights, max_epochs=2)
    )
    domain_by_source = {
        "a": "web",
        "b": "web",
        "c": "books",
        "d": "other",
        "e": "other",
    }
    capacities = {
        (domain_by_source[source], lang, source): 2 * n
        for (lang, source), n in token_counts.items()
    }
    expected = {
        path[1:]: n for path, n in reference_budgets(capacities, weights, total).items()
    }
    assert actual == pytest.approx(expected, abs=3)
    assert sum(actual.values()) == total


def test_zero_weight_sources_are_excluded_even_if_budget_is_unmet(spark):
    settings = MixSettings(
        DOMAINS, source_weights={"b": 0}, total_tokens=10**15, max_epochs=3
    )
    assert compute_budgets(spark, {("en", "a"): 5, ("en", "b"): 7}, settings) == {
        ("en", "a"): 15
    }


def reference_mix(docs, settings):
    """Sample each leaf epoch by epoch until its budget is met, keeping tied rows together."""
    doc_hash = xxhash64("doc_id", "text")
    sort_keys = [xxhash64(lit(settings.seed), lit(i), doc_hash) for i in range(4)]
    rows = docs.withColumn("draws", array(*sort_keys)).collect()
    for leaf in leaf_budgets(docs, settings).collect():
        leaf_rows = [r for r in rows if (r.lang, r.source) == (leaf.lang, leaf.source)]
        remaining = leaf.budget
        for epoch in count():
            is_full_epoch = remaining >= leaf.available
            sorted_rows = sorted(leaf_rows, key=lambda row: row.draws[epoch])
            for _, tied_rows in groupby(sorted_rows, lambda row: row.draws[epoch]):
                for row in tied_rows if remaining > 0 or is_full_epoch else ():
                    remaining -= len(split_words(row.text))
                    yield row.doc_id, row.text, leaf.domain, epoch
            if remaining <= 0:
                break


def test_mix_matches_reference_including_edge_cases(spark):
    rng = random.Random(5)
    sources = ["src0"] * 3 + ["src1", "src5", None]
    regular_rows = [
        (i, "w " * rng.randrange(400), "en", rng.choice(sources)) for i in range(300)
    ]
    docs = documents(spark, regular_rows + regular_rows[:40] + EDGE_CASE_ROWS)
    mixed_df = mix_documents(docs.repartition(5), queries.MIX_SETTINGS)
    actual = collect_sorted_rows(mixed_df, "doc_id", "text", "domain", "epoch")
    assert actual == sort_rows(reference_mix(docs, queries.MIX_SETTINGS))
    assert {epoch for *_, epoch in actual} == {0, 1} and not uses_python_worker(
        mixed_df
    )
    reseeded_df = mix_documents(docs, replace(queries.MIX_SETTINGS, seed=1))
    assert (
        collect_sorted_rows(reseeded_df, "doc_id", "text", "domain", "epoch") != actual
    )


def test_sample_corpus_mix_matches_domain_weights(spark, larger_data_dir):
    token_counts = Counter()
    for domain, n_tokens in collect_sorted_rows(
        queries.training_mix(spark, larger_data_dir), "domain", "n_tokens"
    ):
        token_counts[domain] += n_tokens
    shares = {
        domain: n_tokens / token_counts.total()
        for domain, n_tokens in token_counts.items()
    }
    assert shares == pytest.approx(queries.MIX_SETTINGS.domain_weights, abs=0.03)
    texts = collect_sorted_rows(read_table(spark, larger_data_dir, "documents"), "text")
    assert (
        0.8
        <= token_counts.total() / sum(len(split_words(text)) for (text,) in texts)
        < 0.9
    )


@pytest.mark.parametrize(
    "fault",
    [
        {"max_epochs": 0},
        {"source_weights": {"a": -1}},
        {"domains": {"x": "a", "y": "a"}},
    ],
)
def test_rejects_invalid_mix_settings(fault):
    with pytest.raises(ConfigurationError):
        MixSettings(**fault)
