from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import rand

from faresight.errors import ConfigurationError
from faresight.llm import quality, queries, queries_sql
from faresight.llm.boosting import BoostingSettings, fit_trees, sigmoid
from faresight.llm.labelled import labelled_sample
from faresight.sources.parquet import read_table
from faresight.sources.small import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    split_words,
)
from tests.support import assert_matches_sql

UNTRAINED_MODEL = fit_trees(np.empty((0, len(quality.FEATURES))), np.empty(0), [])
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_top_word",
)


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map((text or "").count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        max(Counter(words).values(), default=0),
    )


def test_statistics_match_reference_including_edge_cases(spark):
    texts = [
        "a a a a",
        "a b c",
        "a b c",
        "x\nx\n \n \nx\r\n\nx",
        "a b",
        "c a b c",
        "a b c d a b c",
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts)]
    scored_df = quality.judge_quality(
        documents(spark, rows).coalesce(1), UNTRAINED_MODEL
    )
    assert collect_sorted_rows(scored_df, "doc_id", *COUNT_COLUMNS) == sort_rows(
        (r[0], *reference_counts(r[1])) for r in rows
    )


def test_sample_corpus_statistics_match_sql(spark, data_dir):
    stats_df = queries.quality_verdicts(spark, data_dir).drop("kept", "quality_score")
    assert_matches_sql(stats_df, queries_sql.DOCUMENT_STATISTICS, data_dir)


def test_base_rules_apply_exact_thresholds(spark):
    distinct_words = [f"w{i}" for i in range(50)]
    texts = [
        distinct_words,
        distinct_words[:49],
        distinct_words[:25] + ["x"] * 25,
        distinct_words[:24] + ["x"] * 26,
    ]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    actual = collect_sorted_rows(
        quality.judge_quality(docs, UNTRAINED_MODEL), "doc_id", "base_failed", "kept"
    )
    assert actual == [
        (0, False, True),
        (1, True, False),
        (2, False, True),
        (3, True, False),
    ]


def test_model_generalizes_to_held_out_documents(spark, larger_data_dir):
    docs, labels_df = (
        read_table(spark, larger_data_dir, name) for name in ("documents", "labels")
    )
    model = quality.fit_quality(docs, labels_df.filter("doc_id % 3 > 0"))
    holdout_df = quality.judge_quality(docs, model).join(
        labels_df.filter("doc_id % 3 = 0"), "doc_id"
    )
    confusion_matrix = Counter(
        collect_sorted_rows(holdout_df.filter("NOT base_failed"), "quality", "kept")
    )
    assert confusion_matrix[1, True] > 100 and confusion_matrix[1, False] <= 1
    assert confusion_matrix[0, False] > 5 and confusion_matrix[0, True] <= 1


def test_monotonic_constraints_hold_with_non_monotonic_labels():
    rng = np.random.default_rng(0)
    rows = rng.random((3000, 3))
    feature_effects = np.sin(9 * rows) + rows * [3, -3, 0]
    labels = (rng.random(3000) < sigmoid(2 * feature_effects.sum(axis=1))).astype(int)

    def compute_slopes(model, feature):
        sweeps = np.repeat(rows[:40], 50, axis=0)
        sweeps[:, feature] = np.tile(np.linspace(0, 1, 50), 40)
        return np.diff(model.probability(sweeps).reshape(40, 50))

    unconstrained, constrained = (
        fit_trees(rows, labels, constraints) for constraints in ([0, 0, 0], [1, -1, 0])
    )
    assert (
        compute_slopes(unconstrained, 0).min() < -0.01
        and compute_slopes(unconstrained, 1).max() > 0.01
    )
    assert (
        compute_slopes(constrained, 0).min() >= 0
        and compute_slopes(constrained, 0).max() > 0.01
    )
    assert (
        compute_slopes(constrained, 1).max() <= 0
        and compute_slopes(constrained, 1).min() < -0.01
    )
    assert (
        compute_slopes(constrained, 2).min() < -0.01
        and compute_slopes(constrained, 2).max() > 0.01
    )


def test_vectorized_scores_match_tree_traversal():
    rows = np.random.default_rng(1).integers(0, 6, (300, 2)).astype(float)
    model = fit_trees(
        rows, (rows[:, 0] > rows[:, 1]).astype(int), [0, 0], BoostingSettings(trees=15)
    )

    def traverse_tree(node, row):
        while model.left[node] != node:
            goes_left = row[model.feature[node]] <= model.threshold[node]
            node = model.left[node] if goes_left else model.right[node]
        return model.value[node]

    margins = np.array(
        [
            model.bias + sum(traverse_tree(root, row) for root in model.roots)
            for row in rows
        ]
    )
    assert model.probability(rows) == pytest.approx(sigmoid(margins))
    assert ((margins > 0) == (rows[:, 0] > rows[:, 1])).all()


def test_labelled_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = documents(
        spark, [(i % 30, generate_text(i, 5)) for i in range(90)] + [(None, "x")]
    )
    label_rows = [(i % 30, 1) for i in range(60)] + [
        (None, 1),
        (3, None),
        (4, 7),
        (5, 0),
    ]
    labels_df = create_local_dataframe(spark, label_rows, "doc_id bigint, quality int")
    sample = collect_sorted_rows(
        labelled_sample(docs, labels_df, "quality", 12, 1), "text", "label"
    )
    resampled_df = labelled_sample(
        docs.repartition(5), labels_df.orderBy(rand(1)), "quality", 12, 1
    )
    assert [label for _, label in sample] == [1] * 12
    assert collect_sorted_rows(resampled_df, "text", "label") == sample


def test_rejects_constraint_on_unknown_feature():
    with pytest.raises(ConfigurationError, match="charm"):
        quality.QualitySettings(rising=("charm",))
