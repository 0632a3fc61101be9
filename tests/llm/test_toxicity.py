"""Tests for the toxicity classifier. All toxic examples are synthetic."""

import math
import random
import shutil
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from faresight.llm import queries
from faresight.llm.toxicity import Ftrl, ToxicitySettings, fit_toxicity, score_toxicity
from faresight.sources.small import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    collect_sorted_rows,
)
from tests.support import collect_by_key

LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_ftrl_matches_published_update_rule():
    settings = ToxicitySettings(hash_bits=4, l1=0.5)
    rng = random.Random(1)
    learner = Ftrl(settings)
    z = defaultdict(float)
    n = defaultdict(float)

    def compute_weight(i):
        denominator = (settings.beta + math.sqrt(n[i])) / settings.alpha + settings.l2
        return -math.copysign(max(abs(z[i]) - settings.l1, 0), z[i]) / denominator

    for _ in range(300):
        features = rng.sample(range(16), 4)
        label = int(0 in features)
        weights = {i: compute_weight(i) for i in features}
        gradient = 1 / (1 + math.exp(-sum(weights.values()))) - label
        for i in features:
            sigma = (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / settings.alpha
            z[i] += gradient - sigma * weights[i]
            n[i] += gradient**2
        learner.learn(np.array(features), np.ones(4), label)
    assert learner.weights(np.arange(16)) == pytest.approx(
        list(map(compute_weight, range(16))), abs=1e-4
    )


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on two classes that share the same vocabulary.

    The label depends only on the order of two words separated by a varying filler word.
    """

    def make_text(doc_id):
        first, last = ("you", "toad") if doc_id % 4 == 0 else ("toad", "you")
        return f"{generate_text(doc_id, 20)} {first} filler{doc_id} {last} {generate_text(-doc_id - 5000, 20)}"

    labels_df = create_local_dataframe(
        spark, [(i, int(i % 4 == 0)) for i in range(2000)], LABELS_SCHEMA
    )
    return fit_toxicity(
        documents(spark, [(i, make_text(i)) for i in range(2000)]), labels_df
    )


def test_model_learns_skip_grams_with_sparse_weights(spark, model):
    long_text = generate_text(1, 20_000) + " you old toad"
    texts = ["«YOU», old Toad!", "toad and you", long_text, "you", "a toad"]
    scored_df = score_toxicity(documents(spark, enumerate(texts)).coalesce(1), model)
    is_toxic = [
        score > 0.5 for _, score in collect_sorted_rows(scored_df, "doc_id", "toxicity")
    ]
    assert is_toxic == [True, False, True, False, False]
    assert len(model.weights) < 100


def test_scores_all_edge_case_rows(spark, model):
    scored_rows = collect_sorted_rows(
        score_toxicity(documents(spark, EDGE_CASE_ROWS), model), "text", "toxicity"
    )
    scores = dict(scored_rows)
    assert len(scored_rows) == len(EDGE_CASE_ROWS) and len(set(scored_rows)) == len(
        scores
    )
    assert (
        all(0 <= score <= 1 for score in scores.values()) and scores[None] == scores[""]
    )


def test_scores_are_neutral_without_valid_labels(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    model = fit_toxicity(
        docs_df,
        create_local_dataframe(spark, [(1, None), (None, 1), (777, 1)], LABELS_SCHEMA),
    )
    assert set(collect_sorted_rows(score_toxicity(docs_df, model), "toxicity")) == {
        (0.5,)
    }


def test_predicts_held_out_labels_without_leakage(spark, larger_data_dir, tmp_path):
    scores = collect_by_key(queries.toxicity_scores(spark, larger_data_dir), "doc_id")
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % key) % 4 == 2)
        for key, row in scores.items()
    )
    labels = pq.read_table(f"{larger_data_dir}/labels.parquet").to_pylist()
    held_out = [row for row in labels if scores[row["doc_id"]]["held_out"]]
    confusion_matrix = Counter(
        (row["toxic"], scores[row["doc_id"]]["predicted"]) for row in held_out
    )
    assert confusion_matrix[1, 1] >= 2 * (
        confusion_matrix[1, 0] + confusion_matrix[0, 1]
    )

    for row in held_out:
        row["toxic"] = 1 - row["toxic"]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    shutil.copy(f"{larger_data_dir}/documents.parquet", tmp_path)
    assert (
        collect_by_key(queries.toxicity_scores(spark, str(tmp_path)), "doc_id")
        == scores
    )
