import math
import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import desc, expr, lit

from faresight.errors import DataCheckError, TableTooLargeError
from faresight.operators.forest import AnomalyDetector, Forest, grow_forest
from faresight.plans import anomalies
from faresight.plans.study import Study
from faresight.settings import MODEL_FEATURES, ModelSettings
from faresight.sources import layouts
from faresight.sources.small import create_local_dataframe
from tests.support import assert_same_rows, collect_by_key, to_dataframe

FEATURES = ("a", "b", "c", "flat")
SMALL_MODEL_SETTINGS = ModelSettings(features=FEATURES, trees=20, sample_size=64)


def make_feature_df(spark, n_rows):
    rng = np.random.default_rng(5)
    columns = {
        "trip_id": np.arange(n_rows),
        "a": rng.normal(size=n_rows),
        "b": rng.integers(0, 4, n_rows),
        "c": rng.exponential(size=n_rows),
        "flat": np.ones(n_rows),
    }
    return to_dataframe(spark, pa.table(columns))


def group_nodes_by_tree(nodes_df):
    trees = defaultdict(dict)
    for node in nodes_df.collect():
        trees[node.tree_no][node.node_no] = node
    return trees


def average_path_length(n):
    return (
        n - 1
        if n <= 2
        else 2 * (math.log(n - 1) + 0.5772156649015329) - 2 * (n - 1) / n
    )


def expected_path_length(tree, row, known_features, node_no=0):
    node = tree[node_no]
    if node.left_no < 0:
        return node.node_depth + average_path_length(node.n_rows)
    if node.feature in known_features:
        child = node.left_no if row[node.feature] <= node.threshold else node.right_no
        return expected_path_length(tree, row, known_features, child)
    return sum(
        tree[child].n_rows
        / node.n_rows
        * expected_path_length(tree, row, known_features, child)
        for child in (node.left_no, node.right_no)
    )


def assert_matches_brute_force_shap(forest, trees, df):
    n = len(forest.features)
    subsets = [
        frozenset(combo)
        for k in range(n + 1)
        for combo in combinations(forest.features, k)
    ]
    for row in forest.score(df, explain=True).toArrow().to_pylist():
        value = {
            s: np.mean([expected_path_length(t, row, s) for t in trees.values()])
            for s in subsets
        }
        assert forest.base_path_length == pytest.approx(value[subsets[0]], abs=1e-12)
        assert row["mean_path_length"] == pytest.approx(value[subsets[-1]], abs=1e-12)
        for name in forest.features:
            shapley = sum(
                (value[s | {name}] - value[s]) / (n * math.comb(n - 1, len(s)))
                for s in subsets
                if name not in s
            )
            assert row[f"shap_{name}"] == pytest.approx(-shapley, abs=1e-12)


def assert_well_formed(trees, n_trees, sample_size):
    assert sorted(trees) == list(range(n_trees))
    for tree in trees.values():
        assert (tree[0].n_rows, tree[0].node_depth) == (sample_size, 0)
        for node in tree.values():
            assert node.n_rows > 0 and node.node_depth <= math.ceil(
                math.log2(sample_size)
            )
            if node.left_no < 0:
                assert (node.right_no, node.feature, node.threshold) == (-1, "", 0)
            else:
                left = tree[node.left_no]
                right = tree[node.right_no]
                assert left.n_rows + right.n_rows == node.n_rows
                assert left.node_depth == right.node_depth == node.node_depth + 1


@pytest.mark.parametrize("n_rows", [2, 40, 700, 20_000])
def test_trees_are_well_formed_and_split_until_isolated_or_max_depth(spark, n_rows):
    trees = group_nodes_by_tree(
        grow_forest(make_feature_df(spark, n_rows), SMALL_MODEL_SETTINGS)
    )
    sample_size = min(n_rows, 64)
    assert_well_formed(trees, SMALL_MODEL_SETTINGS.trees, sample_size)
    nodes = [node for tree in trees.values() for node in tree.values()]
    assert "flat" not in {node.feature for node in nodes}
    for node in nodes:
        should_be_leaf = node.n_rows == 1 or node.node_depth == math.ceil(
            math.log2(sample_size)
        )
        assert (node.left_no < 0) == should_be_leaf


def test_identical_rows_yield_single_leaf_trees_and_one_row_yields_empty_forest(spark):
    constant_df = make_feature_df(spark, 30).withColumns(
        dict.fromkeys(FEATURES, lit(1.0))
    )
    nodes_df = grow_forest(constant_df, SMALL_MODEL_SETTINGS)
    assert nodes_df.count() == SMALL_MODEL_SETTINGS.trees
    row = Forest(nodes_df, FEATURES).score(constant_df, explain=True).first()
    assert (row.iso_forest_score, row.shap_a) == (pytest.approx(0.5), 0)
    assert (
        Forest(grow_forest(constant_df.limit(1), SMALL_MODEL_SETTINGS), FEATURES)
        .score(constant_df)
        .isEmpty()
    )


def test_forest_depends_on_seed_but_not_on_row_order_or_partitioning(spark):
    df = make_feature_df(spark, 3000)

    def fit_and_collect(train_df, settings=SMALL_MODEL_SETTINGS):
        return sorted(grow_forest(train_df, settings).collect())

    assert fit_and_collect(df.coalesce(1)) == fit_and_collect(
        df.orderBy("c").repartition(7)
    )
    assert fit_and_collect(df) != fit_and_collect(
        df, ModelSettings(FEATURES, trees=20, sample_size=64, seed=-1)
    )


def test_trees_sample_uniformly_from_whole_table(spark):
    df = spark.range(30_000).selectExpr("id AS trip_id", "id < 7500 AS is_early")
    trees = group_nodes_by_tree(grow_forest(df, ModelSettings(features=("is_early",))))
    n_early = [tree[tree[0].right_no].n_rows for tree in trees.values()]
    assert np.mean(n_early) == pytest.approx(64, abs=2)
    assert np.std(n_early) == pytest.approx(math.sqrt(256 * 0.25 * 0.75), rel=0.2)


def test_fit_error_lists_missing_or_invalid_features(spark):
    df = make_feature_df(spark, 10)
    with pytest.raises(DataCheckError, match="lacks the columns b, c"):
        grow_forest(df.drop("b", "c"), SMALL_MODEL_SETTINGS)
    invalid_columns = {
        "a": expr("if(trip_id < 2, double('NaN'), a)"),
        "b": expr("nullif(trip_id, 3)"),
    }
    with pytest.raises(DataCheckError, match=r"a \(2\), b \(1\)"):
        grow_forest(df.withColumns(invalid_columns), SMALL_MODEL_SETTINGS)


def test_row_with_missing_feature_is_not_scored_or_flagged(spark):
    df = make_feature_df(spark, 10)
    detector = AnomalyDetector(
        Forest(grow_forest(df, SMALL_MODEL_SETTINGS), FEATURES), threshold=0.0
    )
    a_with_missing = expr(
        "CASE trip_id WHEN 0 THEN NULL WHEN 1 THEN double('NaN') ELSE a END"
    )
    scored_rows = detector.flag(
        df.withColumn("a", a_with_missing), explain=True
    ).collect()
    for row in scored_rows:
        results = {
            row.iso_forest_score is not None,
            row.shap_b is not None,
            row.iso_forest_flag,
        }
        assert results == {row.trip_id > 1}


def test_forest_is_validated_before_broadcast(spark, data_dir):
    nodes_df = spark.read.parquet(f"{data_dir}/forest_nodes.parquet")
    with pytest.raises(DataCheckError, match="hour_of_day"):
        Forest(nodes_df, MODEL_FEATURES[1:])
    with pytest.raises(TableTooLargeError):
        Forest(nodes_df, max_nodes=100)


def test_shap_values_match_brute_force(spark):
    df = make_feature_df(spark, 500)
    nodes_df = grow_forest(df, SMALL_MODEL_SETTINGS)
    assert_matches_brute_force_shap(
        Forest(nodes_df, FEATURES), group_nodes_by_tree(nodes_df), df.limit(12)
    )


def test_shap_values_match_brute_force_for_stored_trees_with_eight_features(
    spark, data_dir
):
    nodes_df = spark.read.parquet(f"{data_dir}/forest_nodes.parquet").filter(
        "tree_no < 4"
    )
    df = Study(spark, data_dir).silver.orderBy(desc("speed_mph")).limit(3)
    assert_matches_brute_force_shap(Forest(nodes_df), group_nodes_by_tree(nodes_df), df)


def test_shap_handles_threshold_boundaries_and_unreachable_branches(spark):
    node_rows = [
        (3, 0, 9, 4, "a", 2.0, 9, 0),
        (3, 9, 2, 7, "a", 5.0, 6, 1),
        (3, 4, 1, 8, "b", 0.0, 3, 1),
        *(
            (3, node_no, -1, -1, "", 0.0, n_rows, 2)
            for node_no, n_rows in [(2, 5), (7, 1), (1, 2), (8, 1)]
        ),
        (8, 0, -1, -1, "", 0.0, 9, 0),
    ]
    nodes_df = create_local_dataframe(spark, node_rows, layouts.FOREST_NODES_SCHEMA)
    values = [-math.inf, 0.0, 2.0, math.nextafter(2, 3), 5.0, math.inf]
    df = create_local_dataframe(
        spark, [(a, b) for a in values for b in values], "a double, b double"
    )
    assert_matches_brute_force_shap(
        Forest(nodes_df, ("a", "b")), group_nodes_by_tree(nodes_df), df
    )


def test_injected_outlier_ranks_first_with_expected_feature_attribution(spark):
    df = make_feature_df(spark, 3000)
    settings = ModelSettings(features=FEATURES, trees=50)
    detector = AnomalyDetector.calibrate(
        Forest(grow_forest(df, settings), FEATURES), df, settings
    )
    assert detector.flag(df).filter("iso_forest_flag").count() == 30
    outlier_df = spark.sql("SELECT -1, 9D, 1, 20D, 1D")
    explained_df = detector.flag(df.union(outlier_df), explain=True)
    top_row = explained_df.orderBy(desc("iso_forest_score")).first()
    assert (top_row.trip_id, top_row.iso_forest_flag, top_row.shap_flat) == (
        -1,
        True,
        0,
    )
    assert min(top_row.shap_a, top_row.shap_c) > abs(top_row.shap_b)


def reference_path_lengths(sample, rows, rng, depth=0):
    splittable_features = np.flatnonzero(sample.min(axis=0) < sample.max(axis=0))
    if depth == 8 or not splittable_features.size:
        return np.full(len(rows), depth + average_path_length(len(sample)))
    feature = rng.choice(splittable_features)
    threshold = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
    lengths = np.empty(len(rows))
    for compare in (np.less_equal, np.greater):
        mask = compare(rows[:, feature], threshold)
        child_sample = sample[compare(sample[:, feature], threshold)]
        lengths[mask] = reference_path_lengths(child_sample, rows[mask], rng, depth + 1)
    return lengths


def test_fitted_forest_ranking_correlates_with_reference_implementation(
    spark, data_dir
):
    context = Study(spark, data_dir)
    nodes_df = anomalies.iforest_fit(spark, data_dir)
    assert_well_formed(group_nodes_by_tree(nodes_df), 200, 256)
    scored_pdf = Forest(nodes_df).score(context.validation).toArrow().to_pandas()
    train = context.train.select(*MODEL_FEATURES).toArrow().to_pandas().to_numpy(float)
    rows = scored_pdf[list(MODEL_FEATURES)].to_numpy(float)
    rng = random.Random(11)
    samples = (train[rng.sample(range(len(train)), 256)] for _ in range(200))
    reference_lengths = pd.Series(
        sum(reference_path_lengths(sample, rows, rng) for sample in samples)
    )
    assert scored_pdf.iso_forest_score.rank().corr((-reference_lengths).rank()) > 0.95


def test_approximate_time_split_and_threshold_stay_within_rank_error(spark, data_dir):
    times = np.array(
        [row.pickup_time for row in anomalies.time_split(spark, data_dir).collect()]
    )
    split = anomalies.approx_time_split(spark, data_dir).first()
    assert split.split_time in times
    assert (
        split.train_rows == (times <= split.split_time).sum() >= 0.829 * len(times) - 1
    )
    assert (times < split.split_time).sum() <= 0.831 * len(times) + 1
    assert split.train_rows + split.validation_rows == split.n_rows == len(times)

    exact_df = anomalies.zscore_flags(spark, data_dir)
    approx_df = anomalies.approx_zscore_flags(spark, data_dir)
    assert_same_rows(
        *(df.select("trip_id", "baseline_zscore") for df in (approx_df, exact_df))
    )
    rows = collect_by_key(approx_df, "trip_id").values()
    scores = np.array([row["baseline_zscore"] for row in rows])
    (threshold,) = {row["threshold"] for row in rows}
    assert threshold in scores
    assert (scores < threshold).sum() <= 0.9905 * len(scores) + 1
    assert (scores <= threshold).sum() >= 0.9895 * len(scores) - 1
    assert [row["baseline_flag"] for row in rows] == list(scores >= threshold)
