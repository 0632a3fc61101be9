"""Distributed training and scoring of isolation forests.

A forest is stored as a table of nodes. Its size is bounded by the tree count and sample size,
regardless of data volume, so it is broadcast and rows are scored without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Tuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from faresight.errors import DataCheckError
from faresight.functions.logic import holds
from faresight.operators import trees
from faresight.operators.quantiles import materialized_quantile
from faresight.operators.ranking import oversampled_size
from faresight.operators.schemas import require_columns, require_features
from faresight.settings import MODEL_FEATURES, ModelSettings
from faresight.sources.small import collect_small

cloudpickle.register_pickle_by_value(trees)

NODE_SCHEMA = pa.schema(
    {
        "tree_no": pa.int32(),
        "node_no": pa.int32(),
        "left_no": pa.int32(),
        "right_no": pa.int32(),
        "feature": pa.string(),
        "threshold": pa.float64(),
        "n_rows": pa.int32(),
        "node_depth": pa.int32(),
    }
)


def grow_forest(
    train: DataFrame, settings: ModelSettings = ModelSettings(), key: str = "trip_id"
) -> DataFrame:
    """Fit a forest on ``train`` and return its node table, which is empty for fewer than two rows.

    Sampling uses hashes of the seed and the unique ``key``, so the forest does not depend on row
    order or partitioning.
    """
    return fit_forests(train, [settings.features], settings, key).drop("forest_no")


def fit_forests(
    train: DataFrame,
    feature_sets: Sequence[Sequence[str]],
    settings: ModelSettings = ModelSettings(),
    key: str = "trip_id",
) -> DataFrame:
    """Fit one forest per feature set, keyed by ``forest_no``, validating and sampling only once."""
    features = tuple(dict.fromkeys(name for names in feature_sets for name in names))
    n_rows = require_features(train, features, "the training data")
    seed = settings.seed
    sample_size = settings.sample_size
    schema = NODE_SCHEMA.insert(0, pa.field("forest_no", pa.int32()))
    if n_rows < 2:
        return train.sparkSession.createDataFrame(schema.empty_table())

    def build_tree(bucket: pa.Table, forest_no: int) -> pa.Table:
        tree_no = bucket["tree_no"][0].as_py()
        subset = feature_sets[forest_no]
        sampled = bucket.sort_by([(name, "ascending") for name in ("draw", *subset)])[
            :sample_size
        ]
        feature_matrix = np.column_stack([sampled[name].to_numpy() for name in subset])
        nodes = trees.fit_tree(
            feature_matrix, np.random.default_rng([seed % 2**64, tree_no])
        )
        node_no, left, right, feature_indices, *rest = zip(*nodes)
        names = [subset[index] if index >= 0 else "" for index in feature_indices]
        id_columns = [forest_no] * len(nodes), [tree_no] * len(nodes)
        columns = [*id_columns, node_no, left, right, names, *rest]
        return pa.table([list(column) for column in columns], schema=schema)

    def build_trees(bucket: pa.Table) -> pa.Table:
        return pa.concat_tables(build_tree(bucket, i) for i in range(len(feature_sets)))

    n_tasks = min(settings.trees, train.sparkSession.sparkContext.defaultParallelism)
    samples = _sample_rows_per_tree(
        train, n_rows, replace(settings, features=features), key
    )
    by_tree = samples.repartition(n_tasks, "tree_no").groupBy("tree_no")
    return by_tree.applyInArrow(build_trees, from_arrow_schema(schema))


def _sample_rows_per_tree(
    train: DataFrame, n_rows: int, settings: ModelSettings, key: str
) -> DataFrame:
    """Assign each tree a random bucket of rows, a small multiple of its sample size.

    Each sampling round hashes all rows into as many buckets as they can fill, and only buckets
    assigned to a tree are shuffled. Multiple rounds are used if there are fewer buckets than trees.
    """
    n_buckets = max(1, n_rows // oversampled_size(settings.sample_size))
    n_rounds = math.ceil(settings.trees / n_buckets)
    # With a single round, Spark can push the filter on the key below the feature computation.
    round_no = explode(sequence(lit(0), lit(n_rounds - 1))) if n_rounds > 1 else lit(0)
    replicated = train.withColumn("deal", round_no)
    bucket = pmod(xxhash64(lit(settings.seed), "deal", key), lit(n_buckets))
    assigned = replicated.withColumn("tree_no", col("deal") * n_buckets + bucket)
    return assigned.filter(col("tree_no") < settings.trees).select(
        "tree_no",
        xxhash64(key, "tree_no", lit(settings.seed)).alias("draw"),
        *(col(name).cast("double") for name in settings.features),
    )


class Forest:
    """An isolation forest that scores and explains rows from a size-checked, broadcast node table.

    An empty forest returns no rows when scoring.
    """

    def __init__(
        self,
        nodes: DataFrame,
        features: Sequence[str] = MODEL_FEATURES,
        max_nodes: int = ModelSettings.max_nodes,
    ):
        self.features = tuple(features)
        table = collect_small(nodes.select(*NODE_SCHEMA.names), max_nodes, "the forest")
        self.is_empty = table.num_rows == 0
        self.base_path_length = self._usual_path_length = 1.0
        self._leaves = None
        if not self.is_empty:
            arrays = self._to_arrays(table)
            leaves = trees.leaf_boxes(arrays, len(self.features))
            root_sizes = arrays["n_rows"][arrays["node_no"] == 0]
            leaf_weights = leaves["share"].prod(axis=1)
            self.base_path_length = float(
                (leaves["length"] * leaf_weights).sum() / len(root_sizes)
            )
            self._usual_path_length = float(trees.expected_depth(root_sizes.max()))
            self._leaves = nodes.sparkSession.sparkContext.broadcast(leaves)

    def _to_arrays(self, table: pa.Table) -> dict[str, np.ndarray]:
        ordered = table.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
        arrays = {name: ordered[name].to_numpy() for name in ordered.column_names}
        indices = {
            name: index for index, name in enumerate(("", *self.features), start=-1)
        }
        if unknown := set(arrays["feature"]) - indices.keys():
            raise DataCheckError(
                f"the forest splits on unknown features: {sorted(unknown)}"
            )
        return arrays | {
            "feature": np.array([indices[name] for name in arrays["feature"]])
        }

    def score(self, df: DataFrame, explain: bool = False) -> DataFrame:
        """Add ``mean_path_length`` and ``iso_forest_score`` to a batch or streaming DataFrame.

        The score is in (0, 1] and is higher for rows isolated in fewer splits. Rows with a null
        or NaN feature get a null score.

        ``explain`` adds a ``shap_`` column per feature with the reduction in path length due to
        that feature, so positive means more anomalous. ``base_path_length`` minus the sum of a
        row's contributions equals its mean path length.
        """
        require_columns(df, self.features, "the input of the forest")
        if self.is_empty:
            df = df.filter("false")
        results = {"mean_path_length": self._path_length_function()(*self._values())}
        if explain:
            df = _repartition_evenly(df)
            results["contributions"] = self._contribution_function()(*self._values())
        score = F.pow(2.0, -col("mean_path_length") / self._usual_path_length)
        return df.withColumns(results).select(
            *df.columns,
            "mean_path_length",
            score.alias("iso_forest_score"),
            *(["contributions.*"] if explain else []),
        )

    def explain(self, scored: DataFrame) -> DataFrame:
        """Add the ``shap_`` columns described in :meth:`score` to already scored rows."""
        contributions = self._contribution_function()(*self._values())
        return scored.withColumn("shap", contributions).select(
            *scored.columns, "shap.*"
        )

    @property
    def contribution_columns(self) -> list[str]:
        return [f"shap_{name}" for name in self.features]

    def _values(self) -> list[Column]:
        return [expr(f"double({name})") for name in self.features]

    # Both UDFs are deterministic, but are marked nondeterministic to stop Spark from
    # re-evaluating them for each filter on their output.

    def _path_length_function(self) -> Callable[..., Column]:
        leaves = self._leaves

        @arrow_udf("double")
        def mean_path_length(
            batches: Iterator[Tuple[pa.Array, ...]],
        ) -> Iterator[pa.Array]:
            path_lengths = None
            for columns in batches:
                path_lengths = path_lengths or trees.PathLengths(leaves.value)
                values = np.stack(columns)
                yield pa.array(path_lengths(values), mask=np.isnan(values).any(axis=0))

        return mean_path_length.asNondeterministic()

    def _contribution_function(self) -> Callable[..., Column]:
        leaves = self._leaves
        names = self.contribution_columns

        @arrow_udf(", ".join(f"{name} double" for name in names))
        def contributions(
            batches: Iterator[Tuple[pa.Array, ...]],
        ) -> Iterator[pa.Array]:
            explainer = None
            for columns in batches:
                explainer = explainer or trees.Contributions(leaves.value)
                values = np.stack(columns)
                shap_values = 0.0 - explainer(values)
                has_missing = np.isnan(values).any(axis=0)
                yield pa.StructArray.from_arrays(
                    shap_values.T, names, mask=pa.array(has_missing)
                )

        return contributions.asNondeterministic()


def _repartition_evenly(df: DataFrame) -> DataFrame:
    """Repartition across all cores: SHAP costs far more than a shuffle, and a period has few files."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores if df.isStreaming else max(cores, len(df.inputFiles())))


@dataclass(frozen=True)
class AnomalyDetector:
    """A forest and the score threshold above which a trip is flagged; None flags nothing."""

    forest: Forest
    threshold: float | None

    @classmethod
    def calibrate(
        cls, forest: Forest, train: DataFrame, settings: ModelSettings = ModelSettings()
    ) -> AnomalyDetector:
        """Create a detector whose threshold flags the ``contamination`` fraction of ``train``."""
        scored = forest.score(train)
        return cls(
            forest,
            materialized_quantile(scored, "iso_forest_score", settings.alert_level),
        )

    @property
    def is_flagged(self) -> Column:
        return holds(col("iso_forest_score") > lit(self.threshold))

    def flag(self, df: DataFrame, explain: bool = False) -> DataFrame:
        """Add ``iso_forest_score``, ``iso_forest_flag`` and, optionally, feature contributions."""
        return self.forest.score(df, explain).select(
            *df.columns,
            "iso_forest_score",
            self.is_flagged.alias("iso_forest_flag"),
            *(self.forest.contribution_columns if explain else []),
        )
