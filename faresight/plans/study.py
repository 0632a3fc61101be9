"""Pipeline steps from raw trips to anomaly flags, shared by jobs that read the raw tables."""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession

from faresight.operators.baselines import (
    ROUTE_FEATURES,
    route_baselines,
    route_lookup,
    build_silver_table,
)
from faresight.operators.forest import AnomalyDetector, Forest
from faresight.operators.lookup import GroupLookup
from faresight.operators.periods import TimeSplit
from faresight.operators.trips import get_excluded_trips, cast_trips, get_valid_trips
from faresight.operators.zscore import fit_zscore, with_zscore_flag, zscore_threshold
from faresight.plans.stages import load_detector
from faresight.plans.warehouse import Warehouse
from faresight.session import run_concurrently
from faresight.settings import ModelSettings, TripRules
from faresight.sources import layouts
from faresight.sources.parquet import read_table
from faresight.sources.tables import StoredTable, Version


def build_features_with_baselines(
    routes: GroupLookup, raw: DataFrame, rules: TripRules
) -> DataFrame:
    """Build features for raw batch or streaming trips using precomputed route baselines."""
    return build_silver_table(get_valid_trips(cast_trips(raw), rules), routes, rules)


class Study:
    """Tables derived from ``trips`` and ``forest_nodes`` in ``data_dir``.

    Each step is evaluated lazily on first access. Only aggregates are cached; trips are
    rescanned, reading just the columns and days that a step needs.

    If ``warehouse_dir`` is set, its silver table and scoring-stage model replace those two
    inputs. ``model_dir`` selects a different stored model, such as a retrained one.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        rules: TripRules = TripRules(),
        model: ModelSettings = ModelSettings(),
        warehouse_dir: str | None = None,
        model_dir: str | None = None,
    ):
        self.rules = rules
        self.model = model
        self.spark = spark
        self._data_dir = data_dir
        self._warehouse = warehouse_dir and Warehouse(spark, warehouse_dir)
        self._models = self._warehouse and self._warehouse["model"]
        if model_dir:
            self._models = StoredTable(spark, model_dir)

    @cached_property
    def trips(self) -> DataFrame:
        return cast_trips(read_table(self.spark, self._data_dir, "trips"))

    @cached_property
    def valid(self) -> DataFrame:
        """The feature table without the route features, which require a join."""
        if self._warehouse:
            return self._warehouse.read("silver").drop(*ROUTE_FEATURES)
        return get_valid_trips(self.trips, self.rules)

    @property
    def excluded(self) -> DataFrame:
        return get_excluded_trips(self.trips, self.rules)

    @cached_property
    def routes(self) -> GroupLookup:
        return route_lookup(route_baselines(self.valid, self.rules))

    @cached_property
    def silver(self) -> DataFrame:
        return build_silver_table(self.valid, self.routes, self.rules)

    @cached_property
    def split(self) -> TimeSplit:
        return TimeSplit.find(self.valid, self.model.train_share)

    @cached_property
    def train(self) -> DataFrame:
        self.prepare("silver", "split")
        return self.split.train(self.silver)

    @cached_property
    def validation(self) -> DataFrame:
        self.prepare("silver", "split")
        return self.split.validation(self.silver)

    @cached_property
    def nodes(self) -> DataFrame:
        """The node table of the active forest."""
        if self._stored_model:
            return self._stored_model.read(self.spark)
        return read_table(
            self.spark, self._data_dir, "forest_nodes", layouts.FOREST_NODES_SCHEMA
        )

    @cached_property
    def forest(self) -> Forest:
        if self._stored_model:
            return self.detector.forest
        return Forest(self.nodes, self.model.features, self.model.max_nodes)

    @cached_property
    def detector(self) -> AnomalyDetector:
        """The active forest with its stored threshold, or one calibrated on the training period."""
        if self._stored_model:
            return load_detector(self.spark, self._stored_model, self.model)
        self.prepare("silver", "split", "forest")
        return AnomalyDetector.calibrate(self.forest, self.train, self.model)

    @cached_property
    def _stored_model(self) -> Version | None:
        return self._models.require() if self._models else None

    @cached_property
    def scored(self) -> DataFrame:
        """The validation trips with the forest's score and flag."""
        return self.detector.flag(self.validation)

    @property
    def flagged(self) -> DataFrame:
        return self.scored.filter("iso_forest_flag")

    @cached_property
    def zscore(self) -> Column:
        return fit_zscore(self.train, self.model.features)

    @cached_property
    def zscore_threshold(self) -> float | None:
        return zscore_threshold(self.validation, self.zscore, self.model.alert_level)

    @property
    def scored_twice(self) -> DataFrame:
        """The validation trips with scores and flags from the forest and the z-score baseline."""
        self.prepare("silver", "split", "forest")
        self.prepare("detector", "zscore_threshold")
        return with_zscore_flag(self.scored, self.zscore, self.zscore_threshold)

    def new_features(self) -> DataFrame:
        """Build features for ``trips_next`` rows after the window, using the window's baselines."""
        raw = read_table(self.spark, self._data_dir, "trips_next")
        return build_features_with_baselines(self.routes, raw, self.rules.following())

    def prepare(self, *steps: str) -> None:
        """Evaluate independent steps concurrently, skipping those already cached."""
        if pending := [step for step in steps if step not in vars(self)]:
            # Most steps depend on the valid trips, so initialize them once up front.
            _ = self.valid
            run_concurrently(
                self.spark, *(partial(getattr, self, step) for step in pending)
            )
