"""The four pipeline stages that turn raw trip files into warehouse tables.

1. features: ``silver`` and ``excluded``
2. scoring: ``model`` and ``scored``
3. explanation: ``explained``
4. drift: ``drift``

Stages share state only through these tables, so each can be rerun independently.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from faresight.errors import ConfigurationError, DataCheckError
from faresight.operators import drift, explanations
from faresight.operators.baselines import (
    route_baselines,
    route_lookup,
    build_silver_table,
)
from faresight.operators.bias import agreement_counts
from faresight.operators.forest import AnomalyDetector, Forest, grow_forest
from faresight.operators.periods import TimeSplit, validate_period_bounds
from faresight.operators.schemas import require_columns, require_features
from faresight.operators.trips import (
    EXCLUSION_REASONS,
    PICKUP_ORDER,
    get_excluded_trips,
    cast_trips,
    get_valid_trips,
)
from faresight.operators.zscore import fit_zscore, with_zscore_flag, zscore_threshold
from faresight.plans.warehouse import STAGE_NAMES, Warehouse
from faresight.session import run_concurrently
from faresight.settings import DriftSettings, ModelSettings, TripRules
from faresight.sources.parquet import read_parquet_union, read_table, table_path
from faresight.sources.scratch import checkpoint
from faresight.sources.tables import StoredTable, Version

log = logging.getLogger(__name__)


class TripSource(NamedTuple):
    """Input paths and a deferred reader that returns typed trips when stage 1 needs them."""

    paths: Sequence[str]
    read: Callable[[], DataFrame]


def sort_by_pickup(trips: DataFrame) -> DataFrame:
    """Sort trips by pickup time to enable file skipping for time range queries."""
    return trips.orderBy(*PICKUP_ORDER)


def write_silver(
    warehouse: Warehouse,
    trips: DataFrame,
    rules: TripRules = TripRules(),
    origin: str = "",
) -> DataFrame:
    """Build, write and return the silver table from typed trips. Skip the write if it is empty."""
    routes = route_lookup(route_baselines(get_valid_trips(trips, rules), rules))
    # Shuffle for the sort before adding features, while the rows are half as wide.
    partitioned = trips.repartitionByRange(*PICKUP_ORDER)
    silver = build_silver_table(get_valid_trips(partitioned, rules), routes, rules)
    if routes.n_rows == 0:
        log.warning(
            "no valid trip from %s to %s; nothing written",
            rules.first_day,
            rules.last_day,
        )
        return silver
    return store_silver(warehouse, sort_by_pickup(silver), origin).read(warehouse.spark)


def store_silver(warehouse: Warehouse, silver: DataFrame, origin: str) -> Version:
    """Write feature rows unchanged. ``origin`` is the input fingerprint checked on resume."""
    low_volume_metric = {"thin": count_if(~col("has_reliable_route_baseline"))}
    stored = warehouse["silver"].overwrite(
        silver, low_volume_metric, {"origin": origin}
    )
    log.info(
        "kept %d trips, %d on low-volume routes", stored.n_rows, stored.metrics["thin"]
    )
    return stored


def write_excluded(
    warehouse: Warehouse,
    trips: DataFrame,
    rules: TripRules = TripRules(),
    origin: str = "",
) -> DataFrame:
    """Write and return the excluded trips.

    An empty result is written only if it replaces the output of a previous run.
    """
    excluded = get_excluded_trips(trips, rules)
    table = warehouse["excluded"]
    if table.current() is None and excluded.isEmpty():
        log.info("no trip is set aside")
        return excluded
    reason = col("reason_excluded")
    reason_counts = {name: count_if(reason == name) for name in EXCLUSION_REASONS}
    stored = table.overwrite(
        sort_by_pickup(excluded), reason_counts, {"origin": origin}
    )
    log.info("set aside %d trips: %s", stored.n_rows, stored.metrics)
    return stored.read(warehouse.spark)


def fit_and_store(
    table: StoredTable, train: DataFrame, settings: ModelSettings, **notes
) -> AnomalyDetector:
    """Train and calibrate a forest, then save it as a new version of ``table``."""
    nodes = checkpoint(grow_forest(train, settings))
    forest = Forest(nodes, settings.features, settings.max_nodes)
    detector = AnomalyDetector.calibrate(forest, train, settings)
    store_detector(table, nodes, detector, **notes)
    return detector


def store_detector(
    table: StoredTable, nodes: DataFrame, detector: AnomalyDetector, **notes
) -> Version:
    """Save a detector's forest nodes, with its features and threshold as metadata."""
    model_metadata = {
        "features": detector.forest.features,
        "threshold": detector.threshold,
    }
    return table.overwrite(nodes, notes=notes | model_metadata)


def load_detector(
    spark: SparkSession, model: Version, settings: ModelSettings = ModelSettings()
) -> AnomalyDetector:
    """Load a detector saved by :func:`store_detector`."""
    forest = Forest(model.read(spark), model.notes["features"], settings.max_nodes)
    return AnomalyDetector(forest, model.notes["threshold"])


def write_model(
    warehouse: Warehouse,
    settings: ModelSettings = ModelSettings(),
    split: TimeSplit | None = None,
) -> AnomalyDetector:
    """Fit a forest on the silver training period and save it with its threshold and split."""
    version = warehouse["silver"].require()
    silver = version.read(warehouse.spark)
    split = split or TimeSplit.find(silver, settings.train_share)
    notes = {"split": split.to_json(), "silver": version.name}
    return fit_and_store(warehouse["model"], split.train(silver), settings, **notes)


def write_scored(
    warehouse: Warehouse, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Train the forest and z-score baseline, then write and return the scored validation trips."""
    spark = warehouse.spark
    version = warehouse["silver"].require()
    silver = version.read(spark)
    require_columns(silver, ["pickup_time", *settings.features], "the silver table")
    check_features = partial(
        require_features, silver, settings.features, "the silver table"
    )
    _, split = run_concurrently(
        spark, check_features, partial(_validated_split, silver, settings)
    )
    train = split.train(silver)
    validation = split.validation(silver)
    fit_forest = partial(write_model, warehouse, settings, split)

    def fit_baseline() -> tuple[Column, float | None]:
        zscore = fit_zscore(train, settings.features)
        quantile = settings.alert_level
        return zscore, zscore_threshold(validation, zscore, quantile)

    detector, baseline = run_concurrently(spark, fit_forest, fit_baseline)
    scored = with_zscore_flag(detector.flag(validation), *baseline)
    origin = _input_fingerprint(
        version.name, warehouse["model"].require().name, settings
    )
    stored = warehouse["scored"].overwrite(
        scored, agreement_counts(), {"origin": origin}
    )
    both_flagged = stored.metrics["both_flagged"]
    agreement = both_flagged / max(both_flagged + stored.metrics["forest_only"], 1)
    log.info(
        "scored %d trips: %s, agreement %.3f", stored.n_rows, stored.metrics, agreement
    )
    return stored.read(spark)


def write_explained(
    warehouse: Warehouse, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Write the validation trips with feature contributions from the scoring stage's forest."""
    spark = warehouse.spark
    version = warehouse["silver"].require()
    model = warehouse["model"].require()
    silver = version.read(spark)
    features = model.notes["features"]
    require_columns(silver, ["pickup_time", *features], "the silver table")
    if model.notes["silver"] != version.name:
        raise DataCheckError(
            "the silver table is newer than the model: run stage 2 again"
        )
    detector = load_detector(spark, model, settings)
    validation = TimeSplit.from_json(model.notes["split"]).validation(silver)
    explained = detector.flag(validation, explain=True)
    origin = _input_fingerprint(version.name, model.name)
    stored = (
        warehouse["explained"]
        .overwrite(explained, notes={"origin": origin})
        .read(spark)
    )
    _log_feature_importance(stored.filter("iso_forest_flag"), features)
    return stored


def _log_feature_importance(flagged: DataFrame, features: Sequence[str]) -> None:
    cases = explanations.study_cases(flagged, features)
    top_contributions, importance = run_concurrently(
        flagged.sparkSession,
        cases.filter(col("feature_rank") == 1).collect,
        explanations.mean_importance(flagged, features).collect,
    )
    for case in top_contributions:
        log.info("case study: %s", case.asDict())
    for row in importance:
        log.info(
            "mean absolute contribution of %s: %.4f",
            row.feature,
            row.mean_abs_contribution,
        )


def write_drift(
    warehouse: Warehouse,
    model_settings: ModelSettings = ModelSettings(),
    settings: DriftSettings = DriftSettings(),
) -> DataFrame:
    """Write and return the validation period's PSI for the actual data and each shift scenario."""
    spark = warehouse.spark
    version = warehouse["silver"].require()
    report = _drift_report(version.read(spark), model_settings, settings)
    needs_retraining = {
        name: count_if(col(f"verdict_{name}") == drift.SIGNIFICANT) > 0
        for name in map(drift.scenario_name, (0, *settings.shifts))
    }
    origin = _input_fingerprint(version.name, model_settings.train_share, settings)
    stored = warehouse["drift"].overwrite(report, needs_retraining, {"origin": origin})
    log.info("retraining is due, by scenario: %s", stored.metrics)
    return stored.read(spark)


def current_drift(
    warehouse: Warehouse,
    model_settings: ModelSettings = ModelSettings(),
    settings: DriftSettings = DriftSettings(),
) -> DataFrame:
    """Return the stored drift report if it is up to date, otherwise compute it from silver."""
    silver = warehouse["silver"].require()
    stored = warehouse["drift"].current()
    if stored and stored.notes["origin"] == _input_fingerprint(
        silver.name, model_settings.train_share, settings
    ):
        return stored.read(warehouse.spark)
    return _drift_report(silver.read(warehouse.spark), model_settings, settings)


def _drift_report(
    silver: DataFrame, model_settings: ModelSettings, settings: DriftSettings
) -> DataFrame:
    require_columns(silver, ["pickup_time", *settings.features], "the silver table")
    split = _validated_split(silver, model_settings)
    shifts = (0, *settings.shifts)
    profile = drift.ReferenceProfile.learn(split.train(silver), settings)
    return drift.to_wide(
        profile.compare(split.validation(silver), shifts=shifts), shifts
    )


def _validated_split(silver: DataFrame, settings: ModelSettings) -> TimeSplit:
    split = TimeSplit.find(silver, settings.train_share)
    for period in validate_period_bounds(split.label(silver)).collect():
        log.info(
            "%(period_name)s: %(n_rows)d trips from %(first_pickup)s to %(last_pickup)s",
            period.asDict(),
        )
    return split


def _input_fingerprint(*inputs: object) -> str:
    """Return a fingerprint of a table's inputs, used to detect stale output."""
    return repr(inputs)


def run_stages(
    warehouse: Warehouse,
    input_paths: Sequence[str] = (),
    stages: Iterable[int] = tuple(STAGE_NAMES),
    rules: TripRules = TripRules(),
    model_settings: ModelSettings = ModelSettings(),
    drift_settings: DriftSettings = DriftSettings(),
    resume: bool = False,
) -> DataFrame:
    """Run the selected stages in order and return a summary of the warehouse tables.

    Only stage 1 reads ``input_paths``; the run stops if it finds no valid trips. With ``resume``,
    a table is skipped if it is complete and was built with the same settings from the same
    paths or table versions.
    """

    def read_trips() -> DataFrame:
        return cast_trips(
            read_parquet_union(warehouse.spark, input_paths, key="trip_id")
        )

    source = TripSource(sorted(map(str, input_paths)), read_trips)
    update_tables(
        warehouse, source, stages, rules, model_settings, drift_settings, resume
    )
    return warehouse.describe()


def update_tables(
    warehouse: Warehouse,
    source: TripSource,
    stages: Iterable[int],
    rules: TripRules,
    model_settings: ModelSettings,
    drift_settings: DriftSettings,
    resume: bool,
) -> None:
    """Run stages like :func:`run_stages`, but on any trip source and without the summary."""
    stages = set(stages)
    if unknown := stages - STAGE_NAMES.keys():
        raise ConfigurationError(f"there is no stage {min(unknown)}")
    needs_rebuild = partial(_needs_rebuild, warehouse, resume)

    def version(table: str) -> str | None:
        stored = warehouse[table].current()
        return stored and stored.name

    if 1 in stages and not _run_feature_stage(warehouse, source, rules, resume):
        return
    if 2 in stages and needs_rebuild(
        "scored",
        _input_fingerprint(version("silver"), version("model"), model_settings),
    ):
        write_scored(warehouse, model_settings)
    if 3 in stages and needs_rebuild(
        "explained", _input_fingerprint(version("silver"), version("model"))
    ):
        write_explained(warehouse, model_settings)
    if 4 in stages and needs_rebuild(
        "drift",
        _input_fingerprint(
            version("silver"), model_settings.train_share, drift_settings
        ),
    ):
        write_drift(warehouse, model_settings, drift_settings)


def _run_feature_stage(
    warehouse: Warehouse, source: TripSource, rules: TripRules, resume: bool
) -> bool:
    """Write both stage 1 tables and return whether the inputs contain any valid trips."""
    trips = source.read()
    origin = _input_fingerprint(source.paths, rules)
    previous_version = warehouse["silver"].current()
    has_trips = True
    if _needs_rebuild(warehouse, resume, "silver", origin):
        write_silver(warehouse, trips, rules, origin)
        has_trips = warehouse["silver"].current() != previous_version
    # If the previous silver version remains current, keep its matching excluded table.
    if (has_trips or not previous_version) and _needs_rebuild(
        warehouse, resume, "excluded", origin
    ):
        write_excluded(warehouse, trips, rules, origin)
    return has_trips


def _needs_rebuild(warehouse: Warehouse, resume: bool, table: str, origin: str) -> bool:
    stored = warehouse[table].current()
    return not (resume and stored and stored.notes.get("origin") == origin)


def get_or_create_warehouse(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, rules: TripRules
) -> Warehouse:
    """Return the warehouse at ``warehouse_dir`` unmodified, for downstream stages to read.

    If ``warehouse_dir`` is None, create a warehouse and build its silver table from the raw trips.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if warehouse_dir is None:
        silver = write_silver(
            warehouse, cast_trips(read_table(spark, data_dir, "trips")), rules
        )
        if warehouse["silver"].current() is None:
            warehouse["silver"].overwrite(silver)
    return warehouse


def run_all_stages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: TripRules = TripRules(),
) -> DataFrame:
    """Run all four stages on the raw trips and return a summary of the five output tables."""
    return run_stages(
        Warehouse(spark, output_dir), [table_path(data_dir, "trips")], rules=rules
    )
