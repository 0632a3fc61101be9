"""Jobs that process the data delivered after the month a model was trained on."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from faresight.operators.drift import ReferenceProfile
from faresight.operators.merge import TripUpsert
from faresight.operators.retraining import schedule_retraining
from faresight.operators.schemas import compare_schemas
from faresight.operators.trips import cast_trips
from faresight.plans.frozen import load_or_fit_detector, load_or_fit_profile
from faresight.plans.ingest import WireIngestConfig
from faresight.plans.stages import fit_and_store, store_silver, write_silver
from faresight.plans.study import Study, build_features_with_baselines
from faresight.plans.warehouse import Warehouse
from faresight.session import run_concurrently
from faresight.settings import DriftSettings, TripRules
from faresight.sources.parquet import read_parquet_union, read_table, table_path
from faresight.sources.scratch import checkpoint_with_metrics, scratch_path
from faresight.sources.tables import StoredTable
from faresight.streaming.monitors import build_drift_sink
from faresight.streaming.scoring import StreamingAlerts, StreamingScorer
from faresight.streaming.trips import read_trip_stream, finish

log = logging.getLogger(__name__)


def scan_union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both deliveries by name, allowing for reordered, missing and retyped columns."""
    paths = {name: table_path(data_dir, name) for name in ("trips", "trips_next")}
    return read_parquet_union(spark, paths)


def schema_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report columns dropped, added or retyped in the feed and the next delivery."""
    tables = {
        name: read_table(spark, data_dir, name) for name in ("trip_feed", "trips_next")
    }
    return compare_schemas(read_table(spark, data_dir, "trips"), tables)


def new_trip_features(
    spark: SparkSession, data_dir: str, rules: TripRules = TripRules()
) -> DataFrame:
    """Compute features for the new month's trips using the previous month's frozen baselines."""
    return Study(spark, data_dir, rules).new_features()


def silver_late_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: TripRules = TripRules(),
) -> DataFrame:
    """Upsert late-arriving and reissued trips into the silver table and label the changes.

    The table is first built from the raw trips if it does not exist in ``output_dir``. Route
    sums are stored alongside it so that the next merge can update them incrementally.
    """
    warehouse = Warehouse(spark, output_dir)
    sums_table = StoredTable(spark, f"{warehouse.folder}/route_sums")
    silver_version = warehouse["silver"].current()
    sums_version = sums_table.current()
    if silver_version:
        target = silver_version.read(spark)
    else:
        target = write_silver(warehouse, Study(spark, data_dir).trips, rules)
    in_sync = (
        silver_version
        and sums_version
        and sums_version.notes["silver"] == silver_version.name
    )
    updates = cast_trips(read_table(spark, data_dir, "trips_next"))
    upsert = TripUpsert(
        target, updates, rules, sums_version.read(spark) if in_sync else None
    )
    # Preserve the origin so that a resumed run reuses this table instead of rebuilding it.
    new_version = store_silver(
        warehouse,
        upsert.rows,
        silver_version.notes.get("origin", "") if silver_version else "",
    )
    sums_table.overwrite(upsert.baselines, notes={"silver": new_version.name})
    return upsert.with_change_kind(new_version.read(spark))


def drift_triggered_retrain(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: DriftSettings = DriftSettings(),
    rules: TripRules = TripRules(),
) -> DataFrame:
    """Score the new month's trips, retraining the forest on them only if drift is detected.

    Writes the per-feature PSI, the retraining decision and any new forest with its threshold to
    ``output_dir``. The deployed forest is not modified.
    """
    base_dir = output_dir or scratch_path(spark, "retraining")
    ctx = Study(spark, data_dir, rules)
    profile = ReferenceProfile.learn(ctx.train, settings)
    new_trips = ctx.new_features()
    drift_report, metrics = checkpoint_with_metrics(
        profile.compare(new_trips).select("feature", "n_rows", "psi", "verdict"),
        max_psi=F.max("psi"),
        n_rows=F.max("n_rows"),
    )
    should_retrain = (metrics["n_rows"] or 0) >= 2 and metrics[
        "max_psi"
    ] >= settings.retrain_from
    decision = drift_report.withColumn("retrained", lit(should_retrain))
    StoredTable(spark, f"{base_dir}/drift_check").overwrite(decision)
    log.info(
        "largest PSI of the new trips: %s; retraining: %s",
        metrics["max_psi"],
        should_retrain,
    )
    if should_retrain:
        model_table = StoredTable(spark, f"{base_dir}/retrained_model")
        detector = fit_and_store(model_table, new_trips, ctx.model)
    else:
        detector = ctx.detector
    return detector.flag(new_trips).select(
        "trip_id",
        lit(metrics["max_psi"]).cast("double").alias("max_psi"),
        lit(should_retrain).alias("retrained"),
        "iso_forest_score",
        lit(detector.threshold).cast("double").alias("threshold"),
        "iso_forest_flag",
    )


def retrain_schedule(
    spark: SparkSession,
    data_dir: str,
    settings: DriftSettings = DriftSettings(),
    rules: TripRules = TripRules(),
) -> DataFrame:
    """Determine which new days require retraining. Each retraining resets the drift reference."""
    ctx = Study(spark, data_dir, rules)
    return schedule_retraining(
        ReferenceProfile.learn(ctx.train, settings), ctx.new_features()
    )


def stream_score_trips(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: TripRules = TripRules(),
    warehouse_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score newly arrived trip files with frozen baselines, forest and threshold.

    These are frozen on the first run, using the raw trips and the deployed forest, the tables
    in ``warehouse_dir``, or the saved model in ``model_dir``.
    """
    base_dir = output_dir or scratch_path(spark, "scoring")
    next_rules = rules.following()
    ctx = Study(
        spark, data_dir, rules, warehouse_dir=warehouse_dir, model_dir=model_dir
    )
    baselines, detector = load_or_fit_detector(ctx, base_dir)
    job = StreamingScorer(spark, base_dir, detector)
    raw_stream = read_trip_stream(spark, table_path(data_dir, "trips_next"), next_rules)
    finish(job.start(build_features_with_baselines(baselines, raw_stream, next_rules)))
    return job.read()


def stream_drift_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: TripRules = TripRules(),
    warehouse_dir: str | None = None,
    settings: DriftSettings = DriftSettings(),
) -> DataFrame:
    """Update the daily PSI table from newly arrived trip files.

    Baselines, bin edges and reference shares are frozen on the first run, using the raw trips or
    the silver table in ``warehouse_dir``.
    """
    base_dir = output_dir or scratch_path(spark, "drift")
    next_rules = rules.following()
    ctx = Study(spark, data_dir, rules, warehouse_dir=warehouse_dir)
    baselines, profile = load_or_fit_profile(ctx, base_dir, settings)
    job = build_drift_sink(spark, base_dir, profile)
    raw_stream = read_trip_stream(spark, table_path(data_dir, "trips_next"), next_rules)
    finish(job.start(build_features_with_baselines(baselines, raw_stream, next_rules)))
    return job.table.read()


def message_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: TripRules = TripRules(),
    warehouse_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Ingest wire-format messages, score the valid ones and explain those that are flagged.

    The model is frozen on the first run, as in :func:`stream_score_trips`.
    """
    config = WireIngestConfig.from_session(spark, data_dir, output_dir)
    ingest_job = config.job(spark)
    alerts_dir = config.alerts
    ctx = Study(
        spark, data_dir, rules, warehouse_dir=warehouse_dir, model_dir=model_dir
    )
    _, model_artifacts = run_concurrently(
        spark,
        lambda: ingest_job.run_to_end(config.messages(spark)),
        lambda: load_or_fit_detector(ctx, alerts_dir),
    )
    alerts_job = StreamingAlerts(spark, alerts_dir, *model_artifacts, rules)
    alerts_job.start(ingest_job.clean_stream()).awaitTermination()
    return alerts_job.read()
