"""Jobs that measure feature drift between the training and validation periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from faresight.operators import drift, periods
from faresight.operators.drift import ReferenceProfile
from faresight.operators.quantiles import RANK_TOLERANCE
from faresight.plans.stages import current_drift, get_or_create_warehouse, write_drift
from faresight.plans.study import Study
from faresight.settings import (
    CALENDAR_FEATURES,
    CATEGORY_COLUMNS,
    FARE_FEATURES,
    DriftSettings,
    TripRules,
)


def drift_report(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    settings: DriftSettings = DriftSettings(),
    rules: TripRules = TripRules(),
) -> DataFrame:
    """Write each monitored feature's PSI and verdict for actual data and simulated fare increases.

    Reads the silver table in ``warehouse_dir``, or the raw trips if no directory is given.
    """
    warehouse = get_or_create_warehouse(spark, data_dir, warehouse_dir, rules)
    return write_drift(warehouse, settings=settings)


def psi_long(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    rules: TripRules = TripRules(),
) -> DataFrame:
    """Return the silver table's drift report with one row per feature and scenario, for plotting.

    Nothing is written to ``warehouse_dir``.
    """
    warehouse = get_or_create_warehouse(spark, data_dir, warehouse_dir, rules)
    return drift.to_long(current_drift(warehouse))


def decile_edges(
    spark: SparkSession, data_dir: str, rules: TripRules = TripRules()
) -> DataFrame:
    """Return the decile bin edges of each monitored feature's training distribution."""
    return ReferenceProfile.learn(Study(spark, data_dir, rules).train).edge_table(spark)


def psi_bins(
    spark: SparkSession, data_dir: str, rules: TripRules = TripRules()
) -> DataFrame:
    """Return the training share, validation share and PSI term for each feature and bin."""
    ctx = Study(spark, data_dir, rules)
    return ReferenceProfile.learn(ctx.train).compare_bins(ctx.validation)


def psi_scenarios(
    spark: SparkSession,
    data_dir: str,
    settings: DriftSettings = DriftSettings(),
    rules: TripRules = TripRules(),
) -> DataFrame:
    """Return per-feature PSI and the retraining decision for each fare increase scenario."""
    ctx = Study(spark, data_dir, rules)
    profile = ReferenceProfile.learn(ctx.train, settings)
    psi_df = profile.compare(ctx.validation, shifts=(0, *settings.shifts))
    return drift.with_retrain_decision(
        psi_df.select("feature", "shift_pct", "psi", "verdict")
    )


def fare_rise_trips(
    spark: SparkSession, data_dir: str, shift: int = 20, rules: TripRules = TripRules()
) -> DataFrame:
    """Return the validation trips with their fare features increased by ``shift`` percent."""
    return drift.scale_columns(
        Study(spark, data_dir, rules).validation, FARE_FEATURES, shift
    )


def psi_report(
    spark: SparkSession, data_dir: str, rules: TripRules = TripRules()
) -> DataFrame:
    """Return the observed PSI of each monitored feature and the retraining decision."""
    return psi_scenarios(spark, data_dir, DriftSettings(shifts=()), rules).drop(
        "shift_pct"
    )


def approx_psi_report(
    spark: SparkSession, data_dir: str, rules: TripRules = TripRules()
) -> DataFrame:
    """Return the observed PSI of each monitored feature, binned by approximate deciles."""
    ctx = Study(spark, data_dir, rules)
    profile = ReferenceProfile.learn(ctx.train, tolerance=RANK_TOLERANCE)
    return profile.compare(ctx.validation).select(
        "feature",
        lit(profile.n_rows).cast("bigint").alias("train_rows"),
        col("n_rows").alias("validation_rows"),
        profile.quantile_column().alias("deciles"),
        "psi",
        "verdict",
    )


def calendar_psi(
    spark: SparkSession, data_dir: str, rules: TripRules = TripRules()
) -> DataFrame:
    """Return PSI for calendar features, which gives false positives for periods under a week."""
    ctx = Study(spark, data_dir, rules)
    settings = DriftSettings(features=CALENDAR_FEATURES)
    profile = ReferenceProfile.learn(ctx.split.train(ctx.valid), settings)
    psi_df = profile.compare(ctx.split.validation(ctx.valid))
    return psi_df.select("feature", "psi", "verdict", "empty_bins")


def weekday_shares(
    spark: SparkSession, data_dir: str, rules: TripRules = TripRules()
) -> DataFrame:
    """Return the day-of-week distribution of the training and validation periods."""
    ctx = Study(spark, data_dir, rules)
    return periods.category_shares(
        ctx.split.label(ctx.valid), "day_of_week", range(1, 8)
    )


def missing_categories(
    spark: SparkSession, data_dir: str, rules: TripRules = TripRules()
) -> DataFrame:
    """Return the weekdays, hours, vendors and zones present in training but not in validation."""
    ctx = Study(spark, data_dir, rules)
    return periods.find_train_only_categories(
        ctx.split.label(ctx.valid), CATEGORY_COLUMNS
    )
