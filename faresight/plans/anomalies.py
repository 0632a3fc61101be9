"""Jobs that split trips by time, score them and report on flagged anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from faresight.operators import bias, faults, overview, periods, zscore
from faresight.operators.forest import grow_forest
from faresight.operators.histograms import score_spread
from faresight.operators.quantiles import RANK_TOLERANCE
from faresight.plans.stages import get_or_create_warehouse, write_scored
from faresight.plans.study import Study
from faresight.settings import ModelSettings, TripRules
from faresight.sources.scratch import scratch_path
from faresight.sources.small import create_local_dataframe
from faresight.sources.tables import StoredTable


def anomaly_scoring(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    model: ModelSettings = ModelSettings(),
    rules: TripRules = TripRules(),
) -> DataFrame:
    """Fit a forest and a z-score baseline, then write the validation trips scored by both.

    Reads the silver table in ``warehouse_dir``, or the raw trips if no directory is given.
    """
    return write_scored(
        get_or_create_warehouse(spark, data_dir, warehouse_dir, rules), model
    )


def time_split(
    spark: SparkSession, data_dir: str, rules: TripRules = TripRules()
) -> DataFrame:
    """Label valid trips with ``is_train``, which is true for the earliest 83 percent."""
    ctx = Study(spark, data_dir, rules)
    return ctx.split.label(ctx.valid).select("trip_id", "pickup_time", "is_train")


def approx_time_split(
    spark: SparkSession, data_dir: str, rules: TripRules = TripRules()
) -> DataFrame:
    """Compute an approximate split time and exact train and validation counts in one pass."""
    ctx = Study(spark, data_dir, rules)
    split = periods.TimeSplit.find(ctx.valid, ctx.model.train_share, RANK_TOLERANCE)
    row = (
        split.n_train + split.n_validation,
        split.cut,
        split.n_train,
        split.n_validation,
    )
    schema = "n_rows bigint, split_time timestamp_ntz, train_rows bigint, validation_rows bigint"
    return create_local_dataframe(spark, [row], schema)


def period_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return train and validation row counts and time ranges. Fail if the periods overlap."""
    return periods.validate_period_bounds(time_split(spark, data_dir))


def feature_moments(
    spark: SparkSession, data_dir: str, rules: TripRules = TripRules()
) -> DataFrame:
    """Compute the mean and standard deviation of each model feature in the training period."""
    ctx = Study(spark, data_dir, rules)
    return zscore.compute_moments(ctx.train, ctx.model.features)


def zscore_flags(
    spark: SparkSession, data_dir: str, rules: TripRules = TripRules()
) -> DataFrame:
    """Score validation trips by maximum absolute z-score and flag the top 1 percent."""
    ctx = Study(spark, data_dir, rules)
    return _flagged_by_zscore(ctx, ctx.zscore_threshold)


def approx_zscore_flags(
    spark: SparkSession, data_dir: str, rules: TripRules = TripRules()
) -> DataFrame:
    """Flag roughly the top 1 percent of z-scores, using a single-pass approximate threshold."""
    ctx = Study(spark, data_dir, rules)
    level = ctx.model.alert_level
    threshold = zscore.approx_zscore_threshold(ctx.validation, ctx.zscore, level)
    return _flagged_by_zscore(ctx, threshold)


def _flagged_by_zscore(ctx: Study, threshold: float | None) -> DataFrame:
    threshold_col = lit(threshold).cast("double").alias("threshold")
    flagged = zscore.with_zscore_flag(ctx.validation, ctx.zscore, threshold)
    return flagged.select("trip_id", "baseline_zscore", threshold_col, "baseline_flag")


def iforest_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: ModelSettings = ModelSettings(),
    rules: TripRules = TripRules(),
) -> DataFrame:
    """Fit an isolation forest on the training period and write it as a table of nodes."""
    nodes = grow_forest(Study(spark, data_dir, rules, model).train, model)
    table = StoredTable(spark, output_dir or scratch_path(spark, "forest"))
    return table.overwrite(nodes).read(spark)


def iforest_score(
    spark: SparkSession, data_dir: str, rules: TripRules = TripRules()
) -> DataFrame:
    """Score every trip in the feature table with the deployed forest."""
    ctx = Study(spark, data_dir, rules)
    ctx.prepare("silver", "forest")
    scored = ctx.forest.score(ctx.silver)
    return scored.select("trip_id", "mean_path_length", "iso_forest_score")


def iforest_flag(
    spark: SparkSession, data_dir: str, rules: TripRules = TripRules()
) -> DataFrame:
    """Flag validation trips that score above the 99th percentile of training scores."""
    ctx = Study(spark, data_dir, rules)
    threshold_col = lit(ctx.detector.threshold).cast("double").alias("threshold")
    return ctx.scored.select(
        "trip_id", "iso_forest_score", threshold_col, "iso_forest_flag"
    )


def flagged_trips(
    spark: SparkSession, data_dir: str, rules: TripRules = TripRules()
) -> DataFrame:
    """Return the validation trips flagged by the deployed forest, with features and scores."""
    return Study(spark, data_dir, rules).flagged.drop("iso_forest_flag")


def method_agreement(
    spark: SparkSession, data_dir: str, rules: TripRules = TripRules()
) -> DataFrame:
    """Summarize the overlap between trips flagged by the forest and by the z-score baseline."""
    return bias.agreement(Study(spark, data_dir, rules).scored_twice)


def injected_anomaly_check(
    spark: SparkSession,
    data_dir: str,
    factor: float = 7.0,
    rules: TripRules = TripRules(),
) -> DataFrame:
    """Inject known faults into validation trips and report what each method detects and why.

    Baselines, moments and thresholds come from the unmodified trips.
    """
    ctx = Study(spark, data_dir, rules)
    ctx.prepare("silver", "split", "forest")
    ctx.prepare("detector", "zscore_threshold")
    scored = ctx.detector.flag(
        faults.inject_faults(ctx.validation, rules, factor=factor)
    )
    flagged = zscore.with_zscore_flag(scored, ctx.zscore, ctx.zscore_threshold)
    return faults.detection_report(flagged, ctx.forest)


def top_scored(
    spark: SparkSession, data_dir: str, limit: int = 10, rules: TripRules = TripRules()
) -> DataFrame:
    """Return the validation trips with the highest forest scores, including their z-scores."""
    ctx = Study(spark, data_dir, rules)
    ctx.prepare("silver", "split", "forest")
    scored = ctx.forest.score(ctx.validation).withColumn("baseline_zscore", ctx.zscore)
    return overview.highest_scores(scored, limit)


def top_flagged(
    spark: SparkSession, data_dir: str, limit: int = 15, rules: TripRules = TripRules()
) -> DataFrame:
    """Return the highest-scoring flagged trips, with the columns needed for manual review."""
    return overview.most_unusual_flagged(Study(spark, data_dir, rules).scored, limit)


def score_histogram(
    spark: SparkSession, data_dir: str, bins: int = 30, rules: TripRules = TripRules()
) -> DataFrame:
    """Compute a histogram of the anomaly scores of flagged trips."""
    return score_spread(Study(spark, data_dir, rules).flagged, bins)


def overview_kpis(
    spark: SparkSession, data_dir: str, rules: TripRules = TripRules()
) -> DataFrame:
    """Count analyzed, excluded and flagged trips, and distinct routes."""
    ctx = Study(spark, data_dir, rules)
    return overview.headline_numbers(ctx.valid, ctx.excluded, ctx.scored)
