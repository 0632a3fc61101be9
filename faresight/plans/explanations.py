"""Jobs that explain anomaly scores with per-feature SHAP contributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from faresight.operators import explanations
from faresight.plans.stages import get_or_create_warehouse, write_explained, write_model
from faresight.plans.study import Study
from faresight.settings import ModelSettings, TripRules
from faresight.sources.scratch import materialize


def anomaly_explanations(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    model: ModelSettings = ModelSettings(),
    rules: TripRules = TripRules(),
) -> DataFrame:
    """Write each validation trip with the feature contributions to its score.

    Uses the trips and isolation forest that the scoring stage wrote to ``warehouse_dir``.
    If no directory is given, first fits a forest on the raw trips the same way that stage does.
    """
    warehouse = get_or_create_warehouse(spark, data_dir, warehouse_dir, rules)
    if warehouse_dir is None:
        write_model(warehouse, model)
    return write_explained(warehouse, model)


def explain_rows(
    spark: SparkSession, data_dir: str, rules: TripRules = TripRules()
) -> DataFrame:
    """Compute exact SHAP contributions for each validation trip using the deployed forest."""
    ctx = Study(spark, data_dir, rules)
    ctx.prepare("silver", "split", "forest")
    base_col = lit(ctx.forest.base_path_length).alias("base_path_length")
    explained_df = ctx.forest.score(ctx.validation, explain=True)
    return explained_df.select(
        "trip_id", base_col, "mean_path_length", *ctx.forest.contribution_columns
    )


def contribution_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flagged trip's feature contributions, ranked by absolute value."""
    return explanations.reasons(_explained_flags(spark, data_dir))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their mean absolute contribution over all flagged trips."""
    return explanations.mean_importance(_explained_flags(spark, data_dir))


def case_studies(
    spark: SparkSession, data_dir: str, rules: TripRules = TripRules()
) -> DataFrame:
    """Explain the top five flagged trips on reliable routes and the top one on low-volume routes."""
    ctx = Study(spark, data_dir, rules)
    cases_df = explanations.select_cases(materialize(ctx.flagged))
    return explanations.describe_cases(ctx.forest.explain(cases_df))


def explain_picklist(
    spark: SparkSession, data_dir: str, limit: int = 20, rules: TripRules = TripRules()
) -> DataFrame:
    """Return the highest-scoring flagged trips on reliable routes, with display labels."""
    return explanations.pick_list(Study(spark, data_dir, rules).flagged, limit)


def _explained_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain only the flagged trips, since explaining is far more expensive than scoring."""
    ctx = Study(spark, data_dir)
    return ctx.detector.forest.explain(ctx.flagged)
