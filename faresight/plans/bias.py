"""Jobs that check for trip segments that are flagged disproportionately often."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from faresight.functions.logic import holds
from faresight.operators import bias
from faresight.operators.forest import Forest, fit_forests
from faresight.operators.quantiles import materialized_quantiles
from faresight.plans.study import Study
from faresight.settings import ModelSettings, TripRules
from faresight.sources.scratch import checkpoint, materialize


def lift_unreliable_route(
    spark: SparkSession, data_dir: str, rules: TripRules = TripRules()
) -> DataFrame:
    """Compute the lift of low-volume routes among forest flags, with the z-score as a control."""
    return bias.thin_route_lifts(Study(spark, data_dir, rules).scored_twice)


def lift_reserved_zones(
    spark: SparkSession, data_dir: str, rules: TripRules = TripRules()
) -> DataFrame:
    """Compute the lift of reserved zones among flagged trips when they are not excluded."""
    ctx = Study(spark, data_dir, replace(rules, reserved_zones=()))
    return bias.reserved_zone_lifts(ctx.scored, rules)


def flagged_medians(
    spark: SparkSession, data_dir: str, rules: TripRules = TripRules()
) -> DataFrame:
    """Aggregate flagged trips by route reliability: count and median speed, price and z-score."""
    ctx = Study(spark, data_dir, rules)
    ctx.prepare("silver", "split", "forest")
    ctx.prepare("detector", "zscore")
    flagged = ctx.flagged.withColumn("baseline_zscore", ctx.zscore)
    median_inputs = flagged.select("has_reliable_route_baseline", *bias.MEDIAN_COLUMNS)
    return bias.medians_by_reliability(materialize(median_inputs))


def over_representation(
    spark: SparkSession, data_dir: str, rules: TripRules = TripRules()
) -> DataFrame:
    """Compute the lift of each zone, vendor and hour among flagged trips."""
    return bias.segment_lifts(Study(spark, data_dir, rules).scored)


def reliability_flag_ablation(
    spark: SparkSession,
    data_dir: str,
    model: ModelSettings = ModelSettings(),
    rules: TripRules = TripRules(),
) -> DataFrame:
    """Compare low-volume route lift for forests fitted with and without the reliability feature."""
    ctx = Study(spark, data_dir, rules, model)
    reliable_col = "has_reliable_route_baseline"
    variants = {
        "without_flag": model.features,
        "with_flag": (*model.features, reliable_col),
    }
    nodes = checkpoint(fit_forests(ctx.train, list(variants.values()), model))
    forests = {
        name: Forest(
            nodes.filter(col("forest_no") == forest_no), features, model.max_nodes
        )
        for forest_no, (name, features) in enumerate(variants.items())
    }

    def with_scores(df: DataFrame) -> DataFrame:
        for name, forest in forests.items():
            df = forest.score(df).select(
                *df.columns, col("iso_forest_score").alias(name)
            )
        return df

    thresholds = materialized_quantiles(
        with_scores(ctx.train), list(variants), model.alert_level
    )
    checks = {
        name: (~col(reliable_col), holds(col(name) > lit(threshold)))
        for name, threshold in zip(variants, thresholds)
    }
    columns = ("variant", "n_rows", "base_rate", "flagged_rows", "flagged_rate", "lift")
    return bias.compute_lifts(with_scores(ctx.validation), "variant", checks).select(
        *columns
    )
