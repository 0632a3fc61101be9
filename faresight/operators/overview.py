"""Summary tables for a month's results."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from faresight.operators.explanations import top_anomalies
from faresight.settings import ROUTE_KEY


def headline_numbers(
    silver: DataFrame, excluded: DataFrame, scored: DataFrame
) -> DataFrame:
    """Return one row with counts of analyzed, excluded and flagged trips and distinct routes."""
    route_counts_df = silver.groupBy(*ROUTE_KEY).count()
    metric_dfs = [
        route_counts_df.selectExpr(
            "sum(count) AS trips_analyzed", "count(*) AS distinct_routes"
        ),
        excluded.agg(count("*").alias("trips_set_aside")),
        scored.agg(count_if("iso_forest_flag").alias("trips_flagged")),
    ]
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    ).fillna(0)
    metric_names = (
        "trips_analyzed",
        "trips_set_aside",
        "trips_flagged",
        "distinct_routes",
    )
    return combined_df.agg(*(F.sum(name).alias(name) for name in metric_names))


def highest_scores(scored: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top trips by isolation forest score, flagged or not, with their z-scores."""
    return top_anomalies(scored, limit).select(
        "trip_id",
        "rank_no",
        *ROUTE_KEY,
        "speed_mph",
        "fare_per_mile",
        "fare_per_mile_deviation_imputed",
        "has_reliable_route_baseline",
        "iso_forest_score",
        "baseline_zscore",
    )


def most_unusual_flagged(scored: DataFrame, limit: int = 15) -> DataFrame:
    """Return the top flagged trips by isolation forest score."""
    return top_anomalies(scored.filter("iso_forest_flag"), limit).select(
        "trip_id",
        "rank_no",
        *ROUTE_KEY,
        "trip_distance",
        "duration_minutes",
        "speed_mph",
        "fare_per_mile",
        "iso_forest_score",
        "has_reliable_route_baseline",
    )
