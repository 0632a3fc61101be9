"""Reports explaining why trips were flagged, built from anomaly scores and ``shap_`` columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    format_string,
    lit,
    posexplode,
    sort_array,
    struct,
    translate,
)

from faresight.operators.ranking import top_ranked
from faresight.settings import MODEL_FEATURES, ROUTE_KEY


def top_anomalies(
    scored: DataFrame, limit: int, rank_column: str = "rank_no"
) -> DataFrame:
    """Return the highest-scoring trips, ranked from 1, breaking ties by ascending ``trip_id``."""
    return top_ranked(scored, "iso_forest_score", limit, rank_column)


def ranked_contributions(
    explained: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Return one row per trip and feature, ranked by absolute ``contribution`` within the trip."""
    values = {name: col(f"shap_{name}") for name in features}
    return _rank_by_magnitude(explained, values, "contribution", "feature_rank")


def reasons(
    explained: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Return each trip's ranked contributions with a label and direction for a bar chart."""
    return ranked_contributions(explained, features).select(
        "trip_id",
        "feature",
        translate("feature", "_", " ").alias("feature_label"),
        "contribution",
        "feature_rank",
        (col("contribution") > 0).alias("pushes_unusual"),
    )


def mean_importance(
    explained: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Rank features by mean absolute contribution. Empty input yields no rows."""
    means = explained.agg(
        count("*").alias("flagged_rows"),
        *(avg(F.abs(f"shap_{name}")).alias(name) for name in features),
    ).filter(col("flagged_rows") > 0)
    values = {name: col(name) for name in features}
    ranked = _rank_by_magnitude(means, values, "mean_abs_contribution", "rank_no")
    return ranked.select("feature", "flagged_rows", "mean_abs_contribution", "rank_no")


def _rank_by_magnitude(
    df: DataFrame, values: Mapping[str, Column], value_column: str, rank_column: str
) -> DataFrame:
    """Sort each row's values by descending magnitude and explode them, without a shuffle."""
    entries = [
        struct(
            (-F.abs(value)).alias("size"),
            lit(index).alias("place"),
            lit(name).alias("feature"),
            value.alias(value_column),
        )
        for index, (name, value) in enumerate(values.items())
    ]
    exploded = df.select(
        "*", posexplode(sort_array(array(*entries))).alias("at", "entry")
    )
    rank = (col("at") + 1).alias(rank_column)
    return exploded.select(*df.columns, "entry.feature", f"entry.{value_column}", rank)


def select_cases(
    flagged: DataFrame, n_reliable: int = 5, n_unreliable: int = 1
) -> DataFrame:
    """Select the top anomalies with and without a reliable route baseline, ranked separately."""
    is_reliable = col("has_reliable_route_baseline")
    return top_anomalies(
        flagged.filter(is_reliable), n_reliable, "case_no"
    ).unionByName(top_anomalies(flagged.filter(~is_reliable), n_unreliable, "case_no"))


def describe_cases(
    cases: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Return one row per case and feature, with its contribution and the trip's attributes."""
    return ranked_contributions(cases, features).select(
        "trip_id",
        "feature",
        "has_reliable_route_baseline",
        "case_no",
        *ROUTE_KEY,
        "route_trip_count",
        "iso_forest_score",
        "trip_distance",
        "duration_minutes",
        "fare_amount",
        "speed_mph",
        "fare_per_mile",
        "fare_total_gap",
        "fare_per_mile_deviation_imputed",
        "contribution",
        "feature_rank",
    )


def study_cases(
    flagged: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Select and describe cases from flagged trips that already have ``shap_`` columns."""
    return describe_cases(select_cases(flagged), features)


def pick_list(flagged: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top anomalies with a reliable route baseline, each with a dropdown label."""
    top_trips = top_anomalies(flagged.filter("has_reliable_route_baseline"), limit)
    label = format_string(
        "#%d  Route %d→%d  (score %.3f)", "rank_no", *ROUTE_KEY, "iso_forest_score"
    )
    return top_trips.select(
        "trip_id",
        "rank_no",
        label.alias("pick_label"),
        "iso_forest_score",
        "trip_distance",
        "duration_minutes",
        "speed_mph",
        "fare_per_mile",
    )
