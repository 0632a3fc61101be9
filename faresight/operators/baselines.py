"""Compute fare-per-mile baselines for groups of trips and each trip's deviation from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    try_divide,
    when,
)

from faresight.functions.numeric import exact_sum, round_half_away
from faresight.operators.lookup import GroupLookup
from faresight.operators.medians import group_medians
from faresight.settings import ROUTE_KEY, TripRules

SILVER_COLUMNS = (
    "trip_id",
    "vendor_id",
    "pickup_time",
    "duration_minutes",
    "trip_distance",
    "fare_amount",
    "total_amount",
    "tip_amount",
    "tolls_amount",
    "congestion_surcharge",
    "passenger_count",
    "hour_of_day",
    "day_of_week",
    "pulocationid",
    "dolocationid",
    "speed_mph",
    "fare_total_gap",
    "route_trip_count",
    "fare_per_mile",
    "route_avg_fare_per_mile",
    "fare_per_mile_deviation",
    "has_reliable_route_baseline",
    "fare_per_mile_deviation_imputed",
)

# Silver columns that depend on other trips on the same route.
ROUTE_FEATURES = (
    "route_trip_count",
    "route_avg_fare_per_mile",
    "fare_per_mile_deviation",
    "has_reliable_route_baseline",
    "fare_per_mile_deviation_imputed",
)


def fare_baselines(trips: DataFrame, keys: Sequence[str], prefix: str) -> DataFrame:
    """Aggregate trip count, totals and fare per mile by group, for batch or streaming input.

    Fare per mile is a ratio of sums because a mean of per-trip ratios would be dominated by a
    few very short trips.
    """
    return _aggregate_baselines(trips, keys, prefix, count("*"))


def _aggregate_baselines(
    df: DataFrame, keys: Sequence[str], prefix: str, n_trips: Column
) -> DataFrame:
    totals = df.groupBy(*keys).agg(
        n_trips.alias(f"{prefix}_trip_count"),
        exact_sum("fare_amount").alias("fare_sum"),
        exact_sum("trip_distance").alias("distance_sum"),
    )
    ratio = round_half_away("try_divide(fare_sum, distance_sum)")
    return totals.withColumn(f"{prefix}_avg_fare_per_mile", ratio)


def route_baselines(
    valid_trips: DataFrame, rules: TripRules = TripRules()
) -> DataFrame:
    """Compute each route's baseline and flag whether it has enough trips to be reliable."""
    return _with_reliability(fare_baselines(valid_trips, ROUTE_KEY, "route"), rules)


def update_route_baselines(
    baselines: DataFrame,
    added: DataFrame,
    removed: DataFrame,
    rules: TripRules = TripRules(),
) -> DataFrame:
    """Incrementally update :func:`route_baselines`, reading only the added and removed trips."""

    def to_deltas(trips: DataFrame, sign: int) -> DataFrame:
        amounts = (
            (col(name) * sign).alias(name) for name in ("fare_amount", "trip_distance")
        )
        return trips.select(*ROUTE_KEY, lit(sign).alias("n_trips"), *amounts)

    current_totals = baselines.select(
        *ROUTE_KEY, "route_trip_count", "fare_sum", "distance_sum"
    )
    combined = to_deltas(added, 1).union(to_deltas(removed, -1)).union(current_totals)
    updated = _aggregate_baselines(
        combined, ROUTE_KEY, "route", F.sum("n_trips")
    ).filter("route_trip_count > 0")
    return _with_reliability(updated, rules)


def _with_reliability(df: DataFrame, rules: TripRules) -> DataFrame:
    is_reliable = col("route_trip_count") >= rules.min_route_trips
    return df.withColumn("has_reliable_route_baseline", is_reliable)


def route_lookup(baselines: DataFrame) -> GroupLookup:
    """Snapshot route baselines as a reusable lookup for joining to trips."""
    lookup_df = baselines.select(
        *ROUTE_KEY, "route_trip_count", "route_avg_fare_per_mile"
    )
    return GroupLookup(lookup_df, ROUTE_KEY, "route_trip_count")


def with_route_features(
    valid_trips: DataFrame, routes: GroupLookup, rules: TripRules = TripRules()
) -> DataFrame:
    """Add the ``ROUTE_FEATURES`` columns to valid trips. Unknown routes get a trip count of 0."""
    trip_count = coalesce("route_trip_count", lit(0))
    enriched = routes.attach(valid_trips).withColumn("route_trip_count", trip_count)
    return with_route_deviation(_with_reliability(enriched, rules), rules)


def with_route_deviation(trips: DataFrame, rules: TripRules = TripRules()) -> DataFrame:
    """Add the fare-per-mile deviation to trips already joined with their route baseline.

    On a low-volume route, a trip would mostly be compared with itself, so the deviation is null
    and is imputed as a neutral 0 for the model.
    """
    deviation = _deviation("route", rules.min_route_trips)
    deviation_df = trips.withColumn("fare_per_mile_deviation", deviation)
    imputed = coalesce("fare_per_mile_deviation", lit(0.0))
    return deviation_df.withColumn("fare_per_mile_deviation_imputed", imputed)


def build_silver_table(
    valid_trips: DataFrame, routes: GroupLookup, rules: TripRules = TripRules()
) -> DataFrame:
    """Build the feature table with one row of ``SILVER_COLUMNS`` per valid trip."""
    return with_route_features(valid_trips, routes, rules).select(*SILVER_COLUMNS)


def with_group_deviation(
    trips: DataFrame, keys: Sequence[str], min_trips: int
) -> DataFrame:
    """Add each trip's group baseline and its deviation from it, grouping by ``keys``."""
    baselines = fare_baselines(trips, keys, "group").drop("fare_sum", "distance_sum")
    lookup = GroupLookup(baselines, keys, "group_trip_count")
    deviation = _deviation("group", min_trips)
    return lookup.attach(trips).withColumn("fare_per_mile_deviation", deviation)


def _deviation(prefix: str, min_trips: int) -> Column:
    deviation = round_half_away(f"fare_per_mile - {prefix}_avg_fare_per_mile")
    return when(col(f"{prefix}_trip_count") >= min_trips, deviation)


def thin_route_share(silver: DataFrame, rules: TripRules = TripRules()) -> DataFrame:
    """Return a single-row summary of the routes and trips without a reliable baseline.

    Null deviations are counted independently; in a consistent table they match the low-volume rows.
    """
    n_null = count_if(isnull("fare_per_mile_deviation")).alias("n_null")
    routes = silver.groupBy(*ROUTE_KEY).agg(count("*").alias("n_trips"), n_null)
    is_low_volume = col("n_trips") < rules.min_route_trips
    n_rows, low_volume_rows, null_rows = (
        coalesce(F.sum(count_col), lit(0))
        for count_col in ("n_trips", when(is_low_volume, col("n_trips")), "n_null")
    )
    return routes.agg(
        n_rows.alias("n_rows"),
        count_if(is_low_volume).alias("low_volume_routes"),
        low_volume_rows.alias("low_volume_rows"),
        try_divide(low_volume_rows * 100.0, n_rows).alias("low_volume_pct"),
        null_rows.alias("null_deviation_rows"),
    )


def compare_estimators(valid_trips: DataFrame) -> DataFrame:
    """Compare the mean, median and ratio-of-sums estimates of fare per mile for each route."""
    ratio_df = valid_trips.withColumn(
        "ratio", try_divide("fare_amount", "trip_distance")
    )
    estimates = group_medians(
        ratio_df,
        ROUTE_KEY,
        "ratio",
        trips=count("*"),
        mean_of_ratios=avg("ratio"),
        ratio_of_sums=try_divide(F.sum("fare_amount"), F.sum("trip_distance")),
    )
    return estimates.select(
        *ROUTE_KEY,
        "trips",
        "mean_of_ratios",
        col("median").alias("median_ratio"),
        "ratio_of_sums",
        try_divide("mean_of_ratios", "ratio_of_sums").alias("inflation"),
    )
