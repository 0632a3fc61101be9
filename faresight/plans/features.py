"""Jobs that build the feature table and report on the data quality of the raw trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from faresight.operators import baselines, histograms, schemas, trips
from faresight.operators.ranking import sample_by_key
from faresight.plans.stages import write_excluded, write_silver
from faresight.plans.study import Study
from faresight.plans.warehouse import Warehouse
from faresight.settings import MODEL_FEATURES, ROUTE_KEY, STAGE_COLUMNS, TripRules
from faresight.sources.parquet import read_table, table_path
from faresight.sources.scratch import scratch_path
from faresight.streaming.monitors import build_route_baseline_sink
from faresight.streaming.trips import read_trip_stream, finish


def typed_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw trips with columns renamed and cast to the internal schema."""
    return Study(spark, data_dir).trips


def valid_trips(
    spark: SparkSession, data_dir: str, rules: TripRules = TripRules()
) -> DataFrame:
    """Return the valid trips with duration, calendar, speed and fare features."""
    return Study(spark, data_dir, rules).valid


def silver_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: TripRules = TripRules(),
) -> DataFrame:
    """Write the feature table with each valid trip's speed, fare and route baseline deviation."""
    return write_silver(
        Warehouse(spark, output_dir), Study(spark, data_dir).trips, rules
    )


def excluded_trips(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: TripRules = TripRules(),
) -> DataFrame:
    """Write the paid trips excluded for near-zero distance or a reserved zone, with the reason."""
    return write_excluded(
        Warehouse(spark, output_dir), Study(spark, data_dir).trips, rules
    )


def reserved_zone_trips(
    spark: SparkSession, data_dir: str, rules: TripRules = TripRules()
) -> DataFrame:
    """Return all raw trips that start or end in a reserved zone, even if otherwise invalid."""
    return Study(spark, data_dir).trips.filter(
        trips.starts_or_ends_in_zones(rules.reserved_zones)
    )


def route_baseline(
    spark: SparkSession, data_dir: str, rules: TripRules = TripRules()
) -> DataFrame:
    """Return each route's baseline fare per mile, fare and distance totals, and trip count."""
    return baselines.route_baselines(Study(spark, data_dir, rules).valid, rules)


def stream_route_baseline(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: TripRules = TripRules(),
) -> DataFrame:
    """Incrementally update the route baseline table from newly arrived trip files."""
    sink = build_route_baseline_sink(
        spark, output_dir or scratch_path(spark, "baselines"), rules
    )
    finish(sink.start(read_trip_stream(spark, table_path(data_dir, "trips"), rules)))
    return sink.table.read()


def mean_of_ratios_contrast(
    spark: SparkSession, data_dir: str, rules: TripRules = TripRules()
) -> DataFrame:
    """Compare fare-per-mile estimators by route: mean of ratios, median and ratio of sums."""
    return baselines.compare_estimators(Study(spark, data_dir, rules).valid)


def train_only_deviation(
    spark: SparkSession, data_dir: str, rules: TripRules = TripRules()
) -> DataFrame:
    """Return each trip's deviation from both the training-only and full-window route baselines."""
    ctx = Study(spark, data_dir, rules)
    ctx.prepare("silver", "split")
    train_routes = baselines.route_lookup(
        baselines.route_baselines(ctx.split.train(ctx.valid))
    )
    window_deviation = col("fare_per_mile_deviation_imputed").alias(
        "window_deviation_imputed"
    )
    labelled_df = ctx.split.label(ctx.silver)
    fares_df = labelled_df.select(
        "trip_id", "is_train", *ROUTE_KEY, "fare_per_mile", window_deviation
    )
    return baselines.with_route_features(fares_df, train_routes, rules).select(
        "trip_id",
        "is_train",
        "route_trip_count",
        "route_avg_fare_per_mile",
        "has_reliable_route_baseline",
        "fare_per_mile_deviation_imputed",
        "window_deviation_imputed",
    )


def row_accounting(
    spark: SparkSession, data_dir: str, rules: TripRules = TripRules()
) -> DataFrame:
    """Reconcile raw trip counts by outcome (retained, excluded or dropped) and reason."""
    return trips.count_rows_by_outcome(Study(spark, data_dir).trips, rules)


def low_volume_share(
    spark: SparkSession, data_dir: str, rules: TripRules = TripRules()
) -> DataFrame:
    """Return the share of feature rows on routes with too few trips for a reliable baseline."""
    return baselines.thin_route_share(Study(spark, data_dir, rules).silver, rules)


def reason_counts(
    spark: SparkSession, data_dir: str, rules: TripRules = TripRules()
) -> DataFrame:
    """Return the count and share of excluded trips by reason."""
    return trips.count_reasons(Study(spark, data_dir, rules).excluded)


def top_excluded(
    spark: SparkSession, data_dir: str, limit: int = 15, rules: TripRules = TripRules()
) -> DataFrame:
    """Return the excluded trips with the highest fares."""
    return trips.costliest(Study(spark, data_dir, rules).excluded, limit)


def stage_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the raw and feature table schemas and check for the columns the models require."""
    raw_df = read_table(spark, data_dir, "trips")
    empty_trips_df = trips.get_valid_trips(trips.cast_trips(raw_df.filter(lit(False))))
    empty_routes = baselines.route_lookup(baselines.route_baselines(empty_trips_df))
    tables = {
        "trips": raw_df,
        "silver": baselines.build_silver_table(empty_trips_df, empty_routes),
    }
    return schemas.describe_columns(tables, STAGE_COLUMNS)


def null_guard(
    spark: SparkSession, data_dir: str, rules: TripRules = TripRules()
) -> DataFrame:
    """Count missing values per feature table column and flag columns that block the model."""
    silver_df = Study(spark, data_dir, rules).silver
    return schemas.count_missing(silver_df.drop("trip_id"), MODEL_FEATURES)


def trimmed_histogram(
    spark: SparkSession, data_dir: str, rules: TripRules = TripRules()
) -> DataFrame:
    """Return a 40-bin histogram of fare per mile, excluding the top 1%."""
    return histograms.normal_pricing(Study(spark, data_dir, rules).valid)


def seeded_sample(
    spark: SparkSession,
    data_dir: str,
    size: int = 20_000,
    seed: int = 1,
    rules: TripRules = TripRules(),
) -> DataFrame:
    """Return a reproducible uniform sample of the valid trips, for plotting."""
    columns = ("trip_id", "pickup_time", "hour_of_day", *ROUTE_KEY, "fare_per_mile")
    return sample_by_key(
        Study(spark, data_dir, rules).valid.select(*columns), "trip_id", size, seed
    )
