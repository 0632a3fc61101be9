"""Backfill the pipeline stages for every month covered by a series of data deliveries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, trunc

from faresight.functions.clock import within_days
from faresight.operators.trips import cast_trips
from faresight.plans.stages import TripSource, update_tables
from faresight.plans.warehouse import STAGE_NAMES, Warehouse
from faresight.session import run_concurrently
from faresight.settings import DriftSettings, ModelSettings, TripRules
from faresight.sources.parquet import read_parquet_union, table_path
from faresight.sources.scratch import materialized, scratch_path
from faresight.sources.small import create_local_dataframe

_MONTHLY_SUMMARY_SCHEMA = """
    month_start date, silver_rows bigint, excluded_rows bigint, scored_rows bigint,
    explained_rows bigint, reliable_rows bigint, first_scored timestamp_ntz,
    baseline_flagged bigint, forest_flagged bigint, max_psi double, retrain boolean
"""


def monthly_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    months: Sequence[date] | None = None,
    deliveries: Sequence[str] = ("trips", "trips_next"),
    resume: bool = False,
    trip_rules: TripRules = TripRules(),
    model: ModelSettings = ModelSettings(),
    monitoring: DriftSettings = DriftSettings(),
) -> DataFrame:
    """Run all four stages for each calendar month and return a summary row per month with trips.

    Each month gets its own warehouse ``output_dir/YYYY-MM``, with its own baselines and models.
    ``months`` limits the run to the months containing the given dates. ``deliveries`` are upserted
    in order by ``trip_id``, so later records replace earlier ones. ``resume`` skips completed tables.
    """
    base_dir = output_dir or scratch_path(spark, "history")
    paths = [table_path(data_dir, name) for name in deliveries]
    delivery_dfs = (
        cast_trips(read_parquet_union(spark, [path], key="trip_id")) for path in paths
    )
    merged_df = reduce(_upsert_trips, delivery_dfs).filter(
        within_days("pickup_time", date.min, date.max)
    )
    trips_df = merged_df.withColumn(
        "month", trunc(col("pickup_time").cast("date"), "month")
    )
    target_months = None if months is None else {day.replace(day=1) for day in months}
    if target_months is not None:
        trips_df = trips_df.filter(col("month").isin(*target_months))

    def backfill_month(staged_df: DataFrame, month: date) -> tuple | None:
        warehouse = Warehouse(spark, f"{base_dir}/{month.isoformat()[:7]}")
        source = TripSource(
            paths, lambda: staged_df.filter(col("month") == month).drop("month")
        )
        rules = trip_rules.for_month(month)
        update_tables(warehouse, source, STAGE_NAMES, rules, model, monitoring, resume)
        return _summarize_month(warehouse, month, monitoring)

    # Materialize once, partitioned by month, to avoid a full scan for every month and pass.
    with materialized(trips_df, partition_by=["month"]) as staged_df:
        if target_months is None:
            target_months = {
                month for (month,) in staged_df.select("month").distinct().collect()
            }
        summaries = run_concurrently(
            spark,
            *(
                partial(backfill_month, staged_df, month)
                for month in sorted(target_months)
            ),
        )
    return create_local_dataframe(
        spark, filter(None, summaries), _MONTHLY_SUMMARY_SCHEMA
    )


def _upsert_trips(earlier: DataFrame, later: DataFrame) -> DataFrame:
    return earlier.join(later.select("trip_id"), "trip_id", "left_anti").unionByName(
        later
    )


def _summarize_month(
    warehouse: Warehouse, month: date, monitoring: DriftSettings
) -> tuple | None:
    silver = warehouse["silver"].current()
    excluded = warehouse["excluded"].current()
    n_excluded = excluded.n_rows if excluded else 0
    if silver is None:
        return (
            (month, 0, n_excluded, 0, 0, 0, None, 0, 0, None, False)
            if n_excluded
            else None
        )
    scored = warehouse["scored"].require()
    explained = warehouse["explained"].require()
    row_counts = (silver.n_rows, n_excluded, scored.n_rows, explained.n_rows)
    flag_counts = (count_if(name) for name in ("baseline_flag", "iso_forest_flag"))
    scoring_stats = (
        warehouse.read("scored").agg(F.min("pickup_time"), *flag_counts).first()
    )
    (max_psi,) = warehouse.read("drift").agg(F.max("psi_real")).first()
    should_retrain = max_psi is not None and max_psi >= monitoring.retrain_from
    return (
        month,
        *row_counts,
        silver.n_rows - silver.metrics["thin"],
        *scoring_stats,
        max_psi,
        should_retrain,
    )
