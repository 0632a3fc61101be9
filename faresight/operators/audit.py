"""Data quality checks for a stored feature table, which may be modified or corrupt."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from faresight.operators.periods import TimeSplit, find_train_only_categories
from faresight.operators.schemas import column_types, count_missing
from faresight.session import run_concurrently
from faresight.settings import ROUTE_KEY, STAGE_COLUMNS, ModelSettings
from faresight.sources.small import create_local_dataframe

_FINDINGS_SCHEMA = (
    "check_name string, subject string, n_rows bigint, n_bad bigint, passed boolean"
)


def audit_silver(
    silver: DataFrame, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Count failing rows per check and subject. All checks run even if some do not pass.

    | check | rows counted |
    |---|---|
    | ``absent_column`` | all rows, if a column required downstream is missing |
    | ``missing_value`` | rows where a required column is null or NaN |
    | ``repeated_key`` | duplicates beyond one row per ``trip_id``; all if the column is missing |
    | ``stale_baseline`` | rows with an incorrect ``route_trip_count``; all if unverifiable |
    | ``unseen_weekday`` | training rows whose weekday is absent from the validation period |
    """
    checks = (
        _count_missing_values,
        _count_duplicate_keys,
        _count_stale_rows,
        partial(_count_train_only_categories, settings=settings),
    )
    n_rows, missing, n_duplicates, n_stale, train_only = run_concurrently(
        silver.sparkSession, silver.count, *(partial(check, silver) for check in checks)
    )
    findings = [
        *(
            ("absent_column", name, 0 if name in missing else n_rows)
            for name in STAGE_COLUMNS
        ),
        *(("missing_value", name, missing.get(name, 0)) for name in STAGE_COLUMNS),
        ("repeated_key", "trip_id", n_duplicates),
        ("stale_baseline", "route_trip_count", n_stale),
        *(("unseen_weekday", str(day), train_only.get(day, 0)) for day in range(1, 8)),
    ]
    rows = (
        (check, subject, n_rows, n_bad, n_bad == 0)
        for check, subject, n_bad in findings
    )
    return create_local_dataframe(silver.sparkSession, rows, _FINDINGS_SCHEMA)


def has_columns(df: DataFrame, *columns: str) -> bool:
    return column_types(df).keys() >= set(columns)


def _count_missing_values(silver: DataFrame) -> dict[str, int]:
    present_columns = [name for name in STAGE_COLUMNS if has_columns(silver, name)]
    if not present_columns:
        return {}
    missing_counts = count_missing(silver.select(*present_columns), ())
    return dict(missing_counts.select("column_name", "n_missing").collect())


def _count_duplicate_keys(silver: DataFrame) -> int:
    n_keys = count_distinct("trip_id") if has_columns(silver, "trip_id") else lit(0)
    return silver.agg(count("*") - n_keys).first()[0]


def _count_stale_rows(silver: DataFrame) -> int:
    if not has_columns(silver, *ROUTE_KEY, "route_trip_count"):
        return silver.count()
    counts = silver.groupBy(*ROUTE_KEY, "route_trip_count").count()
    totals = counts.withColumn(
        "actual", F.sum("count").over(Window.partitionBy(*ROUTE_KEY))
    )
    return (
        totals.filter("NOT route_trip_count <=> actual").agg(F.sum("count")).first()[0]
        or 0
    )


def _count_train_only_categories(
    silver: DataFrame, settings: ModelSettings
) -> dict[int, int]:
    if not has_columns(silver, "pickup_time", "day_of_week"):
        return {}
    labelled = TimeSplit.find(silver, settings.train_share).label(silver)
    train_only = find_train_only_categories(labelled, ["day_of_week"])
    return dict(train_only.select("category_value", "train_rows").collect())
