"""Backtest drift-triggered retraining by replaying new data in date order."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from faresight.operators.drift import ReferenceProfile
from faresight.operators.trips import with_pickup_date
from faresight.sources.scratch import materialized
from faresight.sources.small import collect_small, create_local_dataframe

# Number of days evaluated per job; days that follow a retraining are re-evaluated.
_LOOKAHEAD_DAYS = 7

_SCHEDULE_SCHEMA = """
    pickup_date date, n_rows bigint, reference_date date, reference_rows bigint,
    max_psi double, retrain boolean
"""


def schedule_retraining(
    initial_profile: ReferenceProfile,
    new_trips_df: DataFrame,
    window_days: int = 3,
    max_days: int = 4_000,
) -> DataFrame:
    """Return each pickup date's maximum PSI against the reference profile active on that date.

    Significant drift triggers retraining, and the trips in the ``window_days`` ending on that date
    become the reference for later dates. Each decision depends on the previous one, so they are
    made sequentially from small aggregates that Spark computes over the relevant days.
    Raises if there are more than ``max_days`` dates.
    """
    features_df = with_pickup_date(new_trips_df).select(
        "pickup_date", *initial_profile.settings.features
    )
    # Sort files by date so that each step can skip data outside its date range.
    with materialized(features_df.sortWithinPartitions("pickup_date")) as sorted_df:
        schedule_rows = (
            list(
                _generate_schedule_rows(
                    initial_profile, sorted_df, window_days, max_days
                )
            )
            if initial_profile.n_rows
            else []
        )
    return create_local_dataframe(
        new_trips_df.sparkSession, schedule_rows, _SCHEDULE_SCHEMA
    )


def _generate_schedule_rows(
    profile: ReferenceProfile, features_df: DataFrame, window_days: int, max_days: int
) -> Iterator[tuple]:
    dates = collect_small(
        features_df.select("pickup_date").distinct(), max_days, "the list of new days"
    )
    days = sorted(dates["pickup_date"].to_pylist())
    reference_date, drift_by_day = None, {}
    for day in days:
        if day not in drift_by_day:
            drift_by_day = _collect_daily_max_psi(
                profile,
                _filter_date_range(
                    features_df, day, day + timedelta(_LOOKAHEAD_DAYS - 1)
                ),
            )
        n_rows, max_psi = drift_by_day[day]
        should_retrain = max_psi >= profile.settings.retrain_from
        yield day, n_rows, reference_date, profile.n_rows, max_psi, should_retrain
        if should_retrain and day < days[-1]:
            window_df = _filter_date_range(
                features_df, day - timedelta(window_days - 1), day
            )
            profile = ReferenceProfile.learn(window_df, profile.settings)
            reference_date = day
            drift_by_day = {}


def _filter_date_range(df: DataFrame, start_date: date, end_date: date) -> DataFrame:
    return df.filter(col("pickup_date").between(start_date, end_date))


def _collect_daily_max_psi(
    profile: ReferenceProfile, df: DataFrame
) -> dict[date, tuple[int, float]]:
    max_psi_df = (
        profile.compare(df, by=["pickup_date"])
        .groupBy("pickup_date")
        .max("n_rows", "psi")
    )
    return {day: (n_rows, max_psi) for day, n_rows, max_psi in max_psi_df.collect()}
