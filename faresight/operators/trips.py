"""Row-level casting, validation and feature derivation for raw trip records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, expr, try_divide

from faresight.functions.clock import (
    day_of_week,
    hour_of_day,
    minutes_between,
    within_days,
)
from faresight.functions.logic import first_match, holds, explode_records
from faresight.functions.numeric import round_half_away, sql_number
from faresight.operators.ranking import top_ranked
from faresight.operators.schemas import require_columns
from faresight.settings import ROUTE_KEY, TripRules

# Internal column name: (source column name, data type).
_TRIP_COLUMNS = {
    "trip_id": ("trip_id", "bigint"),
    "vendor_id": ("vendorid", "int"),
    "pickup_time": ("tpep_pickup_datetime", "timestamp_ntz"),
    "dropoff_time": ("tpep_dropoff_datetime", "timestamp_ntz"),
    "trip_distance": ("trip_distance", "double"),
    "fare_amount": ("fare_amount", "double"),
    "total_amount": ("total_amount", "double"),
    "tip_amount": ("tip_amount", "double"),
    "tolls_amount": ("tolls_amount", "double"),
    "congestion_surcharge": ("congestion_surcharge", "double"),
    "passenger_count": ("passenger_count", "bigint"),
    "pulocationid": ("pulocationid", "int"),
    "dolocationid": ("dolocationid", "int"),
}

# trip_id breaks ties, so a sort can split up the many trips that share a pickup time.
PICKUP_ORDER = ("pickup_time", "trip_id")

EXCLUSION_REASONS = ("near_zero_distance", "reserved_zone_code")

# Destination of each class of raw trip.
_DISPOSITION_BY_REASON = {
    "missing_time": "lost",
    "out_of_window": "lost",
    "bad_amount": "lost",
    "near_zero_distance": "excluded",
    "reserved_zone_code": "excluded",
    "missing_distance_or_zone": "lost",
    "no_duration": "lost",
    "silver": "silver",
}


def cast_trips(df: DataFrame) -> DataFrame:
    """Rename and cast raw columns to the internal schema. Values that fail to cast become null."""
    require_columns(df, [src for src, _ in _TRIP_COLUMNS.values()], "the trip file")
    cols = _TRIP_COLUMNS.items()
    return df.selectExpr(
        *(f"try_cast({src} AS {dtype}) AS {name}" for name, (src, dtype) in cols)
    )


def is_measurable(rules: TripRules) -> Column:
    """Check that a trip is in the window, with positive amounts and duration and enough distance."""
    return _in_window(rules) & _is_paid() & ~_is_near_zero(rules) & (_duration() > 0)


def is_valid(rules: TripRules) -> Column:
    """Check that a trip is measurable and that neither of its zones is null or reserved."""
    return (
        is_measurable(rules)
        & has_route()
        & ~starts_or_ends_in_zones(rules.reserved_zones)
    )


def has_route() -> Column:
    return expr("pulocationid IS NOT NULL AND dolocationid IS NOT NULL")


def starts_or_ends_in_zones(zones: tuple[int, ...]) -> Column:
    """Check whether the pickup or dropoff zone is in ``zones``."""
    ids = ", ".join(map(sql_number, zones))
    return expr(
        f"pulocationid IN ({ids}) OR dolocationid IN ({ids})" if zones else "false"
    )


def fare_per_mile() -> Column:
    return round_half_away("try_divide(fare_amount, trip_distance)")


def speed_mph() -> Column:
    return round_half_away("try_divide(trip_distance, duration_minutes / 60)")


def with_pickup_date(trips: DataFrame) -> DataFrame:
    return trips.withColumn("pickup_date", col("pickup_time").cast("date"))


def get_valid_trips(trips: DataFrame, rules: TripRules = TripRules()) -> DataFrame:
    """Filter typed trips to the valid ones and add row-level features."""
    valid = trips.filter(is_valid(rules))
    return valid.withColumns(
        {"duration_minutes": _duration(), **_calendar_features()}
    ).withColumns(
        {
            "speed_mph": speed_mph(),
            "fare_per_mile": fare_per_mile(),
            "fare_total_gap": round_half_away("total_amount - fare_amount"),
        }
    )


def get_excluded_trips(trips: DataFrame, rules: TripRules = TripRules()) -> DataFrame:
    """Return paid trips that would distort per-mile metrics, each with its ``reason_excluded``.

    These have a near-zero distance or a reserved zone code that is not a real location.
    """
    reasons = _exclusion_reasons(rules)
    is_excluded = _is_near_zero(rules) | starts_or_ends_in_zones(rules.reserved_zones)
    return (
        trips.filter(_has_times() & _in_window(rules) & _is_paid() & is_excluded)
        .drop("tip_amount", "tolls_amount", "congestion_surcharge", "passenger_count")
        .withColumns({**_calendar_features(), "reason_excluded": first_match(reasons)})
    )


def count_reasons(excluded: DataFrame) -> DataFrame:
    """Return the count and share of excluded trips for each reason that occurs."""
    counts = {
        name: count_if(col("reason_excluded") == name) for name in EXCLUSION_REASONS
    }
    reason_stats = explode_records(
        {
            "reason_excluded": name,
            "n_rows": n_rows,
            "row_share": try_divide(n_rows, count("*")),
        }
        for name, n_rows in counts.items()
    )
    return excluded.select(reason_stats).filter(col("n_rows") > 0)


def costliest(excluded: DataFrame, limit: int = 15) -> DataFrame:
    """Return the top ``limit`` excluded trips, ranked by fare."""
    ranked = top_ranked(excluded, "fare_amount", limit)
    detail_cols = ("fare_amount", "trip_distance", *ROUTE_KEY, "reason_excluded")
    return ranked.select("trip_id", "rank_no", *detail_cols)


def count_rows_by_outcome(
    trips: DataFrame, rules: TripRules = TripRules()
) -> DataFrame:
    """Count valid, excluded and dropped typed trips, classified by their first failed check."""
    row_class = first_match(
        [
            (~_has_times(), "missing_time"),
            (~_in_window(rules), "out_of_window"),
            (~holds(_is_paid()), "bad_amount"),
            *_exclusion_reasons(rules),
            (col("trip_distance").isNull() | ~has_route(), "missing_distance_or_zone"),
            (_duration() <= 0, "no_duration"),
        ],
        default="silver",
    )
    counts = {
        name: count_if(col("row_class") == name) for name in _DISPOSITION_BY_REASON
    }
    return trips.select(row_class.alias("row_class")).select(
        explode_records(
            {
                "row_class": name,
                "destination": destination,
                "n_rows": counts[name],
                "row_share": try_divide(counts[name], count("*")),
            }
            for name, destination in _DISPOSITION_BY_REASON.items()
        )
    )


def _exclusion_reasons(rules: TripRules) -> list[tuple[Column, str]]:
    conditions = (_is_near_zero(rules), starts_or_ends_in_zones(rules.reserved_zones))
    return list(zip(conditions, EXCLUSION_REASONS))


def _calendar_features() -> dict[str, Column]:
    return {
        "hour_of_day": hour_of_day("pickup_time"),
        "day_of_week": day_of_week("pickup_time"),
    }


def _duration() -> Column:
    return minutes_between("pickup_time", "dropoff_time")


def _has_times() -> Column:
    return expr("pickup_time IS NOT NULL AND dropoff_time IS NOT NULL")


def _in_window(rules: TripRules) -> Column:
    return within_days("pickup_time", rules.first_day, rules.last_day)


def _is_paid() -> Column:
    return expr("fare_amount > 0 AND total_amount > 0")


def _is_near_zero(rules: TripRules) -> Column:
    return expr(f"trip_distance <= {sql_number(rules.min_distance)}")
