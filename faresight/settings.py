"""Job settings and their defaults."""

from __future__ import annotations

import calendar
from dataclasses import dataclass, replace
from datetime import date, timedelta
from fractions import Fraction

from faresight.errors import ConfigurationError

ROUTE_KEY = ("pulocationid", "dolocationid")

CALENDAR_FEATURES = ("hour_of_day", "day_of_week")
MOTION_FEATURES = ("trip_distance", "duration_minutes", "speed_mph")
FARE_FEATURES = ("fare_per_mile", "fare_total_gap", "fare_per_mile_deviation_imputed")

# Route reliability is excluded: a rare boolean value lets trees isolate trips in too few splits.
MODEL_FEATURES = CALENDAR_FEATURES + MOTION_FEATURES + FARE_FEATURES

# Calendar features are not monitored: any period shorter than a week would look like drift.
DRIFT_FEATURES = MOTION_FEATURES + FARE_FEATURES

# Feature table columns required by downstream stages, and the table's categorical columns.
STAGE_COLUMNS = ("pickup_time", "has_reliable_route_baseline", *MODEL_FEATURES)
CATEGORY_COLUMNS = (*CALENDAR_FEATURES, "vendor_id", *ROUTE_KEY)


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ConfigurationError(message)


@dataclass(frozen=True)
class TripRules:
    """Filters that select trips for analysis. Both pickup window bounds are inclusive.

    Jobs on new deliveries process the days after the window through ``follow_until``, which
    defaults to the end of the month containing the first of those days.
    """

    first_day: date = date(2024, 1, 1)
    last_day: date = date(2024, 1, 31)
    min_distance: float = 0.1
    # The catch-all zone codes for "unknown" and "outside the city".
    reserved_zones: tuple[int, ...] = (264, 265)
    min_route_trips: int = 5
    follow_until: date | None = None

    def __post_init__(self) -> None:
        _require(
            self.first_day <= self.last_day, "the window must not end before it begins"
        )

    def for_month(self, day: date) -> TripRules:
        """Return a copy with the window set to the calendar month containing ``day``."""
        _, n_days = calendar.monthrange(day.year, day.month)
        return replace(
            self, first_day=day.replace(day=1), last_day=day.replace(day=n_days)
        )

    def following(self) -> TripRules:
        """Return a copy covering the period immediately after this window."""
        start_date = self.last_day + timedelta(days=1)
        end_date = self.follow_until or self.for_month(start_date).last_day
        return replace(self, first_day=start_date, last_day=end_date, follow_until=None)


@dataclass(frozen=True)
class ModelSettings:
    """Settings for the time-based split, forest training and contamination rate."""

    features: tuple[str, ...] = MODEL_FEATURES
    train_share: float = 0.83
    contamination: float = 0.01
    trees: int = 200
    sample_size: int = 256
    seed: int = 42
    # Forests are broadcast, so larger ones are rejected. 200 trees on 256 rows use up to ~10%.
    max_nodes: int = 1_000_000

    def __post_init__(self) -> None:
        _require(0 <= self.train_share <= 1, "train_share must lie between 0 and 1")
        _require(0 <= self.contamination <= 1, "contamination must lie between 0 and 1")
        _require(self.trees >= 1, "a forest needs at least one tree")
        _require(self.sample_size >= 2, "a tree needs a sample of at least two rows")

    @property
    def alert_level(self) -> Fraction:
        """The score quantile used as the anomaly threshold."""
        return 1 - Fraction(str(self.contamination))


@dataclass(frozen=True)
class DriftSettings:
    """Binning, thresholds and stress-test scenarios for the population stability index (PSI)."""

    features: tuple[str, ...] = DRIFT_FEATURES
    bins: int = 10
    # Epsilon used as the proportion of an empty bin to avoid log(0).
    empty_share: float = 1e-6
    watch_from: float = 0.1
    retrain_from: float = 0.2
    # Simulated price increases in percent, and the features they scale.
    shifts: tuple[int, ...] = (20, 35, 50)
    shifted_features: tuple[str, ...] = FARE_FEATURES

    def __post_init__(self) -> None:
        _require(self.bins >= 1, "PSI needs at least one bin")
        _require(self.empty_share > 0, "empty_share must be positive")


@dataclass(frozen=True)
class RangeRule:
    """An inclusive range check for one column.

    ``label`` is the rejection reason prefix, and ``counter`` is the name of the violation count.
    """

    column: str
    low: float
    high: float
    label: str
    counter: str


@dataclass(frozen=True)
class FeedRules:
    """Validation rules for incoming messages.

    ``missing_values`` controls null handling in validated columns: ``"batch"`` rejects the row
    only if its batch has an out-of-range value, ``"keep"`` never does and ``"drop"`` always does.
    """

    ranges: tuple[RangeRule, ...] = (
        RangeRule("fare_amount", 0.0, 1000.0, "fare", "bad_fares"),
        RangeRule("passenger_count", 0.0, 10.0, "passengers", "bad_passenger_counts"),
    )
    batch_size: int = 100
    missing_values: str = "batch"

    def __post_init__(self) -> None:
        _require(self.batch_size >= 1, "batch_size must be positive")
        _require(
            self.missing_values in ("batch", "keep", "drop"),
            "missing_values must be 'batch', 'keep' or 'drop'",
        )
