"""Wall-clock (TIMESTAMP_NTZ) arithmetic that is independent of the session time zone.

``date_trunc`` and ``unix_micros`` first convert TIMESTAMP_NTZ to the session time zone, which
shifts values near a DST transition. ``to_unix_timestamp`` skips that conversion and, unlike
``hour`` or ``weekday``, does not allocate a calendar object per row.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr

_EPOCH = datetime(1970, 1, 1)
_MINUTE, _HOUR, _DAY = 60, 3600, 86400


def timestamp_ntz_sql(value: date | datetime | None) -> str:
    """Format a value as a TIMESTAMP_NTZ SQL literal. Dates are treated as midnight."""
    return (
        f"TIMESTAMP_NTZ '{value.isoformat()}'"
        if value
        else "cast(NULL AS timestamp_ntz)"
    )


def timestamp_ntz_lit(value: date | datetime | None) -> Column:
    """Return a TIMESTAMP_NTZ literal column; ``lit`` would apply a time zone."""
    return expr(timestamp_ntz_sql(value))


def within_days(ts_col: str, first_day: date, last_day: date) -> Column:
    """Check that ``ts_col`` is in the inclusive date range. Supports Parquet predicate pushdown."""
    end = f"{timestamp_ntz_sql(last_day)} + INTERVAL 1 DAY"
    return expr(f"{ts_col} >= {timestamp_ntz_sql(first_day)} AND {ts_col} < {end}")


def minutes_between(start: str, end: str) -> Column:
    """Count the minute boundaries between two timestamps: 10:00:59 to 10:01:01 counts as one."""
    return expr(
        f"{_epoch_units_sql(end, _MINUTE)} - {_epoch_units_sql(start, _MINUTE)}"
    )


def time_bucket(ts_col: str, seconds: int) -> Column:
    """Return the bucket index since the Unix epoch, using a bucket width of ``seconds``."""
    return expr(_epoch_units_sql(ts_col, seconds))


def hour_of_day(ts_col: str) -> Column:
    """Return the hour of the day, from 0 to 23."""
    return expr(f"pmod({_epoch_units_sql(ts_col, _HOUR)}, 24)")


def day_of_week(ts_col: str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return expr(f"pmod({_epoch_units_sql(ts_col, _DAY)} + {_EPOCH.weekday()}, 7) + 1")


def hour_start(ts_col: str) -> Column:
    """Truncate a timestamp to the hour."""
    return expr(
        f"{timestamp_ntz_sql(_EPOCH)} + INTERVAL 1 HOUR * {_epoch_units_sql(ts_col, _HOUR)}"
    )


def epoch_seconds(ts_col: str) -> Column:
    """Return wall-clock seconds since the Unix epoch as a double with microsecond precision."""
    return expr(f"double({_epoch_seconds_sql(ts_col)})")


def from_epoch_seconds(seconds: float) -> datetime:
    """Convert ``seconds`` to a naive datetime; the inverse of :func:`epoch_seconds`."""
    return _EPOCH + timedelta(seconds=seconds)


def to_utc_instant(ts_col: str) -> Column:
    """Interpret a TIMESTAMP_NTZ as UTC, since watermarks require a TIMESTAMP column."""
    return expr(f"timestamp_seconds({_epoch_seconds_sql(ts_col)})")


def _epoch_units_sql(ts_col: str, unit_seconds: int) -> str:
    return f"floor(to_unix_timestamp({ts_col}) / {unit_seconds})"


def _epoch_seconds_sql(ts_col: str) -> str:
    return f"({ts_col} - {timestamp_ntz_sql(_EPOCH)})::decimal(18, 6)"
