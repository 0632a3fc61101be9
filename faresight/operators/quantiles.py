"""Exact quantiles at scale, without a global sort or collecting all rows on one node.

Spark's exact ``percentile`` gathers every distinct value of a group in a single task. This module
instead splits the value range into a bounded number of buckets and computes each one's count, min
and max in one aggregation, which locates the bucket containing a target rank. If the rank is the
bucket's first or last, or all its values are equal, the result is known; otherwise only that
bucket is subdivided in another pass. Amounts in cents take one pass and arbitrary doubles two or
three. Duplicate values are combined by partial aggregation before the shuffle.

With a ``tolerance``, buckets holding at most that fraction of the rows are not subdivided. This
gives an approximate quantile with a bounded rank error, almost always in one pass, and unlike
``percentile_approx`` it does not merge every partition's sketch in a single task.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from faresight.functions.clock import (
    epoch_seconds,
    from_epoch_seconds,
    time_bucket,
    timestamp_ntz_lit,
)
from faresight.functions.numeric import sql_number
from faresight.sources.scratch import cached

# Maximum rank error of an approximate quantile, as a fraction of the row count.
RANK_TOLERANCE = 0.0005

_MAX_LISTED_VALUES = 1_000
_INITIAL_BUCKET_SECONDS = 600
_SPLITS_PER_BUCKET = 1 << 16

# Initial buckets are log-scaled to suit values of any magnitude; there are about 340,000.
_INITIAL_BUCKET_SQL = "floor(signum(value) * log1p(least(abs(value), 1e9)) * 8192)"

Level = float | Fraction


class _Bucket(NamedTuple):
    """A bucket of ``n_rows`` values in ``[low, high]``, preceded by ``below`` smaller values."""

    low: float
    high: float
    below: int
    n_rows: int

    @property
    def up_to(self) -> int:
        """The cumulative count of values less than or equal to ``high``."""
        return self.below + self.n_rows


@dataclass
class Distribution:
    """A column's value count and the histogram buckets around the requested quantile levels."""

    n_rows: int
    levels: Sequence[Level]
    tolerance: float
    cells: list[_Bucket] = field(default_factory=list)

    @property
    def quantiles(self) -> list[float]:
        """The quantile for each level, linearly interpolated at position ``level * (n - 1)``.

        With a tolerance, a nearby observed value is used instead; the min and max stay exact.
        """
        return [
            _interpolate(*self._neighbours(position), position)
            for position in self._positions()
        ]

    def n_below(self, threshold: float) -> int | None:
        """Count values below ``threshold``, or None if unknown; usually known at a quantile."""
        for position in self._positions():
            lower, upper = self._neighbours(position)
            if lower < threshold <= upper:
                return math.ceil(position)
        return next(
            (bucket.below for bucket in self.cells if bucket.low == threshold), None
        )

    def cell_of(self, rank: int) -> _Bucket:
        """Return the smallest known bucket containing the zero-based rank."""
        return next(
            bucket
            for bucket in reversed(self.cells)
            if bucket.below <= rank < bucket.up_to
        )

    def is_small(self, bucket: _Bucket) -> bool:
        return bucket.n_rows <= self.tolerance * self.n_rows

    def unknown_ranks(self) -> list[int]:
        target_ranks = {
            round_fn(position)
            for position in self._positions()
            for round_fn in (math.floor, math.ceil)
        }
        return sorted(rank for rank in target_ranks if self._value_at(rank) is None)

    def _positions(self) -> list[Fraction]:
        positions = [_quantile_position(level, self.n_rows) for level in self.levels]
        return (
            [Fraction(math.floor(position)) for position in positions]
            if self.tolerance
            else positions
        )

    def _neighbours(self, position: Fraction) -> tuple[float, float]:
        return self._value_at(math.floor(position)), self._value_at(math.ceil(position))

    def _value_at(self, rank: int) -> float | None:
        bucket = self.cell_of(rank)
        if rank == bucket.up_to - 1 or bucket.low == bucket.high:
            return bucket.high
        return bucket.low if rank == bucket.below or self.is_small(bucket) else None


def compute_distributions(
    df: DataFrame,
    columns: Sequence[str],
    levels: Sequence[Level],
    tolerance: float = 0.0,
) -> dict[str, Distribution]:
    """Compute quantiles for several numeric columns in shared passes over ``df``.

    Null and NaN are ignored, and columns with no values are omitted from the result.
    """

    def unpivot(wide_df: DataFrame) -> DataFrame:
        return _unpivot_values(
            wide_df, [f"double(`{name}`)" for name in columns]
        ).filter("NOT isnan(value)")

    def get_bucket_values(buckets: Sequence[tuple[int, _Bucket]]) -> DataFrame:
        predicates = (
            f"`{columns[series]}` {_between_sql(bucket)}" for series, bucket in buckets
        )
        return unpivot(df.filter(" OR ".join(predicates)))

    initial_buckets_df = count_by_bucket(
        unpivot(df), ["series"], expr(_INITIAL_BUCKET_SQL)
    )
    distributions = _collect_quantile_buckets(initial_buckets_df, levels, tolerance)
    while target_ranks := [
        (series, rank)
        for series, dist in distributions.items()
        for rank in dist.unknown_ranks()
    ]:
        _refine_buckets(distributions, target_ranks, get_bucket_values)
    return {
        name: distributions[series]
        for series, name in enumerate(columns)
        if series in distributions
    }


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], levels: Sequence[Level]
) -> dict[str, list[float]]:
    """Return the linearly interpolated quantiles of each column that has values."""
    return {
        name: dist.quantiles
        for name, dist in compute_distributions(df, columns, levels).items()
    }


def exact_quantile(df: DataFrame, column: str, level: Level) -> float | None:
    """Return a single quantile of ``column``, or None if it has no values."""
    return exact_quantiles(df, [column], [level]).get(column, [None])[0]


def materialized_quantiles(
    df: DataFrame, columns: Sequence[str], level: Level
) -> list[float | None]:
    """Compute :func:`exact_quantile` for expensive columns, caching them across passes."""
    with cached(df.select(*columns)) as cached_df:
        quantiles = exact_quantiles(cached_df, columns, [level])
    return [quantiles.get(name, [None])[0] for name in columns]


def materialized_quantile(df: DataFrame, column: str, level: Level) -> float | None:
    """Compute :func:`materialized_quantiles` for a single column."""
    return materialized_quantiles(df, [column], level)[0]


def find_time_cutoff(
    df: DataFrame, column: str, level: Level, tolerance: float = 0.0
) -> tuple[datetime | None, int, int]:
    """Return the latest timestamp at or before the quantile, and row counts up to and after it.

    Initial buckets span ten minutes, so a month has fewer than 4,500 regardless of row count.
    On a sorted table, a second pass reads very little data.
    """

    def get_bucket_values(buckets: Sequence[tuple[int, _Bucket]]) -> DataFrame:
        ((_, bucket),) = buckets
        bounds = (
            timestamp_ntz_lit(from_epoch_seconds(bound))
            for bound in (bucket.low, bucket.high)
        )
        in_range_df = df.filter(col(column).between(*bounds))
        return in_range_df.select(
            lit(0).alias("series"), epoch_seconds(column).alias("value")
        )

    time_buckets_df = count_by_bucket(
        _unpivot_values(df, [column]),
        ["series"],
        time_bucket("value", _INITIAL_BUCKET_SECONDS),
    )
    initial_buckets_df = time_buckets_df.withColumns(
        {bound: epoch_seconds(bound) for bound in ("low", "high")}
    )
    if not (
        dist := _collect_quantile_buckets(initial_buckets_df, [level], tolerance).get(0)
    ):
        return None, 0, 0
    rank = math.floor(_quantile_position(level, dist.n_rows))
    while True:
        bucket = dist.cell_of(rank)
        if (
            rank == bucket.up_to - 1
            or bucket.low == bucket.high
            or dist.is_small(bucket)
        ):
            return (
                from_epoch_seconds(bucket.high),
                bucket.up_to,
                dist.n_rows - bucket.up_to,
            )
        _refine_buckets({0: dist}, [(0, rank)], get_bucket_values)


def count_by_bucket(
    values_df: DataFrame, keys: Sequence[str], bucket_expr: Column
) -> DataFrame:
    """Aggregate ``value`` by keys and bucket into ``low``, ``high``, ``n_rows`` and rows ``below``."""
    agg_exprs = ("min(value) AS low", "max(value) AS high", "count(*) AS n_rows")
    buckets_df = values_df.groupBy(*keys, bucket_expr.alias("cell")).agg(
        *map(expr, agg_exprs)
    )
    cumulative_count = F.sum("n_rows").over(Window.partitionBy(*keys).orderBy("cell"))
    return buckets_df.withColumn("below", cumulative_count - col("n_rows"))


def sub_bucket_index(low: str, high: str) -> Column:
    """Assign ``value`` to equal-width buckets, isolating the bounds so each pass makes progress."""
    return expr(
        f"""CASE value WHEN {low} THEN -1 WHEN {high} THEN {_SPLITS_PER_BUCKET + 2}
            ELSE coalesce(width_bucket(value, {low}, {high}, {_SPLITS_PER_BUCKET}), 0) END"""
    )


def _unpivot_values(df: DataFrame, value_exprs: Sequence[str]) -> DataFrame:
    """Unpivot expressions into non-null ``value`` rows, with the expression index as ``series``."""
    unpivoted_df = df.selectExpr(
        f"posexplode(array({', '.join(value_exprs)})) AS (series, value)"
    )
    return unpivoted_df.filter("value IS NOT NULL")


def _collect_quantile_buckets(
    initial_buckets_df: DataFrame, levels: Sequence[Level], tolerance: float
) -> dict[int, Distribution]:
    """Collect the value count and the few buckets around each quantile level, per series."""
    buckets_df = initial_buckets_df.selectExpr(
        "*", "sum(n_rows) OVER (PARTITION BY series) AS size"
    )
    positions_sql = f"transform({sql_number([float(level) for level in levels])}, q -> q * (size - 1))"
    distributions: dict[int, Distribution] = {}
    for row in buckets_df.filter(_near_positions_sql(positions_sql)).collect():
        bucket = _Bucket(row.low, row.high, row.below, row.n_rows)
        distributions.setdefault(
            row.series, Distribution(row.size, levels, tolerance)
        ).cells.append(bucket)
    return distributions


def _refine_buckets(
    distributions: Mapping[int, Distribution],
    target_ranks: Sequence[tuple[int, int]],
    get_bucket_values: Callable[[Sequence[tuple[int, _Bucket]]], DataFrame],
) -> None:
    """Split the bucket of each target (series, rank) in one pass and record nearby sub-buckets."""
    rank_offsets: dict[tuple[int, _Bucket], list[int]] = {}
    for series, rank in target_ranks:
        bucket = distributions[series].cell_of(rank)
        rank_offsets.setdefault((series, bucket), []).append(rank - bucket.below)
    parents = list(rank_offsets)
    when_clauses = " ".join(
        f"WHEN series = {series} AND value {_between_sql(bucket)} THEN {parent_index}"
        for parent_index, (series, bucket) in enumerate(parents)
    )
    labeled_df = get_bucket_values(parents).selectExpr(
        f"CASE {when_clauses} END AS parent", "value"
    )
    values_df = labeled_df.filter("parent IS NOT NULL")
    if sum(bucket.n_rows for _, bucket in parents) <= _MAX_LISTED_VALUES:
        sub_buckets = _collect_distinct_values(values_df)
    else:
        sub_buckets = _count_sub_buckets(
            values_df, [bucket for _, bucket in parents], list(rank_offsets.values())
        )
    for parent_index, low, high, below, n_rows in sub_buckets:
        series, bucket = parents[parent_index]
        distributions[series].cells.append(
            _Bucket(low, high, bucket.below + below, n_rows)
        )


def _count_sub_buckets(
    values_df: DataFrame, parents: Sequence[_Bucket], rank_offsets: Sequence[list[int]]
) -> list:
    lower_bounds = sql_number([bucket.low for bucket in parents])
    upper_bounds = sql_number([bucket.high for bucket in parents])
    sub_buckets_df = count_by_bucket(
        values_df,
        ["parent"],
        sub_bucket_index(f"{lower_bounds}[parent]", f"{upper_bounds}[parent]"),
    )
    candidates_df = sub_buckets_df.filter(
        _near_positions_sql(f"{sql_number(rank_offsets)}[parent]")
    )
    return candidates_df.select("parent", *_Bucket._fields).collect()


def _collect_distinct_values(values_df: DataFrame) -> Iterator[tuple]:
    """Yield a sub-bucket per distinct value, counting small inputs on the driver to avoid a shuffle."""
    cumulative_counts: Counter[int] = Counter()
    for (parent_index, value), n_rows in sorted(Counter(values_df.collect()).items()):
        yield parent_index, value, value, cumulative_counts[parent_index], n_rows
        cumulative_counts[parent_index] += n_rows


def _between_sql(bucket: _Bucket) -> str:
    return f"BETWEEN {sql_number(bucket.low)} AND {sql_number(bucket.high)}"


def _near_positions_sql(positions_sql: str) -> str:
    return f"exists({positions_sql}, at -> at BETWEEN below - 2 AND below + n_rows + 1)"


def _quantile_position(level: Level, n_rows: int) -> Fraction:
    return Fraction(str(level)) * (n_rows - 1)


def _interpolate(lower: float, upper: float, position: Fraction) -> float:
    weight = float(position % 1)
    return lower if lower == upper or weight == 0 else lower + (upper - lower) * weight
