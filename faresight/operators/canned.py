"""Predefined queries. These are the only queries that a user's question can trigger."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
)

from faresight.functions.numeric import exact_mean, exact_sum, round_half_away
from faresight.operators.ranking import add_position_small, with_position
from faresight.settings import ROUTE_KEY
from faresight.sources.scratch import checkpoint_with_metrics

_SHORT_ANSWER = 1_000


@dataclass(frozen=True)
class CannedQuery:
    """A predefined query that applies the ``rows`` function to a single stage table.

    Results are sorted by ``largest_first`` descending, if set, and then by the ``then`` columns,
    which make the order deterministic. ``sort_only`` columns are dropped from the output.
    """

    rows: Callable[[DataFrame], DataFrame]
    largest_first: str | None = None
    then: tuple[str, ...] = ()
    limit: int | None = None
    sort_only: tuple[str, ...] = ()
    table: str = "silver"

    def __call__(self, table: DataFrame) -> DataFrame:
        return self._sorted(table).drop(*self.sort_only)

    def answer(self, table: DataFrame) -> DataFrame | None:
        """Run eagerly. Return ``row_no``, ``column_names``, ``cell_values``, or None if empty."""
        result, metrics = checkpoint_with_metrics(
            self._sorted(table).withColumn("place", monotonically_increasing_id()),
            n_rows=count("*"),
        )
        if metrics["n_rows"] == 0:
            return None
        if metrics["n_rows"] <= _SHORT_ANSWER:
            numbered = add_position_small(result, col("place"))
        else:
            numbered = with_position(result, "place", metrics["n_rows"])
        output_columns = result.drop("place", *self.sort_only).columns
        return numbered.select(
            expr("int(position + 1) AS row_no"),
            lit(output_columns).alias("column_names"),
            array(*(col(name).cast("double") for name in output_columns)).alias(
                "cell_values"
            ),
        )

    def _sorted(self, table: DataFrame) -> DataFrame:
        primary_sort = [desc(self.largest_first)] if self.largest_first else []
        sorted_df = self.rows(table).orderBy(
            *primary_sort, *map(asc_nulls_last, self.then)
        )
        return sorted_df.limit(self.limit) if self.limit else sorted_df


CANNED_QUERIES: dict[str, CannedQuery] = {}


def _register_query(**options) -> Callable[[Callable], CannedQuery]:
    def register(query_fn: Callable[[DataFrame], DataFrame]) -> CannedQuery:
        return CANNED_QUERIES.setdefault(
            query_fn.__name__, CannedQuery(query_fn, **options)
        )

    return register


def _trip_count() -> Column:
    return count("*").alias("trips")


def _revenue() -> Column:
    return exact_sum("total_amount", digits=0)


@_register_query(largest_first="total_trips", limit=1)
def executive_summary(silver: DataFrame) -> DataFrame:
    return silver.agg(
        count("*").alias("total_trips"),
        _revenue().alias("total_revenue"),
        exact_mean("fare_amount").alias("avg_fare"),
        exact_mean("trip_distance").alias("avg_distance_miles"),
    )


@_register_query(then=("hour_of_day",))
def revenue_by_hour(silver: DataFrame) -> DataFrame:
    return silver.groupBy("hour_of_day").agg(_revenue().alias("revenue"))


@_register_query(largest_first="fare_amount", then=("trip_id",), limit=20)
def top_fares(silver: DataFrame) -> DataFrame:
    return silver.select(
        "trip_id", *ROUTE_KEY, "trip_distance", "fare_amount", "total_amount"
    )


@_register_query(then=("hour_of_day",))
def avg_tip_by_hour(silver: DataFrame) -> DataFrame:
    return silver.groupBy("hour_of_day").agg(exact_mean("tip_amount").alias("avg_tip"))


@_register_query(largest_first="trips", then=ROUTE_KEY, limit=20)
def popular_routes(silver: DataFrame) -> DataFrame:
    return silver.groupBy(*ROUTE_KEY).agg(
        _trip_count(), exact_mean("fare_amount").alias("avg_fare")
    )


@_register_query(largest_first="avg_fare_per_mile", then=ROUTE_KEY, limit=20)
def expensive_routes(silver: DataFrame) -> DataFrame:
    """Return fare per mile by reliable route. Reads only route columns, so baselines also work."""
    fare_per_mile = col("route_avg_fare_per_mile").alias("avg_fare_per_mile")
    reliable_df = silver.filter("has_reliable_route_baseline")
    return reliable_df.select(*ROUTE_KEY, "route_trip_count", fare_per_mile).distinct()


@_register_query(largest_first="trips", then=("pulocationid",), limit=15)
def pickup_hotspots(silver: DataFrame) -> DataFrame:
    return silver.groupBy("pulocationid").agg(_trip_count())


@_register_query(then=("hour_of_day",))
def busiest_hours(silver: DataFrame) -> DataFrame:
    return silver.groupBy("hour_of_day").agg(_trip_count())


@_register_query(largest_first="trip_distance", then=("trip_id",), limit=20)
def longest_trips(silver: DataFrame) -> DataFrame:
    return silver.select(
        "trip_id", *ROUTE_KEY, "trip_distance", "duration_minutes", "fare_amount"
    )


@_register_query(then=("hour_of_day",))
def avg_speed_by_hour(silver: DataFrame) -> DataFrame:
    return silver.groupBy("hour_of_day").agg(
        exact_mean("speed_mph", digits=1).alias("avg_speed")
    )


@_register_query(largest_first="trips", then=("vendor_id",))
def vendor_comparison(silver: DataFrame) -> DataFrame:
    return silver.groupBy("vendor_id").agg(
        _trip_count(),
        exact_mean("fare_amount").alias("avg_fare"),
        exact_mean("tip_amount").alias("avg_tip"),
    )


@_register_query(
    largest_first="iso_forest_score",
    then=("trip_id",),
    limit=20,
    sort_only=("iso_forest_score",),
    table="scored",
)
def top_anomalies(scored: DataFrame) -> DataFrame:
    rounded_score = round_half_away("iso_forest_score", 4).alias("unusualness_score")
    trip_columns = (
        "trip_id",
        *ROUTE_KEY,
        "trip_distance",
        "speed_mph",
        "fare_per_mile",
    )
    return scored.filter("iso_forest_flag").select(
        *trip_columns, rounded_score, "iso_forest_score"
    )
