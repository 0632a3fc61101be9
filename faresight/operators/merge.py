"""Upsert late-arriving and corrected trips into an existing feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit, struct, when

from faresight.functions.logic import first_match
from faresight.operators.baselines import (
    ROUTE_FEATURES,
    SILVER_COLUMNS,
    update_route_baselines,
    route_baselines,
    route_lookup,
    build_silver_table,
)
from faresight.operators.lookup import GroupLookup
from faresight.operators.trips import PICKUP_ORDER, get_valid_trips
from faresight.settings import ROUTE_KEY, TripRules
from faresight.sources.scratch import checkpoint

_BASELINE_COLUMNS = ("route_trip_count", "route_avg_fare_per_mile")
# A stored sum this large may no longer be accurate to two decimals, so it forces a full recompute.
_ROUNDED_SUM = 1e13


class TripUpsert:
    """Upsert the typed ``updates_df`` into the feature table, matching a full rebuild.

    An incoming trip replaces the row with the same ``trip_id``, or deletes it if no longer valid.
    The route sums in ``baselines`` are updated incrementally; if omitted, they are first computed
    from the table. As long as the replaced trips are few enough to broadcast, the remaining trips
    need no shuffle or global sort: only their route features are refreshed.
    """

    def __init__(
        self,
        silver: DataFrame,
        updates_df: DataFrame,
        rules: TripRules = TripRules(),
        baselines: DataFrame | None = None,
    ):
        matched_ids_df = silver.select("trip_id").join(
            updates_df.select("trip_id"), "trip_id", "left_semi"
        )
        marked_df = _build_trip_lookup(matched_ids_df, "n_reissues").attach(silver)
        replaced_df = checkpoint(
            marked_df.filter("n_reissues IS NOT NULL").select(*SILVER_COLUMNS)
        )
        incoming_df = get_valid_trips(updates_df, rules)
        old_baselines_df = (
            checkpoint(route_baselines(silver, rules))
            if baselines is None
            else baselines
        )
        retained_df = marked_df.filter("n_reissues IS NULL").drop(
            "n_reissues", *ROUTE_FEATURES
        )
        if old_baselines_df.filter(
            greatest("fare_sum", "distance_sum") >= _ROUNDED_SUM
        ).isEmpty():
            new_baselines_df = update_route_baselines(
                old_baselines_df, incoming_df, replaced_df, rules
            )
        else:
            new_baselines_df = route_baselines(
                retained_df.union(incoming_df.select(retained_df.columns)), rules
            )
        self.baselines = checkpoint(new_baselines_df)
        baseline_lookup = route_lookup(self.baselines)
        self._staying = build_silver_table(retained_df, baseline_lookup, rules)
        self._arriving = build_silver_table(incoming_df, baseline_lookup, rules)
        self._replaced = replaced_df
        self._baselines_before = old_baselines_df

    @property
    def rows(self) -> DataFrame:
        """The merged table. Each file is in pickup order, with incoming trips in separate files."""
        retained_df = self._staying.sortWithinPartitions(*PICKUP_ORDER)
        return retained_df.union(self._arriving.orderBy(*PICKUP_ORDER))

    def with_change_kind(self, merged_df: DataFrame) -> DataFrame:
        """Add ``change_kind`` (inserted, updated or unchanged) to the persisted :attr:`rows`."""
        row_struct = struct(*SILVER_COLUMNS)
        previous_df = self._replaced.select("trip_id", row_struct.alias("old"))
        change_cases = [
            (col("old").isNull(), "inserted"),
            (col("old").eqNullSafe(row_struct), "unchanged"),
        ]
        trip_changes_df = self._arriving.join(previous_df, "trip_id", "left").select(
            "trip_id", first_match(change_cases, default="updated").alias("own_change")
        )
        changed_routes_df = self.baselines.join(
            self._baselines_before, [*ROUTE_KEY, *_BASELINE_COLUMNS], "left_anti"
        )
        route_counts_df = changed_routes_df.select(
            *ROUTE_KEY, col("route_trip_count").alias("n_affected")
        )
        marked_df = _build_trip_lookup(trip_changes_df, "n_deliveries").attach(
            merged_df
        )
        marked_df = GroupLookup(route_counts_df, ROUTE_KEY, "n_affected").attach(
            marked_df
        )
        route_change = when(col("n_affected").isNull(), "unchanged").otherwise(
            "updated"
        )
        change_kind = coalesce("own_change", route_change).alias("change_kind")
        return marked_df.select(*merged_df.columns, change_kind)


def _build_trip_lookup(trips_df: DataFrame, marker_column: str) -> GroupLookup:
    return GroupLookup(
        trips_df.withColumn(marker_column, lit(1)), ["trip_id"], marker_column
    )
