"""Streaming sinks that maintain the feed quality, route baseline and daily drift tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from faresight.functions.clock import hour_start
from faresight.functions.logic import any_of
from faresight.operators.baselines import route_baselines
from faresight.operators.drift import ReferenceProfile
from faresight.operators.duplicates import SIGNATURE
from faresight.operators.expectations import is_out_of_range, has_missing_value
from faresight.operators.trips import cast_trips, get_valid_trips, with_pickup_date
from faresight.settings import ROUTE_KEY, FeedRules, TripRules
from faresight.sources.scratch import cached
from faresight.sources.tables import StoredTable
from faresight.streaming import guard, queries

log = logging.getLogger(__name__)


class StreamingAggregateSink:
    """Upserts the changed rows of a streaming aggregation into ``folder/table``.

    The aggregation has no watermark, so late data is never dropped. It emits running totals
    rather than increments, so retrying a micro-batch is idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        aggregate: Callable[[DataFrame], DataFrame],
        keys: Sequence[str],
    ):
        self.table = StoredTable(
            spark, f"{folder}/table", "its stream", queries.RETAINED_VERSIONS
        )
        self._folder = folder
        self._summarize = aggregate
        self._keys = keys

    def start(self, df: DataFrame, every: str | None = None) -> StreamingQuery:
        writer = self._summarize(df).writeStream.outputMode("update")
        upsert_writer = writer.foreachBatch(
            lambda updates_df, _: self.table.upsert(updates_df, self._keys)
        )
        return queries.start(upsert_writer, self._folder, every)


def build_route_baseline_sink(
    spark: SparkSession, folder: str, rules: TripRules = TripRules()
) -> StreamingAggregateSink:
    """Build a sink that computes route baselines from raw trips. State has one entry per route."""

    def aggregate(raw_df: DataFrame) -> DataFrame:
        return route_baselines(get_valid_trips(cast_trips(raw_df), rules), rules)

    return StreamingAggregateSink(spark, folder, aggregate, ROUTE_KEY)


def build_drift_sink(
    spark: SparkSession, folder: str, profile: ReferenceProfile
) -> StreamingAggregateSink:
    """Build a sink that computes PSI per pickup date and feature. State holds the bin counts."""

    def aggregate(features_df: DataFrame) -> DataFrame:
        drift_df = profile.compare(with_pickup_date(features_df), by=["pickup_date"])
        return drift_df.select("pickup_date", "feature", "n_rows", "psi", "verdict")

    return StreamingAggregateSink(spark, folder, aggregate, ("pickup_date", "feature"))


class QualityMonitor:
    """Maintains hourly counts of messages, duplicates and range violations in ``folder/table``.

    Each table version records the last applied micro-batch ID, so retries are not double-counted.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: FeedRules = FeedRules()
    ):
        self.table = StoredTable(
            spark, f"{folder}/table", "its stream", queries.RETAINED_VERSIONS
        )
        self._spark = spark
        self._folder = folder
        self._rules = rules

    def start(self, messages: DataFrame, every: str | None = None) -> StreamingQuery:
        if self.table.current():
            queries.require_checkpoint(self._spark, self._folder)
        rule_cols = (rule.column for rule in self._rules.ranges)
        required_cols = dict.fromkeys(
            ["message_no", "received_at", *SIGNATURE, *rule_cols]
        )
        writer = guard.deduplicate_stream(
            messages.select(*required_cols)
        ).writeStream.outputMode("update")
        with queries.state_on_disk(self._spark):
            return queries.start(writer.foreachBatch(self._add), self._folder, every)

    def _add(self, batch_df: DataFrame, micro_batch_id: int) -> None:
        with cached(batch_df):
            deduped_df = guard.passed(batch_df)
            prev_version = self.table.current()
            if prev_version and micro_batch_id <= prev_version.notes["micro_batch"]:
                return
            counts_df = self._increments(guard.get_all_messages(batch_df), deduped_df)
            if prev_version:
                counts_df = counts_df.unionByName(
                    prev_version.read(batch_df.sparkSession).drop("alert")
                )
            metrics = {
                "received": F.sum("n_rows"),
                "blocked": F.sum("blocked"),
                "alerts": count_if("alert"),
            }
            metadata = {"micro_batch": micro_batch_id}
            version = self.table.overwrite(self._totals(counts_df), metrics, metadata)
        log.info("feed quality so far: %s", version.metrics)
        if version.metrics["alerts"] > (
            prev_version.metrics["alerts"] if prev_version else 0
        ):
            log.warning(
                "%d hours now have values out of range", version.metrics["alerts"]
            )

    def _increments(self, received_df: DataFrame, deduped_df: DataFrame) -> DataFrame:
        """Return counter deltas. ``blocked`` is +1 per received message and -1 per non-duplicate."""
        hour = hour_start("received_at").alias("hour_start")
        received_df = received_df.select(
            hour, lit(1).alias("n_rows"), lit(1).alias("blocked")
        )
        deduped_df = deduped_df.select(
            hour,
            lit(-1).alias("blocked"),
            *(
                is_out_of_range(rule).cast("int").alias(rule.counter)
                for rule in self._rules.ranges
            ),
            has_missing_value(self._rules).cast("int").alias("rows_with_nulls"),
        )
        return received_df.unionByName(deduped_df, allowMissingColumns=True).fillna(0)

    def _totals(self, counts_df: DataFrame) -> DataFrame:
        sums = (
            F.sum(name).alias(name)
            for name in counts_df.columns
            if name != "hour_start"
        )
        has_violations = any_of(col(rule.counter) > 0 for rule in self._rules.ranges)
        return (
            counts_df.groupBy("hour_start")
            .agg(*sums)
            .withColumn("alert", has_violations)
        )
