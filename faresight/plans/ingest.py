"""Jobs that ingest the message feeds and report on their data quality."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from faresight.errors import ConfigurationError
from faresight.functions.clock import hour_of_day
from faresight.operators import duplicates, expectations, feed, trips
from faresight.operators.baselines import with_group_deviation
from faresight.settings import FeedRules, TripRules
from faresight.sources import layouts, wire
from faresight.sources.kafka import KafkaTopic
from faresight.sources.parquet import (
    read_parquet_union,
    read_table,
    stream_files,
    table_path,
)
from faresight.sources.scratch import materialize, scratch_path
from faresight.sources.tables import AppendFolder, StoredTable
from faresight.streaming.guard import BoundedDedupe
from faresight.streaming.ingest import Ingest, WireIngest
from faresight.streaming.monitors import QualityMonitor

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class WireIngestConfig:
    """Source, schema registry and output settings for ingesting wire-format messages."""

    source: str | KafkaTopic
    registry: str
    output: str
    files_per_trigger: int | None = None
    messages_per_file: int = 1_000_000

    @classmethod
    def from_session(
        cls, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ) -> WireIngestConfig:
        """Build a config from ``spark.faresight.*``, defaulting to the tables in ``data_dir``.

        ``ingest.source``, ``ingest.registry`` and ``ingest.output`` are paths. If
        ``kafka.servers`` is set, ``kafka.topic`` is the source, authenticated with
        ``kafka.username`` and ``kafka.password``; Spark redacts the password in its logs. Each
        deduplication micro-batch reads at most ``ingest.filesPerTrigger`` files of up to
        ``ingest.messagesPerFile`` messages each.
        """

        def get_conf(key: str) -> str | None:
            return spark.conf.get(f"spark.faresight.{key}", None)

        def get_limit(key: str) -> int | None:
            return int(get_conf(key) or 0) or None

        source = get_conf("ingest.source") or table_path(data_dir, "trip_messages")
        if servers := get_conf("kafka.servers"):
            if not (topic := get_conf("kafka.topic")):
                raise ConfigurationError("spark.faresight.kafka.topic is not set")
            credentials = get_conf("kafka.username"), get_conf("kafka.password") or ""
            source = KafkaTopic(servers, topic, *credentials)
        registry = get_conf("ingest.registry") or table_path(data_dir, "feed_schemas")
        output = (
            output_dir or get_conf("ingest.output") or scratch_path(spark, "ingest")
        )
        messages_per_file = get_limit("ingest.messagesPerFile") or cls.messages_per_file
        return cls(
            source,
            registry,
            output,
            get_limit("ingest.filesPerTrigger"),
            messages_per_file,
        )

    @property
    def alerts(self) -> str:
        """Output directory of the streaming job that scores the clean messages."""
        return f"{self.output}/alerts"

    def messages(self, spark: SparkSession) -> DataFrame:
        if isinstance(self.source, KafkaTopic):
            return self.source.stream(spark)
        return stream_files(spark, self.source, layouts.WIRE_MESSAGES_SCHEMA)

    def job(self, spark: SparkSession) -> WireIngest:
        return WireIngest(
            spark,
            self.output,
            lambda: wire.load_registry(
                spark.read.schema(layouts.REGISTRY_SCHEMA).parquet(self.registry)
            ),
            files_per_trigger=self.files_per_trigger,
            messages_per_file=self.messages_per_file,
        )


def feed_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the entire feed: deduplicate, validate in batches of 100 and write the clean rows."""
    job = Ingest(spark, output_dir or scratch_path(spark, "ingest"))
    job.run_to_end(_read_feed_stream(spark, data_dir))
    return job.clean.read(layouts.CLEAN_FEED_SCHEMA)


def message_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode wire-format messages of any registered schema version and ingest them like the feed."""
    config = WireIngestConfig.from_session(spark, data_dir, output_dir)
    job = config.job(spark)
    job.run_to_end(config.messages(spark))
    return job.read().drop("replayed")


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each wire-format message into a typed record, or report why decoding failed."""
    registry = wire.load_registry(read_table(spark, data_dir, "feed_schemas"))
    messages_df = read_table(
        spark, data_dir, "trip_messages", layouts.WIRE_MESSAGES_SCHEMA
    )
    deduplicated_df = messages_df.select("message_no", "payload").distinct()
    return wire.decode(deduplicated_df, registry).drop("payload")


def typed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the string fields of each distinct feed message into numbers and timestamps."""
    return feed.parse_messages(
        _read_feed(spark, data_dir).drop("received_at").distinct()
    )


def dedupe_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first message and row count for each dedup key (pickup time, total amount)."""
    return duplicates.first_arrivals(_read_feed(spark, data_dir))


def duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that deduplication drops: exact duplicates and dedup key collisions."""
    return duplicates.count_duplicates(_read_feed(spark, data_dir))


def approx_dedupe(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    expected_signatures: int | None = None,
    error_rate: float = 0.01,
) -> DataFrame:
    """Deduplicate with a Bloom filter, using about ten bits of memory per key by default.

    False positives drop a few unique trips. Without ``expected_signatures``, the filter is sized
    as if every message had a distinct dedup key.
    """
    messages_df = _read_feed(spark, data_dir).drop("received_at")
    n_rows = messages_df.count()
    filter_size = duplicates.BloomFilterSize.for_load(
        expected_signatures or n_rows, error_rate
    )
    table = StoredTable(spark, output_dir or scratch_path(spark, "first-arrivals"))
    snapshot = table.overwrite(
        duplicates.deduplicate_with_bloom_filter(messages_df, filter_size)
    )
    log.info(
        "blocked %d of %d messages with %s",
        n_rows - snapshot.n_rows,
        n_rows,
        filter_size,
    )
    return snapshot.read(spark)


def stream_dedupe_bounded(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate an unbounded stream, keeping each dedup key in state for only an hour."""
    job = BoundedDedupe(spark, output_dir or scratch_path(spark, "dedupe"))
    job.start(_read_feed_stream(spark, data_dir)).awaitTermination()
    return job.read()


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the feed's hourly counts of messages, duplicates and range violations."""
    job = QualityMonitor(spark, output_dir or scratch_path(spark, "quality"))
    job.start(_read_feed_stream(spark, data_dir)).awaitTermination()
    return job.table.read()


def expect_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run range checks on the feed's fares and passenger counts and report results per column."""
    return expectations.check_ranges(_read_feed(spark, data_dir))


def filter_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated messages whose fare and passenger count are non-null and in range.

    Each row is checked independently of its batch.
    """
    return expectations.keep_in_range(_read_deduplicated_feed(spark, data_dir))


def checked_messages(
    spark: SparkSession, data_dir: str, checks: FeedRules = FeedRules()
) -> DataFrame:
    """Apply ingest validation to the deduplicated feed, adding each row's batch and failed rule."""
    deduplicated_df = materialize(_read_deduplicated_feed(spark, data_dir))
    return expectations.validate_in_batches(
        deduplicated_df, deduplicated_df.count(), checks
    )


def quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the rows that the range checks reject, each with the rule that it failed."""
    rejected_df = expectations.filter_rejected(checked_messages(spark, data_dir))
    table = StoredTable(spark, output_dir or scratch_path(spark, "quarantine"))
    return table.overwrite(rejected_df).read(spark)


def batch_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the input, kept and dropped row counts and the outcome of each ingest batch."""
    return expectations.audit_batches(checked_messages(spark, data_dir))


def passenger_summary(
    spark: SparkSession, data_dir: str, clean_dir: str | None = None
) -> DataFrame:
    """Compute trip count, mean fare and mean distance by passenger count over all clean rows.

    ``clean_dir`` is the clean output of an ingest job. If it is omitted, the feed is first
    ingested into a new scratch directory.
    """
    if clean_dir is None:
        clean_dir = scratch_path(spark, "clean")
        valid_df = expectations.kept(checked_messages(spark, data_dir))
        AppendFolder(spark, clean_dir).append(0, valid_df)
    return feed.summarize_by_passengers(
        feed.normalize_nans(read_parquet_union(spark, [clean_dir]))
    )


def vendor_hour_baseline(
    spark: SparkSession, data_dir: str, rules: TripRules = TripRules()
) -> DataFrame:
    """Compare fare per mile with a vendor and hour baseline, since ingested trips have no zones."""
    parsed_df = feed.parse_messages(
        expectations.kept(checked_messages(spark, data_dir))
    )
    fares_df = parsed_df.filter(trips.is_measurable(rules)).select(
        "message_no",
        "vendor_id",
        hour_of_day("pickup_time").alias("hour_of_day"),
        trips.fare_per_mile().alias("fare_per_mile"),
        "fare_amount",
        "trip_distance",
    )
    group_keys = ("vendor_id", "hour_of_day")
    deviations_df = with_group_deviation(
        materialize(fares_df), group_keys, rules.min_route_trips
    )
    return deviations_df.drop("fare_amount", "trip_distance")


def feed_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the feed with the source trips, counting matched and unmatched trips per day."""
    source_df = trips.cast_trips(read_table(spark, data_dir, "trips"))
    return feed.reconcile(source_df, feed.parse_messages(_read_feed(spark, data_dir)))


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trip_feed", layouts.FEED_SCHEMA)


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_files(spark, table_path(data_dir, "trip_feed"), layouts.FEED_SCHEMA)


def _read_deduplicated_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    messages_df = _read_feed(spark, data_dir).drop("received_at")
    return duplicates.first_arrivals(messages_df).drop("copies")
