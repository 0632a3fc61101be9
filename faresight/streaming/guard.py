"""Streaming deduplication of trips, with either unbounded or time-bounded state."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest
from pyspark.sql.streaming import StreamingQuery

from faresight.functions.clock import timestamp_ntz_lit
from faresight.functions.logic import holds
from faresight.operators.duplicates import first_arrivals, signature
from faresight.operators.feed import normalize_nans
from faresight.operators.lookup import GroupLookup
from faresight.sources import layouts
from faresight.sources.scratch import cached, checkpoint
from faresight.sources.tables import AppendFolder, StoredTable
from faresight.streaming import queries

log = logging.getLogger(__name__)


def deduplicate_stream(messages: DataFrame) -> DataFrame:
    """Return an update-mode stream of the messages unioned with counts of duplicate signatures.

    Cache each micro-batch and read it with :func:`get_all_messages` and :func:`passed`.

    Signatures never expire, but the state holds only a count for each, and the messages
    themselves are not shuffled. ``dropDuplicates`` would keep an arbitrary duplicate within a
    micro-batch and shuffle all copies to a single task.
    """
    messages = normalize_nans(messages)
    counts_df = messages.groupBy(signature().alias("signature")).agg(
        count("*").alias("times_seen")
    )
    return messages.unionByName(
        counts_df.filter("times_seen > 1"), allowMissingColumns=True
    )


def get_all_messages(batch_df: DataFrame) -> DataFrame:
    """Return all messages in a :func:`deduplicate_stream` micro-batch, including duplicates."""
    return batch_df.filter("times_seen IS NULL").drop("signature", "times_seen")


def passed(batch_df: DataFrame, order: Sequence[str] = ("message_no",)) -> DataFrame:
    """Return the first message for each new signature in a :func:`deduplicate_stream` micro-batch.

    A duplicated signature is new if all of its copies are in this micro-batch. Calling this
    commits the deduplication state, so it must also be called when a micro-batch is retried.
    """
    counts_df = batch_df.filter("times_seen IS NOT NULL").select(
        "signature", "times_seen"
    )
    duplicate_lookup = GroupLookup(counts_df, ["signature"], "times_seen")
    flagged_df = duplicate_lookup.attach(
        get_all_messages(batch_df).withColumn("signature", signature())
    )
    candidates_df = first_arrivals(
        flagged_df.filter("times_seen IS NOT NULL").drop("signature"), order
    )
    first_seen_df = checkpoint(
        candidates_df.filter("copies = times_seen").drop("copies", "times_seen")
    )
    return get_all_messages(flagged_df).unionByName(first_seen_df)


class BoundedDedupe:
    """Deduplicates a feed with bounded state and appends the result to ``folder/passed``.

    Signatures expire as the feed's ``received_at`` advances, so a later duplicate is emitted
    again, but never within ``ttl`` of the last emitted copy. Messages that lag an earlier
    micro-batch by ``ttl`` or more are dropped as late data and do not affect the state.

    State is stored in the small ``remembered`` table. A watermark would evict signatures only after
    a micro-batch, so a months-long backlog would be loaded into the state store in full.
    """

    def __init__(
        self, spark: SparkSession, folder: str, ttl: timedelta = timedelta(hours=1)
    ):
        self.remembered = StoredTable(
            spark, f"{folder}/remembered", keep=queries.RETAINED_VERSIONS
        )
        self._passed = AppendFolder(spark, f"{folder}/passed")
        self._spark = spark
        self._folder = folder
        self._memory = ttl

    def start(self, messages: DataFrame, every: str | None = None) -> StreamingQuery:
        if not self._passed.is_empty():
            queries.require_checkpoint(self._spark, self._folder)
        return queries.start(
            messages.writeStream.foreachBatch(self._take), self._folder, every
        )

    def read(self) -> DataFrame:
        return self._passed.read(layouts.FEED_SCHEMA)

    def _take(self, messages: DataFrame, micro_batch_id: int) -> None:
        state = self.remembered.current()
        if state and micro_batch_id <= state.notes["micro_batch"]:
            return
        received_at = col("received_at")
        prev_max_ts = timestamp_ntz_lit(
            state and datetime.fromisoformat(state.notes["clock"])
        )
        is_late = holds(received_at <= prev_max_ts - self._memory)
        n_late, max_ts = messages.agg(
            count_if(is_late), greatest(F.max(received_at), prev_max_ts)
        ).first()
        if max_ts is None:
            return
        if n_late:
            log.warning(
                "dropped %d messages that lag by %s or more", n_late, self._memory
            )

        deduped_df = first_arrivals(messages.filter(~is_late)).withColumn(
            "signature", signature()
        )
        state_cols = ("signature", "received_at")
        state_df = (
            state.read(messages.sparkSession)
            if state
            else deduped_df.select(*state_cols).limit(0)
        )
        with cached(deduped_df.join(state_df, "signature", "left_anti")) as new_df:
            self._passed.append(micro_batch_id, new_df.select(*messages.columns))
            # Retain twice the TTL: a message can be almost one TTL late and needs one TTL of lookback.
            is_retained = received_at > timestamp_ntz_lit(max_ts) - 2 * self._memory
            next_state_df = (
                state_df.union(new_df.select(*state_cols))
                .filter(is_retained)
                .hint("rebalance")
            )
            metadata = {"micro_batch": micro_batch_id, "clock": max_ts.isoformat()}
            self.remembered.overwrite(next_state_df, notes=metadata)
