"""Feed ingestion: deduplicate messages, validate them in batches and quarantine invalid rows."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, nullif, when
from pyspark.sql.streaming import StreamingQuery

from faresight.errors import DataCheckError
from faresight.operators import expectations
from faresight.session import run_concurrently
from faresight.settings import FeedRules
from faresight.sources import wire
from faresight.sources.folders import Folder
from faresight.sources.scratch import cached
from faresight.sources.tables import AppendFolder, StoredTable
from faresight.streaming import guard, queries

log = logging.getLogger(__name__)

_CLEAN_SCHEMA = (
    f"message_no bigint, batch_no bigint, {wire.RECORD_SCHEMA}, replayed boolean"
)
_FLUSH_MARKER = "_flushing.json"
_DRAFT_FOLDERS = ["is_due", "failed_rule"]
_CLEAN_FILES = "failed_rule=none"
_DECODED_SCHEMA = f"""
    message_no bigint, received_at timestamp_ntz, payload binary, {wire.RECORD_SCHEMA},
    status string, replayed boolean, intake_no bigint
"""


@dataclass(frozen=True)
class IngestProgress:
    """The current ingestion position and cumulative counts.

    ``out_of_order`` counts messages that passed deduplication after a higher-numbered message.
    """

    micro_batch: int = -1
    next_batch_no: int = 0
    received: int = 0
    blocked: int = 0
    kept: int = 0
    quarantined: int = 0
    failed_batches: int = 0
    highest_message_no: int | None = None
    out_of_order: int = 0


class Ingest:
    """Ingests decoded messages into ``clean``, ``quarantine`` and ``audit`` under ``folder``.

    Validation batches have a fixed message count, independent of micro-batch boundaries. Rows of
    a partial batch are buffered in a small table until the next micro-batch. Publishing that
    table with the :class:`IngestProgress` commits the micro-batch. Until then, retries are
    idempotent, because the micro-batch's output is keyed by its first batch number.

    Within a micro-batch, messages are ordered by the ``order`` columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: FeedRules = FeedRules(),
        order: Sequence[str] = ("message_no",),
    ):
        self.clean = AppendFolder(spark, f"{folder}/clean")
        self.quarantine = AppendFolder(spark, f"{folder}/quarantine")
        self.audit = AppendFolder(spark, f"{folder}/audit")
        self._waiting = StoredTable(
            spark, f"{folder}/waiting", keep=queries.RETAINED_VERSIONS
        )
        self._drafts = Folder(spark, folder) / "drafts"
        self._spark = spark
        self._folder = folder
        self._rules = rules
        self._order = order

    @property
    def progress(self) -> IngestProgress:
        pending = self._waiting.current()
        return IngestProgress(**pending.notes) if pending else IngestProgress()

    def start(self, messages: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query. Rows of a partial batch stay buffered when it stops."""
        if self._waiting.current():
            queries.require_checkpoint(self._spark, self._folder)
        writer = (
            guard.deduplicate_stream(messages)
            .writeStream.outputMode("update")
            .foreachBatch(self._take)
        )
        with queries.state_on_disk(self._spark):
            return queries.start(writer, self._folder, every)

    def run_to_end(self, messages: DataFrame) -> IngestProgress:
        """Ingest a bounded input and flush the final partial batch."""
        self.start(messages).awaitTermination()
        self._flush()
        return self.progress

    def _take(self, batch_df: DataFrame, micro_batch_id: int) -> None:
        with cached(batch_df):
            deduped_df = guard.passed(batch_df, self._order).drop("received_at")
            self._complete_interrupted_flush()
            progress = self.progress
            if micro_batch_id <= progress.micro_batch:
                return
            message_no = col("message_no")
            prev_max = lit(progress.highest_message_no)
            aggs = (
                count("*"),
                count_if(message_no < prev_max),
                greatest(F.max(message_no), prev_max),
            )
            n_received, (n_unique, n_out_of_order, max_message_no) = run_concurrently(
                batch_df.sparkSession,
                guard.get_all_messages(batch_df).count,
                deduped_df.agg(*aggs).first,
            )
            if n_out_of_order:
                log.warning(
                    "%d messages came after number %d",
                    n_out_of_order,
                    progress.highest_message_no,
                )
            updated_progress = replace(
                progress,
                micro_batch=micro_batch_id,
                received=progress.received + n_received,
                blocked=progress.blocked + n_received - n_unique,
                highest_message_no=max_message_no,
                out_of_order=progress.out_of_order + n_out_of_order,
            )
            self._fill_batches(deduped_df, n_unique, updated_progress)

    def _fill_batches(
        self, df: DataFrame, n_rows: int, progress: IngestProgress
    ) -> None:
        if pending := self._waiting.current():
            pending_df = pending.read(df.sparkSession).drop("batch_no", "failed_rule")
            df = df.unionByName(pending_df, allowMissingColumns=True)
            n_rows += pending.n_rows
        first_batch_no = progress.next_batch_no
        n_full_batches = n_rows // self._rules.batch_size
        validated_df = expectations.validate_in_batches(
            df, n_rows, self._rules, first_batch_no, self._order
        )
        if n_full_batches:
            self._land(validated_df, n_full_batches, progress)
        else:
            self._commit(validated_df, progress)

    def _land(
        self, validated_df: DataFrame, n_batches: int, progress: IngestProgress
    ) -> None:
        """Publish the next ``n_batches`` and commit the remaining rows as pending.

        Rows are staged in one pass, partitioned by failed rule, so no caching is needed. The audit
        and quarantine outputs are derived from the staged data, and the clean files are just moved.
        """
        part_no = progress.next_batch_no
        next_batch_no = progress.next_batch_no + n_batches
        spark = validated_df.sparkSession
        staging_dir = self._drafts.fresh("rows")
        df = validated_df.withColumn("is_due", col("batch_no") < next_batch_no)
        df.fillna("none", "failed_rule").write.parquet(
            staging_dir.path, partitionBy=_DRAFT_FOLDERS
        )
        staged_df = spark.read.schema(df.schema).parquet(staging_dir.path)
        staged_df = staged_df.withColumn(
            "failed_rule", nullif("failed_rule", lit("none"))
        )
        ready_df = staged_df.filter("is_due").drop("is_due")
        ready_dir = staging_dir / "is_due=true"

        metrics = {
            "failed": count_if(col("outcome") != "clean"),
            "kept": F.sum("rows_kept"),
            "rejected": F.sum("rows_dropped"),
        }
        audit_df = expectations.audit_batches(ready_df, self._rules)
        writes = [partial(self.audit.append, part_no, audit_df, metrics)]
        if ready_dir.names() != [_CLEAN_FILES]:
            writes.append(
                partial(
                    self.quarantine.append,
                    part_no,
                    expectations.filter_rejected(ready_df),
                )
            )
        run_concurrently(spark, *writes)
        n_failed, n_valid, n_rejected = map(self.audit.facts(part_no).get, metrics)
        if n_valid:
            self.clean.adopt(part_no, ready_dir / _CLEAN_FILES)
        if n_failed:
            log.warning(
                "rejected %d rows in %d of %d batches", n_rejected, n_failed, n_batches
            )
        updated_progress = replace(
            progress,
            next_batch_no=next_batch_no,
            kept=progress.kept + n_valid,
            quarantined=progress.quarantined + n_rejected,
            failed_batches=progress.failed_batches + n_failed,
        )
        self._commit(staged_df.filter("NOT is_due").drop("is_due"), updated_progress)
        staging_dir.discard()

    def _commit(self, pending_df: DataFrame, progress: IngestProgress) -> None:
        self._waiting.overwrite(pending_df, notes=asdict(progress))
        log.info("ingest: %s", progress)

    def _flush(self) -> None:
        """Flush the partial batch. A marker file keeps later messages out of it, even after a crash."""
        pending = self._waiting.current()
        if pending is None or pending.n_rows == 0:
            return
        folder = Folder(self._spark, pending.path)
        if not (folder / _FLUSH_MARKER).exists():
            folder.write_json(_FLUSH_MARKER, {})
        self._land(pending.read(self._spark), 1, IngestProgress(**pending.notes))

    def _complete_interrupted_flush(self) -> None:
        pending = self._waiting.current()
        if pending and (Folder(self._spark, pending.path) / _FLUSH_MARKER).exists():
            self._flush()


@dataclass(frozen=True)
class DecodeProgress:
    """The current decoding position: parts written and the schema IDs known for the latest part."""

    micro_batch: int = -1
    n_parts: int = 0
    schemas: Sequence[int] = ()


class WireIngest:
    """Ingests wire-format messages in two stages, each a streaming query with its own checkpoint.

    The first stage decodes all available messages into one part of ``folder/decoded``, retaining
    the payload of any that cannot be decoded. It reloads the registry each time and, if schemas
    were added, replays the messages that were waiting for them into the same part.

    The second stage runs :class:`Ingest` on the decoded messages, ordered by part and ``message_no``.
    ``files_per_trigger`` limits its micro-batch size. When set, parts are sorted into files of at
    most ``messages_per_file`` messages, so the limit affects throughput but not the result.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        read_registry: Callable[[], wire.Registry],
        rules: FeedRules = FeedRules(),
        files_per_trigger: int | None = None,
        messages_per_file: int = 1_000_000,
    ):
        self.landing = Ingest(spark, folder, rules, order=("intake_no", "message_no"))
        self._decoded = AppendFolder(spark, f"{folder}/decoded")
        self._spark = spark
        self._decoding_folder = f"{folder}/decoding"
        self._read_registry = read_registry
        self._files_per_trigger = files_per_trigger
        self._messages_per_file = messages_per_file

    def start(
        self, messages: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start or resume both stages. Without a trigger interval, they run sequentially."""
        decode_query = self._start_decoding(messages, every)
        return [decode_query, self.landing.start(self._sound_messages(), every)]

    def run_to_end(self, messages: DataFrame) -> IngestProgress:
        """Ingest a bounded input and flush the final partial batch."""
        self._start_decoding(messages, None)
        return self.landing.run_to_end(self._sound_messages())

    def undecodable(self) -> DataFrame:
        """Return dead-letter messages with status and payload, including those awaiting a schema."""
        dead_letter_df = self._decoded.read(_DECODED_SCHEMA).filter(
            col("status") != "ok"
        )
        unresolved_df = dead_letter_df.filter(
            ~_is_awaiting_schema(self._intake().schemas)
        )
        return unresolved_df.select(
            "message_no", "status", "schema_no", "payload"
        ).distinct()

    def replay_counts(self) -> tuple[int, int]:
        """Return the number of replayed messages and the number still awaiting a schema."""
        replayed_df = (
            self._decoded.read(_DECODED_SCHEMA)
            .filter("replayed")
            .select("message_no")
            .distinct()
        )
        pending_df = self.undecodable().filter(col("status") == "unknown_schema")
        return tuple(run_concurrently(self._spark, replayed_df.count, pending_df.count))

    def read(self) -> DataFrame:
        """Read the clean output. ``replayed`` flags messages that had to wait for their schema."""
        return self.landing.clean.read(_CLEAN_SCHEMA).drop("intake_no")

    def clean_stream(self) -> DataFrame:
        """Read the clean output as a stream."""
        return self.landing.clean.stream(_CLEAN_SCHEMA)

    def _start_decoding(self, messages: DataFrame, every: str | None) -> StreamingQuery:
        if (last_part_no := self._decoded.last_part()) is not None:
            queries.require_checkpoint(self._spark, self._decoding_folder)
            self._decoded.settle(last_part_no)
        writer = messages.writeStream.foreachBatch(self._take)
        query = queries.start(writer, self._decoding_folder, every)
        if every is None:
            query.awaitTermination()
            self._decode(None, self._intake().micro_batch)
        return query

    def _take(self, messages: DataFrame, micro_batch_id: int) -> None:
        if micro_batch_id > self._intake().micro_batch:
            self._decode(messages, micro_batch_id)

    def _decode(self, messages: DataFrame | None, micro_batch_id: int) -> None:
        """Decode any new messages, plus those whose schema is newly registered, into a new part."""
        progress = self._intake()
        registry = self._read_registry()
        if missing_schemas := set(progress.schemas) - registry.keys():
            raise DataCheckError(
                f"the schemas {sorted(missing_schemas)} have gone from the registry"
            )
        input_dfs = (
            [] if messages is None else [_to_ingest_rows(messages, replayed=False)]
        )
        if new_schemas := progress.n_parts and sorted(
            registry.keys() - progress.schemas
        ):
            replay_df = self._decoded.read().filter(_is_awaiting_schema(new_schemas))
            input_dfs.append(_to_ingest_rows(replay_df, replayed=True))
        if not input_dfs:
            return
        combined_df = reduce(DataFrame.union, input_dfs)
        if self._files_per_trigger:
            combined_df = combined_df.orderBy("message_no")
        payload = when(col("status") != "ok", col("payload"))
        derived_cols = {
            "payload": payload,
            "intake_no": lit(progress.n_parts).cast("bigint"),
        }
        decoded_df = wire.decode(combined_df, registry).withColumns(derived_cols)
        metadata = asdict(
            DecodeProgress(micro_batch_id, progress.n_parts + 1, sorted(registry))
        )
        self._decoded.append(
            progress.n_parts,
            decoded_df,
            {},
            {"intake": metadata},
            self._messages_per_file,
        )
        if new_schemas:
            log.info(
                "new schemas %s: %d messages replayed, %d wait",
                new_schemas,
                *self.replay_counts(),
            )

    def _intake(self) -> DecodeProgress:
        part_no = self._decoded.last_part()
        return (
            DecodeProgress()
            if part_no is None
            else DecodeProgress(**self._decoded.facts(part_no)["intake"])
        )

    def _sound_messages(self) -> DataFrame:
        decoded_df = self._decoded.stream(_DECODED_SCHEMA, self._files_per_trigger)
        return decoded_df.filter(col("status") == "ok").drop("payload", "status")


def _to_ingest_rows(messages: DataFrame, replayed: bool) -> DataFrame:
    projected_df = messages.select("message_no", "received_at", "payload")
    return projected_df.withColumn("replayed", lit(replayed))


def _is_awaiting_schema(schema_ids: Sequence[int]) -> Column:
    return (col("status") == "unknown_schema") & col("schema_no").isin(*schema_ids)
