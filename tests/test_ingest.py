import shutil
from datetime import datetime, timedelta

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql.functions import col, expr, lit

from faresight.errors import ConfigurationError
from faresight.operators import duplicates, expectations
from faresight.plans import ingest, ingest_sql
from faresight.settings import FeedRules
from faresight.sources import layouts
from faresight.sources.folders import Folder
from faresight.sources.parquet import stream_files
from faresight.sources.tables import AppendFolder, StoredTable
from faresight.streaming.guard import BoundedDedupe
from faresight.streaming.ingest import Ingest
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    column,
    write_stream_file,
    feed_table,
    to_dataframe,
    message,
    run_sql,
)

SMALL_BATCH_RULES = FeedRules(batch_size=3)


@pytest.mark.parametrize(
    "policy, rejected",
    [
        ("batch", {3: "fare_out_of_range", 4: "passengers_missing"}),
        ("keep", {3: "fare_out_of_range"}),
        ("drop", {0: "fare_missing", 3: "fare_out_of_range", 4: "passengers_missing"}),
    ],
)
def test_validation_applies_missing_value_policy(spark, policy, rejected):
    messages = [
        message(0, fare_amount=None),
        message(1, fare_amount=1000.0, passenger_count=10.0),
        message(2, fare_amount=0.0, passenger_count=0.0),
        message(3, fare_amount=-0.01, passenger_count=11.0),
        message(4, passenger_count=None),
    ]
    rules = FeedRules(batch_size=3, missing_values=policy)
    validated_df = expectations.validate_in_batches(
        to_dataframe(spark, feed_table(messages)), 5, rules
    )
    rejected_df = expectations.filter_rejected(validated_df)
    assert dict(rejected_df.select("message_no", "failed_rule").collect()) == rejected


def test_output_is_independent_of_file_boundaries_and_restarts(
    spark, data_dir, tmp_path
):
    feed = pq.read_table(f"{data_dir}/trip_feed.parquet").sort_by("message_no")
    topic = tmp_path / "topic"
    output_dir = str(tmp_path / "out")
    for chunk in (feed[:37], feed[37:410]):
        write_stream_file(topic, chunk)
        Ingest(spark, output_dir).start(
            stream_files(spark, topic, layouts.FEED_SCHEMA)
        ).awaitTermination()
    write_stream_file(topic, feed[410:])
    for _ in range(2):
        job = Ingest(spark, output_dir)
        progress = job.run_to_end(stream_files(spark, topic, layouts.FEED_SCHEMA))
    assert_matches_sql(job.clean.read(), ingest_sql.CLEAN_MESSAGES, data_dir)
    assert_matches_sql(job.quarantine.read(), ingest_sql.QUARANTINE, data_dir)
    assert_matches_sql(job.audit.read(), ingest_sql.BATCH_OUTCOME, data_dir)
    summary_df = ingest.passenger_summary(spark, data_dir, f"{output_dir}/clean")
    assert_matches_sql(summary_df, ingest_sql.PASSENGER_SUMMARY, data_dir)
    (counts,) = run_sql(ingest_sql.DUPLICATE_COUNTS, data_dir).to_pylist()
    assert (progress.received, progress.blocked) == (
        counts["n_rows"],
        counts["blocked"],
    )
    assert progress.kept + progress.quarantined == counts["signatures"]


def test_fully_rejected_batch_writes_no_clean_file(spark, tmp_path):
    write_stream_file(
        tmp_path / "topic", feed_table(message(i, fare_amount=-1.0) for i in range(3))
    )
    job = Ingest(spark, str(tmp_path / "out"), SMALL_BATCH_RULES)
    progress = job.run_to_end(
        stream_files(spark, tmp_path / "topic", layouts.FEED_SCHEMA)
    )
    assert (progress.kept, progress.quarantined, progress.failed_batches) == (0, 3, 1)
    assert column(job.audit.read(), "outcome") == ["dropped"]
    assert not (tmp_path / "out" / "clean").exists()


@pytest.mark.parametrize("after_commit", [False, True])
def test_ingest_is_exactly_once_after_micro_batch_crash(
    spark, tmp_path, crash, after_commit
):
    topic = tmp_path / "topic"
    output_dir = str(tmp_path / "out")
    write_stream_file(topic, feed_table(map(message, range(4))))
    with crash(StoredTable, "overwrite", after_commit), pytest.raises(
        StreamingQueryException
    ):
        Ingest(spark, output_dir, SMALL_BATCH_RULES).run_to_end(
            stream_files(spark, topic, layouts.FEED_SCHEMA)
        )
    write_stream_file(
        topic, feed_table([message(3), message(4, total_amount=12.0), message(5)])
    )
    job = Ingest(spark, output_dir, SMALL_BATCH_RULES)
    progress = job.run_to_end(stream_files(spark, topic, layouts.FEED_SCHEMA))
    clean_rows = job.clean.read().select("message_no", "batch_no").collect()
    assert sorted(clean_rows) == [(0, 0), (1, 0), (2, 0), (3, 1), (5, 1)]
    assert (progress.received, progress.blocked, progress.kept) == (7, 2, 5)


def test_staged_files_are_committed_once_after_crash(spark, tmp_path, crash):
    topic = tmp_path / "topic"
    output_dir = str(tmp_path / "out")
    write_stream_file(
        topic, feed_table(message(i, fare_amount=i - 1.0) for i in range(6))
    )
    with crash(Folder, "set_modified"), pytest.raises(StreamingQueryException):
        Ingest(spark, output_dir, SMALL_BATCH_RULES).run_to_end(
            stream_files(spark, topic, layouts.FEED_SCHEMA)
        )
    job = Ingest(spark, output_dir, SMALL_BATCH_RULES)
    progress = job.run_to_end(stream_files(spark, topic, layouts.FEED_SCHEMA))
    assert column(job.clean.read(), "message_no") == [1, 2, 3, 4, 5]
    assert column(job.quarantine.read(), "message_no") == [0]
    assert column(job.audit.read(), "batch_no") == [0, 1]
    assert (progress.kept, progress.quarantined, progress.failed_batches) == (5, 1, 1)


def test_interrupted_commit_resumes_from_original_staging_dir(spark, tmp_path, crash):
    original_dir, retry_dir = (
        Folder(spark, tmp_path / "some drafts") / name for name in ("a=1", "a=2")
    )
    spark.range(4, numPartitions=2).write.parquet(original_dir.path)
    spark.range(4, 8).write.parquet(retry_dir.path)
    sink = AppendFolder(spark, str(tmp_path / "landed"))
    with crash(Folder, "set_modified"), pytest.raises(OSError):
        sink.adopt(0, original_dir)
    sink.adopt(0, retry_dir)
    assert column(sink.read(), "id") == [0, 1, 2, 3]


def test_micro_batch_is_cached_once_and_cleans_up_staging_files(
    spark, tmp_path, monkeypatch
):
    df_class, persisted_dfs = type(spark.range(0)), []
    original_persist = df_class.persist
    monkeypatch.setattr(
        df_class, "persist", lambda df: persisted_dfs.append(df) or original_persist(df)
    )
    write_stream_file(tmp_path / "topic", feed_table(map(message, range(3))))
    job = Ingest(spark, str(tmp_path / "out"), SMALL_BATCH_RULES)
    assert (
        job.run_to_end(
            stream_files(spark, tmp_path / "topic", layouts.FEED_SCHEMA)
        ).kept
        == 3
    )
    assert len(persisted_dfs) == 1 and not list((tmp_path / "out" / "drafts").iterdir())


def test_messages_after_interrupted_flush_start_new_batch(spark, tmp_path, crash):
    topic = tmp_path / "topic"
    job = Ingest(spark, str(tmp_path / "out"), SMALL_BATCH_RULES)
    write_stream_file(topic, feed_table([message(0)]))
    job.start(stream_files(spark, topic, layouts.FEED_SCHEMA)).awaitTermination()
    with crash(StoredTable, "overwrite"), pytest.raises(OSError):
        job.run_to_end(stream_files(spark, topic, layouts.FEED_SCHEMA))
    write_stream_file(topic, feed_table(map(message, (1, 2))))
    job.run_to_end(stream_files(spark, topic, layouts.FEED_SCHEMA))
    clean_rows = job.clean.read().select("message_no", "batch_no").collect()
    assert sorted(clean_rows) == [(0, 0), (1, 1), (2, 1)]


def test_existing_output_without_checkpoint_raises(spark, tmp_path):
    write_stream_file(tmp_path / "topic", feed_table([message(0)]))
    messages_df = stream_files(spark, tmp_path / "topic", layouts.FEED_SCHEMA)
    Ingest(spark, str(tmp_path / "out")).start(messages_df).awaitTermination()
    shutil.copytree(tmp_path / "out" / "waiting", tmp_path / "copy" / "waiting")
    with pytest.raises(ConfigurationError, match="no checkpoint"):
        Ingest(spark, str(tmp_path / "copy")).start(messages_df)


def test_missing_source_path_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        ingest.feed_ingest(spark, str(tmp_path))


def test_wire_ingest_matches_ingest_of_decoded_records(spark, data_dir, tmp_path):
    messages = pq.read_table(f"{data_dir}/trip_messages.parquet").sort_by("message_no")
    topic = tmp_path / "topic"
    registry = f"{data_dir}/feed_schemas.parquet"
    config = ingest.WireIngestConfig(str(topic), registry, str(tmp_path / "out"), 1)
    write_stream_file(topic, messages[:60])
    write_stream_file(topic, messages[60:130])
    config.job(spark).start(config.messages(spark))[-1].awaitTermination()
    write_stream_file(topic, messages[130:])
    job = config.job(spark)
    job.run_to_end(config.messages(spark))

    decoded_df = ingest.decode_messages(spark, data_dir)
    valid_df = decoded_df.filter("status = 'ok'").drop("status")
    pq.write_table(valid_df.toArrow(), tmp_path / "trip_feed.parquet")
    expected_clean = run_sql(
        f"SELECT message_no, batch_no FROM ({ingest_sql.CLEAN_MESSAGES})", tmp_path
    )
    assert_same_rows(
        job.read().drop("replayed"),
        to_dataframe(spark, expected_clean).join(valid_df, "message_no"),
    )
    undecodable_df = decoded_df.filter("status != 'ok'").select(
        "message_no", "status", "schema_no"
    )
    assert_same_rows(job.undecodable().drop("payload"), undecodable_df)


@pytest.mark.parametrize("every", [None, "100 milliseconds"])
def test_rate_limit_bounds_dedupe_state_updates_and_preserves_output_for_interleaved_backlog(
    spark, data_dir, tmp_path, every
):
    messages = pq.read_table(f"{data_dir}/trip_messages.parquet").sort_by("message_no")
    topic = tmp_path / "topic"
    registry = f"{data_dir}/feed_schemas.parquet"
    for offset in (2, 1, 0):
        write_stream_file(topic, messages[offset::3])
    config = ingest.WireIngestConfig(
        str(topic), registry, str(tmp_path / "out"), 1, 120
    )
    job = config.job(spark)
    for query in job.start(config.messages(spark), every):
        query.processAllAvailable() if every else query.awaitTermination()
        query.stop()
    state_updates = [
        op.numRowsUpdated
        for batch in query.recentProgress
        for op in batch.stateOperators
    ]
    progress = job.run_to_end(config.messages(spark))
    assert (
        len(state_updates) >= 3
        and max(state_updates) <= 120
        and progress.out_of_order == 0
    )
    assert_same_rows(
        job.read().drop("replayed"), ingest.message_ingest(spark, data_dir)
    )


def test_out_of_order_messages_are_ingested_and_reported(spark, tmp_path, caplog):
    job = Ingest(spark, str(tmp_path / "out"), SMALL_BATCH_RULES)
    for message_numbers in ((5, 6, 7), (1, 2, 6, 8)):
        write_stream_file(tmp_path / "topic", feed_table(map(message, message_numbers)))
        progress = job.run_to_end(
            stream_files(spark, tmp_path / "topic", layouts.FEED_SCHEMA)
        )
    assert (progress.kept, progress.out_of_order, progress.highest_message_no) == (
        6,
        2,
        8,
    )
    assert "2 messages came after number 7" in caplog.text


def test_dedupe_state_stores_only_one_count_per_signature(spark, tmp_path):
    job = Ingest(spark, str(tmp_path / "out"))
    for offset in (0, 600):
        large_messages = (
            message(offset + i, vendor_id="x" * 9999, total_amount=i % 5)
            for i in range(9)
        )
        write_stream_file(tmp_path / "topic", feed_table(large_messages))
        job.start(
            stream_files(spark, tmp_path / "topic", layouts.FEED_SCHEMA)
        ).awaitTermination()
    state_df = spark.read.format("statestore").load(
        str(tmp_path / "out" / "checkpoint")
    )
    assert sorted(state_df.select("value.*").collect()) == [
        (2,),
        (4,),
        (4,),
        (4,),
        (4,),
    ]


@pytest.mark.parametrize(
    "n_early", [200, None], ids=["while_running", "after_the_last_message"]
)
def test_messages_are_replayed_after_late_schema_registration(
    spark, data_dir, tmp_path, n_early
):
    messages = pq.read_table(f"{data_dir}/trip_messages.parquet").sort_by("message_no")
    schemas = pq.read_table(f"{data_dir}/feed_schemas.parquet").sort_by(
        "schema_version"
    )
    topic = tmp_path / "topic"
    registry = tmp_path / "registry"
    early_messages = messages[:n_early]
    config = ingest.WireIngestConfig(str(topic), str(registry), str(tmp_path / "out"))
    write_stream_file(registry, schemas[:-1])
    write_stream_file(topic, early_messages)
    job = config.job(spark)
    decode_query, ingest_query = job.start(config.messages(spark), "100 milliseconds")
    try:
        decode_query.processAllAvailable()
        _, n_pending = job.replay_counts()
        write_stream_file(registry, schemas[-1:])
        if n_early:
            write_stream_file(topic, messages[n_early:])
            decode_query.processAllAvailable()
        ingest_query.processAllAvailable()
    finally:
        decode_query.stop()
        ingest_query.stop()
    job.run_to_end(config.messages(spark))

    # The output must match a plain feed of the same records, renumbered in processing order.
    last_early_no = early_messages["message_no"][-1].as_py()
    late_schema_no = schemas["schema_no"][-1].as_py()
    decoded_df = ingest.decode_messages(spark, data_dir).withColumn(
        "replayed",
        (col("schema_no") == late_schema_no) & (col("message_no") <= last_early_no),
    )
    valid_pdf = decoded_df.filter("status = 'ok'").drop("status").toArrow().to_pandas()
    valid_pdf["is_after"] = valid_pdf.replayed | (valid_pdf.message_no > last_early_no)
    ordered_pdf = valid_pdf.sort_values(["is_after", "message_no"], ignore_index=True)
    ordered_pdf.assign(message_no=ordered_pdf.index).to_parquet(
        tmp_path / "trip_feed.parquet"
    )
    clean_pdf = run_sql(ingest_sql.CLEAN_MESSAGES, tmp_path).to_pandas()
    original_pdf = ordered_pdf.loc[clean_pdf.message_no]
    expected = zip(original_pdf.message_no, clean_pdf.batch_no, original_pdf.replayed)
    actual = job.read().select("message_no", "batch_no", "replayed").collect()
    assert sorted(actual) == sorted(expected) and any(row.replayed for row in actual)
    n_replayed = decoded_df.filter("replayed").count()
    assert job.replay_counts() == (n_replayed, n_pending - n_replayed)


def test_wire_ingest_queries_process_new_data_after_starting_on_empty_topic(
    spark, data_dir, tmp_path
):
    topic = tmp_path / "topic"
    registry = f"{data_dir}/feed_schemas.parquet"
    topic.mkdir()
    config = ingest.WireIngestConfig(str(topic), registry, str(tmp_path / "out"))
    job = config.job(spark)
    queries = job.start(config.messages(spark), every="200 milliseconds")
    try:
        write_stream_file(
            topic, pq.read_table(f"{data_dir}/trip_messages.parquet")[:150]
        )
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert column(job.landing.audit.read(), "rows_in") == [100]


def test_quarantine_job_is_idempotent(spark, data_dir, tmp_path):
    ingest.quarantine(spark, data_dir, str(tmp_path))
    rerun_df = ingest.quarantine(spark, data_dir, str(tmp_path))
    assert_matches_sql(rerun_df, ingest_sql.QUARANTINE, data_dir)


def test_bounded_dedupe_drops_recent_duplicates_and_evicts_expired_state(
    spark, tmp_path
):
    def make_message_at(minute, message_no, total_amount):
        received_at = datetime(2024, 3, 10, 1, 30) + timedelta(minutes=minute)
        return message(message_no, received_at=received_at, total_amount=total_amount)

    batches = [
        [
            make_message_at(5, 3, 0.0),
            make_message_at(0, 1, -0.0),
            make_message_at(0, 1, -0.0),
            make_message_at(6, 4, float("nan")),
            make_message_at(7, 5, None),
        ],
        [make_message_at(59, 6, 0.0), make_message_at(600, 7, 20.0)],
        [
            make_message_at(610, 8, 0.0),
            make_message_at(611, 9, 20.0),
            make_message_at(8, 10, 30.0),
            make_message_at(9, 11, 40.0),
            make_message_at(612, 12, 40.0),
        ],
    ]
    job = BoundedDedupe(spark, str(tmp_path / "out"))
    for batch in batches:
        write_stream_file(tmp_path / "topic", feed_table(batch))
        job.start(
            stream_files(spark, tmp_path / "topic", layouts.FEED_SCHEMA)
        ).awaitTermination()
    assert column(job.read(), "message_no") == [1, 4, 7, 8, 12]
    assert job.remembered.require().n_rows == 3


def test_bounded_dedupe_state_size_is_constant_across_multi_day_backlog_and_crash(
    spark, tmp_path, crash
):
    job = BoundedDedupe(spark, str(tmp_path / "out"))
    topic = tmp_path / "topic"
    for minutes in (range(1440), range(1400, 7 * 1440)):
        write_stream_file(topic, feed_table(map(message, minutes)))
        with crash(StoredTable, "overwrite"), pytest.raises(StreamingQueryException):
            job.start(
                stream_files(spark, topic, layouts.FEED_SCHEMA)
            ).awaitTermination()
        job.start(stream_files(spark, topic, layouts.FEED_SCHEMA)).awaitTermination()
        assert job.remembered.require().n_rows == 120
    assert column(job.read(), "message_no") == list(range(7 * 1440))


def test_bounded_dedupe_matches_exact_dedupe_on_backlog(spark, data_dir):
    expected_sql = f"SELECT * EXCLUDE copies FROM ({ingest_sql.DEDUPE_SIGNATURE})"
    assert_matches_sql(
        ingest.stream_dedupe_bounded(spark, data_dir), expected_sql, data_dir
    )


def test_bloom_filter_removes_all_duplicates_with_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(duplicates, "_BATCHES_PER_STRETCH", 2)
    messages_df = spark.range(90_000, numPartitions=2).select(
        col("id").alias("message_no"),
        expr("if(id % 3 = 0, NULL, string(id % 45000)) AS tpep_pickup_datetime"),
        lit(float("nan")).alias("total_amount"),
    )
    first_occurrences = {0} | {i for i in range(45_000) if i % 3}
    size = duplicates.BloomFilterSize.for_load(len(first_occurrences), 0.01)
    assert size.shards * size.bits_per_shard < 10 * len(first_occurrences)
    retained = column(
        duplicates.deduplicate_with_bloom_filter(messages_df, size), "message_no"
    )
    assert set(retained) <= first_occurrences and 0.99 * len(first_occurrences) < len(
        retained
    ) == len(set(retained))
    repartitioned_df = duplicates.deduplicate_with_bloom_filter(
        messages_df.repartition(7), size
    )
    assert column(repartitioned_df, "message_no") == retained


def test_approx_dedupe_retains_nearly_all_first_occurrences_in_sample_feed(
    spark, data_dir
):
    exact = run_sql(ingest_sql.DEDUPE_SIGNATURE, data_dir).drop_columns(
        ["received_at", "copies"]
    )
    approx_df = ingest.approx_dedupe(spark, data_dir)
    message_numbers = list(collect_by_key(approx_df, "message_no"))
    assert len(message_numbers) >= 0.99 * len(exact) - 5
    assert_same_rows(
        approx_df, exact.filter(pc.field("message_no").isin(message_numbers))
    )
