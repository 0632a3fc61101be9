"""Streaming jobs match their batch SQL results after split input, crashes and restarts."""

import shutil
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from faresight.plans import (
    deliveries,
    deliveries_sql,
    features,
    features_sql,
    ingest,
    ingest_sql,
)
from faresight.settings import TripRules
from faresight.sources.tables import AppendFolder, StoredTable
from tests.support import (
    assert_matches_sql,
    column,
    write_stream_file,
    trip,
    trip_table,
)

REPLACING = (StoredTable, "overwrite")
APPENDING = (AppendFolder, "append")
UPSERT_METHOD = (StoredTable, "upsert")
STREAMS = [
    (ingest.stream_quality_monitor, "trip_feed", REPLACING, ingest_sql.HOURLY_QUALITY),
    (
        features.stream_route_baseline,
        "trips",
        UPSERT_METHOD,
        features_sql.ROUTE_BASELINE,
    ),
    (
        deliveries.stream_drift_monitor,
        "trips_next",
        UPSERT_METHOD,
        deliveries_sql.STREAM_DRIFT_MONITOR,
    ),
    (
        deliveries.stream_score_trips,
        "trips_next",
        APPENDING,
        deliveries_sql.STREAM_SCORE_TRIPS,
    ),
]


@pytest.mark.parametrize(
    "job, source, writer, statement", STREAMS, ids=[job.__name__ for job, *_ in STREAMS]
)
def test_stream_matches_batch_sql_after_crash_and_restart(
    spark, data_dir, tmp_path, crash, job, source, writer, statement
):
    for name in {"trips", "forest_nodes"} - {source}:
        shutil.copy(f"{data_dir}/{name}.parquet", tmp_path)
    table = pq.read_table(f"{data_dir}/{source}.parquet")
    # Keep messages in sequence; sort trips by amount to spread each day and route across batches.
    table = table.sort_by("message_no" if source == "trip_feed" else "total_amount")
    input_dir = tmp_path / f"{source}.parquet"
    output_dir = str(tmp_path / "out")

    write_stream_file(input_dir, table[: len(table) // 3])
    with crash(*writer, after=True), pytest.raises(StreamingQueryException):
        job(spark, str(tmp_path), output_dir)
    write_stream_file(input_dir, table[len(table) // 3 :])
    # A restart must not depend on the source tables of the persisted model.
    for name in {"trips", "forest_nodes"} - {source}:
        (tmp_path / f"{name}.parquet").unlink()
    assert_matches_sql(job(spark, str(tmp_path), output_dir), statement, data_dir)


def test_message_alerts_reuse_model_after_restart(spark, larger_data_dir, tmp_path):
    input_dir = tmp_path / "data"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    for name in ("trips", "forest_nodes", "feed_schemas"):
        shutil.copy(f"{larger_data_dir}/{name}.parquet", input_dir)
    messages = pq.read_table(f"{larger_data_dir}/trip_messages.parquet").sort_by(
        "message_no"
    )
    write_stream_file(input_dir / "trip_messages.parquet", messages[:2000])
    deliveries.message_alerts(spark, str(input_dir), output_dir)
    write_stream_file(input_dir / "trip_messages.parquet", messages[2000:])
    for name in ("trips", "forest_nodes"):
        shutil.move(input_dir / f"{name}.parquet", tmp_path)
    outcomes_df = deliveries.message_alerts(spark, str(input_dir), output_dir)

    clean_messages = spark.read.parquet(f"{output_dir}/clean").toArrow()
    pq.write_table(clean_messages, tmp_path / "clean_messages.parquet")
    assert_matches_sql(outcomes_df, deliveries_sql.MESSAGE_ALERTS, tmp_path)
    assert set(column(outcomes_df, "outcome")) == {
        "no_route",
        "unfit",
        "flagged",
        "normal",
    }


def test_stream_warns_on_trips_after_window_and_follow_until_includes_them(
    spark, data_dir, tmp_path, caplog
):
    for name in ("trips", "forest_nodes"):
        shutil.copy(f"{data_dir}/{name}.parquet", tmp_path)
    pickups = (datetime(2024, 2, 29, 23), datetime(2024, 3, 1), datetime(2024, 3, 31))
    write_stream_file(
        tmp_path / "trips_next.parquet", trip_table(map(trip, range(3), pickups))
    )
    assert column(deliveries.stream_score_trips(spark, str(tmp_path)), "trip_id") == [0]
    assert "2 trips were picked up after the window" in caplog.text
    rules = TripRules(follow_until=date(2024, 3, 31))
    scored_df = deliveries.stream_score_trips(spark, str(tmp_path), rules=rules)
    assert column(scored_df, "trip_id") == [0, 1, 2]
