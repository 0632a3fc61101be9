"""Tests for correctness under data skew.

A single hot key (route, pickup time or deduplication signature) accounts for a third of all rows.
"""

import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from faresight.plans import (
    anomalies,
    anomalies_sql,
    drift,
    drift_sql,
    features,
    features_sql,
    ingest,
    ingest_sql,
)
from tests.support import assert_matches_sql, feed_table, message, trip, trip_table

N_ROWS = 12_000

JOBS = {
    features.silver_features: features_sql.SILVER_FEATURES,
    features.mean_of_ratios_contrast: features_sql.MEAN_OF_RATIOS_CONTRAST,
    anomalies.zscore_flags: anomalies_sql.ZSCORE_FLAGS,
    drift.psi_bins: drift_sql.PSI_BINS,
    ingest.duplicate_counts: ingest_sql.DUPLICATE_COUNTS,
    ingest.feed_ingest: ingest_sql.CLEAN_MESSAGES,
}


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory):
    rng = random.Random(8)

    def make_trip(trip_id):
        if trip_id % 3 == 0:
            return trip(trip_id, datetime(2024, 1, 26, 9))
        return trip(
            trip_id,
            datetime(2024, 1, 1) + timedelta(seconds=rng.randrange(31 * 86400)),
            minutes=rng.randrange(60),
            trip_distance=rng.randrange(1, 900) / 100,
            fare_amount=rng.randrange(300, 9000) / 100,
            pulocationid=rng.randrange(40),
            dolocationid=rng.randrange(40),
        )

    def make_message(message_no):
        if message_no % 3 == 0:
            return message(message_no, tpep_pickup_datetime=None, total_amount=None)
        return message(
            message_no, passenger_count=rng.choices([1.0, None, 11.0], [200, 10, 1])[0]
        )

    output_dir = tmp_path_factory.mktemp("skewed")
    pq.write_table(
        trip_table(map(make_trip, range(N_ROWS))), output_dir / "trips.parquet"
    )
    pq.write_table(
        feed_table(map(make_message, range(N_ROWS))), output_dir / "trip_feed.parquet"
    )
    return str(output_dir)


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_sql_on_skewed_data(spark, skewed_dir, job):
    assert_matches_sql(job(spark, skewed_dir), JOBS[job], skewed_dir)
