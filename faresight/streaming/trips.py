"""Stream trip files and report trips excluded for falling after the configured date window."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if
from pyspark.sql.streaming import StreamingQuery

from faresight.settings import TripRules
from faresight.sources import layouts
from faresight.sources.parquet import stream_files

log = logging.getLogger(__name__)


def read_trip_stream(spark: SparkSession, path: str, rules: TripRules) -> DataFrame:
    """Stream raw trips from ``path``.

    The observed metric ``window.later`` counts pickups after ``rules.last_day``.
    """
    is_after_window = col("tpep_pickup_datetime").cast("date") > rules.last_day
    raw_df = stream_files(spark, path, layouts.TRIP_FILE_SCHEMA)
    return raw_df.observe("window", count_if(is_after_window).alias("later"))


def finish(query: StreamingQuery) -> None:
    """Wait for a :func:`read_trip_stream` query to end and warn about trips after the window."""
    query.awaitTermination()
    window_metrics = (
        progress.observedMetrics.get("window") for progress in query.recentProgress
    )
    if n_after_window := sum(metrics.later for metrics in window_metrics if metrics):
        log.warning(
            "%d trips were picked up after the window and are left out", n_after_window
        )
