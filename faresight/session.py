"""Spark session setup and concurrent execution of independent actions."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of each expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Reuse generated code and workers across job passes and streaming micro-batches.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Trip files are highly compressed, so even a few megabytes benefit from multiple tasks.
    "spark.sql.files.openCostInBytes": "1m",
}

_MAX_CONCURRENT_ACTIONS = 16


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with this library's defaults. Jobs also run on any other session."""
    builder = SparkSession.builder.appName("faresight")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(options or {})}).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently to make use of idle cores.

    Results are returned in input order. Exceptions are raised only after all actions finish.
    """
    with ThreadPoolExecutor(max_workers=_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
