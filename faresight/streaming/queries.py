"""Shared helpers for starting streaming queries consistently across jobs."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from faresight.errors import ConfigurationError
from faresight.sources.folders import Folder

# Number of table versions a running stream retains for slow readers.
RETAINED_VERSIONS = 20

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_session_conf_lock = threading.Lock()


def start(writer: DataStreamWriter, folder: str, every: str | None) -> StreamingQuery:
    """Start or resume a query with its checkpoint under the job's ``folder``.

    With a trigger interval such as ``"1 minute"``, the query runs until stopped. Without one, it
    processes all available data and terminates.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def require_checkpoint(spark: SparkSession, folder: str) -> None:
    """Raise if the checkpoint is missing for a job that already has output.

    Micro-batch IDs would restart at 0, and new micro-batches would be treated as already written.
    """
    if not (Folder(spark, folder) / "checkpoint").exists():
        raise ConfigurationError(
            f"{folder} has output but no checkpoint; start in a new folder"
        )


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for queries started in this block, so their state can exceed executor memory.

    A state store provider already configured on the session takes precedence.
    """
    with _session_conf_lock:
        if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None):
            yield
            return
        spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
        try:
            yield
        finally:
            spark.conf.unset(_STATE_STORE_PROVIDER_KEY)
