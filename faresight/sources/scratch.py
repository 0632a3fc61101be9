"""Intermediate results, stored in the cluster's shared directory to survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress
from typing import Any

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from faresight.errors import ConfigurationError
from faresight.sources.folders import Folder

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_session_folder_lock = threading.Lock()
_materialized_folders: list[Folder] = []


def session_folder(spark: SparkSession) -> str:
    """This application's own subfolder of ``spark.checkpoint.dir``.

    Only a local session may do without the setting; it gets a folder that goes at its end.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
    with _session_folder_lock:
        current_dir = sc.getCheckpointDir()
        if configured_dir and not (
            current_dir and Folder(spark, configured_dir).holds(current_dir)
        ):
            sc.setCheckpointDir(configured_dir)
        elif not current_dir:
            if not sc.master.startswith("local"):
                raise ConfigurationError(
                    f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
                )
            temp_dir = tempfile.mkdtemp(prefix="faresight-")
            atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
            sc.setCheckpointDir(temp_dir)
        return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{session_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a large DataFrame as Parquet so that later scans read only what they need.

    The files are deleted when the process exits.
    """
    scratch_dir = Folder(rows.sparkSession, scratch_path(rows.sparkSession, "rows"))
    _materialized_folders.append(scratch_dir)
    return _write_and_read(rows, scratch_dir.path)


@atexit.register
def _drop_materialized() -> None:
    with suppress(Py4JError, OSError):
        while _materialized_folders:
            _materialized_folders.pop().discard()


@contextmanager
def materialized(
    rows: DataFrame, partition_by: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files when the ``with`` block exits."""
    scratch_dir = Folder(rows.sparkSession, scratch_path(rows.sparkSession, "rows"))
    try:
        yield _write_and_read(rows, scratch_dir.path, partition_by)
    finally:
        scratch_dir.discard()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Partitions lost with an executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _write_and_read(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a summary table to truncate its lineage."""
    session_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`checkpoint` and collect the named aggregate metrics in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return checkpointed_df, observation.get
