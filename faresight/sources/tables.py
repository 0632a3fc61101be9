"""Crash-safe Parquet outputs that tolerate interrupted writes.

Both output types treat published files as immutable, so readers never see a partial result and a
failed write never corrupts the previous one.
"""

from __future__ import annotations

import posixpath
import re
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit, max_by, struct
from pyspark.sql.types import StructType

from faresight.errors import MissingTableError
from faresight.sources.folders import Folder
from faresight.sources.small import create_local_dataframe

_VERSION_GLOB = "v" + "[0-9]" * 9
_MANIFEST = "_manifest.json"


@dataclass(frozen=True)
class Version:
    """A committed snapshot of a :class:`StoredTable`: a Parquet directory and its metadata."""

    path: str
    schema: dict
    n_rows: int
    metrics: dict[str, Any]
    notes: dict[str, Any]

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(StructType.fromJson(self.schema)).parquet(self.path)


class StoredTable:
    """A single-writer table where every write creates a new full snapshot.

    Each version is written to the next numbered subdirectory and committed by writing its
    manifest last. ``producer`` names the job to run if the table is missing.

    Older versions are retained for readers that still use them. Streaming jobs write one version
    per micro-batch and set ``keep`` to limit how many are retained. The limit applies only to
    versions written by this instance.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        producer: str = "the job that writes it",
        keep: int | None = None,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._written_by = producer
        self._keep = keep
        self._own_versions: list[Folder] = []

    def current(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        return next(
            filter(None, map(self.version, reversed(self.version_names()))), None
        )

    def version(self, name: str) -> Version | None:
        """Return the named version, or None if it is not committed."""
        version_dir = self._folder / name
        manifest = version_dir.read_json(_MANIFEST)
        return manifest and Version(version_dir.path, **manifest)

    def version_names(self) -> list[str]:
        """List all version names, including uncommitted ones, oldest first."""
        return self._folder.names(_VERSION_GLOB)

    def require(self) -> Version:
        """Return the latest committed version, or raise an error naming the job to run first."""
        if version := self.current():
            return version
        raise MissingTableError(
            f"{self._folder.path} is absent: run {self._written_by} first"
        )

    def read(self) -> DataFrame:
        return self.require().read(self._spark)

    def overwrite(
        self,
        df: DataFrame,
        metrics: Mapping[str, Column] | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> Version:
        """Replace the table's contents by committing ``df`` as a new version.

        ``metrics`` are aggregates computed during the write. They are committed together with
        the data and the custom metadata in ``notes``.
        """
        existing_versions = self.version_names()
        version_dir = (
            self._folder
            / f"v{int(existing_versions[-1][1:]) + 1 if existing_versions else 1:09d}"
        )
        write_metrics = _write(df, version_dir, metrics)
        manifest = {
            "schema": df.schema.jsonValue(),
            "n_rows": write_metrics.pop("n_rows"),
            "metrics": write_metrics,
            "notes": dict(notes or {}),
        }
        version_dir.write_json(_MANIFEST, manifest)
        self._own_versions.append(version_dir)
        if self._keep and len(self._own_versions) > self._keep:
            self._own_versions.pop(0).discard()
        return Version(version_dir.path, **manifest)

    def upsert(self, updates_df: DataFrame, keys: Sequence[str]) -> Version:
        """Insert or replace rows by ``keys``. ``updates_df`` must have one row per key."""
        current_version = self.current()
        if current_version is None:
            return self.overwrite(updates_df)
        combined_df = (
            current_version.read(updates_df.sparkSession)
            .withColumn("is_change", lit(False))
            .unionByName(updates_df.withColumn("is_change", lit(True)))
        )
        latest_record = max_by(struct(*updates_df.columns), "is_change").alias("newest")
        return self.overwrite(
            combined_df.groupBy(*keys).agg(latest_record).select("newest.*")
        )


class AppendFolder:
    """An append-only Parquet directory of parts with increasing numbers, each added exactly once.

    A part is written to a hidden staging directory and committed by a commit log entry. Its files
    are then moved into place one at a time, in order. Only individual files are renamed, so this
    is also safe on object storage, and an interrupted move is resumed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._log = self._folder / "_parts"

    def append(
        self,
        part_no: int,
        df: DataFrame,
        metrics: Mapping[str, Column] | None = None,
        notes: Mapping[str, Any] | None = None,
        max_records_per_file: int = 0,
    ) -> dict[str, Any] | None:
        """Append ``df`` as a part and return its metadata: ``n_rows``, ``metrics`` and ``notes``.

        If an earlier attempt already committed this part, skip the write and return None.
        """
        if self.settle(part_no):
            return None
        staging_dir = self._log.fresh("draft")
        metadata = _write(df, staging_dir, metrics, max_records_per_file) | dict(
            notes or {}
        )
        self.adopt(part_no, staging_dir, metadata)
        staging_dir.discard()
        return metadata

    def adopt(
        self,
        part_no: int,
        staging_dir: Folder,
        metadata: Mapping[str, Any] | None = None,
    ) -> None:
        """Commit the finished Parquet files in ``staging_dir`` as a part, unless already committed.

        ``staging_dir`` must be on the same file system. Leave it in place if this call fails,
        because the retry moves the remaining files from there.
        """
        if not self.settle(part_no):
            commit_entry = {
                "draft": posixpath.relpath(staging_dir.uri, self._log.uri),
                "facts": metadata or {},
            }
            self._log.write_json(f"{part_no:015d}.json", commit_entry)
            self.settle(part_no)

    def settle(self, part_no: int) -> bool:
        """Return whether a part is committed and, if so, move its files into place. Writer only."""
        commit_entry = self._log.read_json(f"{part_no:015d}.json")
        if commit_entry is None:
            return False
        staging_dir = self._log / commit_entry["draft"]
        mtime_ms = 0
        for name in sorted(staging_dir.names("*.parquet"), key=_part_file_sort_key):
            target = self._folder / f"{part_no:015d}-{name}"
            if not target.exists():
                # The streaming file source orders files by modification time.
                mtime_ms = max(mtime_ms + 1, time.time_ns() // 1_000_000)
                (staging_dir / name).set_modified(mtime_ms)
                (staging_dir / name).move_to(target)
        return True

    def facts(self, part_no: int) -> dict[str, Any]:
        """Read the metadata that :meth:`append` returned for a committed part."""
        return self._log.read_json(f"{part_no:015d}.json")["facts"]

    def last_part(self) -> int | None:
        commit_files = self._log.names("[0-9]*.json")
        return int(commit_files[-1].removesuffix(".json")) if commit_files else None

    def is_empty(self) -> bool:
        return self.last_part() is None

    def read(self, schema_if_empty: str | None = None) -> DataFrame:
        """Read all parts, merging their schemas by column name."""
        if not self._folder.names("*.parquet"):
            if schema_if_empty is None:
                raise MissingTableError(
                    f"nothing has been added to {self._folder.path} yet"
                )
            return create_local_dataframe(self._spark, [], schema_if_empty)
        return self._spark.read.option("mergeSchema", True).parquet(self._folder.path)

    def stream(self, schema: str, files_per_trigger: int | None = None) -> DataFrame:
        """Stream the files of all existing and future parts in append order."""
        self._folder.create()
        reader = self._spark.readStream.schema(schema)
        if files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", files_per_trigger)
        return reader.parquet(self._folder.path)


def _part_file_sort_key(file_name: str) -> list[int]:
    """Return a numeric sort key, since Spark's task and file numbers can exceed their zero padding."""
    return [int(digits) for digits in re.findall(r"\d+", file_name)]


def _write(
    df: DataFrame,
    folder: Folder,
    metrics: Mapping[str, Column] | None,
    max_records_per_file: int = 0,
) -> dict:
    observation = Observation()
    metric_cols = (expr.alias(name) for name, expr in (metrics or {}).items())
    writer = df.observe(observation, count("*").alias("n_rows"), *metric_cols).write
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(folder.path)
    return observation.get
