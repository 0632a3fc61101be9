"""The warehouse directory that stores stage outputs for downstream stages and reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from faresight.errors import MissingTableError
from faresight.functions.clock import timestamp_ntz_lit
from faresight.sources.folders import Folder
from faresight.sources.scratch import scratch_path
from faresight.sources.small import create_local_dataframe
from faresight.sources.tables import StoredTable

STAGE_NAMES = {1: "features", 2: "scoring", 3: "explanation", 4: "drift"}
STAGE_OF_TABLE = {
    "silver": 1,
    "excluded": 1,
    "model": 2,
    "scored": 2,
    "explained": 3,
    "drift": 4,
}


class Warehouse:
    """Stage tables under ``folder``, which defaults to a new path in the shared scratch area."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder or scratch_path(spark, "warehouse"))

    def __getitem__(self, name: str) -> StoredTable:
        if name not in STAGE_OF_TABLE:
            raise MissingTableError(f"no stage writes a table named {name}")
        stage = STAGE_OF_TABLE[name]
        written_by = f"stage {stage} ({STAGE_NAMES[stage]})"
        return StoredTable(self.spark, f"{self.folder}/{name}", written_by)

    def read(self, name: str) -> DataFrame:
        """Read a stage table. If it is missing, raise an error naming the stage to run first."""
        return self[name].read()

    def sql(self, statement: str) -> DataFrame:
        """Run Spark SQL with placeholders such as ``{silver}`` bound to the stage tables."""
        tables = {
            name: self.read(name)
            for name in STAGE_OF_TABLE
            if f"{{{name}}}" in statement
        }
        return self.spark.sql(statement, **tables)

    def versions(self, keep: int = 2) -> DataFrame:
        """List every table version with its retention state and its path for external readers.

        ``state`` is ``current``, ``kept`` (among the latest ``keep`` versions), ``unfinished``
        (a write may still be in progress) or ``expired`` (safe to delete). Also works on a
        streaming job's directory.
        """
        rows = []
        for name in Folder(self.spark, self.folder).names():
            table = StoredTable(self.spark, f"{self.folder}/{name}")
            n_newer = 0
            for version in reversed(table.version_names()):
                if table.version(version):
                    state = (
                        "current"
                        if not n_newer
                        else "kept" if n_newer < keep else "expired"
                    )
                    n_newer += 1
                else:
                    state = "expired" if n_newer else "unfinished"
                rows.append((name, state, f"{self.folder}/{name}/{version}"))
        return create_local_dataframe(
            self.spark, rows, "table_name string, state string, path string"
        )

    def describe(self) -> DataFrame:
        """Return each output's row count (zero if missing), pickup time range and flagged count."""
        names = [name for name in STAGE_OF_TABLE if name != "model"]
        return reduce(DataFrame.union, map(self._describe, names))

    def _describe(self, name: str) -> DataFrame:
        version = self[name].current()
        df = (
            version.read(self.spark)
            if version
            else create_local_dataframe(self.spark, [], "none int")
        )
        pickup = (
            col("pickup_time")
            if "pickup_time" in df.columns
            else timestamp_ntz_lit(None)
        )
        flag = col("iso_forest_flag") if version else lit(False)
        n_flagged = count_if(flag) if name in ("scored", "explained") else lit(None)
        return df.agg(
            lit(name).alias("table_name"),
            lit(STAGE_OF_TABLE[name]).alias("stage_no"),
            count("*").alias("n_rows"),
            F.min(pickup).alias("first_pickup"),
            F.max(pickup).alias("last_pickup"),
            n_flagged.cast("bigint").alias("flagged_rows"),
        )
