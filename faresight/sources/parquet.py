"""Batch and streaming Parquet readers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit, shiftrightunsigned, xxhash64
from pyspark.sql.types import StructType

from faresight.errors import ConfigurationError
from faresight.session import run_concurrently
from faresight.sources.folders import Folder
from faresight.sources.tables import StoredTable


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``, either a Parquet file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read table ``name`` from ``data_dir``, inferring the schema if none is given."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(table_path(data_dir, name))


def read_parquet_union(
    spark: SparkSession,
    paths: Sequence[str] | Mapping[str, str],
    key: str | None = None,
) -> DataFrame:
    """Read Parquet files, glob patterns or directories (recursively) into one DataFrame.

    Inputs are unioned by column name. Missing columns are filled with nulls, and mismatched
    numeric types are widened. If ``paths`` maps labels to paths, a leading ``delivery`` column
    holds each row's source label. If an input lacks the ``key`` column, a surrogate key is derived
    from the file path and row index. A versioned table's directory resolves to its current version.
    """
    if not paths:
        raise ConfigurationError("no input path was given")
    if isinstance(paths, Mapping):
        dfs = [
            read_parquet_union(spark, [path], key).select(
                lit(label).alias("delivery"), "*"
            )
            for label, path in paths.items()
        ]
    else:
        resolved_paths = [_resolve_version_path(spark, str(path)) for path in paths]
        dfs = [_with_key(df, key) for df in _scan_per_schema(spark, resolved_paths)]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def _resolve_version_path(spark: SparkSession, path: str) -> str:
    version = StoredTable(spark, path).current()
    return version.path if version else path


def _scan_per_schema(spark: SparkSession, paths: Sequence[str]) -> list[DataFrame]:
    """Create one scan per distinct schema to keep the query plan small with many paths."""
    paths_by_schema: dict[StructType, list[str]] = {}
    for groups in run_concurrently(
        spark, *(partial(_group_by_compatible_schema, spark, [path]) for path in paths)
    ):
        for schema, group_paths in groups:
            paths_by_schema.setdefault(schema, []).extend(group_paths)
    return [
        _recursive_reader(spark).schema(schema).parquet(*group_paths)
        for schema, group_paths in paths_by_schema.items()
    ]


def _group_by_compatible_schema(
    spark: SparkSession, paths: list[str]
) -> list[tuple[StructType, list[str]]]:
    """Bisect files into groups with mergeable schemas, as Spark cannot merge conflicting types."""
    try:
        return [
            (
                _recursive_reader(spark)
                .option("mergeSchema", True)
                .parquet(*paths)
                .schema,
                paths,
            )
        ]
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
    files = sorted(_recursive_reader(spark).parquet(*paths).inputFiles())
    mid = len(files) // 2
    halves = (list(map(unquote, files[:mid])), list(map(unquote, files[mid:])))
    left, right = run_concurrently(
        spark, *(partial(_group_by_compatible_schema, spark, half) for half in halves)
    )
    return left + right


def _recursive_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.option("recursiveFileLookup", True)


def _with_key(df: DataFrame, key: str | None) -> DataFrame:
    if key is None or key.lower() in map(str.lower, df.columns):
        return df
    file_base_id = shiftrightunsigned(xxhash64("_metadata.file_path"), 2)
    return df.withColumn(key, file_base_id + col("_metadata.row_index"))


def stream_files(
    spark: SparkSession, path: str, schema: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Read a Parquet file or directory as a stream, oldest files first.

    Each micro-batch processes all new files unless limited by ``files_per_trigger``.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if not Folder(spark, path).is_file():
        return reader.parquet(str(path))
    # The file source treats a plain path as a directory, so pass a single file as a glob.
    parent, separator, name = str(path).rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{name}}}")
