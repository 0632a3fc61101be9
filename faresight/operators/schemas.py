"""Schema validation, schema comparison and missing-value checks.

Column names are matched case-insensitively, as in Spark, and are reported in lowercase.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from faresight.errors import DataCheckError
from faresight.functions.logic import explode_records
from faresight.sources.small import create_local_dataframe


def column_types(table: DataFrame) -> dict[str, str]:
    return {name.lower(): data_type for name, data_type in table.dtypes}


def require_columns(
    table: DataFrame, required_columns: Sequence[str], description: str
) -> None:
    """Raise ``DataCheckError`` listing any required columns missing from the table."""
    existing_columns = column_types(table)
    if missing_columns := [
        name for name in required_columns if name.lower() not in existing_columns
    ]:
        raise DataCheckError(
            f"{description} lacks the columns {', '.join(missing_columns)}"
        )


def describe_columns(
    tables: Mapping[str, DataFrame], required_columns: Sequence[str] = ()
) -> DataFrame:
    """Return a row per table and existing or required column, with the table's validation result."""
    required_columns = [name.lower() for name in required_columns]
    rows = []
    for table_name, table in tables.items():
        types = column_types(table)
        table_ok = all(name in types for name in required_columns)
        rows += [
            (
                table_name,
                name,
                types.get(name),
                name in required_columns,
                name in types,
                table_ok,
            )
            for name in dict.fromkeys([*types, *required_columns])
        ]
    schema = """
        table_name string, column_name string, data_type string,
        is_required boolean, is_present boolean, table_ok boolean
    """
    return create_local_dataframe(
        next(iter(tables.values())).sparkSession, rows, schema
    )


def compare_schemas(
    source_df: DataFrame, other_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Report each table's columns as dropped, added, retyped or the same versus ``source_df``."""
    source_types = column_types(source_df)
    rows = []
    for table_name, table in other_tables.items():
        other_types = column_types(table)
        for name in source_types | other_types:
            type_pair = source_types.get(name), other_types.get(name)
            rows.append((table_name, name, *type_pair, _change_kind(*type_pair)))
    schema = """
        other_table string, column_name string, source_type string, other_type string,
        change_kind string
    """
    return create_local_dataframe(source_df.sparkSession, rows, schema)


def _change_kind(source_type: str | None, other_type: str | None) -> str:
    if other_type is None:
        return "dropped"
    if source_type is None:
        return "added"
    return "same" if source_type == other_type else "retyped"


def count_missing(table: DataFrame, model_features: Sequence[str]) -> DataFrame:
    """Count null and NaN values per column, flagging model features that have any."""
    counts_df = table.select(
        explode_records(
            {
                "column_name": name,
                "n_rows": F.count("*"),
                "n_missing": _n_missing(name, data_type),
                "is_model_feature": name in model_features,
            }
            for name, data_type in column_types(table).items()
        )
    )
    return counts_df.withColumn(
        "blocks_model", col("is_model_feature") & (col("n_missing") > 0)
    )


def require_features(
    table: DataFrame, features: Sequence[str], description: str
) -> int:
    """Return the row count, or raise listing the features that are missing or contain null or NaN."""
    require_columns(table, features, description)
    types = column_types(table)
    count_exprs = (_n_missing(name, types[name.lower()]) for name in features)
    n_rows, *missing_counts = table.agg(F.count("*"), *count_exprs).first()
    if violations := [
        f"{name} ({count})" for name, count in zip(features, missing_counts) if count
    ]:
        raise DataCheckError(
            f"{description} has null or NaN in {', '.join(violations)}"
        )
    return n_rows


def _n_missing(name: str, data_type: str) -> Column:
    is_nan = f"isnan(`{name}`)" if data_type in ("double", "float") else "false"
    return expr(f"count_if(`{name}` IS NULL OR {is_nan})")
