"""Text column expressions, and helpers that isolate input columns from intermediate ones."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    struct,
    transform,
)

# A word is a run of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def as_text(column: Column | str) -> Column:
    """Cast a column to string, since an all-null column is often stored as another type."""
    return (col(column) if isinstance(column, str) else column).cast("string")


def or_empty(text: Column | str) -> Column:
    return coalesce(as_text(text), lit(""))


def words(text: Column | str) -> Column:
    """Split text into words. Null text gives an empty array."""
    return regexp_extract_all(or_empty(text), lit(WORD), 0)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda uses it per element."""
    return transform(array(value), func)[0]


def wrap_rows(rows: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``extra_cols``, avoiding name clashes."""
    return rows.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in extra_cols.items()),
    )


def unwrap_rows(rows: DataFrame, **result_cols: Column) -> DataFrame:
    """Unnest the input columns and append ``result_cols``, which replace any of the same name."""
    passthrough_cols = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return rows.select(
        *(col("row")[name].alias(name) for name in passthrough_cols),
        *(column.alias(name) for name, column in result_cols.items()),
    )
