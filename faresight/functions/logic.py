"""Helpers for combining conditions and exploding lists of expressions into rows."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, inline, lit, struct, when


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Empty input yields true."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Empty input yields false."""
    return reduce(operator.or_, conditions, lit(False))


def holds(condition: Column) -> Column:
    """Return ``condition`` with null treated as false."""
    return coalesce(condition, lit(False))


def first_match(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression from ordered ``(condition, value)`` pairs."""
    case_expr = None
    for condition, value in cases:
        case_expr = (
            when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return lit(default) if case_expr is None else case_expr.otherwise(default)


def explode_records(rows: Iterable[Mapping[str, Any]]) -> Column:
    """Emit one row per mapping of column names to expressions or constants.

    With aggregate expressions, this produces a fixed-shape report in a single pass, even
    over an empty table.
    """
    structs = [
        struct(*(lit(value).alias(name) for name, value in row.items())) for row in rows
    ]
    return inline(array(*structs))
