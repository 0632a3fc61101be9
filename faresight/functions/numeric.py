"""Deterministic rounding and sums that do not depend on row order."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, nanvl

# Up to nine trillion amounts can be summed without overflow: as bigint hundredths below the first
# limit, and as a maximum-precision decimal below the second.
_FAST_SUM_LIMIT = "1e4"
_DECIMAL_SUM_LIMIT = "1e23"


def sql_number(value: float | Sequence) -> str:
    """Format a number, or nested sequences of numbers, as SQL without losing precision."""
    if isinstance(value, Sequence):
        return f"array({', '.join(map(sql_number, value))})"
    if isinstance(value, int):
        return str(value)
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def round_half_away(value: str, digits: int = 2) -> Column:
    """Round ``value`` to ``digits`` decimal places in double arithmetic, with ties away from zero.

    Spark's built-in ``round`` uses each double's decimal string representation, which is much
    slower and rounds 1.005, stored as 1.00499..., to 1.01. The result is never -0.0.
    """
    scaled = f"(({value}) * 1e{digits})"
    is_tie = f"abs({scaled} - rint({scaled})) = 0.5D"
    rounded = f"if({is_tie}, {scaled} + signum({scaled}) * 0.5D, rint({scaled}) + 0D)"
    return expr(f"{rounded} / 1e{digits}")


def hundredths(amount: str) -> str:
    """Return SQL that scales a two-decimal amount to an integer, e.g. dollars to cents."""
    return f"bigint(rint(({amount}) * 100D))"


def exact_sum(column: str, digits: int | None = None) -> Column:
    """Return the exact decimal sum of two-decimal amounts as a double, optionally rounded.

    Corrupt values too large for a decimal sum are added as doubles to avoid overflow.
    """
    return (
        expr(_exact_sum_sql(column))
        if digits is None
        else round_half_away(_exact_sum_sql(column), digits)
    )


def exact_mean(column: str, digits: int = 2) -> Column:
    """Return the rounded mean of the non-null amounts, or null if there are none."""
    return round_half_away(
        f"try_divide({_exact_sum_sql(column)}, count({column}))", digits
    )


def _exact_sum_sql(column: str) -> str:
    """Build exact-sum SQL. Small amounts use integer hundredths because wide decimals are slow."""
    is_small = f"abs({column}) < {_FAST_SUM_LIMIT}"
    fits_decimal = f"abs({column}) < {_DECIMAL_SUM_LIMIT}"
    small_sum = (
        f"sum({hundredths(f'if(NOT {is_small}, 0D, {column})')})::decimal(20, 0) * 0.01"
    )
    large_sum = f"sum(try_cast({column} AS decimal(28, 2))) FILTER (WHERE NOT {is_small} AND {fits_decimal})"
    corrupt_sum = f"sum({column}) FILTER (WHERE NOT {fits_decimal})"
    return (
        f"double({small_sum} + coalesce({large_sum}, 0)) + coalesce({corrupt_sum}, 0D)"
    )


def normalize_negative_zero(value: Column) -> Column:
    return value + 0.0


def nan_to_null(value: Column) -> Column:
    return nanvl(value, lit(None))
