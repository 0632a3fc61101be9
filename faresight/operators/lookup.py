"""Skew-resistant lookup joins that add per-group aggregates to each row."""

from __future__ import annotations

import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if

from faresight.functions.logic import all_of, any_of
from faresight.sources.scratch import checkpoint_with_metrics

# Each group has only a few numeric columns, so this many take tens of megabytes.
MAX_BROADCAST_GROUPS = 500_000


class GroupLookup:
    """A checkpointed lookup table with one row per group, plus size metrics for planning joins.

    ``size_column`` holds each group's row count. Null join keys match each other like any other
    value.
    """

    def __init__(
        self,
        groups: DataFrame,
        keys: Sequence[str],
        size_column: str,
        max_broadcast: int = MAX_BROADCAST_GROUPS,
    ):
        self.groups, metrics = checkpoint_with_metrics(
            groups,
            n_groups=count("*"),
            n_rows=F.sum(size_column),
            largest=F.max(size_column),
            null_keys=count_if(any_of(col(key).isNull() for key in keys)),
        )
        self.n_groups: int = metrics["n_groups"]
        self.n_rows: int = metrics["n_rows"] or 0
        self.largest_group: int = metrics["largest"] or 0
        self._keys = tuple(keys)
        self._size_column = size_column
        self._max_broadcast = max_broadcast
        # Plain equality lets Spark pack integer keys into a faster hash table.
        self._equals = _null_safe_equals if metrics["null_keys"] else operator.eq

    def attach(self, df: DataFrame) -> DataFrame:
        """Left-join the group columns to a batch or streaming DataFrame; unmatched rows get nulls.

        A table within the broadcast limit is broadcast to avoid a shuffle. For a larger table,
        only hot keys are broadcast: those with more than ``n_rows / max_broadcast`` rows, of which
        there are always fewer than the limit. The other groups are too small to skew a shuffle.
        If new data is skewed towards one of them, Spark's adaptive skew join splits it.
        """
        if self.n_groups <= self._max_broadcast:
            return self._join(df, broadcast(self.groups), "left")
        is_hot_key = col(self._size_column) > self.n_rows // self._max_broadcast
        hot_groups = broadcast(self.groups.filter(is_hot_key))
        remaining_df = self._join(df, hot_groups, "left_anti")
        return self._join(df, hot_groups, "inner").unionByName(
            self._join(remaining_df, self.groups.filter(~is_hot_key), "left")
        )

    def _join(self, df: DataFrame, groups: DataFrame, how: str) -> DataFrame:
        aliases = {key: f"_group_{key}" for key in self._keys}
        condition = all_of(
            self._equals(col(key), col(alias)) for key, alias in aliases.items()
        )
        joined = df.join(groups.withColumnsRenamed(aliases), condition, how)
        return joined.drop(*aliases.values())


def _null_safe_equals(left: Column, right: Column) -> Column:
    return left.eqNullSafe(right)
