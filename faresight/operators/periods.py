"""Split trips by time into training and validation periods and compare the two."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, count_if, expr, lit, try_divide

from faresight.errors import DataCheckError
from faresight.functions.clock import timestamp_ntz_lit
from faresight.functions.logic import explode_records
from faresight.operators.quantiles import find_time_cutoff
from faresight.sources.scratch import checkpoint_with_metrics
from faresight.sources.small import create_local_dataframe


@dataclass(frozen=True)
class TimeSplit:
    """A temporal train/validation split; trips picked up at or before ``cut`` are for training.

    A random split would leak data from the validation days into training. ``cut`` is None if
    there were no trips to split.
    """

    cut: datetime | None
    n_train: int
    n_validation: int

    @classmethod
    def find(
        cls, trips_df: DataFrame, train_fraction: float, tolerance: float = 0.0
    ) -> TimeSplit:
        """Split at a pickup time quantile, allowing a relative rank error of ``tolerance``."""
        return cls(
            *find_time_cutoff(trips_df, "pickup_time", train_fraction, tolerance)
        )

    def to_json(self) -> list:
        return [self.cut and self.cut.isoformat(), self.n_train, self.n_validation]

    @classmethod
    def from_json(cls, payload: list) -> TimeSplit:
        cutoff, n_train, n_validation = payload
        return cls(cutoff and datetime.fromisoformat(cutoff), n_train, n_validation)

    @property
    def is_train(self) -> Column:
        return col("pickup_time") <= timestamp_ntz_lit(self.cut)

    def label(self, trips_df: DataFrame) -> DataFrame:
        return trips_df.withColumn("is_train", self.is_train)

    def train(self, trips_df: DataFrame) -> DataFrame:
        return trips_df.filter(self.is_train)

    def validation(self, trips_df: DataFrame) -> DataFrame:
        return trips_df.filter(~self.is_train)


def _period_filters() -> dict[str, Column]:
    return {"train": col("is_train"), "validation": ~col("is_train")}


def validate_period_bounds(labeled_df: DataFrame) -> DataFrame:
    """Return the row count and time range of each non-empty period; raise if they overlap."""
    stats_df = labeled_df.groupBy("is_train").agg(
        count("*").alias("n_rows"),
        F.min("pickup_time").alias("first"),
        F.max("pickup_time").alias("last"),
    )
    periods = {
        "train" if stats.is_train else "validation": stats
        for stats in stats_df.collect()
    }
    if len(periods) == 2 and periods["train"].last >= periods["validation"].first:
        raise DataCheckError(
            f"the periods overlap: training ends at {periods['train'].last} "
            f"and validation begins at {periods['validation'].first}"
        )
    total_rows = sum(stats.n_rows for stats in periods.values())
    rows = [
        (name, stats.n_rows, stats.n_rows / total_rows, stats.first, stats.last, True)
        for name, stats in sorted(periods.items())
    ]
    schema = """
        period_name string, n_rows bigint, row_share double,
        first_pickup timestamp_ntz, last_pickup timestamp_ntz, no_overlap boolean
    """
    return create_local_dataframe(labeled_df.sparkSession, rows, schema)


def category_shares(
    labeled_df: DataFrame, column: str, categories: Sequence[int]
) -> DataFrame:
    """Return each category's share of rows per period, including categories with no rows."""

    def build_share_record(period_name: str, in_period: Column, category: int) -> dict:
        n_rows = count_if(in_period & (col(column) == category))
        return {
            "period_name": period_name,
            column: lit(category).cast("bigint"),
            "n_rows": n_rows,
            "row_share": try_divide(n_rows, count_if(in_period)),
        }

    periods = _period_filters().items()
    return labeled_df.select(
        explode_records(
            build_share_record(*period, category)
            for period in periods
            for category in categories
        )
    )


def unpivot_segments(columns: Sequence[str], value_name: str) -> Column:
    """Unpivot integer columns into one (name, value) row per column."""
    return explode_records(
        {"column_name": name, value_name: expr(f"bigint({name})")} for name in columns
    )


def find_train_only_categories(
    labeled_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the values of each column that occur only in the training period."""
    category_stats_df = (
        labeled_df.select("is_train", unpivot_segments(columns, "category_value"))
        .groupBy("column_name", "category_value")
        .agg(
            count_if("is_train").alias("train_rows"),
            bool_and("is_train").alias("vanished"),
        )
    )
    counts_df, metrics = checkpoint_with_metrics(
        category_stats_df, train_values=F.sum("train_rows")
    )
    n_train = (metrics["train_values"] or 0) // len(columns)
    return (
        counts_df.filter(col("vanished") & col("category_value").isNotNull())
        .withColumn("train_share", try_divide("train_rows", lit(n_train)))
        .drop("vanished")
    )
