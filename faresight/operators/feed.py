"""Trip feed messages: field definitions, parsing and reconciliation with the trip files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    lit,
    try_divide,
)

from faresight.functions.numeric import exact_mean, nan_to_null
from faresight.functions.text import parse_timestamp_ntz, parse_integer

TEXT_FIELDS = ("vendor_id", "tpep_pickup_datetime", "tpep_dropoff_datetime")
NUMBER_FIELDS = ("passenger_count", "trip_distance", "fare_amount", "total_amount")
RECORD_FIELDS = TEXT_FIELDS + NUMBER_FIELDS


def normalize_nans(messages: DataFrame) -> DataFrame:
    """Replace NaN with null in double columns, since producers send both for missing values."""
    double_columns = (
        name for name, data_type in messages.dtypes if data_type == "double"
    )
    return messages.withColumns(
        {name: nan_to_null(col(name)) for name in double_columns}
    )


def parse_messages(messages: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse messages into the internal trip schema; ``bad_fields`` counts unparseable strings."""
    vendor, pickup, dropoff = (col(name) for name in TEXT_FIELDS)
    parsed = {
        "vendor_id": parse_integer(vendor),
        "pickup_time": parse_timestamp_ntz(pickup),
        "dropoff_time": parse_timestamp_ntz(dropoff),
    }

    def count_non_null(names):
        return sum(col(name).isNotNull().cast("int") for name in names)

    typed = normalize_nans(messages).select(
        "message_no",
        *extra_columns,
        *(value.alias(name) for name, value in parsed.items()),
        *NUMBER_FIELDS,
        count_non_null(TEXT_FIELDS).alias("bad_fields"),
    )
    return typed.withColumn("bad_fields", col("bad_fields") - count_non_null(parsed))


def summarize_by_passengers(clean_trips: DataFrame) -> DataFrame:
    """Compute trip count, mean fare and mean distance per passenger count, most common first."""
    summary = clean_trips.groupBy("passenger_count").agg(
        count("*").alias("total_trips"),
        exact_mean("fare_amount").alias("avg_fare"),
        exact_mean("trip_distance").alias("avg_distance"),
    )
    return summary.orderBy(desc("total_trips"), asc_nulls_last("passenger_count"))


def reconcile(source: DataFrame, feed: DataFrame) -> DataFrame:
    """Count the distinct trips found in both parsed tables or in only one, per pickup date.

    The tables share no key, so trips are matched on pickup time and total amount. A union and
    aggregation replaces a full outer join, which would fan out on heavily duplicated trips.
    """
    match_keys = ["pickup_time", "total_amount"]
    combined = source.select(*match_keys, lit(True).alias("is_source")).unionByName(
        feed.select(*match_keys, lit(False).alias("is_source"))
    )
    trips = (
        combined.dropna(subset=match_keys)
        .groupBy(*match_keys)
        .agg(
            F.max("is_source").alias("in_source"),
            (~F.min("is_source")).alias("in_feed"),
        )
    )
    in_source = col("in_source")
    in_feed = col("in_feed")
    return trips.groupBy(col("pickup_time").cast("date").alias("pickup_date")).agg(
        count_if(in_source & in_feed).alias("in_both"),
        count_if(~in_feed).alias("source_only"),
        count_if(~in_source).alias("feed_only"),
        try_divide(count_if(in_source & in_feed), count_if(in_source)).alias(
            "feed_coverage"
        ),
    )
