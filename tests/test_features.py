from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from faresight.errors import ConfigurationError, DataCheckError
from faresight.operators import baselines, merge, periods, trips
from faresight.plans import features
from faresight.settings import MODEL_FEATURES, TripRules
from faresight.sources.parquet import read_parquet_union
from faresight.sources.scratch import materialize
from faresight.sources.small import create_local_dataframe
from tests.support import (
    assert_same_rows,
    collect_by_key,
    column,
    to_dataframe,
    trip,
    trip_table,
)


def build_typed_trips(spark, records):
    return trips.cast_trips(to_dataframe(spark, trip_table(records)))


def silver_of(spark, records):
    valid_df = trips.get_valid_trips(build_typed_trips(spark, records))
    return baselines.build_silver_table(
        valid_df, baselines.route_lookup(baselines.route_baselines(valid_df))
    )


def test_trip_features_on_reliable_and_low_volume_routes(spark):
    typical_trips = [trip(trip_id) for trip_id in range(4)]
    outlier_trip = trip(
        4, datetime(2024, 1, 7, 23, 59, 30), 1, trip_distance=0.2, fare_amount=9.2
    )
    low_volume_trips = [trip(trip_id, dolocationid=21) for trip_id in range(5, 9)]
    silver = collect_by_key(
        silver_of(spark, [*typical_trips, outlier_trip, *low_volume_trips]), "trip_id"
    )
    expected = {
        "hour_of_day": 23,
        "day_of_week": 7,
        "duration_minutes": 1,
        "speed_mph": 12.0,
        "fare_per_mile": 46.0,
        "fare_total_gap": 5.3,
        "route_trip_count": 5,
        "route_avg_fare_per_mile": 6.0,
        "fare_per_mile_deviation": 40.0,
        "fare_per_mile_deviation_imputed": 40.0,
    }
    assert expected.items() <= silver[4].items()
    assert [silver[5][name] for name in baselines.ROUTE_FEATURES] == [
        4,
        5.0,
        None,
        False,
        0.0,
    ]


def test_trips_are_kept_excluded_or_dropped_by_first_matching_rule(spark):
    records = [
        trip(0, tpep_dropoff_datetime=None, trip_distance=0.0),
        trip(1, datetime(2024, 2, 1), fare_amount=-3.0),
        trip(2, total_amount=None),
        trip(3, trip_distance=0.1, pulocationid=None, dolocationid=265),
        trip(4, minutes=-5, trip_distance=None, pulocationid=264),
        trip(5, dolocationid=None),
        trip(6, minutes=0.9),
        trip(7),
    ]
    trips_df = build_typed_trips(spark, records)
    assert column(trips.count_rows_by_outcome(trips_df), "n_rows") == [1] * 8
    assert column(trips.get_valid_trips(trips_df), "trip_id") == [7]
    reasons = dict(
        trips.get_excluded_trips(trips_df)
        .select("trip_id", "reason_excluded")
        .collect()
    )
    assert reasons == {3: "near_zero_distance", 4: "reserved_zone_code"}


def test_date_range_and_thresholds_are_configurable(spark):
    rules = TripRules(
        date(2023, 12, 1), date(2023, 12, 31), min_distance=3, reserved_zones=()
    )
    december = datetime(2023, 12, 24)
    records = [
        trip(0, december, trip_distance=4.0, pulocationid=264),
        trip(1, december),
        trip(2),
    ]
    assert column(
        trips.get_valid_trips(build_typed_trips(spark, records), rules), "trip_id"
    ) == [0]
    assert TripRules().following().last_day == date(2024, 2, 29)
    with pytest.raises(ConfigurationError):
        TripRules(first_day=date(2025, 1, 1))


def test_short_trips_inflate_mean_of_ratios_but_not_ratio_of_sums(spark):
    short_trips = [
        trip(trip_id, trip_distance=0.11, fare_amount=55.0) for trip_id in (20, 21)
    ]
    valid_df = trips.get_valid_trips(
        build_typed_trips(spark, [*map(trip, range(20)), *short_trips])
    )
    route = baselines.compare_estimators(valid_df).first()
    assert route.median_ratio == 5.0
    assert route.mean_of_ratios == pytest.approx(50.0)
    assert route.ratio_of_sums == pytest.approx(310 / 40.22)


@pytest.mark.parametrize("corrected_fare", [10.0, 1e18])
def test_upsert_updates_deletes_and_inserts_idempotently(spark, corrected_fare):
    retained_trips = [
        *map(trip, range(4)),
        trip(6, dolocationid=22),
        trip(9, dolocationid=21),
    ]
    superseded_trips = [
        trip(4, dolocationid=21, fare_amount=corrected_fare),
        trip(5, dolocationid=23),
    ]
    target_df = silver_of(spark, [*retained_trips, *superseded_trips])
    late_trips = [trip(4, fare_amount=20.0), trip(5, fare_amount=0.0), trip(7)]
    updates_df = build_typed_trips(spark, [*late_trips, trip(8, datetime(2024, 2, 2))])
    upsert = merge.TripUpsert(target_df, updates_df)
    merged_df = materialize(upsert.rows)
    assert_same_rows(merged_df, silver_of(spark, [*retained_trips, *late_trips]))
    change_kinds = dict(
        upsert.with_change_kind(merged_df).select("trip_id", "change_kind").collect()
    )
    assert change_kinds == dict.fromkeys([*range(5), 9], "updated") | {
        6: "unchanged",
        7: "inserted",
    }
    assert_same_rows(
        merge.TripUpsert(merged_df, updates_df, baselines=upsert.baselines).rows,
        merged_df,
    )


def test_null_deviation_rows_are_counted_separately_from_low_volume_rows(spark):
    silver_df = silver_of(spark, [*map(trip, range(6)), trip(6, dolocationid=21)])
    deviation_with_nulls = when(col("trip_id") > 1, col("fare_per_mile_deviation"))
    counts = baselines.thin_route_share(
        silver_df.withColumn("fare_per_mile_deviation", deviation_with_nulls)
    ).first()
    assert (counts.low_volume_rows, counts.null_deviation_rows) == (1, 3)


def test_reads_files_with_missing_key_and_string_columns(spark, tmp_path):
    table = trip_table(map(trip, range(3))).drop_columns("trip_id")
    string_columns = {
        name: table[name].cast(pa.string()) for name in table.column_names[:3]
    }
    table_with_strings = pa.table(
        dict(zip(table.column_names, table.columns)) | string_columns
    )
    for name in ("a", "b"):
        pq.write_table(table_with_strings, tmp_path / f"{name}.parquet")
    raw_df = read_parquet_union(spark, [f"{tmp_path}/*.parquet"], key="trip_id")
    valid_trips = collect_by_key(
        trips.get_valid_trips(trips.cast_trips(raw_df)), "trip_id"
    )
    assert [
        (row["vendor_id"], row["duration_minutes"]) for row in valid_trips.values()
    ] == [(1, 12)] * 6


def test_read_parquet_union_merges_differing_schemas(spark, tmp_path):
    files = {
        "a": {"id": [1], "n": pa.array([1], pa.int32())},
        "b and c": {"n": [2.5], "id": [2]},
        "d": {"id": [3], "note": ["new"]},
        "e": {"id": [4], "n": [4]},
    }
    for name, columns in files.items():
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")
    df = read_parquet_union(spark, [tmp_path]).select("id", "n", "note")
    assert dict(df.dtypes)["n"] == "double"
    assert sorted(df.collect()) == [
        (1, 1, None),
        (2, 2.5, None),
        (3, None, "new"),
        (4, 4, None),
    ]


def test_missing_zone_column_raises_error_with_column_name(spark):
    with pytest.raises(DataCheckError, match="pulocationid"):
        trips.cast_trips(
            to_dataframe(spark, trip_table([trip(0)])).drop("pulocationid")
        )


def test_only_silver_table_passes_model_schema_check(spark, data_dir):
    rows = features.stage_schema_check(spark, data_dir).collect()
    assert {(row.table_name, row.table_ok) for row in rows} == {
        ("trips", False),
        ("silver", True),
    }
    silver_dtypes = {
        row.column_name: row.data_type for row in rows if row.table_name == "silver"
    }
    assert silver_dtypes == dict(silver_of(spark, [trip(0)]).dtypes)
    missing_columns = {
        row.column_name for row in rows if not row.is_present and row.data_type is None
    }
    assert missing_columns == {
        "pickup_time",
        "has_reliable_route_baseline",
        *MODEL_FEATURES,
    } - {"trip_distance"}


def test_rejects_overlapping_periods(spark):
    records = [(datetime(2024, 1, 2), True), (datetime(2024, 1, 2), False)]
    df = create_local_dataframe(
        spark, records, "pickup_time timestamp_ntz, is_train boolean"
    )
    with pytest.raises(DataCheckError, match="overlap"):
        periods.validate_period_bounds(df)
