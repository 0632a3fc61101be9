"""Shared test data builders and assertion helpers."""

import math
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_schema

TRIP_SCHEMA = pa.schema(
    {
        "trip_id": pa.int64(),
        "vendorid": pa.int32(),
        "tpep_pickup_datetime": pa.timestamp("us"),
        "tpep_dropoff_datetime": pa.timestamp("us"),
        "passenger_count": pa.int64(),
        "trip_distance": pa.float64(),
        "pulocationid": pa.int32(),
        "dolocationid": pa.int32(),
        "fare_amount": pa.float64(),
        "tip_amount": pa.float64(),
        "tolls_amount": pa.float64(),
        "total_amount": pa.float64(),
        "congestion_surcharge": pa.float64(),
    }
)

FEED_SCHEMA = pa.schema(
    {
        "message_no": pa.int64(),
        "received_at": pa.timestamp("us"),
        "vendor_id": pa.string(),
        "tpep_pickup_datetime": pa.string(),
        "tpep_dropoff_datetime": pa.string(),
        "passenger_count": pa.float64(),
        "trip_distance": pa.float64(),
        "fare_amount": pa.float64(),
        "total_amount": pa.float64(),
    }
)


def trip(trip_id, pickup=datetime(2024, 1, 10, 8), minutes=12, **changes):
    """Build a valid raw trip record, then apply the field overrides in `changes`."""
    return {
        "trip_id": trip_id,
        "vendorid": 1,
        "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": pickup and pickup + timedelta(minutes=minutes),
        "passenger_count": 1,
        "trip_distance": 2.0,
        "pulocationid": 10,
        "dolocationid": 20,
        "fare_amount": 10.0,
        "tip_amount": 2.0,
        "tolls_amount": 0.0,
        "total_amount": 14.5,
        "congestion_surcharge": 2.5,
    } | changes


def message(message_no, **changes):
    """Build a valid feed message, then apply the field overrides in `changes`.

    By default, each `message_no` produces a distinct deduplication signature.
    """
    return {
        "message_no": message_no,
        "received_at": datetime(2024, 1, 10) + timedelta(minutes=message_no),
        "vendor_id": "1",
        "tpep_pickup_datetime": "2024-01-09 08:00:00",
        "tpep_dropoff_datetime": "2024-01-09 08:12:00",
        "passenger_count": 1.0,
        "trip_distance": 2.0,
        "fare_amount": 10.0,
        "total_amount": 12.0 + message_no,
    } | changes


def trip_table(trips):
    return pa.Table.from_pylist(list(trips), TRIP_SCHEMA)


def feed_table(messages):
    return pa.Table.from_pylist(list(messages), FEED_SCHEMA)


def to_dataframe(spark, table):
    """Convert an Arrow table to a DataFrame, using TIMESTAMP_NTZ for naive timestamps."""
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def write_stream_file(source_dir, table):
    """Atomically add a Parquet file to a streaming source directory."""
    source_dir.mkdir(exist_ok=True)
    pq.write_table(table, source_dir / "_arriving")
    (source_dir / "_arriving").rename(
        source_dir / f"{len(list(source_dir.iterdir())):04d}.parquet"
    )


def column(df, name):
    """Collect the values of a column, sorted with nulls last."""
    return sorted(df.select(name).toArrow()[name].to_pylist(), key=_sort_key)


def collect_by_key(df, key):
    """Collect rows as dicts indexed by the `key` column, asserting that it is unique."""
    rows = df.toArrow().to_pylist()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def run_sql(query, data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df, query, data_dir, ordered=False):
    actual = df.toArrow()
    expected = run_sql(query, data_dir)
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema}\n!=\n{expected.schema}"
    assert_same_rows(actual, expected, ordered)


def assert_same_rows(actual, expected, ordered=False):
    """Assert that two DataFrames or Arrow tables contain the same rows.

    Floats are compared to nine significant digits. Row order is ignored unless `ordered` is set.
    """
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    get_rows = _rows if ordered else _sorted_rows
    for got, wanted in zip(get_rows(actual), get_rows(expected)):
        assert all(map(_is_close, got, wanted)), f"{got} != {wanted}"


def _rows(table):
    return zip(*(values.to_pylist() for values in table.columns))


def _sorted_rows(table):
    column_order = sorted(
        range(table.num_columns), key=lambda i: table.field(i).type == pa.float64()
    )
    return sorted(
        _rows(table), key=lambda row: [_sort_key(row[i]) for i in column_order]
    )


def _sort_key(value):
    return value is None, 0 if value is None else value


def _is_close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    return got == wanted
