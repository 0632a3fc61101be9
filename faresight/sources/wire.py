"""Decoding for the schema registry wire format: a zero magic byte, a schema ID and one Avro record."""

from __future__ import annotations

import json
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    conv,
    is_valid_utf8,
    length,
    lit,
    substr,
    substring,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from faresight.errors import ConfigurationError
from faresight.functions.logic import any_of, first_match, holds
from faresight.functions.numeric import nan_to_null
from faresight.sources import avro_records
from faresight.sources.avro_records import Field
from faresight.sources.small import collect_small

cloudpickle.register_pickle_by_value(avro_records)

HEADER_BYTES = 5

# Output fields, regardless of a message's schema version.
DECODED_FIELDS = {
    "vendor_id": "string",
    "tpep_pickup_datetime": "string",
    "tpep_dropoff_datetime": "string",
    "passenger_count": "double",
    "trip_distance": "double",
    "fare_amount": "double",
    "total_amount": "double",
    "pulocationid": "int",
    "dolocationid": "int",
    "tip_amount": "double",
    "device_note": "string",
}
RECORD_SCHEMA = ", ".join(["schema_no bigint", *map(" ".join, DECODED_FIELDS.items())])

Registry = Mapping[int, list[Field]]


def load_registry(schemas_df: DataFrame, max_schemas: int = 10_000) -> Registry:
    """Load each schema's fields from a table with ``schema_no`` and ``schema_json`` columns."""
    schema_table = collect_small(
        schemas_df.select("schema_no", "schema_json"), max_schemas, "the registry"
    )
    return {
        row["schema_no"]: [
            _parse_field(field) for field in json.loads(row["schema_json"])["fields"]
        ]
        for row in schema_table.to_pylist()
    }


def _parse_field(field_def: dict) -> Field:
    is_union = isinstance(field_def["type"], list)
    branches = field_def["type"] if is_union else [field_def["type"]]
    avro_types = [
        branch["type"] if isinstance(branch, dict) else branch for branch in branches
    ]
    return field_def["name"], avro_types, is_union


def decode(messages: DataFrame, registry: Registry) -> DataFrame:
    """Add ``status``, ``schema_no`` and the decoded fields to batch or streaming messages.

    Malformed payloads never raise. ``status`` is ``empty``, ``bad_header``, ``unknown_schema``,
    ``bad_body`` or ``ok``, and the decoded fields are null unless it is ``ok``.
    """
    payload = F.col("payload")
    has_valid_header = (length(payload) >= HEADER_BYTES) & (
        substring(payload, 1, 1) == lit(b"\0")
    )
    schema_id = conv(F.hex(substring(payload, 2, HEADER_BYTES - 1)), 16, 10).cast(
        "bigint"
    )
    arrow_schema = _merged_schema(registry)
    body = substr(payload, lit(HEADER_BYTES + 1))
    string_cols = [
        F.col("record")[field.name]
        for field in arrow_schema
        if field.type == pa.binary()
    ]
    has_invalid_utf8 = any_of(
        holds(~is_valid_utf8(col.cast("string"))) for col in string_cols
    )
    status = first_match(
        [
            (~holds(length(payload) > 0), "empty"),
            (F.col("schema_no").isNull(), "bad_header"),
            (~F.col("schema_no").isin(*registry), "unknown_schema"),
            (F.col("record").isNull() | has_invalid_utf8, "bad_body"),
        ],
        default="ok",
    )
    decoded_df = (
        messages.withColumn("schema_no", when(has_valid_header, schema_id))
        .withColumn("record", _record_reader(registry, arrow_schema)("schema_no", body))
        .withColumn("status", status)
    )
    output_cols = (
        _output_column(name, data_type, arrow_schema)
        for name, data_type in DECODED_FIELDS.items()
    )
    return decoded_df.select(*messages.columns, "status", "schema_no", *output_cols)


def _output_column(name: str, data_type: str, arrow_schema: pa.Schema) -> Column:
    value = (
        F.col("record")[name] if name in arrow_schema.names else lit(None)
    ).try_cast(data_type)
    normalized = nan_to_null(value) if data_type == "double" else value
    return when(F.col("status") == "ok", normalized).alias(name)


def _merged_schema(registry: Registry) -> pa.Schema:
    """Merge all registered schemas into one Arrow schema. Strings stay binary until validated."""
    types_by_field: dict[str, set[str]] = {}
    for fields in registry.values():
        for name, branches, _ in fields:
            types_by_field.setdefault(name, set()).update(set(branches) - {"null"})
    arrow_fields = {
        name: _arrow_type(name, avro_types)
        for name, avro_types in types_by_field.items()
    }
    return pa.schema(arrow_fields or {"nothing": pa.int64()})


def _arrow_type(name: str, avro_types: set[str]) -> pa.DataType:
    if avro_types <= {"int", "long"}:
        return pa.int64()
    if avro_types <= {"int", "long", "double"}:
        return pa.float64()
    if avro_types == {"string"}:
        return pa.binary()
    raise ConfigurationError(
        f"the registry gives {name} the unsupported types {sorted(avro_types)}"
    )


def _record_reader(registry: Registry, arrow_schema: pa.Schema):
    @arrow_udf(from_arrow_schema(arrow_schema))
    def read_avro(raw_schema_ids: pa.Array, bodies: pa.Array) -> pa.Array:
        schema_ids = raw_schema_ids.fill_null(-1).to_numpy()
        chunks = []
        for schema_id in np.unique(schema_ids):
            matching_bodies = bodies.filter(schema_ids == schema_id)
            if schema_id in registry:
                chunks.append(
                    avro_records.read_records(
                        matching_bodies, registry[schema_id], arrow_schema
                    )
                )
            else:
                chunks.append(pa.nulls(len(matching_bodies), pa.struct(arrow_schema)))
        return pa.concat_arrays(chunks).take(
            schema_ids.argsort(kind="stable").argsort()
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on the result.
    return read_avro.asNondeterministic()
