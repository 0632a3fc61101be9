import io
import json
import math
import random
import struct
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from faresight.errors import ConfigurationError
from faresight.plans import ingest
from faresight.sources import wire
from faresight.sources.kafka import KafkaTopic, to_wire_messages
from faresight.sources.small import create_local_dataframe
from tests.support import collect_by_key

SCHEMAS = {
    7: {
        "vendor_id": "string",
        "passenger_count": ["null", "int"],
        "fare_amount": "double",
    },
    2**32
    - 1: {
        "fare_amount": ["double", "null"],
        "unlisted": "string",
        "passenger_count": ["null", "long"],
        "pulocationid": "int",
        "device_note": ["null", "string"],
    },
}


def build_schema_registry(spark, schemas):
    rows = [
        (
            schema_id,
            json.dumps({"fields": [{"name": n, "type": t} for n, t in fields.items()]}),
        )
        for schema_id, fields in schemas.items()
    ]
    return wire.load_registry(
        create_local_dataframe(spark, rows, "schema_no bigint, schema_json string")
    )


def encode_value(kind, value):
    if isinstance(kind, list):
        union_index = next(
            i for i, branch in enumerate(kind) if (branch == "null") == (value is None)
        )
        return encode_value("long", union_index) + encode_value(
            kind[union_index], value
        )
    if kind in ("null", "double"):
        return b"" if kind == "null" else struct.pack("<d", value)
    if kind == "string":
        raw = value if isinstance(value, bytes) else value.encode()
        return encode_value("long", len(raw)) + raw
    zigzag = 2 * value if value >= 0 else -2 * value - 1
    groups = [
        zigzag >> shift & 0x7F for shift in range(0, max(zigzag.bit_length(), 1), 7)
    ]
    return bytes([group | 0x80 for group in groups[:-1]] + groups[-1:])


def encode(schema_id, *values):
    body = b"".join(map(encode_value, SCHEMAS[schema_id].values(), values))
    return b"\0" + schema_id.to_bytes(4) + body


def read_value(kind, stream):
    if isinstance(kind, list):
        return read_value(dict(enumerate(kind))[read_value("long", stream)], stream)
    if kind in ("null", "double"):
        value = math.nan if kind == "null" else struct.unpack("<d", stream.read(8))[0]
        return None if math.isnan(value) else value
    if kind == "string":
        length = read_value("long", stream)
        return struct.unpack(f"{length}s", stream.read(length))[0].decode()
    zigzag = 0
    for shift in range(0, 70, 7):
        (byte,) = stream.read(1)
        zigzag |= (byte & 0x7F) << shift
        if byte < 0x80 and zigzag.bit_length() <= (32 if kind == "int" else 64):
            return -(zigzag + 1) // 2 if zigzag % 2 else zigzag // 2
        if byte < 0x80:
            break
    raise ValueError("the number is too long")


def reference_decode(payload, schemas):
    defaults = dict.fromkeys(["schema_no", *wire.DECODED_FIELDS])
    if not payload or len(payload) < 5 or payload[0]:
        return defaults | {"status": "bad_header" if payload else "empty"}
    schema_id = int.from_bytes(payload[1:5])
    stream = io.BytesIO(payload[5:])
    defaults["schema_no"] = schema_id
    if schema_id not in schemas:
        return defaults | {"status": "unknown_schema"}
    try:
        record = {
            name: read_value(kind, stream) for name, kind in schemas[schema_id].items()
        }
    except (ValueError, KeyError, struct.error):
        record = None
    if record is None or stream.read(1):
        return defaults | {"status": "bad_body"}
    if record["passenger_count"] is not None:
        record["passenger_count"] = float(record["passenger_count"])
    return (
        defaults
        | {name: record[name] for name in record if name in defaults}
        | {"status": "ok"}
    )


def decode_payloads(spark, payloads):
    messages_df = create_local_dataframe(
        spark, enumerate(payloads), "message_no bigint, payload binary"
    )
    decoded_df = wire.decode(
        messages_df, build_schema_registry(spark, SCHEMAS)
    ).orderBy("message_no")
    return decoded_df.drop("message_no", "payload").toArrow().to_pylist()


def test_encode_decode_round_trip(spark):
    note = "ünï\0çødé 🚕" * 5000
    boundary_payload = encode(2**32 - 1, -1.5, "x", -(2**63), 2**31 - 1, note)
    rows = decode_payloads(spark, [encode(7, "", None, math.nan), boundary_payload])
    first, second = (
        {name: row[name] for name in row if row[name] is not None} for row in rows
    )
    assert first == {"status": "ok", "schema_no": 7, "vendor_id": ""}
    assert second == {
        "status": "ok",
        "schema_no": 2**32 - 1,
        "fare_amount": -1.5,
        "passenger_count": -(2.0**63),
        "pulocationid": 2**31 - 1,
        "device_note": note,
    }


def test_malformed_payloads_get_expected_status(spark):
    valid_payload = encode(7, "2", 3, 9.5)
    header = valid_payload[:5]
    fare = valid_payload[-8:]
    # Synthetic payloads, deliberately corrupted for this test.
    status_by_payload = {
        None: "empty",
        b"": "empty",
        valid_payload[:4]: "bad_header",
        b"\1" + valid_payload[1:]: "bad_header",
        b"\0\0\0\0\x08": "unknown_schema",
        header: "bad_body",
        valid_payload[:-1]: "bad_body",
        valid_payload + b"\0": "bad_body",
        header + b"\x01\0" + fare: "bad_body",
        header + b"\0\x04" + fare: "bad_body",
        header + b"\xfe" + b"\xff" * 8 + b"\x01": "bad_body",
        header + b"\x80" * 10 + b"\0\0" + fare: "bad_body",
        encode(7, b"\xed\xa0\x80", 3, 9.5): "bad_body",
        encode(7, "2", 2**31, 9.5): "bad_body",
        encode(2**32 - 1, None, b"\xc0\xaf", None, 1, None): "bad_body",
    }
    rows = decode_payloads(spark, status_by_payload)
    assert [row["status"] for row in rows] == list(status_by_payload.values())
    assert rows == [reference_decode(payload, SCHEMAS) for payload in status_by_payload]


def test_fuzzed_payloads_match_reference_decoder(spark):
    rng, payloads = random.Random(4), []
    valid_payloads = [
        encode(7, "né", 300, 9.5),
        encode(2**32 - 1, None, "", 2**40, -5, "ok"),
    ]
    # Synthetic payloads, deliberately corrupted for this test.
    for _ in range(4000):
        payload = bytearray(rng.choice(valid_payloads))
        offset = rng.randrange(len(payload))
        payload[offset : offset + rng.randrange(3)] = rng.randbytes(rng.randrange(3))
        payloads.append(bytes(payload))
    assert decode_payloads(spark, payloads) == [
        reference_decode(payload, SCHEMAS) for payload in payloads
    ]


def test_sample_messages_match_reference_decoder(spark, data_dir):
    schemas = {
        row["schema_no"]: {
            f["name"]: f["type"] for f in json.loads(row["schema_json"])["fields"]
        }
        for row in pq.read_table(f"{data_dir}/feed_schemas.parquet").to_pylist()
    }
    expected = {
        row["message_no"]: {"message_no": row["message_no"]}
        | reference_decode(row["payload"], schemas)
        for row in pq.read_table(f"{data_dir}/trip_messages.parquet").to_pylist()
    }
    assert (
        collect_by_key(ingest.decode_messages(spark, data_dir), "message_no")
        == expected
    )


def test_unsupported_schema_is_rejected_before_decoding(spark):
    messages_df = create_local_dataframe(spark, [], "payload binary")
    with pytest.raises(ConfigurationError, match="stops"):
        wire.decode(
            messages_df,
            build_schema_registry(
                spark, {1: {"stops": {"type": "array", "items": "int"}}}
            ),
        )


def test_kafka_topic_is_configured_from_session_conf(spark):
    session = spark.newSession()
    # The broker address and credentials are dummy test values.
    settings = {
        "servers": "broker.test:9092",
        "topic": "cabs",
        "username": "u",
        "password": 'p"w',
    }
    for name, value in settings.items():
        session.conf.set(f"spark.faresight.kafka.{name}", value)
    session.conf.set("spark.faresight.ingest.output", "landing")
    config = ingest.WireIngestConfig.from_session(session, "tables")
    assert (config.registry, config.output) == (
        "tables/feed_schemas.parquet",
        "landing",
    )
    options = config.source.options()
    assert options["startingOffsets"] == "earliest"
    assert options["kafka.security.protocol"] == "SASL_SSL"
    assert options["kafka.sasl.jaas.config"].endswith(r'username="u" password="p\"w";')
    assert 'p"w' not in repr(config)
    assert (
        "kafka.security.protocol"
        not in KafkaTopic("broker.test:9092", "cabs").options()
    )


def test_kafka_records_get_unique_message_numbers_in_offset_order(spark):
    partition_offsets = [(0, 0), (1, 0), (0, 1), (1, 1)]
    rows = [
        (b"cab", b"\0", *position, datetime(2024, 1, 1))
        for position in partition_offsets
    ]
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    messages_df = to_wire_messages(create_local_dataframe(spark, rows, schema))
    message_numbers = [row.message_no for row in messages_df.collect()]
    assert message_numbers == sorted(set(message_numbers))
