"""Explicit input schemas, which avoid the cost of schema inference."""

# The trip file columns used to build features.
TRIP_FILE_SCHEMA = """
    trip_id bigint, vendorid int,
    tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz,
    passenger_count bigint, trip_distance double, pulocationid int, dolocationid int,
    fare_amount double, tip_amount double, tolls_amount double, total_amount double,
    congestion_surcharge double
"""

_RECORD_SCHEMA = """
    vendor_id string, tpep_pickup_datetime string, tpep_dropoff_datetime string,
    passenger_count double, trip_distance double, fare_amount double, total_amount double
"""

# A decoded message: its position in the topic, arrival time and record fields.
FEED_SCHEMA = f"message_no bigint, received_at timestamp_ntz, {_RECORD_SCHEMA}"

# A message that passed validation during ingestion.
CLEAN_FEED_SCHEMA = f"message_no bigint, batch_no bigint, {_RECORD_SCHEMA}"

# A message that is still in wire format.
WIRE_MESSAGES_SCHEMA = (
    "message_no bigint, received_at timestamp_ntz, message_key string, payload binary"
)

REGISTRY_SCHEMA = "schema_no bigint, schema_json string"

FOREST_NODES_SCHEMA = """
    tree_no int, node_no int, left_no int, right_no int, feature string, threshold double,
    n_rows int, node_depth int
"""

QUESTION_LOG_SCHEMA = """
    question_id bigint, asked_at timestamp_ntz, question string, reply_status int, latency_ms int,
    model_reply string, menu_intent string
"""
