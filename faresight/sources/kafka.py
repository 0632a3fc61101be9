"""Kafka source for wire-format messages. Requires Spark's Kafka connector on the classpath."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftleft

# Offsets are only unique within a partition, so pack the partition ID into the low bits.
_PARTITION_BITS = 16
_LOGIN_MODULE = "org.apache.kafka.common.security.plain.PlainLoginModule"


@dataclass(frozen=True)
class KafkaTopic:
    """Connection settings for a Kafka topic. Setting a username enables SASL/PLAIN over TLS."""

    servers: str
    topic: str
    username: str | None = None
    password: str = field(default="", repr=False)

    def options(self) -> dict[str, str]:
        """Return connector options for reading the topic from the earliest offsets."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": "earliest",
        }
        if self.username:
            credentials = (
                f"username={_quoted(self.username)} password={_quoted(self.password)}"
            )
            options |= {
                "kafka.security.protocol": "SASL_SSL",
                "kafka.sasl.mechanism": "PLAIN",
                "kafka.sasl.jaas.config": f"{_LOGIN_MODULE} required {credentials};",
            }
        return options

    def stream(self, spark: SparkSession) -> DataFrame:
        return to_wire_messages(
            spark.readStream.format("kafka").options(**self.options()).load()
        )


def to_wire_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to wire messages with unique IDs that preserve per-partition order."""
    return records.select(
        (shiftleft("offset", _PARTITION_BITS) + col("partition")).alias("message_no"),
        col("timestamp").cast("timestamp_ntz").alias("received_at"),
        col("key").cast("string").alias("message_key"),
        col("value").alias("payload"),
    )


def _quoted(text: str) -> str:
    return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'
