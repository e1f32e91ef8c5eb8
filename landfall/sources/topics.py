"""Topics of keyed text messages, backed by Kafka or by a folder when no broker is available."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from landfall.operators.messages import (
    KEY,
    OFFSET,
    PARTITION,
    RECEIVED_AT,
    SENT_AT,
    VALUE,
)
from landfall.sources.tables import ParquetTable

DEFAULT_TOPIC = "topic1"

_MESSAGE_SCHEMA = StructType(
    [StructField(KEY, StringType()), StructField(VALUE, StringType())]
)


class Topic(Protocol):
    """Interface for a message sink."""

    def publish(self, messages: DataFrame, label: str | None = None) -> None:
        """Publish ``msg_key`` and ``msg_value`` rows. Idempotent per batch ``label`` if the sink supports it."""


@dataclass(frozen=True)
class FolderTopic:
    """A file-based broker substitute that writes topic ``name`` as Parquet under ``root``, exactly once."""

    spark: SparkSession
    root: str
    name: str = DEFAULT_TOPIC

    def publish(self, messages: DataFrame, label: str | None = None) -> None:
        """Append ``messages`` unless a batch with this label has already been written."""
        self._table().append(messages, label)

    def read(self) -> DataFrame:
        """Return all published messages as ``topic``, ``msg_key`` and ``msg_value``."""
        return self._table().read().select(F.lit(self.name).alias("topic"), KEY, VALUE)

    def _table(self) -> ParquetTable:
        return ParquetTable(self.spark, f"{self.root}/{self.name}", _MESSAGE_SCHEMA)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka`` package, whose sink provides at-least-once delivery.

    ``options`` are passed through to the connector, for example ``kafka.security.protocol``.
    """

    bootstrap_servers: str
    name: str = DEFAULT_TOPIC
    options: Mapping[str, str] = field(default_factory=dict)

    def read_options(
        self, max_offsets_per_trigger: int | None = None
    ) -> dict[str, str]:
        """Return connector options for reading from the earliest offset, with an optional rate limit."""
        source_options = {"subscribe": self.name, "startingOffsets": "earliest"}
        if max_offsets_per_trigger is not None:
            source_options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            **source_options,
            **self.options,
        }

    def write_options(self) -> dict[str, str]:
        """Return connector options for writing to the topic."""
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "topic": self.name,
            **self.options,
        }

    def stream(
        self, spark: SparkSession, max_offsets_per_trigger: int | None = None
    ) -> DataFrame:
        """Read the topic as a streaming DataFrame of messages."""
        reader = spark.readStream.format("kafka").options(
            **self.read_options(max_offsets_per_trigger)
        )
        return from_kafka_records(reader.load())

    def publish(self, messages: DataFrame, label: str | None = None) -> None:
        """Publish ``messages``. Kafka does not track batch labels, so a batch replayed after a restart is resent."""
        to_kafka_records(messages).write.format("kafka").options(
            **self.write_options()
        ).save()


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the schema expected by the Kafka sink."""
    return messages.select(F.col(KEY).alias("key"), F.col(VALUE).alias("value"))


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source rows to messages. Records have only one timestamp, so receive time is the read time."""
    return records.select(
        F.col("offset").alias(OFFSET),
        F.col("partition").cast("bigint").alias(PARTITION),
        F.col("key").cast("string").alias(KEY),
        F.col("value").cast("string").alias(VALUE),
        F.col("timestamp").alias(SENT_AT),
        F.current_timestamp().alias(RECEIVED_AT),
    )
