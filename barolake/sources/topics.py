"""The message topic between the poller and Bronze, backed by a Kafka broker or a directory.

Both implementations accept the output of ``encode_messages`` and return ``schemas.MESSAGE`` rows.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from barolake import schemas
from barolake.sources.table import Table

DEFAULT_TOPIC = "weather.raw"
# Sentinel that cannot collide with a real Kafka partition number.
UNNUMBERED_PARTITION = -(2**31)
_KAFKA_SCHEME = "kafka://"
# All messages for a city go to one Kafka partition, so split hot partitions across several tasks.
_MESSAGES_PER_TASK = 500_000


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. The session requires the ``spark-sql-kafka-0-10`` package.

    ``options``, such as security settings, are passed to the connector and override the defaults.
    """

    spark: SparkSession
    servers: str
    name: str = DEFAULT_TOPIC
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def producer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
            "kafka.client.id": "barolake-ingest",
            **self.options,
        }

    def consumer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "maxRecordsPerPartition": str(_MESSAGES_PER_TASK),
            **self.options,
        }

    def publish(self, messages: DataFrame, write_id: str | None = None) -> None:
        """Publish with ``acks=all``. A retried batch is sent again and deduplicated in Silver."""
        records = messages.select(
            col("msg_key").alias("key"), col("msg_value").alias("value")
        )
        records.write.format("kafka").options(**self.producer_options()).save()

    def subscribe(self) -> DataFrame:
        """Stream the messages, starting from the earliest offset on the first run."""
        reader = self.spark.readStream.format("kafka").options(
            **self.consumer_options()
        )
        return from_kafka_records(reader.load())

    def read(self) -> DataFrame:
        """Read all messages that the broker still retains."""
        reader = self.spark.read.format("kafka").options(**self.consumer_options())
        return from_kafka_records(reader.load())


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Rename the Kafka source's columns to match ``schemas.MESSAGE``."""
    return records.select(
        *[col(name.removeprefix("msg_")).alias(name) for name in schemas.MESSAGE.names]
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a Parquet directory, for replays and for running without a broker.

    With no broker to assign partitions and offsets, all messages go to ``UNNUMBERED_PARTITION``.
    The offset is the publisher's sequence number, which is unique but not consecutive.
    """

    spark: SparkSession
    path: str
    name: str = DEFAULT_TOPIC

    def publish(self, messages: DataFrame, write_id: str | None = None) -> None:
        """Append the messages. The write is idempotent for a given ``write_id``."""
        records = messages.withColumns(
            {
                "msg_topic": lit(self.name),
                "msg_partition": lit(UNNUMBERED_PARTITION),
                "msg_offset": col("sequence"),
            }
        )
        self._table().append(records, write_id)

    def subscribe(self) -> DataFrame:
        """Stream the messages, starting from the oldest file on the first run."""
        return self._table().stream().filter(col("msg_topic") == self.name)

    def read(self) -> DataFrame:
        """Read all of this topic's messages from the directory."""
        return self._table().read().filter(col("msg_topic") == self.name)

    def _table(self) -> Table:
        return Table(self.spark, self.path, schemas.MESSAGE)


Topic = KafkaTopic | FolderTopic


def open_topic(
    spark: SparkSession,
    address: str,
    name: str = DEFAULT_TOPIC,
    kafka_options: Mapping[str, str] | None = None,
) -> Topic:
    """Open a Kafka topic for ``kafka://host:port[,host:port]``, or a folder topic otherwise."""
    if address.startswith(_KAFKA_SCHEME):
        return KafkaTopic(
            spark, address.removeprefix(_KAFKA_SCHEME), name, kafka_options or {}
        )
    return FolderTopic(spark, address, name)
