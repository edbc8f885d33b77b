"""Message topics that connect the collector to the streaming jobs.

Messages follow `schemas.MESSAGES_SCHEMA`, whether the topic is backed by Kafka or a shared directory.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from hazeline.schemas import MESSAGES_SCHEMA
from hazeline.sources.tables import (
    append_parquet,
    scan_parquet,
    stream_parquet,
    table_path,
)

MESSAGES_PER_BATCH = 10_000_000


class Topic(Protocol):
    def publish(self, messages_df: DataFrame, write_id: str | None = None) -> None:
        """Publish messages, blocking until all are stored.

        Directory-backed topics ignore a repeated `write_id`. Kafka cannot, so retries may produce duplicates.
        """

    def read(self) -> DataFrame:
        """Read all retained messages as a batch."""

    def stream(self) -> DataFrame:
        """Stream the topic from its earliest message."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files. Messages keep the partition and offset assigned by their publisher.

    `options` are passed to Spark's file stream source, for example `maxBytesPerTrigger`.
    """

    spark: SparkSession
    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, messages_df: DataFrame, write_id: str | None = None) -> None:
        records_df = messages_df.selectExpr(
            "bigint(partition_no) AS partition_no",
            "bigint(offset_no) AS offset_no",
            "msg_ts",
            "binary(msg_key) AS msg_key",
            "binary(msg_value) AS msg_value",
        )
        append_parquet(records_df, self.path, write_id)

    def read(self) -> DataFrame:
        return scan_parquet(self.spark, self.path, MESSAGES_SCHEMA)

    def stream(self) -> DataFrame:
        return stream_parquet(self.spark, self.path, MESSAGES_SCHEMA, self.options)


def open_retained_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    """Open the `topic_messages` table in `data_dir` as a topic."""
    return FolderTopic(spark, table_path(data_dir, "topic_messages"))


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the `spark-sql-kafka-0-10` package.

    `options` are passed through to the connector: credentials (see `sasl_plain_options`), `maxOffsetsPerTrigger`, etc.
    """

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def publish(self, messages_df: DataFrame, write_id: str | None = None) -> None:
        records_df = messages_df.selectExpr("msg_key AS key", "msg_value AS value")
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        records_df.write.format("kafka").options(**options).mode("append").save()

    def read(self) -> DataFrame:
        return self._load(self.spark.read, {})

    def stream(self) -> DataFrame:
        return self._load(
            self.spark.readStream, {"maxOffsetsPerTrigger": str(MESSAGES_PER_BATCH)}
        )

    def _load(self, reader, defaults: Mapping[str, str]) -> DataFrame:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            # Messages are keyed by country, so partitions are skewed. Split the large ones across multiple tasks.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            **defaults,
            **self.options,
        }
        records_df = reader.format("kafka").options(**options).load()
        return records_df.selectExpr(
            "bigint(partition) AS partition_no",
            "offset AS offset_no",
            "timestamp AS msg_ts",
            "key AS msg_key",
            "value AS msg_value",
        )


def sasl_plain_options(username: str, password: str) -> dict[str, str]:
    """Return Kafka connector options for SASL/PLAIN authentication over TLS."""

    def quote_jaas_value(value: str) -> str:
        return '"' + value.replace("\\", "\\\\").replace('"', '\\"') + '"'

    return {
        "kafka.security.protocol": "SASL_SSL",
        "kafka.sasl.mechanism": "PLAIN",
        "kafka.sasl.jaas.config": (
            "org.apache.kafka.common.security.plain.PlainLoginModule required "
            f"username={quote_jaas_value(username)} password={quote_jaas_value(password)};"
        ),
    }
