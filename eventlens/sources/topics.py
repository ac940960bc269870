"""Message topics that connect the stages of the streaming pipeline.

Producers write rows of `seq`, `pos`, `symbol` and `message`. Consumers read `seq`, `pos` and `message`, where
`seq` orders the messages within a symbol and (`seq`, `pos`) uniquely identifies a message.
"""

import uuid
from dataclasses import dataclass
from datetime import timedelta
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp
from pyspark.sql.types import StructType

from eventlens.functions.sql import literal
from eventlens.sources.storage import Storage, new_folder_writer
from eventlens.sources.warehouse import MicroBatch

_RECORD_SCHEMA = "seq bigint, pos int, message string"
_ID_HEADER = "message_id"


class Topic(Protocol):
    def publish(self, messages: DataFrame, batch: MicroBatch) -> object:
        """Append a micro-batch of messages. Consumers receive each once, even if the batch is replayed."""

    def stream(self) -> DataFrame:
        """Read the topic as a stream, starting from the earliest message."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a shared folder. Each micro-batch is published exactly once with an atomic rename.

    Consumers read up to `files_per_batch` files per micro-batch, oldest first.
    """

    spark: SparkSession
    folder: str
    files_per_batch: int | None = None
    schema: str = _RECORD_SCHEMA

    def publish(self, messages: DataFrame, batch: MicroBatch) -> str | None:
        """Publish the batch and return its new folder, or None if it was already published."""
        storage = Storage(self.spark, self.folder)
        target_path = f"{self.folder}/{batch.stream}-{batch.number:012d}"
        if storage.exists(target_path):
            return None
        # Spark's readers skip names that start with an underscore.
        temp_path = f"{self.folder}/_{uuid.uuid4().hex}"
        if self.files_per_batch:
            # A symbol's messages must not be split across consumer batches. Throttling bounds the count per symbol.
            messages = messages.repartition("symbol")
        new_folder_writer(messages.to(StructType.fromDDL(self.schema))).parquet(
            temp_path
        )
        return target_path if storage.rename_if_absent(temp_path, target_path) else None

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.schema(self.schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self._existing_folder(), recursiveFileLookup=True)

    def read(self) -> DataFrame:
        """Read all published messages as a batch DataFrame."""
        return self.spark.read.schema(self.schema).parquet(
            self._existing_folder(), recursiveFileLookup=True
        )

    def _existing_folder(self) -> str:
        Storage(self.spark, self.folder).make_folder(self.folder)
        return self.folder


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic, keyed by symbol to preserve per-symbol ordering. Requires Spark's Kafka connector.

    Spark's Kafka sink is at-least-once: a micro-batch replayed after a crash is resent with new offsets.
    Each message therefore has an ID header, which the consumer uses to deduplicate within the `memory` window.
    """

    spark: SparkSession
    servers: str
    name: str
    messages_per_batch: int | None = None
    memory: timedelta = timedelta(days=7)

    def publish(self, messages: DataFrame, batch: MicroBatch) -> None:
        writer = to_kafka_records(messages, batch.stream).write.format("kafka")
        writer.option("kafka.bootstrap.servers", self.servers).save(topic=self.name)

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.format("kafka").option(
            "kafka.bootstrap.servers", self.servers
        )
        if self.messages_per_batch:
            reader = reader.option("maxOffsetsPerTrigger", self.messages_per_batch)
        records = reader.load(
            subscribe=self.name, startingOffsets="earliest", includeHeaders=True
        )
        return deduplicate_messages(from_kafka_records(records), self.memory)


def to_kafka_records(messages: DataFrame, producer_id: str) -> DataFrame:
    """Build Kafka keys, values and ID headers, with each symbol sorted in one task. Throttling bounds the skew."""
    message_id = f"binary(concat_ws(':', {literal(producer_id)}, seq, pos))"
    headers = f"array(struct('{_ID_HEADER}' AS key, {message_id} AS value))"
    sorted_df = messages.repartition("symbol").sortWithinPartitions("seq", "pos")
    return sorted_df.selectExpr(
        "binary(symbol) AS key", "binary(message) AS value", f"{headers} AS headers"
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages with a `message_id`. `seq` is the offset within partition `pos`.

    Records from other producers without an ID header fall back to offset and partition, so they are never duplicates.
    """
    header_id = f"get(filter(headers, header -> header.key = '{_ID_HEADER}'), 0).value"
    message_id = f"coalesce(string({header_id}), concat_ws('@', offset, partition)) AS message_id"
    return records.selectExpr(
        "offset AS seq", "partition AS pos", "string(value) AS message", message_id
    )


def deduplicate_messages(messages: DataFrame, state_ttl: timedelta) -> DataFrame:
    """Deduplicate a stream by `message_id`, keeping each ID in state for `state_ttl` after it is first read.

    The watermark uses processing time, so it evicts old IDs without dropping any message as late.
    """
    timestamped_df = messages.withColumn("read_at", current_timestamp())
    watermarked_df = timestamped_df.withWatermark(
        "read_at", f"{state_ttl // timedelta(seconds=1)} seconds"
    )
    return watermarked_df.dropDuplicatesWithinWatermark(["message_id"]).drop(
        "read_at", "message_id"
    )
