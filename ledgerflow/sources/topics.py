"""Topics of unkeyed UTF-8 JSON messages, backed by Kafka or by a folder that emulates it.

Both backends return the columns `topic_partition, topic_offset, appended_at, payload`.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow import schemas
from ledgerflow.filesystem import child_names, escape_glob_path
from ledgerflow.scratch import count_during_write, materialize
from ledgerflow.sources.file_streams import read_parquet_stream

BATCH_MESSAGES_PER_CORE = 1_000_000

# `monotonically_increasing_id` stores the row number within a task in its lower 33 bits.
_ROW_IN_TASK_MASK = (1 << 33) - 1


class Topic(ABC):
    """Backend-independent interface for reading from and publishing to a topic."""

    @abstractmethod
    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic."""

    @abstractmethod
    def stream(self, spark: SparkSession, in_offset_order: bool = False) -> DataFrame:
        """Stream messages in bounded micro-batches, starting from the earliest offset.

        With `in_offset_order`, offset order within each partition is preserved across micro-batches.
        """

    @abstractmethod
    def read_published(
        self, spark: SparkSession, schema: StructType | str
    ) -> DataFrame:
        """Read published messages as the `payload` and header columns defined by `schema`."""

    def publish(self, messages: DataFrame, skip_published: bool = False) -> int:
        """Publish each row's `payload`, with its other columns as headers, and return the message count.

        With `skip_published`, skip rows already in the topic with the same payload and headers.
        """
        if skip_published:
            published = self.read_published(messages.sparkSession, messages.schema)
            messages = messages.join(published, messages.columns, "left_anti")
        return count_during_write(messages, self._send)

    @abstractmethod
    def _send(self, messages: DataFrame) -> None: ...


@dataclass(frozen=True)
class FolderTopic(Topic):
    """A topic backed by Parquet files. Each publishing task appends to its own topic partition."""

    path: str
    files_per_batch: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(schemas.MESSAGES).parquet(escape_glob_path(self.path))

    def read_published(
        self, spark: SparkSession, schema: StructType | str
    ) -> DataFrame:
        if not child_names(spark, self.path):
            return spark.createDataFrame([], schema).limit(0)
        return spark.read.schema(schema).parquet(escape_glob_path(self.path))

    def stream(self, spark: SparkSession, in_offset_order: bool = False) -> DataFrame:
        # Archived files may hold offsets in any order, so preserving offset order requires reading them in one batch.
        return read_parquet_stream(
            spark,
            self.path,
            schemas.MESSAGES,
            self.files_per_batch,
            whole_backlog=in_offset_order,
        )

    def _send(self, messages: DataFrame) -> None:
        spark = messages.sparkSession
        records = messages.select(
            F.spark_partition_id().cast("bigint").alias("topic_partition"),
            F.monotonically_increasing_id()
            .bitwiseAND(_ROW_IN_TASK_MASK)
            .alias("topic_offset"),
            F.current_timestamp().alias("appended_at"),
            "*",
        )
        if child_names(spark, self.path):
            end_offsets = (
                self.read(spark)
                .groupBy("topic_partition")
                .agg((F.max("topic_offset") + 1).alias("_end"))
            )
            records = (
                records.join(materialize(end_offsets), "topic_partition", "left")
                .withColumn(
                    "topic_offset", F.col("topic_offset") + F.coalesce("_end", F.lit(0))
                )
                .drop("_end")
            )
        records.write.mode("append").parquet(self.path)


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """A topic on a Kafka-compatible broker. The session requires the `spark-sql-kafka` package."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.read.format("kafka").options(**self.reader_options()).load()
        )

    def stream(self, spark: SparkSession, in_offset_order: bool = False) -> DataFrame:
        max_offsets = BATCH_MESSAGES_PER_CORE * spark.sparkContext.defaultParallelism
        reader = spark.readStream.format("kafka").option(
            "maxOffsetsPerTrigger", max_offsets
        )
        return from_kafka_records(reader.options(**self.reader_options()).load())

    def read_published(
        self, spark: SparkSession, schema: StructType | str
    ) -> DataFrame:
        reader = spark.read.format("kafka").options(
            includeHeaders="true", **self.reader_options()
        )
        return extract_published_columns(reader.load(), schema)

    def reader_options(self) -> dict[str, str]:
        return {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            **self._connection(),
        }

    def _send(self, messages: DataFrame) -> None:
        to_kafka_records(messages).write.format("kafka").options(
            topic=self.name, **self._connection()
        ).save()

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the message schema."""
    return records.select(
        F.col("partition").cast("bigint").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        F.col("timestamp").alias("appended_at"),
        F.col("value").cast("string").alias("payload"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to unkeyed Kafka sink records, with the payload as the value and other columns as headers."""
    value = F.col("payload").cast("binary").alias("value")
    headers = [
        F.struct(
            F.lit(name).alias("key"),
            F.col(name).cast("string").cast("binary").alias("value"),
        )
        for name in messages.columns
        if name != "payload"
    ]
    return (
        messages.select(value, F.array(*headers).alias("headers"))
        if headers
        else messages.select(value)
    )


def extract_published_columns(
    records: DataFrame, schema: StructType | str
) -> DataFrame:
    """Extract the payload and header columns defined by `schema`. This is the inverse of `to_kafka_records`."""
    headers = F.map_from_entries("headers")
    return records.select(
        *[
            (F.col("value") if column.name == "payload" else headers[column.name])
            .cast("string")
            .try_cast(column.dataType)
            .alias(column.name)
            for column in (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
        ]
    )
