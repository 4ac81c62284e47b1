"""Change feed sources backed by Kafka or by records landed as Parquet files."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from typing import Literal, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import from_instant
from tickloom.sources.folders import HadoopPath
from tickloom.sources.tables import RECORD_SCHEMA

StartingOffsets = Literal["earliest", "latest"]

# The first offset to read, keyed by (topic, partition number).
PartitionOffsets = Mapping[tuple[str, int], int]

# Maximum number of partition offsets to push down as filters on the Parquet scan.
_MAX_PUSHDOWN_OFFSETS = 32


class Feed(Protocol):
    """A source of broker records.

    ``wrapped`` is true if the envelope is nested under ``payload`` rather than at the top level.
    """

    wrapped: bool

    def stream(
        self, spark: SparkSession, start_offsets: PartitionOffsets | None = None
    ) -> DataFrame:
        """Stream records, skipping those before ``start_offsets`` where the source supports it.

        Partitions missing from ``start_offsets`` are read from the earliest offset.
        """

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all currently retained records as a batch DataFrame."""


@dataclass(frozen=True)
class FileFeed:
    """A feed backed by a single Parquet file or by a folder that may receive new files."""

    path: str
    wrapped: bool = True
    files_per_batch: int | None = None

    def stream(
        self, spark: SparkSession, start_offsets: PartitionOffsets | None = None
    ) -> DataFrame:
        records = self._files(spark)
        if not start_offsets:
            return records
        pushdown_partitions = sorted(
            start_offsets, key=start_offsets.get, reverse=True
        )[:_MAX_PUSHDOWN_OFFSETS]
        predicates = [
            f"(msg_offset >= {start_offsets[topic, partition]} OR partition_no != {partition} "
            f"OR topic != string(X'{topic.encode().hex()}'))"
            for topic, partition in pushdown_partitions
        ]
        return records.filter(" AND ".join(predicates))

    def _files(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(RECORD_SCHEMA)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        if not HadoopPath(spark, self.path).is_file():
            return reader.parquet(self.path)
        # The file stream source only accepts folders and globs, so match a single file by glob.
        folder, separator, filename = self.path.rpartition("/")
        return reader.parquet(f"{folder}{separator}{{{filename}}}")

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(RECORD_SCHEMA).parquet(self.path)


@dataclass(frozen=True)
class KafkaFeed:
    """A feed backed by Kafka topics. Requires Spark's ``spark-sql-kafka-0-10`` package.

    ``starting`` applies only to a job's first run; later runs resume from its checkpoint.
    ``options`` are passed through to Spark's Kafka source, for example ``maxOffsetsPerTrigger``.
    """

    brokers: str
    topics: Sequence[str]
    wrapped: bool = True
    starting: StartingOffsets = "earliest"
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(
        self, spark: SparkSession, start_offsets: PartitionOffsets | None = None
    ) -> DataFrame:
        offsets_option = (
            self._starting_offsets(spark, start_offsets)
            if start_offsets
            else self.starting
        )
        options = self._source_options(spark, offsets_option)
        return normalize_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    def read(self, spark: SparkSession) -> DataFrame:
        options = self._source_options(spark, "earliest")
        return normalize_kafka_records(
            spark.read.format("kafka").options(**options).load()
        )

    def starting_at(self, timestamp: datetime | None) -> KafkaFeed:
        """Return a copy that starts at a UTC broker timestamp, or at the latest offsets if None."""
        options = dict(self.options)
        if timestamp is not None:
            epoch_seconds = (
                timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
            ).timestamp()
            options["startingTimestamp"] = str(round(epoch_seconds * 1000))
            options["startingOffsetsByTimestampStrategy"] = "latest"
        return replace(self, starting="latest", options=options)

    def partition_counts(self, spark: SparkSession) -> dict[str, int]:
        """Fetch each topic's partition count from the broker."""
        admin_config = {
            name.removeprefix("kafka."): value
            for name, value in self._source_options(spark, self.starting).items()
            if name.startswith("kafka.")
        }
        admin = getattr(
            spark._jvm, "org.apache.kafka.clients.admin.AdminClient"
        ).create(admin_config)
        try:
            topic_metadata = (
                admin.describeTopics(list(self.topics)).allTopicNames().get()
            )
            return {
                topic: len(topic_metadata[topic].partitions()) for topic in self.topics
            }
        finally:
            admin.close()

    def _starting_offsets(
        self, spark: SparkSession, start_offsets: PartitionOffsets
    ) -> str:
        """Build the ``startingOffsets`` JSON. Spark requires every partition; -2 means earliest."""
        offsets = {
            topic: {
                partition: start_offsets.get((topic, partition), -2)
                for partition in range(count)
            }
            for topic, count in self.partition_counts(spark).items()
        }
        return json.dumps(offsets)

    def _source_options(
        self, spark: SparkSession, offsets_option: str
    ) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": ",".join(self.topics),
            "startingOffsets": offsets_option,
            # Without this, a single task would parse all messages in a hot partition.
            "minPartitions": str(spark.sparkContext.defaultParallelism),
            **self.options,
        }


def normalize_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to ``RECORD_SCHEMA``."""
    return messages.select(
        "topic",
        F.col("partition").cast("bigint").alias("partition_no"),
        F.col("offset").alias("msg_offset"),
        from_instant("timestamp").alias("broker_ts"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )
