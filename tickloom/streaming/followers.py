"""Jobs that consume a feed from a consumer group's committed offsets or from the latest offsets."""

from __future__ import annotations

from abc import abstractmethod
from dataclasses import dataclass
from datetime import datetime
from typing import ClassVar, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tickloom.functions.times import utc_column
from tickloom.operators.envelopes import after_image_columns, with_envelope
from tickloom.operators.lookups import broadcast_if_small
from tickloom.operators.offsets import (
    get_committed_offsets,
    get_consumed_ranges,
    get_end_offsets,
    filter_from_offsets,
)
from tickloom.sources.feeds import KafkaFeed, StartingOffsets
from tickloom.sources.stored import StoredTable
from tickloom.sources.tables import PARTITION_KEY, RECORD_KEY, SCHEMAS
from tickloom.streaming.batches import (
    MicroBatch,
    append_new_rows,
    cached,
    foreach_batch_writer,
)
from tickloom.streaming.jobs import StreamJob

_OFFSET_SCHEMA = "topic string, partition_no bigint, next_offset bigint"
_DECODED_SCHEMA = (
    "topic string, partition_no bigint, msg_offset bigint, broker_ts timestamp_ntz, op string, "
    "price int, volume int, datetime_created timestamp_ntz"
)
_OFFSET_RANGE_SCHEMA = "group_name string, topic string, partition_no bigint, first_offset bigint, end_offset bigint"


def _read_commits(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCHEMAS["consumer_offsets"]).parquet(path)


def _max_offsets(positions: DataFrame) -> DataFrame:
    return positions.groupBy(*PARTITION_KEY).agg(
        F.max("next_offset").alias("next_offset")
    )


@dataclass
class FeedConsumer(StreamJob):
    """Consume a feed from its starting offsets, storing each record once and tracking progress.

    The starting offsets are persisted on the first run, so a restart never skips records.
    """

    row_schema: ClassVar[str] = _DECODED_SCHEMA

    def __post_init__(self) -> None:
        spark, target = self.spark, self.target
        self.table = StoredTable(
            spark, f"{target}/rows", self.row_schema, time_column="broker_ts"
        )
        self.positions = StoredTable(
            spark, f"{target}/positions", _OFFSET_SCHEMA, _max_offsets
        )
        self._start = StoredTable(spark, f"{self.progress}/start", _OFFSET_SCHEMA)

    @abstractmethod
    def starting_positions(self) -> DataFrame:
        """Return each partition's starting ``next_offset``, omitting partitions read in full."""

    def wanted(self, decoded_records: DataFrame) -> DataFrame:
        """Select the decoded records to store."""
        return decoded_records

    def records(self) -> DataFrame:
        """Stream records at or after the starting offsets, pushing those down to the source."""
        if self._start.is_new():
            self._start.replace(self.starting_positions())
        positions = self._start.read()
        start_offsets = {
            (topic, partition): offset
            for topic, partition, offset in positions.collect()
        }
        return filter_from_offsets(
            self.feed.stream(self.spark, start_offsets), positions
        )

    def outputs(self) -> dict[str, DataStreamWriter]:
        decoded_records = with_envelope(
            self.records(), "op", "after", wrapped=self.feed.wrapped
        )
        rows = decoded_records.select(
            *RECORD_KEY, "broker_ts", "envelope.op", *after_image_columns()
        )
        return {"rows": foreach_batch_writer(rows, self.apply)}

    def apply(self, batch: MicroBatch) -> None:
        """Append the batch's new records, then store its end offsets."""
        with cached(batch.rows) as decoded_records:
            append_new_rows(self.table, self.wanted(decoded_records).distinct())
            self.positions.add(get_end_offsets(decoded_records))


@dataclass
class ConsumerGroupTakeover(FeedConsumer):
    """Resume from a stopped consumer group's committed offsets and ingest the remaining ticks.

    ``commits`` is the path to the Parquet offset commit log, and ``group`` is the group's name.
    """

    commits: str
    group: str

    def starting_positions(self) -> DataFrame:
        commit_log = _read_commits(self.spark, self.commits)
        return get_committed_offsets(
            commit_log.filter(F.col("group_name") == self.group)
        )

    def wanted(self, decoded_records: DataFrame) -> DataFrame:
        return decoded_records.filter(F.col("datetime_created").isNotNull())

    def result(self) -> DataFrame:
        return self.table.read().drop("broker_ts", "op")


@dataclass
class ConsumerGroupReplay(FeedConsumer):
    """Replay the records that each consumer group consumed after ``since``.

    Use this to reprocess records handled by a faulty release. ``commits`` is the path to the
    Parquet offset commit log, which is never modified. A record is stored once per consuming group.
    """

    commits: str
    since: datetime
    row_schema = f"group_name string, {_DECODED_SCHEMA}"

    def __post_init__(self) -> None:
        super().__post_init__()
        self._ranges = StoredTable(
            self.spark, f"{self.progress}/ranges", _OFFSET_RANGE_SCHEMA
        )

    def starting_positions(self) -> DataFrame:
        commit_log = _read_commits(self.spark, self.commits)
        ranges = self._ranges.replace(
            get_consumed_ranges(commit_log, utc_column(self.since))
        )
        earliest_offset = F.min(F.struct("first_offset"))["first_offset"]
        return (
            ranges.groupBy(*PARTITION_KEY)
            .agg(earliest_offset.alias("next_offset"))
            .dropna()
        )

    def records(self) -> DataFrame:
        return self._join_ranges(super().records(), "left_semi")

    def wanted(self, decoded_records: DataFrame) -> DataFrame:
        return self._join_ranges(decoded_records, "inner").select(
            *self.table.schema.names
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("broker_ts")

    def _join_ranges(self, records: DataFrame, how: str) -> DataFrame:
        ranges = self._ranges.read().withColumnsRenamed(
            {key: f"of_{key}" for key in PARTITION_KEY}
        )
        join_condition = F.expr(
            "topic = of_topic AND partition_no = of_partition_no AND msg_offset < end_offset "
            "AND (first_offset IS NULL OR msg_offset >= first_offset)"
        )
        return records.join(
            broadcast_if_small(ranges, ranges.count()), join_condition, how
        )


@dataclass
class TailConsumer(FeedConsumer):
    """Consume a feed from its latest or earliest offsets, storing one row per record.

    The latest offsets are resolved as of ``started_at``, or on the first run if it is not set.
    """

    starting: StartingOffsets = "latest"
    started_at: datetime | None = None

    def __post_init__(self) -> None:
        if self.starting not in get_args(StartingOffsets):
            raise ValueError(
                f"starting must be 'earliest' or 'latest', not {self.starting!r}"
            )
        if self.starting == "latest" and isinstance(self.feed, KafkaFeed):
            self.feed = self.feed.starting_at(self.started_at)
        super().__post_init__()

    def starting_positions(self) -> DataFrame:
        # Kafka resolves timestamps to offsets itself, so there is no need to scan the backlog.
        if self.starting == "earliest" or isinstance(self.feed, KafkaFeed):
            return self._start.read()
        skipped_records = self.feed.read(self.spark)
        if self.started_at is not None:
            skipped_records = skipped_records.filter(
                F.col("broker_ts") < utc_column(self.started_at)
            )
        return get_end_offsets(skipped_records)

    def result(self) -> DataFrame:
        return self.table.read()
