"""Base classes for streaming jobs: sources, sinks, checkpoints and query lifecycle."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, field
from datetime import timedelta
from functools import cached_property
from threading import Lock
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickloom.functions.times import duration_micros
from tickloom.operators.envelopes import decode_changes, decode_ticks
from tickloom.sources.feeds import Feed
from tickloom.sources.stored import KeyedTable, StoredTable, schema_ddl
from tickloom.streaming.batches import ALL_ROWS, upsert_writer

# Trigger interval that starts each batch as soon as the previous one finishes.
NO_TRIGGER_DELAY = timedelta(0)

# Prevents jobs started in different threads from restoring each other's temporary config value.
_SETTING_LOCK = Lock()


@dataclass
class StreamJob(ABC):
    """A streaming job that consumes ``feed`` and writes its tables under the ``target`` directory.

    ``progress`` is the checkpoint directory for offsets and state. The two directories are coupled:
    reuse both when restarting a job, and use two new ones for a new job.

    A stateful job partitions its aggregation state into ``state_partitions``, fixed on the first
    run. Each partition writes files in every batch, and the state has only one row per period or
    topic, so a few are enough. Set it to 0 to use the session's shuffle partition count.
    """

    spark: SparkSession
    feed: Feed
    target: str
    progress: str
    state_partitions: int = field(default=2, kw_only=True)

    # Whether the job keeps an aggregate in Spark's state store.
    keeps_state: ClassVar[bool] = False

    @abstractmethod
    def outputs(self) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers by name. Each is checkpointed under its own name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output so far. Readable from any session, even while the job runs."""

    def prepare(self) -> None:
        """Run idempotent setup before the first batch."""

    def start(
        self, drain: bool = False, every: timedelta = NO_TRIGGER_DELAY
    ) -> list[StreamingQuery]:
        """Start all queries in the background, using ``every`` as the trigger interval.

        With ``drain``, they process the available input without pausing between batches, then stop.
        """
        self.prepare()
        return self._launch(self.outputs(), drain, every)

    def run(self, drain: bool = False, every: timedelta = NO_TRIGGER_DELAY) -> Self:
        """Run until stopped or, with ``drain``, until all available input is processed."""
        await_queries(self.start(drain, every))
        return self

    def tables(self) -> list[StoredTable]:
        """Return the stored tables that the job writes."""
        return [
            value for value in vars(self).values() if isinstance(value, StoredTable)
        ]

    def compact(self) -> None:
        """Compact each table's small writes into one. Call only while the job is stopped."""
        for table in self.tables():
            if not table.is_new():
                table.compact()

    def records(self) -> DataFrame:
        """Return the feed's raw records as a streaming DataFrame."""
        return self.feed.stream(self.spark)

    def ticks(self) -> DataFrame:
        """Return the feed's decoded ticks as a streaming DataFrame."""
        return decode_ticks(self.records(), self.feed.wrapped)

    def changes(self) -> DataFrame:
        """Return the feed's decoded row changes as a streaming DataFrame."""
        return decode_changes(self.records(), self.feed.wrapped)

    def _launch(
        self, outputs: dict[str, DataStreamWriter], drain: bool, every: timedelta
    ) -> list[StreamingQuery]:
        trigger_interval = f"{duration_micros(every)} microseconds"
        trigger = (
            {"availableNow": True} if drain else {"processingTime": trigger_interval}
        )
        queries: list[StreamingQuery] = []
        num_partitions = self.state_partitions if self.keeps_state else 0
        try:
            with (
                _shuffle_partitions(self.spark, num_partitions)
                if num_partitions
                else nullcontext()
            ):
                for name, writer in outputs.items():
                    writer = writer.option(
                        "checkpointLocation", f"{self.progress}/{name}"
                    )
                    queries.append(writer.trigger(**trigger).start())
        except BaseException:
            stop(queries)
            raise
        return queries


class SingleQueryJob(StreamJob):
    """A job defined by one streaming DataFrame, written to either storage or the console."""

    output_mode: ClassVar[str]

    @abstractmethod
    def rows(self) -> DataFrame:
        """Return the streaming DataFrame to write."""

    @cached_property
    def _rows(self) -> DataFrame:
        return self.rows()

    def show(
        self,
        drain: bool = False,
        every: timedelta = NO_TRIGGER_DELAY,
        rows: int = ALL_ROWS,
    ) -> None:
        """Run like :meth:`run`, but print up to ``rows`` rows per batch instead of storing them."""
        writer = self._rows.writeStream.format("console").outputMode(self.output_mode)
        writer = writer.options(truncate=False, numRows=rows)
        await_queries(self._launch({"console": writer}, drain, every))


class AppendJob(SingleQueryJob):
    """Append each row to a Parquet table exactly once, using Spark's file sink."""

    output_mode = "append"
    partition_columns: ClassVar[Sequence[str]] = ()

    def outputs(self) -> dict[str, DataStreamWriter]:
        writer = self._rows.writeStream.format("parquet").option("path", self.target)
        return {"rows": writer.partitionBy(*self.partition_columns)}

    def result(self) -> DataFrame:
        return self.spark.read.schema(self._rows.schema).parquet(self.target)


class UpdateJob(SingleQueryJob):
    """Run a stateful streaming aggregation and upsert the rows updated by each batch."""

    output_mode = "update"
    keeps_state = True
    key: ClassVar[Sequence[str]]

    @cached_property
    def table(self) -> KeyedTable:
        """The table holding the latest aggregate row for each key."""
        return KeyedTable(self.spark, self.target, schema_ddl(self._rows), self.key)

    def outputs(self) -> dict[str, DataStreamWriter]:
        return {"rows": upsert_writer(self._rows, self.table)}

    def tables(self) -> list[StoredTable]:
        return [self.table]

    def result(self) -> DataFrame:
        return self.table.read()


@contextmanager
def _shuffle_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Temporarily override the session's shuffle partition count.

    Spark reads a stream's state partition count only from this session config.
    """
    config_key = "spark.sql.shuffle.partitions"
    with _SETTING_LOCK:
        original_value = spark.conf.get(config_key)
        spark.conf.set(config_key, count)
        try:
            yield
        finally:
            spark.conf.set(config_key, original_value)


def stop(queries: Sequence[StreamingQuery]) -> None:
    """Stop the queries that are still running."""
    for query in queries:
        if query.isActive:
            query.stop()


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        stop(queries)
