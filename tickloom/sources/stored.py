"""Parquet tables that support append, upsert and replace.

Each write goes to a hidden staging folder and is committed with a single rename as a ``write=...``
partition of the table. Failed writes are never visible, and files are never overwritten. Only one
job may append to a table at a time, but a compaction may run concurrently.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tickloom.functions.times import epoch_minute
from tickloom.sources.folders import HadoopPath, ManagedFolder
from tickloom.sources.tables import MINUTE_INDEX, TICK_SCHEMA

Transform = Callable[[DataFrame], DataFrame]

# <prefix><number>-<covers>-<write id>w. The trailing "w" stops readers from inferring a date type.
_WRITE_NAME_PATTERN = re.compile(r"(write=|_replaced-)(\d+)-(\d+)-(.*)w")

# Holds a zero-row Parquet file so that any reader can infer the schema of an empty table.
_SCHEMA_FOLDER = "write=schema"

# Hash days into enough buckets that a low-volume day is rarely split along with a skewed one.
_DAY_BUCKETS = 1024


class _CommittedWrite(NamedTuple):
    """A committed write, which supersedes all writes numbered below ``covers``."""

    number: int
    covers: int
    write_id: str
    prefix: str = "write="

    @property
    def name(self) -> str:
        return f"{self.prefix}{self.number:08d}-{self.covers}-{self.write_id}w"


def _next_write_number(writes: list[_CommittedWrite]) -> int:
    return writes[-1].number + 1 if writes else 0


def _active_writes(writes: list[_CommittedWrite]) -> list[_CommittedWrite]:
    """Return the snapshot with the highest ``covers``, if any, and the appends it does not cover."""
    base = max(writes, key=lambda write: (write.covers, write.number), default=None)
    return [
        write
        for write in writes
        if write == base or (not write.covers and write.number >= base.covers)
    ]


class StoredTable:
    """A Parquet table at ``path`` whose ``schema`` is given as a DDL string.

    ``merge`` reduces rows from different writes to one per key. This makes :meth:`add` a
    merge-on-read upsert that writes only the incoming rows. Without it, rows are simply appended.
    Files are sorted and indexed by ``time_column`` so that time lookups can skip most of them.
    """

    partition_columns: Sequence[str] = ()

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Transform | None = None,
        time_column: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.merge = merge
        self.time_column = time_column
        self.schema = StructType.fromDDL(schema)
        index_fields = [StructField(MINUTE_INDEX, LongType())] if time_column else []
        self._file_schema = StructType([*self.schema, *index_fields])
        self._location = HadoopPath(spark, path)
        self._own: dict[str, ManagedFolder] = {}

    def write_count(self) -> int:
        """Return the number of writes committed so far."""
        return _next_write_number(self._writes())

    def exists(self) -> bool:
        """Return whether the table has been created or written to."""
        return self._location.has(_SCHEMA_FOLDER) or not self.is_new()

    def is_new(self) -> bool:
        """Return whether the table has no committed writes."""
        return not self._writes()

    def read(self, prefilter: Transform | None = None) -> DataFrame:
        """Read the table's current contents; later appends do not affect the result.

        ``prefilter`` selects the keys of interest from :meth:`indexed` before rows are merged.
        """
        return self._read(_active_writes(self._writes()), prefilter)

    def indexed(self) -> DataFrame:
        """Read the raw, unmerged rows, including the index column used for lookups."""
        return self._scan(_active_writes(self._writes()))

    def add(self, rows: DataFrame, write_id: str = "") -> DataFrame:
        """Write ``rows`` and return them as stored. Keys must be unique if the table merges.

        The write is skipped if its ``write_id`` is already committed, making retries idempotent.
        """
        writes = self._writes()
        rows = self._prepare(rows, _next_write_number(writes))
        if write_id and any(write.write_id == write_id for write in writes):
            return rows.to(self.schema)
        return self._read([self._write(rows, 0, write_id)])

    def replace(self, rows: DataFrame) -> DataFrame:
        """Atomically replace the table's contents with ``rows`` and return them as stored.

        In-flight readers can use the old rows until the next replacement. For rows derived from
        the table itself, use :meth:`compact`, which preserves concurrent appends.
        """
        write_number = self.write_count()
        expired_writes = self._replaced()
        snapshot = self._write(self._prepare(rows, write_number), write_number)
        self._free(expired_writes)
        return self._read([snapshot])

    def compact(self, transform: Transform | None = None) -> DataFrame:
        """Compact the active writes into one, applying ``transform`` to the merged rows if given.

        Concurrent appends are preserved. Returns the compacted rows as stored.
        """
        writes = _active_writes(self._writes())
        rows = self._read(writes)
        if transform:
            rows = self._prepare(transform(rows), _next_write_number(writes) - 1)
        # A restarted stream replays its last batch, so that batch's write ID must be preserved.
        ordered_writes = sorted(writes, key=lambda write: not write.covers)
        last_write_id = next(
            (write.write_id for write in reversed(ordered_writes) if write.write_id), ""
        )
        snapshot = self._write(rows, _next_write_number(writes), last_write_id)
        self._free(self._replaced())
        return self._read([snapshot])

    def create(self) -> None:
        """Make the folder readable as plain Parquet, even when the table is empty."""
        self._free(self._replaced())
        if not self._location.has(_SCHEMA_FOLDER):
            staging = self._location.new_folder("_draft")
            partition_path = "".join(
                f"/{name}=1970-01-01" for name in self.partition_columns
            )
            self._scan([]).drop(*self.partition_columns).write.parquet(
                staging.path + partition_path
            )
            staging.publish_as(_SCHEMA_FOLDER)

    def superseded(self) -> list[str]:
        """Return the paths of superseded writes still in storage, for the table owner to delete."""
        return [f"{self.path}/{write.name}" for write in self._replaced()]

    def _prepare(self, rows: DataFrame, write_number: int) -> DataFrame:
        """Add table-managed columns to the rows of write ``write_number``."""
        return rows

    def _writes(self) -> list[_CommittedWrite]:
        matches = filter(
            None, map(_WRITE_NAME_PATTERN.fullmatch, self._location.names())
        )
        writes = sorted(
            _CommittedWrite(int(m[2]), int(m[3]), m[4], m[1]) for m in matches
        )
        expected_numbers = range(
            max((write.covers for write in writes), default=0),
            _next_write_number(writes),
        )
        if missing := set(expected_numbers) - {write.number for write in writes}:
            raise FileNotFoundError(f"write {min(missing)} of {self.path} is missing")
        return writes

    def _replaced(self) -> list[_CommittedWrite]:
        writes = self._writes()
        return sorted(set(writes) - set(_active_writes(writes)))

    def _scan(self, writes: list[_CommittedWrite]) -> DataFrame:
        if not writes:
            null_struct = F.lit(None).cast(self._file_schema)
            return self.spark.range(0).select(F.inline(F.array(null_struct)))
        reader = self.spark.read.schema(self._file_schema).option("basePath", self.path)
        rows = reader.parquet(*(f"{self.path}/{write.name}" for write in writes))
        return rows.drop("write")

    def _read(
        self, writes: list[_CommittedWrite], prefilter: Transform | None = None
    ) -> DataFrame:
        rows = self._scan(writes)
        if prefilter:
            rows = prefilter(rows)
        rows = rows.select(*self.schema.names)
        return (
            self.merge(rows).to(self.schema) if self.merge and len(writes) > 1 else rows
        )

    def _write(
        self, rows: DataFrame, covers: int, write_id: str = ""
    ) -> _CommittedWrite:
        staging = self._location.new_folder("_draft")
        rows = rows.to(self.schema)
        if self.time_column:
            rows = rows.sortWithinPartitions(*self.partition_columns, self.time_column)
            rows = rows.withColumn(MINUTE_INDEX, epoch_minute(self.time_column))
        try:
            rows.write.parquet(
                staging.path, partitionBy=list(self.partition_columns) or None
            )
        except Exception:
            staging.remove()
            raise
        write = _CommittedWrite(self.write_count(), covers, write_id)
        self._own[write.name] = staging.publish_as(write.name)
        return write

    def _free(self, writes: list[_CommittedWrite]) -> None:
        """Delete the given writes if this run created them; otherwise hide them by renaming."""
        for write in writes:
            hidden_write = write._replace(prefix="_replaced-")
            if write.name in self._own:
                self._own.pop(write.name).remove()
            elif write != hidden_write:
                self._location.rename(write.name, hidden_write.name)


class KeyedTable(StoredTable):
    """A table that upserts on ``key``, keeping the row from the latest write."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        time_column: str | None = None,
    ) -> None:
        super().__init__(
            spark, path, f"{schema}, write_no bigint", self._newest, time_column
        )
        self.key = key

    def read(self, prefilter: Transform | None = None) -> DataFrame:
        return super().read(prefilter).drop("write_no")

    def _prepare(self, rows: DataFrame, write_number: int) -> DataFrame:
        return rows.withColumn("write_no", F.lit(write_number))

    def _newest(self, rows: DataFrame) -> DataFrame:
        values = F.struct(*(name for name in rows.columns if name not in self.key))
        latest_rows = rows.groupBy(*self.key).agg(
            F.max_by(values, "write_no").alias("newest")
        )
        return latest_rows.select(*self.key, "newest.*")


class TickTable(StoredTable):
    """The append-only tick table, partitioned by UTC day (``tick_date``) with time-sorted files.

    It is standard partitioned Parquet, so any reader can load it directly from its path.
    """

    partition_columns = ("tick_date",)

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"{TICK_SCHEMA}, tick_date date"
        super().__init__(spark, path, schema, time_column="datetime_created")

    def add_by_day(self, ticks: DataFrame, write_id: str = "") -> DataFrame:
        """Like :meth:`add`, but rebalance by day first so that a day's late ticks share one file.

        Adaptive query execution splits skewed days across tasks. Without it, the hint is ignored.
        """
        rebalanced_ticks = self._prepare(ticks, 0).hint(
            "rebalance", _DAY_BUCKETS, "tick_date"
        )
        return self.add(rebalanced_ticks, write_id)

    def _prepare(self, rows: DataFrame, write_number: int) -> DataFrame:
        return rows.withColumn("tick_date", F.col("datetime_created").cast("date"))


def schema_ddl(rows: DataFrame) -> str:
    """Return the DataFrame's schema as a DDL string, with all columns nullable."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in rows.dtypes)


def overwrite_table(
    rows: DataFrame, path: str, time_column: str = "datetime_created"
) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows``, indexed by time, and return them as stored."""
    return StoredTable(
        rows.sparkSession, path, schema_ddl(rows), time_column=time_column
    ).replace(rows)
