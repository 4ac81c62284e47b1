"""CDC jobs that apply source row changes regardless of arrival order.

Duplicate and out-of-order changes can arrive arbitrarily late, so state must be retained
indefinitely. It is stored in tables rather than Spark's state store, and each batch reads back only
the affected time ranges.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tickloom.functions.prices import (
    PARTIAL_CANDLE_SCHEMA,
    partial_candle_aggs,
    merge_candle_aggs,
    ohlc,
)
from tickloom.functions.times import HOUR, MINUTE, period_start
from tickloom.operators.changes import (
    IMAGE_VALUES,
    NET_AMOUNTS,
    deduplicate_changes,
    get_latest_changes,
    compute_net_changes,
    fill_delete_values,
)
from tickloom.operators.envelopes import DELETE
from tickloom.operators.lookups import find_candidate_matches
from tickloom.sources.stored import KeyedTable, StoredTable
from tickloom.sources.tables import RECORD_KEY
from tickloom.streaming.batches import (
    MicroBatch,
    append_new_rows,
    cached,
    foreach_batch_writer,
    read_affected_periods,
)
from tickloom.streaming.jobs import StreamJob

_CHANGE_SCHEMA = (
    "server_name string, datetime_created timestamp_ntz, lsn bigint, op string, "
    "price int, volume int"
)
_DELIVERY_SCHEMA = (
    f"{_CHANGE_SCHEMA}, topic string, partition_no bigint, msg_offset bigint"
)


def _latest_per_key(changes: DataFrame) -> DataFrame:
    return get_latest_changes(changes, ["lsn", "op", "price", "volume", *RECORD_KEY])


def _replica_table(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(
        spark, path, _DELIVERY_SCHEMA, _latest_per_key, time_column="datetime_created"
    )


@dataclass
class HoldingReplica(StreamJob):
    """Maintain a replica of the source table with the latest change for each row.

    Deleted rows are kept as tombstones so that an older, late-arriving change cannot restore them.
    """

    def __post_init__(self) -> None:
        self.replica = _replica_table(self.spark, self.target)

    def outputs(self) -> dict[str, DataStreamWriter]:
        return {"replica": foreach_batch_writer(self.changes(), self.apply)}

    def apply(self, batch: MicroBatch) -> None:
        """Upsert a batch of changes."""
        self.replica.add(_latest_per_key(batch.rows))

    def result(self) -> DataFrame:
        is_deleted = F.col("op") == DELETE
        value_columns = [
            F.when(~is_deleted, F.col(name)).alias(name) for name in ("price", "volume")
        ]
        return self.replica.read().select(
            "server_name",
            "datetime_created",
            *value_columns,
            "op",
            "lsn",
            is_deleted.alias("is_deleted"),
        )


@dataclass
class DistinctChanges(StreamJob):
    """Append each change once, dropping duplicates regardless of how late they arrive."""

    def __post_init__(self) -> None:
        time_column = "datetime_created"
        self.table = StoredTable(
            self.spark, self.target, _CHANGE_SCHEMA, time_column=time_column
        )

    def outputs(self) -> dict[str, DataStreamWriter]:
        changes = fill_delete_values(self.changes()).select(*self.table.schema.names)
        return {"changes": foreach_batch_writer(changes, self.apply)}

    def apply(self, batch: MicroBatch) -> None:
        """Deduplicate a batch of changes and append those not already stored."""
        append_new_rows(self.table, batch.rows.distinct())

    def result(self) -> DataFrame:
        return self.table.read()


@dataclass
class CorrectedCandles(StreamJob):
    """Maintain hourly candles in which an update replaces a tick and a delete retracts it.

    Aggregates such as min do not support retraction, so each batch recomputes the affected minute
    candles from a replica of the source rows, then rolls them up into hourly candles.
    """

    def __post_init__(self) -> None:
        self.replica = _replica_table(self.spark, f"{self.target}/replica")
        time_column = "period_start"
        schema = (
            f"{time_column} timestamp_ntz, {PARTIAL_CANDLE_SCHEMA}, row_count bigint"
        )
        self.minutes, self.hours = (
            KeyedTable(
                self.spark,
                f"{self.target}/{name}",
                schema,
                [time_column],
                time_column=time_column,
            )
            for name in ("minutes", "hours")
        )

    def outputs(self) -> dict[str, DataStreamWriter]:
        return {"candles": foreach_batch_writer(self.changes(), self.apply)}

    def apply(self, batch: MicroBatch) -> None:
        """Upsert a batch of changes and recompute the affected candles."""
        affected_rows = read_affected_periods(
            self.replica, self.replica.add(_latest_per_key(batch.rows)), MINUTE
        )
        is_active_tick = (F.col("op") != DELETE) & F.col("price").isNotNull()
        minute_start = period_start("datetime_created", MINUTE).alias("period_start")
        updated_candles = affected_rows.groupBy(minute_start).agg(
            *partial_candle_aggs(only=is_active_tick),
            F.count_if(is_active_tick).alias("row_count"),
        )
        minute_candles = read_affected_periods(
            self.minutes, self.minutes.add(updated_candles), HOUR
        )
        by_hour = minute_candles.groupBy(
            period_start("period_start", HOUR).alias("period_start")
        )
        self.hours.add(
            by_hour.agg(*merge_candle_aggs(), F.sum("row_count").alias("row_count"))
        )

    def result(self) -> DataFrame:
        # A candle is soft-deleted by upserting it with a row_count of 0.
        active_candles = self.hours.read().filter(F.col("row_count") > 0)
        return active_candles.select(
            F.col("period_start").alias("hour_start"), *ohlc(), "row_count"
        )


@dataclass
class NetPosition(StreamJob):
    """Publish each server's net change in rows, volume and value after every batch.

    Each batch adds its delta relative to the changes already processed. A duplicate has no effect
    unless it has an earlier broker position, in which case it supersedes the processed change.
    """

    def __post_init__(self) -> None:
        spark, target = self.spark, self.target
        self.counted = StoredTable(
            spark,
            f"{target}/changes",
            f"{_DELIVERY_SCHEMA}, old_price int, old_volume int",
            merge=self._once,
            time_column="datetime_created",
        )
        totals_schema = "server_name string, net_rows bigint, net_volume bigint, net_value decimal(38,0)"
        self.totals = StoredTable(
            spark, f"{target}/totals", totals_schema, merge=self._summed
        )

    @staticmethod
    def _once(changes: DataFrame) -> DataFrame:
        return deduplicate_changes(changes, ["op", *IMAGE_VALUES, *RECORD_KEY])

    @staticmethod
    def _summed(amounts: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in NET_AMOUNTS]
        return amounts.groupBy("server_name").agg(*sums)

    def outputs(self) -> dict[str, DataStreamWriter]:
        changes = self.changes().select(*self.counted.schema.names)
        return {"totals": foreach_batch_writer(changes, self.apply)}

    def apply(self, batch: MicroBatch) -> None:
        """Add a batch of changes to the totals, then record them as processed."""
        with cached(self._once(batch.rows)) as incoming:
            self.totals.add(self._difference(incoming), batch.write_id)
            self.counted.add(incoming)

    def _difference(self, incoming: DataFrame) -> DataFrame:
        if self.counted.is_new():
            return compute_net_changes(incoming)
        existing = self.counted.read(
            lambda rows: find_candidate_matches(rows, incoming, "datetime_created")
        )
        retractions = compute_net_changes(existing).withColumns(
            {name: -F.col(name) for name in NET_AMOUNTS}
        )
        recomputed = compute_net_changes(self._once(existing.unionByName(incoming)))
        return self._summed(recomputed.unionByName(retractions))

    def result(self) -> DataFrame:
        return self.totals.read()
