"""Streaming ingestion from the change feed into the tick table and the live price views."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tickloom import views
from tickloom.functions.prices import PARTIAL_CANDLE_SCHEMA, ohlc
from tickloom.functions.times import (
    DAY,
    EPOCH,
    HOUR,
    MARKET_ZONE,
    MICROSECOND,
    SECOND,
    epoch_minute,
    period_start,
    to_micros,
    utc_column,
)
from tickloom.operators.candles import candles, merge_candles
from tickloom.operators.drawdown import merge_drawdown_spans, daily_drawdown_spans
from tickloom.operators.envelopes import TICK_FIELD_PATHS, tick_columns, with_envelope
from tickloom.operators.last_hour import last_hour_from_seconds
from tickloom.operators.lookups import since
from tickloom.operators.ranges import min_max_aggregates
from tickloom.sources.stored import StoredTable, TickTable
from tickloom.sources.tables import MINUTE_INDEX
from tickloom.streaming.batches import (
    MicroBatch,
    cached,
    foreach_batch_writer,
    read_affected_periods,
)
from tickloom.streaming.jobs import NO_TRIGGER_DELAY, StreamJob

TICKS_FOLDER = "ticks"

_BATCH_LOG_SCHEMA = "batch_id bigint, records bigint, ticks bigint, malformed bigint, last_arrival timestamp_ntz"


@dataclass
class TickIngest(StreamJob):
    """Append every after-image to the tick table exactly once, and count malformed records.

    Ingestion is append-only: updates, snapshot reads and redelivered changes each add a tick.
    Messages are decoded first, so only narrow tick rows are shuffled, into a few files per day.
    ``batch_log`` has one row per batch with its record, tick and malformed record counts.
    """

    def __post_init__(self) -> None:
        self.tick_table = TickTable(self.spark, f"{self.target}/{TICKS_FOLDER}")
        self.batch_log = StoredTable(
            self.spark, f"{self.target}/batches", _BATCH_LOG_SCHEMA
        )

    def prepare(self) -> None:
        self.tick_table.create()

    def outputs(self) -> dict[str, DataStreamWriter]:
        decoded = with_envelope(
            self.records(), *TICK_FIELD_PATHS, wrapped=self.feed.wrapped
        )
        rows = decoded.select(*tick_columns(), "broker_ts", "is_malformed")
        return {"ticks": foreach_batch_writer(rows, self.apply)}

    def apply(self, batch: MicroBatch) -> None:
        """Process a batch of decoded records."""
        self.store(batch)

    def store(self, batch: MicroBatch) -> DataFrame:
        """Append and log a batch of decoded records, and return its ticks."""
        with cached(batch.rows) as records:
            ticks = records.dropna(subset="datetime_created")
            written_ticks = self.tick_table.add_by_day(ticks, batch.write_id)
            self.log_batch(batch)
        return written_ticks

    def log_batch(self, batch: MicroBatch) -> None:
        """Write the batch's record counts and latest arrival time to the batch log."""
        batch_metrics = batch.rows.agg(
            F.lit(batch.number).alias("batch_id"),
            F.count("*").alias("records"),
            F.count("datetime_created").alias("ticks"),
            F.count_if("is_malformed").alias("malformed"),
            F.max("broker_ts").alias("last_arrival"),
        )
        self.batch_log.add(batch_metrics, batch.write_id)

    def latest_arrival(self) -> datetime | None:
        """Return the latest broker timestamp the job has read, or None if there is none."""
        latest_micros = (
            self.batch_log.read().agg(to_micros(F.max("last_arrival"))).first()[0]
        )
        return None if latest_micros is None else EPOCH + latest_micros * MICROSECOND

    def result(self) -> DataFrame:
        created_second = period_start("datetime_created", SECOND).alias(
            "created_second"
        )
        ticks = self.tick_table.read()
        return ticks.select(
            "server_name", "price", "volume", "datetime_created", created_second, "lsn"
        )


class PriceSummaries:
    """Per-second candles for the full history, plus daily min/max prices and drawdown.

    Each batch recomputes only the affected days from their per-second candles. Ticks are never
    retracted, so a day's price range and drawdown can only grow, and adding ticks is idempotent.
    """

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self.seconds = StoredTable(
            spark,
            f"{base_path}/seconds",
            f"period_start timestamp_ntz, {PARTIAL_CANDLE_SCHEMA}",
            merge=merge_candles,
            time_column="period_start",
        )
        daily_schema = (
            "day timestamp_ntz, maxdrawdown bigint, min_price int, max_price int"
        )
        self.days = StoredTable(
            spark, f"{base_path}/days", daily_schema, merge=self._widest
        )

    @staticmethod
    def _widest(days: DataFrame) -> DataFrame:
        return days.groupBy("day").agg(
            F.max("maxdrawdown").alias("maxdrawdown"), *min_max_aggregates()
        )

    def add(self, ticks: DataFrame) -> None:
        """Merge ticks into the summaries, regardless of how late they arrive."""
        added_candles = self.seconds.add(candles(ticks, SECOND))
        self.days.add(
            daily_drawdown_spans(
                read_affected_periods(self.seconds, added_candles, DAY)
            )
        )

    def drawdown(self) -> DataFrame:
        """Return one row with the all-time maximum drawdown between ticks in different seconds."""
        return merge_drawdown_spans(self.days.read(), [], "day").select("maxdrawdown")


@dataclass
class LivePriceViews(TickIngest):
    """Ingest ticks and keep the four named price views up to date.

    The views use the feed's latest arrival time as the current time, so a replay gives the same
    results as the live run. They read only the last hour's per-second candles and one row per day,
    and never scan raw ticks.
    """

    zone: str = MARKET_ZONE

    def __post_init__(self) -> None:
        super().__post_init__()
        self.summaries = PriceSummaries(self.spark, self.target)

    def tables(self) -> list[StoredTable]:
        return [*super().tables(), self.summaries.seconds, self.summaries.days]

    def prepare(self) -> None:
        for table in self.tables():
            table.create()
        self.publish_views()

    def apply(self, batch: MicroBatch) -> None:
        self.summaries.add(self.store(batch))

    def publish_views(self) -> None:
        """Register views over the job's tables in this session. They also reflect later writes."""
        tables = self.summaries.seconds, self.summaries.days, self.batch_log
        views.publish_summary_views(
            self.spark, *(table.path for table in tables), self.zone
        )

    def result(self) -> DataFrame:
        as_of = self.latest_arrival() or EPOCH
        last_hour_candles = last_hour_from_seconds(
            self.summaries.seconds.indexed(), as_of, self.zone
        )
        drawdown = self.summaries.drawdown().scalar()
        return last_hour_candles.select("hour", *ohlc(), drawdown.alias("maxdrawdown"))


@dataclass
class TickRetention(TickIngest):
    """Retain only ticks within ``retention`` while maintaining the exact all-time drawdown.

    Retention is measured from the feed's latest arrival time. For expired ticks, only daily counts
    and per-second candles remain, which is enough to compute drawdown even for very late ticks.
    The ``drawdown`` table is overwritten after every batch.

    Purging rewrites the tick table, so a running job waits until the oldest tick is ``purge_after``
    past the cutoff. All remaining expired ticks are purged when a run completes.
    """

    retention: timedelta = DAY
    purge_after: timedelta = HOUR

    def __post_init__(self) -> None:
        super().__post_init__()
        spark, target = self.spark, self.target
        self.summaries = PriceSummaries(spark, target)
        self.counts = StoredTable(
            spark, f"{target}/counts", "tick_date date, seen bigint", _sum_seen_by_day
        )
        self.drawdown = StoredTable(spark, f"{target}/drawdown", "maxdrawdown bigint")

    def tables(self) -> list[StoredTable]:
        return [*super().tables(), self.summaries.seconds, self.summaries.days]

    def apply(self, batch: MicroBatch) -> None:
        """Aggregate a batch of decoded records, store its unexpired ticks, and purge if due."""
        event_time = F.col("datetime_created")
        with cached(batch.rows) as records:
            self.log_batch(batch)
            ticks = records.filter(event_time.isNotNull())
            cutoff = self._cutoff()
            tick_dates = ticks.select(
                event_time.cast("date").alias("tick_date"), F.lit(1).alias("seen")
            )
            self.counts.add(_sum_seen_by_day(tick_dates), batch.write_id)
            self.summaries.add(ticks)
            self.tick_table.add_by_day(
                ticks.filter(event_time >= cutoff), batch.write_id
            )
        self.drawdown.replace(self.summaries.drawdown())
        self._purge(cutoff, if_before=cutoff - self.purge_after)

    def run(self, drain: bool = False, every: timedelta = NO_TRIGGER_DELAY) -> Self:
        super().run(drain, every)
        cutoff = self._cutoff()
        self._purge(cutoff, if_before=cutoff)
        return self

    def result(self) -> DataFrame:
        retained_stats = (
            since(self.tick_table.indexed(), "datetime_created", self._cutoff())
            .groupBy("tick_date")
            .agg(
                F.count("*").alias("kept"),
                F.min("datetime_created").alias("first_kept"),
                F.sum("price").alias("kept_price_sum"),
            )
        )
        daily_stats = self.counts.read().join(retained_stats, "tick_date", "left")
        return daily_stats.select(
            "tick_date",
            (F.col("seen") - F.zeroifnull("kept")).alias("expired_ticks"),
            F.zeroifnull("kept").alias("kept_ticks"),
            "first_kept",
            "kept_price_sum",
            self.drawdown.read().scalar().alias("maxdrawdown"),
        )

    def _cutoff(self) -> Column:
        return utc_column((self.latest_arrival() or EPOCH) - self.retention)

    def _purge(self, cutoff: Column, if_before: Column) -> None:
        event_time = F.col("datetime_created")
        purge_candidates = self.tick_table.indexed().filter(
            F.col(MINUTE_INDEX) <= epoch_minute(if_before)
        )
        if not purge_candidates.filter(event_time < if_before).isEmpty():
            self.tick_table.compact(lambda ticks: ticks.filter(event_time >= cutoff))


def _sum_seen_by_day(days: DataFrame) -> DataFrame:
    return days.groupBy("tick_date").agg(F.sum("seen").alias("seen"))
