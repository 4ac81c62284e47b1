"""Streaming tick aggregations: candles, sums, quoting sessions and latest prices.

State is one row per period or topic. It grows at most with the time range covered, never with the
number of ticks, so most of these jobs can accept arbitrarily late data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tickloom.functions.prices import PARTIAL_CANDLE_SCHEMA, partial_candle_aggs, ohlc
from tickloom.functions.times import (
    EPOCH,
    FIVE_MINUTES,
    HOUR,
    MINUTE,
    duration_micros,
    period_start,
    to_instant,
    utc_column,
)
from tickloom.operators.averages import hourly_price_sums
from tickloom.operators.candles import (
    hour_bounds,
    hourly_candles,
    merge_candles,
    sliding_candles,
)
from tickloom.operators.envelopes import TICK_FIELD_PATHS, tick_columns, with_envelope
from tickloom.operators.ranges import price_ranges, sessionize
from tickloom.sources.feeds import Feed
from tickloom.sources.stored import StoredTable
from tickloom.streaming.batches import MicroBatch, foreach_batch_writer
from tickloom.streaming.jobs import AppendJob, StreamJob, UpdateJob


def watermarked_hourly_candles(ticks: DataFrame, lateness: timedelta) -> DataFrame:
    """Aggregate a tick stream into hourly candles with a watermark delay of ``lateness``.

    A candle is finalized once the latest event time is ``lateness`` past the end of its hour.
    """
    # Spark's initial watermark is the epoch, and would drop pre-1970 ticks before any window closes.
    event_time = to_instant(F.greatest("datetime_created", utc_column(EPOCH)))
    return (
        ticks.withColumn("hour", period_start("datetime_created", HOUR))
        .withColumn("event_time", event_time)
        .withWatermark("event_time", f"{duration_micros(lateness)} microseconds")
        .groupBy("hour", F.window("event_time", "1 hour"))
        .agg(*partial_candle_aggs())
        .select(*hour_bounds(F.col("hour")), *ohlc())
    )


class HourlyCandles(UpdateJob):
    """Maintain hourly candles without a watermark, so late ticks always update their hour."""

    key = ("hour_start",)

    def rows(self) -> DataFrame:
        return hourly_candles(self.ticks())


@dataclass
class ClosedHours(AppendJob):
    """Emit each finalized hourly candle once, after an event-time watermark delay of ``lateness``."""

    lateness: timedelta = HOUR
    keeps_state = True

    def rows(self) -> DataFrame:
        return watermarked_hourly_candles(self.ticks(), self.lateness)


class HourlyPriceSums(UpdateJob):
    """Maintain the tick count, price sum and mean price for each hour."""

    key = ("hour_start",)

    def rows(self) -> DataFrame:
        return hourly_price_sums(self.ticks())


@dataclass
class SlidingCandles(StreamJob):
    """Maintain per-topic candles over windows of length ``span`` that slide by ``step``.

    Spark's sliding window would duplicate every tick for each overlapping window. This job instead
    pre-aggregates each batch and merges its partial candles into the stored ones.
    """

    span: timedelta = HOUR
    step: timedelta = FIVE_MINUTES

    def __post_init__(self) -> None:
        self.table = StoredTable(
            self.spark,
            self.target,
            f"window_start timestamp_ntz, topic string, {PARTIAL_CANDLE_SCHEMA}",
            merge=lambda partial_candles: merge_candles(
                partial_candles, ["window_start", "topic"]
            ),
            time_column="window_start",
        )

    def outputs(self) -> dict[str, DataStreamWriter]:
        return {"windows": foreach_batch_writer(self.ticks(), self.apply)}

    def apply(self, batch: MicroBatch) -> None:
        """Merge a batch of ticks into the windows that contain them."""
        self.table.add(sliding_candles(batch.rows, ["topic"], self.span, self.step))

    def result(self) -> DataFrame:
        window_end = (F.col("window_start") + self.span).alias("window_end")
        return self.table.read().select("topic", "window_start", window_end, *ohlc())


@dataclass
class TopicSessions(UpdateJob):
    """Track per-topic quoting sessions, which end after more than ``gap`` of inactivity.

    Spark's session window would shuffle a whole topic to one task and drop late ticks. This job
    instead aggregates by topic and tumbling window of length ``gap``. Ticks in one window always
    share a session, so sessions are sequences of windows and a late tick updates only its window.
    """

    gap: timedelta = 30 * MINUTE
    key = ("topic", "period_start")

    def rows(self) -> DataFrame:
        return price_ranges(
            self.ticks(), self.gap, ["topic"], [F.count("*").alias("tick_count")]
        )

    def result(self) -> DataFrame:
        return sessionize(self.table.read(), ["topic"], self.gap)


@dataclass
class LatestPrices(StreamJob):
    """Maintain a table of the latest price per topic across ``feed`` and any ``other_feeds``.

    A price is stale if it is more than ``stale_after`` older than the latest arrival of any record.
    """

    other_feeds: Sequence[Feed] = ()
    stale_after: timedelta = HOUR
    keeps_state = True

    def __post_init__(self) -> None:
        quote_schema = (
            "topic string, price int, volume int, datetime_created timestamp_ntz"
        )
        self.board = StoredTable(
            self.spark, self.target, f"{quote_schema}, is_stale boolean"
        )

    def outputs(self) -> dict[str, DataStreamWriter]:
        streams = (
            with_envelope(
                feed.stream(self.spark), *TICK_FIELD_PATHS, wrapped=feed.wrapped
            )
            for feed in (self.feed, *self.other_feeds)
        )
        decoded = reduce(DataFrame.unionByName, streams)
        records = decoded.select("topic", "broker_ts", *tick_columns())
        is_quote = F.col("price").isNotNull() & F.col("datetime_created").isNotNull()
        quote = F.when(is_quote, F.struct("datetime_created", "lsn", "price", "volume"))
        latest_by_topic = records.groupBy("topic").agg(
            F.max(quote).alias("newest"), F.max("broker_ts").alias("last_arrival")
        )
        # Use complete mode because any record can make every other topic's price stale.
        return {
            "board": foreach_batch_writer(latest_by_topic, self.apply).outputMode(
                "complete"
            )
        }

    def apply(self, batch: MicroBatch) -> None:
        """Overwrite the latest-price table from a batch with one row per topic."""
        with_as_of_time = batch.rows.withColumn(
            "now", F.max("last_arrival").over(Window.partitionBy())
        )
        is_stale = F.col("newest.datetime_created") < F.col("now") - self.stale_after
        latest_quotes = with_as_of_time.filter(F.col("newest").isNotNull())
        self.board.replace(
            latest_quotes.select("topic", "newest.*", is_stale.alias("is_stale"))
        )

    def result(self) -> DataFrame:
        return self.board.read()
