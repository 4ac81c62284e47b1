"""Revision history of the streaming outputs as of each arrival hour."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tickloom.functions.prices import (
    PARTIAL_CANDLE_SCHEMA,
    OHLC_SCHEMA,
    partial_candle_aggs,
    relative_drop,
)
from tickloom.functions.times import HOUR, period_start
from tickloom.operators.candles import merge_candles
from tickloom.operators.ranges import min_max_aggregates
from tickloom.sources.stored import KeyedTable, StoredTable
from tickloom.streaming.batches import (
    MicroBatch,
    foreach_batch_writer,
    print_rows,
    read_affected_periods,
)
from tickloom.streaming.jobs import StreamJob

_KEY = ["arrival_hour", "hour_start"]
_KEY_SCHEMA = "arrival_hour timestamp_ntz, hour_start timestamp_ntz"


def _price_ranges_by_arrival(parts: DataFrame) -> DataFrame:
    return parts.groupBy("arrival_hour").agg(*min_max_aggregates())


def _drawdowns(price_ranges: DataFrame) -> DataFrame:
    return price_ranges.select(
        "arrival_hour", relative_drop("max_price", "min_price").alias("arrival_mdd")
    )


def _build_revisions(parts: DataFrame) -> DataFrame:
    cumulative_window = Window.partitionBy("hour_start").orderBy("arrival_hour")
    return parts.select(
        *_KEY,
        F.row_number().over(cumulative_window).alias("revision"),
        F.min("first_tick").over(cumulative_window)["price"].alias("open_price"),
        F.max("last_tick").over(cumulative_window)["price"].alias("close_price"),
        F.min("min_price").over(cumulative_window).alias("min_price"),
        F.max("max_price").over(cumulative_window).alias("max_price"),
    )


@dataclass
class CandleRevisions(StreamJob):
    """Log a revision of each hourly candle for every arrival hour in which it received ticks.

    Each revision includes the relative drop from the highest to the lowest price received in that
    arrival hour. The log is keyed by arrival time rather than by batch, so replays are
    deterministic. Each batch recomputes only the affected candles. With ``console``, it also prints
    their revisions and the drawdowns for its arrival hours.
    """

    console: bool = False

    def __post_init__(self) -> None:
        spark, target = self.spark, self.target
        self.parts = StoredTable(
            spark,
            f"{target}/parts",
            f"{_KEY_SCHEMA}, {PARTIAL_CANDLE_SCHEMA}",
            merge=lambda parts: merge_candles(parts, _KEY),
            time_column="hour_start",
        )
        self.arrivals = StoredTable(
            spark,
            f"{target}/arrivals",
            "arrival_hour timestamp_ntz, min_price int, max_price int",
            merge=_price_ranges_by_arrival,
            time_column="arrival_hour",
        )
        revision_schema = f"{_KEY_SCHEMA}, revision int, {OHLC_SCHEMA}"
        self.log = KeyedTable(spark, f"{target}/revisions", revision_schema, _KEY)

    def outputs(self) -> dict[str, DataStreamWriter]:
        ticks = self.ticks().withColumn("arrival_hour", period_start("broker_ts", HOUR))
        ticks = ticks.withColumn("hour_start", period_start("datetime_created", HOUR))
        projected_ticks = ticks.select(*_KEY, "datetime_created", "lsn", "price")
        return {"revisions": foreach_batch_writer(projected_ticks, self.apply)}

    def apply(self, batch: MicroBatch) -> None:
        """Merge a batch of ticks and recompute the affected revisions and drawdowns."""
        partial_candles = self.parts.add(
            batch.rows.groupBy(*_KEY).agg(*partial_candle_aggs())
        )
        revisions = self.log.add(
            _build_revisions(read_affected_periods(self.parts, partial_candles, HOUR))
        )
        price_ranges = self.arrivals.add(_price_ranges_by_arrival(partial_candles))
        if self.console:
            print_rows("Candles", batch, revisions)
            print_rows(
                "Drawdowns",
                batch,
                _drawdowns(read_affected_periods(self.arrivals, price_ranges, HOUR)),
            )

    def result(self) -> DataFrame:
        return self.log.read().join(
            _drawdowns(self.arrivals.read()), "arrival_hour", "left"
        )
