"""Streaming drawdown metrics and alerts that stay exact when ticks arrive days late.

A late tick can form a drawdown with both earlier and later ticks, so a running peak in Spark's
state store is not enough. These jobs store prices in a table and rescan only candidate minutes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tickloom.functions.prices import OHLC_SCHEMA, relative_drop
from tickloom.functions.times import DAY, HOUR, MINUTE, count_steps
from tickloom.operators.drawdown import (
    merge_drawdown_spans,
    flag_drawdown_candidates,
    flag_relative_drawdown_candidates,
    max_drawdown,
    max_relative_drawdown,
    daily_relative_drawdown_spans,
    find_candidate_days,
)
from tickloom.operators.lookups import TimeCoverage, filter_to_periods
from tickloom.operators.ranges import RANGE_SCHEMA, merge_price_ranges, price_ranges
from tickloom.operators.trailing import detect_drawdown_alerts, find_candidate_minutes
from tickloom.sources.stored import KeyedTable, StoredTable
from tickloom.streaming.batches import (
    MicroBatch,
    append_new_rows,
    cached,
    foreach_batch_writer,
    print_rows,
    read_affected_periods,
)
from tickloom.streaming.jobs import StreamJob
from tickloom.streaming.prices import watermarked_hourly_candles

_ALERT_SCHEMA = "topic string, datetime_created timestamp_ntz, price int, high_price int, drawdown bigint"
_RELATIVE_DAY_SCHEMA = "period_start timestamp_ntz, min_price int, max_price int, at_least double, at_most double"


class PriceHistory:
    """All priced ticks so far and their one-minute price ranges. Duplicate ticks are harmless."""

    def __init__(self, spark: SparkSession, folder: str, per_topic: bool) -> None:
        self.by: Sequence[str] = ["topic"] if per_topic else []
        topic_ddl = "topic string, " if per_topic else ""
        self.ticks = StoredTable(
            spark,
            f"{folder}/prices",
            f"{topic_ddl}datetime_created timestamp_ntz, lsn bigint, price int",
            time_column="datetime_created",
        )
        self.minutes = StoredTable(
            spark,
            f"{folder}/minutes",
            topic_ddl + RANGE_SCHEMA,
            merge=lambda ranges: merge_price_ranges(ranges, self.by),
            time_column="period_start",
        )

    def add(self, ticks: DataFrame) -> DataFrame:
        """Store ticks with a non-null price and return their one-minute price ranges."""
        new_ticks = self.ticks.add(ticks.filter(F.col("price").isNotNull()))
        return self.minutes.add(price_ranges(new_ticks, MINUTE, self.by))


class PriceHistoryJob(StreamJob):
    """A job that maintains a :class:`PriceHistory` in addition to its own tables."""

    history: PriceHistory

    def tables(self) -> list[StoredTable]:
        return [*super().tables(), self.history.ticks, self.history.minutes]


@dataclass
class MaxDrawdown(PriceHistoryJob):
    """Publish the all-time maximum drawdown after each batch, per topic and overall (null topic).

    Each batch recomputes only the affected days. The rest of the history is read as one summary
    row per topic and day.
    """

    def __post_init__(self) -> None:
        spark, target = self.spark, self.target
        self.history = PriceHistory(spark, target, per_topic=True)
        drawdown_schema = "topic string, maxdrawdown bigint"
        daily_schema = f"{drawdown_schema}, day date, min_price int, max_price int"
        self.days = KeyedTable(spark, f"{target}/days", daily_schema, ["day", "topic"])
        self.current = StoredTable(spark, f"{target}/drawdown", drawdown_schema)

    def outputs(self) -> dict[str, DataStreamWriter]:
        return {"drawdown": foreach_batch_writer(self.ticks(), self.apply)}

    def apply(self, batch: MicroBatch) -> None:
        """Add a batch of ticks to the history and publish the drawdowns."""
        null_topic = F.lit(None).cast("string")
        minute_ranges = read_affected_periods(
            self.history.minutes, self.history.add(batch.rows), DAY
        )
        minute_ranges = minute_ranges.unionByName(
            merge_price_ranges(minute_ranges), allowMissingColumns=True
        )
        minute_ranges = minute_ranges.withColumn(
            "day", F.col("period_start").cast("date")
        )
        ticks = self.history.ticks.indexed()
        ticks = ticks.withColumn("topic", F.explode(F.array("topic", null_topic)))
        ticks = ticks.withColumn("day", F.col("datetime_created").cast("date"))
        with cached(
            flag_drawdown_candidates(minute_ranges, self.days.key)
        ) as flagged_minutes:
            self.days.add(max_drawdown(ticks, self.days.key, flagged_minutes))

        # An all-null placeholder ensures the overall row exists before the first price arrives.
        placeholder_day = self.spark.range(1, numPartitions=1).select(
            null_topic.alias("topic")
        )
        daily_summaries = self.days.read().unionByName(
            placeholder_day, allowMissingColumns=True
        )
        self.current.replace(merge_drawdown_spans(daily_summaries, ["topic"], "day"))

    def result(self) -> DataFrame:
        return self.current.read()


@dataclass
class CandlesAndDrawdown(PriceHistoryJob):
    """Run two concurrent queries: hourly candles and maximum drawdown relative to the peak.

    Candles use ``lateness`` as the watermark delay; the drawdown accepts all late ticks. Each
    query has its own checkpoint. If ``console`` is set, both also print each batch's updates.

    Each batch recomputes the summaries of the affected days. Other days are scanned only if they
    could contain the maximum drawdown.
    """

    lateness: timedelta = HOUR
    console: bool = False
    keeps_state = True

    def __post_init__(self) -> None:
        spark, target = self.spark, self.target
        candle_schema = f"hour_start timestamp_ntz, {OHLC_SCHEMA}"
        report_schema = "batch_id bigint, mdd double, peak_price int, low_price int, lowdate timestamp_ntz"
        self.candles = KeyedTable(
            spark, f"{target}/candles", candle_schema, ["hour_start"]
        )
        self.history = PriceHistory(spark, target, per_topic=False)
        self.days = KeyedTable(
            spark, f"{target}/days", _RELATIVE_DAY_SCHEMA, ["period_start"]
        )
        self.reports = KeyedTable(
            spark, f"{target}/drawdown", report_schema, ["batch_id"]
        )

    def outputs(self) -> dict[str, DataStreamWriter]:
        ticks = self.ticks()
        candles = watermarked_hourly_candles(ticks, self.lateness)
        return {
            "drawdown": foreach_batch_writer(ticks, self.apply),
            "candles": foreach_batch_writer(candles, self.apply_candles).outputMode(
                "update"
            ),
        }

    def apply_candles(self, batch: MicroBatch) -> None:
        """Upsert the candles updated by a batch."""
        updated_candles = self.candles.add(batch.rows)
        if self.console:
            print_rows("Candles", batch, updated_candles)

    def apply(self, batch: MicroBatch) -> None:
        """Add a batch of ticks to the history and report the drawdown as of this batch."""
        minute_table = self.history.minutes
        new_ranges = self.history.add(batch.rows)
        self.days.add(
            daily_relative_drawdown_spans(
                read_affected_periods(minute_table, new_ranges, DAY)
            )
        )
        with cached(find_candidate_days(self.days.read())) as candidate_days:
            minute_ranges = minute_table.read(
                lambda df: filter_to_periods(
                    df, candidate_days, DAY, time="period_start"
                )
            )
            with cached(
                flag_relative_drawdown_candidates(minute_ranges, candidate_days)
            ) as flagged_minutes:
                drawdown = max_relative_drawdown(
                    self.history.ticks.indexed(), flagged_minutes
                )
                report = self.reports.add(
                    drawdown.withColumn("batch_id", F.lit(batch.number))
                )
        if self.console:
            print_rows("Drawdown", batch, report)

    def result(self) -> DataFrame:
        latest_drawdown = self.reports.read().agg(F.max_by("mdd", "batch_id"))
        return self.candles.read().withColumn("mdd", latest_drawdown.scalar())


@dataclass
class BatchDrawdown(StreamJob):
    """Report each batch's high-low price range as a fraction of its highest price.

    The order of the high and low is ignored, so this is a cheap proxy for volatility within a
    batch. If ``console`` is set, each report is also printed.
    """

    console: bool = False

    def __post_init__(self) -> None:
        schema = (
            "batch_id bigint, first_arrival timestamp_ntz, last_arrival timestamp_ntz, "
            "tick_count bigint, max_price int, min_price int, drawdown double"
        )
        self.reports = KeyedTable(self.spark, self.target, schema, ["batch_id"])

    def outputs(self) -> dict[str, DataStreamWriter]:
        return {
            "reports": foreach_batch_writer(
                self.ticks().select("broker_ts", "price"), self.apply
            )
        }

    def apply(self, batch: MicroBatch) -> None:
        """Aggregate a batch of ticks into one report row and upsert it."""
        report = batch.rows.agg(
            F.lit(batch.number).alias("batch_id"),
            F.min("broker_ts").alias("first_arrival"),
            F.max("broker_ts").alias("last_arrival"),
            F.count("*").alias("tick_count"),
            F.max("price").alias("max_price"),
            F.min("price").alias("min_price"),
            relative_drop(F.max("price"), F.min("price")).alias("drawdown"),
        )
        stored_report = self.reports.add(report)
        if self.console:
            print_rows("Drawdown", batch, stored_report)

    def result(self) -> DataFrame:
        return self.reports.read()


@dataclass
class DrawdownAlerts(PriceHistoryJob):
    """Alert on each price at least ``percent`` below its topic's high over the trailing ``span``.

    A late tick can add alerts or increase their drawdown within the following ``span``, but it
    never retracts an alert.
    """

    percent: int = 3
    span: timedelta = HOUR

    def __post_init__(self) -> None:
        self.history = PriceHistory(self.spark, self.target, per_topic=True)
        self.alerts = StoredTable(
            self.spark,
            f"{self.target}/alerts",
            _ALERT_SCHEMA,
            merge=self._deepest,
            time_column="datetime_created",
        )

    @staticmethod
    def _deepest(alerts: DataFrame) -> DataFrame:
        max_exprs = [F.max(name).alias(name) for name in ("high_price", "drawdown")]
        return alerts.groupBy("topic", "datetime_created", "price").agg(*max_exprs)

    def outputs(self) -> dict[str, DataStreamWriter]:
        return {
            "alerts": foreach_batch_writer(
                self.ticks().filter(F.col("price") > 0), self.apply
            )
        }

    def apply(self, batch: MicroBatch) -> None:
        """Store a batch of ticks and re-evaluate alerts for the minutes they can affect."""
        history = self.history
        window_minutes = count_steps(self.span, MINUTE)
        new_ranges = history.add(batch.rows)
        coverage = TimeCoverage.of(new_ranges, "period_start")
        surrounding_ranges = history.minutes.read(
            lambda df: coverage.narrow(
                df, "period_start", window_minutes, window_minutes
            )
        )
        alert_args = (history.by, self.percent, self.span)
        with cached(
            find_candidate_minutes(surrounding_ranges, new_ranges, *alert_args)
        ) as candidates:
            append_new_rows(
                self.alerts,
                detect_drawdown_alerts(
                    history.ticks.indexed(), candidates, *alert_args
                ),
            )

    def result(self) -> DataFrame:
        return self.alerts.read()
