"""Open, high, low and close (OHLC) candles per period.

Every operator first reduces ticks to candles in a single aggregation, which Spark partially
computes on each input partition before the shuffle. Downstream steps process one row per series
and period, regardless of the number of ticks.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.prices import partial_candle_aggs, merge_candle_aggs, ohlc
from tickloom.functions.times import (
    DAY,
    FIVE_MINUTES,
    HOUR,
    MARKET_ZONE,
    MINUTE,
    clock_minute_key,
    elapsed,
    is_zone_name,
    interval_past_hour,
    period_start,
    count_steps,
    to_local_time,
)
from tickloom.sources.folders import materialize


def to_ticks(
    df: DataFrame, time_col: str, price_col: str, sequence_col: str, by: Sequence[str]
) -> DataFrame:
    """Convert a time series of floating-point measurements to the tick schema.

    ``sequence_col`` breaks timestamp ties. Rows with a null timestamp are dropped, and NaN and
    infinite values become null prices.
    """
    finite_price = F.when(F.abs(price_col) < float("inf"), F.col(price_col))
    return df.filter(F.col(time_col).isNotNull()).select(
        *by,
        F.col(time_col).alias("datetime_created"),
        finite_price.alias("price"),
        F.col(sequence_col).alias("lsn"),
    )


def candles(
    ticks: DataFrame,
    width: timedelta,
    by: Sequence[str] = (),
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Build one mergeable candle per series and UTC period (period_start), with ``extra_aggs``."""
    period = period_start("datetime_created", width).alias("period_start")
    return ticks.groupBy(period, *by).agg(*partial_candle_aggs(), *extra_aggs)


def merge_candles(
    parts: DataFrame, key: Sequence[Column | str] = ("period_start",)
) -> DataFrame:
    """Merge partial candles that share a grouping key."""
    return parts.groupBy(*key).agg(*merge_candle_aggs())


def hour_bounds(start: Column) -> list[Column]:
    """Return hour_start (inclusive) and hour_end (exclusive) for the hour starting at ``start``."""
    return [start.alias("hour_start"), (start + HOUR).alias("hour_end")]


def hourly_candles(ticks: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute OHLC prices for each UTC hour that has a tick. Supports streaming input."""
    return candles(ticks, HOUR, by).select(
        *by, *hour_bounds(F.col("period_start")), *ohlc()
    )


def local_hour_candles(
    ticks: DataFrame, connectors: DataFrame, default_zone: str = MARKET_ZONE
) -> DataFrame:
    """Build hourly candles for each server in its local time zone.

    Servers without a valid zone in ``connectors`` use ``default_zone``. When daylight saving time
    ends, the repeated hour produces two candles with the same local_hour but different hour_start.
    """
    minute_key = clock_minute_key("datetime_created").alias("moment")
    partial_candles = ticks.groupBy(minute_key, "server_name").agg(
        *partial_candle_aggs()
    )

    zone = F.col("zone_name")
    server_zones = connectors.filter(is_zone_name(zone)).select("server_name", zone)
    with_zone = partial_candles.join(server_zones, "server_name", "left").fillna(
        {"zone_name": default_zone}
    )
    with_local_hour = with_zone.withColumn(
        "past", interval_past_hour("moment", zone)
    ).withColumns(
        {
            "hour_start": F.col("moment") - F.col("past"),
            "local_hour": to_local_time("moment", zone) - F.col("past"),
        }
    )
    key = ("server_name", "hour_start", "local_hour", "zone_name")
    return merge_candles(with_local_hour, key).select(*key, *ohlc())


def rollup_candles(ticks: DataFrame, series_col: str = "server_name") -> DataFrame:
    """Build minute, hour and day candles with tick count and volume.

    Each grain has per-series rows and totals across all series, where ``series_col`` is null.
    """
    sum_aggs = [F.sum(name).alias(name) for name in ("tick_count", "total_volume")]

    def roll_up(parts: DataFrame, width: timedelta, *by: str) -> DataFrame:
        period = period_start("period_start", width).alias("period_start")
        return parts.groupBy(period, *by).agg(*merge_candle_aggs(), *sum_aggs)

    tick_aggs = [
        F.count("*").alias("tick_count"),
        F.sum("volume").alias("total_volume"),
    ]
    minute_candles = materialize(candles(ticks, MINUTE, [series_col], tick_aggs))
    hour_candles = materialize(roll_up(minute_candles, HOUR, series_col))
    grain_dfs = [
        parts.unionByName(roll_up(parts, width), allowMissingColumns=True).select(
            F.lit(grain).alias("grain"),
            *("period_start", series_col, *ohlc(), "tick_count", "total_volume"),
        )
        for grain, parts, width in (
            ("minute", minute_candles, MINUTE),
            ("hour", hour_candles, HOUR),
            ("day", roll_up(hour_candles, DAY, series_col), DAY),
        )
    ]
    return reduce(DataFrame.unionByName, grain_dfs)


def gap_filled_hourly_candles(ticks: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build a candle for every hour from a series' first priced tick to the last in any series.

    Missing hours forward-fill the latest close into all OHLC prices; hours_stale is its age.
    """
    priced_ticks = ticks.filter(F.col("price").isNotNull())
    last_time = priced_ticks.agg(F.max("datetime_created")).scalar()
    next_candle_start = F.lead("period_start").over(
        Window.partitionBy(*by).orderBy("period_start")
    )
    gap_hours = elapsed(
        "period_start", F.coalesce(next_candle_start - HOUR, last_time), HOUR
    )

    exploded = (
        candles(priced_ticks, HOUR, by)
        .select(
            *by, "period_start", *ohlc(), gap_hours.cast("int").alias("silent_hours")
        )
        .withColumn("hours_stale", F.explode(F.sequence(F.lit(0), "silent_hours")))
    )
    hours_stale = F.col("hours_stale")
    filled_prices = [
        F.when(hours_stale == 0, F.col(name))
        .otherwise(F.col("close_price"))
        .alias(name)
        for name in ("open_price", "close_price", "min_price", "max_price")
    ]
    hour_start = (F.col("period_start") + hours_stale * HOUR).alias("hour_start")
    return exploded.select(*by, hour_start, *filled_prices, hours_stale)


def sliding_candles(
    ticks: DataFrame,
    by: Sequence[str] = (),
    span: timedelta = HOUR,
    step: timedelta = FIVE_MINUTES,
) -> DataFrame:
    """Build mergeable candles over windows of length ``span`` that slide by ``step``.

    Ticks are pre-aggregated, so only one candle per step is replicated across overlapping windows.
    """
    steps_back = F.explode(F.sequence(F.lit(0), F.lit(count_steps(span, step) - 1)))
    exploded = candles(ticks, step, by).withColumn("steps_back", steps_back)
    window_start = F.col("period_start") - F.col("steps_back") * step
    return merge_candles(exploded, [window_start.alias("window_start"), *by])


def with_revision_status(refreshed: DataFrame, previous: DataFrame) -> DataFrame:
    """Return the refreshed hourly OHLC prices with a status of new, revised or unchanged."""
    prices = F.struct(*ohlc())
    previous_prices = previous.select("period_start", prices.alias("before"))
    status = (
        F.when(F.col("before").isNull(), "new")
        .when(F.col("before") == prices, "unchanged")
        .otherwise("revised")
    )
    return refreshed.join(previous_prices, "period_start", "left").select(
        F.col("period_start").alias("hour_start"), *ohlc(), status.alias("status")
    )
