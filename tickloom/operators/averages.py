"""Hourly average prices: simple, volume-weighted (VWAP) and time-weighted (TWAP)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.prices import widen_numeric
from tickloom.functions.times import HOUR, MINUTE, elapsed, period_start


def _hour_start(time_col: str = "datetime_created") -> Column:
    return period_start(time_col, HOUR).alias("hour_start")


def hourly_price_sums(ticks: DataFrame) -> DataFrame:
    """Compute the tick count and the count, sum and mean of non-null prices per UTC hour.

    Supports streaming input.
    """
    hourly_totals = ticks.groupBy(_hour_start()).agg(
        F.count("*").alias("tick_count"),
        F.count("price").alias("priced_count"),
        F.sum("price").alias("price_sum"),
    )
    return hourly_totals.withColumn(
        "mean_price", F.try_divide("price_sum", "priced_count")
    )


def volume_weighted_prices(ticks: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the VWAP per UTC hour (vwap) and the cumulative VWAP for the day (day_vwap).

    Only ticks with a non-null price and a positive volume are included. Turnover is summed exactly.
    """
    valid_ticks = ticks.filter(F.col("price").isNotNull() & (F.col("volume") > 0))
    hourly_totals = valid_ticks.groupBy(*by, _hour_start()).agg(
        F.sum("volume").alias("total_volume"),
        F.sum((widen_numeric("price") * F.col("volume")).cast("decimal(38,0)")).alias(
            "turnover"
        ),
    )
    day_window = Window.partitionBy(*by, F.col("hour_start").cast("date")).orderBy(
        "hour_start"
    )
    turnover = F.col("turnover")
    volume = F.col("total_volume")
    return hourly_totals.withColumns(
        {
            "vwap": turnover.cast("double") / volume,
            "day_vwap": F.sum(turnover).over(day_window).cast("double")
            / F.sum(volume).over(day_window),
        }
    )


def time_weighted_prices(ticks: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the TWAP per UTC hour (twap) over the time a price was in effect (covered_us).

    Tick timestamps must be unique within a series. A price stays in effect until the series' next
    price, for at most one hour, so it can carry over into the following hour.
    """
    event_time = F.col("datetime_created")
    price = F.col("price")
    priced_ticks = ticks.filter(price.isNotNull()).withColumn(
        "minute", period_start(event_time, MINUTE)
    )

    # For all but the last tick of a minute, the next tick is in the same window partition.
    next_tick_time = F.lead(event_time).over(
        Window.partitionBy("minute", *by).orderBy(event_time)
    )
    minute_aggs = (
        priced_ticks.withColumn("stood", elapsed(event_time, next_tick_time))
        .groupBy("minute", *by)
        .agg(
            F.zeroifnull(F.sum(price * F.col("stood"))).alias("weighted"),
            F.min(event_time).alias("first_time"),
            F.max(event_time).alias("last_time"),
            F.max_by(price, event_time).alias("last_price"),
        )
    )

    # Carry each minute's last price forward to the next tick, possibly across an hour boundary.
    next_first_time = F.lead("first_time").over(
        Window.partitionBy(*by).orderBy("minute")
    )
    valid_until = F.least(next_first_time, F.col("last_time") + HOUR)
    intervals = minute_aggs.withColumn("until", valid_until).withColumn(
        "hour", _hour_start("minute")
    )
    hour_end = F.col("hour") + HOUR
    split_time = F.least("until", hour_end)
    last_price = F.col("last_price")
    current_hour = F.struct(
        F.col("hour").alias("hour_start"),
        elapsed("first_time", split_time).alias("covered"),
        (F.col("weighted") + last_price * elapsed("last_time", split_time)).alias(
            "weighted"
        ),
    )
    next_hour = F.struct(
        hour_end.alias("hour_start"),
        elapsed(split_time, "until").alias("covered"),
        (last_price * elapsed(split_time, "until")).alias("weighted"),
    )
    return (
        intervals.select(*by, F.inline(F.array(current_hour, next_hour)))
        .filter(F.col("covered") > 0)
        .groupBy(*by, "hour_start")
        .agg(
            F.sum("covered").alias("covered_us"),
            (F.sum("weighted") / F.sum("covered")).alias("twap"),
        )
    )
