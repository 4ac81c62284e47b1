"""Candles for the trailing 60-minute window, grouped by local clock hour.

Ticks are filtered before they are grouped. The window usually spans two clock hours, so there
are usually two rows, and the earlier candle opens with the first tick inside the window.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.prices import partial_candle_aggs, ohlc
from tickloom.functions.times import (
    FIVE_MINUTES,
    HOUR,
    MARKET_ZONE,
    MICROSECOND,
    MINUTE,
    clock_hour_start,
    clock_minute_key,
    current_time,
    period_start,
    count_steps,
    utc_column,
)
from tickloom.operators.candles import merge_candles
from tickloom.operators.lookups import since


def last_hour_candles(
    ticks: DataFrame, now: datetime | None = None, zone: str = MARKET_ZONE
) -> DataFrame:
    """Aggregate ticks from one hour before ``now`` onwards into one candle per clock ``hour``.

    There is no upper bound, so ticks from a server whose clock runs ahead are included. If ``now``
    is omitted, the current time is re-evaluated each time the result is queried.
    """
    start = (current_time() if now is None else utc_column(now)) - HOUR
    hour = clock_hour_start("datetime_created", zone).alias("hour")
    return (
        since(ticks, "datetime_created", start)
        .groupBy(hour)
        .agg(*partial_candle_aggs())
    )


def last_hour_from_seconds(
    second_candles: DataFrame, now: datetime, zone: str = MARKET_ZONE
) -> DataFrame:
    """Compute :func:`last_hour_candles` from one-second candles, truncating ``now`` to seconds."""
    recent = since(
        second_candles, "period_start", utc_column(now.replace(microsecond=0) - HOUR)
    )
    return merge_candles(recent, [clock_hour_start("period_start", zone).alias("hour")])


def replay_last_hour(
    ticks: DataFrame, step: timedelta = FIVE_MINUTES, zone: str = MARKET_ZONE
) -> DataFrame:
    """Compute the last hour's candles as of each multiple of ``step``, using ticks up to that time.

    Both window bounds are inclusive, so a tick exactly on a step boundary falls in one more window
    than the ticks after it. ``step`` must be a whole number of minutes that divides an hour.
    """
    count_steps(step, MINUTE)
    time = F.col("datetime_created")
    bucket_time = F.col("moment")
    # Group ticks exactly on a minute boundary separately from the rest of that minute.
    bucket_key = F.least(time, clock_minute_key(time) + MICROSECOND).alias("moment")
    first_step = F.when(bucket_time == F.col("mark"), 0).otherwise(1)
    windowed_candles = (
        ticks.groupBy(bucket_key)
        .agg(*partial_candle_aggs())
        .withColumns(
            {
                "mark": period_start(bucket_time, step),
                "hour": clock_hour_start(bucket_time, zone),
            }
        )
        .withColumn(
            "step", F.explode(F.sequence(first_step, F.lit(count_steps(HOUR, step))))
        )
    )
    as_of = (F.col("mark") + F.col("step") * step).alias("as_of")
    return merge_candles(windowed_candles, [as_of, "hour"]).select(
        "as_of", "hour", *ohlc()
    )
