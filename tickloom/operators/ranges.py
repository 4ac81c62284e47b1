"""Price ranges: per-period aggregates that let other operators avoid scanning raw ticks."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.prices import widen_numeric
from tickloom.functions.times import (
    MINUTE,
    duration_micros,
    micros_into_minute,
    period_start,
)
from tickloom.operators.ordered import preceding_rows_window

RANGE_SCHEMA = (
    "period_start timestamp_ntz, min_price int, max_price int, "
    "first_time timestamp_ntz, last_time timestamp_ntz"
)


def min_max_aggregates(
    low_col: str = "min_price", high_col: str = "max_price"
) -> list[Column]:
    """Return the aggregate expressions for min_price and max_price."""
    return [F.min(low_col).alias("min_price"), F.max(high_col).alias("max_price")]


def price_ranges(
    ticks: DataFrame,
    interval: timedelta,
    by: Sequence[str] = (),
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute the min and max price and the first and last tick time per series and period."""
    event_time = F.col("datetime_created")
    return ticks.groupBy(
        *by, period_start(event_time, interval).alias("period_start")
    ).agg(
        *min_max_aggregates("price", "price"),
        F.min(event_time).alias("first_time"),
        F.max(event_time).alias("last_time"),
        *extra_aggs,
    )


def _range_merge_aggregates() -> list[Column]:
    time_aggs = [
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    ]
    return [*min_max_aggregates(), *time_aggs]


def merge_price_ranges(ranges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge ranges for the same series and period. Input order and duplicates have no effect."""
    return ranges.groupBy(*by, "period_start").agg(*_range_merge_aggregates())


def sessionize(ranges: DataFrame, by: Sequence[str], gap: timedelta) -> DataFrame:
    """Group each series into sessions separated by more than ``gap`` of inactivity.

    Each range must have a tick_count and span at most ``gap``, so no session ends inside a range.
    """
    window = Window.partitionBy(*by).orderBy("period_start")
    idle_time = F.col("first_time") - F.lag("last_time").over(window)
    return (
        ranges.withColumn("is_start", idle_time > gap)
        .withColumn("session", F.count_if("is_start").over(window))
        .groupBy(*by, "session")
        .agg(*_range_merge_aggregates(), F.sum("tick_count").alias("tick_count"))
        .select(*by, "first_time", "last_time", "tick_count", "min_price", "max_price")
    )


def minute_ranges_with_times(ticks: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute one-minute ranges of integer prices, with tick counts and high/low timestamps.

    low_at and high_at are the first occurrences of the minute's low and high, and last_high_at is
    the last occurrence of its high.
    """
    # Pack price and time into one numeric sort key. A struct would force a sort-based aggregation.
    event_time = F.col("datetime_created")
    scaled_price = widen_numeric("price") * duration_micros(MINUTE)
    offset = micros_into_minute(event_time)
    time_aggs = [
        F.min_by(event_time, offset + scaled_price).alias("low_at"),
        F.min_by(event_time, offset - scaled_price).alias("high_at"),
        F.max_by(event_time, offset + scaled_price).alias("last_high_at"),
    ]
    return price_ranges(ticks, MINUTE, by, [*time_aggs, F.count("*").alias("ticks")])


def ranges_per_timestamp(ticks: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute a range per datetime_created, with high/low times and its minute as period_start."""
    event_time = F.col("datetime_created")
    ranges = ticks.groupBy(event_time, *by).agg(*min_max_aggregates("price", "price"))
    time_cols = {
        "period_start": period_start(event_time, MINUTE),
        "high_at": event_time,
        "low_at": event_time,
    }
    return ranges.withColumns(time_cols)


def with_peak(
    ranges: DataFrame, by: Sequence[str], order_by: str = "period_start"
) -> DataFrame:
    """Add ``peak``, the highest prior price, and its first timestamp if ``high_at`` is present."""
    window = preceding_rows_window(by, order_by)
    peak_cols = {"peak": F.max("max_price").over(window)}
    if "high_at" in ranges.columns:
        sort_key = F.when(
            F.col("max_price").isNotNull(),
            F.struct(-widen_numeric("max_price"), "high_at"),
        )
        peak_cols["peak_at"] = F.min(sort_key).over(window)["high_at"]
    return ranges.withColumns(peak_cols)


def sets_new_high() -> Column:
    """Return whether a range's max_price exceeds its prior ``peak``. Never null."""
    return F.expr("max_price IS NOT NULL AND (peak IS NULL OR max_price > peak)")


def drawdown_from(high_col: str = "peak") -> Column:
    """Return the drawdown from ``high_col`` to the range's min_price."""
    return widen_numeric(high_col) - F.col("min_price")
