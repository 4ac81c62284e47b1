"""Price aggregations and arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ORDERED_TICK_TYPE = "struct<datetime_created: timestamp_ntz, lsn: bigint, price: int>"
PARTIAL_CANDLE_SCHEMA = f"first_tick {_ORDERED_TICK_TYPE}, last_tick {_ORDERED_TICK_TYPE}, min_price int, max_price int"
OHLC_SCHEMA = "open_price int, close_price int, min_price int, max_price int"


def widen_numeric(price: Column | str) -> Column:
    """Widen a 32-bit number to avoid overflow in differences and products. Other types keep their value."""
    return (F.col(price) if isinstance(price, str) else price) + F.lit(0).cast("bigint")


def ordered_tick() -> Column:
    """Return a tick struct that sorts by time, then LSN, then price, with nulls first."""
    return F.struct("datetime_created", "lsn", "price")


def last_price() -> Column:
    """Return an aggregate for the price of the latest tick, even if that price is null."""
    return F.max(ordered_tick())["price"]


def partial_candle_aggs(only: Column | None = None) -> list[Column]:
    """Return aggregates that build a partial candle from ticks, optionally filtered by ``only``.

    The first and last ticks are stored as full structs, so merging candles is order-independent
    and idempotent.
    """
    tick, price = ordered_tick(), F.col("price")
    if only is not None:
        tick = F.when(only, tick)
        price = F.when(only, price)
    return [
        F.min(tick).alias("first_tick"),
        F.max(tick).alias("last_tick"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
    ]


def merge_candle_aggs() -> list[Column]:
    """Return aggregates that merge partial candles from :func:`partial_candle_aggs`."""
    return [
        F.min("first_tick").alias("first_tick"),
        F.max("last_tick").alias("last_tick"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
    ]


def ohlc() -> list[Column]:
    """Return a candle's open, close, low and high price columns."""
    return [
        F.col("first_tick.price").alias("open_price"),
        F.col("last_tick.price").alias("close_price"),
        F.col("min_price"),
        F.col("max_price"),
    ]


def relative_drop(high: Column | str, low: Column | str) -> Column:
    """Return ``(high - low) / high``, or null if ``high`` is not positive."""
    return F.when(
        widen_numeric(high) > 0,
        (widen_numeric(high) - widen_numeric(low)) / widen_numeric(high),
    )
