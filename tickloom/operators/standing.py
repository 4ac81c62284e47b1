"""As-of price lookups: each server's latest price at or before a timestamp."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.prices import widen_numeric
from tickloom.functions.times import (
    HOUR,
    MICROSECOND,
    MINUTE,
    clamp_to_calendar,
    period_start,
    count_steps,
    to_micros,
)
from tickloom.operators.lookups import filter_to_periods
from tickloom.operators.ordered import salt, with_running_extreme
from tickloom.sources.folders import materialize
from tickloom.sources.tables import ROW_KEY


def consolidated_prices(holding: DataFrame, max_age: timedelta = HOUR) -> DataFrame:
    """Compute the median, low and high price across servers at each minute boundary (as_of).

    A server's price is forward-filled until its next one, but for less than ``max_age``. Ties for
    the low or high go to the first server by name. Rows are first reduced to each server's latest
    one before a minute boundary, so later steps scale with the time range rather than row count.
    """
    event_time = F.col("datetime_created")
    first_minute = F.col("first_mark")
    minute_ceil = (
        period_start(clamp_to_calendar(event_time) - MICROSECOND, MINUTE) + MINUTE
    )
    priced_rows = holding.filter(F.col("price").isNotNull())
    by_minute = priced_rows.groupBy("server_name", minute_ceil.alias("first_mark"))
    next_update = F.lead(first_minute).over(
        Window.partitionBy("server_name").orderBy(first_minute)
    )
    last_minute = (
        F.least(next_update, first_minute + count_steps(max_age, MINUTE) * MINUTE)
        - MINUTE
    )
    forward_filled = (
        by_minute.agg(F.max_by("price", event_time).alias("price"))
        .withColumn("last_mark", last_minute)
        .withColumn(
            "as_of", F.explode(F.sequence(first_minute, "last_mark", F.lit(MINUTE)))
        )
    )
    return forward_filled.groupBy("as_of").agg(
        F.count("*").alias("server_count"),
        F.median("price").alias("median_price"),
        F.min("price").alias("low_price"),
        F.min(F.struct("price", "server_name"))["server_name"].alias("low_server"),
        F.max("price").alias("high_price"),
        F.min(F.struct(-widen_numeric("price"), "server_name"))["server_name"].alias(
            "high_server"
        ),
        (widen_numeric(F.max("price")) - F.min("price")).alias("spread"),
    )


def quote_deviations(
    quotes: DataFrame, holding: DataFrame, load_time: Column
) -> DataFrame:
    """Compare each quote with its server's latest price at or before it, with no lookback limit.

    Null timestamps default to ``load_time``. The deviation is the difference divided by the
    server's price, or null if that price is not positive.
    """
    # Retries and quotes without a timestamp cause key skew, so look up each key once per salt.
    join_keys = [*ROW_KEY, "salt"]
    event_time = F.coalesce("datetime_created", load_time)
    salted_quotes = quotes.withColumns(
        {"datetime_created": event_time, "salt": salt("quote_id")}
    )
    as_of_prices = _with_latest_price(
        materialize(salted_quotes.select(*join_keys).distinct()), holding
    )
    server_price = F.col("latest.price")
    difference = F.col("price") - server_price
    return salted_quotes.join(
        as_of_prices.select(*join_keys, "latest"), join_keys
    ).select(
        "quote_id",
        "server_name",
        "datetime_created",
        "price",
        server_price.alias("server_price"),
        F.col("latest.datetime_created").alias("server_time"),
        difference.alias("difference"),
        F.when(server_price > 0, difference.cast("double") / server_price).alias(
            "deviation"
        ),
    )


def _with_latest_price(lookup_keys: DataFrame, holding: DataFrame) -> DataFrame:
    """As-of join keys to prices. Minutes with no lookup key are reduced to one row per server."""
    minute = period_start("datetime_created", MINUTE)
    is_lookup = F.col("price").isNull()
    priced_rows = holding.filter(~is_lookup).select(*ROW_KEY, "price")
    lookup_minutes = materialize(
        lookup_keys.select("server_name", minute.alias("period_start")).distinct()
    )
    candidate_prices = filter_to_periods(
        priced_rows, lookup_minutes, MINUTE, ["server_name"]
    )
    return with_running_extreme(
        lookup_keys.unionByName(candidate_prices, allowMissingColumns=True),
        "latest",
        F.max,
        F.when(~is_lookup, F.struct("datetime_created", "price")),
        position=to_micros("datetime_created").cast("decimal(20,0)")
        + is_lookup.cast("int"),
        block=minute,
        by=["server_name"],
        source=lookup_keys.unionByName(priced_rows, allowMissingColumns=True),
    ).filter(is_lookup)
