"""Metrics based on closing prices: largest moves, realised volatility and moving averages.

Windows operate on one close per series and period, so their size depends on the time span
rather than the tick count. Only positive prices are included.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.prices import last_price, widen_numeric
from tickloom.functions.times import FIVE_MINUTES, HOUR, MINUTE, period_start
from tickloom.operators.ordered import preceding_rows_window

# Maximum closes per EMA block, and a floor on its total decay so weights do not underflow a double.
_BLOCK_CLOSES, _LEAST_BLOCK_DECAY = 1024, 1e-250


def closing_prices(
    ticks: DataFrame, interval: timedelta, by: Sequence[str]
) -> DataFrame:
    """Return the last positive price per series and UTC period, omitting periods without one."""
    period = period_start("datetime_created", interval).alias("period_start")
    positive_ticks = ticks.filter(F.col("price") > 0)
    return positive_ticks.groupBy(period, *by).agg(last_price().alias("close_price"))


def largest_hourly_moves(
    ticks: DataFrame, by: Sequence[str], top_n: int = 10
) -> DataFrame:
    """Return each series' ``top_n`` largest relative moves between closes of consecutive hours.

    Moves are ranked by absolute return, with ties going to the earlier hour.
    """
    window = Window.partitionBy(*by).orderBy("period_start")
    is_consecutive = F.lag("period_start").over(window) == F.col("period_start") - HOUR
    moves = closing_prices(ticks, HOUR, by).withColumn(
        "previous_close", F.when(is_consecutive, F.lag("close_price").over(window))
    )
    previous_close = F.col("previous_close")
    change = widen_numeric("close_price") - previous_close
    # Twenty decimal places distinguish any two ratios of 32-bit integers; doubles cannot.
    abs_return = F.abs(change).cast("decimal(30,20)") / previous_close
    rank = F.row_number().over(
        Window.partitionBy(*by).orderBy(abs_return.desc(), "period_start")
    )
    ranked = moves.filter(previous_close.isNotNull()).select(
        *by,
        rank.alias("move_rank"),
        F.col("period_start").alias("hour_start"),
        previous_close,
        "close_price",
        (change / previous_close).alias("hour_return"),
    )
    return ranked.filter(F.col("move_rank") <= top_n)


def realised_volatility(
    ticks: DataFrame, by: Sequence[str], interval: timedelta = FIVE_MINUTES
) -> DataFrame:
    """Compute sqrt(sum of squared close-to-close log returns) per series and UTC day."""
    closes = closing_prices(ticks, interval, by).withColumn(
        "trade_date", F.col("period_start").cast("date")
    )
    window = Window.partitionBy(*by, "trade_date").orderBy("period_start")
    log_return = F.log(F.col("close_price") / F.lag("close_price").over(window))
    return (
        closes.withColumn("log_return", log_return)
        .groupBy(*by, "trade_date")
        .agg(
            F.count("log_return").alias("return_count"),
            F.sqrt(F.sum(F.col("log_return") * F.col("log_return"))).alias(
                "volatility"
            ),
        )
    )


def minute_close_ema(
    ticks: DataFrame, by: Sequence[str], alpha: float = 0.1
) -> DataFrame:
    """Return minute closes with their exponential moving average (EMA) over the full series.

    The EMA is seeded with the first close and uses ``alpha`` as the weight of each later close.

    Because the EMA is linear in the closes, each block is smoothed independently from zero and
    then combined with the decayed EMA carried over from all earlier blocks.
    """
    if not 0 < alpha < 1:
        raise ValueError(f"weight must lie strictly between 0 and 1, not {alpha}")
    decay, position = 1 - alpha, F.col("place")
    block_size = int(
        min(_BLOCK_CLOSES, math.log(_LEAST_BLOCK_DECAY) / math.log1p(-alpha))
    )

    row_index = F.row_number().over(Window.partitionBy(*by).orderBy("period_start")) - 1
    closes = closing_prices(ticks, MINUTE, by).withColumn("number", row_index)
    closes = closes.selectExpr(
        "*", f"number div {block_size} AS block", f"number % {block_size} AS place"
    )
    weight = F.when(F.col("number") == 0, 1.0).otherwise(alpha)
    window = Window.partitionBy(*by, "block").orderBy("place")
    local_ema = decay**position * F.sum(
        weight * F.col("close_price") / decay**position
    ).over(window)
    blocks = (
        closes.withColumn("own", local_ema)
        .groupBy(*by, "block")
        .agg(
            F.collect_list(
                F.struct("period_start", "close_price", "place", "own")
            ).alias("closes"),
            F.max_by("own", "place").alias("contribution"),
        )
    )
    prior_contributions = F.collect_list("contribution").over(
        preceding_rows_window(by, "block")
    )
    prior_ema = F.aggregate(
        "earlier", F.lit(0.0), lambda acc, x: decay**block_size * acc + x
    )
    seeded = blocks.withColumn("earlier", prior_contributions).withColumn(
        "inherited", prior_ema
    )
    return seeded.select(*by, "inherited", F.inline("closes")).select(
        *by,
        F.col("period_start").alias("minute_start"),
        "close_price",
        (F.col("own") + decay ** (position + 1) * F.col("inherited")).alias("smoothed"),
    )
