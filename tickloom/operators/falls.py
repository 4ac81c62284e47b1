"""Detailed drawdown analysis: running drawdown, drawdown episodes and top-N high/low pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.prices import widen_numeric
from tickloom.functions.times import DAY, MINUTE, SECOND, period_start, to_micros
from tickloom.operators.lookups import (
    broadcast_if_small,
    join_null_safe,
    filter_to_periods,
)
from tickloom.operators.ordered import preceding_rows_window, with_running_extreme
from tickloom.operators.ranges import (
    minute_ranges_with_times,
    drawdown_from,
    ranges_per_timestamp,
    price_ranges,
    sets_new_high,
    with_peak,
)
from tickloom.sources.folders import materialize


def running_drawdown(ticks: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the lowest price at each timestamp and its drawdown from the highest earlier price.

    ``highdate`` is when that high was first reached. The first timestamp of a series has no high.

    Most minutes set no new high, so all their timestamps share the peak of the preceding minutes.
    Only the timestamps in the remaining minutes need to be sorted.
    """
    priced_ticks = ticks.filter(F.col("price").isNotNull())
    key_cols = ["period_start", *by]
    peaks = with_peak(minute_ranges_with_times(priced_ticks, by), by)
    minutes = materialize(
        peaks.select(*key_cols, "peak", "peak_at", sets_new_high().alias("rises"))
    )
    same_peak_minutes = minutes.filter("NOT rises").drop("rises")
    new_high_minutes = minutes.filter("rises")
    same_peak_minutes = broadcast_if_small(same_peak_minutes, minutes.count())
    same_peak_rows = join_null_safe(
        ranges_per_timestamp(priced_ticks, by), same_peak_minutes, key_cols, "inner"
    )

    # Seed each new-high minute with the prior peak. The seed row has a null time, so it sorts first.
    seed_rows = new_high_minutes.select(
        *key_cols, F.expr("peak AS max_price"), F.expr("peak_at AS high_at")
    )
    timestamp_ranges = ranges_per_timestamp(
        filter_to_periods(priced_ticks, new_high_minutes, MINUTE, by), by
    )
    seeded_ranges = timestamp_ranges.unionByName(seed_rows, allowMissingColumns=True)
    new_high_rows = with_peak(seeded_ranges, key_cols, "datetime_created").filter(
        "datetime_created IS NOT NULL"
    )

    return same_peak_rows.unionByName(new_high_rows).select(
        *by,
        F.col("low_at").alias("lowdate"),
        F.col("min_price").alias("low_price"),
        F.col("peak_at").alias("highdate"),
        F.col("peak").alias("high_price"),
        drawdown_from().alias("drawdown"),
    )


def _with_latest_peak(priced_ticks: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the time and price of the latest preceding ``peak`` to each tick.

    A minute that stays below the prior peak is not rescanned. It is represented by one row for
    its low, with its tick count in ``ticks``.
    """
    time = F.col("datetime_created")
    price = F.col("price")
    key_cols = ["period_start", *by]
    high = F.struct(
        F.expr("max_price AS price"), F.expr("last_high_at AS datetime_created")
    )
    peak = F.max(high).over(preceding_rows_window(by, "period_start"))
    lows = minute_ranges_with_times(priced_ticks, by).select(
        *key_cols,
        F.col("low_at").alias("datetime_created"),
        F.col("min_price").alias("price"),
        "ticks",
        peak.alias("peak"),
        F.coalesce(F.col("max_price") >= peak["price"], F.lit(True)).alias("has_peak"),
    )
    minutes = materialize(lows)

    # Seed each minute that contains a peak with the prior peak. The seed row has no tick count.
    peak_minutes = minutes.filter("has_peak")
    peak_minute_ticks = (
        filter_to_periods(
            priced_ticks.select(*by, time, price), peak_minutes, MINUTE, by
        )
        .withColumns({"period_start": period_start(time, MINUTE), "ticks": F.lit(1)})
        .unionByName(peak_minutes.select(*key_cols, "peak.*"), allowMissingColumns=True)
        .withColumn(
            "peak",
            F.max(F.struct(price, time)).over(preceding_rows_window(key_cols, time)),
        )
        .filter("ticks IS NOT NULL")
    )
    return peak_minute_ticks.unionByName(
        minutes.filter("NOT has_peak").drop("has_peak")
    )


def episodes(ticks: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each drawdown episode (a run of prices below a peak), its trough and recovery time.

    Requires unique timestamps within a series. A price equal to the running maximum is a new peak.
    """
    time = F.col("datetime_created")
    price = F.col("price")
    # Ticks with the same preceding peak form its episode, plus at most one tick: the next peak.
    is_below_peak = price < F.col("peak_price")
    runs = (
        _with_latest_peak(ticks.filter(price.isNotNull()), by)
        .withColumns(
            {
                "peak_time": F.col("peak.datetime_created"),
                "peak_price": F.col("peak.price"),
            }
        )
        .groupBy("peak_time", *by, "peak_price")
        .agg(
            F.min(F.struct(price, time)).alias("trough"),
            F.sum(F.when(is_below_peak, F.col("ticks"))).alias("tick_count"),
            F.min(F.when(~is_below_peak, time)).alias("recovered_at"),
        )
    )
    return runs.filter(F.col("tick_count") > 0).select(
        *by,
        "peak_time",
        "peak_price",
        F.col("trough.datetime_created").alias("trough_time"),
        F.col("trough.price").alias("trough_price"),
        (widen_numeric("peak_price") - F.col("trough.price")).alias("depth"),
        "tick_count",
        "recovered_at",
    )


def top_drawdowns(ticks: DataFrame, top_n: int = 100) -> DataFrame:
    """Rank the ``top_n`` largest drawdowns from one second's high to a later second's low.

    Ties are broken by the earlier high, then the earlier low. A second can start a ranked drawdown
    only if its own largest drawdown is in the ``top_n`` among all starts, and likewise for ends.
    At most ``top_n`` starts and ``top_n`` ends are therefore paired, regardless of history length.
    """
    # Negate the high so that, on either side, the minimum struct gives the largest drawdown.
    time = F.col("period_start")
    high = F.col("high")
    low = F.col("low")
    ranges = price_ranges(ticks.filter(F.col("price").isNotNull()), SECOND).select(
        time,
        F.struct((-widen_numeric("max_price")).alias("level"), time).alias("high"),
        F.struct(widen_numeric("min_price").alias("level"), time).alias("low"),
    )
    seconds = materialize(ranges)
    pair = F.struct(
        (high["level"] + low["level"]).alias("rise"),
        high["period_start"].alias("highdate"),
        low["period_start"].alias("lowdate"),
    )

    def select_top_endpoints(
        endpoint_col: str, opposite_col: str, direction: int
    ) -> DataFrame:
        with_best_match = with_running_extreme(
            seconds,
            "best",
            F.min,
            F.col(opposite_col),
            position=to_micros(time) * direction,
            block=to_micros(period_start(time, DAY)) * direction,
        )
        best_pairs = with_best_match.filter("best IS NOT NULL").withColumn(
            opposite_col, F.col("best")
        )
        return best_pairs.orderBy(pair).limit(top_n).select(time, endpoint_col)

    starts = select_top_endpoints("high", "low", -1)
    ends = select_top_endpoints("low", "high", 1)
    top_pairs = (
        starts.unionByName(ends, allowMissingColumns=True)
        .withColumn(
            "highs", F.collect_list(high).over(preceding_rows_window([], time, high))
        )
        .filter(low.isNotNull())
        .select(F.explode("highs").alias("high"), low)
        .select(pair.alias("pair"))
        .orderBy("pair")
        .limit(top_n)
    )
    return top_pairs.select(
        F.row_number().over(Window.orderBy("pair")).alias("pair_rank"),
        "pair.highdate",
        "pair.lowdate",
        (-F.col("pair.rise")).alias("drawdown"),
    )
