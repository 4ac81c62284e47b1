"""Rolling min/max prices over each tick's trailing span, and drawdown alerts based on them.

A sliding window would sort a whole series in one task and rescan the span for every tick.
Instead, each span is split into three parts: the remainder of its first minute, the full minutes
that follow (the *middle*), and the current minute up to the tick. Each part is a running
aggregate, and a window partition holds two minutes of one series.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.prices import widen_numeric
from tickloom.functions.times import (
    HOUR,
    MINUTE,
    epoch_minute,
    micros_into_minute,
    count_steps,
)
from tickloom.operators.lookups import join_null_safe, filter_to_periods


def with_trailing_extremes(
    ticks: DataFrame, by: Sequence[str] = (), span: timedelta = HOUR
) -> DataFrame:
    """Add min_price, max_price and tick_count per series over each tick's trailing ``span``.

    Both bounds are inclusive. Timestamps must be unique within a series.
    """
    middle_window = _trailing_minutes_window(by, span - MINUTE, newest=MINUTE)
    by_minute = ticks.withColumn("_minute", epoch_minute("datetime_created")).groupBy(
        *by, "_minute"
    )
    middle_aggs = by_minute.agg(
        F.min(F.min("price")).over(middle_window).alias("_low"),
        F.max(F.max("price")).over(middle_window).alias("_high"),
        F.zeroifnull(F.sum(F.count("*")).over(middle_window)).alias("_ticks"),
    )
    newer_count, older_count = _aggregate_over_span(
        F.sum, F.coalesce("_ticks", F.lit(1)), by
    )
    rolling_stats = {
        "min_price": F.least(
            *_aggregate_over_span(F.min, F.coalesce("price", "_low"), by)
        ),
        "max_price": F.greatest(
            *_aggregate_over_span(F.max, F.coalesce("price", "_high"), by)
        ),
        "tick_count": newer_count + F.zeroifnull(older_count),
    }
    parts = _repartition_by_minute(
        _build_span_parts(ticks, middle_aggs, span), by
    ).withColumns(rolling_stats)
    return parts.filter(_is_current_minute_tick()).select(
        *ticks.columns, *rolling_stats
    )


def find_candidate_minutes(
    minute_ranges: DataFrame,
    updated: DataFrame,
    by: Sequence[str],
    percent: int,
    span: timedelta = HOUR,
) -> DataFrame:
    """Return the minutes in which new ticks may have triggered an alert or increased its drawdown.

    ``updated`` lists the minutes that received new ticks. ``minute_ranges`` must hold the
    one-minute price ranges from at least one ``span`` before those minutes to one ``span`` after.
    """
    join_keys = [*by, "period_start"]
    span_window = _trailing_minutes_window(by, span)
    update_flags = updated.select(*join_keys, F.lit(True).alias("is_revised"))
    flagged = join_null_safe(minute_ranges, update_flags, join_keys, "left")
    may_alert = _meets_drawdown_threshold(
        F.max("max_price").over(span_window), F.col("min_price"), percent
    )
    evaluated = flagged.withColumn("_minute", epoch_minute("period_start")).select(
        *join_keys,
        F.max("max_price")
        .over(_trailing_minutes_window(by, span - MINUTE, MINUTE))
        .alias("middle_high"),
        (F.bool_or("is_revised").over(span_window) & may_alert).alias("is_suspect"),
    )
    return evaluated.filter("is_suspect").drop("is_suspect")


def detect_drawdown_alerts(
    ticks: DataFrame,
    candidates: DataFrame,
    by: Sequence[str],
    percent: int,
    span: timedelta = HOUR,
) -> DataFrame:
    """Return distinct ticks at least ``percent`` below their series' high in the prior ``span``.

    Only ticks in minutes from :func:`find_candidate_minutes` are checked. Prices must be positive.
    """
    start = F.col("period_start")
    price = F.col("price")
    boundary_minutes = candidates.select(
        *by, F.explode(F.array(start, start - span)).alias("period_start")
    )
    boundary_ticks = filter_to_periods(ticks, boundary_minutes.distinct(), MINUTE, by)
    distinct_ticks = boundary_ticks.select("datetime_created", *by, price).distinct()
    middle_aggs = candidates.select(
        *by, epoch_minute(start).alias("_minute"), F.col("middle_high").alias("price")
    )

    is_candidate, _ = _aggregate_over_span(
        F.bool_or, F.col("_offset").isNull(), by, include_now=False
    )
    high = F.greatest(*_aggregate_over_span(F.max, price, by, include_now=False))
    drawdown = (widen_numeric("high_price") - price).alias("drawdown")
    return (
        _build_span_parts(distinct_ticks, middle_aggs, span)
        .withColumns({"high_price": high, "is_suspect": is_candidate})
        .filter(
            _is_current_minute_tick()
            & F.col("is_suspect")
            & _meets_drawdown_threshold(F.col("high_price"), price, percent)
        )
        .select(*by, "datetime_created", price, "high_price", drawdown)
    )


def _meets_drawdown_threshold(high: Column, price: Column, percent: int) -> Column:
    return widen_numeric(price) * 100 <= widen_numeric(high) * (100 - percent)


def _trailing_minutes_window(
    by: Sequence[str], oldest: timedelta, newest: timedelta = timedelta(0)
) -> WindowSpec:
    """Return a per-series range window from ``oldest`` to ``newest`` before the current minute."""
    ordered_window = Window.partitionBy(*by).orderBy("_minute")
    return ordered_window.rangeBetween(
        -count_steps(oldest, MINUTE), -(newest // MINUTE)
    )


def _build_span_parts(
    ticks: DataFrame, middle_aggs: DataFrame, span: timedelta
) -> DataFrame:
    """Assign to each minute all rows needed to aggregate over its ticks' spans.

    Each tick appears in its own minute and, flagged ``_is_old``, in the minute one span later. The
    middle aggregate is unioned in as a row with a null offset, which sorts first.
    """
    minute_shift = F.col("_is_old").cast("int") * count_steps(span, MINUTE)
    replicated = ticks.withColumn(
        "_is_old", F.explode(F.lit([False, True]))
    ).withColumns(
        {
            "_minute": epoch_minute("datetime_created") + minute_shift,
            "_offset": micros_into_minute("datetime_created"),
        }
    )
    return replicated.unionByName(
        middle_aggs.withColumn("_is_old", F.lit(False)), allowMissingColumns=True
    )


def _repartition_by_minute(parts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Repartition :func:`_build_span_parts` rows before :func:`_aggregate_over_span` widens them.

    The window's implicit shuffle would also include the offset and each aggregate's input column.
    The session's partition count is passed explicitly because AQE coalesces partitions by shuffle
    size, which would give each task more of the narrow rows to widen and sort.
    """
    conf = parts.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_partitions = int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))
    repartitioned = parts.drop("_offset").repartition(num_partitions, "_minute", *by)
    return repartitioned.withColumn("_offset", micros_into_minute("datetime_created"))


def _is_current_minute_tick() -> Column:
    """Return whether a :func:`_build_span_parts` row is a tick in its original minute."""
    return ~F.col("_is_old") & F.col("_offset").isNotNull()


def _aggregate_over_span(
    agg_func: Callable[[Column], Column],
    value: Column,
    by: Sequence[str],
    include_now: bool = True,
) -> tuple[Column, Column]:
    """Return two partial aggregates over the :func:`_build_span_parts` rows.

    The first covers the middle and the current minute up to the tick. The second covers the
    remainder of the span's first minute.
    """
    is_old = F.col("_is_old")
    minute_window = Window.partitionBy("_minute", *by)
    frame_end = Window.currentRow if include_now else -1
    newer_window = minute_window.orderBy("_offset").rangeBetween(
        Window.unboundedPreceding, frame_end
    )
    older_window = minute_window.orderBy(F.desc("_offset"))
    newer_agg = agg_func(F.when(~is_old, value))
    older_agg = agg_func(F.when(is_old, value))
    return newer_agg.over(newer_window), older_agg.over(older_window)
