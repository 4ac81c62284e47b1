"""Maximum drawdown: the largest decline from an earlier price to a later one.

Drawdown is defined over all pairs of ticks, but computed in two passes that shuffle few ticks:

1. Aggregate ticks into one-minute price ranges. The largest drawdown that ends in a minute and
   starts before it is the peak of the preceding minutes minus that minute's low.
2. A drawdown within a minute can be larger only if the minute set a new high and its range is at
   least the maximum from pass 1. A second scan keeps only the ticks of these candidate minutes.
   With a minute index it skips the rest of the table; without one it needs a full scan.

Each task therefore holds either one row per minute of a series or the distinct timestamps of one
minute, regardless of tick count. Null prices are ignored, and ticks with the same timestamp are
never paired. Results are not floored at zero: strictly rising prices give a negative drawdown.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.prices import (
    partial_candle_aggs,
    ohlc,
    relative_drop,
    widen_numeric,
)
from tickloom.functions.times import (
    DAY,
    HOUR,
    MARKET_ZONE,
    MINUTE,
    clock_minute_key,
    period_start,
    count_steps,
    to_local_time,
)
from tickloom.operators.lookups import join_null_safe, filter_to_periods
from tickloom.operators.ranges import (
    minute_ranges_with_times,
    min_max_aggregates,
    drawdown_from,
    ranges_per_timestamp,
    merge_price_ranges,
    price_ranges,
    sets_new_high,
    with_peak,
)
from tickloom.sources.folders import materialize


def flag_drawdown_candidates(
    minutes: DataFrame, by: Sequence[str], with_ties: bool = False
) -> DataFrame:
    """Add ``peak`` to one-minute ranges and flag those needing a tick-level scan (``is_suspect``).

    ``with_ties`` also flags minutes that can at most tie the maximum drawdown.
    """
    lower_bound = F.col("bound")
    price_range = drawdown_from("max_price")
    is_candidate = (
        sets_new_high()
        & (F.col("first_time") < F.col("last_time"))
        & (
            lower_bound.isNull()
            | (price_range >= lower_bound if with_ties else price_range > lower_bound)
        )
    )
    max_across_minutes = F.max(drawdown_from()).over(Window.partitionBy(*by))
    with_bound = with_peak(minutes, by).withColumn("bound", max_across_minutes)
    return with_bound.withColumn("is_suspect", is_candidate).drop(
        "bound", "first_time", "last_time"
    )


def _drawdown_candidates(
    ticks: DataFrame, flagged_minutes: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Union all minute ranges with the candidate minutes' per-timestamp ranges, with peaks."""
    timestamp_ranges = ranges_per_timestamp(
        filter_to_periods(ticks, flagged_minutes.filter("is_suspect"), MINUTE, by), by
    )
    intra_minute = with_peak(
        timestamp_ranges, ["period_start", *by], "datetime_created"
    )
    return flagged_minutes.unionByName(intra_minute, allowMissingColumns=True)


def max_drawdown(
    ticks: DataFrame, by: Sequence[str] = (), flagged_minutes: DataFrame | None = None
) -> DataFrame:
    """Compute maxdrawdown (null if no tick pair exists), min_price and max_price per series.

    Prices may be of any numeric type. If the one-minute ranges are already available, pass the
    output of :func:`flag_drawdown_candidates` as ``flagged_minutes`` to skip the first scan.
    """
    if flagged_minutes is None:
        flagged_minutes = materialize(
            flag_drawdown_candidates(price_ranges(ticks, MINUTE, by), by)
        )
    candidates = _drawdown_candidates(ticks, flagged_minutes, by)
    return candidates.groupBy(*by).agg(
        F.max(drawdown_from()).alias("maxdrawdown"), *min_max_aggregates()
    )


def max_drawdown_with_times(ticks: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute maxdrawdown per series, with the timestamps and integer prices of its high and low.

    Ties are broken by the earliest low, then the earliest high.
    """
    pair = F.struct(
        drawdown_from().alias("maxdrawdown"),
        F.col("peak_at").alias("highdate"),
        F.col("peak").alias("high_price"),
        F.col("low_at").alias("lowdate"),
        F.col("min_price").alias("low_price"),
    )
    sort_key = F.when(
        drawdown_from().isNotNull(), F.struct(-drawdown_from(), "low_at", "peak_at")
    )
    flagged_minutes = materialize(
        flag_drawdown_candidates(
            minute_ranges_with_times(ticks, by), by, with_ties=True
        )
    )
    candidates = _drawdown_candidates(ticks, flagged_minutes, by)
    return (
        candidates.groupBy(*by)
        .agg(F.min_by(pair, sort_key).alias("pair"))
        .select(*by, "pair.*")
    )


def merge_drawdown_spans(
    spans: DataFrame, key_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Merge the drawdowns and min/max prices of consecutive spans into one span per key."""
    merged_drawdown = F.max(F.greatest("maxdrawdown", drawdown_from())).alias(
        "maxdrawdown"
    )
    return (
        with_peak(spans, key_cols, order_col)
        .groupBy(*key_cols)
        .agg(merged_drawdown, *min_max_aggregates())
    )


def _with_day(ranges: DataFrame) -> DataFrame:
    return ranges.withColumn("day", period_start("period_start", DAY))


def daily_drawdown_spans(ranges: DataFrame) -> DataFrame:
    """Compute min/max prices and maxdrawdown per UTC ``day``, excluding same-period tick pairs."""
    spans = _with_day(ranges).withColumn("maxdrawdown", F.lit(None))
    return merge_drawdown_spans(spans, ["day"], "period_start")


def drawdown_between_periods(ranges: DataFrame) -> DataFrame:
    """Compute the maxdrawdown of a single series, excluding same-period tick pairs.

    Always returns one row. Using one-second ``ranges`` is equivalent to truncating timestamps
    to the second.
    """
    return merge_drawdown_spans(daily_drawdown_spans(ranges), [], "day").select(
        "maxdrawdown"
    )


def rolling_drawdown(
    ticks: DataFrame, by: Sequence[str] = (), window_duration: timedelta = DAY
) -> DataFrame:
    """Compute drawdown and min/max prices over sliding windows ending on each hour (window_end).

    Windows with no prices are omitted.
    """
    priced_ticks = ticks.filter(F.col("price").isNotNull())
    priced_ticks = priced_ticks.withColumn(
        "hour_start", period_start("datetime_created", HOUR)
    )
    hours_ahead = F.explode(
        F.sequence(F.lit(1), F.lit(count_steps(window_duration, HOUR)))
    )
    windows = (
        max_drawdown(priced_ticks, ["hour_start", *by])
        .withColumn("hours_ahead", hours_ahead)
        .withColumn("window_end", F.col("hour_start") + F.col("hours_ahead") * HOUR)
    )
    return merge_drawdown_spans(windows, ["window_end", *by], "hour_start").select(
        *by, "window_end", "maxdrawdown", "min_price", "max_price"
    )


def daily_summary(ticks: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute OHLC prices and maxdrawdown per series and UTC day (trade_date)."""
    key_cols = [*by, "trade_date"]
    dated_ticks = ticks.withColumn("trade_date", F.col("datetime_created").cast("date"))
    candles = (
        dated_ticks.groupBy(*key_cols)
        .agg(*partial_candle_aggs())
        .select(*key_cols, *ohlc())
    )
    return join_null_safe(
        candles,
        max_drawdown(dated_ticks, key_cols).select(*key_cols, "maxdrawdown"),
        key_cols,
        "left",
    )


def daily_swings(ticks: DataFrame, zone: str = MARKET_ZONE) -> DataFrame:
    """Compute the maximum drawdown, maximum run-up and price range per calendar day in ``zone``."""
    priced_ticks = ticks.filter(F.col("price").isNotNull())
    keyed_ticks = priced_ticks.withColumn(
        "moment", clock_minute_key("datetime_created")
    )
    key_cols = ["trade_date", "sign"]
    sign = F.col("sign")

    # A run-up is a drawdown of the negated price, so one computation yields both.
    def explode_by_sign(df: DataFrame) -> DataFrame:
        with_date = df.withColumn(
            "trade_date", to_local_time("moment", zone).cast("date")
        )
        return with_date.withColumn("sign", F.explode(F.lit([1, -1])))

    signed_bounds = [widen_numeric(name) * sign for name in ("min_price", "max_price")]
    minutes = explode_by_sign(price_ranges(keyed_ticks, MINUTE, ["moment"]))
    minutes = minutes.withColumns(
        {"min_price": F.least(*signed_bounds), "max_price": F.greatest(*signed_bounds)}
    )
    flagged_minutes = materialize(
        flag_drawdown_candidates(merge_price_ranges(minutes, key_cols), key_cols)
    )
    signed_ticks = explode_by_sign(keyed_ticks).withColumn(
        "price", widen_numeric("price") * sign
    )

    swing = F.col("maxdrawdown")
    is_drawdown = sign == 1
    return (
        max_drawdown(signed_ticks, key_cols, flagged_minutes)
        .groupBy("trade_date")
        .agg(
            F.max(F.when(is_drawdown, swing)).alias("maxdrawdown"),
            F.max(F.when(~is_drawdown, swing)).alias("maxrunup"),
            F.max(drawdown_from("max_price")).alias("price_range"),
        )
    )


def _relative_drawdown_bounds() -> tuple[Column, Column]:
    """Return lower and upper bounds on the maximum relative drawdown of a range with a ``peak``."""
    low = F.col("min_price")
    running_high = F.greatest("peak", "max_price")

    # The peak preceding a range's low is between the prior peak and the range's own high. For
    # a negative low, a smaller positive peak gives a larger relative drawdown.
    drop_from_prior = relative_drop("peak", low)
    drop_from_high = relative_drop(running_high, low)
    upper_bound = F.when(low >= 0, drop_from_high).when(
        running_high > 0, F.coalesce(drop_from_prior, F.lit(float("inf")))
    )
    return (
        F.when(drop_from_prior.isNotNull(), F.least(drop_from_prior, drop_from_high)),
        upper_bound,
    )


def daily_relative_drawdown_spans(minutes: DataFrame) -> DataFrame:
    """Compute min/max prices and intraday relative drawdown bounds per UTC day (period_start)."""
    lower_bound, upper_bound = _relative_drawdown_bounds()
    minutes_with_peak = with_peak(_with_day(minutes), ["day"])
    return minutes_with_peak.groupBy(F.col("day").alias("period_start")).agg(
        *min_max_aggregates(),
        F.max(lower_bound).alias("at_least"),
        F.max(upper_bound).alias("at_most"),
    )


def find_candidate_days(days: DataFrame) -> DataFrame:
    """Return the days that may contain the maximum relative drawdown.

    ``days`` is the full output of :func:`daily_relative_drawdown_spans`. Each result row has the
    peak of the preceding days (opening_peak) and a lower ``bound`` on the overall maximum.
    """
    drop_from_prior = relative_drop("peak", "min_price")
    is_non_negative = F.col("min_price") >= 0
    lower_bound, upper_bound = (
        F.when(is_non_negative, F.greatest(drop_from_prior, name)).otherwise(
            loose_bound
        )
        for name, loose_bound in zip(
            ("at_least", "at_most"), _relative_drawdown_bounds()
        )
    )
    global_lower_bound = F.coalesce(
        F.max(lower_bound).over(Window.partitionBy()), F.lit(0)
    )
    candidates = (
        with_peak(days, [])
        .withColumn("bound", global_lower_bound)
        .filter(upper_bound >= F.col("bound"))
    )
    return candidates.select(
        "period_start", F.col("peak").alias("opening_peak"), "bound"
    )


def flag_relative_drawdown_candidates(
    minutes: DataFrame, candidate_days: DataFrame
) -> DataFrame:
    """Flag the candidate minutes within the days returned by :func:`find_candidate_days`.

    This is the relative drawdown counterpart of :func:`flag_drawdown_candidates`.
    """
    joined = _with_day(minutes).join(
        candidate_days.withColumnRenamed("period_start", "day"), "day"
    )
    minutes_with_peak = with_peak(joined, ["day"]).withColumn(
        "peak", F.greatest("peak", "opening_peak")
    )
    return minutes_with_peak.withColumn(
        "is_suspect", _relative_drawdown_bounds()[1] >= F.col("bound")
    )


def max_relative_drawdown(
    ticks: DataFrame, flagged_minutes: DataFrame | None = None
) -> DataFrame:
    """Compute the maximum drawdown of a single series as a fraction of its running peak (mdd).

    Ticks are ordered by time, lsn and price. The running peak includes the current tick and must
    be positive. Returns one row, which also has the peak, price and time of the first tick to
    reach that drawdown. ``flagged_minutes`` works as in :func:`max_drawdown`, but comes from
    :func:`flag_relative_drawdown_candidates`.
    """
    if flagged_minutes is None:
        minutes = materialize(price_ranges(ticks, MINUTE))
        candidate_days = find_candidate_days(daily_relative_drawdown_spans(minutes))
        flagged_minutes = materialize(
            flag_relative_drawdown_candidates(minutes, candidate_days)
        )
    candidates = flagged_minutes.filter("is_suspect")

    # In a minute that sets no new high, only the ticks at its low affect the result.
    price_cutoff = F.when(sets_new_high(), F.col("max_price")).otherwise(
        F.col("min_price")
    )
    filtered_ticks = ticks.filter(
        F.col("price") <= candidates.agg(F.max(price_cutoff)).scalar()
    )
    pruned_ticks = _prune_same_time_ticks(
        filter_to_periods(filtered_ticks, candidates, MINUTE)
    )
    seed_rows = candidates.select("period_start", F.col("peak").alias("price"))
    running_window = Window.partitionBy("period_start").orderBy(
        "datetime_created", "position", "price"
    )
    ticks_with_peak = pruned_ticks.unionByName(seed_rows, allowMissingColumns=True)
    ticks_with_peak = ticks_with_peak.withColumn(
        "peak", F.max("price").over(running_window)
    )

    relative_drawdown = relative_drop("peak", "price")
    result_struct = F.struct(
        relative_drawdown.alias("mdd"),
        F.col("peak").alias("peak_price"),
        F.col("price").alias("low_price"),
        F.col("datetime_created").alias("lowdate"),
    )
    # Twenty decimal places distinguish any two ratios of 32-bit integers; doubles cannot.
    price_to_peak = F.col("price").cast("decimal(30,20)") / F.col("peak")
    return (
        ticks_with_peak.filter(
            F.col("datetime_created").isNotNull() & (F.col("peak") > 0)
        )
        .agg(
            F.min_by(
                result_struct, F.struct(price_to_peak, "datetime_created", "peak")
            ).alias("found")
        )
        .select("found.*")
    )


def _prune_same_time_ticks(priced_ticks: DataFrame) -> DataFrame:
    """Drop redundant ticks at each timestamp; a frequently updated row can have arbitrarily many.

    For each positive price, the first tick can raise the peak and the last has the largest
    drawdown. The ticks in between do not affect the result.
    """
    price, position = F.col("price"), F.struct("lsn")
    boundary_positions = F.array_distinct(F.array(F.min(position), F.max(position)))
    return (
        priced_ticks.groupBy(
            "datetime_created", price, F.when(price <= 0, F.col("lsn"))
        )
        .agg(boundary_positions.alias("ends"))
        .select("datetime_created", price, F.explode("ends").alias("position"))
        .withColumn("period_start", period_start("datetime_created", MINUTE))
    )
