"""Price outlier detection and outlier-robust price bands.

Prices are integers with many repeated values, so exact statistics are computed from a histogram
with one row per period and distinct price.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.prices import widen_numeric
from tickloom.functions.times import FIVE_MINUTES, HOUR, period_start
from tickloom.operators.lookups import prepare_lookup_table
from tickloom.operators.ranges import min_max_aggregates
from tickloom.sources.folders import IterationStore

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# Clipping usually converges in a few passes, so this many share one shuffle and convergence check.
PASSES_PER_CHECK = 6


def price_histogram(ticks: DataFrame, period: Column) -> DataFrame:
    """Count ticks per period and non-null price."""
    priced = ticks.filter(F.col("price").isNotNull())
    return priced.groupBy(period, "price").agg(F.count("*").alias("ticks"))


def median_prices(ticks: DataFrame, period_col: str) -> DataFrame:
    """Compute the exact median_price and the tick_count for each value of ``period_col``."""
    window = Window.partitionBy(period_col)
    cumulative_counts = price_histogram(ticks, F.col(period_col)).withColumns(
        {
            "up_to": F.sum("ticks").over(window.orderBy("price")),
            "all": F.sum("ticks").over(window),
        }
    )
    midpoint_offset = 2 * F.col("up_to") - F.col("all")
    lower = F.min(F.when(midpoint_offset >= 0, widen_numeric("price")))
    upper = F.min(F.when(midpoint_offset > 0, widen_numeric("price")))
    return cumulative_counts.groupBy(period_col).agg(
        ((lower + upper) / 2).alias("median_price"), F.sum("ticks").alias("tick_count")
    )


def find_off_market_ticks(
    ticks: DataFrame,
    by: Sequence[str],
    tolerance: float = 0.025,
    interval: timedelta = FIVE_MINUTES,
    min_ticks: int = 3,
) -> DataFrame:
    """Find distinct ticks deviating more than ``tolerance`` from the period's cross-series median.

    Periods with fewer than ``min_ticks`` ticks or a non-positive median are skipped.
    """
    price = F.col("price")
    median = F.col("median_price")
    period = period_start("datetime_created", interval)
    quotes = ticks.filter(price.isNotNull()).select("datetime_created", *by, price)
    medians = median_prices(quotes.distinct().withColumn("period", period), "period")
    medians = prepare_lookup_table(
        medians.filter((F.col("tick_count") >= min_ticks) & (median > 0))
    )

    # Use an integer ratio so rounding error cannot flag a price exactly at the tolerance.
    threshold = Fraction(str(tolerance))
    is_outlier = (
        F.abs(price - median) * threshold.denominator > median * threshold.numerator
    )
    deviation = ((price - median) / median).alias("deviation")
    outliers = (
        quotes.withColumn("period", period).join(medians, "period").filter(is_outlier)
    )
    return outliers.select(*by, "datetime_created", price, median, deviation).distinct()


def hourly_price_quantiles(
    ticks: DataFrame, percentiles: Sequence[int] = (5, 50, 95)
) -> DataFrame:
    """Compute approximate price percentiles per UTC hour, in columns named like p05.

    Every estimate is a price observed in that hour.
    """
    quantiles = [pct / 100 for pct in percentiles]
    hourly_stats = (
        ticks.filter(F.col("price").isNotNull())
        .groupBy(period_start("datetime_created", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("tick_count"),
            F.percentile_approx("price", quantiles, QUANTILE_ACCURACY).alias("prices"),
        )
    )
    percentile_cols = [
        F.col("prices")[i].alias(f"p{pct:02d}") for i, pct in enumerate(percentiles)
    ]
    return hourly_stats.select("hour_start", "tick_count", *percentile_cols)


def sigma_clipped_hourly_prices(ticks: DataFrame, num_stddevs: int = 3) -> DataFrame:
    """Compute each UTC hour's price range and mean after sigma clipping to convergence.

    Each pass drops prices strictly more than ``num_stddevs`` standard deviations from the mean of
    the remaining prices. The ticks are read once; all passes run over their histogram.
    """
    if num_stddevs < 1:
        raise ValueError(
            "with less than one deviation, all prices of an hour could be discarded"
        )
    hour_window = Window.partitionBy("hour_start")
    price = F.col("price").cast("decimal(10,0)")
    count = F.col("ticks")
    moments = {
        "size": F.sum(count).over(hour_window),
        "total": F.sum(price * count).over(hour_window),
        "squares": F.sum(price * price * count).over(hour_window),
    }
    is_inlier = _is_within_stddevs(num_stddevs, price, *map(F.col, moments))

    histogram = price_histogram(
        ticks, period_start("datetime_created", HOUR).alias("hour_start")
    )
    histogram = histogram.withColumn("first_size", moments["size"])
    iteration_store = IterationStore()
    while True:
        for _ in range(PASSES_PER_CHECK):
            histogram = histogram.withColumns(moments).filter(is_inlier)
        histogram = iteration_store.stage(histogram)
        hourly_stats = histogram.groupBy("hour_start", "size").agg(
            F.sum(count).alias("kept_count"),
            (F.max("first_size") - F.sum(count)).alias("dropped_count"),
            *min_max_aggregates("price", "price"),
            (F.max("total").cast("double") / F.col("size")).alias("mean_price"),
        )
        if hourly_stats.filter("kept_count < size").isEmpty():
            return hourly_stats.drop("size")


def _is_within_stddevs(
    num_stddevs: int, price: Column, count: Column, total: Column, sum_squares: Column
) -> Column:
    """Check, in exact arithmetic, that a price is within k standard deviations of the mean.

    With k = ``num_stddevs`` and n prices with sum T and sum of squares Q, a price p qualifies if
    n p^2 - 2 p T + (1 + k^2) T^2 / n <= k^2 Q. Since T^2 can overflow Spark's widest decimal, T is
    decomposed as m n + r, which turns T^2 / n into m (T + r) + r^2 / n. All other terms are
    integers, so rounding the fractional term up does not change the result.
    """
    quotient = F.call_function("div", total, count)
    remainder = total % count
    factor = 1 + num_stddevs**2
    remainder_term = F.call_function(
        "div", factor * remainder * remainder + count - 1, count
    )
    mean_term = factor * (total + remainder) * quotient + remainder_term
    return (
        price * price * count - 2 * price * total + mean_term
        <= num_stddevs**2 * sum_squares
    )
