"""Forecast the next hourly price range of each series."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.prices import relative_drop
from tickloom.functions.times import DAY, HOUR, duration_micros, to_micros, utc_column
from tickloom.operators.ranges import price_ranges
from tickloom.sources.folders import materialize

FEATURES = (
    # The series' range in the previous hour, its square root (less sensitive to outliers), and
    # that hour's log tick count.
    "previous_range",
    "previous_root",
    "previous_activity",
    # The mean and median range across all series in the previous hour.
    "market_mean",
    "market_median",
    # The series' mean range over the trailing week.
    "usual_range",
)


def build_range_examples(ticks: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return actual_range and lagged features for each hour whose previous hour has prices.

    The range is ``(max - min) / max`` over the hour's positive prices.
    """
    log_tick_count = F.log(F.count("*")).alias("activity")
    hourly_ranges = price_ranges(
        ticks.filter(F.col("price") > 0), HOUR, by, [log_tick_count]
    ).select(
        *by,
        F.col("period_start").alias("hour_start"),
        relative_drop("max_price", "min_price").alias("actual_range"),
        "activity",
    )
    actual_range = F.col("actual_range")
    market_window = Window.partitionBy("hour_start")
    with_market_stats = hourly_ranges.withColumns(
        {
            "mean": F.avg(actual_range).over(market_window),
            "median": F.median(actual_range).over(market_window),
        }
    )
    series_window = Window.partitionBy(*by).orderBy(to_micros("hour_start"))
    examples = with_market_stats.select(
        *by,
        "hour_start",
        actual_range,
        (F.lag("hour_start").over(series_window) == F.col("hour_start") - HOUR).alias(
            "is_adjacent"
        ),
        F.lag(actual_range).over(series_window).alias("previous_range"),
        F.lag(F.sqrt(actual_range)).over(series_window).alias("previous_root"),
        F.lag("activity").over(series_window).alias("previous_activity"),
        F.lag("mean").over(series_window).alias("market_mean"),
        F.lag("median").over(series_window).alias("market_median"),
        F.avg(actual_range)
        .over(series_window.rangeBetween(-duration_micros(7 * DAY), -1))
        .alias("usual_range"),
    )
    return examples.filter("is_adjacent").drop("is_adjacent")


def fit_range_model(train_df: DataFrame) -> Column:
    """Fit a least-squares model and return its forecast as an expression over ``FEATURES``.

    The forecast is null if the training set is empty.
    """
    if train_df.isEmpty():
        return F.lit(None).cast("double")
    assembled = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(train_df)
    # Light regularization keeps the fit stable with collinear features, as with a single series.
    model = LinearRegression(labelCol="actual_range", regParam=1e-6).fit(assembled)
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(FEATURES, model.coefficients)
    )
    return F.least(
        F.greatest(sum(terms, F.lit(model.intercept)), F.lit(0.0)), F.lit(1.0)
    )


def forecast_ranges(
    ticks: DataFrame, by: Sequence[str], train_before: datetime
) -> DataFrame:
    """Train on hours before ``train_before`` and forecast the range of the remaining hours."""
    examples = materialize(build_range_examples(ticks, by))
    is_training = F.col("hour_start") < utc_column(train_before)
    forecast = fit_range_model(examples.filter(is_training)).alias("predicted_range")
    scoring_df = examples.filter(~is_training)
    return scoring_df.select(
        *by, "hour_start", "previous_range", "actual_range", forecast
    )
