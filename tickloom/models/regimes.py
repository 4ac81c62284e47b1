"""Cluster hourly candles into market regimes, ordered from low to high volatility."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.prices import relative_drop, widen_numeric
from tickloom.functions.times import HOUR, period_start
from tickloom.sources.folders import materialize

FEATURES = ("hour_return", "range_ratio")


def build_candle_features(ticks: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the return and relative range per series for hours with two or more positive prices.

    Tick timestamps must be unique within a series.
    """
    open_price = F.min_by("price", "datetime_created")
    close_price = F.max_by("price", "datetime_created")
    hourly_features = (
        ticks.filter(F.col("price") > 0)
        .groupBy(*by, period_start("datetime_created", HOUR).alias("hour_start"))
        .agg(
            ((widen_numeric(close_price) - open_price) / open_price).alias(
                "hour_return"
            ),
            relative_drop(F.max("price"), F.min("price")).alias("range_ratio"),
            F.count("*").alias("tick_count"),
        )
    )
    return hourly_features.filter(F.col("tick_count") >= 2).drop("tick_count")


def label_regimes(
    ticks: DataFrame, by: Sequence[str], n_regimes: int = 4, seed: int = 7
) -> DataFrame:
    """Return the hourly features with ``regime``, the k-means cluster of their standardized values.

    There are at most ``n_regimes`` regimes, numbered from 0 by ascending mean range.
    """
    hourly_features = materialize(
        build_candle_features(ticks, by).sortWithinPartitions(*by, "hour_start")
    )
    feature_stats = hourly_features.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in FEATURES)
    ).first()
    if not any(stddev for _, stddev in feature_stats):
        return hourly_features.withColumn("regime", F.lit(0))

    scaled_features = [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, feature_stats)
    ]
    assembled = hourly_features.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    clustered = (
        KMeans(k=n_regimes, seed=seed, maxIter=100, tol=5e-3)
        .fit(assembled)
        .transform(assembled)
    )

    mean_ranges = (
        clustered.groupBy("prediction").agg(F.avg("range_ratio")).take(n_regimes)
    )
    clusters_by_range = [
        cluster for cluster, _ in sorted(mean_ranges, key=lambda row: row[::-1])
    ]
    regime = F.array_position(F.lit(clusters_by_range), F.col("prediction")) - 1
    return clustered.select(
        *hourly_features.columns, regime.cast("int").alias("regime")
    )
