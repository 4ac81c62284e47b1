"""Machine learning models trained on the stored historical data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.models.corrections import score_corrections
from tickloom.models.ranges import forecast_ranges
from tickloom.models.regimes import label_regimes
from tickloom.plans.export import PER_SERVER, read_stored_ticks
from tickloom.sources.tables import read_table

TRAIN_BEFORE = datetime(2024, 11, 1)


def range_forecast(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Forecast the width of each server's next hourly price range from earlier candles."""
    return forecast_ranges(
        read_table(spark, data_dir, "holding"), PER_SERVER, train_before
    )


def market_regimes(spark: SparkSession, data_dir: str, count: int = 4) -> DataFrame:
    """Cluster hourly candles by return and range into regimes, from low to high volatility."""
    return label_regimes(read_table(spark, data_dir, "holding"), PER_SERVER, count)


def correction_risk(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Score how likely each new tick is to have its price corrected."""
    return score_corrections(
        read_stored_ticks(spark, data_dir), PER_SERVER, train_before
    )
