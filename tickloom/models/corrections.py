"""Predict the probability that a new tick's price will be corrected later."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import FIVE_MINUTES, HOUR, period_start, utc_column
from tickloom.operators.lookups import prepare_lookup_table
from tickloom.operators.outliers import median_prices
from tickloom.sources.folders import materialize

# Each feature is a price's absolute deviation from the period's median initial price, divided by
# the larger of the two. This keeps it between 0 and 1 even for extreme outliers.
FEATURE_PERIODS = {"off_hour": HOUR, "off_five_minutes": FIVE_MINUTES}

# Examples with equal features after rounding to this step become one weighted training row.
GRID_STEP = 0.001


def build_correction_examples(ticks: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each source row's first positive price, its features and the ``corrected`` label.

    Features use only initial prices to avoid label leakage.
    """
    price = F.col("price")
    labelled = (
        ticks.filter((price > 0) & F.col("lsn").isNotNull())
        .groupBy("datetime_created", *by)
        .agg(
            F.min(F.struct("lsn", price))["price"].alias("price"),
            (F.min(price) != F.max(price)).alias("corrected"),
        )
    )
    examples = initial_prices = materialize(labelled)
    for feature, width in FEATURE_PERIODS.items():
        period = period_start("datetime_created", width)
        median = F.col("median_price")
        medians = prepare_lookup_table(
            median_prices(initial_prices.withColumn("period", period), "period")
        )
        deviation = (F.abs(price - median) / F.greatest(price, median)).alias(feature)
        with_median = examples.withColumn("period", period).join(medians, "period")
        examples = with_median.select(*examples.columns, deviation)
    return examples


def fit_risk_model(train_df: DataFrame) -> Column:
    """Fit a logistic regression and return its probability as an expression over the features.

    Training runs on a grid of binned counts whose size is independent of the number of examples.
    If either class is missing, the smoothed correction rate is returned instead.
    """
    features = list(FEATURE_PERIODS)
    binned_features = [
        (F.rint(F.col(name) / GRID_STEP) * GRID_STEP).alias(name) for name in features
    ]
    bin_counts = materialize(
        train_df.groupBy(
            *binned_features, F.col("corrected").cast("int").alias("label")
        ).count()
    )
    n_total, n_corrected = bin_counts.agg(
        F.zeroifnull(F.sum("count")),
        F.zeroifnull(F.sum(F.col("count") * F.col("label"))),
    ).first()
    if n_corrected in (0, n_total):
        return F.lit((n_corrected + 1) / (n_total + 2))

    assembled = VectorAssembler(inputCols=features, outputCol="features").transform(
        bin_counts
    )
    model = LogisticRegression(weightCol="count", regParam=0.01, tol=1e-4).fit(
        assembled
    )
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(features, model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def score_corrections(
    ticks: DataFrame, by: Sequence[str], train_before: datetime
) -> DataFrame:
    """Train on rows dated before ``train_before`` and predict ``risk`` for the remaining rows."""
    examples = build_correction_examples(ticks, by)
    is_training = F.col("datetime_created") < utc_column(train_before)
    risk = fit_risk_model(examples.filter(is_training)).alias("risk")
    return examples.filter(~is_training).select(
        *by, "datetime_created", "price", "corrected", risk
    )
