"""Tests that compare models with simple baselines on held-out data and check for data leakage."""

from __future__ import annotations

import random
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame

from tests.support import (
    INT_MAX,
    assert_rows,
    time_at,
    make_df,
    collect_rows,
    run_sql,
    make_tick,
)
from tickloom.models.corrections import score_corrections
from tickloom.models.ranges import forecast_ranges
from tickloom.models.regimes import FEATURES, label_regimes
from tickloom.plans import learning

GROUP_KEYS = ["server_name"]
INVALID_PRICE_TICKS = [
    make_tick(time_at(minute, 7), price) for minute, price in enumerate([None, 0, -5])
]

RANGE_EXAMPLES_SQL = """
WITH hours AS (
    SELECT server_name, date_trunc('hour', datetime_created) AS hour_start,
           (max(price) - min(price)) / max(price) AS actual_range
    FROM holding WHERE price > 0 GROUP BY ALL)
SELECT server_name, hour_start, previous_range, actual_range
FROM hours JOIN (SELECT server_name, hour_start + INTERVAL 1 HOUR AS hour_start,
                        actual_range AS previous_range FROM hours) USING (server_name, hour_start)
"""

CANDLE_FEATURES_SQL = """
SELECT server_name, date_trunc('hour', datetime_created) AS hour_start,
       arg_max(price, datetime_created) / arg_min(price, datetime_created) - 1 AS hour_return,
       (max(price) - min(price)) / max(price) AS range_ratio
FROM holding WHERE price > 0 GROUP BY ALL HAVING count(*) >= 2
"""

CORRECTION_EXAMPLES_SQL = """
SELECT server_name, datetime_created, first(price ORDER BY lsn, price) AS price,
       count(DISTINCT price) > 1 AS corrected
FROM raw_ticks WHERE price > 0 AND lsn IS NOT NULL GROUP BY ALL
"""


def as_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_range_forecast_beats_linear_baseline_on_previous_range(
    spark, large_sample_dir
):
    examples = run_sql(RANGE_EXAMPLES_SQL, large_sample_dir).to_pandas()
    training = examples[examples.hour_start < learning.TRAIN_BEFORE]
    linear_baseline = np.polynomial.Polynomial.fit(
        training.previous_range, training.actual_range, 1
    )

    predictions = as_pandas(learning.range_forecast(spark, large_sample_dir))
    rank_correlations = predictions.select_dtypes(float).rank().corr().actual_range

    def mean_squared_error(forecast: pd.Series) -> float:
        return ((forecast - predictions.actual_range) ** 2).mean()

    assert len(predictions) == len(examples) - len(training)
    assert predictions.predicted_range.between(0, 1).all()
    assert mean_squared_error(predictions.predicted_range) < mean_squared_error(
        linear_baseline(predictions.previous_range)
    )
    assert rank_correlations.predicted_range > rank_correlations.previous_range


def test_range_forecast_has_no_leakage_from_target_hour(spark):
    rng = random.Random(1)
    history = [
        make_tick(time_at(30 * step), rng.randint(900, 1100), server=server)
        for step in range(60)
        for server in ("alpha", "beta")
    ]

    def run_forecast(ticks):
        return forecast_ranges(
            make_df(spark, ticks), GROUP_KEYS, time_at(60 * 25)
        ).drop("actual_range")

    expected = collect_rows(run_forecast(history))
    assert len(expected) == 10
    assert_rows(
        run_forecast(
            [*history, *INVALID_PRICE_TICKS, make_tick(time_at(60 * 29 + 1), INT_MAX)]
        ),
        expected,
    )


def test_range_forecast_is_null_without_training_data(spark, awkward_dir):
    actual = learning.range_forecast(
        spark, awkward_dir, train_before=datetime(2000, 1, 1)
    )
    expected_sql = f"SELECT *, NULL AS predicted_range FROM ({RANGE_EXAMPLES_SQL})"
    assert_rows(actual, run_sql(expected_sql, awkward_dir))


@pytest.mark.parametrize("export", ["sample_dir", "awkward_dir"])
def test_regimes_have_lower_inertia_than_range_quartiles(spark, request, export):
    data_dir = request.getfixturevalue(export)
    result = learning.market_regimes(spark, data_dir)
    assert_rows(result.drop("regime"), run_sql(CANDLE_FEATURES_SQL, data_dir))

    predictions = as_pandas(result).sort_values(
        ["range_ratio", "server_name", "hour_start"]
    )
    features = predictions[list(FEATURES)]
    scaled_features = (features - features.mean()) / features.std(ddof=0)

    def compute_inertia(labels) -> float:
        return (
            ((scaled_features - scaled_features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = scaled_features.groupby(predictions.regime).mean()
    distances = np.linalg.norm(
        scaled_features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert centroids.range_ratio.is_monotonic_increasing
    assert (distances.argmin(axis=1) == predictions.regime).mean() >= 0.95
    assert compute_inertia(predictions.regime) < compute_inertia(
        np.arange(len(predictions)) * 4 // len(predictions)
    )


@pytest.mark.parametrize(
    ("closes", "regimes"),
    [([110] * 3, [0, 0, 0]), ([150, 100, 150, 100, 100], [1, 0, 1, 0, 0])],
    ids=["one kind", "two kinds"],
)
def test_regime_count_does_not_exceed_distinct_feature_vectors(spark, closes, regimes):
    ticks = [
        make_tick(time_at(60 * hour + minute), price)
        for hour, close in enumerate(closes)
        for minute, price in enumerate([100, close])
    ]
    actual = label_regimes(
        make_df(spark, ticks + INVALID_PRICE_TICKS), GROUP_KEYS
    ).select("hour_start", "regime")
    assert_rows(
        actual, [(time_at(60 * hour), regime) for hour, regime in enumerate(regimes)]
    )


def test_correction_risk_auc_is_comparable_to_median_deviation_baseline(
    spark, large_sample_dir
):
    examples = run_sql(CORRECTION_EXAMPLES_SQL, large_sample_dir).to_pandas()
    medians = examples.groupby(examples.datetime_created.dt.floor("h")).price.transform(
        "median"
    )
    examples["distance"] = (examples.price / medians - 1).abs()
    held_out = examples[examples.datetime_created >= learning.TRAIN_BEFORE]
    baseline_auc = area_under_curve(held_out.distance, held_out.corrected)

    predictions = as_pandas(learning.correction_risk(spark, large_sample_dir))
    assert (len(predictions), predictions.corrected.sum()) == (
        len(held_out),
        held_out.corrected.sum(),
    )
    assert predictions.risk.between(0, 1).all()
    assert (
        area_under_curve(predictions.risk, predictions.corrected) >= baseline_auc - 0.02
    )


def test_correction_risk_has_no_target_leakage(spark):
    original_ticks = [
        make_tick(time_at(minute), 1200 if minute % 10 == 3 else 1000)
        for minute in range(240)
    ]
    corrections = [
        tick._replace(price=1000, lsn=2)
        for tick in original_ticks
        if tick.price == 1200
    ]

    def score_ticks(ticks):
        return score_corrections(make_df(spark, ticks), GROUP_KEYS, time_at(180)).drop(
            "corrected"
        )

    pre_correction_scores = collect_rows(
        score_ticks(
            original_ticks + [tick for tick in corrections if tick.time < time_at(180)]
        )
    )
    assert all(
        (risk > 0.5) == (price == 1200) for *_, price, risk in pre_correction_scores
    )
    assert_rows(
        score_ticks(original_ticks + corrections + INVALID_PRICE_TICKS),
        pre_correction_scores,
    )


def test_correction_risk_defaults_to_one_half_without_training_data(spark, awkward_dir):
    actual = learning.correction_risk(
        spark, awkward_dir, train_before=datetime(2000, 1, 1)
    )
    expected_sql = f"SELECT *, 0.5::DOUBLE AS risk FROM ({CORRECTION_EXAMPLES_SQL})"
    assert_rows(actual, run_sql(expected_sql, awkward_dir))
