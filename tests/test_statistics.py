"""Test outlier clipping, smoothing and trailing windows against reference implementations."""

from __future__ import annotations

import random
from fractions import Fraction
from statistics import fmean, mean, pvariance

import pytest

from tests import awkward
from tests.support import (
    INT_MAX,
    INT_MIN,
    assert_rows,
    time_at,
    make_df,
    group_by_key,
    collect_rows,
    run_sql,
    make_tick,
)
from tickloom.functions.times import MINUTE
from tickloom.operators import outliers, returns, trailing
from tickloom.operators.ranges import price_ranges
from tickloom.plans.sql_parts import HOUR_START
from tickloom.plans.statistics import clipped_hourly_range

GROUP_KEYS = ["server_name"]

SIGMA_CLIP_CASES = {
    "one price": [5],
    "level": [7] * 20,
    "exactly at the limit": [0] * 9 + [10],
    "just beyond the limit": [0] * 10 + [10],
    "one outlier per pass": [1] * 30 + [4**power for power in range(1, 16)],
    "ends of the range": [INT_MAX] * 40 + [INT_MAX - 1] * 3 + [INT_MIN],
    "both tails": [*range(-20, 21), -500, 300, None, None],
}


def reference_sigma_clip(prices: list[int | None]) -> tuple:
    remaining = non_null_prices = [
        Fraction(price) for price in prices if price is not None
    ]
    while True:
        mean_price, variance = mean(remaining), pvariance(remaining)
        inliers = [
            price for price in remaining if (price - mean_price) ** 2 <= 9 * variance
        ]
        if inliers == remaining:
            outlier_count = len(non_null_prices) - len(remaining)
            return (
                len(remaining),
                outlier_count,
                int(min(remaining)),
                int(max(remaining)),
                fmean(remaining),
            )
        remaining = inliers


def test_sigma_clipping_iterates_until_convergence(spark):
    rng = random.Random(1)
    boundary_cases = [
        [
            base_price + delta
            for delta in rng.choices(range(-2, 3), [1, 2, 30, 2, 1], k=size)
        ]
        for base_price in (INT_MIN + 2, -1, 0, 1000, INT_MAX - 2)
        for size in range(8, 60)
    ]
    cases = [*SIGMA_CLIP_CASES.values(), *boundary_cases]
    prices_by_hour = {time_at(60 * i): prices for i, prices in enumerate(cases)}
    ticks = [
        make_tick(hour, price)
        for hour, prices in prices_by_hour.items()
        for price in prices
    ]
    result_df = outliers.sigma_clipped_hourly_prices(
        make_df(spark, [*ticks, make_tick(time_at(-1), None)])
    )
    assert_rows(
        result_df,
        [
            (hour, *reference_sigma_clip(prices))
            for hour, prices in prices_by_hour.items()
        ],
    )


@pytest.mark.parametrize("export", ["sample", "awkward"])
def test_sigma_clipping_matches_reference_on_export(spark, exports, export):
    query = f"SELECT {HOUR_START}, list(price) FROM raw_ticks WHERE price IS NOT NULL"
    hourly_prices = collect_rows(run_sql(f"{query} GROUP BY ALL", exports[export]))
    result_df = clipped_hourly_range(spark, exports[export])
    assert_rows(
        result_df,
        [(hour, *reference_sigma_clip(prices)) for hour, prices in hourly_prices],
    )


def test_price_exactly_at_tolerance_is_not_off_market(spark):
    prices = [974, 975, 1000, 1025, 1026]
    ticks = [
        make_tick(time_at(0, second), price) for second, price in enumerate(prices)
    ]
    result_df = outliers.find_off_market_ticks(
        make_df(spark, ticks + ticks[:1] * 9), GROUP_KEYS
    )
    assert_rows(
        result_df.select("price", "median_price"), [(974, 1000.0), (1026, 1000.0)]
    )


@pytest.mark.parametrize(("weight", "minutes"), [(0.1, 12_000), (0.9, 800)])
def test_ema_is_continuous_across_blocks(spark, weight, minutes):
    prices = random.Random(1).choices([1, 900, 1100, INT_MAX], k=minutes)
    ticks, expected, ema = [], [], prices[0]
    for i, price in enumerate(prices):
        ema = weight * price + (1 - weight) * ema
        ticks.append(make_tick(time_at(3 * i, 30), price))
        expected.append(("alpha", time_at(3 * i), price, ema))
    assert_rows(
        returns.minute_close_ema(make_df(spark, ticks), GROUP_KEYS, weight), expected
    )


@pytest.mark.parametrize("span", [2 * MINUTE, 60 * MINUTE], ids=str)
def test_trailing_extremes_use_inclusive_window_bounds(spark, span):
    series = [
        awkward.generate_tick_series(seed, one_per_instant=True) for seed in range(40)
    ]
    expected = []
    for ticks in series:
        for current in ticks:
            window_prices = [
                tick.price
                for tick in ticks
                if current.time - span <= tick.time <= current.time
            ]
            prices = [price for price in window_prices if price is not None] or [None]
            expected.append((*current, min(prices), max(prices), len(window_prices)))
    ticks_df = make_df(spark, [tick for ticks in series for tick in ticks])
    assert_rows(trailing.with_trailing_extremes(ticks_df, GROUP_KEYS, span), expected)


@pytest.mark.parametrize("span", [2 * MINUTE, 60 * MINUTE], ids=str)
def test_drawdown_alerts_use_strictly_earlier_prices_in_window(spark, span):
    all_ticks = [
        tick for seed in range(60) for tick in awkward.generate_tick_series(seed)
    ]
    positive_ticks = [tick for tick in all_ticks if tick.price and tick.price > 0]
    expected = set()
    for ticks in group_by_key(positive_ticks, lambda tick: tick.server).values():
        for current in ticks:
            prior_prices = [
                tick.price
                for tick in ticks
                if current.time - span <= tick.time < current.time
            ]
            if 100 * current.price <= 97 * (peak := max(prior_prices, default=0)):
                expected.add(
                    (
                        current.server,
                        current.time,
                        current.price,
                        peak,
                        peak - current.price,
                    )
                )
    ticks_df = make_df(spark, positive_ticks)
    minute_ranges_df = price_ranges(ticks_df, MINUTE, GROUP_KEYS)
    candidates_df = trailing.find_candidate_minutes(
        minute_ranges_df, minute_ranges_df, GROUP_KEYS, 3, span
    )
    assert_rows(
        trailing.detect_drawdown_alerts(ticks_df, candidates_df, GROUP_KEYS, 3, span),
        expected,
    )
