"""Test the drawdown operators against a brute-force comparison of all tick pairs."""

from __future__ import annotations

from datetime import timedelta
from fractions import Fraction
from itertools import accumulate

import pytest

from tests import awkward
from tests.support import (
    INT_MAX,
    INT_MIN,
    Tick,
    assert_rows,
    time_at,
    floor,
    make_df,
    group_by_key,
    make_tick,
)
from tickloom.functions.times import HOUR, SECOND
from tickloom.operators import drawdown, falls, lookups
from tickloom.operators.ranges import price_ranges

GROUP_KEYS = ["server_name"]
SERIES = {f"s{seed}": awkward.generate_tick_series(seed) for seed in range(120)}
ALL_TICKS = [tick for ticks in SERIES.values() for tick in ticks]


def priced(ticks: list[Tick]) -> list[Tick]:
    return sorted((tick for tick in ticks if tick.price is not None), key=Tick.order)


def brute_force_drawdowns(ticks: list[Tick]) -> list[tuple[int, Tick, Tick]]:
    ticks = priced(ticks)
    pairs = (
        (peak, trough) for peak in ticks for trough in ticks if peak.time < trough.time
    )
    return [(peak.price - trough.price, peak, trough) for peak, trough in pairs]


def expected_summary(ticks: list[Tick]) -> tuple:
    prices = [tick.price for tick in priced(ticks)]
    max_drawdown = max(
        (depth for depth, _, _ in brute_force_drawdowns(ticks)), default=None
    )
    return max_drawdown, min(prices, default=None), max(prices, default=None)


def truncate_to_seconds(ticks: list[Tick]) -> list[Tick]:
    return [tick._replace(time=floor(tick.time, SECOND)) for tick in ticks]


def test_drawdown_is_signed_avoids_overflow_and_requires_distinct_timestamps(spark):
    rising = [
        make_tick(time_at(minute), price)
        for minute, price in enumerate([1000, 1005, 1015, 1025])
    ]
    simultaneous = [make_tick(time_at(), price, server="together") for price in (9, 1)]
    extreme = [
        make_tick(time_at(), INT_MAX, server="extreme"),
        make_tick(time_at(0, 0, 1), INT_MIN, server="extreme"),
    ]
    actual_df = drawdown.max_drawdown(
        make_df(spark, rising + simultaneous + extreme), GROUP_KEYS
    )
    assert_rows(
        actual_df.select("server_name", "maxdrawdown"),
        [("alpha", -5), ("together", None), ("extreme", 2**32 - 1)],
    )


@pytest.mark.parametrize(
    "exceeded", [None, "BROADCAST_ROWS", "MAX_LISTED_HOURS", "MAX_RANGES"]
)
def test_max_drawdown_is_exact_below_and_above_lookup_limits(
    spark, monkeypatch, exceeded
):
    if exceeded:
        monkeypatch.setattr(lookups, exceeded, 1)
    expected = [(name, *expected_summary(ticks)) for name, ticks in SERIES.items()]
    assert_rows(drawdown.max_drawdown(make_df(spark, ALL_TICKS), GROUP_KEYS), expected)


def test_max_drawdown_with_times_breaks_ties_by_earliest_trough_then_peak(spark):
    def find_max_drawdown(ticks):
        pairs = sorted(
            brute_force_drawdowns(ticks),
            key=lambda pair: (-pair[0], pair[2].time, pair[1].time),
        )
        candidates = (
            (depth, peak.time, peak.price, trough.time, trough.price)
            for depth, peak, trough in pairs
        )
        return next(candidates, (None,) * 5)

    expected = [(name, *find_max_drawdown(ticks)) for name, ticks in SERIES.items()]
    assert_rows(
        drawdown.max_drawdown_with_times(make_df(spark, ALL_TICKS), GROUP_KEYS),
        expected,
    )


def test_rolling_drawdown_only_pairs_ticks_in_same_window(spark):
    window_size, expected = timedelta(hours=2), []
    for name, ticks in SERIES.items():
        window_ends = {
            floor(tick.time, HOUR) + offset
            for tick in priced(ticks)
            for offset in (HOUR, window_size)
        }
        for end in window_ends:
            window_ticks = [
                tick for tick in ticks if end - window_size <= tick.time < end
            ]
            expected.append((name, end, *expected_summary(window_ticks)))
    assert_rows(
        drawdown.rolling_drawdown(make_df(spark, ALL_TICKS), GROUP_KEYS, window_size),
        expected,
    )


def test_running_drawdown_uses_first_occurrence_of_prior_peak(spark):
    expected = []
    for name, ticks in SERIES.items():
        for time, current_ticks in group_by_key(
            priced(ticks), lambda tick: tick.time
        ).items():
            min_price = min(tick.price for tick in current_ticks)
            prior_ticks = [tick for tick in priced(ticks) if tick.time < time]
            peak = max(prior_ticks, key=lambda tick: tick.price, default=None)
            drawdown_fields = (
                (peak.time, peak.price, peak.price - min_price)
                if peak
                else (None, None, None)
            )
            expected.append((name, time, min_price, *drawdown_fields))
    assert_rows(falls.running_drawdown(make_df(spark, ALL_TICKS), GROUP_KEYS), expected)


def test_episodes_span_peak_to_recovery(spark):
    series = [
        awkward.generate_tick_series(seed, one_per_instant=True) for seed in range(120)
    ]
    expected = []
    for ticks in map(priced, series):
        running_max = accumulate((tick.price for tick in ticks), max)
        peak_indices = [
            i for i, max_price in enumerate(running_max) if ticks[i].price == max_price
        ]
        for start, end in zip(peak_indices, [*peak_indices[1:], None]):
            peak = ticks[start]
            episode_ticks = ticks[start + 1 : end]
            if episode_ticks:
                trough = min(episode_ticks, key=lambda tick: tick.price)
                drawdown_fields = (
                    peak.time,
                    peak.price,
                    trough.time,
                    trough.price,
                    peak.price - trough.price,
                )
                expected.append(
                    (
                        peak.server,
                        *drawdown_fields,
                        len(episode_ticks),
                        end and ticks[end].time,
                    )
                )
    ticks_df = make_df(spark, [tick for ticks in series for tick in ticks])
    assert_rows(falls.episodes(ticks_df, GROUP_KEYS), expected)


@pytest.mark.parametrize("name", list(SERIES)[:8])
def test_drawdown_between_periods_never_pairs_ticks_in_same_second(spark, name):
    ranges_df = price_ranges(make_df(spark, SERIES[name]), SECOND)
    expected = expected_summary(truncate_to_seconds(SERIES[name]))[:1]
    assert_rows(drawdown.drawdown_between_periods(ranges_df), [expected])


@pytest.mark.parametrize("name", list(SERIES)[:16])
def test_max_relative_drawdown_reports_first_tick_with_largest_ratio(spark, name):
    ticks = priced(SERIES[name])
    running_max = accumulate((tick.price for tick in ticks), max)
    relative_drawdowns = [
        (Fraction(peak - tick.price, peak), peak, tick.price, tick.time)
        for tick, peak in zip(ticks, running_max)
        if peak > 0
    ]
    expected = max(relative_drawdowns, key=lambda row: row[0], default=(None,) * 4)
    assert_rows(
        drawdown.max_relative_drawdown(make_df(spark, SERIES[name])), [expected]
    )


@pytest.mark.parametrize("name", list(SERIES)[:8])
def test_candidate_pruning_preserves_top_drawdowns(spark, name):
    ticks = truncate_to_seconds(SERIES[name])
    pairs_by_times = group_by_key(
        brute_force_drawdowns(ticks), lambda pair: (pair[1].time, pair[2].time)
    )
    ranked = sorted(
        (-max(pair[0] for pair in pairs), *times)
        for times, pairs in pairs_by_times.items()
    )
    expected = [
        (rank, *times, -price_change)
        for rank, (price_change, *times) in enumerate(ranked[:5], 1)
    ]
    assert_rows(falls.top_drawdowns(make_df(spark, SERIES[name]), 5), expected)
