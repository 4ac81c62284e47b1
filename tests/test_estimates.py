"""Tests that approximate quantiles and distinct counts are within tolerance of the exact values."""

from __future__ import annotations

import pytest

from tests.support import collect_rows, run_sql
from tickloom.plans import feeds, statistics
from tickloom.plans import sql_parts as sql

RANK_ERROR = 0.005
COUNT_ERROR = 0.05

pytestmark = pytest.mark.parametrize("export", ["crowded", "awkward", "sample"])


def assert_quantile(estimate: int, quantile: float, values: list[int]) -> None:
    assert estimate in values
    assert (
        sum(value < estimate for value in values)
        <= (quantile + RANK_ERROR) * len(values) + 1
    )
    assert (
        sum(value <= estimate for value in values)
        >= (quantile - RANK_ERROR) * len(values) - 1
    )


def test_approx_price_quantiles_are_within_rank_error(spark, exports, export):
    data_dir = exports[export]
    statement = (
        f"SELECT {sql.HOUR_START}, list(price) FROM raw_ticks WHERE price IS NOT NULL"
    )
    prices_by_hour = dict(collect_rows(run_sql(f"{statement} GROUP BY ALL", data_dir)))
    actual = collect_rows(statistics.approx_price_quantiles(spark, data_dir))
    assert sorted(row[0] for row in actual) == sorted(prices_by_hour)
    for hour, count, *estimates in actual:
        assert count == len(prices_by_hour[hour])
        assert estimates == sorted(estimates)
        for estimate, quantile in zip(estimates, (0.05, 0.5, 0.95), strict=True):
            assert_quantile(estimate, quantile, prices_by_hour[hour])


def test_approx_capture_lag_quantiles_are_within_rank_error(spark, exports, export):
    data_dir = exports[export]
    statement = f"""
        SELECT topic, broker_ts::DATE, list(lag)
        FROM (SELECT *, {sql.json_integer_sql("ts_ms")} - {sql.json_integer_sql("source.ts_ms")} AS lag
              FROM {sql.decoded_feed_sql("change_feed")})
        WHERE op IN ('c', 'u', 'd') AND lag IS NOT NULL GROUP BY ALL"""
    lags = {row[:2]: row[2] for row in collect_rows(run_sql(statement, data_dir))}
    actual = collect_rows(feeds.approx_capture_lag(spark, data_dir))
    assert sorted(row[:2] for row in actual) == sorted(lags)
    for topic, day, count, median, p99, max_lag in actual:
        values = lags[topic, day]
        assert (count, max_lag) == (len(values), max(values))
        assert median <= p99
        assert_quantile(median, 0.5, values)
        assert_quantile(p99, 0.99, values)


def test_approx_changed_rows_deduplicates_keys_across_hours(spark, exports, export):
    data_dir = exports[export]
    statement = """
        SELECT date_trunc('hour', broker_ts), list(topic || ' ' || hex(msg_key))
        FROM change_feed WHERE msg_key IS NOT NULL GROUP BY 1 ORDER BY 1"""
    actual = sorted(collect_rows(feeds.approx_changed_rows(spark, data_dir)))
    seen_keys = set()
    for row, (hour, keys) in zip(
        actual, collect_rows(run_sql(statement, data_dir)), strict=True
    ):
        seen_keys.update(keys)
        assert row[:2] == (hour, len(keys))
        assert row[2:] == pytest.approx(
            (len(set(keys)), len(seen_keys)), rel=COUNT_ERROR, abs=2
        )
