"""Test the shuffle behaviour and edge cases of trailing extremes."""

from __future__ import annotations

from collections.abc import Iterator

import pytest

from tests.support import INT_MAX, INT_MIN, assert_rows, time_at, make_df, make_tick
from tickloom.functions.times import EPOCH, HOUR, MICROSECOND
from tickloom.operators.trailing import with_trailing_extremes
from tickloom.plans.statistics import trailing_hour_extremes

GROUP_KEYS = ["server_name"]

# Synthetic ticks, each with the expected low, high and count for its trailing one-hour window.
TICK_EDGE_CASES = {
    "none": [],
    "null servers are one series": [
        (make_tick(time_at(0), 5, server=None), 5, 5, 1),
        (make_tick(time_at(30), 9, server=None), 5, 9, 2),
        (make_tick(time_at(60), 7, server=None), 5, 9, 3),
        (make_tick(time_at(60), 1, server=""), 1, 1, 1),
    ],
    "null prices are only counted": [
        (make_tick(time_at(0), None), None, None, 1),
        (make_tick(time_at(30), 4), 4, 4, 2),
        (make_tick(time_at(60), None), 4, 4, 3),
    ],
    "repeats see each other": [
        *[(make_tick(time_at(0, 5), 3), 3, 8, 3)] * 2,
        (make_tick(time_at(0, 5), 8), 3, 8, 3),
        *[(make_tick(time_at(60, 5), 4), 3, 8, 5)] * 2,
        (make_tick(time_at(60, 5, 1), 6), 4, 6, 3),
    ],
    "a span starts before 1970": [
        (make_tick(EPOCH - MICROSECOND, INT_MIN), INT_MIN, INT_MIN, 1),
        (make_tick(EPOCH + HOUR - MICROSECOND, INT_MAX), INT_MIN, INT_MAX, 2),
        (make_tick(EPOCH + HOUR, 0), 0, INT_MAX, 2),
    ],
}


def iter_shuffles(node) -> Iterator:
    """Yield the shuffle exchanges under a node of an unexecuted plan, most downstream first."""
    if node.nodeName() == "AdaptiveSparkPlan":
        node = node.executedPlan()
    if node.nodeName() == "Exchange":
        yield node
    for i in range(node.children().size()):
        yield from iter_shuffles(node.children().apply(i))


def test_ticks_are_shuffled_once_without_derivable_columns(spark, sample_dir):
    plan = (
        trailing_hour_extremes(spark, sample_dir)._jdf.queryExecution().executedPlan()
    )
    shuffled_columns = [
        set(shuffle.schema().fieldNames()) for shuffle in iter_shuffles(plan)
    ]
    required_columns = {
        *GROUP_KEYS,
        "datetime_created",
        "price",
        "_is_old",
        "_minute",
        "_low",
        "_high",
        "_ticks",
    }
    assert [
        columns for columns in shuffled_columns if "datetime_created" in columns
    ] == [required_columns]


@pytest.mark.parametrize(
    "setting",
    [
        "spark.sql.shuffle.partitions",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
    ],
)
def test_sort_uses_configured_partition_count(spark, sample_dir, setting):
    spark.conf.set(setting, 9)
    assert trailing_hour_extremes(spark, sample_dir).rdd.getNumPartitions() == 9


@pytest.mark.parametrize("case", TICK_EDGE_CASES)
def test_trailing_extremes_handle_edge_cases(spark, case):
    result_df = with_trailing_extremes(
        make_df(spark, [row for row, *_ in TICK_EDGE_CASES[case]]), GROUP_KEYS
    )
    assert_rows(
        result_df, [(*row, *extremes) for row, *extremes in TICK_EDGE_CASES[case]]
    )


@pytest.mark.parametrize("by", [GROUP_KEYS, []], ids=["per server", "overall"])
def test_ticks_with_null_timestamps_are_dropped(spark, by):
    valid_tick = make_tick(time_at(0), 5)
    result_df = with_trailing_extremes(
        make_df(spark, [make_tick(None, 1), valid_tick, make_tick(None, 9)]), by
    )
    assert_rows(result_df, [(*valid_tick, 5, 5, 1)])
