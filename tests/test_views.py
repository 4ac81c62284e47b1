"""Test hourly candles and the last-hour and drawdown SQL views."""

from __future__ import annotations

from datetime import UTC, datetime
from zoneinfo import ZoneInfo

import pytest

from tests.support import (
    LandingZone,
    assert_rows,
    time_at,
    make_df,
    make_insert_message,
    make_tick,
)
from tickloom.functions.times import HOUR, MINUTE
from tickloom.operators import candles, last_hour
from tickloom.sources.stored import TickTable
from tickloom.streaming.ingest import LivePriceViews, TickIngest
from tickloom.views import publish_tick_views


def test_open_and_close_are_ordered_by_time_then_lsn_then_price(spark):
    ticks = [
        *(
            make_tick(time_at(), price, lsn)
            for price, lsn in [(30, None), (20, None), (10, 1)]
        ),
        *(
            make_tick(time_at(60, 0, -1), price, lsn)
            for price, lsn in [(90, 1), (40, 2), (50, 2)]
        ),
        make_tick(time_at(60), None),
        make_tick(time_at(61), 7),
        make_tick(time_at(180), None),
    ]
    assert_rows(
        candles.hourly_candles(make_df(spark, ticks)),
        [
            (time_at(), time_at(60), 20, 50, 10, 90),
            (time_at(60), time_at(120), None, 7, 7, 7),
            (time_at(180), time_at(240), None, None, None, None),
        ],
    )


def test_repeated_hour_at_dst_end_produces_two_candles(spark):
    first_hour = datetime(2024, 10, 27, 0)
    second_hour = datetime(2024, 10, 27, 1)
    ticks_df = make_df(
        spark, [make_tick(first_hour + MINUTE, 1), make_tick(second_hour + MINUTE, 2)]
    )
    zones_df = make_df(
        spark, [("alpha", "Europe/Berlin")], "server_name string, zone_name string"
    )
    result_df = candles.local_hour_candles(ticks_df, zones_df).select(
        "hour_start", "local_hour", "min_price"
    )
    local_hour = datetime(2024, 10, 27, 2)
    assert_rows(result_df, [(first_hour, local_hour, 1), (second_hour, local_hour, 2)])


def test_sliding_window_duration_must_be_multiple_of_step(spark):
    with pytest.raises(ValueError, match="multiple"):
        candles.sliding_candles(make_df(spark, []), span=HOUR, step=7 * MINUTE)


def test_published_views_can_be_queried_by_name(spark, tmp_path):
    prices = {
        time_at(5, 0, -1): 99,
        time_at(5): 20,
        time_at(30, 0, -1): 30,
        time_at(30): 40,
        time_at(95): 10,
    }
    table = TickTable(spark, str(tmp_path))
    table.add(
        make_df(
            spark, [make_tick(*time_and_price) for time_and_price in prices.items()]
        )
    )
    now = time_at(65).replace(tzinfo=UTC).astimezone(ZoneInfo("Asia/Tokyo"))
    publish_tick_views(spark, table.path, now)

    # Hours in the market time zone start at :30 UTC, and ticks later than ``now`` are included.
    assert_rows(
        spark.sql("SELECT * FROM min_max_price_last_hour"),
        [(20, 30, time_at(-30)), (40, 40, time_at(30)), (10, 10, time_at(90))],
    )
    assert_rows(
        spark.sql("SELECT * FROM open_price_last_hour"),
        [
            (20, time_at(-30), time_at(5)),
            (40, time_at(30), time_at(30)),
            (10, time_at(90), time_at(95)),
        ],
    )
    assert_rows(
        spark.sql("SELECT * FROM close_price_last_hour"),
        [
            (30, time_at(-30), time_at(29, 59)),
            (40, time_at(30), time_at(30)),
            (10, time_at(90), time_at(95)),
        ],
    )
    assert_rows(spark.sql("SELECT * FROM max_drawdown"), [(89,)])


def test_last_hour_defaults_to_current_time(spark, tmp_path):
    now = datetime.now(UTC).replace(tzinfo=None)
    ticks = [make_tick(now - 61 * MINUTE, 1), make_tick(now - 30 * MINUTE, 2)]
    candles_df = last_hour.last_hour_candles(make_df(spark, ticks))
    assert_rows(candles_df.select("min_price", "max_price"), [(2, 2)])

    TickTable(spark, str(tmp_path)).add(make_df(spark, ticks))
    publish_tick_views(spark, str(tmp_path))
    assert_rows(spark.table("min_max_price_last_hour").drop("hour"), [(2, 2)])


def test_separate_session_reads_ticks_exactly_once_across_batches_and_restarts(
    spark, tmp_path
):
    landing = LandingZone(spark, tmp_path, files_per_batch=1)
    reader_session = spark.newSession()
    path = landing.drain(TickIngest).tick_table.path
    publish_tick_views(reader_session, path, now=time_at(10))
    assert_rows(reader_session.table("max_drawdown"), [(None,)])

    prices = list(range(100, 0, -10))
    for minute, price in enumerate(prices):
        landing.send(make_insert_message(time_at(minute), price))
        if minute in (4, 9):
            job = landing.drain(TickIngest)
            landing.lose_last_commit()
            assert_rows(
                reader_session.read.parquet(path).select("price"),
                zip(prices[: minute + 1]),
            )
            assert_rows(
                reader_session.table("close_price_last_hour"),
                [(price, time_at(-30), time_at(minute))],
            )
            assert_rows(reader_session.table("max_drawdown"), [(100 - price,)])
            job.compact()


def test_live_summary_views_reflect_updates_in_separate_session(spark, tmp_path):
    landing = LandingZone(spark, tmp_path)
    reader_session = spark.newSession()
    job = landing.drain(LivePriceViews)
    LivePriceViews(reader_session, job.feed, job.target, job.progress).publish_views()
    for event_time, price, expected_drawdown in [
        (time_at(), 100, None),
        (time_at(1), 40, 60),
        (time_at(-17 * 24 * 60), 130, 90),
    ]:
        landing.send(make_insert_message(event_time, price), arrived=time_at(2))
        landing.drain(LivePriceViews)
        assert_rows(reader_session.table("max_drawdown"), [(expected_drawdown,)])
    assert_rows(
        reader_session.table("min_max_price_last_hour"), [(40, 100, time_at(-30))]
    )
    assert all(
        "/days/" in file for file in reader_session.table("max_drawdown").inputFiles()
    )
