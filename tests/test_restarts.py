"""Tests that streaming results are independent of record order, batch boundaries and restarts."""

from __future__ import annotations

import pytest

from tests import awkward
from tests.support import LandingZone, assert_rows, run_sql, get_query_sql
from tickloom.plans.export import bare_feed
from tickloom.plans.live_feeds import REPLAY_SINCE
from tickloom.sources.tables import table_path
from tickloom.streaming import (
    drawdown,
    followers,
    ingest,
    logs,
    prices,
    replicas,
    revisions,
)

WRAPPED_JOBS = {
    "ingest_ticks": ingest.TickIngest,
    "live_price_views": ingest.LivePriceViews,
    "stream_tick_retention": ingest.TickRetention,
    "stream_candle_revisions": revisions.CandleRevisions,
    "replay_consumed_offsets": followers.ConsumerGroupReplay,
    "resume_from_offsets": followers.ConsumerGroupTakeover,
    "stream_row_images": logs.RowImages,
    "quarantine_bad_records": logs.Quarantine,
    "stream_feed_health": logs.FeedHealth,
    "stream_hourly_ohlc": prices.HourlyCandles,
    "stream_sliding_ohlc": prices.SlidingCandles,
    "stream_topic_sessions": prices.TopicSessions,
    "stream_latest_price": prices.LatestPrices,
    "stream_max_drawdown": drawdown.MaxDrawdown,
    "stream_fall_alerts": drawdown.DrawdownAlerts,
    "stream_holding_replica": replicas.HoldingReplica,
    "stream_distinct_changes": replicas.DistinctChanges,
    "stream_corrected_ohlc": replicas.CorrectedCandles,
    "stream_net_position": replicas.NetPosition,
}
UNWRAPPED_JOBS = {
    "stream_change_log": logs.ChangeLog,
    "stream_hourly_price_sum": prices.HourlyPriceSums,
}
JOBS = WRAPPED_JOBS | UNWRAPPED_JOBS


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_out_of_order_records_restarts_and_batch_replay(
    spark, tmp_path, awkward_dir, name
):
    commits_path = table_path(awkward_dir, "consumer_offsets")
    options = {
        "resume_from_offsets": {"commits": commits_path, "group": "tick-store"},
        "replay_consumed_offsets": {"commits": commits_path, "since": REPLAY_SINCE},
        "stream_latest_price": {"other_feeds": [bare_feed(awkward_dir)]},
    }.get(name, {})
    wrapped = name in WRAPPED_JOBS
    unordered_records = awkward.tables()["change_feed" if wrapped else "bare_feed"]
    landing = LandingZone(spark, tmp_path, wrapped=wrapped, files_per_batch=1)

    landing.land(unordered_records[0::3])
    landing.land(unordered_records[1::3])
    landing.drain(JOBS[name], **options).compact()
    landing.lose_last_commit()
    landing.land(unordered_records[2::3])
    landing.drain(JOBS[name], **options)

    actual = landing.job(JOBS[name], **options).result()
    assert_rows(actual, run_sql(get_query_sql(name), awkward_dir))
