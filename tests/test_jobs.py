"""Tests for streaming job output across micro-batches and restarts.

All messages are synthetic, including the deliberately malformed ones.
"""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    LandingZone,
    assert_rows,
    time_at,
    make_envelope,
    image,
    make_insert_message,
    make_kafka_record,
    wrap,
    write_export,
)
from tickloom.functions.times import SECOND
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

MINUTES_PER_DAY = 24 * 60


def test_ingest_creates_table_counts_malformed_records_and_partitions_by_date(
    spark, tmp_path
):
    landing = LandingZone(spark, tmp_path)
    assert_rows(landing.drain(ingest.TickIngest).result(), [])
    assert (tmp_path / "target" / "ticks").is_dir()

    landing.send(
        make_insert_message(time_at(), 1),
        None,
        b"plain text",
        make_insert_message(time_at(-MINUTES_PER_DAY), 2)[:-1],
        make_insert_message(time_at(-MINUTES_PER_DAY), 2),
    )
    assert_rows(
        landing.drain(ingest.TickIngest).batch_log.read(), [(0, 5, 2, 2, time_at())]
    )
    partitions = {
        path.name for path in tmp_path.glob("target/ticks/write=0*/tick_date=*")
    }
    assert partitions == {"tick_date=2024-11-03", "tick_date=2024-11-04"}


def test_live_views_refresh_and_expire_old_ticks_while_job_runs(spark, tmp_path):
    landing = LandingZone(spark, tmp_path)
    (query,) = landing.job(ingest.LivePriceViews).start(every=SECOND)
    try:
        assert_rows(spark.table("open_price_last_hour"), [])
        assert_rows(spark.table("max_drawdown"), [(None,)])

        landing.send(
            make_insert_message(time_at(1), 30),
            make_insert_message(time_at(2), 10),
            make_insert_message(time_at(3), 20),
            arrived=time_at(3),
        )
        query.processAllAvailable()
        assert_rows(spark.table("min_max_price_last_hour"), [(10, 30, time_at(-30))])

        landing.send(None, arrived=time_at(62, 0.9))
        query.processAllAvailable()
        assert_rows(spark.table("min_max_price_last_hour"), [(10, 20, time_at(-30))])
        assert_rows(
            spark.table("open_price_last_hour"), [(10, time_at(-30), time_at(2))]
        )
        assert_rows(
            spark.table("close_price_last_hour"), [(20, time_at(-30), time_at(3))]
        )
        assert_rows(spark.table("max_drawdown"), [(20,)])
    finally:
        query.stop()


def test_hourly_candles_reemit_only_changed_hours(spark, tmp_path):
    landing = LandingZone(spark, tmp_path)
    landing.send(
        make_insert_message(time_at(-10 * MINUTES_PER_DAY + 5), 5),
        make_insert_message(time_at(), 7),
    )
    landing.drain(prices.HourlyCandles)
    landing.send(make_insert_message(time_at(-10 * MINUTES_PER_DAY), 9))
    job = landing.drain(prices.HourlyCandles)
    expected = [(time_at(-10 * MINUTES_PER_DAY), 9, 5, 5, 9), (time_at(), 7, 7, 7, 7)]
    assert_rows(job.result().drop("hour_end"), expected)
    assert job.table.indexed().count() == 2 + 1


def test_closed_window_is_final_and_open_window_survives_restart(spark, tmp_path):
    landing = LandingZone(spark, tmp_path)
    first_hour = (time_at(), time_at(60), 1, 1, 1, 1)
    landing.send(
        make_insert_message(time_at(10), 1),
        make_insert_message(time_at(70), 2),
        make_insert_message(time_at(120), 3),
    )
    assert_rows(landing.drain(prices.ClosedHours).result(), [first_hour])

    landing.send(
        make_insert_message(time_at(20), 99),
        make_insert_message(time_at(80), 4),
        make_insert_message(time_at(180), 5),
    )
    second_hour = (time_at(60), time_at(120), 2, 4, 2, 4)
    assert_rows(landing.drain(prices.ClosedHours).result(), [first_hour, second_hour])


def test_late_tick_dropped_from_candle_still_updates_drawdown(spark, tmp_path):
    landing = LandingZone(spark, tmp_path)
    landing.send(
        make_insert_message(time_at(10), 100), make_insert_message(time_at(130), 90)
    )
    landing.drain(drawdown.CandlesAndDrawdown)
    landing.send(
        make_insert_message(time_at(20), 200), make_insert_message(time_at(75), 150)
    )
    job = landing.drain(drawdown.CandlesAndDrawdown)

    assert_rows(
        job.reports.read(),
        [(0, 0.1, 100, 90, time_at(130)), (1, 0.55, 200, 90, time_at(130))],
    )
    assert_rows(
        job.result().select("hour_start", "max_price", "mdd"),
        [(time_at(), 100, 0.55), (time_at(60), 150, 0.55), (time_at(120), 90, 0.55)],
    )
    assert {path.name for path in (tmp_path / "progress").iterdir()} == {
        "candles",
        "drawdown",
    }


def test_sink_failure_stops_all_streaming_queries(spark, tmp_path):
    class FailingJob(drawdown.CandlesAndDrawdown):
        def apply(self, batch):
            raise OSError("out of space")

    landing = LandingZone(spark, tmp_path)
    landing.send(make_insert_message(time_at(), 1))
    with pytest.raises(StreamingQueryException, match="out of space"):
        landing.job(FailingJob).run()
    assert not spark.streams.active


def test_max_drawdown_compares_late_tick_with_earlier_and_later_ticks(spark, tmp_path):
    landing = LandingZone(spark, tmp_path)
    for messages, expected in [
        (
            [
                make_insert_message(time_at(-9 * MINUTES_PER_DAY), 100),
                make_insert_message(time_at(), 105),
            ],
            -5,
        ),
        ([make_insert_message(time_at(-5 * MINUTES_PER_DAY), 120)], 15),
        ([make_insert_message(time_at(-5 * MINUTES_PER_DAY, 0, 1), 80)], 40),
    ]:
        landing.send(*messages)
        actual = landing.drain(drawdown.MaxDrawdown).result()
        assert_rows(actual, [("alpha", expected), (None, expected)])


@pytest.mark.parametrize(
    ("job_type", "summaries", "column", "expected"),
    [
        (ingest.LivePriceViews, "seconds", "maxdrawdown", 100),
        (drawdown.CandlesAndDrawdown, "minutes", "mdd", 0.5),
    ],
)
def test_late_batch_skips_files_for_irrelevant_days(
    spark, tmp_path, job_type, summaries, column, expected
):
    landing = LandingZone(spark, tmp_path)
    landing.send(
        *(
            make_insert_message(
                time_at(-9 * MINUTES_PER_DAY + minute), 150 + minute % 2
            )
            for minute in range(100)
        )
    )
    landing.drain(job_type)
    skippable_files = list(tmp_path.glob(f"target/{summaries}/write=0*/*.parquet"))
    landing.send(
        make_insert_message(time_at(-1), 160), make_insert_message(time_at(), 100)
    )
    landing.drain(job_type)

    # Zero the data pages so reading them fails, while footer statistics still allow data skipping.
    for file in skippable_files:
        content = file.read_bytes()
        footer_size = pq.read_metadata(file).serialized_size + 8
        file.write_bytes(
            b"PAR1".ljust(len(content) - footer_size, b"\0") + content[-footer_size:]
        )
        file.with_name(f".{file.name}.crc").unlink()
    landing.send(make_insert_message(time_at(-17 * MINUTES_PER_DAY), 200))
    assert skippable_files
    assert_rows(
        landing.drain(job_type).result().select(column).distinct(), [(expected,)]
    )


def test_expired_ticks_are_purged_but_still_count_toward_late_tick_drawdown(
    spark, tmp_path
):
    landing = LandingZone(spark, tmp_path, files_per_batch=1)
    landing.send(
        make_insert_message(time_at(), 90),
        make_insert_message(time_at(2), 50),
        make_insert_message(time_at(3), 60),
        arrived=time_at(3),
    )
    landing.send(
        make_insert_message(time_at(MINUTES_PER_DAY), 70),
        arrived=time_at(MINUTES_PER_DAY + 3),
    )
    landing.send(make_insert_message(time_at(1), 120), arrived=time_at(MINUTES_PER_DAY))
    job = landing.drain(ingest.TickRetention)
    assert_rows(
        job.result(),
        [
            (time_at().date(), 3, 1, time_at(3), 60, 70),
            (time_at(MINUTES_PER_DAY).date(), 0, 1, time_at(MINUTES_PER_DAY), 70, 70),
        ],
    )
    files = (tmp_path / "target" / "ticks").rglob("*.parquet")
    assert sum(pq.read_metadata(file).num_rows for file in files) == 2


def test_candle_revisions_print_all_rows_and_renumber_on_earlier_arrival(
    spark, tmp_path, capsys
):
    landing = LandingZone(spark, tmp_path)
    landing.send(
        *(make_insert_message(time_at(-60 * hour), 40) for hour in range(30)),
        arrived=time_at(120),
    )
    landing.drain(revisions.CandleRevisions, console=True)
    stdout = capsys.readouterr().out
    assert stdout.count("2024-11-04 12:00:00") == 30 + 1 and "arrival_mdd" in stdout

    landing.send(
        make_insert_message(time_at(1), 100),
        make_insert_message(time_at(2), 75),
        arrived=time_at(2),
    )
    revision_log = landing.drain(revisions.CandleRevisions).result()
    assert_rows(
        revision_log.filter(f"hour_start = '{time_at()}'"),
        [
            (time_at(), time_at(), 1, 100, 75, 75, 100, 0.25),
            (time_at(120), time_at(), 2, 40, 75, 40, 100, 0.0),
        ],
    )


def test_consumer_group_replay_reads_each_offset_range_and_is_idempotent(
    spark, tmp_path
):
    commits = [
        ("a", 1, -5),
        ("a", 2, 0),
        ("a", 4, 5),
        ("a", 3, 9),
        ("b", 3, -1),
        ("b", 5, 1),
    ]
    commit_log = [
        (group, "alpha", 0, offset, time_at(minute))
        for group, offset, minute in commits
    ]
    data_dir = write_export(tmp_path / "export", {"consumer_offsets": commit_log})
    options = {"commits": table_path(data_dir, "consumer_offsets"), "since": time_at()}
    landing = LandingZone(spark, tmp_path)
    landing.send(
        *(make_insert_message(time_at(), price) for price in range(4)),
        None,
        make_insert_message(time_at(), 5),
    )
    landing.land(
        [make_kafka_record(0, make_insert_message(time_at(), 20), topic="beta")]
    )

    for _ in range(2):
        actual = landing.drain(followers.ConsumerGroupReplay, **options).result()
        expected = [("a", 2, 2), ("a", 3, 3), ("b", 3, 3), ("b", 4, None)]
        assert_rows(actual.select("group_name", "msg_offset", "price"), expected)


def test_batch_drawdown_reports_each_batch_exactly_once(spark, tmp_path):
    landing = LandingZone(spark, tmp_path)
    for batch_id, batch_prices in enumerate([[50, 200, None], [0, -4], [None]]):
        landing.send(
            b"plain text",
            *(make_insert_message(time_at(), price) for price in batch_prices),
            arrived=time_at(batch_id),
        )
        job = landing.drain(drawdown.BatchDrawdown)
        landing.lose_last_commit()
    assert_rows(
        job.result().drop("last_arrival"),
        [
            (0, time_at(0), 3, 200, 50, 0.75),
            (1, time_at(1), 2, 0, -4, None),
            (2, time_at(2), 1, None, None, None),
        ],
    )


def test_late_peak_creates_and_updates_alerts_within_one_hour_window(spark, tmp_path):
    landing = LandingZone(spark, tmp_path)
    landing.send(
        make_insert_message(time_at(1), 100),
        make_insert_message(time_at(2), 97),
        make_insert_message(time_at(60), 99),
        make_insert_message(time_at(60, 0, 1), 99),
    )
    assert_rows(
        landing.drain(drawdown.DrawdownAlerts).result(),
        [("alpha", time_at(2), 97, 100, 3)],
    )

    landing.send(make_insert_message(time_at(), 103))
    expected = [("alpha", time_at(2), 97, 103, 6), ("alpha", time_at(60), 99, 103, 4)]
    assert_rows(landing.drain(drawdown.DrawdownAlerts).result(), expected)


def test_late_tick_merges_adjacent_sessions(spark, tmp_path):
    landing = LandingZone(spark, tmp_path)
    landing.send(
        make_insert_message(time_at(), 1),
        make_insert_message(time_at(60), 2),
        make_insert_message(time_at(90, 0, 1), 3),
    )
    assert landing.drain(prices.TopicSessions).result().count() == 3

    landing.send(make_insert_message(time_at(30), None))
    assert_rows(
        landing.drain(prices.TopicSessions).result(),
        [
            ("alpha", time_at(), time_at(60), 3, 1, 2),
            ("alpha", time_at(90, 0, 1), time_at(90, 0, 1), 1, 3, 3),
        ],
    )


def test_corrections_update_candle_and_deleting_last_tick_removes_it(spark, tmp_path):
    landing = LandingZone(spark, tmp_path)
    landing.send(
        make_insert_message(time_at(1), 500),
        make_insert_message(time_at(2), 10),
        make_insert_message(time_at(60), 7),
    )
    assert landing.drain(replicas.CorrectedCandles).result().count() == 2

    update = make_envelope(
        "u", after=image(time_at(1), 12), before=image(time_at(1), 500), lsn=2
    )
    landing.send(
        wrap(update), wrap(make_envelope("d", before=image(time_at(60), 7), lsn=3))
    )
    assert_rows(
        landing.drain(replicas.CorrectedCandles).result(),
        [(time_at(), 12, 10, 10, 12, 2)],
    )


def test_net_position_deduplicates_changes_keeping_lowest_offset(spark, tmp_path):
    landing = LandingZone(spark, tmp_path)
    for offset, price, expected_price in [(5, 50, 50), (9, 90, 50), (1, 10, 10)]:
        landing.land([make_kafka_record(offset, make_insert_message(time_at(), price))])
        actual = landing.drain(replicas.NetPosition).result()
        assert_rows(actual, [("alpha", 1, 1, expected_price)])


def test_net_position_does_not_double_count_after_failure_between_writes(
    spark, tmp_path
):
    def fail_write(df):
        raise OSError("out of space")

    landing = LandingZone(spark, tmp_path)
    landing.send(make_insert_message(time_at(), 50))
    failing_job = landing.job(replicas.NetPosition)
    failing_job.counted.add = fail_write
    with pytest.raises(StreamingQueryException):
        failing_job.run(drain=True)
    landing.send(make_insert_message(time_at(), 50))
    assert_rows(landing.drain(replicas.NetPosition).result(), [("alpha", 1, 1, 50)])


def test_quarantine_preserves_raw_bytes_and_passes_valid_records_through(
    spark, tmp_path
):
    landing = LandingZone(spark, tmp_path)
    landing.send(b"\xff\x00", make_insert_message(time_at(), 1), None)
    job = landing.drain(logs.Quarantine)
    assert_rows(job.quarantined(), [(*make_kafka_record(0, b"\xff\x00"), "malformed")])
    assert_rows(
        job.clean(),
        [
            make_kafka_record(1, make_insert_message(time_at(), 1)),
            make_kafka_record(2, None),
        ],
    )


def test_consumer_group_takeover_stores_offsets_and_is_idempotent(spark, tmp_path):
    rewound_commits = [
        ("readers", "alpha", 0, 3, time_at()),
        ("readers", "alpha", 0, 1, time_at(1)),
    ]
    data_dir = write_export(tmp_path / "export", {"consumer_offsets": rewound_commits})
    options = {"commits": table_path(data_dir, "consumer_offsets"), "group": "readers"}
    landing = LandingZone(spark, tmp_path)
    landing.send(
        make_insert_message(time_at(), 10), make_insert_message(time_at(), 11), None
    )
    landing.land(
        [make_kafka_record(0, make_insert_message(time_at(), 20), topic="beta")]
    )

    for _ in range(2):
        job = landing.drain(followers.ConsumerGroupTakeover, **options)
        assert_rows(
            job.result().select("topic", "price"), [("alpha", 11), ("beta", 20)]
        )
        assert_rows(job.positions.read(), [("alpha", 0, 3), ("beta", 0, 1)])


@pytest.mark.parametrize(
    ("starting", "offsets"), [("latest", [1]), ("earliest", [0, 1])]
)
def test_tail_consumer_applies_starting_offsets_on_first_run_only(
    spark, tmp_path, starting, offsets
):
    landing = LandingZone(spark, tmp_path)
    for price in (1, 2):
        landing.send(make_insert_message(time_at(), price))
        job = landing.drain(followers.TailConsumer, starting=starting)
    assert_rows(job.result().select("msg_offset"), [(offset,) for offset in offsets])
