"""Test queries on small inputs against hand-computed results.

All messages are synthetic, including the deliberately malformed ones.
"""

from __future__ import annotations

import json
from decimal import Decimal

from tests.support import (
    INT_MAX,
    INT_MIN,
    assert_rows,
    time_at,
    make_envelope,
    image,
    make_insert_message,
    make_kafka_record,
    make_tick,
    wrap,
    write_export,
)
from tickloom import plans
from tickloom.functions.times import EPOCH, MINUTE, duration_micros


def run(spark, export_dir, query_name: str, **tables):
    return plans.catalog()[query_name](spark, write_export(export_dir, tables))


def feed(*events: dict) -> list[tuple]:
    return [
        make_kafka_record(offset, wrap(event)) for offset, event in enumerate(events)
    ]


def to_epoch_millis(timestamp) -> int:
    return duration_micros(timestamp - EPOCH) // 1000


def test_change_log_flattens_all_envelope_fields(spark, tmp_path):
    source = {
        "version": "v",
        "connector": "pg",
        "name": "east",
        "ts_ms": 1,
        "snapshot": "last",
    }
    source |= {
        "db": "d",
        "sequence": "[]",
        "ts_us": 2,
        "ts_ns": 3,
        "schema": "s",
        "table": "t",
    }
    event = {
        "before": image(time_at(), 10, 11),
        "after": image(time_at(0, 0, 1), 1.5, 21),
        "source": source | {"txId": 4, "lsn": 5, "xmin": 6},
        "transaction": {"id": "4:5", "total_order": 7, "data_collection_order": 8},
        **{"op": "u", "ts_ms": 31, "ts_us": 32, "ts_ns": "33"},
    }
    message = json.dumps(event).encode()
    values = [message, None, message[:-1], wrap(event)]
    records = [
        make_kafka_record(0, message),
        *(
            make_kafka_record(*offset_and_value)
            for offset_and_value in enumerate(values)
        ),
    ]
    expected_row = (
        10,
        11,
        time_at(),
        None,
        21,
        time_at(0, 0, 1),
        "v",
        "pg",
        "east",
        1,
        "last",
        "d",
        "[]",
        2,
        3,
    )
    expected_row += ("s", "t", 4, 5, 6, "4:5", 7, 8, "u", 31, 32, None)
    result_df = run(spark, tmp_path, "stream_change_log", bare_feed=records)
    assert_rows(result_df, [expected_row] * 2 + [(None,) * 27] * 3)


def test_lineage_follows_long_move_chain_until_standalone_delete(spark, tmp_path):
    events = [make_envelope("d", before=image(time_at(1500)), lsn=10 * 1500 - 1)]
    for step in range(2000):
        events.append(make_envelope("d", before=image(time_at(step)), lsn=10 * step))
        events.append(make_envelope("c", after=image(time_at(step + 1)), lsn=10 * step))
    expected = [
        (
            "alpha",
            10 * step,
            time_at(step),
            time_at(step + 1),
            time_at(end),
            end - step - 1,
        )
        for step, end in enumerate([1500] * 1500 + [2000] * 500)
    ]
    assert_rows(
        run(spark, tmp_path, "moved_row_lineage", change_feed=feed(*events)), expected
    )


def test_row_version_history_and_before_image_breaks(spark, tmp_path):
    changes = feed(
        make_envelope("d", before=image(time_at(), 13), lsn=4),
        make_envelope(
            "c", image(time_at(), 10), lsn=1, ts_ms=to_epoch_millis(time_at(1))
        ),
        make_envelope(
            "u",
            image(time_at(), 11),
            image(time_at(), 10),
            lsn=2,
            ts_ms=to_epoch_millis(time_at(2)),
        ),
        make_envelope("u", image(time_at(), 99), image(time_at(), 98), lsn=2),
        make_envelope("r", image(time_at(), 20), lsn=6),
        make_envelope("c", image(time_at(), 21), lsn=8),
    )
    assert_rows(
        run(spark, tmp_path, "holding_history", change_feed=changes),
        [
            ("alpha", time_at(), 1, 2, 10, 1, time_at(1), time_at(2), "u", False),
            ("alpha", time_at(), 2, 4, 11, 1, time_at(2), None, "d", False),
            ("alpha", time_at(), 6, 8, 20, 1, None, None, "c", False),
            ("alpha", time_at(), 8, None, 21, 1, None, None, None, True),
        ],
    )
    assert_rows(
        run(spark, tmp_path, "before_image_breaks", change_feed=changes),
        [
            ("alpha", time_at(), 4, 2, "d", "missed_update"),
            ("alpha", time_at(), 6, 4, "r", "missed_create"),
            ("alpha", time_at(), 8, 6, "c", "missed_delete"),
        ],
    )


def test_rewind_reverts_first_change_after_cutoff_per_row(spark, tmp_path):
    cutoff_ms = to_epoch_millis(time_at(-300))
    changes = feed(
        make_envelope("c", image(time_at(1), 1), ts_ms=cutoff_ms + 1),
        make_envelope("c", image(time_at(2), 2), ts_ms=cutoff_ms),
        make_envelope(
            "u", image(time_at(3), 3), image(time_at(3), 31), lsn=3, ts_ms=cutoff_ms + 2
        ),
        make_envelope(
            "u",
            image(time_at(3), 31),
            image(time_at(3), 30),
            lsn=2,
            ts_ms=cutoff_ms + 1,
        ),
        make_envelope("d", before=image(time_at(4), None), ts_ms=cutoff_ms + 1),
    )
    holding = [("alpha", minute, 1, time_at(minute)) for minute in (1, 2, 3)]
    result_df = run(
        spark, tmp_path, "rewind_holding", change_feed=changes, holding=holding
    )
    assert_rows(
        result_df.drop("server_name", "volume"),
        [(time_at(2), 2, False), (time_at(3), 30, True), (time_at(4), None, True)],
    )


def test_transaction_summary_counts_missing_sequence_numbers(spark, tmp_path):
    def make_change_event(op: str, seq_num: int) -> dict:
        row = image(time_at(seq_num))
        event = make_envelope(
            op, row, row, lsn=seq_num, txId=7, ts_ms=to_epoch_millis(time_at(seq_num))
        )
        return event | {"transaction": {"data_collection_order": seq_num}}

    changes = feed(
        make_change_event("c", 1),
        make_change_event("u", 2),
        make_change_event("u", 2),
        make_change_event("d", 5),
    )
    result_df = run(spark, tmp_path, "transaction_summary", change_feed=changes)
    assert_rows(result_df, [("alpha", 7, 3, 1, 1, 1, 0, 1, 5, time_at(5), 2)])


def test_lateness_is_measured_against_strictly_earlier_arrivals_across_topics(
    spark, tmp_path
):
    arrivals = [(0, 0), (1, 130), (1, 120), (2, 119), (2, 59), (3, 200)]
    records = [
        make_kafka_record(
            offset,
            make_insert_message(time_at(event_minute), 1),
            time_at(arrival_minute),
        )
        for offset, (arrival_minute, event_minute) in enumerate(arrivals)
    ]
    records += [
        records[3],
        make_kafka_record(
            0, make_insert_message(time_at(179, 30), 1), time_at(0), topic="beta"
        ),
    ]
    assert_rows(
        run(spark, tmp_path, "late_tick_report", change_feed=records),
        [
            ("alpha", 6, 4, 2, 1, duration_micros(120.5 * MINUTE)),
            ("beta", 1, 0, 0, 0, 0),
        ],
    )


def test_offset_gaps_and_consumer_lag_count_distinct_offsets(spark, tmp_path):
    records = [
        make_kafka_record(offset, None, time_at(offset)) for offset in (5, 6, 6, 8, 200)
    ]
    assert_rows(
        run(spark, tmp_path, "offset_gaps", change_feed=records),
        [
            ("alpha", 0, 7, 7, 1, time_at(6), time_at(8)),
            ("alpha", 0, 9, 199, 191, time_at(8), time_at(200)),
        ],
    )
    commits = [
        ("back", "alpha", 0, 200, time_at()),
        ("back", "alpha", 0, 6, time_at(1)),
    ]
    commits += [
        ("done", "alpha", 0, 201, time_at()),
        ("elsewhere", "Alpha", 0, 9, time_at()),
    ]
    assert_rows(
        run(
            spark,
            tmp_path,
            "consumer_lag",
            change_feed=records,
            consumer_offsets=commits,
        ),
        [
            ("back", "alpha", 0, 6, 201, 3, time_at(6)),
            ("done", "alpha", 0, 201, 201, 0, None),
            ("elsewhere", "alpha", 0, None, 201, 4, time_at(5)),
        ],
    )


def test_gap_hours_forward_fill_close_through_last_hour_in_table(spark, tmp_path):
    ticks = [
        make_tick(time_at(1), 9),
        make_tick(time_at(2), 7),
        make_tick(time_at(61), None),
        make_tick(time_at(125), 3, server="beta"),
    ]
    assert_rows(
        run(spark, tmp_path, "filled_hourly_candles", raw_ticks=ticks),
        [
            ("alpha", time_at(), 9, 7, 7, 9, 0),
            ("alpha", time_at(60), 7, 7, 7, 7, 1),
            ("alpha", time_at(120), 7, 7, 7, 7, 2),
            ("beta", time_at(120), 3, 3, 3, 3, 0),
        ],
    )


def test_last_hour_replay_uses_inclusive_window_bounds(spark, tmp_path):
    ticks = [
        make_tick(time_at(0, 0, -1), 4),
        make_tick(time_at(), 5),
        make_tick(time_at(0, 0, 1), 6),
    ]
    expected = [
        (time_at(), time_at(-30), 4, 5, 4, 5),
        (time_at(60), time_at(-30), 5, 6, 5, 6),
    ]
    expected += [
        (time_at(minute), time_at(-30), 4, 6, 4, 6) for minute in range(5, 60, 5)
    ]
    assert_rows(run(spark, tmp_path, "last_hour_replay", raw_ticks=ticks), expected)


def test_time_weighted_price_weights_by_duration(spark, tmp_path):
    holding = [
        ("alpha", 10, 1, time_at(30)),
        ("alpha", None, 1, time_at(40)),
        ("alpha", 40, 1, time_at(50)),
    ]
    assert_rows(
        run(spark, tmp_path, "time_weighted_price", holding=holding),
        [
            ("alpha", time_at(), duration_micros(30 * MINUTE), 20.0),
            ("alpha", time_at(60), duration_micros(50 * MINUTE), 40.0),
        ],
    )


def test_keyed_series_summary_computes_daily_candles_and_drawdown(spark, tmp_path):
    events = [
        (2, time_at(), "a", 1.0),
        (1, time_at(), "a", 4.5),
        (3, time_at(1), "a", 2.25),
    ]
    events += [
        (4, time_at(2), "a", float("nan")),
        (5, None, "a", 9.0),
        (6, time_at(), None, 0.5),
    ]
    assert_rows(
        run(spark, tmp_path, "keyed_series_summary", events=events),
        [
            ("a", time_at().date(), 4.5, None, 1.0, 4.5, 2.25),
            (None, time_at().date(), *[0.5] * 4, None),
        ],
    )


def test_consolidated_price_uses_latest_price_per_server_under_one_hour_old(
    spark, tmp_path
):
    holding = [
        ("b", 7, 1, time_at(-0.5)),
        ("b", INT_MAX, 1, time_at()),
        ("b", None, 1, time_at(1)),
    ]
    holding += [(server, INT_MIN, 1, time_at(0, 0, 1)) for server in ("a", "A")]
    expected = [
        (time_at(), 1, float(INT_MAX), INT_MAX, "b", INT_MAX, "b", 0),
        *(
            (time_at(minute), 3, float(INT_MIN), INT_MIN, "A", INT_MAX, "b", 2**32 - 1)
            for minute in range(1, 60)
        ),
        (time_at(60), 2, float(INT_MIN), INT_MIN, "A", INT_MIN, "A", 0),
    ]
    assert_rows(run(spark, tmp_path, "consolidated_price", holding=holding), expected)


def test_quote_joins_to_latest_price_as_of_quote_time(spark, tmp_path):
    holding = [
        ("a", 50, 1, time_at(-9000)),
        ("a", 0, 1, time_at()),
        ("a", None, 1, time_at(1)),
    ]
    quote_times = [time_at(0, 0, -1), time_at(), None, time_at(-9001)]
    quotes = [
        (quote_id, "a", Decimal("51.25"), 1, quote_time)
        for quote_id, quote_time in enumerate(quote_times)
    ]
    result_df = run(
        spark, tmp_path, "quote_price_check", holding=holding, pending_quotes=quotes
    )
    assert_rows(
        result_df.drop("server_name", "price"),
        [
            (0, time_at(0, 0, -1), 50, time_at(-9000), Decimal("1.25"), 0.025),
            (1, time_at(), 0, time_at(), Decimal("51.25"), None),
            (2, time_at(5), 0, time_at(), Decimal("51.25"), None),
            (3, time_at(-9001), None, None, None, None),
        ],
    )
