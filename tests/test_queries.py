"""Tests that each query returns the same rows as its reference SQL, where it has one."""

from __future__ import annotations

import json
import re

import pytest

from tests.support import (
    assert_rows,
    time_at,
    make_envelope,
    get_physical_plan,
    make_kafka_record,
    run_sql,
    get_query_sql,
    wrap,
    write_export,
)
from tickloom import plans
from tickloom.operators import lookups
from tickloom.plans.sql_parts import WRAPPED_TICKS

QUERIES = plans.catalog()
QUERIES_WITH_SQL = [name for name in QUERIES if get_query_sql(name)]
UNSCALABLE_OPERATOR_PATTERN = (
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas|InArrow"
)


@pytest.mark.parametrize("export", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, exports, name, export):
    expected = run_sql(get_query_sql(name), exports[export])
    assert expected.num_rows or export == "empty"
    actual = QUERIES[name](spark, exports[export])
    assert not re.search(UNSCALABLE_OPERATOR_PATTERN, get_physical_plan(actual))
    assert_rows(actual, expected)


@pytest.mark.parametrize(
    "name", sorted(set(QUERIES) - {*QUERIES_WITH_SQL, "drawdown_per_batch"})
)
def test_approx_queries_and_models_return_no_rows_for_empty_tables(
    spark, empty_dir, name
):
    assert_rows(QUERIES[name](spark, empty_dir), [])


@pytest.mark.parametrize("export", ["sample", "awkward", "empty"])
def test_drawdown_per_batch_reports_backlog_as_single_batch(spark, exports, export):
    statement = f"""
        SELECT 0 AS batch_id, min(broker_ts) AS first_arrival, max(broker_ts) AS last_arrival,
               count(*) AS tick_count, max(price) AS max_price, min(price) AS min_price,
               (max_price::BIGINT - min_price) / max_price AS drawdown
        FROM {WRAPPED_TICKS}"""
    actual = QUERIES["drawdown_per_batch"](spark, exports[export])
    assert_rows(actual, run_sql(statement, exports[export]))


@pytest.mark.parametrize("name", ["offset_gaps", "consumer_lag", "underwater_curve"])
def test_result_is_unchanged_when_lookups_exceed_broadcast_threshold(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(lookups, "BROADCAST_ROWS", 0)
    assert_rows(
        QUERIES[name](spark, awkward_dir), run_sql(get_query_sql(name), awkward_dir)
    )


def test_hourly_candles_use_one_pruned_scan_and_one_shuffle(spark, sample_dir):
    plan = get_physical_plan(QUERIES["hourly_ohlc"](spark, sample_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert "volume" not in plan and "server_name" not in plan


@pytest.mark.parametrize(
    "name", ["price_corrections", "transaction_summary", "approx_capture_lag"]
)
def test_messages_are_parsed_once(spark, sample_dir, name):
    assert get_physical_plan(QUERIES[name](spark, sample_dir)).count("from_json(") == 1


@pytest.mark.parametrize("name", ["before_image_breaks", "late_tick_report"])
def test_decoded_records_use_one_window_without_reparsing(spark, sample_dir, name):
    plan = get_physical_plan(QUERIES[name](spark, sample_dir))
    assert "from_json(" not in plan and "SortMergeJoin" not in plan
    assert len(re.findall(r"Sort .*\n.*Exchange hashpartitioning", plan)) == 1


@pytest.mark.parametrize(
    "name", [name for name in QUERIES_WITH_SQL if "_feed" in get_query_sql(name)]
)
def test_feed_queries_handle_extreme_timestamps(spark, tmp_path, name):
    timestamps = [0, 2**63 - 1, -(2**63), 2**62, -(2**62), 0]
    rows = [
        {"price": 100 - i, "volume": 1, "datetime_created": ts}
        for i, ts in enumerate(timestamps)
    ]
    events = [
        make_envelope("u", row, row | {"price": 1}, lsn, ts_ms=1)
        for lsn, row in enumerate(rows)
    ]
    feeds = {
        feed: [
            make_kafka_record(offset, encode(event), time_at(offset))
            for offset, event in enumerate(events)
        ]
        for feed, encode in [
            ("change_feed", wrap),
            ("bare_feed", lambda e: json.dumps(e).encode()),
        ]
    }
    actual = QUERIES[name](spark, write_export(tmp_path, feeds)).toArrow()
    if name == "ingest_ticks":
        assert actual["datetime_created"].cast("int64").sort().to_pylist() == sorted(
            timestamps
        )
