"""Test the output and idempotency of the table maintenance jobs."""

from __future__ import annotations

from decimal import Decimal
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_rows,
    time_at,
    make_df,
    collect_rows,
    run_sql,
    make_tick,
)
from tickloom import upkeep
from tickloom.cli import main
from tickloom.operators.changes import apply_changes
from tickloom.plans import upkeep as jobs
from tickloom.plans.export import read_feed_changes
from tickloom.sources.stored import StoredTable, TickTable, schema_ddl
from tickloom.sources.tables import HOLDING_SCHEMA, QUOTE_SCHEMA


def test_backfill_preserves_existing_ticks_and_is_idempotent(
    spark, tmp_path, awkward_dir
):
    backfilled_rows = collect_rows(
        jobs.backfill_ticks(spark, awkward_dir, str(tmp_path))
    )
    assert_rows(jobs.backfill_ticks(spark, awkward_dir, str(tmp_path)), [])
    exported_rows = collect_rows(run_sql("FROM raw_ticks", awkward_dir))
    assert_rows(
        TickTable(spark, str(tmp_path)).read().drop("tick_date"),
        exported_rows + backfilled_rows,
    )


def test_change_feed_merge_is_idempotent(spark, tmp_path, awkward_dir):
    merged_df = jobs.merge_changes_into_holding(spark, awkward_dir, str(tmp_path))
    table = StoredTable(spark, str(tmp_path), schema_ddl(merged_df))
    table.replace(apply_changes(table.read(), read_feed_changes(spark, awkward_dir)))
    assert_rows(table.read(), collect_rows(merged_df))


def test_compaction_partitions_by_date_and_sorts_files_by_time(
    spark, tmp_path, awkward_dir
):
    report = collect_rows(jobs.compact_tick_table(spark, awkward_dir, str(tmp_path)))
    partitions = {folder.name for folder in tmp_path.glob("*/tick_date=*")}
    assert partitions == {f"tick_date={day}" for day, *_ in report}
    for file in tmp_path.glob("*/*/*.parquet"):
        timestamps = pq.ParquetFile(file).read()["datetime_created"].to_pylist()
        assert timestamps == sorted(timestamps)
        assert {f"tick_date={timestamp.date()}" for timestamp in timestamps} == {
            file.parent.name
        }

    table = TickTable(spark, str(tmp_path))
    expected_rerun_report = [
        (day, rows_out, rows_out, *rest) for day, _, rows_out, *rest in report
    ]
    assert_rows(upkeep.compact(table), expected_rerun_report)
    assert spark.read.parquet(table.path).count() == sum(row[2] for row in report)


def test_compaction_preserves_batch_appended_after_snapshot(spark, tmp_path):
    table = TickTable(spark, str(tmp_path))
    ticks = [make_tick(time_at(), 1), make_tick(time_at(1), None, None)]
    table.add(make_df(spark, ticks[:1] * 2))
    snapshot_df = table.read()
    TickTable(spark, str(tmp_path)).add(make_df(spark, ticks[1:] * 20_000))
    upkeep.compact(table, snapshot_df)
    assert_rows(table.read().drop("tick_date"), ticks)


def test_candle_refresh_writes_only_affected_hours(spark, tmp_path):
    table = upkeep.candle_table(spark, str(tmp_path))
    history_df = make_df(
        spark, [make_tick(time_at(60 * hour + 30), 100) for hour in range(3)]
    )
    incremental_df = make_df(
        spark, [make_tick(time_at(70), 90), make_tick(time_at(190), 80)]
    )
    prices = [(100,) * 4, (90, 100, 90, 100), (100,) * 4, (80,) * 4]

    def assert_refresh(*statuses: str) -> None:
        expected = [
            (time_at(60 * hour), *prices[hour], status)
            for hour, status in enumerate(statuses)
        ]
        assert_rows(upkeep.refresh_candles(table, history_df, incremental_df), expected)

    assert_refresh("unchanged", "revised", "unchanged", "new")
    assert table.indexed().count() == 3 + 2
    assert_refresh(*["unchanged"] * 4)


def test_quotes_are_inserted_once_and_rejects_are_stored_unmodified(spark, tmp_path):
    holding = [("alpha", 5, 5, time_at())]
    quotes = [
        (1, "alpha", Decimal("2147483647.50"), 1, time_at(1)),
        (2, "alpha", Decimal("-2.50"), None, time_at(1)),
        (3, "alpha", Decimal("7.00"), 1, time_at(1)),
        (4, "alpha", Decimal("7.00"), 1, time_at()),
        (5, "Alpha", Decimal("2.49"), 1, time_at()),
        (6, "alpha", None, 1, None),
    ]
    inserted_rows = [
        ("alpha", -3, None, time_at(1)),
        ("Alpha", 2, 1, time_at()),
        ("alpha", None, 1, time_at(9)),
    ]
    table = upkeep.holding_table(spark, str(tmp_path / "holding"))
    reject_table = upkeep.reject_table(spark, str(tmp_path / "rejects"))
    inputs = make_df(spark, holding, HOLDING_SCHEMA), make_df(
        spark, quotes, QUOTE_SCHEMA
    )

    rejected_rows = [
        (*quotes[0], "out_of_range"),
        (*quotes[2], "duplicate"),
        (*quotes[3], "exists"),
    ]
    for load_time, expected_insert_count in [
        (time_at(9), 3),
        (time_at(9), 0),
        (time_at(10), 0),
    ]:
        outcomes_df = upkeep.load_quotes(
            table, reject_table, *inputs, load_time=load_time
        )
        assert outcomes_df.count() == len(quotes)
        assert (
            outcomes_df.filter("status = 'inserted'").count() == expected_insert_count
        )
        assert_rows(table.read(), holding + inserted_rows)
        assert_rows(reject_table.read(), rejected_rows)


def test_retry_after_partial_failure_uses_original_load_time(spark, tmp_path):
    table = upkeep.holding_table(spark, str(tmp_path / "holding"))
    reject_table = upkeep.reject_table(spark, str(tmp_path / "rejects"))
    quotes = [(quote_id, "alpha", Decimal(7), 1, None) for quote_id in (1, 2)]
    inputs = make_df(spark, [], HOLDING_SCHEMA), make_df(spark, quotes, QUOTE_SCHEMA)
    with pytest.raises(OSError):
        upkeep.load_quotes(
            table, Mock(add=Mock(side_effect=OSError)), *inputs, load_time=time_at()
        )
    upkeep.load_quotes(table, reject_table, *inputs, load_time=time_at(5))
    assert_rows(table.read(), [("alpha", 7, 1, time_at())])
    assert_rows(reject_table.read(), [(*quotes[1], "duplicate")])


def test_cli_load_rerun_writes_nothing(spark, tmp_path, awkward_dir):
    target, listings = tmp_path / "target", []
    for run in ("first", "second"):
        options = ["--target", str(target), "--output", str(tmp_path / run)]
        main(["query", "load_pending_quotes", awkward_dir, *options], spark)
        listings.append(sorted(target.rglob("*")))
    assert listings[0] == listings[1]
