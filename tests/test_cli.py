"""Test the command-line interface."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.support import LandingZone, assert_rows, time_at, make_insert_message
from tickloom import plans
from tickloom.cli import JOBS, main
from tickloom.streaming.ingest import TickIngest


def test_every_query_and_job_is_documented():
    guide = (Path(__file__).parent.parent / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [
        name for name in [*plans.catalog(), *JOBS] if f"`{name}`" not in guide
    ] == []


def test_query_accepts_options_and_writes_output(spark, tmp_path, awkward_dir):
    output = str(tmp_path / "result")
    main(
        ["query", "top_hourly_moves", awkward_dir, "--count", "1", "--output", output],
        spark,
    )
    assert_rows(spark.read.parquet(output).select("move_rank").distinct(), [(1,)])


@pytest.mark.parametrize(
    ("option", "is_empty"), [([], True), (["--now", "2024-11-06"], False)]
)
def test_view_lookback_uses_current_time_unless_overridden(
    spark, tmp_path, awkward_dir, option, is_empty
):
    output = str(tmp_path / "result")
    main(
        ["query", "open_price_last_hour", awkward_dir, *option, "--output", output],
        spark,
    )
    assert spark.read.parquet(output).isEmpty() == is_empty


def test_rewind_query_requires_as_of_option(spark, capsys, awkward_dir):
    with pytest.raises(SystemExit):
        main(["query", "rewind_holding", awkward_dir], spark)
    assert "--as-of" in capsys.readouterr().err


def test_queries_read_ingest_job_output(spark, tmp_path):
    landing_zone = LandingZone(spark, tmp_path)
    target = tmp_path / "target"
    output = tmp_path / "result"
    landing_zone.send(
        make_insert_message(time_at(), 50),
        make_insert_message(time_at(), 50),
        make_insert_message(time_at(1), 20),
    )
    job = landing_zone.drain(TickIngest)
    main(
        ["query", "compact_tick_table", str(target), "--target", job.tick_table.path],
        spark,
    )
    assert_rows(job.result().select("price"), [(50,), (20,)])
    main(["query", "max_drawdown", str(target), "--output", str(output)], spark)
    assert_rows(spark.read.parquet(str(output)), [(30,)])


def test_job_drains_feed_and_prints_result_on_request(spark, tmp_path, capsys):
    landing_zone = LandingZone(spark, tmp_path)
    landing_zone.send(make_insert_message(time_at(), 4321))
    command = ["stream", "hourly-candles", "--files", landing_zone.feed.path]
    command += [
        "--target",
        str(tmp_path / "target"),
        "--progress",
        str(tmp_path / "progress"),
    ]
    main([*command, "--drain"], spark)
    main([*command, "--result"], spark)
    assert "4321" in capsys.readouterr().out


@pytest.mark.parametrize("job", ["hourly-candles", "change-log"])
def test_job_supports_console_sink_without_target(spark, tmp_path, job):
    landing_zone = LandingZone(spark, tmp_path)
    landing_zone.send(make_insert_message(time_at(), 1))
    command = ["stream", job, "--files", landing_zone.feed.path, "--console", "--drain"]
    main([*command, "--progress", str(tmp_path / "progress")], spark)
    assert (tmp_path / "progress" / "console" / "commits" / "0").exists()
    assert {path.name for path in tmp_path.iterdir()} == {"feed", "progress"}


@pytest.mark.parametrize(
    ("source", "complaint"),
    [
        ([], "name a source"),
        (["--topics", "a"], "need --brokers"),
        (["--files", "a", "--bare-files", "b"], "single source"),
    ],
)
def test_job_requires_exactly_one_valid_source(spark, capsys, source, complaint):
    with pytest.raises(SystemExit):
        main(["stream", "ingest", *source, "--target", "t", "--progress", "p"], spark)
    assert complaint in capsys.readouterr().err
