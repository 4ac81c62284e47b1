"""Test stored tables: atomic and idempotent writes, compaction, cleanup and time-based lookups."""

from __future__ import annotations

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import assert_rows, time_at, make_df, make_tick
from tickloom.functions.times import HOUR, utc_column
from tickloom.operators import lookups
from tickloom.sources.folders import (
    HadoopPath,
    IterationStore,
    get_checkpoint_folder,
    materialize,
)
from tickloom.sources.stored import KeyedTable, StoredTable, TickTable

PAIR_SCHEMA = "name string, amount int"
TIME_COLUMN = "datetime_created"


def pairs(spark, **amounts: int | None) -> DataFrame:
    return make_df(spark, amounts.items(), PAIR_SCHEMA)


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the query and return the row count of its first scan. AQE must be disabled."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@pytest.mark.parametrize("names", [[], ["a"], ["a", "b,c", "d e", "v1-{2}"]], ids=len)
def test_folder_listing_handles_special_characters(spark, tmp_path, names):
    folder = tmp_path / "one, two"
    hadoop_path = HadoopPath(spark, str(folder))
    hadoop_path.create()
    for name in names:
        (folder / name).mkdir()
    assert sorted(hadoop_path.names()) == names


@pytest.mark.parametrize(("task_size", "is_split"), [("64m", False), ("64k", True)])
def test_only_large_date_partitions_are_split_into_multiple_files(
    spark, tmp_path, task_size, is_split
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", task_size)
    ticks_df = session.range(20_000, numPartitions=8).selectExpr(
        "'east' AS server_name",
        "int(id) AS price",
        "1 AS volume",
        f"timestamp_ntz'2024-11-04' - make_dt_interval(if(id % 1000 = 0, 3, 0)) AS {TIME_COLUMN}",
        "id AS lsn",
    )
    assert TickTable(session, str(tmp_path)).add_by_day(ticks_df).count() == 20_000
    late_day_files, busy_day_files = (
        list(tmp_path.glob(f"*/tick_date=2024-11-0{day}/*.parquet")) for day in (1, 4)
    )
    assert (len(late_day_files), len(busy_day_files) > 1) == (1, is_split)


def test_table_without_writes_is_empty(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "absent"), PAIR_SCHEMA)
    assert table.is_new()
    assert table.read().dtypes == [("name", "string"), ("amount", "int")]
    assert_rows(table.read(), [])


def test_reads_have_snapshot_isolation(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), PAIR_SCHEMA)
    table.add(pairs(spark, a=1))
    snapshot_df = table.read()
    table.replace(pairs(spark, b=2))
    table.add(pairs(spark, c=3))
    assert_rows(snapshot_df, [("a", 1)])
    assert_rows(table.read(), [("b", 2), ("c", 3)])


def test_failed_write_is_not_visible(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), PAIR_SCHEMA)
    table.replace(pairs(spark, a=1))
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.replace(
            table.read().withColumn("name", F.raise_error("lost").cast("string"))
        )
    assert_rows(table.read(), [("a", 1)])
    table.replace(pairs(spark, b=2))
    assert_rows(table.read(), [("b", 2)])


def test_uncommitted_write_can_be_retried(spark, tmp_path):
    StoredTable(spark, str(tmp_path), PAIR_SCHEMA).add(pairs(spark, a=1), "batch-0")
    next(tmp_path.iterdir()).rename(tmp_path / "_draft-1")
    table = StoredTable(spark, str(tmp_path), PAIR_SCHEMA)
    assert_rows(table.read(), [])
    table.add(pairs(spark, a=1), "batch-0")
    assert_rows(table.read(), [("a", 1)])


def test_read_raises_when_a_write_is_missing(spark, tmp_path):
    for amount in (0, 1):
        StoredTable(spark, str(tmp_path), PAIR_SCHEMA).add(pairs(spark, a=amount))
    min(tmp_path.iterdir()).rename(tmp_path / "_mislaid")
    with pytest.raises(FileNotFoundError, match="write 0"):
        StoredTable(spark, str(tmp_path), PAIR_SCHEMA).read()


def test_compaction_preserves_concurrent_appends(spark, tmp_path):
    def simulate_concurrent_append(df: DataFrame) -> DataFrame:
        StoredTable(spark, str(tmp_path), PAIR_SCHEMA).add(pairs(spark, b=2))
        return df

    StoredTable(spark, str(tmp_path), PAIR_SCHEMA).add(pairs(spark, a=1))
    table = StoredTable(spark, str(tmp_path), PAIR_SCHEMA)
    assert_rows(table.compact(simulate_concurrent_append), [("a", 1)])
    assert_rows(table.read(), [("a", 1), ("b", 2)])
    assert_rows(spark.read.parquet(table.path).drop("write"), [("a", 1), ("b", 2)])


def test_writes_are_idempotent_across_compactions(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), PAIR_SCHEMA)
    for batch_id in (0, 1, 1, 1):
        assert_rows(
            table.add(pairs(spark, a=batch_id), f"batch-{batch_id}"), [("a", batch_id)]
        )
        table.compact()
    assert_rows(table.read(), [("a", 0), ("a", 1)])


def test_keyed_table_keeps_latest_row_per_key_across_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), PAIR_SCHEMA, ["name"])
    table.add(pairs(spark, a=0, b=0, c=0))
    for amount in range(1, 9):
        table.add(pairs(spark, a=amount))
    table.compact()
    table.add(pairs(spark, b=None))
    assert_rows(table.read(), [("a", 8), ("b", None), ("c", 0)])
    assert len(list(tmp_path.iterdir())) == 2


def test_cleanup_removes_only_superseded_writes_from_current_run(spark, tmp_path):
    StoredTable(spark, str(tmp_path), PAIR_SCHEMA).replace(pairs(spark, a=0))
    table = StoredTable(spark, str(tmp_path), PAIR_SCHEMA)
    for amount in (1, 2, 3, 4):
        table.replace(pairs(spark, a=amount))
    retained_amounts = [
        pq.read_table(folder)["amount"].to_pylist() for folder in table.superseded()
    ]
    assert retained_amounts == [[0], [3]]
    assert_rows(table.read(), [("a", 4)])


def test_time_lookups_skip_files_outside_requested_range(spark, tmp_path):
    spark.conf.set("spark.sql.adaptive.enabled", False)
    table = TickTable(spark, str(tmp_path))
    for hour in (0, 1):
        table.add(
            make_df(
                spark,
                [make_tick(time_at(60 * hour + minute), 1) for minute in range(60)],
            )
        )
    second_hour_df = make_df(spark, [(time_at(60),)], "period_start timestamp_ntz")
    assert (
        count_scanned_rows(
            lookups.filter_to_periods(table.indexed(), second_hour_df, HOUR)
        )
        == 60
    )
    assert (
        count_scanned_rows(
            lookups.since(table.indexed(), TIME_COLUMN, utc_column(time_at(60)))
        )
        == 60
    )


@pytest.mark.parametrize("broadcast_rows", [lookups.BROADCAST_ROWS, 0])
def test_anti_join_is_null_safe(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(lookups, "BROADCAST_ROWS", broadcast_rows)
    stored_ticks = [
        make_tick(time_at(), 1, None),
        make_tick(time_at(), 1, None),
        make_tick(time_at(1), 1, 5),
        make_tick(time_at(9), 1, 5),
    ]
    new_ticks = [
        make_tick(time_at(), 2, 5),
        make_tick(time_at(1), None, None),
        make_tick(time_at(1, 0, 1), 2, 5),
    ]
    incoming_df = make_df(
        spark, [make_tick(time_at(), 2, None), make_tick(time_at(1), 2, 5), *new_ticks]
    )
    assert_rows(
        lookups.anti_join_stored(
            incoming_df,
            make_df(spark, stored_ticks),
            TIME_COLUMN,
            ["server_name", "lsn"],
        ),
        new_ticks,
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    df = materialize(pairs(spark, a=1))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file for file in df.inputFiles()
    )
    assert_rows(df, [("a", 1)])


def test_iteration_store_deletes_previous_iteration_files(spark):
    store = IterationStore()
    first_df = store.stage(pairs(spark, a=1))
    files = first_df.inputFiles()
    assert_rows(store.stage(first_df.union(first_df)), [("a", 1)] * 2)
    assert files and not any(HadoopPath(spark, file).is_file() for file in files)


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
