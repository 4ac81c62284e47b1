"""Tests that hot keys neither affect query results nor produce skewed shuffle partitions."""

from __future__ import annotations

from collections.abc import Iterator

import pytest

from tests.awkward import HOT_ROWS, generate_skewed_tables
from tests.support import assert_rows, run_sql, get_query_sql, write_export
from tickloom import plans
from tickloom.sources.tables import read_table

# Minimum uncompressed size of a shuffled row with one key and one value.
MIN_ROW_BYTES = 28

ORDER_DEPENDENT_QUERIES = [
    "hourly_ohlc",
    "max_drawdown",
    "max_drawdown_ratio",
    "max_drawdown_by_server",
    "underwater_curve",
    "drawdown_episodes",
    "time_weighted_price",
    "trailing_hour_extremes",
    "consolidated_price",
    "offset_gaps",
    "consumer_lag",
    "late_tick_report",
    "before_image_breaks",
    "transaction_summary",
    "reconcile_ticks_with_holding",
]


def iter_max_partition_bytes(node) -> Iterator[int]:
    """Yield the largest partition size, in bytes, of each shuffle under an executed plan node."""
    node_name = node.nodeName()
    if node_name == "ShuffleQueryStage" and node.mapStats().isDefined():
        yield max(node.mapStats().get().bytesByPartitionId())
    if node_name == "AdaptiveSparkPlan":
        yield from iter_max_partition_bytes(node.executedPlan())
    elif node_name.endswith("QueryStage"):
        yield from iter_max_partition_bytes(node.plan())
    for index in range(node.children().size()):
        yield from iter_max_partition_bytes(node.children().apply(index))


def has_skewed_partition(df) -> bool:
    sizes = iter_max_partition_bytes(df._jdf.queryExecution().executedPlan())
    return max(sizes) >= HOT_ROWS * MIN_ROW_BYTES


def test_detects_skew_when_repartitioning_by_server(spark, skewed_dir):
    repartitioned_df = (
        read_table(spark, skewed_dir, "holding")
        .repartition("server_name")
        .select("price")
    )
    repartitioned_df.toArrow()
    assert has_skewed_partition(repartitioned_df)


@pytest.mark.parametrize("name", ORDER_DEPENDENT_QUERIES)
def test_hot_keys_are_preaggregated_or_split_before_shuffle(spark, skewed_dir, name):
    spark.conf.set("spark.sql.shuffle.partitions", 100)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    actual = plans.catalog()[name](spark, skewed_dir)
    assert_rows(actual, run_sql(get_query_sql(name), skewed_dir))
    assert not has_skewed_partition(actual)


@pytest.mark.parametrize("lsn_step", [1, 2**22])
def test_hot_row_key_is_split_regardless_of_lsn_spacing(spark, tmp_path, lsn_step):
    spark.conf.set("spark.sql.shuffle.partitions", 100)
    data_dir = write_export(tmp_path, generate_skewed_tables(lsn_step))
    actual = plans.catalog()["before_image_breaks"](spark, data_dir)
    assert_rows(actual, run_sql(get_query_sql("before_image_breaks"), data_dir))
    assert not has_skewed_partition(actual)
    history = plans.catalog()["holding_history"](spark, data_dir)
    assert_rows(history, run_sql(get_query_sql("holding_history"), data_dir))
