"""Streaming change data capture (CDC) jobs, run over the exported records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.plans import sql_parts as sql
from tickloom.plans.export import drain, wrapped_feed
from tickloom.streaming import replicas


def stream_holding_replica(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain a replica of the source table with soft deletes."""
    return drain(replicas.HoldingReplica, spark, wrapped_feed(data_dir), target)


STREAM_HOLDING_REPLICA_SQL = f"""
SELECT server_name, datetime_created, if(op = 'd', NULL, price) AS price,
       if(op = 'd', NULL, volume) AS volume, op, lsn, op = 'd' AS is_deleted
FROM {sql.LATEST_CHANGES}
"""


def stream_distinct_changes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate the at-least-once feed into a table with one row per change."""
    return drain(replicas.DistinctChanges, spark, wrapped_feed(data_dir), target)


STREAM_DISTINCT_CHANGES_SQL = f"""
SELECT DISTINCT server_name, datetime_created, lsn, op, if(op = 'd', old_price, price) AS price,
       if(op = 'd', old_volume, volume) AS volume
FROM {sql.DELIVERED_CHANGES}
"""


def stream_corrected_ohlc(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain hourly candles in which an update replaces a tick and a delete retracts it."""
    return drain(replicas.CorrectedCandles, spark, wrapped_feed(data_dir), target)


STREAM_CORRECTED_OHLC_SQL = f"""
SELECT {sql.HOUR_START}, {sql.OHLC}, count(*) AS row_count
FROM {sql.LATEST_CHANGES} WHERE op <> 'd' AND price IS NOT NULL GROUP BY ALL
"""


def stream_net_position(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain each server's net change in row count, volume and value."""
    return drain(replicas.NetPosition, spark, wrapped_feed(data_dir), target)


STREAM_NET_POSITION_SQL = f"""
SELECT server_name, sum(adds - removes)::BIGINT AS net_rows,
       sum(coalesce(adds * volume, 0) - coalesce(removes * old_volume, 0))::BIGINT AS net_volume,
       sum(coalesce(adds * price * volume, 0)
           - coalesce(removes * old_price * old_volume, 0))::DECIMAL(38, 0) AS net_value
FROM (SELECT *, (op IN ('c', 'u'))::HUGEINT AS adds, (op IN ('u', 'd'))::HUGEINT AS removes
      FROM {sql.DISTINCT_CHANGES})
GROUP BY ALL
"""
