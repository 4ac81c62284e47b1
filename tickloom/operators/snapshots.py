"""Publish source rows as change events so a new consumer can bootstrap from a full snapshot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import to_instant, to_micros
from tickloom.operators.envelopes import SNAPSHOT_READ
from tickloom.operators.lookups import prepare_lookup_table

# Source schema and table on each server. The default topic is <server>.<schema>.<table>.
SOURCE_SCHEMA, SOURCE_TABLE = "bank", "holding"

# Lower than every real LSN, so any change event for a row takes precedence over its snapshot.
SNAPSHOT_LSN = -1

# Above all broker partition numbers, so snapshot record keys never collide with real ones.
FIRST_SNAPSHOT_PARTITION = 2**31


def build_snapshot_records(
    holding: DataFrame, connectors: DataFrame, taken_at: Column
) -> DataFrame:
    """Build a raw feed record containing a wrapped snapshot-read event for each source row.

    Consuming these records and the retained feed, in any order, reproduces the source table as of
    the end of that feed. Each input split becomes a partition, so no shuffle is needed.
    """
    row_key = to_micros("datetime_created").alias("datetime_created")
    ts_ms = F.unix_millis(to_instant(taken_at)).alias("ts_ms")
    schema = F.lit(SOURCE_SCHEMA).alias("schema")
    table = F.lit(SOURCE_TABLE).alias("table")
    source = F.struct(
        F.col("server_name").alias("name"),
        ts_ms,
        F.lit("true").alias("snapshot"),
        F.col("db_name").alias("db"),
        schema,
        table,
        F.lit(SNAPSHOT_LSN).alias("lsn"),
    )
    value = _encode_message(
        F.lit(None).alias("before"),
        F.struct("price", "volume", row_key).alias("after"),
        source.alias("source"),
        F.lit(SNAPSHOT_READ).alias("op"),
        ts_ms,
    )
    connector_lookup = prepare_lookup_table(
        connectors.select("server_name", "topic", "db_name")
    )
    return holding.join(connector_lookup, "server_name", "left").select(
        F.coalesce("topic", F.concat_ws(".", "server_name", schema, table)).alias(
            "topic"
        ),
        (F.spark_partition_id() + FIRST_SNAPSHOT_PARTITION).alias("partition_no"),
        F.monotonically_increasing_id().alias("msg_offset"),
        taken_at.alias("broker_ts"),
        _encode_message(row_key).alias("msg_key"),
        value.alias("msg_value"),
    )


def _encode_message(*fields: Column) -> Column:
    """Serialize ``fields`` as UTF-8 JSON under a ``payload`` key, including null fields."""
    wrapped = F.struct(F.struct(*fields).alias("payload"))
    return F.to_json(wrapped, {"ignoreNullFields": "false"}).cast("binary")
