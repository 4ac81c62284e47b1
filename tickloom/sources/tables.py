"""Schemas and keys of the exported Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RECORD_SCHEMA = (
    "topic string, partition_no bigint, msg_offset bigint, broker_ts timestamp_ntz, "
    "msg_key binary, msg_value binary"
)
HOLDING_SCHEMA = (
    "server_name string, price int, volume int, datetime_created timestamp_ntz"
)
TICK_SCHEMA = f"{HOLDING_SCHEMA}, lsn bigint"
QUOTE_SCHEMA = (
    "quote_id bigint, server_name string, price decimal(14,2), volume bigint, "
    "datetime_created timestamp_ntz"
)

SCHEMAS = {
    "change_feed": RECORD_SCHEMA,
    "bare_feed": RECORD_SCHEMA,
    "raw_ticks": TICK_SCHEMA,
    "holding": HOLDING_SCHEMA,
    "pending_quotes": QUOTE_SCHEMA,
    "consumer_offsets": (
        "group_name string, topic string, partition_no bigint, next_offset bigint, "
        "committed_at timestamp_ntz"
    ),
    "connectors": "server_name string, topic string, db_name string, zone_name string",
    "events": "event_id bigint, ts timestamp_ntz, event_type string, value double",
}

# Key columns for a feed partition, a feed record, a source row and a change event on that row.
# The last two start with the timestamp: Spark sorts fastest on a high-cardinality first column.
PARTITION_KEY = ("topic", "partition_no")
RECORD_KEY = (*PARTITION_KEY, "msg_offset")
ROW_KEY = ("datetime_created", "server_name")
CHANGE_KEY = (*ROW_KEY, "lsn")

# Spark does not push timestamp_ntz filters down to Parquet statistics. To enable data skipping,
# tables written by this library also store their time in this column, as whole epoch minutes.
MINUTE_INDEX = "epoch_minute"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an exported table's Parquet file or folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an exported table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
