"""Batch queries that decode feeds, bootstrap new ones and audit landed records."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import utc_column
from tickloom.operators import monitoring, offsets, snapshots
from tickloom.operators.envelopes import ENVELOPE_FIELDS, decode_any_format
from tickloom.operators.recovery import repair_ticks
from tickloom.operators.validation import profile_envelope_fields
from tickloom.plans import sql_parts as sql
from tickloom.plans.export import EXPORTED_AT, read_feed_ticks, resolve_target_folder
from tickloom.sources.feeds import FileFeed
from tickloom.sources.stored import StoredTable, schema_ddl
from tickloom.sources.tables import read_table
from tickloom.streaming.batches import append_new_rows


def decode_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the key and value of every distinct record in both feeds, regardless of format."""
    wrapped, bare = (
        decode_any_format(read_table(spark, data_dir, name)).select(
            F.lit(name).alias("feed"), "*"
        )
        for name in ("change_feed", "bare_feed")
    )
    return wrapped.unionByName(bare).distinct()


DECODE_FEEDS_SQL = f"""
WITH parsed AS (
    SELECT *, {sql.json_object_sql("msg_value")} AS message, {sql.json_object_sql("msg_key")} AS row_key
    FROM (SELECT 'change_feed' AS feed, * FROM change_feed
          UNION SELECT 'bare_feed', * FROM bare_feed)),
formed AS (
    SELECT *, CASE WHEN msg_value IS NULL THEN 'tombstone'
                   WHEN message IS NULL THEN 'malformed'
                   WHEN json_type(message, '$.payload') = 'OBJECT' THEN 'wrapped'
                   ELSE 'bare' END AS form,
           if(form = 'wrapped', json_extract(message, '$.payload'), message) AS envelope
    FROM parsed)
SELECT feed, topic, partition_no, msg_offset, form, {sql.text("op")} AS op,
       make_timestamp(coalesce({sql.json_integer_sql("payload.datetime_created", document="row_key")},
                               {sql.json_integer_sql("datetime_created", document="row_key")})) AS key_time,
       {sql.json_integer_sql("after.price", "INT")} AS price, {sql.json_integer_sql("after.volume", "INT")} AS volume,
       make_timestamp({sql.json_integer_sql("after.datetime_created")}) AS datetime_created
FROM formed
"""


def snapshot_feed(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    taken_at: datetime = EXPORTED_AT,
) -> DataFrame:
    """Write the source table as snapshot events to bootstrap a consumer that missed the history.

    Records go to a new ``landed`` folder under the target, where later feed records can be appended.
    """
    holding, connectors = (
        read_table(spark, data_dir, name) for name in ("holding", "connectors")
    )
    feed = FileFeed(f"{resolve_target_folder(spark, target)}/landed")
    snapshots.build_snapshot_records(
        holding, connectors, utc_column(taken_at)
    ).write.parquet(feed.path)
    return feed.read(spark)


def recover_rejected_ticks(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Repair and store ticks from records rejected only for their format, and return the table."""
    ticks = repair_ticks(read_table(spark, data_dir, "change_feed"))
    folder = resolve_target_folder(spark, target)
    table = StoredTable(
        spark, folder, schema_ddl(ticks), time_column="datetime_created"
    )
    append_new_rows(table, ticks)
    return table.read()


def _repaired_amount_sql(name: str) -> str:
    text = sql.text(f"after.{name}")
    return rf"""coalesce(json_type(envelope, '$.after.{name}'), 'NULL') AS {name}_type,
           CASE WHEN {name}_type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                  OR regexp_full_match({text}, '-?[0-9]+(\.[0-9]+)?')
                THEN try_cast(round(try_cast({text} AS DOUBLE)) AS INT) END AS {name}"""


RECOVER_REJECTED_TICKS_SQL = rf"""
WITH opened AS (
    SELECT *, json_type(message, '$.payload') IS DISTINCT FROM 'OBJECT' AS is_bare,
           if(is_bare, message, json_extract(message, '$.payload')) AS envelope
    FROM (SELECT *, {sql.json_object_sql("msg_value")} AS message FROM change_feed)),
repaired AS (
    SELECT *, {sql.text("op")} AS sent_op, {sql.text("after.datetime_created")} AS sent_time,
           CASE WHEN regexp_full_match(
                    sent_time, '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3])(:\d\d){{2}}\.\d{{6}}')
                THEN try_cast(sent_time AS TIMESTAMP) END AS text_time,
           coalesce(make_timestamp({sql.json_integer_sql("after.datetime_created")}), text_time) AS time,
           {_repaired_amount_sql("price")}, {_repaired_amount_sql("volume")}
    FROM opened)
SELECT DISTINCT topic, partition_no, msg_offset, lower(sent_op) AS op,
       {sql.text("source.name")} AS server_name, price, volume, time AS datetime_created,
       {sql.json_integer_sql("source.lsn")} AS lsn
FROM repaired
WHERE op IN ('c', 'r', 'u') AND json_type(envelope, '$.source.name') = 'VARCHAR'
  AND time IS NOT NULL AND (price IS NOT NULL OR price_type = 'NULL')
  AND (volume IS NOT NULL OR volume_type = 'NULL')
  AND (is_bare OR op <> sent_op OR text_time IS NOT NULL
       OR price_type IN ('DOUBLE', 'VARCHAR') OR volume_type IN ('DOUBLE', 'VARCHAR'))
"""


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges that are missing from the landed feed and need to be re-fetched."""
    return offsets.find_offset_gaps(read_table(spark, data_dir, "change_feed"))


OFFSET_GAPS_SQL = """
SELECT topic, partition_no, lag(msg_offset) OVER in_order + 1 AS first_missing,
       msg_offset - 1 AS last_missing, msg_offset - first_missing AS missing_count,
       lag(broker_ts) OVER in_order AS before_ts, broker_ts AS after_ts
FROM change_feed
WINDOW in_order AS (PARTITION BY topic, partition_no ORDER BY msg_offset)
QUALIFY missing_count > 0
"""


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's lag per partition."""
    records = read_table(spark, data_dir, "change_feed")
    return offsets.compute_consumer_lag(
        records, read_table(spark, data_dir, "consumer_offsets")
    )


CONSUMER_LAG_SQL = f"""
SELECT group_name, topic, partition_no, next_offset, max(msg_offset) + 1 AS end_offset,
       count(DISTINCT msg_offset) FILTER (coalesce(msg_offset >= next_offset, true))
           AS unread_records,
       min(broker_ts) FILTER (coalesce(msg_offset >= next_offset, true)) AS oldest_unread
FROM (SELECT *, unnest((SELECT list(DISTINCT group_name) FROM consumer_offsets)) AS group_name
      FROM change_feed)
LEFT JOIN {sql.LATEST_COMMITS} USING (group_name, topic, partition_no)
GROUP BY ALL
"""


def late_tick_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tick lateness per topic and how many ticks a one-hour watermark could drop."""
    return monitoring.lateness_by_topic(read_feed_ticks(spark, data_dir))


LATE_TICK_REPORT_SQL = f"""
WITH ticks AS (
    SELECT *, max(datetime_created) OVER (ORDER BY broker_ts {sql.STRICTLY_PRECEDING_FRAME}) AS front,
           greatest(epoch_us(front) - epoch_us(datetime_created), 0) AS lateness
    FROM (SELECT DISTINCT topic, partition_no, msg_offset, broker_ts, datetime_created
          FROM {sql.WRAPPED_TICKS}))
SELECT topic, count(*) AS tick_count, count(*) FILTER (lateness > 0) AS out_of_order,
       count(*) FILTER (lateness > 3600000000) AS over_one_hour,
       count(*) FILTER (date_trunc('hour', datetime_created) + INTERVAL 2 HOUR <= front)
           AS after_close,
       max(lateness) AS max_lateness_us
FROM ticks GROUP BY topic
"""


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the observed envelope fields, their JSON types and whether they are declared."""
    return profile_envelope_fields(read_table(spark, data_dir, "change_feed"))


SCHEMA_DRIFT_SQL = f"""
WITH sections AS (
    SELECT broker_ts, section, json_extract(envelope, '$.' || section) AS body
    FROM (SELECT *, unnest(['before', 'after', 'source', 'transaction']) AS section
          FROM (SELECT DISTINCT * FROM {sql.envelopes_sql("change_feed")}))),
fields AS (
    SELECT broker_ts, section, unnest(json_keys(body)) AS field_name,
           unnest(json_extract(body, '$.*')) AS member
    FROM sections WHERE json_type(body) = 'OBJECT')
SELECT section, field_name,
       CASE WHEN regexp_full_match(member::VARCHAR, '-?[0-9]+') THEN 'integer'
            WHEN json_type(member) = 'DOUBLE' THEN 'fraction'
            WHEN json_type(member) = 'VARCHAR' THEN 'string'
            ELSE lower(json_type(member)) END AS json_type,
       CASE section WHEN 'source' THEN field_name IN {tuple(ENVELOPE_FIELDS["source"])}
                    WHEN 'transaction' THEN field_name IN {tuple(ENVELOPE_FIELDS["transaction"])}
                    ELSE field_name IN {tuple(ENVELOPE_FIELDS["after"])} END AS declared,
       count(*) AS record_count, min(broker_ts) AS first_seen, max(broker_ts) AS last_seen
FROM fields GROUP BY ALL
"""


def approx_capture_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate typical and tail commit-to-capture latency per topic and day."""
    return monitoring.capture_lags(read_table(spark, data_dir, "change_feed"))


def approx_changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct source rows changed, per hour and cumulatively."""
    return monitoring.approx_distinct_changed_rows(
        read_table(spark, data_dir, "change_feed")
    )
