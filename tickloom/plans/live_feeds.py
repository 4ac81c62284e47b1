"""Streaming jobs that ingest and validate the feed, run over the exported records."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.times import DAY
from tickloom.operators.envelopes import ENVELOPE_FIELDS
from tickloom.plans import sql_parts as sql
from tickloom.plans.export import bare_feed, drain, wrapped_feed
from tickloom.sources.feeds import StartingOffsets
from tickloom.sources.tables import table_path
from tickloom.streaming.followers import (
    ConsumerGroupTakeover,
    ConsumerGroupReplay,
    TailConsumer,
)
from tickloom.streaming.ingest import TickIngest, TickRetention
from tickloom.streaming.logs import ChangeLog, FeedHealth, Quarantine, RowImages

REPLAY_SINCE = datetime(2024, 11, 5)
TAIL_STARTED_AT = datetime(2024, 11, 6)


def _section_fields_sql(section: str) -> str:
    """Build SQL that extracts each declared field of an envelope section, aliased by name."""

    def build_field_sql(name: str, dtype: str) -> str:
        path = f"{section}.{name}"
        return (
            sql.text(path) if dtype == "string" else sql.json_integer_sql(path, dtype)
        )

    return ", ".join(
        f'"{name}": {build_field_sql(name, dtype)}'
        for name, dtype in ENVELOPE_FIELDS[section].items()
    )


def ingest_ticks(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append every after-image in the feed to the tick table, and return that table."""
    return drain(TickIngest, spark, wrapped_feed(data_dir), target)


INGEST_TICKS_SQL = f"""
SELECT server_name, price, volume, datetime_created,
       date_trunc('second', datetime_created) AS created_second, lsn
FROM {sql.WRAPPED_TICKS}
"""


def stream_tick_retention(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    retention: timedelta = DAY,
) -> DataFrame:
    """Maintain a tick table with a retention period; report retained and expired ticks per day."""
    return drain(
        TickRetention, spark, wrapped_feed(data_dir), target, retention=retention
    )


STREAM_TICK_RETENTION_SQL = f"""
WITH ticks AS (
    SELECT *, date_trunc('second', datetime_created) AS second,
           datetime_created >= (SELECT max(broker_ts) - INTERVAL 1 DAY FROM change_feed) AS kept
    FROM {sql.WRAPPED_TICKS})
SELECT datetime_created::DATE AS tick_date, count(*) FILTER (NOT kept) AS expired_ticks,
       count(*) FILTER (kept) AS kept_ticks, min(datetime_created) FILTER (kept) AS first_kept,
       (sum(price) FILTER (kept))::BIGINT AS kept_price_sum,
       (SELECT max(fall) FROM {sql.drawdowns_sql("ticks", time="second")}) AS maxdrawdown
FROM ticks GROUP BY tick_date
"""


def stream_change_log(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Flatten the unwrapped feed into a change log with one column per envelope field."""
    return drain(ChangeLog, spark, bare_feed(data_dir), target)


STREAM_CHANGE_LOG_SQL = f"""
SELECT {sql.json_integer_sql("before.price", "INT")} AS before_price,
       {sql.json_integer_sql("before.volume", "INT")} AS before_volume,
       make_timestamp({sql.json_integer_sql("before.datetime_created")}) AS before_datetime_created,
       {sql.json_integer_sql("after.price", "INT")} AS after_price,
       {sql.json_integer_sql("after.volume", "INT")} AS after_volume,
       make_timestamp({sql.json_integer_sql("after.datetime_created")}) AS after_datetime_created,
       {_section_fields_sql("source")}, {_section_fields_sql("transaction")}, {sql.text("op")} AS op,
       {sql.json_integer_sql("ts_ms")} AS operation_ts_ms, {sql.json_integer_sql("ts_us")} AS operation_ts_us,
       {sql.json_integer_sql("ts_ns")} AS operation_ts_ns
FROM {sql.envelopes_sql("bare_feed")}
"""


def stream_row_images(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Log the before- and after-image of every record of the wrapped feed."""
    return drain(RowImages, spark, wrapped_feed(data_dir), target)


STREAM_ROW_IMAGES_SQL = f"""
SELECT topic, partition_no, msg_offset,
       if(json_type(envelope, '$.before') = 'OBJECT', {{{_section_fields_sql("before")}}}, NULL) AS before,
       if(json_type(envelope, '$.after') = 'OBJECT', {{{_section_fields_sql("after")}}}, NULL) AS after
FROM {sql.envelopes_sql("change_feed")}
"""


def resume_from_offsets(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    group: str = "tick-store",
) -> DataFrame:
    """Ingest the ticks at or after a stopped consumer group's committed offsets."""
    offsets_path = table_path(data_dir, "consumer_offsets")
    return drain(
        ConsumerGroupTakeover,
        spark,
        wrapped_feed(data_dir),
        target,
        commits=offsets_path,
        group=group,
    )


RESUME_FROM_OFFSETS_SQL = f"""
SELECT DISTINCT topic, partition_no, msg_offset, price, volume, datetime_created
FROM {sql.WRAPPED_TICKS}
LEFT JOIN (FROM {sql.LATEST_COMMITS} WHERE group_name = 'tick-store') USING (topic, partition_no)
WHERE coalesce(msg_offset >= next_offset, true)
"""


def replay_consumed_offsets(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    since: datetime = REPLAY_SINCE,
) -> DataFrame:
    """Replay the records each consumer group consumed after ``since``, for reprocessing."""
    offsets_path = table_path(data_dir, "consumer_offsets")
    return drain(
        ConsumerGroupReplay,
        spark,
        wrapped_feed(data_dir),
        target,
        commits=offsets_path,
        since=since,
    )


REPLAY_CONSUMED_OFFSETS_SQL = f"""
WITH ranges AS (
    SELECT group_name, topic, partition_no, max(next_offset) AS end_offset,
           first(next_offset ORDER BY committed_at DESC, next_offset DESC)
               FILTER (committed_at <= TIMESTAMP '{REPLAY_SINCE}') AS first_offset
    FROM consumer_offsets GROUP BY ALL)
SELECT DISTINCT group_name, topic, partition_no, msg_offset, op, price, volume, datetime_created
FROM {sql.decoded_feed_sql("change_feed")} JOIN ranges USING (topic, partition_no)
WHERE coalesce(msg_offset >= first_offset, true) AND msg_offset < end_offset
"""


def tail_from_latest(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    starting: StartingOffsets = "latest",
    started_at: datetime | None = TAIL_STARTED_AT,
) -> DataFrame:
    """Subscribe to the unwrapped feed at its latest offsets and store subsequent records."""
    return drain(
        TailConsumer,
        spark,
        bare_feed(data_dir),
        target,
        starting=starting,
        started_at=started_at,
    )


TAIL_FROM_LATEST_SQL = f"""
SELECT DISTINCT topic, partition_no, msg_offset, broker_ts, op, price, volume, datetime_created
FROM {sql.decoded_feed_sql("bare_feed")}
QUALIFY coalesce(msg_offset > max(msg_offset) FILTER (broker_ts < TIMESTAMP '{TAIL_STARTED_AT}')
                              OVER (PARTITION BY topic, partition_no), true)
"""


def quarantine_bad_records(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Split the feed into valid and invalid records, and return the invalid ones with reasons."""
    return drain(Quarantine, spark, wrapped_feed(data_dir), target)


QUARANTINE_BAD_RECORDS_SQL = f"""
SELECT DISTINCT topic, partition_no, msg_offset,
       CASE WHEN message IS NULL THEN 'malformed'
            WHEN json_type(envelope) IS DISTINCT FROM 'OBJECT' THEN 'no_envelope'
            WHEN coalesce(op, '') NOT IN ('c', 'r', 'u', 'd') THEN 'bad_op'
            WHEN server_name IS NULL THEN 'no_source'
            WHEN {sql.json_integer_sql("datetime_created", document="image")} IS NULL THEN 'no_key'
            WHEN json_type(image, '$.price') <> 'NULL'
                 AND {sql.json_integer_sql("price", "INT", "image")} IS NULL
              OR json_type(image, '$.volume') <> 'NULL'
                 AND {sql.json_integer_sql("volume", "INT", "image")} IS NULL THEN 'bad_value'
       END AS reason,
       octet_length(msg_value)::INT AS value_bytes
FROM (SELECT *, json_extract(envelope, if(op = 'd', '$.before', '$.after')) AS image
      FROM {sql.decoded_feed_sql("change_feed")})
WHERE msg_value IS NOT NULL AND reason IS NOT NULL
"""


def stream_feed_health(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count each operation type, tombstones and unreadable records per topic and arrival hour."""
    return drain(FeedHealth, spark, wrapped_feed(data_dir), target)


STREAM_FEED_HEALTH_SQL = f"""
SELECT topic, date_trunc('hour', broker_ts) AS hour_start, count(*) AS records,
       count(*) FILTER (op = 'c') AS creates, count(*) FILTER (op = 'u') AS updates,
       count(*) FILTER (op = 'd') AS deletes, count(*) FILTER (op = 'r') AS snapshot_reads,
       count(*) FILTER (msg_value IS NULL) AS tombstones,
       records - creates - updates - deletes - snapshot_reads - tombstones AS unreadable,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
FROM {sql.decoded_feed_sql("change_feed")} GROUP BY topic, hour_start
"""
