"""Maintenance jobs that write new versions of the exported tables, preserving the originals."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom import upkeep
from tickloom.functions.times import utc_column
from tickloom.operators.changes import apply_changes, undo_changes
from tickloom.operators.source_rows import find_source_mismatches
from tickloom.operators.standing import quote_deviations
from tickloom.plans import sql_parts as sql
from tickloom.plans.export import (
    EXPORTED_AT,
    read_feed_changes,
    read_feed_ticks,
    read_stored_ticks,
    stored_ticks_path,
    resolve_target_folder,
)
from tickloom.sources.folders import HadoopPath
from tickloom.sources.stored import TickTable, overwrite_table
from tickloom.sources.tables import read_table

REWIND_TO = datetime(2024, 11, 4, 5)


def merge_changes_into_holding(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write a copy of the source table with the feed's inserts, updates and deletes merged in."""
    merged = apply_changes(
        read_table(spark, data_dir, "holding"), read_feed_changes(spark, data_dir)
    )
    return overwrite_table(merged, resolve_target_folder(spark, target))


MERGE_CHANGES_INTO_HOLDING_SQL = f"""
WITH latest AS {sql.LATEST_CHANGES}
SELECT server_name, datetime_created, price, volume, lsn FROM latest WHERE op <> 'd'
UNION ALL
SELECT server_name, datetime_created, price, volume, NULL
FROM holding ANTI JOIN latest USING (server_name, datetime_created)
"""


def rewind_holding(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: datetime = REWIND_TO,
) -> DataFrame:
    """Write a snapshot of the source table at ``as_of`` by rolling back later changes."""
    holding = read_table(spark, data_dir, "holding")
    snapshot = undo_changes(
        holding, read_feed_changes(spark, data_dir), utc_column(as_of)
    )
    return overwrite_table(snapshot, resolve_target_folder(spark, target))


REWIND_HOLDING_SQL = f"""
WITH undone AS (
    FROM {sql.DISTINCT_CHANGES} WHERE op <> 'r' AND committed_at > TIMESTAMP '{REWIND_TO}'
    QUALIFY lsn = min(lsn) OVER (PARTITION BY server_name, datetime_created))
SELECT server_name, datetime_created, old_price AS price, old_volume AS volume, true AS restored
FROM undone WHERE op <> 'c'
UNION ALL
SELECT server_name, datetime_created, price, volume, false
FROM holding ANTI JOIN undone USING (server_name, datetime_created)
"""


def backfill_ticks(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Backfill the tick table from the feed and return the ticks that were missing."""
    table = TickTable(spark, resolve_target_folder(spark, target))
    exported_ticks = read_stored_ticks(spark, data_dir)
    return upkeep.backfill(table, exported_ticks, read_feed_ticks(spark, data_dir))


BACKFILL_TICKS_SQL = f"""
SELECT server_name, price, volume, datetime_created, lsn
FROM {sql.WRAPPED_TICKS} AS fed
ANTI JOIN raw_ticks AS kept
    ON fed.server_name = kept.server_name AND fed.datetime_created = kept.datetime_created
    AND fed.lsn IS NOT DISTINCT FROM kept.lsn
WHERE server_name IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY server_name, datetime_created, lsn ORDER BY topic, partition_no, msg_offset) = 1
"""


def refresh_hourly_candles(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the feed's ticks into the stored hourly candles, and flag new and revised candles."""
    table = upkeep.candle_table(spark, resolve_target_folder(spark, target))
    exported_ticks = read_stored_ticks(spark, data_dir)
    return upkeep.refresh_candles(
        table, exported_ticks, read_feed_ticks(spark, data_dir)
    )


REFRESH_HOURLY_CANDLES_SQL = f"""
WITH earlier AS (SELECT {sql.HOUR_START}, {sql.OHLC} FROM raw_ticks GROUP BY ALL),
refreshed AS (
    SELECT {sql.HOUR_START}, {sql.OHLC}
    FROM (FROM raw_ticks UNION ALL BY NAME FROM {sql.WRAPPED_TICKS}) GROUP BY ALL)
SELECT refreshed.*, CASE WHEN earlier.hour_start IS NULL THEN 'new'
                         WHEN refreshed IS DISTINCT FROM earlier THEN 'revised'
                         ELSE 'unchanged' END AS status
FROM refreshed LEFT JOIN earlier ON refreshed.hour_start = earlier.hour_start
"""


def compact_tick_table(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate the tick table, partition it by day, sort it by time and return daily stats."""
    table = TickTable(spark, resolve_target_folder(spark, target))
    source_path = stored_ticks_path(spark, data_dir)
    in_place = (
        HadoopPath(spark, source_path).uri() == HadoopPath(spark, table.path).uri()
    )
    return upkeep.compact(
        table, None if in_place else read_stored_ticks(spark, data_dir)
    )


COMPACT_TICK_TABLE_SQL = """
SELECT datetime_created::DATE AS tick_date, sum(copies)::BIGINT AS rows_in, count(*) AS rows_out,
       min(datetime_created) AS first_time, max(datetime_created) AS last_time,
       sum(price)::BIGINT AS price_sum
FROM (SELECT *, count(*) AS copies FROM raw_ticks GROUP BY ALL) GROUP BY ALL
"""


def quote_price_check(
    spark: SparkSession, data_dir: str, load_time: datetime | None = EXPORTED_AT
) -> DataFrame:
    """Compare each pending quote with its server's prevailing price, as a pre-load check."""
    quotes, holding = (
        read_table(spark, data_dir, name) for name in ("pending_quotes", "holding")
    )
    return quote_deviations(quotes, holding, utc_column(load_time or datetime.now(UTC)))


QUOTE_PRICE_CHECK_SQL = f"""
SELECT quote_id, quotes.server_name, quoted_at AS datetime_created, quotes.price,
       priced.price AS server_price, priced.datetime_created AS server_time,
       (quotes.price - priced.price)::DECIMAL(15, 2) AS difference,
       if(server_price > 0, difference::DOUBLE / server_price, NULL) AS deviation
FROM (SELECT *, coalesce(datetime_created, TIMESTAMP '{EXPORTED_AT}') AS quoted_at
      FROM pending_quotes) AS quotes
ASOF LEFT JOIN (FROM holding WHERE price IS NOT NULL) AS priced
    ON quotes.server_name = priced.server_name AND quoted_at >= priced.datetime_created
"""


def load_pending_quotes(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    load_time: datetime | None = EXPORTED_AT,
) -> DataFrame:
    """Insert pending quotes into the source table and return each quote's load status."""
    target_dir = resolve_target_folder(spark, target)
    return upkeep.load_quotes(
        table=upkeep.holding_table(spark, f"{target_dir}/holding"),
        rejects=upkeep.reject_table(spark, f"{target_dir}/rejects"),
        exported=read_table(spark, data_dir, "holding"),
        quotes=read_table(spark, data_dir, "pending_quotes"),
        load_time=load_time,
    )


LOAD_PENDING_QUOTES_SQL = f"""
WITH quotes AS (
    SELECT *, coalesce(price, 0) BETWEEN -2147483648 AND 2147483647
              AND coalesce(volume, 0) BETWEEN -2147483648 AND 2147483647 AS fits
    FROM (SELECT quote_id, server_name, round(price) AS price, volume,
                 coalesce(datetime_created, TIMESTAMP '{EXPORTED_AT}') AS datetime_created
          FROM pending_quotes)),
judged AS (
    SELECT quotes.*,
           CASE WHEN NOT fits THEN 'out_of_range'
                WHEN holding.server_name IS NOT NULL THEN 'exists'
                WHEN quote_id > min(quote_id) FILTER (fits) OVER (
                    PARTITION BY server_name, datetime_created) THEN 'duplicate'
                ELSE 'inserted' END AS status
    FROM quotes LEFT JOIN holding USING (server_name, datetime_created))
SELECT quote_id, server_name, datetime_created,
       if(status = 'inserted', price, NULL)::INT AS price,
       if(status = 'inserted', volume, NULL)::INT AS volume, status
FROM judged
"""


def reconcile_ticks_with_holding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys where the tick table and source table differ, with the mismatch type."""
    return find_source_mismatches(
        read_stored_ticks(spark, data_dir), read_table(spark, data_dir, "holding")
    )


RECONCILE_TICKS_WITH_HOLDING_SQL = """
WITH ticks AS (
    FROM raw_ticks
    QUALIFY row_number() OVER (
        PARTITION BY server_name, datetime_created
        ORDER BY lsn DESC NULLS LAST, price DESC NULLS LAST, volume DESC NULLS LAST) = 1)
SELECT server_name, datetime_created,
       CASE WHEN ticks.server_name IS NULL THEN 'missing_tick'
            WHEN holding.server_name IS NULL THEN 'not_in_source'
            WHEN holding.price IS DISTINCT FROM ticks.price
              OR holding.volume IS DISTINCT FROM ticks.volume THEN 'different' END AS status,
       holding.price AS source_price, holding.volume AS source_volume,
       ticks.price AS tick_price, ticks.volume AS tick_volume
FROM holding FULL JOIN ticks USING (server_name, datetime_created)
WHERE status IS NOT NULL
"""
