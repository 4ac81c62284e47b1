"""Queries on the change history of source rows, read from the landed CDC feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import changes
from tickloom.operators.lineage import trace_row_moves
from tickloom.plans import sql_parts as sql
from tickloom.plans.export import read_feed_changes, resolve_target_folder
from tickloom.sources.stored import overwrite_table

_ROW_HISTORY = (
    "WINDOW history AS (PARTITION BY server_name, datetime_created ORDER BY lsn)"
)


def holding_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write every version of each source row with its validity interval (SCD Type 2)."""
    versions = changes.build_version_history(read_feed_changes(spark, data_dir))
    return overwrite_table(versions, resolve_target_folder(spark, target))


HOLDING_HISTORY_SQL = f"""
SELECT server_name, datetime_created, lsn AS from_lsn, lead(lsn) OVER history AS to_lsn,
       price, volume, committed_at AS valid_from, lead(committed_at) OVER history AS valid_to,
       lead(op) OVER history AS ended_by, to_lsn IS NULL AS is_current
FROM {sql.DISTINCT_CHANGES} {_ROW_HISTORY} QUALIFY op <> 'd'
"""


def price_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return updates that changed a price or volume, with old and new values and their delay."""
    return changes.find_corrections(read_feed_changes(spark, data_dir))


PRICE_CORRECTIONS_SQL = f"""
SELECT server_name, datetime_created, lsn, old_price, price AS new_price,
       old_volume, volume AS new_volume, price::BIGINT - old_price AS price_change,
       epoch_us(committed_at) - epoch_us(datetime_created) AS delay_us
FROM {sql.DISTINCT_CHANGES}
WHERE op = 'u' AND json_type(envelope, '$.before') = 'OBJECT'
  AND (price IS DISTINCT FROM old_price OR volume IS DISTINCT FROM old_volume)
"""


def before_image_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes inconsistent with the row's previous change, which suggests lost events."""
    return changes.find_continuity_breaks(read_feed_changes(spark, data_dir))


BEFORE_IMAGE_BREAKS_SQL = f"""
SELECT server_name, datetime_created, lsn, lag(lsn) OVER history AS previous_lsn, op,
       CASE WHEN lag(op) OVER history = 'd' THEN if(op = 'c', NULL, 'missed_create')
            WHEN op = 'c' THEN 'missed_delete'
            WHEN if(op = 'r', price, old_price) IS DISTINCT FROM lag(price) OVER history
              OR if(op = 'r', volume, old_volume) IS DISTINCT FROM lag(volume) OVER history
            THEN 'missed_update' END AS problem
FROM {sql.DISTINCT_CHANGES} {_ROW_HISTORY} QUALIFY previous_lsn IS NOT NULL AND problem IS NOT NULL
"""


def transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize changes by source transaction, including the number of missing changes."""
    return changes.summarize_transactions(read_feed_changes(spark, data_dir))


TRANSACTION_SUMMARY_SQL = f"""
SELECT server_name, tx_id, count(*) AS changes, count(*) FILTER (op = 'c') AS creates,
       count(*) FILTER (op = 'u') AS updates, count(*) FILTER (op = 'd') AS deletes,
       count(*) FILTER (op = 'r') AS snapshot_reads, min(lsn) AS first_lsn, max(lsn) AS last_lsn,
       max(committed_at) AS committed_at,
       max(place) FILTER (place > 0) - count(DISTINCT place) FILTER (place > 0) AS missing_changes
FROM (SELECT *, {sql.json_integer_sql("source.txId")} AS tx_id,
             {sql.json_integer_sql("transaction.data_collection_order")} AS place
      FROM {sql.DISTINCT_CHANGES})
WHERE tx_id IS NOT NULL GROUP BY ALL
"""


def moved_row_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each change of a row's timestamp key through to the row's final timestamp."""
    return trace_row_moves(read_feed_changes(spark, data_dir))


MOVED_ROW_LINEAGE_SQL = f"""
WITH RECURSIVE halves AS (
    SELECT DISTINCT server_name, lsn, op, datetime_created AS moment FROM {sql.DELIVERED_CHANGES}),
moves AS (
    SELECT server_name, lsn, min(moment) FILTER (op = 'd') AS old_time,
           min(moment) FILTER (op = 'c') AS new_time
    FROM halves GROUP BY ALL HAVING count_if(op = 'd') = 1 AND count_if(op = 'c') = 1),
links AS (
    SELECT *, (SELECT min(lsn) FROM halves
               WHERE op = 'd' AND server_name = moves.server_name
                 AND moment = moves.new_time AND lsn > moves.lsn) AS next_lsn
    FROM moves),
walks AS (
    SELECT *, new_time AS final_time, 0 AS later_moves FROM links
    UNION ALL
    SELECT walks.server_name, walks.lsn, walks.old_time, walks.new_time,
           links.next_lsn, links.new_time, later_moves + 1
    FROM walks JOIN links ON links.server_name = walks.server_name AND links.lsn = walks.next_lsn)
SELECT * EXCLUDE (next_lsn) FROM walks
QUALIFY later_moves = max(later_moves) OVER (PARTITION BY server_name, lsn)
"""
