"""Batch maintenance of stored tables: backfill, compaction, candle refresh and bulk loads.

Functions that take both exported rows and a stored table bootstrap the table from the export if it
is new. Later runs use only the table, and the export is never modified.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.prices import PARTIAL_CANDLE_SCHEMA
from tickloom.functions.times import HOUR, utc_column
from tickloom.operators.candles import candles, merge_candles, with_revision_status
from tickloom.operators.changes import deduplicate_changes
from tickloom.operators.lookups import (
    anti_join_stored,
    join_null_safe,
    prepare_lookup_table,
)
from tickloom.operators.source_rows import classify_quotes
from tickloom.sources.folders import materialize
from tickloom.sources.stored import KeyedTable, StoredTable, TickTable
from tickloom.sources.tables import CHANGE_KEY, HOLDING_SCHEMA, QUOTE_SCHEMA

_SAMPLED_SHARE, _MOST_MASS_COPIES = 0.001, 10_000

_OUTCOME_SCHEMA = (
    "quote_id bigint, server_name string, datetime_created timestamp_ntz, price int, volume int, "
    f"status string, sent struct<{QUOTE_SCHEMA}>, load_no bigint"
)


def backfill(table: TickTable, exported: DataFrame, feed_ticks: DataFrame) -> DataFrame:
    """Append the decoded ticks that are missing from the table, and return them.

    Ticks are keyed by server, timestamp and LSN. Ticks with a null server name are skipped.
    """
    if table.is_new():
        table.add(exported)
    valid_ticks = feed_ticks.filter(F.col("server_name").isNotNull())
    candidates = materialize(deduplicate_changes(valid_ticks, ["price", "volume"]))

    # Prune by LSN: a feed covers only the tail of each server's log, however old its event times are.
    min_lsns = prepare_lookup_table(
        candidates.groupBy("server_name").agg(F.min("lsn").alias("oldest_lsn"))
    )
    overlap = (
        table.indexed()
        .join(min_lsns, "server_name")
        .filter("lsn IS NULL OR lsn >= oldest_lsn")
    )
    missing_ticks = anti_join_stored(
        candidates, overlap, "datetime_created", ["server_name", "lsn"]
    )
    return table.add(missing_ticks).drop("tick_date")


def compact(table: TickTable, ticks: DataFrame | None = None) -> DataFrame:
    """Rewrite the table and any additional ``ticks``, deduplicated and sorted by time.

    Returns daily statistics, where rows_in counts ``ticks`` if given and the table's rows otherwise.
    Output is range-partitioned rather than split by day, so files are evenly sized even when the
    data is skewed toward one day or timestamp. Safe to run concurrently with ingestion.
    """
    event_time, columns = F.col("datetime_created"), [*CHANGE_KEY, "price", "volume"]
    input_counts = None

    def rewrite(existing: DataFrame) -> DataFrame:
        nonlocal input_counts
        by_day = (existing if ticks is None else ticks).groupBy(
            event_time.cast("date").alias("tick_date")
        )
        input_counts = materialize(by_day.agg(F.count("*").alias("rows_in")))
        rows = existing.select(*columns)
        if ticks is not None:
            rows = rows.union(ticks.select(*columns))
        # Range partitioning co-locates duplicates, so distinct() needs no second shuffle.
        return _deduplicate_hot_rows(rows).repartitionByRange(*columns).distinct()

    compacted = table.compact(rewrite)
    output_stats = compacted.groupBy("tick_date").agg(
        F.count("*").alias("rows_out"),
        F.min(event_time).alias("first_time"),
        F.max(event_time).alias("last_time"),
        F.sum("price").alias("price_sum"),
    )
    return input_counts.join(output_stats, "tick_date")


def _deduplicate_hot_rows(df: DataFrame) -> DataFrame:
    """Deduplicate rows that sampling shows to have thousands of duplicates, without a full shuffle."""
    sample_counts = (
        df.sample(_SAMPLED_SHARE, seed=0)
        .groupBy(*df.columns)
        .count()
        .filter("count > 3")
    )
    hot_rows = materialize(
        sample_counts.orderBy(F.desc("count")).limit(_MOST_MASS_COPIES).drop("count")
    )
    return join_null_safe(df, F.broadcast(hot_rows), df.columns, "left_anti").union(
        hot_rows
    )


def candle_table(spark: SparkSession, path: str) -> StoredTable:
    """Return an hourly candle table that merges new candles with existing ones."""
    schema = f"period_start timestamp_ntz, {PARTIAL_CANDLE_SCHEMA}"
    return StoredTable(spark, path, schema, merge_candles)


def refresh_candles(
    table: StoredTable, exported: DataFrame, new_ticks: DataFrame
) -> DataFrame:
    """Upsert hourly candles for ``new_ticks`` into a :func:`candle_table`.

    Returns the candles with their revision status.
    """
    if table.is_new():
        table.add(candles(exported, HOUR))
    previous_candles = table.read()
    table.add(candles(new_ticks, HOUR))
    return with_revision_status(table.read(), previous_candles)


def holding_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the source table that quotes are loaded into."""
    return StoredTable(spark, path, HOLDING_SCHEMA, time_column="datetime_created")


def reject_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of rejected quotes, each with its original values and latest status."""
    return KeyedTable(spark, path, f"{QUOTE_SCHEMA}, status string", ["quote_id"])


def load_quotes(
    table: StoredTable,
    rejects: KeyedTable,
    exported: DataFrame,
    quotes: DataFrame,
    load_time: datetime | None = None,
) -> DataFrame:
    """Insert accepted quotes, write the rest to ``rejects``, and return every quote's outcome.

    Each quote_id is classified once. Its outcome is first recorded in a write-ahead log stored with
    the table, so the next load completes a partially failed one, regardless of ``load_time``.
    A quote inserted by an earlier load is reported as existing and is not written again.
    """
    if table.is_new():
        table.add(exported)
    outcome_log = StoredTable(table.spark, f"{table.path}/_outcomes", _OUTCOME_SCHEMA)
    load_no = outcome_log.write_count()
    is_inserted = F.col("status") == "inserted"

    def apply_outcomes(logged_load_no: int) -> None:
        outcomes = outcome_log.read().filter(F.col("load_no") == logged_load_no)
        rejects.add(
            outcomes.filter(~is_inserted).select("sent.*", "status"),
            f"load.{logged_load_no}",
        )
        table.add(outcomes.filter(is_inserted), f"load.{logged_load_no}")

    previous_outcomes = outcome_log.read()
    pending_quotes = quotes
    if load_no:
        apply_outcomes(load_no - 1)
        pending_quotes = materialize(
            quotes.join(previous_outcomes, "quote_id", "left_anti")
        )
    status = F.when(is_inserted, "exists").otherwise(F.col("status"))
    outcomes = previous_outcomes.join(quotes, "quote_id", "left_semi").withColumns(
        {
            "status": status,
            **dict.fromkeys(("price", "volume"), F.lit(None).cast("int")),
        }
    )
    if not pending_quotes.isEmpty():
        classified = classify_quotes(
            pending_quotes, table.indexed(), utc_column(load_time or datetime.now(UTC))
        )
        outcomes = outcomes.union(
            outcome_log.add(classified.withColumn("load_no", F.lit(load_no)))
        )
        apply_outcomes(load_no)
    return outcomes.drop("sent", "load_no")
