"""OHLC candle queries over historical data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.times import HOUR
from tickloom.operators import candles
from tickloom.operators.drawdown import daily_summary
from tickloom.operators.ranges import price_ranges
from tickloom.plans import sql_parts as sql
from tickloom.plans.export import PER_SERVER, read_stored_ticks
from tickloom.sources.tables import read_table


def hourly_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute OHLC prices per UTC hour, treating all servers as one series."""
    return candles.hourly_candles(read_stored_ticks(spark, data_dir))


HOURLY_OHLC_SQL = f"SELECT {sql.HOUR_BOUNDS}, {sql.OHLC} FROM raw_ticks GROUP BY ALL"


def hourly_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute min and max prices per UTC hour. Cheaper than candles, as no ordering is needed."""
    hourly_ranges = price_ranges(read_stored_ticks(spark, data_dir), HOUR)
    return hourly_ranges.select(
        *candles.hour_bounds(hourly_ranges["period_start"]), "min_price", "max_price"
    )


HOURLY_MIN_MAX_SQL = f"""
SELECT {sql.HOUR_BOUNDS}, min(price) AS min_price, max(price) AS max_price
FROM raw_ticks GROUP BY ALL
"""


def local_hour_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly candles for each server in its local time zone."""
    ticks = read_stored_ticks(spark, data_dir)
    return candles.local_hour_candles(ticks, read_table(spark, data_dir, "connectors"))


LOCAL_HOUR_OHLC_SQL = f"""
WITH zones AS (FROM connectors WHERE zone_name IN (SELECT name FROM pg_timezone_names()))
SELECT server_name, {sql.local_hour_start_sql("zone_name")} AS hour_start,
       date_trunc('hour', {sql.local_time_sql("zone_name")}) AS local_hour, zone_name, {sql.OHLC}
FROM (SELECT raw_ticks.*, coalesce(zone_name, 'Asia/Tehran') AS zone_name
      FROM raw_ticks LEFT JOIN zones USING (server_name))
GROUP BY ALL
"""


def candle_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute minute, hour and day candles with volume, per server and across all servers."""
    return candles.rollup_candles(read_stored_ticks(spark, data_dir))


CANDLE_ROLLUPS_SQL = f"""
SELECT grain, period_start, server_name, {sql.OHLC},
       count(*) AS tick_count, sum(volume)::BIGINT AS total_volume
FROM (SELECT *, date_trunc(grain, datetime_created) AS period_start
      FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS grain FROM raw_ticks))
GROUP BY grain, period_start, ROLLUP (server_name)
"""


def filled_hourly_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly candles per server, forward-filling missing hours with the last close."""
    return candles.gap_filled_hourly_candles(
        read_stored_ticks(spark, data_dir), PER_SERVER
    )


FILLED_HOURLY_CANDLES_SQL = f"""
WITH candles AS (
    SELECT server_name, {sql.HOUR_START}, {sql.OHLC}
    FROM raw_ticks WHERE price IS NOT NULL GROUP BY ALL),
grid AS (
    SELECT server_name, unnest(generate_series(
               min(hour_start), (SELECT max(hour_start) FROM candles), INTERVAL 1 HOUR)) AS hour
    FROM candles GROUP BY server_name),
latest AS (
    SELECT candles.*, hour, date_diff('hour', hour_start, hour)::INT AS hours_stale
    FROM grid ASOF JOIN candles ON grid.server_name = candles.server_name AND hour >= hour_start)
SELECT server_name, hour AS hour_start,
       if(hours_stale = 0, open_price, close_price) AS open_price, close_price,
       if(hours_stale = 0, min_price, close_price) AS min_price,
       if(hours_stale = 0, max_price, close_price) AS max_price, hours_stale
FROM latest
"""


def keyed_series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily candles and drawdown per event type, using values as fractional prices."""
    group_cols = ["event_type"]
    events = read_table(spark, data_dir, "events")
    return daily_summary(
        candles.to_ticks(events, "ts", "value", "event_id", group_cols), group_cols
    )


KEYED_SERIES_SUMMARY_SQL = f"""
WITH ticks AS (
    SELECT event_type, ts::DATE AS trade_date, ts AS datetime_created, event_id AS lsn,
           if(isfinite(value), value, NULL) AS price
    FROM events WHERE ts IS NOT NULL)
SELECT event_type, trade_date, {sql.OHLC}, max(fall) AS maxdrawdown
FROM {sql.drawdowns_sql("ticks", by="event_type, trade_date")} GROUP BY ALL
"""
