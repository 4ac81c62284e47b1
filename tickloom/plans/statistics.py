"""Averages, returns and outliers over the stored historical data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import averages, outliers, returns, standing
from tickloom.operators.trailing import with_trailing_extremes
from tickloom.plans import sql_parts as sql
from tickloom.plans.export import PER_SERVER, read_stored_ticks
from tickloom.sources.tables import read_table


def consolidated_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-minute median price and spread across all servers' prevailing quotes."""
    return standing.consolidated_prices(read_table(spark, data_dir, "holding"))


CONSOLIDATED_PRICE_SQL = """
WITH standing AS (
    SELECT as_of, server_name, arg_max(price, datetime_created) AS price
    FROM (SELECT *, date_trunc('minute', datetime_created) + to_minutes(unnest(range(61))) AS as_of
          FROM holding WHERE price IS NOT NULL)
    WHERE datetime_created <= as_of AND as_of < datetime_created + INTERVAL 1 HOUR
    GROUP BY ALL)
SELECT as_of, count(*) AS server_count, median(price::DOUBLE) AS median_price,
       min(price) AS low_price, first(server_name ORDER BY price, server_name) AS low_server,
       max(price) AS high_price, first(server_name ORDER BY price DESC, server_name) AS high_server,
       high_price::BIGINT - low_price AS spread
FROM standing GROUP BY as_of
"""


def hourly_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly and cumulative daily volume-weighted average price (VWAP)."""
    return averages.volume_weighted_prices(read_table(spark, data_dir, "holding"))


HOURLY_VWAP_SQL = f"""
SELECT *, turnover::DOUBLE / total_volume AS vwap,
       (sum(turnover) OVER today)::DOUBLE / sum(total_volume) OVER today AS day_vwap
FROM (SELECT {sql.HOUR_START}, sum(volume)::BIGINT AS total_volume,
             sum(price::BIGINT * volume)::DECIMAL(38, 0) AS turnover
      FROM holding WHERE price IS NOT NULL AND volume > 0 GROUP BY ALL)
WINDOW today AS (PARTITION BY hour_start::DATE ORDER BY hour_start)
"""


def time_weighted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each server's hourly time-weighted average price (TWAP)."""
    return averages.time_weighted_prices(
        read_table(spark, data_dir, "holding"), PER_SERVER
    )


TIME_WEIGHTED_PRICE_SQL = """
WITH spans AS (
    SELECT *, least(lead(datetime_created) OVER in_order, datetime_created + INTERVAL 1 HOUR)
              AS stood_until
    FROM holding WHERE price IS NOT NULL
    WINDOW in_order AS (PARTITION BY server_name ORDER BY datetime_created)),
pieces AS (
    SELECT *, epoch_us(least(stood_until, hour_start + INTERVAL 1 HOUR))
              - epoch_us(greatest(datetime_created, hour_start)) AS stood
    FROM (SELECT *, date_trunc('hour', datetime_created) + to_hours(unnest([0, 1])) AS hour_start
          FROM spans))
SELECT server_name, hour_start, sum(stood)::BIGINT AS covered_us,
       sum(price * stood) / sum(stood) AS twap
FROM pieces WHERE stood > 0 GROUP BY ALL
"""


def trailing_hour_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source row with its server's rolling sixty-minute minimum and maximum price."""
    prices = read_table(spark, data_dir, "holding").select(
        "server_name", "datetime_created", "price"
    )
    return with_trailing_extremes(prices, PER_SERVER)


TRAILING_HOUR_EXTREMES_SQL = """
SELECT server_name, datetime_created, price, min(price) OVER past_hour AS min_price,
       max(price) OVER past_hour AS max_price, count(*) OVER past_hour AS tick_count
FROM holding
WINDOW past_hour AS (PARTITION BY server_name ORDER BY datetime_created
                     RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW)
"""


def top_hourly_moves(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Find each server's largest hourly close-to-close returns by absolute value."""
    return returns.largest_hourly_moves(
        read_stored_ticks(spark, data_dir), PER_SERVER, count
    )


TOP_HOURLY_MOVES_SQL = f"""
WITH closes AS (
    SELECT server_name, {sql.HOUR_START}, {sql.CLOSE} FROM raw_ticks WHERE price > 0 GROUP BY ALL),
moves AS (
    SELECT *, (close_price - previous_close) / previous_close AS hour_return
    FROM closes
    JOIN (SELECT server_name, hour_start + INTERVAL 1 HOUR AS hour_start,
                 close_price AS previous_close
          FROM closes) USING (server_name, hour_start))
SELECT server_name,
       row_number() OVER (
           PARTITION BY server_name ORDER BY abs(hour_return) DESC, hour_start)::INT AS move_rank,
       hour_start, previous_close, close_price, hour_return
FROM moves QUALIFY move_rank <= 10
"""


def daily_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each server's daily realised volatility from five-minute closes."""
    return returns.realised_volatility(read_stored_ticks(spark, data_dir), PER_SERVER)


DAILY_VOLATILITY_SQL = f"""
WITH closes AS (
    SELECT server_name, datetime_created::DATE AS trade_date, {sql.FIVE_MINUTE_BUCKET} AS mark,
           {sql.CLOSE}
    FROM raw_ticks WHERE price > 0 GROUP BY ALL),
steps AS (
    SELECT *, ln(close_price / lag(close_price) OVER (
               PARTITION BY server_name, trade_date ORDER BY mark)) AS log_return
    FROM closes)
SELECT server_name, trade_date, count(log_return) AS return_count,
       sqrt(sum(log_return * log_return)) AS volatility
FROM steps GROUP BY ALL
"""


def smoothed_close(
    spark: SparkSession, data_dir: str, weight: float = 0.1
) -> DataFrame:
    """Return each server's one-minute closes with their exponential moving average (EMA)."""
    return returns.minute_close_ema(
        read_stored_ticks(spark, data_dir), PER_SERVER, weight
    )


SMOOTHED_CLOSE_SQL = f"""
SELECT *, list_reduce(
           list(close_price::DOUBLE) OVER (PARTITION BY server_name ORDER BY minute_start),
           lambda average, next_close: 0.1 * next_close + 0.9 * average) AS smoothed
FROM (SELECT server_name, date_trunc('minute', datetime_created) AS minute_start, {sql.CLOSE}
      FROM raw_ticks WHERE price > 0 GROUP BY ALL)
"""


def off_market_ticks(
    spark: SparkSession, data_dir: str, tolerance: float = 0.025
) -> DataFrame:
    """Find price outliers relative to the cross-server median of their five-minute window."""
    return outliers.find_off_market_ticks(
        read_stored_ticks(spark, data_dir), PER_SERVER, tolerance
    )


OFF_MARKET_TICKS_SQL = f"""
SELECT server_name, datetime_created, price, median(price) OVER same_period AS median_price,
       (price - median_price) / median_price AS deviation
FROM (SELECT DISTINCT server_name, datetime_created, price FROM raw_ticks WHERE price IS NOT NULL)
WINDOW same_period AS (PARTITION BY {sql.FIVE_MINUTE_BUCKET})
QUALIFY count(*) OVER same_period >= 3 AND median_price > 0
    AND 40 * abs(price - median_price) > median_price
"""


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate 5th, 50th and 95th price percentiles for each hour."""
    return outliers.hourly_price_quantiles(read_stored_ticks(spark, data_dir))


def clipped_hourly_range(
    spark: SparkSession, data_dir: str, deviations: int = 3
) -> DataFrame:
    """Compute the hourly minimum, maximum and mean price after iterative sigma clipping."""
    return outliers.sigma_clipped_hourly_prices(
        read_stored_ticks(spark, data_dir), deviations
    )
