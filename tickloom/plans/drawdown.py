"""Drawdown queries over historical data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.times import MARKET_ZONE
from tickloom.operators import drawdown, falls
from tickloom.plans import sql_parts as sql
from tickloom.plans.export import PER_SERVER, read_stored_ticks
from tickloom.sources.tables import read_table

_PRICED_TICKS = "(FROM raw_ticks WHERE price IS NOT NULL)"


def max_drawdown_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum drawdown as a fraction of the running peak."""
    return drawdown.max_relative_drawdown(read_stored_ticks(spark, data_dir))


MAX_DRAWDOWN_RATIO_SQL = f"""
SELECT max(share) AS mdd, max(peak) AS peak_price, max(price) AS low_price,
       max(datetime_created) AS lowdate
FROM (FROM {sql.relative_drawdowns_sql("raw_ticks")} ORDER BY share DESC, {sql.TICK_ORDER_ASC} LIMIT 1)
"""


def max_drawdown_by_server(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum drawdown per server, with peak and trough timestamps and prices."""
    return drawdown.max_drawdown_with_times(
        read_stored_ticks(spark, data_dir), PER_SERVER
    )


MAX_DRAWDOWN_BY_SERVER_SQL = f"""
WITH deepest AS (
    SELECT server_name, fall AS maxdrawdown, (price + fall)::INT AS high_price,
           datetime_created AS lowdate, price AS low_price
    FROM {sql.drawdowns_sql("raw_ticks", by="server_name")} WHERE fall IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY server_name ORDER BY fall DESC, datetime_created) = 1),
first_reached AS (
    SELECT server_name, price AS high_price, min(datetime_created) AS highdate
    FROM raw_ticks GROUP BY ALL)
SELECT server_name, maxdrawdown, highdate, high_price, lowdate, low_price
FROM (SELECT DISTINCT server_name FROM raw_ticks)
LEFT JOIN deepest USING (server_name) LEFT JOIN first_reached USING (server_name, high_price)
"""


def daily_drawdown_and_runup(
    spark: SparkSession, data_dir: str, zone: str = MARKET_ZONE
) -> DataFrame:
    """Compute the maximum drawdown and run-up within each local calendar day."""
    return drawdown.daily_swings(read_stored_ticks(spark, data_dir), zone)


DAILY_DRAWDOWN_AND_RUNUP_SQL = f"""
SELECT trade_date, max(high - price) AS maxdrawdown, max(price - low) AS maxrunup,
       max(price)::BIGINT - min(price) AS price_range
FROM (SELECT *, max(price::BIGINT) OVER earlier AS high, min(price::BIGINT) OVER earlier AS low
      FROM (SELECT *, {sql.local_time_sql()}::DATE AS trade_date FROM {_PRICED_TICKS})
      WINDOW earlier AS (PARTITION BY trade_date ORDER BY datetime_created {sql.STRICTLY_PRECEDING_FRAME}))
GROUP BY ALL
"""


def rolling_day_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each server's maximum drawdown over the trailing 24 hours at every hour boundary."""
    return drawdown.rolling_drawdown(read_stored_ticks(spark, data_dir), PER_SERVER)


ROLLING_DAY_DRAWDOWN_SQL = f"""
WITH copies AS (
    SELECT *, date_trunc('hour', datetime_created) + to_hours(unnest(range(1, 25))) AS window_end
    FROM {_PRICED_TICKS})
SELECT server_name, window_end, max(fall) AS maxdrawdown,
       min(price) AS min_price, max(price) AS max_price
FROM {sql.drawdowns_sql("copies", by="server_name, window_end")} GROUP BY ALL
"""


def underwater_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drawdown from the highest earlier price at each timestamp."""
    return falls.running_drawdown(read_stored_ticks(spark, data_dir))


UNDERWATER_CURVE_SQL = f"""
WITH instants AS (
    SELECT datetime_created AS lowdate, min(price) AS low_price,
           max(max(price)) OVER (ORDER BY datetime_created {sql.STRICTLY_PRECEDING_FRAME}) AS high_price
    FROM {_PRICED_TICKS} GROUP BY datetime_created),
first_reached AS (
    SELECT price AS high_price, min(datetime_created) AS highdate FROM raw_ticks GROUP BY ALL)
SELECT lowdate, low_price, highdate, high_price, high_price::BIGINT - low_price AS drawdown
FROM instants LEFT JOIN first_reached USING (high_price)
"""


def drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each server's drawdown episodes, with peak, trough, depth and recovery time."""
    return falls.episodes(read_table(spark, data_dir, "holding"), PER_SERVER)


DRAWDOWN_EPISODES_SQL = """
WITH marked AS (
    SELECT *, price = max(price) OVER in_order AS is_peak,
           lead(datetime_created) OVER in_order AS next_time
    FROM holding WHERE price IS NOT NULL
    WINDOW in_order AS (PARTITION BY server_name ORDER BY datetime_created)),
numbered AS (
    SELECT *, count_if(is_peak) OVER (PARTITION BY server_name ORDER BY datetime_created) AS run
    FROM marked)
SELECT server_name, min(datetime_created) AS peak_time, max(price) AS peak_price,
       first(datetime_created ORDER BY price, datetime_created) AS trough_time,
       min(price) AS trough_price, max(price)::BIGINT - min(price) AS depth,
       count(*) - 1 AS tick_count, last(next_time ORDER BY datetime_created) AS recovered_at
FROM numbered GROUP BY server_name, run HAVING count(*) > 1
"""


def top_drawdown_pairs(
    spark: SparkSession, data_dir: str, count: int = 100
) -> DataFrame:
    """Rank the largest drawdowns from any second to any later one, with both timestamps."""
    return falls.top_drawdowns(read_stored_ticks(spark, data_dir), count)


TOP_DRAWDOWN_PAIRS_SQL = f"""
WITH seconds AS (
    SELECT *, max(high) OVER (ORDER BY moment {sql.STRICTLY_PRECEDING_FRAME}) - low AS best_fall
    FROM (SELECT date_trunc('second', datetime_created) AS moment,
                 max(price)::BIGINT AS high, min(price) AS low
          FROM {_PRICED_TICKS} GROUP BY ALL)),
ends AS (FROM seconds QUALIFY rank() OVER (ORDER BY best_fall DESC NULLS LAST) <= 100),
best AS (
    SELECT seconds.moment AS highdate, ends.moment AS lowdate, seconds.high - ends.low AS drawdown
    FROM seconds JOIN ends ON seconds.moment < ends.moment
    ORDER BY drawdown DESC, highdate, lowdate LIMIT 100)
SELECT row_number() OVER (ORDER BY drawdown DESC, highdate, lowdate)::INT AS pair_rank, * FROM best
"""
