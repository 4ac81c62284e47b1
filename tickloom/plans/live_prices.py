"""Streaming jobs that aggregate prices, run over the exported records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.plans import sql_parts as sql
from tickloom.plans.export import bare_feed, drain, wrapped_feed
from tickloom.streaming import drawdown, prices, revisions


def stream_hourly_ohlc(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain the open, high, low and close (OHLC) prices for each hour."""
    return drain(prices.HourlyCandles, spark, wrapped_feed(data_dir), target)


STREAM_HOURLY_OHLC_SQL = f"""
SELECT {sql.HOUR_BOUNDS}, {sql.OHLC} FROM {sql.WRAPPED_TICKS} GROUP BY ALL
"""


def stream_closed_hours(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Emit each hourly candle once, using a one-hour event-time watermark for late ticks."""
    return drain(prices.ClosedHours, spark, bare_feed(data_dir), target)


STREAM_CLOSED_HOURS_SQL = f"""
WITH ticks AS {sql.BARE_TICKS}
FROM (SELECT {sql.HOUR_BOUNDS}, {sql.OHLC} FROM ticks GROUP BY ALL)
WHERE hour_end <= (SELECT max(datetime_created) - INTERVAL 1 HOUR FROM ticks)
"""


def stream_hourly_price_sum(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain the tick count, price sum and mean price for each hour."""
    return drain(prices.HourlyPriceSums, spark, bare_feed(data_dir), target)


STREAM_HOURLY_PRICE_SUM_SQL = f"""
SELECT {sql.HOUR_START}, count(*) AS tick_count, count(price) AS priced_count,
       sum(price)::BIGINT AS price_sum, avg(price) AS mean_price
FROM {sql.BARE_TICKS} GROUP BY ALL
"""


def stream_sliding_ohlc(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain each topic's candles over sixty-minute windows that slide every five minutes."""
    return drain(prices.SlidingCandles, spark, wrapped_feed(data_dir), target)


STREAM_SLIDING_OHLC_SQL = f"""
SELECT topic, window_start, window_start + INTERVAL 1 HOUR AS window_end, {sql.OHLC}
FROM (SELECT *, {sql.FIVE_MINUTE_BUCKET} - to_minutes(5 * unnest(range(12))) AS window_start
      FROM {sql.WRAPPED_TICKS})
GROUP BY ALL
"""


def stream_topic_sessions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Group each topic's ticks into session windows; the gaps between them are producer outages."""
    return drain(prices.TopicSessions, spark, wrapped_feed(data_dir), target)


STREAM_TOPIC_SESSIONS_SQL = f"""
WITH spaced AS (
    SELECT *, lag(datetime_created) OVER (PARTITION BY topic ORDER BY datetime_created)
              + INTERVAL 30 MINUTE < datetime_created AS after_silence
    FROM {sql.WRAPPED_TICKS}),
numbered AS (
    SELECT *, count(*) FILTER (after_silence)
              OVER (PARTITION BY topic ORDER BY datetime_created) AS spell
    FROM spaced)
SELECT topic, min(datetime_created) AS first_time, max(datetime_created) AS last_time,
       count(*) AS tick_count, min(price) AS min_price, max(price) AS max_price
FROM numbered GROUP BY topic, spell
"""


def stream_latest_price(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain the latest price per topic across both feeds, and flag stale prices."""
    other_feeds = [bare_feed(data_dir)]
    return drain(
        prices.LatestPrices,
        spark,
        wrapped_feed(data_dir),
        target,
        other_feeds=other_feeds,
    )


STREAM_LATEST_PRICE_SQL = f"""
WITH records AS (FROM {sql.decoded_feed_sql("change_feed")} UNION ALL FROM {sql.decoded_feed_sql("bare_feed")})
SELECT topic, price, volume, datetime_created,
       datetime_created < (SELECT max(broker_ts) - INTERVAL 1 HOUR FROM records) AS is_stale
FROM records WHERE price IS NOT NULL AND datetime_created IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY topic ORDER BY {sql.TICK_ORDER_DESC}, volume DESC NULLS LAST) = 1
"""


def stream_max_drawdown(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain the all-time maximum drawdown, per topic and overall."""
    return drain(drawdown.MaxDrawdown, spark, wrapped_feed(data_dir), target)


STREAM_MAX_DRAWDOWN_SQL = f"""
WITH ticks AS (FROM {sql.WRAPPED_TICKS} WHERE price IS NOT NULL)
SELECT topic, max(fall) AS maxdrawdown FROM {sql.drawdowns_sql("ticks", by="topic")} GROUP BY topic
UNION ALL
SELECT NULL, max(fall) FROM {sql.drawdowns_sql("ticks")}
"""


def stream_ohlc_and_drawdown(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compute both hourly candles and the drawdown as a fraction of the peak from one feed."""
    return drain(drawdown.CandlesAndDrawdown, spark, wrapped_feed(data_dir), target)


STREAM_OHLC_AND_DRAWDOWN_SQL = f"""
WITH ticks AS {sql.WRAPPED_TICKS}
SELECT *, (SELECT max(share) FROM {sql.relative_drawdowns_sql("ticks")}) AS mdd
FROM (SELECT {sql.HOUR_START}, {sql.OHLC} FROM ticks GROUP BY ALL)
"""


def stream_candle_revisions(
    spark: SparkSession, data_dir: str, target: str | None = None, console: bool = False
) -> DataFrame:
    """Log each candle's revisions by arrival hour, along with that hour's drawdown."""
    return drain(
        revisions.CandleRevisions,
        spark,
        wrapped_feed(data_dir),
        target,
        console=console,
    )


STREAM_CANDLE_REVISIONS_SQL = f"""
WITH ticks AS (
    SELECT datetime_created, lsn, price, date_trunc('hour', broker_ts) AS arrived, {sql.HOUR_START}
    FROM {sql.WRAPPED_TICKS}),
steps AS (
    SELECT DISTINCT arrived AS arrival_hour, hour_start,
           (dense_rank() OVER (PARTITION BY hour_start ORDER BY arrived))::INT AS revision,
           max(price) OVER (PARTITION BY arrived) AS high,
           min(price) OVER (PARTITION BY arrived) AS low
    FROM ticks)
SELECT arrival_hour, hour_start, revision, {sql.OHLC},
       if(high > 0, (high::BIGINT - low) / high, NULL) AS arrival_mdd
FROM steps JOIN ticks USING (hour_start) WHERE arrived <= arrival_hour GROUP BY ALL
"""


def drawdown_per_batch(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Report each micro-batch's price range as a fraction of its highest price."""
    return drain(drawdown.BatchDrawdown, spark, wrapped_feed(data_dir), target)


def stream_fall_alerts(
    spark: SparkSession, data_dir: str, target: str | None = None, percent: int = 3
) -> DataFrame:
    """Alert on each price at least ``percent`` percent below its topic's trailing one-hour high."""
    return drain(
        drawdown.DrawdownAlerts, spark, wrapped_feed(data_dir), target, percent=percent
    )


STREAM_FALL_ALERTS_SQL = f"""
SELECT DISTINCT topic, datetime_created, price, max(price) OVER past_hour AS high_price,
       high_price::BIGINT - price AS drawdown
FROM {sql.WRAPPED_TICKS} WHERE price > 0
WINDOW past_hour AS (PARTITION BY topic ORDER BY datetime_created
                     RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
QUALIFY 100 * price::BIGINT <= 97 * high_price::BIGINT
"""
