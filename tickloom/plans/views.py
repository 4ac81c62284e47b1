"""The four named price views, computed from the stored tick table or streamed from the feed.

An export contains no recent ticks, so its queries look back from the export timestamp. With
``now=None``, as in :func:`~tickloom.views.publish_tick_views`, they use the current time.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import MARKET_ZONE
from tickloom.operators import last_hour
from tickloom.plans import sql_parts as sql
from tickloom.plans.export import (
    EXPORTED_AT,
    drain,
    read_stored_ticks,
    stored_ticks_path,
    resolve_target_folder,
    wrapped_feed,
)
from tickloom.sources.folders import create_scratch_folder
from tickloom.streaming.ingest import LivePriceViews, TickIngest
from tickloom.views import (
    CLOSE_VIEW,
    DRAWDOWN_VIEW,
    MIN_MAX_VIEW,
    OPEN_VIEW,
    publish_tick_views,
)

_RECENT_TICKS = (
    f"raw_ticks WHERE datetime_created >= TIMESTAMP '{EXPORTED_AT}' - INTERVAL 1 HOUR"
)
_SECOND = "date_trunc('second', datetime_created)"


def _view(spark: SparkSession, data_dir: str, name: str, **options) -> DataFrame:
    publish_tick_views(
        spark, stored_ticks_path(spark, data_dir), names=(name,), **options
    )
    return spark.table(name)


def min_max_price_last_hour(
    spark: SparkSession,
    data_dir: str,
    now: datetime | None = EXPORTED_AT,
    zone: str = MARKET_ZONE,
) -> DataFrame:
    """Return the minimum and maximum price per local hour over the last sixty minutes."""
    return _view(spark, data_dir, MIN_MAX_VIEW, now=now, zone=zone)


MIN_MAX_PRICE_LAST_HOUR_SQL = f"""
SELECT min(price) AS min_price, max(price) AS max_price, {sql.local_hour_start_sql()} AS hour
FROM {_RECENT_TICKS} GROUP BY ALL
"""


def open_price_last_hour(
    spark: SparkSession,
    data_dir: str,
    now: datetime | None = EXPORTED_AT,
    zone: str = MARKET_ZONE,
) -> DataFrame:
    """Return the open price and its timestamp per local hour over the last sixty minutes."""
    return _view(spark, data_dir, OPEN_VIEW, now=now, zone=zone)


OPEN_PRICE_LAST_HOUR_SQL = f"""
SELECT first(price ORDER BY {sql.TICK_ORDER_ASC}) AS open_price, {sql.local_hour_start_sql()} AS hour,
       min({_SECOND}) AS datetime_created
FROM {_RECENT_TICKS} GROUP BY ALL
"""


def close_price_last_hour(
    spark: SparkSession,
    data_dir: str,
    now: datetime | None = EXPORTED_AT,
    zone: str = MARKET_ZONE,
) -> DataFrame:
    """Return the close price and its timestamp per local hour over the last sixty minutes."""
    return _view(spark, data_dir, CLOSE_VIEW, now=now, zone=zone)


CLOSE_PRICE_LAST_HOUR_SQL = f"""
SELECT {sql.CLOSE}, {sql.local_hour_start_sql()} AS hour, max({_SECOND}) AS datetime_created
FROM {_RECENT_TICKS} GROUP BY ALL
"""


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum drawdown of all stored ticks, from a peak to a price in a later second."""
    return _view(spark, data_dir, DRAWDOWN_VIEW)


MAX_DRAWDOWN_SQL = f"SELECT max(fall) AS maxdrawdown FROM {sql.drawdowns_sql('raw_ticks', time=_SECOND)}"


def last_hour_replay(
    spark: SparkSession, data_dir: str, zone: str = MARKET_ZONE
) -> DataFrame:
    """Compute historical snapshots of the last-hour views at five-minute intervals."""
    return last_hour.replay_last_hour(read_stored_ticks(spark, data_dir), zone=zone)


LAST_HOUR_REPLAY_SQL = f"""
SELECT as_of, hour, {sql.OHLC}
FROM (SELECT *, {sql.local_hour_start_sql()} AS hour,
             {sql.FIVE_MINUTE_BUCKET} + to_minutes(5 * unnest(range(13))) AS as_of
      FROM raw_ticks)
WHERE datetime_created BETWEEN as_of - INTERVAL 1 HOUR AND as_of
GROUP BY ALL
"""


def live_price_views(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    zone: str = MARKET_ZONE,
) -> DataFrame:
    """Ingest the feed's ticks and publish live views of last-hour candles and all-time drawdown."""
    return drain(LivePriceViews, spark, wrapped_feed(data_dir), target, zone=zone)


LIVE_PRICE_VIEWS_SQL = f"""
WITH ticks AS {sql.WRAPPED_TICKS}
SELECT *, (SELECT max(fall) FROM {sql.drawdowns_sql("ticks", time=_SECOND)}) AS maxdrawdown
FROM (SELECT {sql.local_hour_start_sql()} AS hour, {sql.OHLC}
      FROM ticks
      WHERE {_SECOND} + INTERVAL 1 HOUR >= (
          SELECT date_trunc('second', max(broker_ts)) FROM change_feed)
      GROUP BY ALL)
"""


def shared_price_views(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    now: datetime | None = EXPORTED_AT,
    zone: str = MARKET_ZONE,
) -> DataFrame:
    """Snapshot a second session's views before and after appending the feed to the tick table.

    The second session is given only the table path and publishes its views once.
    """
    target_dir = resolve_target_folder(spark, target)
    snapshot_dir = create_scratch_folder(spark, "seen")
    ingest_job = TickIngest(
        spark, wrapped_feed(data_dir), f"{target_dir}/output", f"{target_dir}/progress"
    )
    ingest_job.prepare()
    if ingest_job.tick_table.is_new():
        ingest_job.tick_table.add(read_stored_ticks(spark, data_dir))
    reader_session = spark.newSession()
    path = ingest_job.tick_table.path
    publish_tick_views(reader_session, path, now, zone)

    _read_views(reader_session, path, "before").write.parquet(
        snapshot_dir, mode="append"
    )
    ingest_job.run(drain=True)
    _read_views(reader_session, path, "after").write.parquet(
        snapshot_dir, mode="append"
    )
    return spark.read.parquet(snapshot_dir)


def _read_views(reader_session: SparkSession, path: str, stage: str) -> DataFrame:
    opens, closes, extremes = map(
        reader_session.table, (OPEN_VIEW, CLOSE_VIEW, MIN_MAX_VIEW)
    )
    hourly_candles = opens.join(closes, "hour").join(extremes, "hour")
    return hourly_candles.select(
        F.lit(stage).alias("stage"),
        *("hour", "open_price", "close_price", "min_price", "max_price"),
        reader_session.read.parquet(path)
        .agg(F.count("*"))
        .scalar()
        .alias("table_rows"),
        reader_session.table(DRAWDOWN_VIEW).scalar().alias("maxdrawdown"),
    )


SHARED_PRICE_VIEWS_SQL = f"""
WITH ticks AS (
    SELECT unnest(['before', 'after']) AS stage, price, datetime_created, lsn FROM raw_ticks
    UNION ALL SELECT 'after', price, datetime_created, lsn FROM {sql.WRAPPED_TICKS})
FROM (SELECT stage, {sql.local_hour_start_sql()} AS hour, {sql.OHLC}
      FROM ticks WHERE datetime_created >= TIMESTAMP '{EXPORTED_AT}' - INTERVAL 1 HOUR GROUP BY ALL)
JOIN (SELECT stage, count(*) AS table_rows, max(fall) AS maxdrawdown
      FROM {sql.drawdowns_sql("ticks", by="stage", time=_SECOND)} GROUP BY stage) USING (stage)
"""
