"""Four named price views that any session can register over a table path.

The views are defined in SQL against the path. Spark re-resolves them on every query, so they pick
up newly appended files, and a tick view without a fixed ``now`` uses the current time.
"""

from __future__ import annotations

from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import SparkSession

from tickloom.functions.times import (
    CALENDAR_END,
    CALENDAR_START,
    MARKET_ZONE,
    utc_literal,
)
from tickloom.sources.stored import TickTable
from tickloom.sources.tables import MINUTE_INDEX

MIN_MAX_VIEW = "min_max_price_last_hour"
OPEN_VIEW = "open_price_last_hour"
CLOSE_VIEW = "close_price_last_hour"
DRAWDOWN_VIEW = "max_drawdown"
ALL_VIEWS = (MIN_MAX_VIEW, OPEN_VIEW, CLOSE_VIEW, DRAWDOWN_VIEW)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"
_CURRENT_TIME_SQL = (
    f"({_EPOCH} + unix_micros(current_timestamp()) * INTERVAL '0.000001' SECOND)"
)


def publish_tick_views(
    spark: SparkSession,
    path: str,
    now: datetime | None = None,
    zone: str = MARKET_ZONE,
    names: tuple[str, ...] = ALL_VIEWS,
) -> None:
    """Register temporary views over the Parquet tick table at ``path``.

    The last-hour window starts 60 minutes before ``now``, which defaults to the time of each query.
    """
    start = (
        f"({_CURRENT_TIME_SQL if now is None else utc_literal(now)} - INTERVAL 1 HOUR)"
    )
    is_recent = f"datetime_created >= {start}"
    if TickTable(spark, path).exists():
        is_recent += (
            f" AND tick_date >= date({start}) AND {_minute_index_predicate(start)}"
        )
    tick_struct = "struct(datetime_created, lsn, price)"
    candles_sql = f"""
        SELECT {_clamp_to_calendar("datetime_created")} AS moment, {tick_struct} AS first_tick,
               {tick_struct} AS last_tick, price AS min_price, price AS max_price
        FROM {_files(path)}"""
    per_second_sql = f"""
        SELECT window.start AS second, min(min_price) AS min_price, max(max_price) AS max_price,
               NULL AS maxdrawdown
        FROM ({candles_sql}) GROUP BY window(moment, '1 second')"""
    daily_sql = _merge_spans_sql(
        f"SELECT *, date(second) AS day FROM ({per_second_sql})", "second", within="day"
    )
    views = _last_hour_views(f"{candles_sql} WHERE {is_recent}", zone) | _drawdown_view(
        daily_sql
    )
    _register_views(spark, {name: views[name] for name in names})


def publish_summary_views(
    spark: SparkSession,
    seconds_path: str,
    days_path: str,
    batch_log_path: str,
    zone: str = MARKET_ZONE,
) -> None:
    """Register temporary views over a live job's summary tables to avoid scanning raw ticks.

    The reference time is the latest arrival in the batch log, truncated to the second.
    """
    start = f"""(
        SELECT {_truncate_to_second("latest")} - INTERVAL 1 HOUR
        FROM (SELECT max(last_arrival) AS latest FROM {_files(batch_log_path)}))"""
    recent_candles_sql = f"""
        SELECT period_start AS moment, * FROM {_files(seconds_path)}
        WHERE period_start >= {start} AND {_minute_index_predicate(start)}"""
    daily_sql = f"""
        SELECT day, min(min_price) AS min_price, max(max_price) AS max_price,
               max(maxdrawdown) AS maxdrawdown
        FROM {_files(days_path)} GROUP BY day"""
    _register_views(
        spark, _last_hour_views(recent_candles_sql, zone) | _drawdown_view(daily_sql)
    )


def _register_views(spark: SparkSession, views: dict[str, str]) -> None:
    for name, query in views.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query}")


def _files(path: str) -> str:
    return f"parquet.`{path.replace('`', '``')}`"


def _minute_index_predicate(start: str) -> str:
    return f"{MINUTE_INDEX} >= timestampdiff(MINUTE, {_EPOCH}, {start}) - 1"


def _clamp_to_calendar(timestamp_expr: str) -> str:
    return f"least(greatest({timestamp_expr}, {CALENDAR_START}), {CALENDAR_END})"


def _truncate_to_second(timestamp_expr: str) -> str:
    return f"{timestamp_expr} - make_dt_interval(0, 0, 0, extract(SECOND FROM {timestamp_expr}) % 1)"


def _last_hour_views(recent_candles_sql: str, zone: str) -> dict[str, str]:
    """Build the min/max, open and close queries over recent candles or single-tick candles."""
    hourly_sql = f"""(
        SELECT moment - make_dt_interval(0, 0, minute(shown), extract(SECOND FROM shown)) AS hour,
               min(first_tick) AS first_tick, max(last_tick) AS last_tick,
               min(min_price) AS min_price, max(max_price) AS max_price
        FROM (SELECT *, convert_timezone('UTC', '{ZoneInfo(zone)}', moment) AS shown
              FROM ({recent_candles_sql}))
        GROUP BY ALL)"""

    def build_price_query(tick_col: str, price_alias: str) -> str:
        second_expr = _truncate_to_second(f"{tick_col}.datetime_created")
        return f"SELECT {tick_col}.price AS {price_alias}, hour, {second_expr} AS datetime_created FROM {hourly_sql}"

    return {
        MIN_MAX_VIEW: f"SELECT min_price, max_price, hour FROM {hourly_sql}",
        OPEN_VIEW: build_price_query("first_tick", "open_price"),
        CLOSE_VIEW: build_price_query("last_tick", "close_price"),
    }


def _drawdown_view(daily_sql: str) -> dict[str, str]:
    return {
        DRAWDOWN_VIEW: f"SELECT maxdrawdown FROM ({_merge_spans_sql(daily_sql, 'day')})"
    }


def _merge_spans_sql(spans_sql: str, order_col: str, within: str | None = None) -> str:
    """Build SQL that aggregates min/max price and max drawdown across consecutive time spans.

    The query returns one row per value of the ``within`` column, or a single row if it is omitted.
    """
    group_key, partition_clause = (
        (f"{within},", f"PARTITION BY {within}") if within else ("", "")
    )
    preceding_window = f"{partition_clause} ORDER BY {order_col} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return f"""
        SELECT {group_key} min(min_price) AS min_price, max(max_price) AS max_price,
               max(greatest(maxdrawdown, bigint(peak) - min_price)) AS maxdrawdown
        FROM (SELECT *, max(max_price) OVER ({preceding_window}) AS peak FROM ({spans_sql})) GROUP BY ALL"""
