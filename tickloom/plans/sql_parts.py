"""SQL fragments shared by the queries' DuckDB statements."""

from __future__ import annotations

# The first and last tick are determined by timestamp, LSN and price, with nulls sorting lowest.
TICK_ORDER_ASC = "datetime_created, lsn NULLS FIRST, price NULLS FIRST"
TICK_ORDER_DESC = "datetime_created DESC, lsn DESC NULLS LAST, price DESC NULLS LAST"
CLOSE = f"first(price ORDER BY {TICK_ORDER_DESC}) AS close_price"
OHLC = f"""first(price ORDER BY {TICK_ORDER_ASC}) AS open_price, {CLOSE},
       min(price) AS min_price, max(price) AS max_price"""

HOUR_START = "date_trunc('hour', datetime_created) AS hour_start"
HOUR_BOUNDS = (
    f"{HOUR_START}, date_trunc('hour', datetime_created) + INTERVAL 1 HOUR AS hour_end"
)
FIVE_MINUTE_BUCKET = "time_bucket(INTERVAL 5 MINUTE, datetime_created)"
STRICTLY_PRECEDING_FRAME = (
    "RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING"
)


def local_time_sql(zone: str = "'Asia/Tehran'") -> str:
    """Build SQL that converts the tick's UTC timestamp to local time in ``zone``."""
    return f"timezone({zone}, timezone('UTC', datetime_created))"


def local_hour_start_sql(zone: str = "'Asia/Tehran'") -> str:
    """Build SQL for the start of the tick's local hour in ``zone``, as a UTC timestamp."""
    return f"datetime_created - ({local_time_sql(zone)} - date_trunc('hour', {local_time_sql(zone)}))"


def drawdowns_sql(ticks: str, by: str = "1", time: str = "datetime_created") -> str:
    """Build a subquery adding ``fall``, the drawdown from the partition's strictly earlier peak."""
    peak = f"max(price) OVER (PARTITION BY {by} ORDER BY {time} {STRICTLY_PRECEDING_FRAME})"
    return f"(SELECT *, {peak} + 0::BIGINT - price AS fall FROM {ticks})"


def relative_drawdowns_sql(ticks: str) -> str:
    """Build a subquery adding the running ``peak`` and the drawdown relative to it (``share``).

    Only ticks with a non-null price and a positive peak are included.
    """
    return f"""(
    SELECT *, (peak::BIGINT - price) / peak AS share
    FROM (SELECT *, max(price) OVER (ORDER BY {TICK_ORDER_ASC}) AS peak FROM {ticks})
    WHERE price IS NOT NULL AND peak > 0)"""


def json_object_sql(message: str) -> str:
    """Build SQL that parses bytes as a single complete UTF-8 JSON object, or NULL if invalid."""
    parsed = f"try(decode({message})::JSON)"
    return f"CASE WHEN json_type({parsed}) = 'OBJECT' THEN {parsed} END"


def text(path: str, document: str = "envelope") -> str:
    """Build SQL that extracts a JSON field as a string."""
    return f"json_extract_string({document}, '$.{path}')"


def json_integer_sql(
    path: str, dtype: str = "BIGINT", document: str = "envelope"
) -> str:
    """Build SQL that extracts a JSON field if it is an integer that fits ``dtype``, else NULL."""
    is_integer = f"json_type({document}, '$.{path}') IN ('BIGINT', 'UBIGINT')"
    return (
        f"CASE WHEN {is_integer} THEN try_cast({text(path, document)} AS {dtype}) END"
    )


def envelopes_sql(feed: str) -> str:
    """Build a subquery adding the parsed ``message`` and its ``envelope`` to a feed's records."""
    envelope = (
        "message" if feed == "bare_feed" else "json_extract(message, '$.payload')"
    )
    return f"""(
    SELECT *, {envelope} AS envelope
    FROM (SELECT *, {json_object_sql("msg_value")} AS message FROM {feed}))"""


def decoded_feed_sql(feed: str) -> str:
    """Build a subquery adding the commonly used envelope fields to a feed's records."""
    return f"""(
    SELECT *, {text("op")} AS op, {text("source.name")} AS server_name,
           {json_integer_sql("source.lsn")} AS lsn,
           {json_integer_sql("after.price", "INT")} AS price, {json_integer_sql("after.volume", "INT")} AS volume,
           make_timestamp({json_integer_sql("after.datetime_created")}) AS datetime_created
    FROM {envelopes_sql(feed)})"""


WRAPPED_TICKS = (
    f"(FROM {decoded_feed_sql('change_feed')} WHERE datetime_created IS NOT NULL)"
)
BARE_TICKS = (
    f"(FROM {decoded_feed_sql('bare_feed')} WHERE datetime_created IS NOT NULL)"
)

DELIVERED_CHANGES = f"""(
    FROM (
        SELECT * REPLACE (
                   if(op = 'd', make_timestamp({json_integer_sql("before.datetime_created")}),
                      datetime_created) AS datetime_created),
               {json_integer_sql("before.price", "INT")} AS old_price,
               {json_integer_sql("before.volume", "INT")} AS old_volume,
               make_timestamp({json_integer_sql("source.ts_ms")} * 1000) AS committed_at
        FROM {decoded_feed_sql("change_feed")})
    WHERE op IN ('c', 'r', 'u', 'd')
      AND server_name IS NOT NULL AND lsn IS NOT NULL AND datetime_created IS NOT NULL)"""

DISTINCT_CHANGES = f"""(
    FROM {DELIVERED_CHANGES}
    QUALIFY row_number() OVER (
        PARTITION BY server_name, datetime_created, lsn
        ORDER BY topic, partition_no, msg_offset) = 1)"""

LATEST_CHANGES = f"""(
    FROM {DISTINCT_CHANGES} QUALIFY lsn = max(lsn) OVER (PARTITION BY server_name, datetime_created))"""

LATEST_COMMITS = """(
    FROM consumer_offsets
    QUALIFY row_number() OVER (
        PARTITION BY group_name, topic, partition_no
        ORDER BY committed_at DESC, next_offset DESC) = 1)"""
