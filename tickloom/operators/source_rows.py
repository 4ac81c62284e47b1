"""Validate incoming quotes and reconcile ticks against the source table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.lookups import find_candidate_matches
from tickloom.operators.ordered import salt
from tickloom.sources.tables import ROW_KEY


def classify_quotes(
    quotes: DataFrame, holding: DataFrame, load_time: Column
) -> DataFrame:
    """Return the status and values each quote would have if inserted in quote_id order.

    Prices are rounded half away from zero, and null timestamps default to ``load_time``. The
    ``sent`` struct preserves the original quote.
    """
    amounts = {"price": F.round("price"), "volume": F.col("volume")}
    overflows = [
        col.isNotNull() & col.try_cast("int").isNull() for col in amounts.values()
    ]
    prepared = quotes.select(
        "quote_id",
        "server_name",
        F.coalesce("datetime_created", load_time).alias("datetime_created"),
        *(amount.try_cast("int").alias(name) for name, amount in amounts.items()),
        (overflows[0] | overflows[1]).alias("out_of_range"),
        F.struct(*quotes.columns).alias("sent"),
        salt("quote_id").alias("salt"),
    )

    # Retries and quotes without a timestamp cause key skew, so pre-aggregate per salt before
    # picking the first quote for each key. Existing rows are unioned in with a null salt.
    candidates = prepared.filter(~F.col("out_of_range")).groupBy(*ROW_KEY, "salt")
    candidates = candidates.agg(F.min("quote_id").alias("claim"))
    existing_keys = find_candidate_matches(
        holding, prepared, "datetime_created"
    ).select(*ROW_KEY)
    key_window = Window.partitionBy(*ROW_KEY)
    resolved_keys = candidates.unionByName(
        existing_keys, allowMissingColumns=True
    ).select(
        *ROW_KEY,
        "salt",
        F.min("claim").over(key_window).alias("winner"),
        F.bool_or(F.col("salt").isNull()).over(key_window).alias("is_taken"),
    )

    status = (
        F.when(F.col("out_of_range"), "out_of_range")
        .when(F.col("is_taken"), "exists")
        .when(F.col("quote_id") > F.col("winner"), "duplicate")
        .otherwise("inserted")
    )
    return prepared.join(resolved_keys, [*ROW_KEY, "salt"], "left").select(
        "quote_id",
        "server_name",
        "datetime_created",
        *(F.when(status == "inserted", F.col(name)).alias(name) for name in amounts),
        status.alias("status"),
        "sent",
    )


def find_source_mismatches(ticks: DataFrame, holding: DataFrame) -> DataFrame:
    """Return keys whose latest tick differs from the source row or that exist in only one table."""
    source, tick = F.col("source"), F.col("tick")
    latest_values = F.max(F.struct("lsn", "price", "volume")).dropFields("lsn")
    latest_ticks = ticks.groupBy(*ROW_KEY).agg(latest_values.alias("tick"))
    source_rows = holding.select(*ROW_KEY, F.struct("price", "volume").alias("source"))
    status = (
        F.when(tick.isNull(), "missing_tick")
        .when(source.isNull(), "not_in_source")
        .otherwise("different")
    )
    mismatches = source_rows.join(latest_ticks, list(ROW_KEY), "full").filter(
        ~source.eqNullSafe(tick)
    )
    return mismatches.select(
        "server_name",
        "datetime_created",
        status.alias("status"),
        source["price"].alias("source_price"),
        source["volume"].alias("source_volume"),
        tick["price"].alias("tick_price"),
        tick["volume"].alias("tick_volume"),
    )
