"""Feed monitoring metrics: record counts, lateness, capture lag and changed source rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import (
    HOUR,
    elapsed,
    duration_micros,
    period_start,
    to_micros,
)
from tickloom.operators.changes import op_counts
from tickloom.operators.envelopes import CREATE, DELETE, ROW_OPS, UPDATE, with_envelope
from tickloom.operators.ordered import preceding_rows_window, salt, with_blocks
from tickloom.operators.outliers import QUANTILE_ACCURACY
from tickloom.sources.folders import materialize
from tickloom.sources.tables import RECORD_KEY

# HyperLogLog sketches of 2**14 buckets have a standard error of about 0.8%.
SKETCH_BITS = 14


def hourly_record_counts(records: DataFrame, wrapped: bool = True) -> DataFrame:
    """Count records by type for each topic and arrival hour. Supports streaming input."""
    op = F.col("envelope.op")
    value = F.col("msg_value")
    return (
        with_envelope(records, "op", wrapped=wrapped)
        .groupBy("topic", period_start("broker_ts", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("records"),
            *op_counts(op),
            F.count_if(value.isNull()).alias("tombstones"),
            (F.count(value) - F.count_if(op.isin(*ROW_OPS))).alias("unreadable"),
            F.sum(F.zeroifnull(F.length(value))).alias("value_bytes"),
        )
    )


def lateness_by_topic(ticks: DataFrame) -> DataFrame:
    """Summarize, per topic, how far decoded ticks lag the maximum event time seen before them.

    That maximum (the ``front`` column) is what drives a watermark. after_close counts the ticks
    whose hourly window a one-hour watermark would already have closed.
    """
    event_time = F.col("datetime_created")
    max_event_time = F.col("front")
    arrivals = materialize(
        ticks.select(*RECORD_KEY, "broker_ts", event_time).distinct()
    )
    delay_us = F.coalesce(elapsed(event_time, max_event_time), F.lit(2**63 - 1))
    lateness = F.when(event_time < max_event_time, delay_us).otherwise(0)
    return (
        _with_max_event_time(arrivals)
        .withColumn("hour_end", period_start(event_time, HOUR) + HOUR)
        .groupBy("topic")
        .agg(
            F.count("*").alias("tick_count"),
            F.count_if(lateness > 0).alias("out_of_order"),
            F.count_if(lateness > duration_micros(HOUR)).alias("over_one_hour"),
            F.count_if(F.col("hour_end") <= max_event_time - HOUR).alias("after_close"),
            F.max(lateness).alias("max_lateness_us"),
        )
    )


def _with_max_event_time(arrivals: DataFrame) -> DataFrame:
    """Add the maximum event time over strictly earlier arrivals, using one shuffle.

    An arrival time shared by many records is almost certain to be sampled as a boundary. Each
    boundary gets its own block, whose rows are independent and can be salted to avoid skew.
    """
    max_time = F.max("datetime_created")
    on_boundary = F.col("_on_border")
    bucketed = with_blocks(arrivals, [], "broker_ts").select(
        "topic",
        "datetime_created",
        to_micros("broker_ts").alias("arrival"),
        (2 * F.col("_block") + on_boundary.cast("int")).alias("block"),
        F.when(on_boundary, salt(*RECORD_KEY)).alias("salt"),
    )
    block_maxima = bucketed.groupBy("block").agg(max_time.alias("datetime_created"))
    prior_maxima = block_maxima.select(
        "block", max_time.over(preceding_rows_window([], "block")).alias("inherited")
    )
    window = Window.partitionBy("block", "salt").orderBy("arrival")
    window = window.rangeBetween(Window.unboundedPreceding, -1)
    max_event_time = F.greatest("inherited", max_time.over(window))
    return bucketed.join(F.broadcast(prior_maxima), "block").withColumn(
        "front", max_event_time
    )


def capture_lags(records: DataFrame, wrapped: bool = True) -> DataFrame:
    """Compute the median, p99 and maximum commit-to-capture lag per topic and arrival date.

    The percentiles are approximate. Snapshot reads are excluded because they have no commit.
    """
    decoded = with_envelope(records, "op", "ts_ms", "source.ts_ms", wrapped=wrapped)
    lag = F.try_subtract("envelope.ts_ms", "envelope.source.ts_ms")
    percentiles = F.percentile_approx(lag, [0.5, 0.99], QUANTILE_ACCURACY)
    return (
        decoded.filter(
            F.col("envelope.op").isin(CREATE, UPDATE, DELETE) & lag.isNotNull()
        )
        .groupBy("topic", F.col("broker_ts").cast("date").alias("arrival_date"))
        .agg(
            F.count("*").alias("lag_count"),
            percentiles[0].alias("p50_ms"),
            percentiles[1].alias("p99_ms"),
            F.max(lag).alias("max_ms"),
        )
    )


def approx_distinct_changed_rows(records: DataFrame) -> DataFrame:
    """Estimate the number of distinct changed source rows, per arrival hour and cumulatively.

    Each hour is aggregated into a HyperLogLog sketch; their running union gives the total.
    """
    sketch = F.hll_sketch_agg(F.xxhash64("topic", "msg_key"), SKETCH_BITS)
    hourly_sketches = (
        records.filter(F.col("msg_key").isNotNull())
        .groupBy(period_start("broker_ts", HOUR).alias("hour_start"))
        .agg(F.count("*").alias("record_count"), sketch.alias("sketch"))
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("hour_start"))
    return hourly_sketches.select(
        "hour_start",
        "record_count",
        F.hll_sketch_estimate("sketch").alias("changed_rows"),
        F.hll_sketch_estimate(cumulative_sketch).alias("changed_rows_so_far"),
    )
