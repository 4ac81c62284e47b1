"""Broker offset tracking: committed offsets, consumer lag and offset gaps.

Records are aggregated into buckets of 64 consecutive offsets (the ``word`` column). A bitmask
counts each bucket's distinct offsets, which deduplicates without shuffling the records themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.lookups import broadcast_if_small, fits_broadcast
from tickloom.operators.ordered import with_adjacent_row
from tickloom.sources.folders import materialize
from tickloom.sources.tables import PARTITION_KEY, RECORD_KEY

_OFFSET_BUCKET_KEY = ("word", *PARTITION_KEY)


def offset_bucket(offset_col: str) -> Column:
    """Return the index of the 64-offset bucket that contains the offset."""
    return F.shiftright(offset_col, 6).alias("word")


def count_distinct_records() -> Column:
    """Return an aggregate that counts distinct records within one partition and offset bucket."""
    return F.bit_count(F.bit_or(F.expr("shiftleft(1L, int(msg_offset & 63))")))


def get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return each group's latest committed next_offset per partition, even if it is a rewind."""
    latest_offset = F.max(F.struct("committed_at", "next_offset"))["next_offset"]
    return commits.groupBy("group_name", *PARTITION_KEY).agg(
        latest_offset.alias("next_offset")
    )


def get_consumed_ranges(commits: DataFrame, since: Column) -> DataFrame:
    """Return the offsets each group consumed per partition after ``since``, even if later rewound.

    Each range runs from first_offset (null for the start of the partition) up to end_offset.
    """
    prior_commit = F.when(
        F.col("committed_at") <= since, F.struct("committed_at", "next_offset")
    )
    return commits.groupBy("group_name", *PARTITION_KEY).agg(
        F.max(prior_commit)["next_offset"].alias("first_offset"),
        F.max("next_offset").alias("end_offset"),
    )


def get_end_offsets(records: DataFrame) -> DataFrame:
    """Return each partition's next_offset, one past its highest offset in ``records``."""
    return records.groupBy(*PARTITION_KEY).agg(
        (F.max("msg_offset") + 1).alias("next_offset")
    )


def filter_from_offsets(records: DataFrame, start_offsets: DataFrame) -> DataFrame:
    """Keep records at or after their partition's next_offset. Unlisted partitions are kept in full.

    ``records`` may be a streaming DataFrame.
    """
    start_offsets = broadcast_if_small(start_offsets, start_offsets.count())
    joined = records.join(start_offsets, list(PARTITION_KEY), "left")
    return joined.filter("next_offset IS NULL OR msg_offset >= next_offset").select(
        *records.columns
    )


def compute_consumer_lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute the committed offset, end offset and backlog per consumer group and partition."""
    offsets = materialize(get_committed_offsets(commits))
    offset_count = offsets.count()

    join_key = ["group_name", *PARTITION_KEY]
    committed_offset = F.col("next_offset")
    is_unread = committed_offset.isNull() | (F.col("last") >= committed_offset)
    return (
        _summarize_between_offsets(records, offsets, offset_count)
        .withColumn("groups", offsets.agg(F.collect_set("group_name")).scalar())
        .withColumn("group_name", F.explode("groups"))
        .join(broadcast_if_small(offsets, offset_count), join_key, "left")
        .groupBy(*join_key, committed_offset)
        .agg(
            (F.max("last") + 1).alias("end_offset"),
            F.sum(F.when(is_unread, F.col("size")).otherwise(0)).alias(
                "unread_records"
            ),
            F.min(F.when(is_unread, F.col("since"))).alias("oldest_unread"),
        )
    )


def _summarize_between_offsets(
    records: DataFrame, offsets: DataFrame, offset_count: int
) -> DataFrame:
    """Summarize each partition's records between consecutive committed ``offsets``."""
    boundaries = offsets.groupBy(*PARTITION_KEY).agg(
        F.collect_set("next_offset").alias("cuts")
    )
    range_index = F.size(
        F.filter("cuts", lambda boundary: boundary <= F.col("msg_offset"))
    )
    return (
        _join_lookup(records, boundaries, PARTITION_KEY, offset_count)
        .groupBy(*_OFFSET_BUCKET_KEY, range_index.alias("passed"))
        .agg(*_offset_range_aggregates())
        .groupBy(*PARTITION_KEY, "passed")
        .agg(
            F.max("last").alias("last"),
            F.sum("size").alias("size"),
            F.min("since").alias("since"),
        )
    )


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Find each partition's missing offset ranges, with the arrival times before and after each."""
    buckets = records.groupBy(offset_bucket("msg_offset"), *PARTITION_KEY).agg(
        *_offset_range_aggregates()
    )
    buckets_with_gaps = materialize(
        buckets.filter("size <= last - first").select(*_OFFSET_BUCKET_KEY)
    )

    start = F.col("first")
    previous_end = F.col("previous.last")
    with_previous = with_adjacent_row(
        _summarize_offset_ranges(records, buckets_with_gaps, buckets_with_gaps.count()),
        "previous",
        ["last", "last_arrival"],
        by=PARTITION_KEY,
        position="first",
    )
    return with_previous.filter(start > previous_end + 1).select(
        *PARTITION_KEY,
        (previous_end + 1).alias("first_missing"),
        (start - 1).alias("last_missing"),
        (start - previous_end - 1).alias("missing_count"),
        F.col("previous.last_arrival").alias("before_ts"),
        F.col("first_arrival").alias("after_ts"),
    )


def _offset_range_aggregates() -> list[Column]:
    """Return aggregates for one bucket: offset bounds, distinct record count and arrival times."""
    offset = F.col("msg_offset")
    return [
        F.min(offset).alias("first"),
        F.max(offset).alias("last"),
        F.min_by("broker_ts", offset).alias("first_arrival"),
        F.max_by("broker_ts", offset).alias("last_arrival"),
        count_distinct_records().alias("size"),
        F.min("broker_ts").alias("since"),
    ]


def _summarize_offset_ranges(
    records: DataFrame, split_buckets: DataFrame, max_buckets: int
) -> DataFrame:
    """Summarize per bucket, or per offset in ``split_buckets`` (at most ``max_buckets`` rows)."""
    return (
        _join_lookup(
            records,
            split_buckets.withColumn("is_cut", F.lit(True)),
            _OFFSET_BUCKET_KEY,
            max_buckets,
        )
        .groupBy(
            *_OFFSET_BUCKET_KEY,
            F.when(F.col("is_cut"), F.col("msg_offset")).alias("single"),
        )
        .agg(*_offset_range_aggregates())
    )


def _join_lookup(
    records: DataFrame, lookup: DataFrame, join_key: Sequence[str], lookup_count: int
) -> DataFrame:
    """Left join record keys, arrival times and buckets to ``lookup``, broadcasting it if small."""
    records = records.select(*RECORD_KEY, "broker_ts", offset_bucket("msg_offset"))
    if fits_broadcast(lookup_count):
        return records.join(F.broadcast(lookup), list(join_key), "left")
    # Deduplicate first, or the shuffle join would send all copies of a record to a single task.
    return records.distinct().join(lookup, list(join_key), "left")
