"""Helpers for writing micro-batches to stored tables.

Spark replays the last micro-batch after a failure, so every write must be idempotent: an upsert,
a merge that ignores duplicates, or an append tagged with the batch's ``write_id``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tickloom.functions.times import period_start
from tickloom.operators.lookups import anti_join_stored, filter_to_periods
from tickloom.sources.stored import KeyedTable, StoredTable

# The largest row count that DataFrame.show() accepts.
ALL_ROWS = 2**31 - 1


class MicroBatch(NamedTuple):
    """A micro-batch's rows, its batch ID, and a write ID that is unique across all streams."""

    rows: DataFrame
    number: int
    write_id: str


def foreach_batch_writer(
    rows: DataFrame, handler: Callable[[MicroBatch], object]
) -> DataStreamWriter:
    """Return a stream writer that calls ``handler`` on each micro-batch."""

    def process_batch(batch_rows: DataFrame, batch_id: int) -> None:
        query_id = batch_rows.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(MicroBatch(batch_rows, batch_id, f"{query_id}.{batch_id}"))

    return rows.writeStream.foreachBatch(process_batch)


def upsert_writer(aggregate: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Return a stream writer that upserts a streaming aggregate's updated rows into ``table``."""
    return foreach_batch_writer(
        aggregate, lambda batch: table.add(batch.rows)
    ).outputMode("update")


def print_rows(title: str, batch: MicroBatch, rows: DataFrame) -> None:
    """Print all summary rows produced by a batch."""
    print(f"{title} of batch {batch.number}")
    rows.drop("write_no").show(ALL_ROWS, truncate=False)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within a ``with`` block so that a batch's messages are parsed only once."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def append_new_rows(table: StoredTable, rows: DataFrame) -> None:
    """Append the rows not already in the table, scanning only the time ranges they cover.

    ``rows`` must already be deduplicated.
    """
    if table.is_new():
        table.add(rows)
        return
    join_keys = [name for name in rows.columns if name != table.time_column]
    with cached(rows):
        table.add(anti_join_stored(rows, table.indexed(), table.time_column, join_keys))


def read_affected_periods(
    table: StoredTable, new_rows: DataFrame, interval: timedelta
) -> DataFrame:
    """Read all stored rows in the periods affected by the just-written ``new_rows``.

    Recomputing from whole periods is idempotent and correct regardless of arrival order.
    """
    if table.write_count() == 1:
        return new_rows
    time_column = table.time_column
    affected_periods = new_rows.select(
        period_start(time_column, interval).alias("period_start")
    ).distinct()
    return table.read(
        lambda df: filter_to_periods(df, affected_periods, interval, time=time_column)
    )
