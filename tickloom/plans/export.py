"""Shared helpers for running queries against a folder of exported tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.envelopes import decode_changes, decode_ticks
from tickloom.sources.feeds import FileFeed
from tickloom.sources.folders import create_scratch_folder
from tickloom.sources.stored import TickTable
from tickloom.sources.tables import read_table, table_path
from tickloom.streaming.ingest import TICKS_FOLDER
from tickloom.streaming.jobs import StreamJob

# Export time of the sample tables, in UTC. Queries default to it instead of the current time.
EXPORTED_AT = datetime(2024, 11, 4, 10, 5)

PER_SERVER = ("server_name",)


def read_stored_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ingest job's tick table if ``data_dir`` has one, otherwise the exported table."""
    ingested = TickTable(spark, f"{data_dir}/{TICKS_FOLDER}")
    return (
        ingested.indexed()
        if ingested.exists()
        else read_table(spark, data_dir, "raw_ticks")
    )


def stored_ticks_path(spark: SparkSession, data_dir: str) -> str:
    """Return the path of the table that :func:`read_stored_ticks` reads."""
    ingested = TickTable(spark, f"{data_dir}/{TICKS_FOLDER}")
    return ingested.path if ingested.exists() else table_path(data_dir, "raw_ticks")


def wrapped_feed(data_dir: str) -> FileFeed:
    """Return the landed feed whose messages nest the envelope under ``payload``."""
    return FileFeed(table_path(data_dir, "change_feed"))


def bare_feed(data_dir: str) -> FileFeed:
    """Return the landed feed whose messages have the envelope at the top level."""
    return FileFeed(table_path(data_dir, "bare_feed"), wrapped=False)


def read_feed_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all ticks from the wrapped feed as a batch."""
    return decode_ticks(wrapped_feed(data_dir).read(spark))


def read_feed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all row changes from the wrapped feed as a batch."""
    return decode_changes(wrapped_feed(data_dir).read(spark))


def resolve_target_folder(spark: SparkSession, target: str | None) -> str:
    """Return ``target`` if given, otherwise create and return a scratch folder."""
    return target or create_scratch_folder(spark, "target")


def drain(
    job_class: type[StreamJob],
    spark: SparkSession,
    feed: FileFeed,
    target: str | None,
    **options,
) -> DataFrame:
    """Run a streaming job over all available feed records and return its published output."""
    folder = resolve_target_folder(spark, target)
    job = job_class(spark, feed, f"{folder}/output", f"{folder}/progress", **options)
    return job.run(drain=True).result()
