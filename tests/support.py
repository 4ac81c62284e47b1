"""Test data builders and assertion helpers."""

from __future__ import annotations

import inspect
import json
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tickloom import plans
from tickloom.functions.times import EPOCH, duration_micros
from tickloom.sources.feeds import FileFeed
from tickloom.sources.tables import RECORD_SCHEMA, SCHEMAS, TICK_SCHEMA, table_path

START = datetime(2024, 11, 4, 10)
INT_MIN, INT_MAX = -(2**31), 2**31 - 1

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(14,2)": pa.decimal128(14, 2),
    "timestamp_ntz": pa.timestamp("us"),
}


def time_at(minutes: float = 0, seconds: float = 0, microseconds: int = 0) -> datetime:
    """Return the timestamp at the given offset from ``START``."""
    return START + timedelta(
        minutes=minutes, seconds=seconds, microseconds=microseconds
    )


def floor(time: datetime, interval: timedelta) -> datetime:
    """Round a timestamp down to the start of its UTC interval."""
    return time - (time - EPOCH) % interval


class Tick(NamedTuple):
    """A row of the tick table."""

    server: str
    price: int | None
    volume: int | None
    time: datetime
    lsn: int | None

    def order(self) -> tuple:
        """Return a sort key that orders ticks by time, LSN and price, with nulls first."""
        return self.time, *(
            (value is not None, value) for value in (self.lsn, self.price)
        )


def make_tick(
    time: datetime, price: int | None, lsn: int | None = 1, server="alpha", volume=1
) -> Tick:
    """Build a tick with defaults for LSN, server and volume."""
    return Tick(server, price, volume, time, lsn)


def group_by_key(items: Iterable, key: Callable) -> dict[object, list]:
    """Group items by key, preserving input order within each group."""
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return dict(groups)


def image(time: datetime, price: object = 1000, volume: object = 1) -> dict:
    """Build the before or after row image of a CDC event."""
    return {
        "price": price,
        "volume": volume,
        "datetime_created": duration_micros(time - EPOCH),
    }


def make_envelope(
    op="c", after=None, before=None, lsn=1, server="alpha", **source
) -> dict:
    """Build a CDC event envelope."""
    source = {"name": server, "lsn": lsn, **source}
    return {"before": before, "after": after, "op": op, "source": source}


def wrap(event: dict) -> bytes:
    """Serialize an event as JSON with a schema/payload wrapper."""
    return json.dumps({"schema": {"type": "struct"}, "payload": event}).encode()


def make_insert_message(time: datetime, price: object, lsn: int = 1) -> bytes:
    """Build a serialized CDC insert message with a schema/payload wrapper."""
    return wrap(make_envelope(after=image(time, price), lsn=lsn))


def make_kafka_record(
    offset: int, value: bytes | None, arrived=START, topic="alpha", key=None
) -> tuple:
    """Build a Kafka record in partition 0."""
    return (topic, 0, offset, arrived, key, value)


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    """Build an Arrow table from rows and a flat DDL schema string."""
    columns = dict(column.split() for column in schema.split(", "))
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in columns.items()]
    )
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = TICK_SCHEMA
) -> DataFrame:
    """Build a DataFrame from rows, using the tick schema by default."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def records(spark: SparkSession, messages: Iterable[bytes | None]) -> DataFrame:
    """Build a DataFrame of Kafka records with consecutive offsets starting at 0."""
    return make_df(
        spark,
        [make_kafka_record(*entry) for entry in enumerate(messages)],
        RECORD_SCHEMA,
    )


def write_export(export_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write every export table as Parquet. Tables not provided are written empty."""
    export_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            table_path(str(export_dir), name),
        )
    return str(export_dir)


class LandingZone:
    """A file source that tests populate incrementally, plus a job's target and checkpoint paths."""

    def __init__(self, spark: SparkSession, folder: Path, **feed_options) -> None:
        self.spark = spark
        self.folder = folder
        self.delivered = 0
        (folder / "feed").mkdir(parents=True)
        self.feed = FileFeed(str(folder / "feed"), **feed_options)

    def land(self, rows: Sequence[tuple]) -> None:
        """Add a file of records atomically, as streaming file sources require."""
        staging_path = self.folder / "draft"
        pq.write_table(make_arrow_table(rows, RECORD_SCHEMA), staging_path)
        self.delivered += len(rows)
        staging_path.rename(self.folder / "feed" / f"{self.delivered:06d}.parquet")

    def send(self, *messages: bytes | None, arrived: datetime = START) -> None:
        """Add a file of messages at the next offsets."""
        self.land(
            [
                make_kafka_record(*entry, arrived)
                for entry in enumerate(messages, self.delivered)
            ]
        )

    def job(self, job_type, **options):
        """Create a fresh job instance that relies only on on-disk state, as after a restart."""
        job_dirs = (str(self.folder / name) for name in ("target", "progress"))
        return job_type(self.spark, self.feed, *job_dirs, **options)

    def drain(self, job_type, **options):
        """Run the job until all available input is processed."""
        return self.job(job_type, **options).run(drain=True)

    def lose_last_commit(self) -> None:
        """Delete each checkpoint's latest commit to simulate a crash between write and commit."""
        for commits_dir in (self.folder / "progress").glob("*/commits"):
            last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
            (commits_dir / str(last_batch_id)).unlink()
            (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def get_query_sql(name: str) -> str | None:
    """Return the reference SQL defined in a query's module, or None if there is none."""
    return getattr(
        inspect.getmodule(plans.catalog()[name]), f"{name.upper()}_SQL", None
    )


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the exported tables."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return pa.table(connection.sql(statement))


def _row_sort_key(row: tuple) -> tuple:
    """Return a sort key that compares non-float values first, to tolerate rounding errors."""
    return repr([value for value in row if not isinstance(value, float | None)]), repr(
        row
    )


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a DataFrame or Arrow table as a list of tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [tuple(row.values()) for row in table.to_pylist()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows(actual: DataFrame, expected: Iterable[tuple] | pa.Table) -> None:
    """Assert that a DataFrame has exactly the expected rows, ignoring order and float rounding."""
    if isinstance(expected, pa.Table):
        assert actual.columns == expected.column_names, (
            actual.columns,
            expected.column_names,
        )
        expected = collect_rows(expected)
    actual_rows = sorted(collect_rows(actual), key=_row_sort_key)
    expected_rows = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _values_match(*pair) for pair in pairs
        ), f"found {actual_row}, wanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"
