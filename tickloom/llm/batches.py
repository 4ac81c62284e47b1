"""Helpers for processing Arrow batches inside Spark tasks."""

from __future__ import annotations

import pickle
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Process long texts in chunks of about this size to bound task memory usage.
CHUNK_BYTES = 2**19

_ROWS_PER_SLICE = 256
_HASH_FACTOR = 0x9E3779B97F4A7C15
_SPACE = re.compile(rb"\s")


class _PickleByValue:
    """Wrapper that unpickles to the wrapped value, even if its class cannot be imported."""

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size to the Python workers, which cache it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def to_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


def map_texts(
    func: Callable[[bytes], object], return_type: str, text: Column | str
) -> Column:
    """Apply ``func`` to each text's UTF-8 bytes in an Arrow UDF. ``return_type`` is a DDL string."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def map_batch(texts: pa.Array) -> pa.Array:
        return pa.array([func(value.as_py()) for value in texts], arrow_type)

    return F.arrow_udf(map_batch, spark_type)(to_utf8(text))


def iter_chunks(text: bytes) -> Iterator[bytes]:
    """Yield consecutive chunks of text, splitting only at whitespace."""
    start = 0
    while boundary := _SPACE.search(text, start + CHUNK_BYTES):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def iter_words(text: bytes) -> Iterator[bytes]:
    """Iterate over the words of a text, splitting on ASCII whitespace."""
    return chain.from_iterable(map(bytes.split, iter_chunks(text)))


def rolling_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width in each pass."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:], current_width)
        current_width += step
    return values


def chain_hashes(left: np.ndarray, right: np.ndarray, width: int) -> np.ndarray:
    """Combine the rolling hashes of adjacent windows, where ``right`` covers ``width`` values."""
    return left * np.uint64(pow(_HASH_FACTOR, width, 2**64)) + right


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples, converting one small slice at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_SLICE):
            columns = batch.slice(start, _ROWS_PER_SLICE).columns
            yield from zip(*(column.to_pylist() for column in columns))


def batch_by_size(
    items: Iterable, size_of: Callable[..., int], limit: int
) -> Iterator[list]:
    """Batch consecutive items, yielding each batch as soon as its total size reaches ``limit``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_of(item)
        if batch_size >= limit:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def make_batch_builder(schema: str) -> Callable[[list[tuple]], pa.RecordBatch]:
    """Return a function that converts tuples to an Arrow record batch with the given DDL schema."""
    row_type = to_arrow_type(DataType.fromDDL(schema))
    return lambda rows: pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
