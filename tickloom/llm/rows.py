"""Row keys for joining per-text results back to their input rows."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROW_KEY = ["row_id", "row_check"]

# Replaces a null id and makes those rows sort last.
_NULL_ID_SENTINEL = 2**63 - 1


def row_key(
    id_column: str = "doc_id", content_columns: Sequence[str] = ("text",)
) -> list[Column]:
    """Build the ``ROW_KEY`` columns: a row's id and a hash of its content.

    The columns are never null and distinguish rows with duplicate or null ids. Rows with the same
    id and content have the same key, so they join to the same results.
    """
    columns = [F.col(name) for name in (id_column, *content_columns)]
    return [
        F.coalesce(columns[0].cast("bigint"), F.lit(_NULL_ID_SENTINEL)).alias("row_id"),
        F.xxhash64(*columns, *(column.isNull() for column in columns)).alias(
            "row_check"
        ),
    ]


def wrap_with_row_key(documents: DataFrame) -> DataFrame:
    """Add the row key and nest the original columns in a ``row`` struct to avoid name conflicts."""
    return documents.select(*row_key(), F.struct("*").alias("row"))


def typed_literal(value: object, ddl_type: str) -> Column:
    """Convert nested lists and dicts to a single literal of type ``ddl_type``."""
    return F.from_json(F.lit(json.dumps(value)), ddl_type)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping], fields: str
) -> DataFrame:
    """Create a small DataFrame with the given DDL struct ``fields``, without a Python worker."""
    return spark.range(1, numPartitions=1).select(
        F.inline(typed_literal(rows, f"array<struct<{fields}>>"))
    )


def hash_fraction(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)
