"""Column expressions for text and text spans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.rows import ROW_KEY

SPANS_TYPE = "array<struct<start:int,end:int>>"


def extract_words(text: Column | str, digits: bool = True) -> Column:
    """Split text into lowercase words made of letters and, if ``digits`` is true, digits."""
    separator = r"[^\p{L}\p{M}\p{N}]+" if digits else r"[^\p{L}\p{M}]+"
    return F.array_remove(F.split(F.lower(text), separator), "")


def merge_spans(spans: DataFrame, *aggregates: Column) -> DataFrame:
    """Merge each row key's overlapping or adjacent spans into a sorted ``spans`` array.

    Spans are half-open intervals ``[start, end)``. Any additional ``aggregates`` are computed
    over the same groups.
    """
    starts, ends = F.col("starts"), F.col("ends")
    grouped = spans.groupBy(*ROW_KEY).agg(
        F.collect_set(F.struct("start", "end")).alias("spans"), *aggregates
    )
    grouped = grouped.withColumns(
        {"starts": F.sort_array("spans.start"), "ends": F.sort_array("spans.end")}
    )
    # With starts and ends sorted separately, a gap occurs where a start exceeds the previous end.
    merged_starts = F.filter(
        starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
    )
    merged_ends = F.filter(
        ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
    )
    merged_spans = F.arrays_zip(merged_starts, merged_ends).cast(SPANS_TYPE)
    return grouped.withColumn("spans", merged_spans).drop("starts", "ends")


def or_empty(array: str) -> Column:
    """Return the array column with null replaced by an empty array."""
    return F.coalesce(array, F.array()).alias(array)
