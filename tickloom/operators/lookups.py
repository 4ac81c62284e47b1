"""Selective lookups that avoid scanning or shuffling most of a large table.

DataFrames that still have the stored minute index are filtered on it, so Parquet can skip files
and pages outside the time range. All others are filtered on their timestamp column.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import (
    HOUR,
    MINUTE,
    epoch_minute,
    period_start,
    count_steps,
)
from tickloom.sources.folders import materialize
from tickloom.sources.tables import MINUTE_INDEX

# Maximum row count for broadcasting a narrow DataFrame. Larger join sides are shuffled.
BROADCAST_ROWS = 500_000

# Data covering more distinct hours than this is treated as having an unbounded time range.
MAX_LISTED_HOURS = 10_000

# Maximum number of time ranges in a filter. Above this, the closest ranges are merged.
MAX_RANGES = 24


@dataclass(frozen=True)
class TimeCoverage:
    """A small set of inclusive epoch-minute ranges covering all timestamps in a DataFrame.

    Both fields are None if the data covers more than ``MAX_LISTED_HOURS`` distinct hours.
    """

    ranges: list[tuple[int, int]] | None
    row_count: int | None

    @classmethod
    def of(cls, rows: DataFrame, time: str) -> TimeCoverage:
        """Compute the time ranges and row count of ``rows``. Triggers a Spark job."""
        hourly_stats = rows.groupBy(period_start(time, HOUR).alias("hour")).agg(
            epoch_minute(F.min(time)).alias("first"),
            epoch_minute(F.max(time)).alias("last"),
            F.count("*").alias("row_count"),
        )
        hours = hourly_stats.drop("hour").orderBy("first").take(MAX_LISTED_HOURS + 1)
        if len(hours) > MAX_LISTED_HOURS:
            return cls(None, None)
        ranges = _join_ranges([(hour["first"], hour["last"]) for hour in hours])
        return cls(ranges, sum(hour["row_count"] for hour in hours))

    def narrow(
        self,
        rows: DataFrame,
        time: str,
        minutes_before: int = 0,
        minutes_after: int = 0,
    ) -> DataFrame:
        """Filter ``rows`` to the covered ranges, extended by the given margins."""
        if self.ranges is None:
            return rows
        if MINUTE_INDEX in rows.columns:
            column, bound_template = MINUTE_INDEX, "{}"
        else:
            column, bound_template = (
                time,
                "TIMESTAMP_NTZ '1970-01-01' + INTERVAL '{}' MINUTE",
            )
        predicates = [
            f"{column} >= {bound_template.format(first - minutes_before)} "
            f"AND {column} < {bound_template.format(last + minutes_after + 1)}"
            for first, last in self.ranges
        ]
        return rows.filter(" OR ".join(predicates) or "false")


def _join_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge sorted ranges into at most ``MAX_RANGES``, preserving the widest gaps between them."""
    if not ranges:
        return []
    gap_indices = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    split_indices = sorted(gap_indices[: MAX_RANGES - 1])
    slices = zip([0, *split_indices], [*split_indices, len(ranges)])
    return [(ranges[start][0], ranges[end - 1][1]) for start, end in slices]


def fits_broadcast(row_count: int | None) -> bool:
    """Return whether a narrow DataFrame with this row count is small enough to broadcast."""
    return row_count is not None and row_count <= BROADCAST_ROWS


def broadcast_if_small(rows: DataFrame, row_count: int | None) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if ``row_count`` is within the threshold."""
    return F.broadcast(rows) if fits_broadcast(row_count) else rows


def prepare_lookup_table(rows: DataFrame) -> DataFrame:
    """Materialize and count a narrow lookup table, adding a broadcast hint if it is small."""
    lookup = materialize(rows)
    return broadcast_if_small(lookup, lookup.count())


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner or left join on the given columns using null-safe equality."""
    aliases = {name: f"_right_{name}" for name in on}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def since(rows: DataFrame, time: str, start: Column) -> DataFrame:
    """Return the rows whose ``time`` is at or after ``start``."""
    recent = rows.filter(F.col(time) >= start)
    if MINUTE_INDEX in rows.columns:
        recent = recent.filter(F.col(MINUTE_INDEX) >= epoch_minute(start))
    if "tick_date" in rows.columns:
        recent = recent.filter(F.col("tick_date") >= start.cast("date"))
    return recent


def filter_to_periods(
    rows: DataFrame,
    periods: DataFrame,
    interval: timedelta,
    by: Sequence[str] = (),
    time: str = "datetime_created",
) -> DataFrame:
    """Filter ``rows`` to the given distinct ``periods``, keyed by ``by`` and period_start.

    The periods' time coverage is computed eagerly so the scan of ``rows`` can be pruned.
    """
    coverage = TimeCoverage.of(periods, "period_start")
    pruned = coverage.narrow(
        rows, time, minutes_after=count_steps(interval, MINUTE) - 1
    )
    pruned = pruned.drop(MINUTE_INDEX).withColumn(
        "_period", period_start(time, interval)
    )
    period_keys = periods.select(*by, F.col("period_start").alias("_period"))
    period_keys = broadcast_if_small(period_keys, coverage.row_count)
    return join_null_safe(pruned, period_keys, ["_period", *by], "left_semi").drop(
        "_period"
    )


def find_candidate_matches(stored: DataFrame, rows: DataFrame, time: str) -> DataFrame:
    """Return a superset of the stored rows whose ``time`` also appears in ``rows``.

    Avoids a shuffle and keeps stored rows with the same timestamp together. ``rows`` is scanned
    eagerly and again later, so it should be cheap to read: a plain scan, cached or materialized.
    """
    coverage = TimeCoverage.of(rows, time)
    pruned = coverage.narrow(stored, time)
    if fits_broadcast(coverage.row_count):
        return pruned.join(F.broadcast(rows.select(time)), time, "left_semi")
    return pruned


def anti_join_stored(
    rows: DataFrame, stored: DataFrame, time: str, key: Sequence[str]
) -> DataFrame:
    """Return the rows with no null-safe match in ``stored`` on ``time`` and ``key``.

    ``rows`` must be unique on those columns and should be cached or materialized. Uses a union and
    aggregation instead of a join, so stored rows are deduplicated map-side before the shuffle.
    """
    key_cols = [time, *key]
    stored_keys = find_candidate_matches(stored, rows, time).select(
        *key_cols, F.lit(True).alias("_is_stored")
    )
    combined = rows.unionByName(stored_keys, allowMissingColumns=True)
    aggs = [
        F.max(name).alias(name) for name in combined.columns if name not in key_cols
    ]
    return (
        combined.groupBy(*key_cols)
        .agg(*aggs)
        .filter("_is_stored IS NULL")
        .select(*rows.columns)
    )
