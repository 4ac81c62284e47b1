"""Order-dependent operations for skewed groups that may be too large for one task.

A window partitioned by server or row key sends all rows of a hot key to a single task. These
helpers split each group into blocks of bounded size, process the blocks in parallel, and exchange
only one or two rows per block.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.sources.folders import materialize

# Target rows per block. Blocks grow larger if a table would otherwise have too many boundaries.
_BLOCK_ROWS, _MAX_BORDERS = 512, 2**15

# Number of salt buckets that a key's rows are spread across before joining on that key.
SALT_BUCKETS = 1024


def preceding_rows_window(
    by: Sequence[Column | str], *order_by: Column | str
) -> WindowSpec:
    """Return a window over all rows in the group that precede the current row."""
    return (
        Window.partitionBy(*by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def salt(*id_cols: str) -> Column:
    """Return a salt that spreads a key's rows evenly and is deterministic across retries."""
    return F.pmod(F.xxhash64(*id_cols), F.lit(SALT_BUCKETS))


def first_row_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return ``value_cols`` from each key's first row by ascending ``order_by``, with nulls first.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    first_row = F.min_by(F.struct(*value_cols), F.struct(*order_by)).alias("_first")
    return df.groupBy(*key).agg(first_row).select(*key, "_first.*")


def with_running_extreme(
    df: DataFrame,
    output_col: str,
    agg_func: Callable[[Column], Column],
    value: Column,
    *,
    position: Column,
    block: Column,
    by: Sequence[str] = (),
    source: DataFrame | None = None,
) -> DataFrame:
    """Add ``output_col``, the min or max of ``value`` over the group's rows at earlier positions.

    ``agg_func`` is ``F.min`` or ``F.max``. ``position`` must be a non-null integer, and ``block``
    must be non-decreasing in ``position``. If ``df`` is an expensive aggregate, pass its input as
    ``source`` so the per-block extremes are computed directly from that input.
    """
    value_col = F.col("_value")
    source = df if source is None else source
    block_extremes = source.groupBy(*by, block.alias("_block")).agg(
        agg_func(value).alias("_value")
    )
    prior_extremes = block_extremes.withColumn(
        "_value", agg_func(value_col).over(preceding_rows_window(by, "_block"))
    )

    # Seed each block with a row holding the earlier blocks' extreme. Its null position sorts first.
    bucketed = df.withColumns({"_block": block, "_position": position, "_value": value})
    window = Window.partitionBy("_block", *by).orderBy("_position")
    window = window.rangeBetween(Window.unboundedPreceding, -1)
    return (
        bucketed.unionByName(prior_extremes, allowMissingColumns=True)
        .withColumn(output_col, agg_func(value_col).over(window))
        .filter(F.col("_position").isNotNull())
        .select(*df.columns, output_col)
    )


def with_blocks(df: DataFrame, by: Sequence[str], position: str) -> DataFrame:
    """Split large groups into similarly sized blocks, regardless of how positions are distributed.

    Boundaries come from a hash sample, so small groups have none. ``_block`` counts the group's
    boundaries below a row's position, and ``_on_border`` flags rows on the next boundary.
    ``df`` is read several times, so it should be materialized. ``by`` columns must be non-null.
    """
    sample_every = max(_BLOCK_ROWS, 2 * df.count() // _MAX_BORDERS)
    # The search starts at block 0. Having it in the key allows a hash join even if `by` is empty.
    initial_block = F.when(F.col(position).isNotNull(), 0)
    keyed = df.withColumn("_block", initial_block)
    join_key = [*by, "_block"]
    sampled = keyed.filter(F.xxhash64(*df.columns) % sample_every == 0).select(
        *join_key, position
    )
    groups = sampled.limit(_MAX_BORDERS).groupBy(*join_key)
    groups = groups.agg(F.sort_array(F.collect_list(position)).alias("_borders"))
    boundaries = materialize(groups.filter(F.size("_borders") > 1))
    max_boundaries = boundaries.agg(F.max(F.size("_borders"))).first()[0] or 0

    # Binary search with plain column expressions to avoid copying the boundary array for each row.
    bucketed = keyed.join(F.broadcast(boundaries), join_key, "left")
    block = F.col("_block")
    for stride in (2**power for power in reversed(range(max_boundaries.bit_length()))):
        is_above = F.get("_borders", block + (stride - 1)) < F.col(position)
        bucketed = bucketed.withColumn(
            "_block", F.when(is_above, block + stride).otherwise(block)
        )
    on_boundary = F.get("_borders", block).eqNullSafe(F.col(position))
    # The generator prevents pushdown of `_block` filters, which would triple in size at each step.
    block_cols = F.inline(F.array(F.struct(block, on_boundary.alias("_on_border"))))
    return bucketed.select(*df.columns, block_cols)


def with_adjacent_row(
    df: DataFrame,
    output_col: str,
    value_cols: Sequence[str],
    *,
    by: Sequence[str],
    position: str,
    following: bool = False,
) -> DataFrame:
    """Add ``output_col``, a struct of ``value_cols`` from the group's previous or following row.

    ``position`` must be unique within a group. Boundary rows are replicated into the adjacent
    block, so a single window finds every row's neighbour.
    """
    shifts = F.explode(F.sequence(F.lit(0), F.col("_on_border").cast("int")))
    bucketed = with_blocks(materialize(df), by, position).withColumn("_shift", shifts)
    order_by = F.desc(position) if following else F.asc(position)
    window = Window.partitionBy(*by, F.col("_block") + F.col("_shift")).orderBy(
        order_by
    )
    is_replica = F.col("_on_border") & (F.col("_shift") == (0 if following else 1))
    with_adjacent = bucketed.withColumn(
        output_col, F.lag(F.struct(*value_cols)).over(window)
    )
    return with_adjacent.filter(~is_replica).select(*df.columns, output_col)
