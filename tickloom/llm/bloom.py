"""A Bloom filter in built-in functions, to keep rows that cannot match out of a join's shuffle.

The filter is a table of at most two million 64-bit blocks, so it can always be broadcast. It is
sharp up to some tens of millions of keys. Beyond that it lets more rows pass, and never fewer.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLOCK_BITS, _BITS_PER_KEY = 21, 4


def with_bloom_match(rows: DataFrame, known: DataFrame, key: str) -> DataFrame:
    """Add ``may_match``, which is true at least where the 64-bit hash ``key`` is ``known``."""
    block = F.shiftrightunsigned(key, 64 - _BLOCK_BITS)
    bits = reduce(
        Column.bitwiseOR,
        (
            F.expr(f"shiftleft(1L, int({key} >> {6 * each} & 63))")
            for each in range(_BITS_PER_KEY)
        ),
    )
    blocks = known.groupBy(block.alias("_block")).agg(F.bit_or(bits).alias("_bits"))
    probed = rows.join(F.broadcast(blocks), block == F.col("_block"), "left")
    is_set = bits.bitwiseAND(F.col("_bits")).eqNullSafe(bits)
    return probed.withColumn("may_match", is_set).drop("_block", "_bits")
