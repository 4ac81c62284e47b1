"""Pack tokenised pieces into as few training sequences as possible.

Only the length histogram is collected to the driver for planning. The plan maps each piece to a
position by its length and its rank within that length. It has only a few rows per length, so a
broadcast join assigns every piece its sequence and offset.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.batches import make_batch_builder
from tickloom.llm.patterns import SequenceGroup, plan_sequences
from tickloom.sources.folders import materialize

# Minimum hash buckets per length for ranking, and the approximate maximum rows per bucket.
_MIN_BLOCKS, _BLOCK_ROWS = 64, 200_000

_SLOT_SCHEMA = (
    "slot_length bigint, first_rank bigint, last_rank bigint, per_sequence bigint, "
    "first_sequence bigint, first_offset bigint"
)


def pack_pieces(pieces: DataFrame, capacity: int, depth: int = 4) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    A sequence holds at most ``capacity`` tokens, contiguous from offset 0. Fitted patterns have up
    to ``depth`` pieces; sequences for the remaining pieces may hold any number. Other columns are
    preserved, but an existing ``sequence_id`` or ``offset`` is replaced. Assignment is
    deterministic, and every row gets a unique position, including duplicates and rows with null
    ids. Raises ``ValueError`` if a length is null or not between 1 and ``capacity``.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    histogram = _build_length_histogram(pieces, capacity)
    plan = make_batch_builder(_SLOT_SCHEMA)(
        list(_assign_slots(plan_sequences(histogram, depth)))
    )
    slots = pieces.sparkSession.createDataFrame(pa.table(plan), _SLOT_SCHEMA)
    ranked = _rank_within_length(
        pieces, max(_MIN_BLOCKS, int(histogram.max()) // _BLOCK_ROWS)
    )
    in_rank_range = F.col("rank").between(F.col("first_rank"), F.col("last_rank"))
    assigned = ranked.join(
        F.broadcast(slots), (F.col("length") == F.col("slot_length")) & in_rank_range
    )
    return assigned.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * slot_length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per ``sequence_id``. Requires the ``ids`` column.

    Returns the concatenated ``ids``, and the pieces' ``doc_ids`` and ``lengths`` in order, from
    which a trainer builds its attention mask.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("parts"))
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.length").alias("lengths"),
    )


def _build_length_histogram(pieces: DataFrame, capacity: int) -> np.ndarray:
    valid_length = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy(valid_length).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces do not have 1 to {capacity} tokens")
    return histogram


def _assign_slots(plan: list[SequenceGroup]) -> Iterator[tuple[int, ...]]:
    """Assign each run in the plan a contiguous range of ranks within its piece length."""
    next_rank, sequence_id = Counter(), 0
    for runs, repeats in plan:
        offset = 0
        for length, per_sequence in runs:
            first_rank = next_rank[length]
            next_rank[length] += per_sequence * repeats
            yield length, first_rank, next_rank[
                length
            ] - 1, per_sequence, sequence_id, offset
            offset += per_sequence * length
        sequence_id += repeats


def _rank_within_length(pieces: DataFrame, num_blocks: int) -> DataFrame:
    """Rank the pieces of each length from 0, salting the window partition key to avoid skew."""
    block = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(num_blocks))
    salted = pieces.select("length", block.alias("block"), F.struct("*").alias("row"))
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("block"))
    block_sizes = salted.groupBy("length", "block").count()
    block_offsets = block_sizes.select(
        "length", "block", (running_count - F.col("count")).alias("earlier")
    )
    block_window = Window.partitionBy("length", "block").orderBy(
        "row.doc_id", "row.piece"
    )
    rank = F.col("earlier") + F.row_number().over(block_window) - 1
    return salted.join(block_offsets, ["length", "block"]).withColumn("rank", rank)
