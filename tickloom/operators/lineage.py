"""Track source rows across updates to their primary key, the tick timestamp."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.envelopes import CREATE, DELETE
from tickloom.operators.ordered import with_blocks, with_running_extreme
from tickloom.sources.folders import IterationStore, materialize


def trace_row_moves(changes: DataFrame) -> DataFrame:
    """Return each primary key update (move), with the row's final timestamp after later moves.

    A move is a delete of exactly one timestamp and a create of exactly one at the same LSN. It is
    chained to the next delete of its new timestamp if that delete is also part of a move.

    Chains are resolved by pointer jumping: each iteration doubles the distance covered, so a chain
    of n moves takes about log2(n) iterations, each reading only the moves.
    """
    iteration_store = IterationStore()
    chains = iteration_store.stage(
        _link_moves(materialize(_deletes_with_new_time(changes)))
    )
    while not chains.filter("next_lsn IS NOT NULL").isEmpty():
        chains = iteration_store.stage(_extend_chains(chains))
    return chains.select(
        "server_name", "lsn", "old_time", "new_time", "final_time", "later_moves"
    )


def _deletes_with_new_time(changes: DataFrame) -> DataFrame:
    """Return distinct deletes (``old_time``), with ``new_time`` set if they are part of a move."""
    time, op = F.col("datetime_created"), F.col("op")
    creates_and_deletes = materialize(
        changes.filter(op.isin(CREATE, DELETE)).select("lsn", "server_name", op, time)
    )

    def get_unique_time(op_code: str) -> Column:
        times = F.when(op == op_code, time)
        return F.when(F.min(times) == F.max(times), F.min(times))

    moves = (
        creates_and_deletes.groupBy("lsn", "server_name")
        .agg(
            get_unique_time(DELETE).alias("old_time"),
            get_unique_time(CREATE).alias("new_time"),
        )
        .dropna()
    )
    deletes = creates_and_deletes.filter(op == DELETE).select(
        "lsn", "server_name", time.alias("old_time")
    )
    return deletes.distinct().join(moves, ["lsn", "server_name", "old_time"], "left")


def _link_moves(deletes: DataFrame) -> DataFrame:
    """Start one chain per move, with ``next_lsn`` pointing to the next delete of its new time."""
    deleted_keys = deletes.select(
        "server_name", "lsn", F.col("old_time").alias("final_time")
    )
    moves = deletes.filter("new_time IS NOT NULL").withColumn(
        "final_time", F.col("new_time")
    )
    key_cols = ["server_name", "final_time"]
    linked = with_running_extreme(
        with_blocks(
            moves.unionByName(deleted_keys, allowMissingColumns=True), key_cols, "lsn"
        ),
        "next_lsn",
        F.min,
        F.when(F.col("new_time").isNull(), F.col("lsn")),
        position=-F.col("lsn").cast("decimal(20,0)"),
        block=-F.col("_block"),
        by=key_cols,
    ).drop("_block", "_on_border")
    return linked.filter("new_time IS NOT NULL").withColumn("later_moves", F.lit(0))


def _extend_chains(chains: DataFrame) -> DataFrame:
    """Extend each chain with the one starting at its ``next_lsn``, or end it if there is none."""
    successors = chains.select(
        "server_name",
        F.col("lsn").alias("next_lsn"),
        F.struct("next_lsn", "final_time", "later_moves").alias("rest"),
    )
    # Exclude finished chains to avoid skew: their null join keys would all go to one task.
    has_next = F.col("next_lsn").isNotNull()
    successor = F.col("rest")
    extended = chains.filter(has_next).join(
        successors, ["next_lsn", "server_name"], "left"
    )
    extended = extended.withColumns(
        {
            "next_lsn": successor["next_lsn"],
            "final_time": F.coalesce(successor["final_time"], "final_time"),
            "later_moves": F.col("later_moves")
            + F.zeroifnull(successor["later_moves"] + 1),
        }
    )
    return chains.filter(~has_next).unionByName(extended.drop("rest"))
