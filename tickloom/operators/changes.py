"""Derive source table state, version history and transaction summaries from CDC events.

Delivery is at least once, so a change (keyed by server, row time and LSN) can arrive multiple
times. Deduplication keeps the record with the lowest broker position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.prices import widen_numeric
from tickloom.functions.times import elapsed, from_millis
from tickloom.operators.envelopes import CREATE, DELETE, SNAPSHOT_READ, UPDATE
from tickloom.operators.lookups import prepare_lookup_table
from tickloom.operators.ordered import first_row_per_key, with_adjacent_row
from tickloom.sources.folders import materialize
from tickloom.sources.tables import CHANGE_KEY, RECORD_KEY, ROW_KEY

IMAGE_VALUES = ("price", "volume", "old_price", "old_volume")
NET_AMOUNTS = ("net_rows", "net_volume", "net_value")

_OP_COUNT_COLUMNS = {
    CREATE: "creates",
    UPDATE: "updates",
    DELETE: "deletes",
    SNAPSHOT_READ: "snapshot_reads",
}


def op_counts(op: Column) -> list[Column]:
    """Return aggregate expressions that count creates, updates, deletes and snapshot_reads."""
    return [
        F.count_if(op == code).alias(name) for code, name in _OP_COUNT_COLUMNS.items()
    ]


def deduplicate_changes(changes: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Deduplicate changes on ``CHANGE_KEY``, keeping ``value_cols``."""
    return first_row_per_key(changes, CHANGE_KEY, RECORD_KEY, value_cols)


def get_latest_changes(changes: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Return ``value_cols`` from the change with the highest LSN for each source row."""
    return first_row_per_key(
        changes, ROW_KEY, [F.bitwise_not("lsn"), *RECORD_KEY], value_cols
    )


def fill_delete_values(changes: DataFrame) -> DataFrame:
    """Fill the price and volume of delete events from their before-image."""
    is_delete = F.col("op") == DELETE
    return changes.withColumns(
        {
            name: F.when(is_delete, F.col(f"old_{name}")).otherwise(F.col(name))
            for name in ("price", "volume")
        }
    )


def _merge_changes(table: DataFrame, changes: DataFrame, removes: str) -> DataFrame:
    """Upsert ``changes`` into ``table`` by row key, deleting rows whose op is ``removes``.

    Most changes affect rows newer than any in the table. If few others remain, the table is not
    shuffled. If it is shuffled, both sides have one row per key, so the join cannot be skewed.
    """
    changes = materialize(changes)
    time = F.col("datetime_created")
    existing = table.select(*ROW_KEY, "price", "volume")
    changed_keys = changes.filter(time <= existing.agg(F.max(time)).scalar()).select(
        *ROW_KEY
    )
    unchanged = existing.join(
        prepare_lookup_table(changed_keys), list(ROW_KEY), "left_anti"
    )
    return unchanged.unionByName(
        changes.filter(F.col("op") != removes), allowMissingColumns=True
    )


def apply_changes(table: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply changes to the source table. ``lsn`` comes from each row's latest change, if any."""
    latest = get_latest_changes(changes, ["op", "price", "volume", "lsn"])
    merged = _merge_changes(table, latest, removes=DELETE)
    return merged.select("server_name", "datetime_created", "price", "volume", "lsn")


def undo_changes(table: DataFrame, changes: DataFrame, as_of: Column) -> DataFrame:
    """Roll back the changes committed to the source table after ``as_of``.

    Each row's earliest such change determines its prior state. A create means the row did not
    exist; otherwise the row is reset to the before-image and flagged as ``restored``.
    """
    deduped = deduplicate_changes(
        changes, ["op", "old_price", "old_volume", "committed_ms"]
    )
    to_undo = deduped.filter(
        (F.col("op") != SNAPSHOT_READ) & (from_millis("committed_ms") > as_of)
    )
    to_undo = to_undo.withColumnsRenamed({"old_price": "price", "old_volume": "volume"})
    earliest = first_row_per_key(to_undo, ROW_KEY, ["lsn"], ["op", "price", "volume"])
    restored = F.col("op").isNotNull().alias("restored")
    rolled_back = _merge_changes(table, earliest, removes=CREATE)
    return rolled_back.select(
        "server_name", "datetime_created", "price", "volume", restored
    )


def build_version_history(changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each source row, with LSN and commit time ranges."""
    deduped = deduplicate_changes(changes, ["op", "price", "volume", "committed_ms"])
    with_next = with_adjacent_row(
        deduped,
        "next",
        ["lsn", "op", "committed_ms"],
        by=ROW_KEY,
        position="lsn",
        following=True,
    )
    return with_next.filter(F.col("op") != DELETE).select(
        "server_name",
        "datetime_created",
        F.col("lsn").alias("from_lsn"),
        F.col("next.lsn").alias("to_lsn"),
        "price",
        "volume",
        from_millis("committed_ms").alias("valid_from"),
        from_millis("next.committed_ms").alias("valid_to"),
        F.col("next.op").alias("ended_by"),
        F.col("next").isNull().alias("is_current"),
    )


def find_continuity_breaks(changes: DataFrame) -> DataFrame:
    """Find changes inconsistent with the row's previous change and label the missed operation."""
    deduped = deduplicate_changes(changes, ["op", *IMAGE_VALUES])
    op, previous = F.col("op"), F.col("previous")

    def matches_previous(name: str) -> Column:
        prior_value = F.when(op == SNAPSHOT_READ, F.col(name)).otherwise(
            F.col(f"old_{name}")
        )
        return prior_value.eqNullSafe(previous[name])

    problem = F.when(
        previous.isNotNull(),
        F.when(previous["op"] == DELETE, F.when(op != CREATE, "missed_create"))
        .when(op == CREATE, "missed_delete")
        .when(
            ~(matches_previous("price") & matches_previous("volume")), "missed_update"
        ),
    )
    lag_cols = ["lsn", "op", "price", "volume"]
    with_previous = with_adjacent_row(
        deduped, "previous", lag_cols, by=ROW_KEY, position="lsn"
    )
    return with_previous.filter(problem.isNotNull()).select(
        "server_name",
        "datetime_created",
        "lsn",
        previous["lsn"].alias("previous_lsn"),
        op,
        problem.alias("problem"),
    )


def find_corrections(changes: DataFrame) -> DataFrame:
    """Find updates that changed a price or volume, with the delay from tick time to commit."""
    deduped = deduplicate_changes(
        changes, ["op", "has_before", "committed_ms", *IMAGE_VALUES]
    )
    is_unchanged = F.equal_null("price", "old_price") & F.equal_null(
        "volume", "old_volume"
    )
    return deduped.filter(
        (F.col("op") == UPDATE) & F.col("has_before") & ~is_unchanged
    ).select(
        "server_name",
        "datetime_created",
        "lsn",
        "old_price",
        F.col("price").alias("new_price"),
        "old_volume",
        F.col("volume").alias("new_volume"),
        (widen_numeric("price") - F.col("old_price")).alias("price_change"),
        elapsed("datetime_created", from_millis("committed_ms")).alias("delay_us"),
    )


def summarize_transactions(changes: DataFrame) -> DataFrame:
    """Summarize each source transaction, counting missing changes from gaps in ``tx_order``.

    Changes lost after the last one received cannot be detected and are not counted as missing.
    """
    deduped = deduplicate_changes(changes, ["op", "tx_id", "tx_order", "committed_ms"])
    sequence_number = F.when(F.col("tx_order") > 0, F.col("tx_order"))
    return (
        deduped.filter(F.col("tx_id").isNotNull())
        .groupBy("server_name", "tx_id")
        .agg(
            F.count("*").alias("changes"),
            *op_counts(F.col("op")),
            F.min("lsn").alias("first_lsn"),
            F.max("lsn").alias("last_lsn"),
            from_millis(F.max("committed_ms")).alias("committed_at"),
            (F.max(sequence_number) - F.count_distinct(sequence_number)).alias(
                "missing_changes"
            ),
        )
    )


def compute_net_changes(changes: DataFrame) -> DataFrame:
    """Compute net rows, volume and value (``NET_AMOUNTS``) per server from deduplicated changes."""
    op = F.col("op")

    def net_change(new: Column, old: Column) -> Column:
        added = F.zeroifnull(F.when(op.isin(CREATE, UPDATE), new))
        return added - F.zeroifnull(F.when(op.isin(UPDATE, DELETE), old))

    net_value = net_change(
        widen_numeric("price") * F.col("volume"),
        widen_numeric("old_price") * F.col("old_volume"),
    )
    return changes.groupBy("server_name").agg(
        F.sum(net_change(F.lit(1), F.lit(1))).alias("net_rows"),
        F.sum(net_change(widen_numeric("volume"), widen_numeric("old_volume"))).alias(
            "net_volume"
        ),
        F.sum(net_value.cast("decimal(38,0)")).alias("net_value"),
    )
